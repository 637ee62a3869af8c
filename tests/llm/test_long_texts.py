"""Patterns read very long runs once, and find what their plain forms find. All texts are made up."""

import random
import re
import time

import numpy as np

from arrears.llm.privacy import KINDS, by_pattern, valid
from arrears.llm.toxicity import Reader

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_equals_the_plain_patterns():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@", ".", "-", "é", " ", "1", "25", "10.0.0.1", ".7", "+4", "(0)", "4111 1111 1111 1111", "x@y.zz", "_", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(24)))
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if valid(kind, m[0]))
        assert by_pattern(text) == want, text


def test_a_million_characters_take_seconds():
    n, start = 1_000_000, time.monotonic()
    for text in ("1" * n, "a" * n + " @", "@" * n, "1." * (n // 2), "a@" * (n // 2)):
        by_pattern(text)
    reader = Reader(np.ones((27, 27, 27)), ["idiot"])
    for text in ("a" * n + "_", "ab" * (n // 2) + "_", "a" * n, "x " + "idiooo" * 9 + "t1d1ot"):
        reader.words(text)
    assert "idiot" in reader.words("id10" + "0" * 60 + "t")
    assert time.monotonic() - start < 60
