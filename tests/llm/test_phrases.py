"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from arrears.llm import phrases
from arrears.llm.trie import DoubleArrayTrie


def plain(rows, least, best):
    """The same answer from a dictionary of all phrases."""
    count, n = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            count.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in count.items() if a >= least}
    inside = {(lang, p[i:i + k]) for (lang, p), a in frequent.items() for k in range(2, len(p))
              for i in range(len(p) - k + 1) if a >= frequent[lang, p[i:i + k]]}
    found = defaultdict(list)
    for (lang, p), a in frequent.items():
        if len(p) > 1 and (lang, p) not in inside:
            score, cut = min((1000 * a * n[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), count[lang, p[:cut]], count[lang, p[cut:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
            for lang, rows in found.items() for i, (score, a, p, left, right) in enumerate(sorted(rows)[:best])}


def sample():
    rng = random.Random(7)
    rows = [(None, None), ("en", ""), ("en", " \t\n.,"), ("und", "a b"), (None, "A b")]
    for i in range(120):
        words = [rng.choice("abcdéfgh") * rng.choice([1, 1, 2]) + rng.choice(["", "", ",", ".\n", "!"]) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "de", None]), " ".join(words) + rng.choice(["", " New York City hall", "\tnew  york CITY hall É"])))
    return rows + rows[:9]


def test_phrases_equal_a_plain_count(spark):
    rows = sample()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, a int")
    for least, best in ((4, 2000), (3, 5)):
        got = {tuple(r) for r in phrases.collocations(docs, least, best=best).collect()}
        assert got == plain(rows, least, best)
    assert phrases.collocations(docs.limit(0)).collect() == [] == phrases.collocations(docs.limit(1)).collect()


def test_phrases_in_many_small_tries_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 7)
    rows = sample()[:60]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in phrases.collocations(docs, 4).collect()} == plain(rows, 4, 2000)


def test_trie_finds_exactly_its_sequences():
    rng = np.random.default_rng(1)
    for rows, kinds, length in ((1, 1, 2), (60, 5, 3), (3000, 900, 4), (500, 3, 5)):
        draw = lambda: (rng.pareto(1, (rows, length)) * 5).astype(np.int64) % kinds
        paths = np.unique(draw(), axis=0)
        trie, asked = DoubleArrayTrie(paths), np.concatenate([paths, draw() + 1])
        states = np.zeros(len(asked), int)
        for k in range(length):
            states = trie.step(states, trie.codes(asked[:, k]))
        row = {tuple(p): i for i, p in enumerate(paths.tolist())}
        assert np.where(states >= 0, trie.row[states], -1).tolist() == [row.get(tuple(p), -1) for p in asked.tolist()]
