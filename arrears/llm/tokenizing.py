"""Encode texts with a byte-pair vocabulary, and decode them again.

The vocabulary file (JSON) names the merges in order of rank; words end in a
marker, letters are lower-cased and white space is dropped. Words are merged
many at a time: the symbols of all new words lie in one flat array, each round
looks up the ranks of all neighbouring pairs by binary search, and every word
merges its pair of lowest rank, until no word has a pair left to merge.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from arrears.llm.tables import with_text_columns

VOCABULARY = "word_bpe_49k.json"
#: Contractions, runs of letters, single digits, and runs of other characters.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Words whose ids a task remembers.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable bytes stand for
    themselves, the others, in order, for the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PairVocabulary:
    """Merges as sorted arrays, with the tokens by id. Small enough to send to every task."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, end = stored["model"]["vocab"], stored["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = [""] * (max(*ids.values(), *self.special.values()) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.inner = np.array([ids[c] for c in byte_letters()])
        self.last = np.array([ids[c + end] for c in byte_letters()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        keys = np.array([ids[a] * len(self.tokens) + ids[b] for a, b in merges])
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in merges])  # by rank


class PairTokenizer:
    def __init__(self, vocabulary: PairVocabulary):
        self.vocabulary, self.known = vocabulary, {}
        self.pieces = regex.compile(PIECES).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        v, raw = self.vocabulary, [w.encode() for w in words]
        letters = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        word, symbols = np.repeat(np.arange(len(raw)), sizes), v.inner[letters]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = v.last[letters[ends]]
        done_words, done_symbols = [], []
        rank = np.full(len(symbols), len(v.merged))  # of the pair that starts here
        changed = np.arange(len(symbols))
        while len(symbols):
            left = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            keys = symbols[left] * len(v.tokens) + symbols[left + 1]
            at = np.minimum(np.searchsorted(v.keys, keys), len(v.keys) - 1)
            rank[left] = np.where((v.keys[at] == keys) & (word[left] == word[left + 1]), v.ranks[at], len(v.merged))
            rank[-1] = len(v.merged)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            keep = lowest < len(v.merged)  # other words have nothing left to merge
            done_words.append(word[~keep])
            done_symbols.append(symbols[~keep])
            # In a run such as "aaaa" every other pair merges, from the left.
            places = np.flatnonzero((rank == lowest) & keep)
            new_run = np.diff(places, prepend=-2) != 1
            run_start = places[np.maximum.accumulate(np.where(new_run, np.arange(len(places)), 0))]
            places = places[(places - run_start) % 2 == 0]
            symbols[places] = v.merged[rank[places]]
            keep[places + 1] = False
            changed = np.cumsum(keep)[places] - 1
            changed = np.concatenate([changed - 1, changed])
            word, symbols, rank = word[keep], symbols[keep], rank[keep]
        word, symbols = np.concatenate([*done_words, []]), np.concatenate([*done_symbols, []])
        order = np.argsort(word, kind="stable")
        flat = symbols[order].astype("<u4").tobytes()
        cuts = np.append(0, np.cumsum(np.bincount(word.astype(np.int64), minlength=len(words)) * 4)).tolist()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def _split(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        return self.pieces(text.replace("Σ", "σ").lower())  # letter by letter: no final sigma

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Strings of special tokens in a text become those tokens."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        special = {t: np.array([i], "<u4").tobytes() for t, i in self.vocabulary.special.items()}
        parts = [[(p, None) if p in special else (p, self._split(p)) for p in self.specials(t)]
                 if "<|" in t else [(t, self._split(t))] for t in texts]
        new = list({w for ps in parts for _, words in ps if words for w in words} - self.known.keys())
        self.known.update(zip(new, self._merge(new)))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(special[p] if words is None else b"".join(map(ids, words)) for p, words in ps), "<u4")
                for ps in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens, special ones included, with a space between them."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


def _vocabulary(docs: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return docs.sparkSession.sparkContext.broadcast(PairVocabulary(path))  # a fixed size, whatever the texts


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``; a null or empty text has none.

    ``vocabulary`` is a path on the machine that starts the job, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    shared = _vocabulary(docs, vocabulary)

    def start():
        tokenizer = PairTokenizer(shared.value)
        return lambda texts: {"ids": tokenizer.encode(texts)}

    return with_text_columns(docs, "ids array<int>", start)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    shared = _vocabulary(docs, None)
    sha = lambda data: hashlib.sha256(data).hexdigest()

    def start():
        tokenizer = PairTokenizer(shared.value)

        def digests(texts: list[str]) -> dict:
            ids = tokenizer.encode(texts)
            return {"n_tokens": [len(i) for i in ids], "ids_sha256": [sha(i.tobytes()) for i in ids],
                    "decoded_sha256": [sha(tokenizer.decode(i).encode()) for i in ids]}
        return digests

    return with_text_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start).drop("text")
