"""Score texts for toxicity after undoing disguised spelling.

Insults are often written to slip past word lists: "1d10t", "s t u p i d",
"looooser". Each such word is taken for a noisy copy of a plain one. Every
character stands for one or more letters at a cost, and a space between single characters for
itself or for nothing, which gives a lattice of readings; Viterbi decoding picks the reading that a character language model of the corpus finds
likeliest. The words of a text, read this way, then enter a logistic regression
learned from labelled documents. In scoring, words of the regression are also found if
the lattice spells them in a reading that is not the likeliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.tables import with_text_columns, written

#: Letters that digits and signs stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou"}
#: Labelled documents that the regression is learned from, chosen by a hash of their id.
TRAINED_ON = 20_000
#: Words of the regression: those whose presence tells most about the label.
VOCABULARY = 2000
#: A word must be in so many toxic documents of the sample.
LEAST_DOCUMENTS = 3

_PLAIN = re.compile(r"[^\W\d_]+").findall
_SIGNS = re.escape("@$!|+*")
#: A word of letters and signs or digits, characters one by one, or a letter three times in a row.
_DISGUISED = re.compile(
    rf"(?<![\w{_SIGNS}])(?=[\d{_SIGNS}]*[a-z])(?=[a-z]*[\d{_SIGNS}])[a-z\d{_SIGNS}]{{3,}}(?![\w{_SIGNS}])"
    rf"|(?<!\w)[a-z\d{_SIGNS}](?:[ ._-][a-z\d{_SIGNS}]){{2,}}(?!\w)"
    r"|(?<!\w)(?=[a-z]++(?!\w))[a-z]*?([a-z])\1\1[a-z]*+").finditer
_HAS_LETTER = re.compile("[a-z]").search
#: Signs around a word, which may belong to the sentence.
_EDGES = re.compile(rf"([{_SIGNS}]*)(.*?)([{_SIGNS}]*)").fullmatch
_LETTER = np.zeros(256, np.int64)
_LETTER[np.arange(ord("a"), ord("z") + 1)] = np.arange(1, 27)
_LETTER[np.arange(ord("A"), ord("Z") + 1)] = np.arange(1, 27)


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each pair of letters in all texts, 27 x 27 x 27; 0 stands for whatever is no letter from a to z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                x = _LETTER[np.frombuffer(f"  {text or ''} ".encode("utf-8", "surrogatepass"), np.uint8)]
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27 ** 3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27 ** 3)), pa.array(total)], names=["at", "n"])

    sums = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    out = np.zeros(27 ** 3)
    for at, n in sums.collect():  # 19,683 rows, whatever the corpus
        out[at] = n
    return out.reshape(27, 27, 27)


class Reader:
    """Finds the plain reading of disguised words."""

    def __init__(self, counts: np.ndarray, known: Iterable[str] = ()):
        """``known`` words are found wherever the characters can stand for them."""
        self.known = frozenset(known)
        self.starts = {w[:n] for w in self.known for n in range(len(w) + 1)}
        self.counts = counts
        self.cost = (-np.log((counts + 0.5) / (counts + 0.5).sum(2, keepdims=True))).tolist()
        self.read = lru_cache(maxsize=100_000)(self._read)

    def _read(self, word: str) -> frozenset[str]:
        """The words of the likeliest reading; signs at an edge are read as letters and, in another reading, left out."""
        spaced = word[1] in " ._-"
        word = re.sub(r"(.)\1{3,}", r"\1\1\1", word[::2] if spaced else word)  # more than three say no more than three
        if spaced:
            return frozenset([*self._decode(word, True), *self._decode(word, False), *self._spell(word)])
        before, core, after = _EDGES(word).groups()
        found = {w for form in {word, core + after, before + core, core} for w in self._decode(form, False)}
        for start in range(len(before) + 1):
            found.update(w for end, ws in self._known_from(word, start).items() if end >= len(before + core) for w in ws)
        return frozenset(found)

    def _decode(self, word: str, spaced: bool) -> list[str]:
        """Viterbi decoding over the last two letters. A run of one character may stand for one letter or two;
        if ``spaced``, a word may end after each character."""
        best: dict = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", word):
            step: dict = {}
            readings = _readings(run[1], len(run[0]), spaced and run.end() < len(word), spaced)
            for (a, b), (cost, text) in best.items():
                for reading, letters in readings:
                    x, y, total = a, b, cost
                    for c in letters:
                        total, x, y = total + self.cost[x][y][c], y, c
                    if total < step.get((x, y), (np.inf,))[0]:
                        step[x, y] = total, (text, reading)
            best = step
        text = min(((cost + (self.cost[a][b][0] if b else 0), (a, b)) for (a, b), (cost, _) in best.items()))[1]
        parts, last = [], best[text][1]
        while last:
            last, part = last
            parts.append(part)
        return _PLAIN("".join(reversed(parts)))

    def _known_from(self, word: str, start: int) -> dict[int, list[str]]:
        """Known words that the characters from ``start`` on can stand for, by where they end."""
        found, begun = {}, {""}
        for i in range(start, len(word)):
            again = begun if i > start and word[i] == word[i - 1] else set()  # a repeated character may stand for nothing
            begun = {b + c for b in begun for c in DISGUISES.get(word[i], word[i]) if b + c in self.starts} | again
            if not begun:
                break
            if ends := sorted(begun & self.known):
                found[i + 1] = ends
        return found

    def _spell(self, word: str) -> list[str]:
        """Known words in characters that stood one by one: those, side by side, that leave the fewest characters and are the longest."""
        best: list = [(0, None)] + [(-1, None)] * len(word)
        for i in range(len(word)):
            gain, words = best[i]
            best[i + 1] = max(best[i + 1], (gain, words), key=lambda x: x[0])
            for end, found in self._known_from(word, i).items():
                if gain + end - i - 1 > best[end][0]:
                    best[end] = gain + end - i - 1, (words, found)
        out, last = [], best[-1][1]
        while last:
            last, found = last
            out += found
        return out

    def words(self, text: str) -> set[str]:
        """Words of a text in lower case, those in disguise in their plain reading, too."""
        text = text.lower()
        return {*_PLAIN(text), *(w for m in _DISGUISED(text) if _HAS_LETTER(m[0]) for w in self.read(m[0]))}


@lru_cache(maxsize=None)
def _readings(char: str, size: int, end: bool, spaced: bool) -> list[tuple[str, list[int]]]:
    """What a run of ``size`` equal characters, three at most, may stand for, with the numbers of its letters."""
    forms = ["{0}"] if size == 1 else ["{0}", "{0}{0}"]
    if spaced:
        forms += ["{0} {0}"] * (size > 1) + ["{0}{0} {0}", "{0} {0}{0}"] * (size > 2)
    texts = [form.format(letter) + gap for form in forms for letter in DISGUISES.get(char, char) for gap in ["", " "][:1 + end]]
    return [(t, [ord(c) - 96 if "a" <= c <= "z" else 0 for c in t]) for t in texts]


class Regression:
    def __init__(self, words: list[str]):
        self.place = {w: i for i, w in enumerate(words)}
        self.weights, self.base = np.zeros(len(words)), 0.0

    def present(self, words: set[str]) -> list[int]:
        return [self.place[w] for w in words if w in self.place]

    def fit(self, documents: list[list[int]], labels: list[int], rounds: int = 300, penalty: float = 2e-4) -> Regression:
        """Logistic regression by gradient steps (Adam); each label has half the weight."""
        row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        column = np.array([i for d in documents for i in d], np.int64)
        y = np.array(labels, float)
        share = 0.5 / np.maximum(np.bincount(y.astype(int), minlength=2), 1)[y.astype(int)]
        flat, mean, square = np.zeros(len(self.weights) + 1), 0.0, 0.0
        for step in range(1, rounds + 1):
            z = flat[-1] + np.bincount(row, flat[column], minlength=len(y))
            off = share * (y - 1 / (1 + np.exp(-np.clip(z, -30, 30))))
            up = np.append(np.bincount(column, off[row], minlength=len(self.weights)) - penalty * flat[:-1], off.sum())
            mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up ** 2
            flat = flat + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.base = flat[:-1], float(flat[-1])
        return self

    def score(self, words: set[str]) -> float:
        z = self.base + self.weights[self.present(words)].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train_toxicity(docs: DataFrame, labels: DataFrame, reader: Reader, most: int = TRAINED_ON) -> Regression:
    """Learn from at most ``most`` documents of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Without documents of both labels, all texts score 0.5 and count as toxic at
    the usual threshold, so check the labels first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(reader.counts)  # a fixed size
    sample = (labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id").limit(most))

    def start():
        own = Reader(shared.value)
        return lambda texts: {"words": [sorted(own.words(t)) for t in texts]}

    rows = written(with_text_columns(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "words array<string>", start)
                   .drop("text"), "labelled-words")
    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    one, zero = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    # How far a word's share of toxic documents is from its share of all, in standard deviations.
    rate = toxic / max(toxic + clean, 1)
    far = F.abs(one - rate * (one + zero)) / F.sqrt((one + zero) * rate * (1 - rate) + 1e-9)
    words = [r.word for r in rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(one.alias("n"), far.alias("far")).filter(F.col("n") >= LEAST_DOCUMENTS)
             .orderBy(F.desc("far"), "word").limit(VOCABULARY).collect()]
    model = Regression(words)
    if not (toxic and clean):
        return model
    known = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    chosen = rows.orderBy("doc_id").select("toxic", F.array_intersect("words", known).alias("words")).collect()
    return model.fit([model.present(r.words) for r in chosen], [r.toxic for r in chosen])


def score_toxicity(docs: DataFrame, reader: Reader, model: Regression) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1. A null text counts as empty and scores like one without known words."""
    shared = docs.sparkSession.sparkContext.broadcast((reader.counts, model))

    def start():
        counts, known = shared.value
        own = Reader(counts, known.place)
        return lambda texts: {"score": [known.score(own.words(t)) for t in texts]}

    return with_text_columns(docs, "score double", start)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    reader = Reader(count_letters(docs))
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out), reader)
    return score_toxicity(docs, reader, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
