"""Find phrases whose words occur together more often than chance explains.

Phrases are counted by length. A phrase can only be frequent if both the phrase
without its last word and the one without its first word are, so each pass looks
only at such candidates:

1. The frequent phrases of the last pass are dealt to tries of bounded size, and one trie
   at a time goes to all tasks, with a bitmap of fixed size that tells which phrases may be frequent.
2. A task moves all text positions through the trie together, one word at a time.
   Positions that end in an accepting state, and whose next word completes a
   phrase that the bitmap allows, are counted.
3. Spark adds up the counts of all tasks.

Counts are exact: a wrong positive of the bitmap only makes one more candidate to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arrears.llm.shingles import ODD, hash_spans, mixed
from arrears.llm.tables import in_parts, written
from arrears.llm.trie import DoubleArrayTrie

#: Least count of a phrase, most words, and phrases that are returned for each language.
LEAST, LONGEST, BEST = 100, 5, 2000
#: Most phrases in a trie, which bounds what is broadcast. More phrases take more passes over the texts.
TRIE_PHRASES = 200_000
#: Bits of the bitmap of frequent phrases: two megabytes.
BITMAP = 1 << 24

_SPACE, _BREAK = (np.isin(np.arange(256), list(x)) for x in (b" \t", b".,;:!?\n\v\f\r"))


class _Words:
    """The words of many texts in one array each: ``key`` (a hash), ``lang`` (a
    hash of the text's language) and ``joined``, whether the word follows the one before in the same piece."""

    def __init__(self, part: pa.RecordBatch):
        raw = [(t or "").encode().lower() for t in part["text"].to_pylist()]  # of bytes: only A-Z change
        self.bytes = b"".join(r + b"\n" for r in raw)
        data = np.frombuffer(self.bytes, np.uint8)
        edges = np.flatnonzero(np.diff((_SPACE | _BREAK)[data], prepend=True, append=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.key = hash_spans(data, self.starts, self.ends)
        breaks = np.cumsum(_BREAK[data])[self.starts]
        self.joined = np.diff(breaks, prepend=-1) == 0
        names, at = np.unique(np.array(part["lang"].to_pylist(), object), return_inverse=True)
        name_keys = np.concatenate([_key(n) for n in names])
        self.text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), self.starts, side="right")
        self.names, self.name = names, at[self.text]
        self.lang = name_keys[self.name]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the phrase that starts at each word, and whether it lies in one piece."""
        n = max(0, len(self.key) - length + 1)
        runs, whole = self.lang[:n], np.ones(n, bool)
        for k in range(length):
            runs = mixed(runs * ODD + self.key[k:k + n])
            whole = whole & self.joined[k:k + n] if k else whole
        return runs, whole


def _key(word: str) -> np.ndarray:
    data = np.frombuffer(word.encode(), np.uint8)
    return hash_spans(data, np.array([0]), np.array([len(data)]))


def _in_words(docs: DataFrame, count, schema: str) -> DataFrame:
    """The rows that ``count`` makes, as a dict of arrays, from the words of each part of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                words = _Words(part)
                if len(words.key):
                    yield pa.RecordBatch.from_pydict(count(words))
    return docs.mapInArrow(run, schema)


def _distinct_words(words: _Words) -> dict[str, np.ndarray | list]:
    """The number of each word, and under no word that of all words of a language."""
    _, first, n = np.unique(words.phrases(1)[0], return_index=True, return_counts=True)
    text = [words.bytes[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    return {"lang": pa.array([*words.names[words.name[first]], *words.names], pa.string()),
            "phrase": pa.array([*text, *[None] * len(words.names)], pa.string()),
            "n": np.concatenate([n, np.bincount(words.name, minlength=len(words.names))])}


@F.pandas_udf(LongType())
def _hash(text: pd.Series) -> pd.Series:
    return pd.Series([_key(t).view(np.int64)[0] for t in text], dtype="int64")


@F.pandas_udf(LongType())
def _with_word(head: pd.Series, word: pd.Series) -> pd.Series:
    """The key of a phrase from that of the phrase without its last word (a language's hash: none) and the hash of this word."""
    return pd.Series(mixed(head.to_numpy().view(np.uint64) * ODD + word.to_numpy().view(np.uint64)).view(np.int64))


def _longer(trie: DoubleArrayTrie, keys: np.ndarray, bitmap: np.ndarray, length: int):
    """Count phrases of ``length`` words whose parts of one word less are in the trie and in the bitmap."""
    def count(words: _Words) -> dict[str, np.ndarray]:
        (tail, whole), after = words.phrases(length - 1), words.joined[length - 1:]
        whole = whole[:-1] & after if len(whole) else whole
        at = np.flatnonzero(whole & bitmap[tail[1:] & np.uint64(BITMAP - 1)]) if len(whole) else np.zeros(0, int)
        codes = trie.codes(words.key.view(np.int64))
        states = trie.step(np.zeros(len(at), int), trie.codes(words.lang.view(np.int64))[at])
        for level in range(length - 1):
            alive = states >= 0
            at, states = at[alive], states[alive]
            states = trie.step(states, codes[at + level])
        at, states = at[states >= 0], states[states >= 0]
        last = words.key[at + length - 1]
        _, first, n = np.unique(mixed(states.astype(np.uint64) * ODD + last), return_index=True, return_counts=True)
        return {"head": keys[trie.row[states[first]]], "word": last[first].view(np.int64), "n": n}
    return count


def _bitmap(frequent: DataFrame) -> np.ndarray:
    slot = F.col("key").bitwiseAND(BITMAP - 1)
    bit = F.when(slot % 64 == 63, F.lit(-1 << 63)).otherwise(F.expr(f"shiftleft(1L, cast((key & {BITMAP - 1}) % 64 as int))"))
    rows = (frequent.select(F.shiftright(slot, 6).alias("at"), bit.alias("bit")).groupBy("at")
            .agg(F.bit_or("bit").alias("bits")).toArrow())  # at most BITMAP / 64 rows
    words = np.zeros(BITMAP // 64, np.int64)
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times or more in
    their language (``lang``, ``phrase``, ``length``, ``a``), and the words of each language (``lang``, ``n``)."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    words = written(_in_words(docs, _distinct_words, "lang string, phrase string, n long")
                    .groupBy("lang", "phrase").agg(F.sum("n").alias("a")).filter((F.col("a") >= least) | F.col("phrase").isNull()),
                    "frequent-words")
    sizes = words.filter("phrase is null").select("lang", F.col("a").alias("n"))
    words = written(words.filter("phrase is not null").withColumn("word", _hash("phrase")).withColumn("key", _with_word(_hash("lang"), "word")),
                    "frequent-words")
    last = words.withColumn("words", F.array("word"))
    found = last.select("lang", "phrase", F.lit(1).alias("length"), "a")
    for length in range(2, longest + 1):
        tries = -(-last.count() // TRIE_PHRASES)
        if not tries:
            break
        bitmap, counted = spark.sparkContext.broadcast(_bitmap(last)), []
        for nr in range(tries):
            rows = (last.filter(F.pmod(F.xxhash64("key"), F.lit(tries)) == nr).select("lang", "words", "key")
                    .toArrow().combine_chunks())  # about TRIE_PHRASES rows
            if not len(rows):
                continue
            lang = {name: _key(name).view(np.int64)[0] for name in rows["lang"].unique().to_pylist()}
            paths = np.column_stack([np.array([lang[x] for x in rows["lang"].to_pylist()]),
                                     rows["words"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)])
            trie = spark.sparkContext.broadcast((DoubleArrayTrie(paths), rows["key"].to_numpy()))
            counted.append(_in_words(docs, _from_broadcast(trie, bitmap, length), "head long, word long, n long")
                           .groupBy("head", "word").agg(F.sum("n").alias("a")).filter(F.col("a") >= least))
        parts = [written(c, f"phrases-{length}") for c in counted]
        both = parts[0]
        for part in parts[1:]:
            both = both.union(part)
        heads = last.select("lang", F.col("phrase").alias("start"), "words", F.col("key").alias("head"))
        ends = words.select("lang", "word", F.col("phrase").alias("end"))
        last = written(both.join(heads, "head").join(ends, ["lang", "word"]).select(
            "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "a", _with_word("head", "word").alias("key"),
            F.concat("words", F.array("word")).alias("words")), f"frequent-{length}")
        found = found.union(last.select("lang", "phrase", F.lit(length).alias("length"), "a"))
    return written(found, "frequent-phrases"), sizes


def _from_broadcast(trie, bitmap, length: int):
    return lambda words: _longer(*trie.value, bitmap.value, length)(words)


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text``. A-Z count as a-z; phrases do not
    cross one of ``.,;:!?`` or a line end. ``a`` counts the phrase, ``n`` all words of the
    language. Of all cuts of a phrase into two parts (which occur ``l`` and ``r``
    times), the one with the least ``score`` = floor(1000 a n / (l r)) counts, the first of equals. A phrase that only occurs
    inside one longer phrase is left out. Null and empty texts hold no phrase; repeated rows all count.
    """
    phrases, sizes = frequent_phrases(docs, least, longest)
    longer = phrases.filter("length > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    inside = longer.filter("length > 2").select(
        "lang", "a", F.explode(F.array(part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase"))
    left = longer.join(inside.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = left.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("start"),
        part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("end"))
    counts = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    score = F.expr("cast(1000 * cast(a as decimal(19,0)) * cast(n as decimal(16,0)) as decimal(38,0)) "
                   "div cast(cast(l as decimal(19,0)) * cast(r as decimal(19,0)) as decimal(38,0))")
    scored = (cuts.join(counts("start", "l"), ["lang", "start"]).join(counts("end", "r"), ["lang", "end"])
              .join(sizes, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score").withColumn("rank", rank)
            .filter(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
