"""Extract the main text of web pages by what the pages of a host have in common.

The markup settles much: menus, forms and adverts often say what they are. For the
rest, the pages of a host are compared. Their words, with a mark for each block, are put one page
after another, and a suffix array lists all positions in the order of what
follows. Neighbours in this order that go on alike for long are repeats. A part
of the page design whose text mostly repeats on other pages is boilerplate, and so is a
paragraph that nearly every page has. A sentence that some articles share is text.

Pages of a host are dealt to shards of bounded size; what the shards count is added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from arrears.llm.markup import CHROME, MAIN, OPEN, blocks
from arrears.llm.shingles import ODD, hash_spans, mixed, word_hashes
from arrears.llm.tables import in_parts, written

#: Characters of text that a shard has on average.
SHARD_CHARACTERS = 1_000_000
#: Words and block marks that a repeat has at least.
REPEAT = 8
#: Share of a region's text that repeats if the region is boilerplate, and share of the pages that have a notice.
REPEATED_REGION, REPEATED_IN_TEXT, NOTICE = 0.6, 0.9, 0.8
#: Different pages of a host from which on a region or a notice is judged.
PAGES, PAGES_IN_TEXT = 5, 10


def _parsed(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``host``, and ``texts``, ``keys`` (hashes of them), ``kinds`` and ``regions`` of the page's blocks."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch, "html"):
                found = [blocks(h or "") for h in part["html"].to_pylist()]
                texts = [[t for t, _, _ in page] for page in found]
                size = [sum(map(len, t)) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], part["host"], pa.array(size, pa.int64()), pa.array(texts, pa.list_(pa.string())),
                     pa.array([_text_keys(t) for t in texts], pa.list_(pa.int64())),
                     pa.array([[k for _, k, _ in page] for page in found], pa.list_(pa.int32())),
                     pa.array([[r for _, _, r in page] for page in found], pa.list_(pa.int64()))], names=names)

    names = ["page_id", "url", "host", "size", "texts", "keys", "kinds", "regions"]
    rows = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:3])
    return written(rows.mapInArrow(run, f"{kept}, size long, texts array<string>, keys array<long>, kinds array<int>, regions array<long>"),
                   "page-blocks")


def _text_keys(texts: list[str]) -> np.ndarray:
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
    if not raw:
        return np.zeros(0, np.int64)
    return hash_spans(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], ends[:-1]]), ends).view(np.int64)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of the ``depth`` tokens from there on, and the rank of each position; equal runs share a rank.

    Ranks double the length they cover in each step. ``depth`` is a power of two.
    """
    _, rank = np.unique(tokens, return_inverse=True)
    length = 1
    while length < depth:
        after = np.concatenate([rank[length:] + 1, np.zeros(min(length, len(rank)), np.int64)])
        _, rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)
        length *= 2
    return np.argsort(rank, kind="stable"), rank


def repeated(tokens: np.ndarray, page: np.ndarray, depth: int) -> np.ndarray:
    """Whether each token lies in a run of ``depth`` tokens or more that another page has as well."""
    order, rank = suffix_array(tokens, depth)
    first = np.flatnonzero(np.diff(rank[order], prepend=-1))
    alike = np.minimum.reduceat(page[order], first) != np.maximum.reduceat(page[order], first)
    inside = np.arange(len(tokens)) + depth <= len(tokens)
    inside[inside] = page[:len(tokens) - depth + 1][:inside.sum()] == page[depth - 1:][:inside.sum()]
    starts = np.flatnonzero(alike[rank] & inside)
    change = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + depth, -1)
    return np.cumsum(change[:-1]) > 0


@F.pandas_udf(BinaryType())
def _packed(text: pd.Series) -> pd.Series:
    """Texts as they travel to their shards, in less than half the bytes."""
    return text.map(lambda t: zlib.compress(t.encode("utf-8", "surrogatepass"), 6))


def _evidence(shard: pa.Table) -> pa.Table:
    """What a shard of pages of a host tells: for each region ``size`` and ``alike`` (its tokens, and those that
    repeat), for each repeated block ``alike`` (pages that have it), and under no region and key the number of pages."""
    counts = np.array([len(k) for k in shard["keys"].to_pylist()])
    flat = lambda name: shard[name].combine_chunks().flatten()
    keys, regions = flat("keys").to_numpy(), flat("regions").to_numpy()
    owner = np.repeat(np.arange(len(counts)), counts)
    lines = b"\n".join(zlib.decompress(p) for p in shard["packed"].to_pylist())  # a block in each line
    words, lengths = word_hashes(lines.decode("utf-8", "surrogatepass").split("\n"))
    # Pages with the same longest blocks are copies, and count as one.
    by_size = np.lexsort((keys, -lengths, owner))
    nth = np.arange(len(owner)) - np.concatenate([[0], np.cumsum(counts)])[owner]
    same = np.zeros(len(counts), np.uint64)
    for k in range(3):
        at = by_size[nth == k]
        same[owner[at]] = mixed(same[owner[at]] * ODD + keys[at].view(np.uint64))
    pages, page = np.unique(same, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    tokens = np.insert(words, starts, regions.view(np.uint64))
    block = np.repeat(np.arange(len(keys)), lengths + 1)
    alike = repeated(tokens, page[owner][block], REPEAT) if len(tokens) else np.zeros(0, bool)
    _, once = np.unique(page[owner], return_index=True)
    counted = np.isin(owner, owner[once])  # one page of each group of copies
    size, found = np.bincount(block, minlength=len(keys)), np.bincount(block, alike, minlength=len(keys)).astype(int)
    names, region = np.unique(regions, return_inverse=True)
    whole = counted & (found == size)
    shared, times = np.unique(np.unique(np.column_stack([keys[whole], owner[whole]]), axis=0)[:, 0], return_counts=True)
    shared, times = shared[times > 1], times[times > 1]
    n, m = len(names), len(shared)
    total = lambda values: np.bincount(region, values * counted, minlength=n).astype(int)
    return pa.table({
        "host": pa.array([shard["host"][0].as_py()] * (n + m + 1), pa.string()),
        "region": pa.array([*names.tolist(), *[None] * (m + 1)], pa.int64()),
        "key": pa.array([*[None] * n, *shared.tolist(), None], pa.int64()),
        "size": pa.array([*total(size), *[0] * m, len(pages)], pa.int64()),
        "alike": pa.array([*total(found), *times, 0], pa.int64())})


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is that of the article: blocks in page order, one line each, with single spaces and decoded
    character references. Pages without an element for the article have all blocks that are no boilerplate. A null, empty or
    textless page has an empty text. Repeated rows are all answered; a null or relative url belongs to the nameless host.
    """
    parsed = _parsed(pages)
    shards = (parsed.groupBy("host").agg((F.floor(F.sum("size") / SHARD_CHARACTERS) + 1).alias("shards")))
    several = written(shards.filter("shards > 1"), "large-hosts")  # others have a single shard
    parsed = parsed.join(several, "host", "left").withColumn("shards", F.coalesce("shards", F.lit(1).cast("long")))
    parsed = parsed.withColumn("shard", F.pmod(F.xxhash64("page_id", "keys"), "shards"))
    told = written(parsed.filter(F.size("keys") > 0).select("host", "shard", _packed(F.array_join("texts", "\n")).alias("packed"), "keys", "regions").groupBy("host", "shard")
                   .applyInArrow(lambda t: _evidence(t), "host string, region long, key long, size long, alike long")
                   .groupBy("host", "region", "key").agg(F.sum("size").alias("size"), F.sum("alike").alias("alike")), "evidence")
    number = told.filter("region is null and key is null").select("host", F.col("size").alias("pages"))
    known = told.filter("region is not null or key is not null").join(number, "host").filter(F.col("pages") >= PAGES)
    many = F.col("pages") >= PAGES_IN_TEXT
    mostly = lambda share: F.when(F.col("alike") >= share * F.col("size"), F.col("region"))
    design = known.groupBy("host").agg(  # no more notices than blocks on a page; regions of a design are few
        F.collect_set(mostly(REPEATED_REGION)).alias("open_regions"),
        F.collect_set(F.when(many, mostly(REPEATED_IN_TEXT))).alias("text_regions"),
        F.collect_set(F.when(many & (F.col("alike") >= NOTICE * F.col("pages")), F.col("key"))).alias("notices"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("shards", F.lit(1).cast("long")) - 1))
    design = written(design.join(several, "host", "left").withColumn("shard", each).drop("shards"), "page-designs")
    rows = parsed.join(design, ["host", "shard"], "left").withColumn(
        "blocks", F.arrays_zip("texts", "keys", "kinds", "regions"))
    among = lambda value, name: F.coalesce(F.array_contains(name, value), F.lit(False))
    # The region with most of a page's article is its text, even if the host has it again and again.
    rows = rows.withColumn("article", F.filter("blocks", lambda b: (b["kinds"] == MAIN) & ~among(b["keys"], "notices")))
    outer = F.get("article", F.lit(0))["regions"]
    rows = rows.withColumn("own", F.filter("article", lambda b: (b["regions"] == outer) | ~among(b["regions"], "text_regions")))
    free = F.filter("blocks", lambda b: (b["kinds"] == OPEN) & ~among(b["keys"], "notices") & ~among(b["regions"], "open_regions"))
    any_ = F.filter("blocks", lambda b: b["kinds"] != CHROME)
    chosen = F.when(F.size("own") > 0, F.col("own")).when(F.size(free) > 0, free).otherwise(any_)
    return (rows.select("page_id", "url", F.coalesce(F.array_join(chosen["texts"], "\n"), F.lit("")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
