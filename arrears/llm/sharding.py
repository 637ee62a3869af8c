"""Cut a corpus into shards that all have the mixture of the whole.

Rows of each source are shuffled by a seeded hash and ranked; a row's place in
its source, as a fraction from 0 to 1, is then its place in the whole. Sorting
by that fraction interleaves the sources in proportion, and equal cuts of the
sorted rows give shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.ordering import running_totals
from arrears.llm.tables import uniform, written

SHARDS = 24


def shard_by_mixture(rows: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``rows`` needs ``doc_id`` and ``source``; a null source is a source of its
    own. Columns named ``shard`` or ``slot`` are replaced. Repeated rows each get
    a slot of their own. With fewer rows than shards, some shards stay empty.
    All columns are sorted and written twice: pass keys and what is needed with
    them, and join texts later if they are long.
    """
    name = F.col("source").cast("string")
    keyed = written(rows.drop("shard", "slot").withColumns({
        "_group": F.when(name.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), name)),
        "_draw": uniform(seed, F.col("doc_id").cast("string")),
        "_id": F.col("doc_id").cast("string"), "_one": F.lit(1).cast("long"), "_all": F.lit(0)}), "shard-keys")
    counts = keyed.groupBy("_group").agg(F.count("*").alias("_rows"))
    placed = written(running_totals(keyed, "_group", ["_draw", "_id"], {"_rank": "_one"}).join(counts, "_group")
                     .withColumn("_place", (F.col("_rank") + F.lit(0.5)) / F.col("_rows"))
                     .drop("_rank", "_rows"), "shard-places")
    total = placed.agg(F.count("*").alias("_n"))
    position = F.col("_position")
    shard = F.expr(f"_position * {shards} div _n")
    first = F.expr(f"(shard * _n + {shards - 1}) div {shards}")
    return (running_totals(placed, "_all", ["_place", "_draw", "_id"], {"_position": "_one"})
            .join(F.broadcast(total))  # one row
            .withColumn("shard", shard).withColumn("slot", position - first)
            .withColumn("shard", F.col("shard").cast("int"))
            .drop("_group", "_draw", "_id", "_one", "_all", "_place", "_position", "_n"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_by_mixture(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
