"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is
written as Parquet and read again as the documents of the next stage. All but
the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.mixing import mix_sources
from arrears.llm.neardup import drop_near_duplicates
from arrears.llm.quality import judge_quality, train_line_field
from arrears.llm.secrets import redact_secrets
from arrears.llm.tables import new_folder, written
from arrears.llm.tokenizing import encode_texts


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the plain rules or are mostly boilerplate."""
    field = train_line_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, field).filter("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, which share at least 80 percent of their shingles."""
    return drop_near_duplicates(docs, linked=80)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of each secret."""
    return redact_secrets(docs, new_folder(spark, "secret-ledger"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix_sources(docs).withColumn("_copy", copies).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text."""
    return encode_texts(docs).select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; the result has a row for each text that enters training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
