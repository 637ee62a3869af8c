"""Idempotent micro-batch sinks.

Each micro-batch writes its own ``batch_id=N`` folder with overwrite, so a
batch replayed after a failure replaces exactly what its first attempt wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    """Write one micro-batch's rows of one output, replacing any earlier attempt of that batch."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(root, part, f"batch_id={batch_id}"))


def read_part(spark: SparkSession, root: str, part: str) -> DataFrame:
    """The rows that all micro-batches wrote of one output."""
    return spark.read.parquet(os.path.join(root, part)).drop("batch_id")


def start_batches(stream: DataFrame, step: Callable[[DataFrame], DataFrame], out_dir: str, part: str, checkpoint_dir: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start a query that writes ``step`` of each micro-batch as ``part``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda rows, batch_id: write_batch(step(rows), out_dir, part, batch_id)))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
