"""Intermediate tables and small expressions shared by the text operators.

An operator that has to cut lineage, or that reads an intermediate result more
than once, writes it as Parquet in the session's shared checkpoint folder
(``spark.checkpoint.dir``). A lost executor then costs the tasks it was
running, not the stages before them. The tables of one session lie in one
folder, which is removed when the Python process ends.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session that has none gets a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = context.getCheckpointDir()
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses, removed when the process ends."""
    app = spark.sparkContext.applicationId
    if app not in _folders:
        _folders[app] = f"{shared_folder(spark)}/text-{uuid.uuid4().hex}"
        atexit.register(_remove, spark, _folders[app])
    return f"{_folders[app]}/{name}-{uuid.uuid4().hex[:12]}"


def _remove(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext._jsc is None:  # the session was stopped before
        return
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(seed: int, *by: Column) -> Column:
    """A number above 0 and below 1 that depends on the seed and the given columns alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def in_parts(batch: pa.RecordBatch, text: str = "text", most_characters: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts whose texts stay below ``most_characters`` together, or hold a single longer one."""
    lengths = pc.fill_null(pc.utf8_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // most_characters
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield batch.slice(a, b - a)


def with_text_columns(docs: DataFrame, columns: str, start: Callable[[], Callable[[list[str]], dict]],
                      text: str = "text", most_characters: int = 2_000_000) -> DataFrame:
    """Add ``columns`` (names and types as in DDL), computed in Python from the text column.

    ``start`` runs once per task and returns a function from a list of texts
    (null as empty) to a list of values for each new column. It gets whole
    texts, as many at a time as stay below ``most_characters``, or a single
    longer one. Other columns pass through; those with a new column's name are replaced.
    """
    added = StructType.fromDDL(columns)
    kept = docs.drop(*added.names)
    schema = StructType([*kept.schema, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, types = start(), to_arrow_schema(added).types
        for batch in batches:
            for part in in_parts(batch, text, most_characters):
                made = function([x or "" for x in part[text].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *[pa.array(made[n], t) for n, t in zip(added.names, types)]], names=schema.names)

    return kept.mapInArrow(run, schema)
