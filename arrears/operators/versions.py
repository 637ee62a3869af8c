"""A folder of published tables that changes all at once.

Data files are written to new folders and never changed. A version is a small
file that lists, for every table, the folders that make it up. Readers open the
latest version, so they see the tables of one version until its successor is complete; a run
that fails leaves only folders that no version names. A table may be split into
parts, such as months, and a new version may take over the parts that did not change.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrears.operators.storage import file_system


class BrokenContract(RuntimeError):
    """Rows to publish break a check; nothing was published."""


class OvertakenChange(RuntimeError):
    """Another change was published since this one began."""


@dataclass
class Checks:
    """What the rows of a table must hold: ``unique`` columns (together, and not null), columns that are not ``negative``, and ``filled``, at least a row."""

    unique: list[str] = field(default_factory=list)
    not_negative: list[str] = field(default_factory=list)
    filled: bool = False


class PublishedTables:
    """The tables published in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def latest(self) -> int:
        """Number of the latest version, 0 before the first."""
        files, path = file_system(self.spark, f"{self.folder}/versions")
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")), default=0)

    def contents(self, version: int | None = None) -> dict:
        """The tables of a version: schema, parts (folder by name) and notes of each."""
        version = self.latest() if version is None else version
        if not version:
            return {}
        return json.loads(self.spark.read.text(f"{self.folder}/versions/{version:010d}.json", wholetext=True).first()[0])

    def read(self, table: str, version: int | None = None, parts: list[str] | None = None) -> DataFrame:
        """A table, or the named parts of it."""
        entry = self.contents(version)[table]
        schema = StructType.fromJson(entry["schema"])
        paths = [f"{self.folder}/{path}" for part, path in entry["parts"].items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def change(self) -> Change:
        """Begin a new version."""
        return Change(self)


class Change:
    """A new version in the making: nobody sees what ``write`` writes before ``publish``."""

    def __init__(self, tables: PublishedTables):
        self.tables, self.version = tables, tables.latest()
        self.contents = tables.contents(self.version)

    def write(self, table: str, rows: DataFrame, part: Column | None = None, keep: list[str] | None = None,
              checks: Checks | None = None, notes: dict | None = None) -> None:
        """Write ``rows`` as ``table``; ``part`` names the part of each row.

        ``keep`` lists parts of the last version that stay as they are beside the new ones. ``checks`` are measured by the job
        that writes the rows; only the ``unique`` columns are read again, so that whole rows are never brought together by them.
        """
        folder, spark = f"data/{table}/{uuid.uuid4().hex}", self.tables.spark
        path = f"{self.tables.folder}/{folder}"
        observed, out = (None, rows) if checks is None else _observed(rows, checks)
        if part is None:
            out.write.parquet(path)
            parts = {"": folder}
        else:
            out.withColumn("_part", part).write.partitionBy("_part").parquet(path)
            files, at = file_system(spark, path)
            names = [s.getPath().getName() for s in files.listStatus(at) if s.isDirectory()]
            parts = {unquote(n.removeprefix("_part=")): f"{folder}/{n}" for n in names if n.startswith("_part=")}
        if checks is not None:
            broken = {name: n for name, n in (observed.get if observed else {}).items() if n}
            if checks.unique and parts:
                written = spark.read.schema(rows.schema).parquet(*[f"{self.tables.folder}/{p}" for p in parts.values()])
                if n := _repeated(written, checks.unique):
                    broken[f"rows without a {', '.join(checks.unique)} of their own"] = n
            if broken:
                raise BrokenContract(f"{table}: " + ", ".join(f"{n} {name}" for name, n in broken.items()))
        kept = {p: self.contents[table]["parts"][p] for p in keep or []}
        self.contents[table] = {"schema": rows.schema.jsonValue(), "parts": dict(sorted((kept | parts).items())), "notes": notes or {}}

    def publish(self) -> int:
        """Make the new version the latest, and return its number."""
        spark, name = self.tables.spark, f"{self.tables.folder}/versions"
        jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        files, folder = file_system(spark, name)
        files.mkdirs(folder)
        _, draft = file_system(spark, f"{name}/.draft-{uuid.uuid4().hex}")
        _, final = file_system(spark, f"{name}/{self.version + 1:010d}.json")
        out = files.create(draft)
        out.write(bytearray(json.dumps(self.contents).encode()))
        out.close()
        # This rename is one step, and fails if the version exists.
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
        options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(files.makeQualified(draft), files.makeQualified(final), options)
        except Exception as error:
            files.delete(draft, False)
            if files.exists(final):
                raise OvertakenChange(f"version {self.version + 1} of {self.tables.folder} exists already") from error
            raise
        self.version += 1
        return self.version


def _observed(rows: DataFrame, checks: Checks) -> tuple[Observation | None, DataFrame]:
    """Count negative values and missing rows while the rows pass by."""
    seen = Observation()
    count = lambda broken: F.coalesce(F.sum(F.when(broken, 1).otherwise(0)), F.lit(0))
    measures = [count(F.col(c) < 0).alias(f"rows with a negative {c}") for c in checks.not_negative]
    if checks.filled:
        measures.append(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("missing rows"))
    return (seen, rows.observe(seen, *measures)) if measures else (None, rows)


def _repeated(rows: DataFrame, unique: list[str]) -> int:
    """Number of rows that lack one of the columns or repeat an earlier row's."""
    missing = F.array_contains(F.array(*[F.col(c).isNull() for c in unique]), True)
    same = rows.groupBy(*unique).agg(F.count(F.lit(1)).alias("n"))
    return same.agg(F.sum(F.when(missing, F.col("n")).otherwise(F.col("n") - 1))).first()[0] or 0
