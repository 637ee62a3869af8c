"""Published tables change all at once, or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrears.operators.versions import BrokenContract, Checks, OvertakenChange, PublishedTables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_readers_keep_the_old_tables_until_all_new_ones_are_written(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "out"))
    assert tables.latest() == 0 and tables.contents() == {}
    old = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    change = tables.change()
    change.write("one", old)
    change.write("two", old)
    assert tables.latest() == 0
    assert change.publish() == 1 and rows(tables.read("one")) == rows(old)

    change = tables.change()
    change.write("one", old.withColumn("id", F.col("id") + 10))
    with pytest.raises(Exception, match="made up failure"):  # the second table fails midway
        change.write("two", old.withColumn("name", F.when(F.col("id") == 2, F.raise_error(F.lit("made up failure"))).otherwise("x")))
    assert tables.latest() == 1 and rows(tables.read("one")) == rows(old) == rows(tables.read("two"))


def test_unchanged_parts_stay_as_written(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    data = spark.createDataFrame([(1, "a/b"), (2, "c d"), (3, "c d"), (4, "é=%")], "id long, name string")
    change = tables.change()
    change.write("t", data, part=F.col("name"), notes={"by": "name"})
    change.publish()
    before = files(tmp_path)
    change = tables.change()
    change.write("t", data.filter("name = 'c d'").withColumn("id", -F.col("id")), part=F.col("name"), keep=["a/b", "é=%"])
    change.publish()
    assert before.items() <= files(tmp_path).items()
    assert rows(tables.read("t")) == rows(spark.createDataFrame([(1, "a/b"), (-2, "c d"), (-3, "c d"), (4, "é=%")], "id long, name string"))
    assert rows(tables.read("t", parts=["a/b"])) == [(1, "a/b")]
    assert rows(tables.read("t", version=1)) == rows(data) and tables.contents(1)["t"]["notes"] == {"by": "name"}


def test_one_of_two_rival_changes_is_published(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    first, second = tables.change(), tables.change()
    first.write("t", spark.range(1))
    second.write("t", spark.range(2))
    first.publish()
    with pytest.raises(OvertakenChange):
        second.publish()
    assert tables.read("t").count() == 1 and tables.latest() == 1


@pytest.mark.parametrize(("values", "broken"), [
    ([("a", 1), ("b", None)], None), ([("a", 1), ("a", 2)], "1 rows without"), ([(None, 1)], "1 rows without"),
    ([("a", -1), ("b", -2)], "2 rows with a negative amount"), ([], "1 missing rows")])
def test_checks_are_measured_by_the_job_that_writes(spark, tmp_path, values, broken):
    change = PublishedTables(spark, str(tmp_path)).change()
    data = spark.createDataFrame(values, "id string, amount long")
    checks = Checks(unique=["id"], not_negative=["amount"], filled=True)
    if broken is None:
        change.write("t", data, checks=checks)
        assert change.publish() == 1 and change.tables.read("t").columns == ["id", "amount"]
    else:
        with pytest.raises(BrokenContract, match=broken):
            change.write("t", data, checks=checks)
        assert change.tables.latest() == 0
