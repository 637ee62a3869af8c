"""CSV files cut into many splits give the records that a reader of whole files finds. All values are made up."""

from __future__ import annotations

import csv
import io
import random

from arrears.sources.raw import RAW_COLUMNS, read_raw_csv
from arrears.sources.records import csv_records

TABLE = "raw_campaigns"


def _file(rng: random.Random, rows: int, end: str) -> tuple[str, list[list[str]]]:
    names = RAW_COLUMNS[TABLE]
    value = lambda: "".join(rng.choice(['a', 'é', ' ', ',', '"', '\n', '\\', '"\n"', 'plain text']) for _ in range(rng.choice([0, 1, 2, 9])))
    data = [[f"C{i}", *[value() if rng.random() < 0.3 else "x" for _ in names[1:]]] for i in range(rows)]
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([names, *data])
    return out.getvalue(), data


def test_many_splits_give_whole_records(spark, tmp_path):
    rng, want = random.Random(11), []
    for name, rows, end in (("a.csv", 700, "\n"), ("b.csv", 0, "\n"), ("c.csv", 300, "\r\n"), ("d.csv", 1, "\n")):
        text, data = _file(rng, rows, end)
        (tmp_path / name).write_bytes(text.encode())
        want += data
    (tmp_path / "e.csv").write_text(",".join(RAW_COLUMNS[TABLE]) + "\n\nC1,long,\"" + "line\n" * 3000 + "\",,,,\nC2,,,,,,", encoding="utf-8")
    want += [["C1", "long", "line\n" * 3000, "", "", "", ""], ["C2", *[""] * 6]]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        rows = read_raw_csv(spark, str(tmp_path), TABLE).orderBy("_row_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [[r[c] or "" for c in RAW_COLUMNS[TABLE]] for r in rows] == want
    assert len({r._row_id for r in rows}) == len(rows)


def test_splits_without_quotes_are_not_shuffled_by_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h1,h2\n" + "a,b\n" * 50, encoding="utf-8")
    assert [r.record for r in csv_records(spark, str(tmp_path)).collect()] == ["a,b"] * 50
    (tmp_path / "a.csv").write_text("", encoding="utf-8")
    assert csv_records(spark, str(tmp_path)).collect() == []
