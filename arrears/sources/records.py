"""Find the records of CSV files that are read in splits.

A line break inside quotes does not end a record, so a split cannot tell from its
own text whether it starts inside a value. It can tell whether it changes that:
a line with an odd number of quotes opens a value that goes on in the next line, or ends
such a value. So each split counts its odd lines, the counts of the splits before it
give its state at the start, and every line learns how many odd lines precede it. An even number
before an even line means that the line is a record by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.operators.storage import written


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` (its text) and ``place`` (files by name, then lines; unique, with gaps) of all records below the headers.

    ``path`` is a file or a folder of files, each with a header. Values with line breaks or quotes are quoted, and
    quotes in them doubled. Empty lines are no records. An open quote at the end of a file ends with it.
    """
    value = F.col("value")
    odd = (F.length(value) - F.length(F.replace(value, F.lit('"')))) % 2
    # Written once, since a later scan may be split in another way.
    lines = written(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("nr"), value, odd.cast("int").alias("odd")), "csv-lines")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = written(lines.groupBy("file", "start").agg(F.sum("odd").alias("odds"), F.min("nr").alias("first"))
                     .withColumn("odds_before", F.coalesce(F.sum("odds").over(before), F.lit(0)))
                     .withColumn("header", F.when(F.row_number().over(Window.partitionBy("file").orderBy("start")) == 1, F.col("first")))
                     .withColumn("nth", F.row_number().over(Window.orderBy("file", "start")).cast("long")),
                     "csv-splits")  # a row for each split
    placed = lines.join(splits.drop("first"), ["file", "start"])
    place = (F.shiftleft("nth", 33) + F.col("nr").bitwiseAND(F.lit((1 << 33) - 1))).alias("place")
    is_header = F.coalesce(F.col("nr") == F.col("header"), F.lit(False))
    # Most splits hold no odd line and need no order.
    plain = placed.filter((F.col("odds") == 0) & (F.col("odds_before") % 2 == 0) & ~is_header).select(place, "value")
    inside = Window.partitionBy("file", "start").orderBy("nr").rowsBetween(Window.unboundedPreceding, -1)
    mixed = (placed.filter((F.col("odds") > 0) | (F.col("odds_before") % 2 == 1))
             .withColumn("seen", F.col("odds_before") + F.coalesce(F.sum("odd").over(inside), F.lit(0))))
    whole = (F.col("odd") == 0) & (F.col("seen") % 2 == 0)
    joined = (mixed.filter(~whole).groupBy("file", F.floor(F.col("seen") / 2).alias("_record"))
              .agg(F.array_sort(F.collect_list(F.struct(place, "value"))).alias("parts"), F.max(is_header).alias("_header"))  # of one record
              .filter("not _header").select(F.col("parts")[0]["place"].alias("place"), F.array_join("parts.value", "\n").alias("value")))
    records = plain.union(mixed.filter(whole & ~is_header).select(place, "value")).union(joined)
    return records.select("place", F.regexp_replace("value", "\r$", "").alias("record")).filter(F.length("record") > 0)
