"""Give each row the latest row of another table at its time, by key.

Both sides are merged in time order, and every row takes the last value that came before
it. No row meets another, so a key with many rows on both sides costs a sort and not
their product. The time line of a key is cut into slices that are sorted apart; each begins with the
value that held when it began. So a key with a third of all rows is spread over its slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Unit of time in which a key's rows are cut into slices.
SLICE = "month"


def as_of(rows: DataFrame, history: DataFrame, key: str, time: str, value: str, tie: str, slices: str = SLICE) -> DataFrame:
    """Add ``value``: that of the latest row of ``history`` with the same ``key`` that is not later than the row's ``time``.

    ``history`` has ``key``, ``time``, ``value`` and ``tie``, whose greatest value wins at equal times; its rows with a null in the first three are
    ignored. A row without key or time, or before all history, gets null. Repeated rows are all answered.
    """
    known = history.filter(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(value).isNotNull())
    can_match = F.coalesce(F.col(key).isNotNull() & F.col(time).isNotNull(), F.lit(False))
    row = F.struct(*rows.columns)
    none = F.lit(None).cast(rows.select(row).schema[0].dataType)
    order = lambda name, side, tie_: F.struct(F.col(name).alias("at"), F.lit(side).alias("side"), tie_.alias("tie")).alias("_order")
    no_tie = F.lit(None).cast(history.schema[tie].dataType)
    cut = F.date_trunc(slices, F.col(time)).alias("_slice")
    asked = rows.filter(can_match).select(F.col(key).alias("_key"), cut, order(time, 1, no_tie), row.alias("_row"),
                                          F.lit(None).cast(history.schema[value].dataType).alias("_value"))
    told = known.select(F.col(key).alias("_key"), cut, order(time, 0, F.col(tie)), none.alias("_row"), F.col(value).alias("_value"))
    # What holds when a slice begins: a row for each key and slice.
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    held = (asked.select("_key", "_slice", "_order", "_value").union(told.select("_key", "_slice", "_order", "_value"))
            .groupBy("_key", "_slice").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_order"))).alias("_last"))
            .select("_key", "_slice", F.last("_last", ignorenulls=True).over(before).alias("_value")).filter("_value is not null")
            .select("_key", "_slice", F.lit(None).cast(told.schema["_order"].dataType).alias("_order"), none.alias("_row"), "_value"))
    so_far = Window.partitionBy("_key", "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    merged = (asked.union(told).union(held).withColumn("_value", F.last("_value", ignorenulls=True).over(so_far))
              .filter("_row is not null"))
    rest = rows.filter(~can_match).withColumn(value, F.lit(None).cast(history.schema[value].dataType))
    return merged.select("_row.*", F.col("_value").alias(value)).union(rest.select(*rows.columns, value))
