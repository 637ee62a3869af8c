"""Running totals over sorted groups of any size.

A window over a whole group sorts the group in one task. Here Spark's range
partitioning first cuts the rows, ordered by group and key, into slices of
about equal size; windows run within a slice, and the totals of the slices
before it are added. A group that holds a third of all rows is then spread
over a third of the slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.tables import written


def running_totals(rows: DataFrame, group: str, order: list[str], amounts: dict[str, str]) -> DataFrame:
    """Add, for each ``{total: amount}``, the sum of ``amount`` over the rows of
    the same group that sort before this one.

    ``group`` must not be null. Rows that tie in all of ``order`` are taken in
    any order, so ``order`` should end in a key. ``rows`` is read twice (once
    to find the slices): pass a written table when it is costly to make.
    """
    sliced = written(rows.repartitionByRange(group, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    slices = (sliced.groupBy(group, "_slice").agg(*[F.sum(a).alias(f"_sum_{t}") for t, a in amounts.items()])
              .select(group, "_slice", *[F.coalesce(F.sum(f"_sum_{t}").over(before), F.lit(0)).alias(f"_before_{t}")
                                         for t in amounts]))
    return (sliced.withColumns({t: F.coalesce(F.sum(a).over(inside), F.lit(0)) for t, a in amounts.items()})
            .join(slices, [group, "_slice"])
            .withColumns({t: F.col(t) + F.col(f"_before_{t}") for t in amounts})
            .drop("_slice", *[f"_before_{t}" for t in amounts]))
