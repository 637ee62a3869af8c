"""Connected components of ids linked through shared attribute values.

Ids and attribute values form a bipartite graph (id - value). Each round,
every value takes the least label among its ids, then every id takes the
least label among its values; then every id jumps to the label of its label
(labels are ids of the same component, so the jump stays inside it and
halves long chains). Rounds repeat until no label changes, with no round
limit, so every id of a component ends on its least id however long its
chains are. The steps are grouped ``min`` aggregations and equi-joins,
which combine map-side, so a value shared by a huge number of
ids (a hot key) still ships one partial minimum per task; the join of labels
back to edges is a skew-split shuffle join under adaptive execution. No pair
of ids is ever materialised.

Each round checks for convergence with one count and cuts lineage by
writing its labels as parquet under the session's checkpoint folder and reading them back. A written table also carries its real size, whereas a
checkpointed plan keeps the size estimate of the joins that built it, which
grows with every round.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.storage import new_folder


class _Rounds:
    """Where the rounds of one run write their tables (a fresh folder per run).

    The rounds need the session's shared checkpoint folder: only a written
    table cuts both the lineage and the size estimate of the round.
    """

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.folder = new_folder(self.spark, "components")
        self.n = 0

    def cut(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = os.path.join(self.folder, f"step-{self.n:04d}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the least node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``key`` (attribute
    value). Returns ``node``, ``component``.
    """
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).filter(
        F.col("n").isNotNull() & F.col("k").isNotNull()).distinct()
    rounds = _Rounds(edges)
    e = rounds.cut(e)
    labels = rounds.cut(nodes.select(F.col(node).alias("n")).filter(F.col("n").isNotNull()).distinct()
                  .withColumn("label", F.col("n")))
    while True:
        key_min = (e.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl")))
        via = e.join(key_min, "k").groupBy("n").agg(F.min("kl").alias("vl"))
        spread = (labels.join(via, "n", "left")
                  .select("n", F.col("label").alias("_old"),
                          F.least(F.col("label"), F.coalesce(F.col("vl"), F.col("label"))).alias("label")))
        parent = spread.select(F.col("n").alias("label"), F.col("label").alias("_jump"))
        new = (spread.join(parent, "label", "left")
               .select("n", F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"),
                       "_old"))
        new = rounds.cut(new.withColumn("_changed", F.col("label") < F.col("_old")).drop("_old"))
        changed = new.filter(F.col("_changed")).limit(1).count()
        labels = new.drop("_changed")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
