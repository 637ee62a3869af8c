"""Borrower identity: ids that belong to the same person through shared contact details."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.components import connected_components


def contact_keys(stg_borrowers: DataFrame) -> DataFrame:
    """(borrower_id, key) for every non-null phone (digits only) and e-mail (lower case) of any version."""
    b = stg_borrowers.filter(F.col("borrower_id").isNotNull())
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    phones = b.select("borrower_id", F.when(F.length(digits) > 0, F.concat(F.lit("p:"), digits)).alias("key"))
    mails = b.select("borrower_id", F.concat(F.lit("e:"), F.lower(F.col("email"))).alias("key"))
    return reduce(DataFrame.unionByName, [phones, mails]).filter(F.col("key").isNotNull())


def borrower_contact_clusters(stg_borrowers: DataFrame) -> DataFrame:
    """One row per borrower id: its cluster (least id of the component) and the cluster size."""
    nodes = stg_borrowers.filter(F.col("borrower_id").isNotNull()).select(F.col("borrower_id").alias("node"))
    edges = contact_keys(stg_borrowers).select(F.col("borrower_id").alias("node"), "key")
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("borrower_id"),
                                                F.col("component").alias("cluster_id"), "cluster_size")
