"""Mix the sources of a corpus to target weights by weighted sampling.

Each source gets a budget of words. Whole epochs of the source come first; the
rest of the budget is a weighted sample without replacement after Efraimidis
and Spirakis: every document draws an exponential waiting time divided by its
quality weight, and the documents with the shortest times are taken until their
running sum of words reaches the rest of the budget.

The sample is fixed by one number per source, the longest waiting time that is
still taken. A document's share therefore follows from its own row and the
small table of sources, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.ordering import running_totals
from arrears.llm.tables import uniform, word_count, written

#: Weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the mix, as a share of the words of all documents.
MIX_SHARE = 1.5
#: No document is taken more often than this.
MOST_EPOCHS = 2


def quality_weight(text: Column) -> Column:
    """From 1 for plain prose down to 0.25 for text that is full of symbols."""
    length = F.greatest(F.length(text), F.lit(1))
    symbols = length - F.length(F.translate(text, "#*$%&|<>{}\\~^", ""))
    return F.greatest(F.lit(0.25), F.coalesce(F.lit(1.0) - F.lit(5.0) * symbols / length, F.lit(1.0)))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """Add source group, size and waiting time; null sources sort last."""
    name = F.col("source").cast("string")
    draw = uniform(seed, F.col("doc_id").cast("string"))
    return docs.withColumns({
        "_group": F.when(name.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), name)),
        "_size": word_count(F.col("text")),
        "_wait": -F.log(draw) / quality_weight(F.col("text"))})


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share=MIX_SHARE, most=MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: ``_group``, ``source_size``, ``target``.

    Sources share ``share`` times all words by weight, but none gives more than
    ``most`` times its own; what a full source leaves is shared among the others
    by weight. That ends at ``target = min(limit, level * weight)`` with one
    common level, which running sums over the sources, ordered by
    limit / weight, give directly.
    """
    everything = Window.partitionBy()
    upto = Window.orderBy("_ratio", "_group").rowsBetween(Window.unboundedPreceding, 0)
    number = F.row_number().over(Window.orderBy("_group")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    full = F.col("_limits") + F.col("_ratio") * (F.col("_all_weights") - F.col("_weights")) <= F.col("_budget")
    level = (F.col("_budget") - F.col("_full_limits")) / F.col("_open_weights")
    return (sizes.withColumn("_weight", weight)
            .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
            .withColumns({"_limits": F.sum("_limit").over(upto), "_weights": F.sum("_weight").over(upto),
                          "_all_weights": F.sum("_weight").over(everything),
                          "_budget": F.sum("source_size").over(everything) * F.lit(float(share))})
            .withColumn("_full", full)
            .withColumns({"_full_limits": F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything),
                          "_open_weights": F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)})
            .select("_group", "source_size",
                    F.when(F.col("_full"), F.col("_limit")).otherwise(level * F.col("_weight")).alias("target")))


def plan_mix(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """One row per source: ``_group``, ``source_size``, ``target``, ``epochs``
    (whole passes) and ``last_wait`` (longest waiting time sampled; null: none)."""
    keyed = written(_keyed(docs.select("doc_id", "source", "text"), seed)
                    .select("_group", "_size", "_wait", F.col("doc_id").cast("string").alias("_id")), "mix-keys")
    sizes = keyed.groupBy("_group").agg(F.sum("_size").alias("source_size"))
    plan = written(source_targets(sizes, **targets).withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int")), "mix-plan")
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    taken = (running_totals(keyed, "_group", ["_wait", "_id"], {"_before": "_size"})
             .join(plan, "_group").filter(F.col("_before") + F.col("_size") / 2 <= rest)
             .groupBy("_group").agg(F.max("_wait").alias("last_wait")))
    return plan.join(taken, "_group", "left")


def mix_sources(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; the result has all its
    columns and ``size`` (words), ``source_size``, ``target`` and ``copies``
    (0 to ``most``). Columns of ``docs`` with these names are replaced.
    A null source is a source of its own, sorted last; a null or empty text has
    size 0 and is in as many epochs as its source. Repeated rows draw the same
    waiting time and share their fate. The sample ends at the document that
    brings it closest to the budget, so a source misses its target by half a
    document at most. The same rows and seed give the same mix.
    """
    plan = written(plan_mix(docs, seed, **targets), "mix-sources")
    clean = docs.drop("size", "source_size", "target", "copies")
    sampled = F.coalesce(F.col("_wait") <= F.col("last_wait"), F.lit(False)).cast("int")
    return (_keyed(clean, seed).join(plan, "_group")
            .withColumns({"copies": F.col("epochs") + sampled, "size": F.col("_size")})
            .drop("_group", "_size", "_wait", "epochs", "last_wait"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
