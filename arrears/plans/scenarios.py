"""Investment scenarios: annualised clean recovery and the return of a fixed investment at assumed lifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVESTMENT_RUPEES = 100_000_000

# Scenario name, assumed incremental lift on annual recovery, and its stated assumption and confidence.
LIFT_SCENARIOS = [
    ("Downside", 0.03, "Lift at the low end of what a same-account cohort supports", "LOW"),
    ("Base", 0.05, "Lift between the cohort change and the targeted-population change", "MEDIUM"),
    ("Upside", 0.07, "Lift close to the headline change, which mixes portfolio effects", "LOW"),
]


def scenario_table(spark: SparkSession, scenarios=LIFT_SCENARIOS) -> DataFrame:
    schema = T.StructType([T.StructField("scenario", T.StringType()), T.StructField("assumed_incremental_lift",
                                                                                     T.DoubleType()),
                           T.StructField("key_assumption", T.StringType()), T.StructField("confidence", T.StringType()),
                           T.StructField("_order", T.IntegerType())])
    return spark.createDataFrame([(s, lift, k, c, i) for i, (s, lift, k, c) in enumerate(scenarios)], schema)


def investment_scenarios(kpis: DataFrame, investment: int = INVESTMENT_RUPEES, scenarios=LIFT_SCENARIOS) -> DataFrame:
    """Baseline over complete months crossed with the lift scenarios; ROI and break-even months."""
    base = (kpis.filter(F.col("is_complete_month") == 1)
            .agg(F.count(F.lit(1)).alias("complete_month_count"),
                 F.sum("clean_successful_recovery").cast("decimal(38,2)").alias("observed_recovery")))
    base = base.withColumn("annualized_recovery",
                           F.when(F.col("complete_month_count") > 0,
                                  F.col("observed_recovery").cast("double")
                                  / F.col("complete_month_count").cast("double") * 12.0))
    inv = F.lit(float(investment))
    incr = F.col("annualized_recovery") * F.col("assumed_incremental_lift")
    j = base.crossJoin(F.broadcast(scenario_table(kpis.sparkSession, scenarios)))
    return (j.select(
        "scenario", "complete_month_count", "observed_recovery", "annualized_recovery",
        F.lit(investment).cast("decimal(18,2)").alias("investment_rupees"), "assumed_incremental_lift",
        incr.alias("annual_incremental_recovery"), ((incr - inv) / inv).alias("first_year_gross_recovery_roi"),
        F.when(incr != 0, inv / (incr / 12.0)).alias("gross_break_even_months"), "key_assumption", "confidence",
        "_order")
        .orderBy("_order").drop("_order"))
