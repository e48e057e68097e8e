"""Why earmarked climate aid changed from one year to the next."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, when

from climatally.functions import scopes
from climatally.functions.labels import first_matching_label
from climatally.functions.markers import Weights, net_mnok
from climatally.functions.sums import sum_ignoring_nulls
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table


def climate_aid_change_breakdown(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Split each year's change in earmarked climate aid by what happened to the agreements.

    An agreement that is marked in the year or the one before has 'started' or 'ended' if it has
    payments in only one of the two, was 're_marked' if its highest weight changed, and otherwise
    'continued'. The changes add up to the year's change, with missing amounts counted as 0.
    Every year after the first of the tables is covered, up to the ledger's latest year with aid.
    """
    weight = Weights(policy.secondary_weight).climate
    yearly_totals = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy))
        .groupBy("agreement_number", col("year").alias("paid_in"))
        .agg(
            F.max(weight).alias("weight"),
            sum_ignoring_nulls(net_mnok() * weight).alias("mnok"),
        )
    )

    # Each agreement-year is used twice: once as the current year and once as the previous year.
    is_current = col("paid_in") == col("year")
    comparisons = (
        yearly_totals.withColumn("year", explode(array("paid_in", col("paid_in") + 1)))
        .filter(col("year") > policy.first_year)
        .groupBy("agreement_number", "year")
        .agg(
            F.max(when(~is_current, col("weight"))).alias("weight_before"),
            F.max(when(is_current, col("weight"))).alias("weight_now"),
            sum_ignoring_nulls("mnok", ~is_current).alias("previous_mnok"),
            sum_ignoring_nulls("mnok", is_current).alias("current_mnok"),
        )
    )

    prev_weight = col("weight_before")
    curr_weight = col("weight_now")
    cause = first_matching_label(
        {
            "started": prev_weight.isNull(),
            "ended": curr_weight.isNull(),
            "re_marked": prev_weight != curr_weight,
        }
    )
    is_marked = (greatest(prev_weight, curr_weight) > 0).alias("is_marked")
    causes = comparisons.groupBy(
        "year", cause.otherwise("continued").alias("cause"), is_marked
    ).agg(
        count("*").alias("agreement_count"),
        F.sum("previous_mnok").alias("previous_mnok"),
        F.sum("current_mnok").alias("current_mnok"),
    )
    # At most eight rows per year remain, so a single-partition window is safe.
    latest_year = F.max(when(col("cause") != "ended", col("year"))).over(
        Window.partitionBy()
    )
    return (
        causes.withColumn("has_begun", col("year") <= latest_year)
        .filter("is_marked AND has_begun")
        .drop("is_marked", "has_begun")
        .withColumn("change_mnok", col("current_mnok") - col("previous_mnok"))
    )
