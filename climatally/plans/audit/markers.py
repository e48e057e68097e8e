"""Audits of the policy markers, which determine how each payment is weighted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, floor, isnotnull, when

from climatally.functions import scopes
from climatally.functions.markers import (
    MARKERS,
    Weights,
    is_marked,
    is_screened,
    marker_level,
    net_mnok,
)
from climatally.functions.sums import sum_ignoring_nulls
from climatally.operators.sampling import systematic_sample
from climatally.operators.series import previous_value
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table


def marker_change_history(spark: SparkSession, source: Source) -> DataFrame:
    """Find the years in which an agreement's markers differ from its previous year with payments.

    Marker changes affect the totals even when spending is unchanged. Each yearly marker is the
    maximum across the agreement's rows for that year.
    """
    yearly_markers = (
        read_table(spark, source, "aid_ledger")
        .filter(isnotnull("agreement_number") & isnotnull("year"))
        .groupBy("agreement_number", "year")
        .agg(
            *(
                F.max(marker_level(marker)).alias(name)
                for name, marker in MARKERS.items()
            ),
            sum_ignoring_nulls(net_mnok()).alias("net_mnok"),
        )
    )
    partition_cols = ["agreement_number"]
    history = yearly_markers.select(
        *partition_cols,
        "year",
        previous_value("year", partition_cols).alias("previous_year"),
        previous_value("adaptation", partition_cols).alias("previous_adaptation"),
        "adaptation",
        previous_value("mitigation", partition_cols).alias("previous_mitigation"),
        "mitigation",
        "net_mnok",
    )
    return history.filter(
        "adaptation != previous_adaptation OR mitigation != previous_mitigation"
    )


def marker_audit_sample(
    spark: SparkSession,
    source: Source,
    policy: Policy = STANDARD_POLICY,
    draws: int = 100,
) -> DataFrame:
    """Draw a monetary-unit sample of each year's climate-marked payments for auditing.

    Selection is proportional to the amount in NOK, so a large payment can be drawn several times.
    Sampling is deterministic: the same ledger always produces the same sample.
    """
    entries = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy) & is_marked() & (col("disbursed_nok") >= 1))
        .select(
            "year",
            "entry_id",
            "agreement_number",
            floor("disbursed_nok").alias("whole_nok"),
        )
        .distinct()
    )
    return systematic_sample(entries, ["year"], "entry_id", "whole_nok", draws).select(
        "year",
        "draw_no",
        "entry_id",
        "agreement_number",
        "whole_nok",
        col("group_total").alias("year_nok"),
    )


def register_marker_conflicts(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Find agreements whose payment markers differ from those registered at signing.

    `ledger_mnok` is climate aid computed from the payment markers, and `register_mnok` from the
    register's. Where the register has no valid marker, the payment marker is the fallback. Null
    amounts are treated as 0.
    """
    payments = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy))
        .groupBy(
            "agreement_number", *(marker_level(m).alias(m) for m in MARKERS.values())
        )
        .agg(count("*").alias("rows"), sum_ignoring_nulls(net_mnok()).alias("mnok"))
    )
    agreements = read_table(spark, source, "agreements").select(
        "agreement_number",
        *(when(is_screened(m), col(m)).alias(f"signed_{m}") for m in MARKERS.values()),
    )
    register_markers = {
        marker: coalesce(f"signed_{marker}", marker) for marker in MARKERS.values()
    }
    has_conflict = array(*register_markers) != array(*register_markers.values())
    climate_mnok = col("mnok") * Weights(policy.secondary_weight).climate
    return (
        payments.join(agreements, "agreement_number")
        .withColumns(
            {"conflicts": has_conflict, "as_booked": climate_mnok, **register_markers}
        )
        .groupBy("agreement_number")
        .agg(
            F.sum("rows").alias("payment_count"),
            sum_ignoring_nulls("rows", col("conflicts")).alias("conflict_count"),
            F.sum("as_booked").alias("ledger_mnok"),
            F.sum(climate_mnok).alias("register_mnok"),
        )
        .filter(col("conflict_count") > 0)
        .withColumn("difference_mnok", col("ledger_mnok") - col("register_mnok"))
    )
