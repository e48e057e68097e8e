"""Yearly totals of earmarked climate aid, as corrections and late bookings revise them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, lit, month, year

from climatally.functions import scopes
from climatally.functions.markers import climate_aid_mnok
from climatally.functions.sums import as_tally, sum_ignoring_nulls, settle
from climatally.operators.exact_sums import exact_sums
from climatally.plans.revisions.corrections import (
    apply_corrections,
    get_latest_corrections,
    is_in_years,
    get_affected_years,
)
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table
from climatally.sources.versions import VersionedTable
from climatally.workspace import materialise, resolve_output_folder


def refresh_changed_years(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write the ledger's yearly totals, then recompute only the years affected by corrections."""
    totals_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/yearly_totals", by_year=True
    )
    ledger = read_table(spark, source, "aid_ledger")
    totals_table.replace(yearly_totals(ledger, policy))
    return refresh_totals(
        totals_table, ledger, read_table(spark, source, "ledger_corrections"), policy
    )


def refresh_totals(
    totals_table: VersionedTable,
    ledger: DataFrame,
    corrections: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Incrementally refresh the stored totals of `ledger` with `corrections` and return them.

    Only the affected years are recomputed, overwritten and flagged as `refreshed`. A year with no
    remaining rows is deleted from the table.
    """
    latest_corrections = materialise(get_latest_corrections(corrections))
    affected_years = get_affected_years(ledger, latest_corrections)
    corrected_df = apply_corrections(
        ledger.filter(is_in_years(affected_years)), latest_corrections
    )
    totals_table.replace_years(yearly_totals(corrected_df, policy), affected_years)
    is_refreshed = col("version") == totals_table.version
    return (
        totals_table.read_with_versions()
        .withColumn("refreshed", is_refreshed)
        .drop("version")
    )


def yearly_totals(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the aid row count and total climate aid for each year.

    The sums are exact, so an incremental refresh is bit-identical to a full rebuild.
    """
    measures = {"row_count": lit(1), "climate_mnok": as_tally(climate_aid_mnok(policy))}
    sums = exact_sums(
        ledger.filter(scopes.aid(policy)), ["year"], measures, few_groups=True
    )
    return sums.withColumns(
        {
            "row_count": col("row_count").cast("long"),
            "climate_mnok": settle("climate_mnok"),
        }
    )


def climate_aid_vintages(
    spark: SparkSession,
    source: Source,
    policy: Policy = STANDARD_POLICY,
    months_after: Sequence[int] = (0, 3, 6, 12, 24),
) -> DataFrame:
    """Return each year's climate aid as booked at each `months_after` cutoff after year end.

    This indicates how reliable early figures are. Rows with a null booking timestamp count only
    towards the final figure.
    """
    months_late = (year("booked_at") - col("year").cast("long") - 1) * 12 + month(
        "booked_at"
    )
    is_booked_by_cutoff = col("months_late") <= col("months_after")
    return (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy))
        .groupBy("year", months_late.alias("months_late"))
        .agg(count("*").alias("rows"), F.sum(climate_aid_mnok(policy)).alias("mnok"))
        .withColumn("months_after", explode(array_distinct(lit(list(months_after)))))
        .groupBy("year", "months_after")
        .agg(
            sum_ignoring_nulls("rows", is_booked_by_cutoff).alias("known_rows"),
            sum_ignoring_nulls("mnok", is_booked_by_cutoff).alias("known_mnok"),
            sum_ignoring_nulls("mnok").alias("final_mnok"),
        )
    )
