"""Breakdowns of the accounts by agreement. Output size grows with the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from climatally.functions import scopes
from climatally.functions.markers import (
    climate_aid_mnok,
    climate_finance_mnok,
    is_marked,
)
from climatally.functions.sums import sum_ignoring_nulls, strict_sum
from climatally.operators.ranking import top_per_group
from climatally.operators.reshape import unpivot_years
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, store_table
from climatally.workspace import resolve_output_folder

_YEAR_PREFIX = "y"
# Differences beyond this many decimals are floating-point noise caused by summation order.
_RANKING_DECIMALS = 8


def agreement_year_matrix(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write climate aid as a wide table of agreements by year, with a total row.

    `is_total` distinguishes the total row from the row for payments without an agreement.
    """
    year_cols = {f"{_YEAR_PREFIX}{year}": year for year in policy.table_years}
    # One conditional sum per year needs a single shuffle, whereas a pivot would need two.
    agreements = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy) & is_marked() & (col("year") <= policy.last_year))
        .withColumn("aid", climate_aid_mnok(policy))
        .groupBy("agreement_number")
        .agg(
            *(
                strict_sum("aid", col("year") == y).alias(name)
                for name, y in year_cols.items()
            )
        )
    )
    totals = agreements.select(
        *(sum_ignoring_nulls(name).alias(name) for name in year_cols)
    )
    matrix = agreements.select(
        "agreement_number", lit(False).alias("is_total"), *year_cols
    )
    return store_table(
        matrix.unionByName(
            totals.withColumn("is_total", lit(True)), allowMissingColumns=True
        ),
        f"{resolve_output_folder(spark, out_dir)}/agreement_year_matrix",
    )


def agreement_year_panel(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write the agreement matrix and unpivot it into a panel of agreements by report year."""
    return matrix_to_panel(
        agreement_year_matrix(spark, source, out_dir, policy), policy
    )


def matrix_to_panel(matrix: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Unpivot a stored matrix to one row per agreement and report year, keeping null values."""
    agreements = matrix.filter(~col("is_total"))
    panel = unpivot_years(
        agreements, ["agreement_number"], "climate_mnok", _YEAR_PREFIX
    )
    return panel.filter(col("year") >= policy.report_years.start)


def top_climate_agreements(
    spark: SparkSession,
    source: Source,
    policy: Policy = STANDARD_POLICY,
    places: int = 20,
) -> DataFrame:
    """Return each year's top agreements by climate finance, to explain year-over-year changes."""
    finance = climate_finance_mnok(policy)
    # Finance is never negative, so filtering to positive rows does not change the sums.
    agreements = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.finance(policy) & is_marked() & (finance > 0))
        .groupBy("year", "agreement_number")
        .agg(F.sum(finance).alias("finance_mnok"))
    )
    yearly_totals = agreements.groupBy("year").agg(
        F.sum("finance_mnok").alias("year_mnok")
    )
    sort_order = [F.round("finance_mnok", _RANKING_DECIMALS).desc(), "agreement_number"]
    year_share = (col("finance_mnok") / col("year_mnok")).alias("year_share")
    return (
        top_per_group(agreements, ["year"], sort_order, places)
        .join(yearly_totals, "year")
        .select("year", "place", "agreement_number", "finance_mnok", year_share)
    )
