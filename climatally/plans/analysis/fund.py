"""Breakdowns of the investment fund by portfolio and investee."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from climatally.functions import scopes
from climatally.functions.markers import Weights, gross_mnok
from climatally.functions.sums import strict_sum
from climatally.operators.series import previous_value, two_year_share
from climatally.plans.tables.accounts import with_portfolio
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table


def fund_portfolio_split(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Assign each of the fund's agreements to the ordinary or the climate portfolio, by year."""
    portfolio = when(col("in_climate_portfolio"), "climate").otherwise("ordinary")
    return _aggregate_investments(spark, source, policy).select(
        "agreement_number",
        "year",
        portfolio.alias("portfolio"),
        "gross_mnok",
        "mitigation_mnok",
    )


def fund_share_by_investee(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the two-year mitigation share for each investee in the ordinary portfolio."""
    keys = ["agreement_partner"]
    yearly_totals = (
        _aggregate_investments(spark, source, policy, keys)
        .filter(~col("in_climate_portfolio"))
        .groupBy(*keys, "year")
        .agg(
            strict_sum("gross_mnok").alias("total_mnok"),
            strict_sum("mitigation_mnok").alias("mitigation_mnok"),
        )
    )
    return yearly_totals.withColumns(
        {
            "previous_year": previous_value("year", keys),
            "share_2yr": two_year_share(
                col("mitigation_mnok"), col("total_mnok"), keys
            ),
        }
    )


def _aggregate_investments(
    spark: SparkSession, source: Source, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Sum investments by agreement and year before joining the potentially large portfolio list."""
    gross = gross_mnok()
    weights = Weights(policy.secondary_weight)
    totals = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.fund_investment(policy))
        .groupBy(*by, "agreement_number", "year")
        .agg(
            strict_sum(gross).alias("gross_mnok"),
            strict_sum(gross * weights.mitigation).alias("mitigation_mnok"),
        )
    )
    return with_portfolio(
        totals, read_table(spark, source, "climate_fund_agreements"), policy
    )
