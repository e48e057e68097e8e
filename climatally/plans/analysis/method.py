"""Sensitivity of the figures to methodology: net vs. gross, secondary weight and marker overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
)

from climatally.functions import scopes
from climatally.functions.markers import (
    Weights,
    climate_type,
    gross_mnok,
    is_marked,
    net_mnok,
)
from climatally.functions.sums import (
    add_ignoring_nulls,
    sum_ignoring_nulls,
    settle,
    strict_sum,
)
from climatally.plans.tables import accounts
from climatally.plans.tables.sheets import AID_CHANNELS, FINANCE_CHANNELS
from climatally.policy import CROSS_CUTTING, STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table


def aid_to_finance_bridge(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Show, year by year, the stages from net earmarked climate aid to gross climate finance.

    Capital for the climate portfolio is taken out, repayments stop counting, and the fund's own
    investments come in. Missing amounts count as 0, so that every stage has a figure.
    """
    is_aid = scopes.aid(policy)
    is_aid_finance = scopes.aid_finance(policy)
    is_fund = scopes.fund_finance(policy)
    weight = Weights(policy.secondary_weight).climate
    net = net_mnok() * weight
    gross = gross_mnok() * weight
    return (
        read_table(spark, source, "aid_ledger")
        .filter(is_aid | is_fund)
        .groupBy("year")
        .agg(
            sum_ignoring_nulls(net, is_aid).alias("net_mnok"),
            sum_ignoring_nulls(net, is_aid_finance).alias("kept_net_mnok"),
            sum_ignoring_nulls(gross, is_aid_finance).alias("kept_gross_mnok"),
            sum_ignoring_nulls(gross, is_aid_finance | is_fund).alias("finance_mnok"),
        )
    )


def gross_imputed_climate_finance(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Show total climate finance by year as delivered, and as it would be if it were wholly gross.

    The delivered total takes its imputed channel net, so repayments of core support lower it.
    """
    series_names = [*FINANCE_CHANNELS.terms, "imputed_finance"]
    earmarked, fund, imputed_net, imputed_gross = map(settle, series_names)
    return (
        accounts.yearly_accounts(spark, source, series_names, policy)
        .filter(coalesce(*series_names).isNotNull())
        .select(
            "year",
            imputed_net.alias("imputed_net_mnok"),
            imputed_gross.alias("imputed_gross_mnok"),
            add_ignoring_nulls(earmarked, fund, imputed_net).alias(
                "delivered_total_mnok"
            ),
            add_ignoring_nulls(earmarked, fund, imputed_gross).alias(
                "gross_total_mnok"
            ),
        )
    )


def marker_weight_sensitivity(
    spark: SparkSession,
    source: Source,
    policy: Policy = STANDARD_POLICY,
    percentages: Sequence[int] = (0, 30, 40, 50, 100),
) -> DataFrame:
    """Compute total climate aid for each secondary-objective weight in `percentages`.

    Each donor chooses its own weight, so totals are only comparable at the same weight. Weights
    are applied to the pre-aggregated ledger, so all scenarios share a single scan.
    """
    series = accounts.required_series(AID_CHANNELS.terms)
    scenarios = accounts.aggregate_ledger(spark, source, series, policy).withColumn(
        "secondary_pct", explode(array_distinct(lit(list(percentages))))
    )
    group_cols = ["secondary_pct"]
    sums = accounts.yearly_sums(
        scenarios, series, Weights(col("secondary_pct") / 100), group_cols
    )
    earmarked, capital, imputed = map(settle, AID_CHANNELS.terms)
    return (
        accounts.with_climate_capital(sums, group_cols)
        .filter(coalesce(*AID_CHANNELS.terms).isNotNull())
        .select(
            *group_cols,
            "year",
            earmarked.alias("earmarked_mnok"),
            capital.alias("capitalisation_mnok"),
            add_ignoring_nulls(earmarked, capital, imputed).alias("total_mnok"),
        )
    )


def sector_marker_overlap(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Measure double counting in the sum of adaptation and mitigation aid, by sector and year."""
    net = net_mnok()
    weights = Weights(policy.secondary_weight)
    overlap_weight = least(weights.adaptation, weights.mitigation)
    return (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy) & is_marked())
        .groupBy("sector", "year")
        .agg(
            count("*").alias("row_count"),
            count_if(climate_type() == CROSS_CUTTING).alias("both_count"),
            strict_sum(net * weights.adaptation).alias("adaptation_mnok"),
            strict_sum(net * weights.mitigation).alias("mitigation_mnok"),
            strict_sum(net * weights.climate).alias("climate_mnok"),
            strict_sum(net * overlap_weight).alias("overlap_mnok"),
        )
    )
