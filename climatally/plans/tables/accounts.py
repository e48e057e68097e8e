"""Yearly accounts: all aggregates needed by the output tables, computed in one ledger scan.

The ledger is pre-aggregated to one row per year, marker pair and combination of scope predicates
(traits). The agreement number is kept only on rows that need an agreement list lookup, and the
partner only on core contributions. Lists, shares and weights are applied after aggregation, so no
raw ledger row is shuffled or joined. This also avoids data skew: an agreement that covers a third
of the ledger costs no more than any other.

The accounts have one row per year and one column per series. Each column is a tally (see
`climatally.functions.sums`): null for a year with no rows, NaN if an amount is missing. Both
aggregation stages sum integers, so results are bit-identical regardless of the ledger's row order
or partitioning.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from climatally.functions import scopes
from climatally.functions.markers import (
    MARKERS,
    NOK_PER_MNOK,
    Weights,
    climate_type,
    gross_mnok,
    marker_level,
    net_mnok,
)
from climatally.functions.sums import as_tally, settle
from climatally.operators.exact_sums import (
    Amounts,
    exact_sums,
    open_subtotals,
    subtotals,
)
from climatally.operators.joins import flag_members, join_null_safe
from climatally.operators.series import two_year_share
from climatally.policy import (
    ADAPTATION,
    CROSS_CUTTING,
    MITIGATION,
    STANDARD_POLICY,
    Policy,
)
from climatally.sources.schemas import SHARE_KEY
from climatally.sources.tables import Source, read_table


@dataclass(frozen=True)
class Series:
    """Definition of a yearly sum, in millions.

    Attributes:
        scope: The filter that selects the ledger rows to include.
        amount: The key in `AMOUNTS` to sum. A missing amount makes the year's total missing.
        weight: The marker weight to multiply the amount by: adaptation, mitigation or climate.
        climate_type: Optional climate type to filter on.
        listed_as: Optional flag to filter on, derived from the manually maintained agreement lists.
        is_imputed: Whether to multiply the amount by the partner's climate share. If so, payments
            with a missing amount or share are skipped.
        is_divisor: Whether offsetting net amounts must sum to exactly 0.
    """

    scope: scopes.Scope
    amount: str
    weight: str | None = None
    climate_type: str | None = None
    listed_as: str | None = None
    is_imputed: bool = False
    is_divisor: bool = False


# Row-level amounts in millions. Imputation uses the net amount as booked in NOK.
AMOUNTS: dict[str, Callable[[], Column]] = {
    "net": net_mnok,
    "gross": gross_mnok,
    "booked": lambda: col("disbursed_nok") / NOK_PER_MNOK,
}

SERIES = {
    "climate_aid": Series(scopes.aid, "net", "climate"),
    "adaptation_aid": Series(scopes.aid, "net", "adaptation"),
    "mitigation_aid": Series(scopes.aid, "net", "mitigation"),
    "adaptation_only_aid": Series(scopes.aid, "net", "climate", ADAPTATION),
    "mitigation_only_aid": Series(scopes.aid, "net", "climate", MITIGATION),
    "cross_cutting_aid": Series(scopes.aid, "net", "climate", CROSS_CUTTING),
    "all_earmarked_aid": Series(scopes.earmarked_aid, "net", is_divisor=True),
    "imputed_aid": Series(scopes.core_aid, "booked", is_imputed=True),
    "imputed_finance": Series(scopes.core_aid, "gross", is_imputed=True),
    "earmarked_finance": Series(scopes.aid_finance, "gross", "climate"),
    "fund_climate_finance": Series(scopes.fund_finance, "gross", "climate"),
    "adaptation_finance": Series(scopes.finance, "gross", "adaptation"),
    "mitigation_finance": Series(scopes.finance, "gross", "mitigation"),
    "adaptation_only_finance": Series(scopes.finance, "gross", "climate", ADAPTATION),
    "mitigation_only_finance": Series(scopes.finance, "gross", "climate", MITIGATION),
    "cross_cutting_finance": Series(scopes.finance, "gross", "climate", CROSS_CUTTING),
    "fund_total": Series(
        scopes.fund_investment, "gross", listed_as="ordinary_investment"
    ),
    "fund_mitigation": Series(
        scopes.fund_investment, "gross", "mitigation", listed_as="ordinary_investment"
    ),
    "fund_capitalisation": Series(
        scopes.fund_capital, "net", listed_as="ordinary_capital"
    ),
}

# These two are derived from the three fund series rather than summed: see `with_climate_capital`.
FUND_SHARE = "fund_share"
CLIMATE_CAPITAL = "climate_capital"
_FUND_SERIES = ("fund_total", "fund_mitigation", "fund_capitalisation")

ALL_ACCOUNTS = (*SERIES, FUND_SHARE, CLIMATE_CAPITAL)


def yearly_accounts(
    spark: SparkSession,
    source: Source,
    wanted: Collection[str] = ALL_ACCOUNTS,
    policy: Policy = STANDARD_POLICY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the `wanted` accounts by year, reading only the required tables and columns.

    `by` lists additional ledger columns to group by, such as agency or donor. Each group's
    accounts are computed independently, as if it were a separate ledger.
    """
    series_names = required_series(wanted)
    aggregated_df = aggregate_ledger(spark, source, series_names, policy, by)
    sums = yearly_sums(
        aggregated_df, series_names, Weights(policy.secondary_weight), by
    )
    return sums if SERIES.keys() >= set(wanted) else with_climate_capital(sums, by)


def required_series(wanted: Collection[str]) -> list[str]:
    """Return the names of the series needed to compute the `wanted` accounts."""
    unknown_accounts = set(wanted).difference(ALL_ACCOUNTS)
    if unknown_accounts:
        raise ValueError(f"unknown accounts: {', '.join(sorted(unknown_accounts))}")
    fund_series = (
        _FUND_SERIES if FUND_SHARE in wanted or CLIMATE_CAPITAL in wanted else ()
    )
    return [name for name in SERIES if name in wanted or name in fund_series]


def required_amounts(series_names: Sequence[str]) -> list[str]:
    """Return the `AMOUNTS` keys used by the given series."""
    return [
        name for name in AMOUNTS if any(SERIES[s].amount == name for s in series_names)
    ]


def aggregate_ledger(
    spark: SparkSession,
    source: Source,
    series_names: Sequence[str],
    policy: Policy,
    by: Sequence[str] = (),
    condense: Callable[[DataFrame, dict[str, Column], Amounts], DataFrame] = subtotals,
) -> DataFrame:
    """Aggregate the ledger to the grain the series need, then join agreement lists and shares.

    Each scope predicate is evaluated once per row and stored in a boolean column of the same name.
    The predicates are combined into each series' scope only after aggregation.
    """
    specs = [SERIES[name] for name in series_names]
    predicates = dict.fromkeys(pred for spec in specs for pred in spec.scope.traits)
    common_scope = scopes.Scope(
        *(p for p in predicates if all(p in spec.scope.traits for spec in specs))
    )
    needs_lists = any(spec.listed_as for spec in specs)
    needs_shares = any(spec.is_imputed for spec in specs)

    group_keys = {"year": col("year")}
    group_keys |= {
        pred.__name__: coalesce(pred(policy), lit(False)) for pred in predicates
    }
    group_keys |= {marker: marker_level(marker) for marker in MARKERS.values()}
    if needs_lists:
        is_portfolio_candidate = scopes.fund_flow(policy) & portfolio_years(policy)
        may_be_listed = is_portfolio_candidate | scopes.fund_is_partner(policy)
        group_keys["agreement_number"] = when(may_be_listed, col("agreement_number"))
    if needs_shares:
        is_core = scopes.core_assistance(policy)
        group_keys["agreement_partner"] = when(is_core, col("agreement_partner"))
    group_keys |= {name: col(name) for name in by}

    amounts = {
        name: as_tally(AMOUNTS[name]()) for name in required_amounts(series_names)
    }
    ledger = read_table(spark, source, "aid_ledger")
    aggregated_df = condense(ledger.filter(common_scope(policy)), group_keys, amounts)
    if needs_lists:
        aggregated_df = _with_list_flags(spark, source, aggregated_df, policy)
    if needs_shares:
        shares = read_table(spark, source, "imputed_shares")
        aggregated_df = join_null_safe(aggregated_df, shares, SHARE_KEY, "left")
    return aggregated_df


def aggregate_ledger_partials(
    spark: SparkSession, source: Source, series_names: Sequence[str], policy: Policy
) -> DataFrame:
    """Return `aggregate_ledger` as partial aggregates that merge losslessly with later entries.

    The agreement and partner columns are dropped once lists and shares are joined, so the merged
    result grows with the number of years and shares rather than with the size of the ledger.
    """
    partials = aggregate_ledger(
        spark, source, series_names, policy, condense=open_subtotals
    )
    return partials.drop("agreement_number", "agreement_partner")


def yearly_sums(
    aggregated_df: DataFrame,
    series_names: Sequence[str],
    weights: Weights,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply marker weights to an aggregated ledger and sum each series per `by` group and year."""
    weighted_df = aggregated_df.withColumns(
        {
            "climate_aid_type": climate_type(),
            "adaptation_weight": weights.adaptation,
            "mitigation_weight": weights.mitigation,
            "climate_weight": weights.climate,
        }
    )
    measures = {name: _series_term(SERIES[name]) for name in series_names}
    divisors = [name for name in series_names if SERIES[name].is_divisor]
    return exact_sums(weighted_df, [*by, "year"], measures, divisors, few_groups=not by)


def with_climate_capital(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the fund's two-year mitigation share and the capital that counts as climate aid.

    Both are null in years without investments, and the lookback window skips those years.
    """
    has_investments = isnotnull("fund_total")
    share = two_year_share(
        settle("fund_mitigation"), settle("fund_total"), [*by, has_investments]
    )
    return sums.withColumn(
        FUND_SHARE, when(has_investments, as_tally(share))
    ).withColumn(CLIMATE_CAPITAL, col(FUND_SHARE) * as_tally("fund_capitalisation"))


def with_portfolio(
    investments: DataFrame, climate_agreements: DataFrame, policy: Policy
) -> DataFrame:
    """Add `in_climate_portfolio` to investments aggregated by agreement and year.

    Listed agreements were moved to the climate portfolio when it was set up, so their earlier
    years stay in the ordinary portfolio.
    """
    flag_col = "in_climate_portfolio"
    flagged_df = flag_members(
        investments, climate_agreements, ["agreement_number"], flag_col
    )
    return flagged_df.withColumn(flag_col, col(flag_col) & portfolio_years(policy))


def portfolio_years(policy: Policy) -> Column:
    """Return a predicate for the years in which the climate portfolio exists."""
    return col("year") >= policy.climate_portfolio_from


def _with_list_flags(
    spark: SparkSession, source: Source, aggregated_df: DataFrame, policy: Policy
) -> DataFrame:
    """Add the flags `ordinary_investment` and `ordinary_capital`.

    Both flags exclude the climate portfolio, because its capital has its own marker and is already
    counted as earmarked climate aid.
    """
    flagged_df = with_portfolio(
        aggregated_df, read_table(spark, source, "climate_fund_agreements"), policy
    )
    flagged_df = flagged_df.withColumn(
        "ordinary_investment", ~col("in_climate_portfolio")
    )
    capital_agreements = read_table(spark, source, "capital_agreements")
    return flag_members(
        flagged_df, capital_agreements, ["agreement_number"], "ordinary_capital"
    )


def _series_term(series: Series) -> Column:
    """Return a weighted, aggregated row's contribution to `series`, or null if it is excluded."""
    conditions = [pred.__name__ for pred in series.scope.traits]
    if series.listed_as:
        conditions.append(series.listed_as)
    if series.climate_type:
        conditions.append(f"climate_aid_type = '{series.climate_type}'")
    value_expr = (
        f"nanvl({series.amount}, NULL) * share" if series.is_imputed else series.amount
    )
    if series.weight:
        value_expr += f" * {series.weight}_weight"
    return expr(f"if({' AND '.join(conditions)}, {value_expr}, NULL)")
