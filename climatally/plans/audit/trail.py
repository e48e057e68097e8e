"""Audit trails that trace reported figures back to their source ledger entries.

    trail/contributions/    each entry's contribution to each cell
    trail/mismatches/       cells that do not reconcile with their contributions; normally empty

The cell trail uses the same series and sheet definitions as the report tables, so new table rows
are traced automatically. It is computed per entry and reuses none of the tables' aggregates, except
the fund's share, which is traced separately by `fund_share_trail`.
"""

import logging
from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from climatally.functions import scopes
from climatally.functions.markers import (
    MARKERS,
    Weights,
    climate_type,
    gross_mnok,
    is_marked,
)
from climatally.functions.sums import as_tally, or_zero, settle
from climatally.operators.exact_sums import exact_sums
from climatally.operators.joins import lookup
from climatally.operators.membership import anti_join, semi_join
from climatally.operators.series import previous_value
from climatally.plans.tables import accounts
from climatally.plans.tables.accounts import (
    AMOUNTS,
    CLIMATE_CAPITAL,
    FUND_SHARE,
    SERIES,
)
from climatally.plans.tables.build import deliver_tables
from climatally.plans.tables.delivery import Delivery
from climatally.plans.tables.sheets import SHEETS, required_accounts
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.schemas import SHARE_KEY
from climatally.sources.scratch import scratch_tables
from climatally.sources.tables import Source, read_table, store_table
from climatally.workspace import run_concurrently, materialise, resolve_output_folder

AMOUNT_SHEETS = tuple(sheet for sheet in SHEETS if not sheet.divisor)

_CELL_KEY = ["table_name", "label", "year"]
_CAPITAL_SERIES = "fund_capitalisation"
_REPORTED_SERIES = [name for name in SERIES if name in required_accounts(AMOUNT_SHEETS)]
_IMPUTED_SERIES = [name for name in _REPORTED_SERIES if SERIES[name].is_imputed]
_MARKED_SERIES = [name for name in _REPORTED_SERIES if name not in _IMPUTED_SERIES]
# Relative to the sum of absolute contributions; allows for rounding error from per-entry weighting.
_TOLERANCE = 1e-12

_log = logging.getLogger(__name__)


def delivered_cell_trail(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write and return each ledger entry's contribution to each amount cell of a delivery.

    `route` identifies the calculation: 'marker' uses the weighted amount, 'capital' the fund's
    share, and 'imputed' the partner's share. contribution_mnok includes all duplicates (`copies`).
    It is null if an operand is missing, which also nulls the cell. Zero contributions are omitted.

    Overwrites any existing trail and reconciles it with the tables in `out_dir`, building missing
    tables first. Mismatches are written out and logged.
    """
    folder = resolve_output_folder(spark, out_dir)

    def get_or_build_cells() -> DataFrame:
        finished = Delivery(spark, folder).finished
        if missing := [sheet for sheet in AMOUNT_SHEETS if sheet.name not in finished]:
            deliver_tables(spark, source, missing, folder, policy)
        return Delivery(spark, folder).all_cells(AMOUNT_SHEETS)

    trail, cells = run_concurrently(
        spark, [lambda: _write_trail(spark, source, folder, policy), get_or_build_cells]
    )
    mismatches = store_table(
        find_unreconciled_cells(trail, cells), f"{folder}/trail/mismatches"
    )
    if count := mismatches.count():
        _log.warning(
            "%d delivered cells do not add up; see %s/trail/mismatches", count, folder
        )
    return trail


def find_unreconciled_cells(trail: DataFrame, cells: DataFrame) -> DataFrame:
    """Return cells whose `value` differs from the sum of their contributions, `traced_mnok`.

    Null cells are skipped, as are total rows, which have no trail. A contribution to a cell that is
    missing from the delivery is a mismatch.
    """
    amount = col("contribution_mnok")
    traced_sums = exact_sums(
        trail, _CELL_KEY, {"traced": as_tally(amount), "size": F.abs(amount)}
    )
    total_labels = [sheet.total for sheet in AMOUNT_SHEETS if sheet.total]
    joined = cells.filter(~col("label").isin(total_labels)).join(
        traced_sums, _CELL_KEY, "full"
    )
    # A sum with a missing amount is NaN, which Spark treats as greater than any tolerance.
    exceeds_tolerance = F.abs(col("value") - or_zero("traced")) > _TOLERANCE * or_zero(
        "size"
    )
    return joined.filter(exceeds_tolerance | isnull("sheet")).select(
        *_CELL_KEY, "value", settle(or_zero("traced")).alias("traced_mnok")
    )


def fund_share_trail(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Trace the fund's two-year mitigation share back to its source investments.

    Each ordinary portfolio entry contributes to the share for its own year and for the next year
    with investments. `share_part` is its contribution, including duplicates, and `weight` is its
    fraction of the pooled investments. Per share_year, they sum to the share and to 1 respectively,
    unless a missing amount makes them null. The first year's share is defined as 0 and has no rows.
    """
    investments = read_table(spark, source, "aid_ledger").filter(
        scopes.fund_investment(policy)
    )
    climate_agreements = read_table(spark, source, "climate_fund_agreements")
    is_portfolio_year = accounts.portfolio_years(policy)
    mitigation_weight = Weights(policy.secondary_weight).mitigation.alias(
        "mitigation_weight"
    )
    entries = materialise(
        anti_join(
            investments,
            climate_agreements,
            ["agreement_number"],
            where=is_portfolio_year,
        )
        .withColumn("gross_mnok", gross_mnok())
        .groupBy(
            "year", "entry_id", "agreement_number", "gross_mnok", mitigation_weight
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("gross_mnok", col("gross_mnok") * col("copies"))
    )

    yearly_totals = exact_sums(entries, ["year"], {"total": as_tally("gross_mnok")})
    pooled_total = settle(previous_value("total", []) + col("total")).alias(
        "pooled_mnok"
    )
    pooled_years = array(previous_value("year", []), "year").alias("years")
    shares = yearly_totals.select(
        col("year").alias("share_year"), pooled_total, pooled_years
    )
    shares = shares.filter(get("years", 0).isNotNull()).withColumn(
        "year", explode("years")
    )
    weight = try_divide("gross_mnok", "pooled_mnok")
    # Safe to broadcast: at most two rows per year.
    return entries.join(broadcast(shares), "year").select(
        "share_year",
        "year",
        "entry_id",
        "agreement_number",
        "copies",
        "gross_mnok",
        weight.alias("weight"),
        (weight * col("mitigation_weight")).alias("share_part"),
    )


def _write_trail(
    spark: SparkSession, source: Source, folder: str, policy: Policy
) -> DataFrame:
    with scratch_tables(spark) as store:
        entries, fund_shares = run_concurrently(
            spark,
            [
                lambda: store(
                    _contributing_entries(
                        read_table(spark, source, "aid_ledger"), policy
                    )
                ),
                lambda: store(
                    accounts.yearly_accounts(spark, source, [FUND_SHARE], policy)
                ),
            ],
        )
        contributions = [
            _marker_contributions(entries, policy),
            _capital_contributions(
                entries, read_table(spark, source, "capital_agreements"), fund_shares
            ),
            _imputed_contributions(
                entries, read_table(spark, source, "imputed_shares")
            ),
        ]
        return store_table(
            reduce(DataFrame.union, contributions), f"{folder}/trail/contributions"
        )


def _contributing_entries(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return entries that may contribute to a cell, with amounts, `copies` and a flag per series.

    This is the trail's only shuffle, and it runs before entries are exploded to one row per cell.
    """
    flags = {
        name: SERIES[name].scope(policy)
        for name in (*_REPORTED_SERIES, _CAPITAL_SERIES)
    }
    amounts = {name: amount() for name, amount in AMOUNTS.items()}
    is_imputed = reduce(or_, map(col, _IMPUTED_SERIES))
    is_marked_or_null = is_marked() | isnull("net") | isnull("gross")
    is_candidate = (
        reduce(or_, map(col, _MARKED_SERIES)) & is_marked_or_null
        | is_imputed
        | col(_CAPITAL_SERIES)
    )
    partner = when(is_imputed, col("agreement_partner")).alias("agreement_partner")
    agreement = when(col(_CAPITAL_SERIES), col("agreement_number")).alias(
        "agreement_number"
    )
    return (
        ledger.withColumns(flags | amounts)
        .filter(is_candidate)
        .groupBy(
            "entry_id", "year", partner, agreement, *MARKERS.values(), *amounts, *flags
        )
        .agg(F.count("*").alias("copies"))
    )


def _marker_contributions(entries: DataFrame, policy: Policy) -> DataFrame:
    weights = Weights(policy.secondary_weight)

    def weighted_amount(name: str) -> Column:
        series, in_scope = SERIES[name], col(name)
        if series.climate_type:
            in_scope &= col("climate_type") == series.climate_type
        return as_tally(col(series.amount) * col(series.weight), in_scope)

    weighted = entries.withColumns({"climate_type": climate_type(), **vars(weights)})
    return _explode_to_cells(
        weighted, "marker", {name: weighted_amount(name) for name in _MARKED_SERIES}
    )


def _capital_contributions(
    entries: DataFrame, capital_list: DataFrame, fund_shares: DataFrame
) -> DataFrame:
    capital_entries = semi_join(
        entries.filter(_CAPITAL_SERIES), capital_list, ["agreement_number"]
    )
    # Safe to broadcast: one row per year with investments.
    shares = broadcast(
        fund_shares.filter(isnotnull(FUND_SHARE)).select("year", FUND_SHARE)
    )
    amount = as_tally("net") * col(FUND_SHARE)
    return _explode_to_cells(
        capital_entries.join(shares, "year"), "capital", {CLIMATE_CAPITAL: amount}
    )


def _imputed_contributions(entries: DataFrame, shares: DataFrame) -> DataFrame:
    core_entries = entries.filter(reduce(or_, map(col, _IMPUTED_SERIES)))
    with_shares = lookup(
        core_entries, shares.select(*SHARE_KEY, "share"), SHARE_KEY, "inner"
    )
    amounts = {
        name: when(col(name), col(SERIES[name].amount) * col("share"))
        for name in _IMPUTED_SERIES
    }
    return _explode_to_cells(with_shares, "imputed", amounts)


def _explode_to_cells(
    entries: DataFrame, route: str, amounts: dict[str, Column]
) -> DataFrame:
    """Explode each entry's per-account amounts to one row per report line that uses the account."""
    lines = array(*(array(*_lines_for_account(account)) for account in amounts))
    return (
        entries.select(
            "year", "entry_id", "copies", posexplode(array(*amounts.values()))
        )
        .filter(col("col") != 0)
        .select(
            inline(lines[col("pos")]),
            "year",
            "entry_id",
            lit(route).alias("route"),
            "copies",
            settle(col("col") * col("copies")).alias("contribution_mnok"),
        )
    )


def _lines_for_account(account: str) -> Iterator[Column]:
    for sheet in AMOUNT_SHEETS:
        for label, line_accounts in sheet.lines.items():
            if account in line_accounts:
                yield struct(
                    lit(sheet.name).alias("table_name"), lit(label).alias("label")
                )
