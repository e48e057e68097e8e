"""Intermediate outputs delivered with the tables: the fund table and the imputed detail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from climatally.functions import scopes
from climatally.functions.markers import NOK_PER_MNOK, gross_thousands
from climatally.functions.sums import settle
from climatally.operators.grid_join import many_to_many_join
from climatally.operators.joins import join_null_safe
from climatally.plans.tables.accounts import (
    CLIMATE_CAPITAL,
    FUND_SHARE,
    yearly_accounts,
)
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.delimited import read_csv, write_csv
from climatally.sources.schemas import SHARE_KEY
from climatally.sources.tables import Source, read_table
from climatally.workspace import materialise, resolve_output_folder

FUND_TABLE = "fund_capitalisation_share"
IMPUTED_DETAIL = "imputed_multilateral_detail"

_FUND_COLUMNS = {
    "total_mnok": "fund_total",
    "mitigation_mnok": "fund_mitigation",
    "share_2yr": FUND_SHARE,
    "capitalisation_mnok": "fund_capitalisation",
    "climate_capital_mnok": CLIMATE_CAPITAL,
}


def fund_capitalisation_share(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compute how much of the capital paid into the investment fund is climate aid.

    Ordinary capital has no marker, so it is weighted by the mitigation share of the ordinary
    portfolio's gross investments. The share is pooled over two years to smooth out large individual
    investments. Writes a CSV with one row per year that has investments.
    """
    fund_df = fund_table(yearly_accounts(spark, source, _FUND_COLUMNS.values(), policy))
    path = f"{resolve_output_folder(spark, out_dir)}/{FUND_TABLE}"
    write_csv(fund_df, path)
    return read_csv(spark, path, fund_df.schema)


def imputed_multilateral_detail(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Impute the climate portion of every core contribution to a multilateral partner.

    Core support has no marker, so it is weighted by the share that the partner itself spends on
    climate. Writes a CSV with one row per matching payment and share, plus one row per share with
    no payments.
    """
    # Materialise to avoid recomputation, since these rows are both written and returned.
    payments = materialise(_imputed_payments(spark, source, policy))
    detail_df = _with_unpaid_shares(
        payments, read_table(spark, source, "imputed_shares")
    )
    write_csv(detail_df, f"{resolve_output_folder(spark, out_dir)}/{IMPUTED_DETAIL}")
    return detail_df


def fund_table(accounts: DataFrame) -> DataFrame:
    """Select the fund columns from the yearly accounts, ordered by year."""
    fund_cols = (settle(account).alias(name) for name, account in _FUND_COLUMNS.items())
    investment_years_df = accounts.filter(isnotnull("fund_total"))
    return investment_years_df.select("year", *fund_cols).coalesce(1).orderBy("year")


def imputed_detail(spark: SparkSession, source: Source, policy: Policy) -> DataFrame:
    """Left-join shares to core payments and compute the net and gross climate amounts.

    An outer join that preserves the small side would shuffle every payment by join key. Instead,
    payments are joined to shares map-side, and an anti join that scans only the key columns finds
    the unmatched shares. If a partner has multiple share rows for a year, each payment appears once
    per share row.
    """
    shares = read_table(spark, source, "imputed_shares")
    return _with_unpaid_shares(_imputed_payments(spark, source, policy), shares)


def _imputed_payments(spark: SparkSession, source: Source, policy: Policy) -> DataFrame:
    shares = read_table(spark, source, "imputed_shares").select(*SHARE_KEY, "share")
    payments = read_table(spark, source, "aid_ledger").filter(
        scopes.core_payment(policy)
    )

    gross_nok = gross_thousands() * 1000
    return many_to_many_join(payments, shares, SHARE_KEY).select(
        *SHARE_KEY,
        "share",
        "disbursed_nok",
        gross_nok.alias("amounts_extended_nok"),
        (col("disbursed_nok") * col("share") / NOK_PER_MNOK).alias("climate_aid_mnok"),
        (gross_nok * col("share") / NOK_PER_MNOK).alias("climate_finance_mnok"),
    )


def _with_unpaid_shares(payments: DataFrame, shares: DataFrame) -> DataFrame:
    unmatched_df = join_null_safe(
        shares, payments.select(*SHARE_KEY).distinct(), SHARE_KEY, "left_anti"
    )
    return payments.unionByName(
        unmatched_df.select(*SHARE_KEY, "share"), allowMissingColumns=True
    )
