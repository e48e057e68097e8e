"""Breakdowns of the accounts by extending agency."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from climatally.functions.sums import as_tally, or_zero
from climatally.operators.exact_sums import exact_sums
from climatally.plans.report.series import REPORT_SHEETS, Report, key_figures
from climatally.plans.tables import sheets
from climatally.plans.tables.accounts import (
    CLIMATE_CAPITAL,
    FUND_SHARE,
    required_series,
    with_climate_capital,
    yearly_accounts,
)
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, store_table, write_table
from climatally.workspace import run_concurrently, materialise, resolve_output_folder

_AGENCY_KEY = ["extending_agency"]
_FINANCE_SHEETS = (
    sheets.FINANCE_CHANNELS,
    sheets.FINANCE_OBJECTIVES,
    sheets.FINANCE_TYPES,
)
_CHANNEL_SHEETS = (sheets.AID_CHANNELS, sheets.FINANCE_CHANNELS)
_ROUNDING_DECIMALS = 8


def agency_finance_tables(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Build the three climate finance tables for each extending agency, with one row per cell.

    A missing amount makes only that agency's cell null. Cells with no source rows are omitted.
    """
    account_names = sheets.required_accounts(_FINANCE_SHEETS)
    accounts = materialise(
        yearly_accounts(spark, source, account_names, policy, _AGENCY_KEY)
    )
    return sheets.union_tables(
        {
            sheet: sheets.populated_cells(accounts, sheet, _AGENCY_KEY)
            for sheet in _FINANCE_SHEETS
        }
    )


def agency_report_data(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write wide tables, chart series and key figures for each extending agency.

    Each agency's rows are used for both of its ledgers and determine the years covered. Its capital
    contributions to the fund are weighted by the fund-wide share. Unused channels are filled with 0
    so that the other channels can still be summed. Returns the chart points, plus the key figures
    as the series 'key_figures'. A rerun overwrites the previous output.
    """
    series = required_series(sheets.required_accounts(REPORT_SHEETS))
    totals = materialise(yearly_accounts(spark, source, series, policy, _AGENCY_KEY))
    accounts = materialise(_with_common_fund_share(totals))
    sheet_dfs = {
        sheet: _prepare_sheet_accounts(sheet, accounts) for sheet in REPORT_SHEETS
    }
    folder = f"{resolve_output_folder(spark, out_dir)}/agencies"

    def write_sheet(sheet: sheets.Sheet) -> None:
        wide_df = sheets.build_wide_table(sheet_dfs[sheet], sheet, _AGENCY_KEY)
        write_table(wide_df, f"{folder}/tables/{sheet.name}")

    def write_report() -> DataFrame:
        cells = {
            sheet: sheets.dense_cells_per_entity(sheet_dfs[sheet], sheet, _AGENCY_KEY)
            for sheet in sheet_dfs
        }
        report = Report(cells, policy, _AGENCY_KEY, _ROUNDING_DECIMALS)
        points = report.chart_points(read_table(spark, source, "aid_ledger"))
        points = store_table(points, f"{folder}/report/chart_series")
        figures = key_figures(points, _AGENCY_KEY, report.rounding)
        figures = store_table(figures, f"{folder}/report/key_figures")
        figure_points = figures.withColumn("series", lit("key_figures"))
        figure_points = figure_points.withColumnRenamed("metric", "label")
        return points.unionByName(figure_points, allowMissingColumns=True)

    return run_concurrently(
        spark, [write_report, *(partial(write_sheet, sheet) for sheet in sheet_dfs)]
    )[0]


def _with_common_fund_share(totals: DataFrame) -> DataFrame:
    """Add the climate portion of each agency's capital contributions, for the years it made any."""
    fund_totals = exact_sums(
        totals, ["year"], {name: name for name in required_series([FUND_SHARE])}
    )
    shares = with_climate_capital(fund_totals).select("year", FUND_SHARE)
    # Safe to broadcast: there is only one row per year.
    return totals.join(broadcast(shares), "year", "left").withColumn(
        CLIMATE_CAPITAL, as_tally(FUND_SHARE) * col("fund_capitalisation")
    )


def _prepare_sheet_accounts(sheet: sheets.Sheet, accounts: DataFrame) -> DataFrame:
    if sheet not in _CHANNEL_SHEETS:
        return accounts
    populated = accounts.filter(coalesce(*sheet.terms).isNotNull())
    return populated.withColumns({channel: or_zero(channel) for channel in sheet.terms})
