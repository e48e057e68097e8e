"""The full report job and a standalone job for each report series.

`report_from_delivery` reads tables that have already been written. The other jobs first write the
tables they need to `out_dir`, then read them back in their stored wide format.
"""

from pyspark.sql import DataFrame, SparkSession

from climatally.plans.report.series import REPORT_SHEETS, Report, key_figures
from climatally.plans.tables.build import deliver_tables
from climatally.plans.tables.delivery import Delivery
from climatally.plans.tables.sheets import (
    AID_CHANNELS,
    AID_OBJECTIVE_SHARES,
    AID_OBJECTIVES,
    FINANCE_CHANNELS,
    Sheet,
)
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, store_table


def report_from_delivery(
    spark: SparkSession, source: Source, out_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Write the chart series and key figures for the existing delivery in `out_dir`.

    Only `report_ledger` is read from `source`. Returns the data points for all charts.
    """
    report = Report(Delivery(spark, out_dir).cells_by_sheet(REPORT_SHEETS), policy)
    points = report.chart_points(read_table(spark, source, "report_ledger"))
    stored_points = store_table(points.coalesce(1), f"{out_dir}/report/chart_series")
    figures = key_figures(stored_points.coalesce(1), rounding=report.rounding)
    store_table(figures, f"{out_dir}/report/key_figures")
    return stored_points


def build_report_data(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write the report's four input tables, then its chart series and key figures."""
    delivery = deliver_tables(spark, source, REPORT_SHEETS, out_dir, policy)
    return report_from_delivery(spark, source, delivery.folder, policy)


def report_total_series(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return earmarked, multilateral and total climate aid by year, in whole millions."""
    return _build_report(spark, source, [AID_CHANNELS], out_dir, policy).aid_totals()


def report_finance_series(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Earmarked, multilateral and total climate finance by year, in whole millions."""
    return _build_report(
        spark, source, [FINANCE_CHANNELS], out_dir, policy
    ).finance_totals()


def report_kind_series(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return earmarked and multilateral climate aid in long format, for a stacked chart."""
    return _build_report(spark, source, [AID_CHANNELS], out_dir, policy).aid_by_kind()


def report_transposed_totals(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return the three climate aid series as rows, with one column per report year."""
    return _build_report(
        spark, source, [AID_CHANNELS], out_dir, policy
    ).transposed_aid_totals()


def report_share_of_all_aid(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return climate aid as a percentage of all official aid in `report_ledger`."""
    report = _build_report(spark, source, [AID_CHANNELS], out_dir, policy)
    return report.share_of_all_aid(read_table(spark, source, "report_ledger"))


def report_type_amounts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return adaptation and mitigation aid by year, in whole millions, with published labels."""
    return _build_report(
        spark, source, [AID_OBJECTIVES], out_dir, policy
    ).type_amounts()


def report_type_pct_of_climate(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Adaptation and mitigation as percentages of earmarked climate aid.

    The two can add up to more than 100, since a payment with both objectives counts in both.
    """
    report = _build_report(
        spark, source, [AID_CHANNELS, AID_OBJECTIVES], out_dir, policy
    )
    return report.type_pct_of_climate()


def report_type_pct_of_earmarked(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return adaptation and mitigation as percentages of all earmarked aid."""
    return _build_report(
        spark, source, [AID_OBJECTIVE_SHARES], out_dir, policy
    ).type_pct_of_earmarked()


def report_key_figures(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return the report's eleven key figures for the latest year, as numbers and formatted text."""
    sheets = [AID_CHANNELS, AID_OBJECTIVES, AID_OBJECTIVE_SHARES]
    report = _build_report(spark, source, sheets, out_dir, policy)
    points = report.aid_points(read_table(spark, source, "report_ledger"))
    return key_figures(points, rounding=report.rounding)


def _build_report(
    spark: SparkSession,
    source: Source,
    sheets: list[Sheet],
    out_dir: str | None,
    policy: Policy,
) -> Report:
    delivery = deliver_tables(spark, source, sheets, out_dir, policy)
    return Report(delivery.cells_by_sheet(sheets), policy)
