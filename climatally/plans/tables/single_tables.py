"""Standalone jobs for each of the eight tables.

Each job writes its table in wide format, with a label column and one column per year, then reads it
back in long format: one (label, row_order, year, value) row per cell. Amounts are in millions.
"""

from pyspark.sql import DataFrame, SparkSession

from climatally.plans.tables import sheets
from climatally.plans.tables.build import deliver_tables
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source


def oda_climate(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write net climate aid by channel: earmarked, fund capital and imputed, with a total."""
    return _deliver_sheet(spark, source, sheets.AID_CHANNELS, out_dir, policy)


def oda_climate_type_2levs(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write net adaptation and mitigation aid, with the fund's climate capital as mitigation."""
    return _deliver_sheet(spark, source, sheets.AID_OBJECTIVES, out_dir, policy)


def oda_climate_type_2levs_pst(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write adaptation and mitigation aid as fractions of all earmarked aid."""
    return _deliver_sheet(spark, source, sheets.AID_OBJECTIVE_SHARES, out_dir, policy)


def oda_climate_type_3levs(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Deliver net earmarked climate aid split without overlap into three types, with a total."""
    return _deliver_sheet(spark, source, sheets.AID_TYPES, out_dir, policy)


def oda_climate_type_3levs_pst(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write the three types of climate aid as fractions of all earmarked aid."""
    return _deliver_sheet(spark, source, sheets.AID_TYPE_SHARES, out_dir, policy)


def climate_finance(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write gross climate finance by channel, including the fund's investments, with a total."""
    return _deliver_sheet(spark, source, sheets.FINANCE_CHANNELS, out_dir, policy)


def climate_finance_type_2levs(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write gross adaptation and mitigation finance."""
    return _deliver_sheet(spark, source, sheets.FINANCE_OBJECTIVES, out_dir, policy)


def climate_finance_type_3levs(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write gross climate finance split into three mutually exclusive types, with a total."""
    return _deliver_sheet(spark, source, sheets.FINANCE_TYPES, out_dir, policy)


def _deliver_sheet(
    spark: SparkSession,
    source: Source,
    sheet: sheets.Sheet,
    out_dir: str | None,
    policy: Policy,
) -> DataFrame:
    return deliver_tables(spark, source, [sheet], out_dir, policy).cells(sheet)
