"""Reconciliation of the two ledgers and consistency checks across the delivered tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    inline,
    lit,
    struct,
    when,
)

from climatally.functions.labels import concat_matching_labels, first_matching_label
from climatally.plans.tables import sheets
from climatally.plans.tables.build import build_full_delivery
from climatally.plans.tables.delivery import Delivery
from climatally.policy import ODA, OOF, STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table

_COMPARED_COLUMNS = (
    "year",
    "type_of_flow",
    "type_of_agreement",
    "agreement_number",
    "disbursed_mill_nok",
)
_TOLERANCE_MNOK = 0.001


def reconcile_ledgers(spark: SparkSession, source: Source) -> DataFrame:
    """Find entries that differ between the tables' `aid_ledger` and the report's `report_ledger`.

    A single aggregation identifies rows present in both ledgers and deduplicates map-side before
    the shuffle. Only the few unmatched rows are then paired by `entry_id`.
    """

    def read_official_flows(table_name: str, is_main: bool) -> DataFrame:
        df = read_table(spark, source, table_name).filter(
            col("type_of_flow").isin(ODA, OOF)
        )
        return df.select("entry_id", *_COMPARED_COLUMNS, lit(is_main).alias("is_main"))

    unmatched = (
        read_official_flows("aid_ledger", True)
        .union(read_official_flows("report_ledger", False))
        .groupBy("entry_id", *_COMPARED_COLUMNS)
        .agg(
            bool_or("is_main").alias("in_main"), bool_and("is_main").alias("only_main")
        )
        .filter(col("only_main") | ~col("in_main"))
    )
    values = struct(*_COMPARED_COLUMNS)
    pairs = unmatched.groupBy("entry_id").agg(
        F.max(when(col("in_main"), values)).alias("main"),
        F.max(when(~col("in_main"), values)).alias("report"),
    )

    main, report = col("main"), col("report")
    missing_status = first_matching_label(
        {"only_main": report.isNull(), "only_report": main.isNull()}
    )
    changed_cols = concat_matching_labels(
        {name: ~main[name].eqNullSafe(report[name]) for name in _COMPARED_COLUMNS}
    )
    return pairs.select(
        "entry_id",
        missing_status.otherwise("changed").alias("status"),
        when(missing_status.isNull(), changed_cols).alias("changed_columns"),
        main["disbursed_mill_nok"].alias("main_mnok"),
        report["disbursed_mill_nok"].alias("report_mnok"),
    )


def delivered_table_checks(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Run the full table build, then check the delivered tables for consistency."""
    return check_delivery(
        spark, build_full_delivery(spark, source, out_dir, policy).folder
    )


def check_delivery(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cross-check the delivered tables in `out_dir` by year before publication.

    Runs four checks for every year present in any table. The outcome is `pass`, `fail`, or
    `unknown` if a required cell is null or missing. Failed checks do not abort the job.
    """

    def get_cell(sheet: sheets.Sheet, row_order: int) -> Column:
        is_target_cell = (col("sheet") == sheet.number) & (
            col("row_order") == row_order
        )
        return F.max(when(is_target_cell, col("value")))

    def get_total(sheet: sheets.Sheet) -> Column:
        return get_cell(sheet, len(sheet.labels))

    def sum_first_two_rows(sheet: sheets.Sheet) -> Column:
        return get_cell(sheet, 1) + get_cell(sheet, 2)

    earmarked_aid = sum_first_two_rows(sheets.AID_CHANNELS)
    finance_by_type = get_total(sheets.FINANCE_TYPES)
    all_channels = earmarked_aid + get_cell(sheets.AID_CHANNELS, 3)
    checks = array(
        _check_equal(
            "aid_total_complete", get_total(sheets.AID_CHANNELS), all_channels
        ),
        _check_equal("aid_types_add_up", get_total(sheets.AID_TYPES), earmarked_aid),
        _check_at_least(
            "finance_overlap",
            sum_first_two_rows(sheets.FINANCE_OBJECTIVES),
            finance_by_type,
        ),
        _check_at_least(
            "finance_types_cover_channels",
            finance_by_type,
            sum_first_two_rows(sheets.FINANCE_CHANNELS),
        ),
    )
    cells = Delivery(spark, out_dir).all_cells()
    results = (
        cells.groupBy("year")
        .agg(checks.alias("checks"))
        .select("year", inline("checks"))
    )
    passed = col("passed")
    outcome = first_matching_label({"pass": passed, "fail": ~passed}).otherwise(
        "unknown"
    )
    return results.select(
        "check_name", "year", "left_mnok", "right_mnok", outcome.alias("outcome")
    )


def _check_equal(name: str, left: Column, right: Column) -> Column:
    return _check_result(name, left, right, F.abs(left - right) <= _TOLERANCE_MNOK)


def _check_at_least(name: str, left: Column, right: Column) -> Column:
    return _check_result(name, left, right, left >= right - _TOLERANCE_MNOK)


def _check_result(name: str, left: Column, right: Column, passed: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        left.alias("left_mnok"),
        right.alias("right_mnok"),
        passed.alias("passed"),
    )
