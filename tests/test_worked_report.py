"""Tests for report series against hand-calculated results, and for per-entity reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from climatally import STANDARD_POLICY, plans
from climatally.plans.report.series import REPORT_SHEETS, Report, key_figures
from climatally.plans.tables.accounts import yearly_accounts
from climatally.plans.tables.sheets import dense_cells_per_entity
from climatally.sources.tables import read_table, with_tables
from climatally.workspace import materialise
from tests.building import make_capital_payment, make_entry, make_investment, source
from tests.comparing import assert_same_rows


def make_objective_series(adaptation, mitigation):
    series = {"Tilpasning": adaptation, "Utslippsreduksjon": mitigation}
    return [
        (label, *point)
        for label in series
        for point in zip((2015, 2017), series[label])
    ]


EXPECTED_SERIES = {
    "report_finance_series": [(2015, 130.0, 4.0, 134.0), (2017, 20.0, 6.0, 26.0)],
    "report_kind_series": [
        ("earmarked", 2015, 270.0),
        ("earmarked", 2017, None),
        ("multilateral", 2015, 4.0),
        ("multilateral", 2017, 6.0),
    ],
    "report_transposed_totals": [
        ("earmarked", 1, 270.0, None, None, *[None] * 8),
        ("multilateral", 2, 4.0, None, 6.0, *[None] * 8),
        ("total", 3, 274.0, None, -4.0, *[None] * 8),
    ],
    "report_type_amounts": make_objective_series([40.0, -10.0], [270.0, None]),
    "report_type_pct_of_climate": make_objective_series([14.8, None], [100.0, None]),
    "report_type_pct_of_earmarked": make_objective_series([4.3, 100.0], [29.0, None]),
}


@pytest.mark.parametrize("name", EXPECTED_SERIES)
def test_series_matches_expected_values(spark, worked, name):
    assert_same_rows(getattr(plans, name)(spark, worked), EXPECTED_SERIES[name])


def test_pct_of_climate_aid_uses_rounded_amounts(spark):
    ledger = [
        make_entry(2.5, (2, 0)),
        make_entry(1.4, (0, 2)),
        make_investment(1.0),
        make_capital_payment(1.0),
    ]
    inputs = source(
        spark, aid_ledger=ledger, capital_agreements=[{"agreement_number": "CAP-1"}]
    )
    assert_same_rows(
        plans.report_type_pct_of_climate(spark, inputs),
        [("Tilpasning", 2020, 50.0), ("Utslippsreduksjon", 2020, 25.0)],
    )


def test_report_grouped_by_entity_matches_filtered_ledger_results(
    spark, awkward, tmp_path
):
    group_cols = ["sector"]
    ledger_df = read_table(spark, awkward, "aid_ledger")
    accounts_df = materialise(yearly_accounts(spark, awkward, by=group_cols))
    cells_by_sheet = {
        sheet: dense_cells_per_entity(accounts_df, sheet, group_cols)
        for sheet in REPORT_SHEETS
    }
    report = Report(cells_by_sheet, STANDARD_POLICY, group_cols)
    points_df = materialise(report.chart_points(ledger_df))
    for sector in (None, ""):
        sector_filter = col("sector").eqNullSafe(sector)
        sector_df = ledger_df.filter(sector_filter)
        sector_inputs = with_tables(
            awkward, aid_ledger=sector_df, report_ledger=sector_df
        )
        expected_df = plans.build_report_data(spark, sector_inputs, str(tmp_path))
        assert not expected_df.isEmpty()
        assert_same_rows(points_df.filter(sector_filter).drop(*group_cols), expected_df)
        assert_same_rows(
            key_figures(points_df, group_cols).filter(sector_filter).drop(*group_cols),
            key_figures(expected_df),
        )
        assert_same_rows(
            report.transposed_aid_totals().filter(sector_filter).drop(*group_cols),
            plans.report_transposed_totals(spark, sector_inputs),
        )


def test_agency_reports_are_independent_except_for_fund_mitigation_share(
    spark, worked, out
):
    plans.agency_report_data(
        spark, source(spark, aid_ledger=[make_entry(extending_agency="Old")]), out
    )
    report_df = plans.agency_report_data(spark, worked, out)
    totals_df = report_df.filter(
        "series IN ('climate_aid', 'climate_finance') AND label = 'earmarked'"
    )
    assert_same_rows(
        totals_df.select("extending_agency", "series", "year", "value", "value_text"),
        [
            ("Embassies", "climate_aid", 2015, 270.0, None),
            ("Embassies", "climate_aid", 2017, -10.0, None),
            ("Embassies", "climate_finance", 2015, 70.0, None),
            ("Embassies", "climate_finance", 2017, 0.0, None),
            ("Fund", "climate_finance", 2015, 60.0, None),
            ("Fund", "climate_finance", 2017, 20.0, None),
        ],
    )
    figures_df = report_df.filter("series = 'key_figures'").select(
        "label", "value_text"
    )
    assert dict(figures_df.collect()) == {
        "latest_year": "2017",
        **dict.fromkeys(["earmarked_bn", "multilateral_bn", "total_bn"], "0"),
        "pct_of_all_aid": "-200",
        "adaptation_mnok": "-10",
        "adaptation_pct_of_climate": "100",
        "adaptation_pct_of_earmarked": "100",
        "mitigation_mnok": "0",
        "mitigation_pct_of_climate": "0",
        "mitigation_pct_of_earmarked": "0",
    }
    wide_table = pq.read_table(Path(out, "agencies", "tables", "climate_finance"))
    assert wide_table.column_names == [
        "extending_agency",
        "label",
        "2014",
        "2015",
        "2017",
    ]
    assert (
        wide_table["extending_agency"].to_pylist() == ["Embassies"] * 4 + ["Fund"] * 4
    )
    assert wide_table["2015"].to_pylist() == [70, 0, 4.5, 74.5, 0, 60, 0, 60]


def test_agency_report_detects_rounding_ties_at_8_decimals_and_omits_capital_without_share(
    spark,
):
    ledger = [
        make_entry(2.5 + 1e-12, (2, 0), extending_agency=None),
        make_capital_payment(5.0),
    ]
    inputs = source(
        spark, aid_ledger=ledger, capital_agreements=[{"agreement_number": "CAP-1"}]
    )
    points_df = plans.agency_report_data(spark, inputs).filter("series = 'climate_aid'")
    assert_same_rows(
        points_df.filter("label <> 'multilateral'").select(
            "extending_agency", "label", "value"
        ),
        [
            (None, "earmarked", 2.0),
            (None, "total", 2.0),
            ("Embassies", "earmarked", None),
            ("Embassies", "total", 0.0),
        ],
    )


def test_agency_report_is_empty_for_empty_input(spark, empty):
    assert plans.agency_report_data(spark, empty).collect() == []
