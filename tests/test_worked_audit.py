"""Tests for the audit and revision jobs, covering hand-calculated results and invariants."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from climatally import plans
from climatally.sources.tables import read_table, with_tables
from tests.building import (
    make_capital_payment,
    make_core_contribution,
    make_entry,
    make_investment,
    source,
)
from tests.comparing import assert_same_rows


def make_share(partner, year, share):
    return {"agreement_partner": partner, "year": year, "share": share}


def make_release(release_id, year, share, status):
    metadata = {
        "release_id": release_id,
        "status": status,
        "published_at": datetime(2025, 1, 1),
    }
    return make_share("Bank", year, share) | metadata


def test_waterfall_assigns_first_matching_exclusion_reason(spark):
    ledger = [
        make_entry(1.0, year=None, type_of_flow=None),
        make_entry(2.0, year=2013, type_of_flow=None),
        make_entry(3.0, type_of_flow="OOF", type_of_agreement=None),
        make_entry(4.0, type_of_agreement=None, agreement_number=None),
        make_entry(5.0, type_of_agreement="Rammeavtale", agreement_number=None),
        make_entry(6.0, agreement_number=None),
        make_entry(7.0, agreement_number="CAP-22/00000099"),
        make_entry(None, (9, None)),
        make_investment(8.0, (0, 2)),
        make_entry(-9.0, (2, 0)),
    ]
    inputs = source(spark, aid_ledger=ledger)
    assert_same_rows(
        plans.scope_exclusion_waterfall(spark, inputs),
        [
            (None, "no_year", 1, 1.0),
            (2013, "before_2014", 1, 2.0),
            (2020, "other_flow", 1, 3.0),
            (2020, "no_agreement_type", 1, 4.0),
            (2020, "framework", 1, 5.0),
            (2020, "no_agreement_number", 1, 6.0),
            (2020, "climate_fund_capital", 1, 7.0),
            (2020, "unmarked", 1, 0.0),
            (2020, "counted", 2, 8.0),
        ],
    )
    finance_df = plans.climate_finance_type_3levs(spark, inputs).select(
        "row_order", "value"
    )
    assert_same_rows(finance_df, [(1, 0.0), (2, 8.0), (4, 8.0)])


def test_waterfall_counts_sum_to_ledger_row_count(spark, awkward):
    total = (
        plans.scope_exclusion_waterfall(spark, awkward)
        .select(F.sum("row_count"))
        .first()[0]
    )
    assert total == read_table(spark, awkward, "aid_ledger").count()


def test_null_amounts_are_traced_to_affected_aggregates(spark):
    ledger = [
        *[make_entry(None, (1, 2), entry_id=1)] * 2,
        make_investment(None, entry_id=2),
        make_entry(None, (2, 0), entry_id=3, agreement_number=None),
        make_entry(None, entry_id=4, year=2013),
        make_entry(entry_id=5, disbursed_nok=None),
    ]
    assert_same_rows(
        plans.missing_amount_trace(spark, source(spark, aid_ledger=ledger)),
        [
            (1, "net", 2020, "A-1", "Embassies", "Cross-cutting", 2),
            (1, "gross", 2020, "A-1", "Embassies", "Cross-cutting", 2),
            (2, "gross", 2020, "A-1", "Fund", "None", 1),
            (3, "net", 2020, None, "Embassies", "Adaptation", 1),
        ],
    )


def test_agreement_lists_are_audited_against_ledger(spark):
    def make_agreements(*numbers):
        return [{"agreement_number": number} for number in numbers]

    paid_agreements = ["CAP-1", "CAP-1", "CAP-2", "CAP-22/00000099", None]
    inputs = source(
        spark,
        aid_ledger=[
            make_investment(1.0),
            *(make_capital_payment(1.0, agreement_number=n) for n in paid_agreements),
        ],
        capital_agreements=make_agreements("CAP-1", "cap-2", None),
        climate_fund_agreements=make_agreements("A-1", "A-1"),
    )
    assert_same_rows(
        plans.agreement_list_audit(spark, inputs),
        [
            ("capital_agreements", "CAP-1", 1, 2, "ok"),
            ("capital_agreements", "CAP-2", 0, 1, "unlisted"),
            ("capital_agreements", "cap-2", 1, 0, "unused"),
            ("capital_agreements", None, 1, 1, "null_entry"),
            ("climate_fund_agreements", "A-1", 2, 1, "repeated"),
        ],
    )


def test_coverage_gaps_report_reason_for_each_missing_share(spark):
    ledger = [make_core_contribution(2.0, year=year) for year in range(2018, 2022)]
    ledger += [
        make_core_contribution(None, year=2021),
        make_core_contribution(3.0, agreement_partner=None),
    ]
    shares = [
        make_share("Bank", 2018, 0.5),
        make_share("Bank", 2019, None),
        make_share(" bank", 2020, 0.5),
    ]
    assert_same_rows(
        plans.share_coverage_gaps(
            spark, source(spark, aid_ledger=ledger, imputed_shares=shares)
        ),
        [
            ("Bank", 2019, "null_share", 1, 2.0),
            ("Bank", 2020, "spelling", 1, 2.0),
            ("Bank", 2021, "year_missing", 2, 2.0),
            (None, 2020, "body_missing", 1, 3.0),
        ],
    )


def test_marker_changes_and_register_conflicts(spark):
    ledger = [
        make_entry(10.0, (9, None), year=2016),
        make_entry(10.0, (0, 0), year=2017),
        make_entry(10.0, (1, 0), year=2020),
        make_entry(None, (0, 2), year=2020),
        make_entry(10.0, (2, 2), agreement_number=None),
    ]
    agreements = [{"agreement_number": "A-1", "adaptation_marker": 1}]
    inputs = source(spark, aid_ledger=ledger, agreements=agreements)
    changes_df = plans.marker_change_history(spark, inputs)
    assert_same_rows(changes_df, [("A-1", 2020, 2017, 0, 1, 0, 2, 10.0)])
    conflicts_df = plans.register_marker_conflicts(spark, inputs)
    assert_same_rows(conflicts_df, [("A-1", 4, 3, 4.0, 12.0, -8.0)])


def test_duplicate_entries_are_reported_as_overcounted_aid(spark):
    ledger = [
        *[make_entry(25.0, (1, 0))] * 3,
        make_entry(10.0, (0, 2)),
        *[make_entry(99.0)] * 2,
    ]
    impact_df = plans.repeated_entry_impact(spark, source(spark, aid_ledger=ledger))
    assert_same_rows(impact_df, [(2020, 4, 2, 40.0, 20.0, 50.0)])


def test_ledgers_are_reconciled_by_entry_id(spark, awkward):
    main_rows = [
        *[make_entry(entry_id=1)] * 2,
        make_entry(entry_id=2),
        make_entry(entry_id=3),
    ]
    report_rows = [
        make_entry(entry_id=1),
        make_entry(None, entry_id=2, year=2021),
        make_entry(entry_id=3, type_of_flow="Export credits"),
        make_investment(4.0, entry_id=4),
    ]
    assert_same_rows(
        plans.reconcile_ledgers(
            spark, source(spark, aid_ledger=main_rows, report_ledger=report_rows)
        ),
        [
            (2, "changed", "year,disbursed_mill_nok", 1.0, None),
            (3, "only_main", None, 1.0, None),
            (4, "only_report", None, None, 4.0),
        ],
    )
    matching_inputs = with_tables(
        awkward, report_ledger=f"{awkward}/aid_ledger.parquet"
    )
    assert plans.reconcile_ledgers(spark, matching_inputs).isEmpty()


def test_releases_restate_only_years_with_payments_and_changed_share(spark):
    inputs = source(
        spark,
        aid_ledger=[
            make_core_contribution(100.0, year=year) for year in (2020, 2021, 2022)
        ],
        imputed_shares=[make_share("Bank", 2020, 0.5), make_share("Bank", 2021, 0.5)],
        share_releases=[
            make_release(1, 2020, 0.2, "official"),
            make_release(2, 2021, 0.2, "provisional"),
            make_release(3, 2022, 0.1, "provisional"),
            make_release(4, 2023, 0.1, "official"),
        ],
    )
    assert_same_rows(
        plans.restate_imputed_aid(spark, inputs),
        [
            ("Bank", 2020, 0.5, 0.2, 100.0, 50.0, 20.0, -30.0),
            ("Bank", 2022, None, 0.1, 100.0, 0.0, 10.0, 10.0),
        ],
    )


def test_review_sheet_reports_conflicting_shares_without_resolving_them(spark, out):
    releases = [
        *[make_release(1, 2020, 0.2, "official")] * 2,
        make_release(2, 2020, 20.0, "official"),
        make_release(3, 2021, 0.3, None),
        make_release(4, 2021, 0.3, None),
        make_release(5, 2021, 0.4, "draft"),
        make_release(6, 2022, None, "provisional"),
    ]
    inputs = source(
        spark, imputed_shares=[make_share("Bank", 2020, 0.5)], share_releases=releases
    )
    cells_df = plans.share_review_sheet(spark, inputs, out).drop("agreement_partner")
    assert cells_df.count() == 4 * 2
    assert_same_rows(
        cells_df.filter("value_count > 0"),
        [
            ("stored", 1, 2020, 1, 0.5),
            ("official", 2, 2020, 2, None),
            ("draft", 3, 2021, 1, 0.4),
            (None, 4, 2021, 1, 0.3),
        ],
    )
    sheet = pq.read_table(Path(out, "share_review", "sheet"))
    assert sheet.column_names == ["agreement_partner", "origin", "2020", "2021"]
    assert sheet["origin"].to_pylist() == ["stored", "official", "draft", None]
    conflicts = pq.read_table(Path(out, "share_review", "competing_entries"))
    assert sorted(conflicts["release_id"].to_pylist()) == [1, 2]


def test_vintages_accumulate_late_arriving_entries(spark):
    timestamps = [
        datetime(2020, 12, 31, 23, 59),
        datetime(2021, 4, 1),
        datetime(2022, 12, 31),
        None,
    ]
    ledger = [
        make_entry(10.0**n, (2, 0), booked_at=ts) for n, ts in enumerate(timestamps)
    ]
    expected_vintages = [
        (0, 1, 1.0),
        (3, 1, 1.0),
        (6, 2, 11.0),
        (12, 2, 11.0),
        (24, 3, 111.0),
    ]
    assert_same_rows(
        plans.climate_aid_vintages(spark, source(spark, aid_ledger=ledger)),
        [(2020, *vintage, 1111.0) for vintage in expected_vintages],
    )


@pytest.mark.parametrize("keys_fit", [True, False])
def test_rows_with_duplicate_or_null_ids_are_validated_independently(
    spark, request, keys_fit
):
    if not keys_fit:
        request.getfixturevalue("nothing_fits")
    ledger = [
        make_entry(entry_id=entry_id, agreement_number=n)
        for entry_id in (1, None)
        for n in ("A-1", "A-2")
    ]
    inputs = source(spark, aid_ledger=ledger, agreements=[{"agreement_number": "A-1"}])
    failures_df = plans.ledger_quality_report(spark, inputs).filter("failed_count > 0")
    assert_same_rows(
        failures_df.select("rule_name", "failed_count"),
        [
            ("unregistered_agreement", 2),
            ("unknown_recipient", 4),
            ("repeated_entry", 2),
        ],
    )
