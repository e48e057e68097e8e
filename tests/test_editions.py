"""Tests for the annual update: edition contents, idempotent reruns and failure recovery."""

from datetime import datetime

import pytest

from climatally import plans
from climatally.plans.intake.exports import LandingTables
from climatally.plans.revisions import editions
from climatally.plans.revisions.editions import Editions
from climatally.sources.tables import with_tables
from tests.building import make_core_contribution, make_correction, make_entry, source
from tests.comparing import assert_same_rows


def make_export_lines(*entries):
    line_template = (
        "{},2020,ODA,Standard,Bilateral,Embassies,P,A-1,C,Energy,2,0,NA,{},NA,,"
    )
    lines = ["heading", "cut off", *(line_template.format(*entry) for entry in entries)]
    file_metadata = {"file_name": "new.csv", "field_separator": ","}
    return [
        file_metadata | {"line_id": n, "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]


def select_totals(figures_df):
    is_total = "label = 'Total climate aid' OR item = 'climate_aid' AND label = 'total'"
    return figures_df.filter(is_total).select("edition", "kind", "value")


def expected_totals(totals_by_edition):
    return [
        (edition, kind, total)
        for edition, total in totals_by_edition.items()
        for kind in ("table", "report")
    ]


def test_editions_are_sequential_idempotent_and_recover_from_failure(
    spark, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    share = {"agreement_partner": "Bank", "year": 2020, "share": 0.1}
    release = {
        "release_id": 1,
        "status": "official",
        "published_at": datetime(2025, 1, 1),
    }
    inputs = source(
        spark,
        aid_ledger=[
            make_entry(1.0, (2, 0), entry_id=1),
            make_entry(2.0, (2, 0), entry_id=2),
            make_core_contribution(1e4),
        ],
        imputed_shares=[share],
        ledger_export_lines=make_export_lines((1, 10), (3, 20), (3, 20), (4, 40)),
        ledger_corrections=[
            make_correction(1, 1, "upsert", make_entry(200.0, (2, 0), entry_id=2)),
            make_correction(2, 1, "delete", {"entry_id": 4}),
            make_correction(3, 1, "erase", {"entry_id": 1}),
        ],
        share_releases=[share | release | {"share": 0.3}],
    )
    first_update_df = plans.annual_update(spark, inputs, out)
    assert_same_rows(
        select_totals(first_update_df), expected_totals({1: 1003.0, 2: 3251.0})
    )
    edition_dirs = [Editions(spark, out).folder(edition) for edition in (1, 2)]
    assert LandingTables(spark, edition_dirs[1]).quarantine().count() == 1
    assert spark.read.parquet(f"{edition_dirs[1]}/correction_quarantine").count() == 1

    assert_same_rows(plans.annual_update(spark, inputs, out), first_update_df)
    assert Editions(spark, out).folder(1) == edition_dirs[0]

    next_year_inputs = source(spark, ledger_export_lines=make_export_lines((5, 4)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(editions, "report_from_delivery", raise_interrupted)
        plans.annual_update(spark, next_year_inputs, out, edition=3)
    assert Editions(spark, out).current == 2

    next_update_df = plans.annual_update(spark, next_year_inputs, out, edition=3)
    assert_same_rows(
        select_totals(next_update_df), expected_totals({2: 3251.0, 3: 3255.0})
    )
    for out_of_order_edition in (2, 5):
        with pytest.raises(ValueError, match="cannot follow"):
            plans.annual_update(spark, inputs, out, edition=out_of_order_edition)


def test_new_edition_matches_full_rebuild_from_updated_inputs(spark, awkward):
    ledger_df = spark.read.parquet(f"{awkward}/aid_ledger.parquet").unionByName(
        plans.ingest_ledger_export(spark, awkward).drop("line_id"),
        allowMissingColumns=True,
    )
    updated_inputs = with_tables(
        awkward,
        aid_ledger=plans.merge_ledger_corrections(
            spark, with_tables(awkward, aid_ledger=ledger_df)
        ),
        imputed_shares=plans.upsert_share_releases(spark, awkward),
    )
    cells_df = plans.build_all_tables(spark, updated_inputs).select(
        "table_name", "label", "year", "value"
    )
    assert_same_rows(
        plans.annual_update(spark, awkward)
        .filter("edition = 2")
        .drop("edition", "kind"),
        cells_df.union(plans.build_report_data(spark, updated_inputs)),
    )
