"""Tests for merging corrections and share releases into stored tables."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import dayofmonth, input_file_name

from climatally import plans
from climatally.plans.revisions.corrections import StoredLedger
from climatally.sources.tables import read_table, with_tables
from climatally.sources.versions import CommitLog, VersionedTable
from tests.building import (
    make_core_contribution,
    make_correction,
    make_entry,
    source,
    table,
)
from tests.comparing import assert_same_rows


def select_amounts(ledger_df):
    return ledger_df.select("entry_id", "disbursed_mill_nok", "correction_id")


def test_correction_merge_is_order_independent_and_idempotent(spark, awkward, out):
    single_batch_rows = plans.merge_ledger_corrections(spark, awkward).collect()
    corrections_df = read_table(spark, awkward, "ledger_corrections")
    is_late = dayofmonth("issued_at") > 1
    for batch_df in (corrections_df.filter(is_late), corrections_df.filter(~is_late)):
        merged_df = plans.merge_ledger_corrections(
            spark, with_tables(awkward, ledger_corrections=batch_df), out
        )
    assert_same_rows(merged_df, single_batch_rows)

    before = StoredLedger(spark, out)
    assert_same_rows(
        plans.merge_ledger_corrections(spark, awkward, out), single_batch_rows
    )
    after = StoredLedger(spark, out)
    assert after.entries.folders == before.entries.folders
    assert_same_rows(after.quarantine.read(), before.quarantine.read())


def test_merge_rewrites_only_affected_years_and_quarantines_invalid_corrections(
    spark, out
):
    corrections = [
        make_correction(1, 1, "upsert", make_entry(5.0, entry_id=2, year=2022)),
        make_correction(2, 1, "DELETE", {"entry_id": 1}),
        make_correction(3, 1, None, {"entry_id": 1}),
    ]
    entries = [make_entry(entry_id=1, year=2019), make_entry(entry_id=2, year=2021)]
    inputs = source(spark, aid_ledger=entries, ledger_corrections=corrections)
    merged_df = plans.merge_ledger_corrections(spark, inputs, out)

    assert_same_rows(select_amounts(merged_df), [(1, 1.0, None), (2, 5.0, 1)])
    ledger = StoredLedger(spark, out)
    assert_same_rows(
        ledger.entries.read_with_versions().select("year", "version"),
        [(2019, 1), (2022, 2)],
    )
    assert_same_rows(ledger.quarantine.read().select("correction_id"), [(2,), (3,)])


def test_ledger_remains_readable_after_interrupted_merge(spark, out, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    ledger = StoredLedger(spark, out)
    ledger.create_if_absent(table(spark, "aid_ledger", [make_entry(entry_id=1)]))
    upsert = make_correction(7, 1, "upsert", make_entry(2.0, entry_id=1))
    corrections_df = table(spark, "ledger_corrections", [upsert])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "add", interrupt)
        ledger.record(corrections_df)
    assert_same_rows(select_amounts(StoredLedger(spark, out).read()), [(1, 1.0, None)])

    ledger.record(corrections_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "add", interrupt)
        ledger.fold()
    assert_same_rows(select_amounts(StoredLedger(spark, out).read()), [(1, 2.0, 7)])


def test_compaction_interrupted_between_steps_completes_on_next_run(
    spark, out, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    def record_corrections(*corrections):
        StoredLedger(spark, out).record(table(spark, "ledger_corrections", corrections))

    entries_df = table(
        spark, "aid_ledger", [make_entry(entry_id=n, year=None) for n in range(1, 201)]
    )
    StoredLedger(spark, out).create_if_absent(entries_df)
    record_corrections(
        make_correction(1, 1, "delete", {"entry_id": 1}),
        make_correction(2, 1, "upsert", make_entry(entry_id=0)),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace_years", interrupt)
        StoredLedger(spark, out).fold()
    record_corrections(
        *(
            make_correction(3 + n, 2, "upsert", make_entry(5.0, entry_id=n))
            for n in (0, 2)
        )
    )

    ledger = StoredLedger(spark, out)
    for _ in ("before the fold", "after it"):
        effects_df = ledger.effects().select("entry_id", "effect")
        assert_same_rows(effects_df, [(0, "inserted"), (1, "deleted"), (2, "updated")])
        merged_df = select_amounts(ledger.read().filter("entry_id < 4"))
        assert_same_rows(merged_df, [(0, 5.0, 3), (2, 5.0, 5), (3, 1.0, None)])
        ledger.fold()


def test_hot_key_rows_stay_distributed_across_tasks(spark, out, monkeypatch):
    monkeypatch.setattr("climatally.plans.revisions.corrections.ROWS_PER_BUCKET", 300)
    monkeypatch.setattr("climatally.sources.buckets._MOST_BUCKETS_IN_PLACE", 0)
    entries = [make_entry(entry_id=n if n % 3 else 0) for n in range(900)]
    inputs = source(
        spark,
        aid_ledger=entries,
        ledger_corrections=[make_correction(1, 1, "delete", {"entry_id": 1})],
    )
    hot_key_df = plans.merge_ledger_corrections(spark, inputs, out).filter(
        "entry_id = 0"
    )
    rows_per_file = [
        row["count"] for row in hot_key_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 300 and max(rows_per_file) < 300

    upsert = make_correction(2, 1, "upsert", make_entry(7.0, entry_id=0, year=2021))
    merged_df = plans.merge_ledger_corrections(
        spark, source(spark, ledger_corrections=[upsert]), out
    )
    assert_same_rows(
        select_amounts(merged_df.filter("entry_id < 3")), [(0, 7.0, 2), (2, 1.0, None)]
    )
    effects_df = StoredLedger(spark, out).effects().select("entry_id", "effect")
    assert_same_rows(effects_df, [(0, "updated"), (1, "deleted")])


def test_totals_refresh_drops_empty_years_and_keeps_unchanged_files(spark, out):
    entries = [
        make_entry(markers=(2, 0), entry_id=year, year=year)
        for year in (2019, 2020, 2021)
    ]
    corrections = [
        make_correction(1, 1, "delete", {"entry_id": 2020}),
        make_correction(2, 1, "upsert", make_entry(3.0, (2, 0), year=2021)),
    ]
    inputs = source(spark, aid_ledger=entries, ledger_corrections=corrections)
    totals_df = plans.refresh_changed_years(spark, inputs, out)
    assert_same_rows(totals_df, [(2019, 1, 1.0, False), (2021, 2, 4.0, True)])
    written_partitions = sorted(path.name for path in Path(out).rglob("year=*"))
    assert written_partitions == ["year=2019", "year=2020", "year=2021", "year=2021"]


def test_release_upsert_is_order_independent_and_idempotent(spark, awkward, out):
    single_batch_rows = plans.upsert_share_releases(spark, awkward).collect()
    releases_df = read_table(spark, awkward, "share_releases")
    for batch_df in releases_df.randomSplit([1.0, 1.0, 1.0], seed=1):
        merged_df = plans.upsert_share_releases(
            spark, with_tables(awkward, share_releases=batch_df), out
        )
    assert_same_rows(merged_df, single_batch_rows)

    quarantined_rows = (
        VersionedTable(spark, f"{out}/release_quarantine").read().collect()
    )
    assert_same_rows(
        plans.upsert_share_releases(spark, awkward, out), single_batch_rows
    )
    assert_same_rows(
        VersionedTable(spark, f"{out}/release_quarantine").read(), quarantined_rows
    )


def test_draft_releases_and_invalid_shares_are_quarantined(spark, out):
    base_release = {
        "agreement_partner": "Bank",
        "year": 2024,
        "published_at": datetime(2025, 1, 1),
    }
    variants = [
        (1, 0.3, "official"),
        (2, 30.0, "official"),
        (3, 0.4, "draft"),
        (4, None, "official"),
    ]
    releases = [
        base_release | dict(zip(("release_id", "share", "status"), variant))
        for variant in variants
    ]
    merged_df = plans.upsert_share_releases(
        spark, source(spark, share_releases=releases), out
    )
    assert_same_rows(merged_df, [("Bank", 2024, 0.3, "official", 1)])
    quarantined_df = VersionedTable(spark, f"{out}/release_quarantine").read()
    assert_same_rows(quarantined_df.select("release_id"), [(2,), (3,), (4,)])


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_revision_impact_matches_diff_between_builds(spark, request, data):
    def collect_cell_values(inputs):
        cells = plans.build_all_tables(spark, inputs).dropna().collect()
        return {tuple(cell)[:-1]: cell.value for cell in cells}

    input_dir = request.getfixturevalue(data)
    revised_inputs = with_tables(
        input_dir,
        aid_ledger=plans.merge_ledger_corrections(spark, input_dir),
        imputed_shares=plans.upsert_share_releases(spark, input_dir),
    )
    before = collect_cell_values(input_dir)
    after = collect_cell_values(revised_inputs)
    expected = []
    for cell_key in before | after:
        old = before.get(cell_key)
        new = after.get(cell_key)
        if old is None or new is None:
            expected.append(
                (*cell_key, old, new, None, "filled" if old is None else "blanked")
            )
        else:
            effect = "unchanged" if new == pytest.approx(old, rel=1e-10) else "revised"
            expected.append((*cell_key, old, new, new - old, effect))
    assert any(row[-1] == "revised" for row in expected)
    assert_same_rows(plans.pending_revision_impact(spark, input_dir), expected)


@pytest.mark.parametrize("without_id", [1, 300])
def test_merge_with_hot_key_preserves_rows_with_null_ids(
    spark, monkeypatch, without_id
):
    monkeypatch.setattr("climatally.plans.revisions.corrections.ROWS_PER_BUCKET", 200)
    ids = [7] * 300 + [None] * without_id + [1, 2]
    corrections = [
        make_correction(n, 1, "delete", {"entry_id": entry_id})
        for n, entry_id in enumerate([1, None])
    ]
    inputs = source(
        spark,
        aid_ledger=[make_entry(entry_id=entry_id) for entry_id in ids],
        ledger_corrections=corrections,
    )
    merged_df = plans.merge_ledger_corrections(spark, inputs).select("entry_id")
    assert_same_rows(merged_df, [(entry_id,) for entry_id in ids if entry_id != 1])


def test_revaluation_journal_has_one_row_per_release_and_payment(spark, out):
    def make_release(release_id, day, status, share, partner="Bank"):
        fields = {
            "agreement_partner": partner,
            "year": 2020,
            "share": share,
            "status": status,
        }
        return fields | {
            "published_at": datetime(2024, 1, day),
            "release_id": release_id,
        }

    inputs = source(
        spark,
        aid_ledger=[make_core_contribution(10.0, entry_id=1)] * 2
        + [make_core_contribution(None, entry_id=2, agreement_partner="New")],
        imputed_shares=[{"agreement_partner": "Bank", "year": 2020, "share": 0.2}],
        share_releases=[
            make_release(9, 1, "provisional", 0.9),
            *[make_release(3, 2, "official", 0.5)] * 2,
            make_release(4, 2, "official", 0.4),
            make_release(5, 3, "draft", 0.1),
            make_release(6, 1, "provisional", 0.3, "New"),
            make_release(7, 1, "official", 0.3, "Never paid"),
        ],
    )
    expected = [
        (9, 1, 0.2, 0.2, 0.0),
        (3, 1, 0.2, 0.5, 3.0),
        (4, 1, 0.5, 0.4, -1.0),
    ] * 2
    expected.append((6, 2, None, 0.3, 0.0))
    for _ in range(2):
        journal_df = plans.share_revaluation_journal(spark, inputs, out)
        assert_same_rows(journal_df.drop("agreement_partner", "year"), expected)


def test_revaluation_journal_reconciles_with_restatement(spark, sample):
    join_keys = ["agreement_partner", "year"]
    totals_df = (
        plans.share_revaluation_journal(spark, sample)
        .groupBy(join_keys)
        .sum("change_mnok")
    )
    joined_df = totals_df.join(
        plans.restate_imputed_aid(spark, sample), join_keys, "full"
    ).fillna(0.0)
    assert_same_rows(
        joined_df.select(*join_keys, "sum(change_mnok)"),
        joined_df.select(*join_keys, "change_mnok"),
    )
