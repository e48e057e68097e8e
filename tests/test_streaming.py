"""Tests that streaming jobs match batch results across restarts, crashes and replays."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from climatally import streaming
from climatally.plans.statements import build_query
from climatally.sources.tables import read_table
from climatally.sources.versions import CommitLog
from tests.building import (
    make_capital_payment,
    make_correction,
    make_entry,
    make_investment,
    source,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb

NUM_PARTS = 4


@pytest.fixture(params=["before", "after"])
def stream_with_crash(request, awkward, tmp_path, monkeypatch):
    """Stream an edge-case table in micro-batches, crashing the second before or after its commit."""
    original_add = CommitLog.add

    def crash_on_commit(commit_log, record):
        if request.param == "after":
            original_add(commit_log, record)
        raise InterruptedError

    def run(job_factory):
        arrow_table = pq.read_table(f"{awkward}/{job_factory().table}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def process_parts(*parts):
            for part in parts:
                part_table = arrow_table.take(
                    list(range(part, len(arrow_table), NUM_PARTS))
                )
                pq.write_table(part_table, input_dir / f"{part}.parquet")
            job = job_factory()
            job.catch_up(job.watch(str(input_dir), files_per_batch=1))
            return job

        process_parts(0)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitLog, "add", crash_on_commit)
            process_parts(1)
        return process_parts(2, 3)

    return run


def fetch_sql_rows(input_dir, columns, query_name):
    with connect_duckdb(input_dir) as conn:
        return conn.sql(f"SELECT {columns} FROM ({build_query(query_name)})").fetchall()


def test_totals_count_each_row_exactly_once(spark, awkward, out, stream_with_crash):
    job = stream_with_crash(lambda: streaming.ClimateTotals(spark, out))
    aid_by_group = defaultdict(list)
    for *group_key, aid in fetch_sql_rows(
        awkward, "year, climate_aid_type, net * climate_weight", "aid_rows"
    ):
        aid_by_group[tuple(group_key)].append(aid)
    expected = [
        (
            *group_key,
            len(amounts),
            amounts.count(None),
            None if None in amounts else sum(amounts),
        )
        for group_key, amounts in aid_by_group.items()
    ]
    assert_same_rows(job.result(), expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streamed_channels_match_batch_oda_climate_table(
    spark, awkward, out, stream_with_crash
):
    job = stream_with_crash(lambda: streaming.ClimateAidChannels(spark, out, awkward))
    assert_matches_sql(job.result(), build_query("oda_climate"), awkward)


def test_bookings_count_each_entry_exactly_once(spark, awkward, out, stream_with_crash):
    job = stream_with_crash(
        lambda: streaming.MonthlyBookings(spark, out, state_partitions=4)
    )
    predicate = "type_of_flow = 'ODA' AND type_of_agreement <> 'Rammeavtale' AND climate_weight > 0"
    columns = (
        f"{predicate}, entry_id, booked_at, extending_agency, net * climate_weight"
    )
    aid_by_group = defaultdict(dict)
    for is_eligible, entry_id, booked_at, agency, aid in fetch_sql_rows(
        awkward, columns, "weighted_rows"
    ):
        if is_eligible and booked_at:
            aid_by_group[booked_at.date().replace(day=1), agency][entry_id] = aid or 0.0
    expected = [
        (
            *group_key,
            len(amounts),
            *(
                sum(clamp(mnok, 0.0) for mnok in amounts.values())
                for clamp in (max, min)
            ),
        )
        for group_key, amounts in aid_by_group.items()
    ]
    assert_same_rows(job.result(), expected)


def test_streamed_corrections_match_batch_merge(spark, awkward, out, stream_with_crash):
    job = stream_with_crash(
        lambda: streaming.CorrectionsMerge(spark, out, awkward, fold_every=3)
    )
    assert_matches_sql(
        job.ledger.entries.read(), build_query("merge_ledger_corrections"), awkward
    )
    corrections_df = read_table(spark, awkward, "ledger_corrections")
    invalid_df = corrections_df.filter("change_type IS NULL OR change_type = 'UPSERT'")
    assert_same_rows(job.ledger.quarantine.read(), invalid_df)


def test_stale_corrections_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, tmp_path, out
):
    inputs = source(spark, aid_ledger=[make_entry(entry_id=1), make_entry(entry_id=2)])
    newer = [
        make_correction(1, 9, "delete", {"entry_id": 1}),
        make_correction(2, 9, "upsert", make_entry(2.0, (1, 2), entry_id=2)),
        make_correction(3, 9, "upsert", make_entry(3.0, entry_id=3)),
        make_correction(4, 9, "delete", make_entry(entry_id=4)),
    ]
    older = [
        make_correction(10 + n, 1, "upsert", make_entry(99.0, entry_id=n))
        for n in range(1, 5)
    ]
    for name, corrections in {"newer": newer, "older": older}.items():
        write_table(
            tmp_path / "inbox" / f"{name}.parquet", "ledger_corrections", corrections
        )
        job = streaming.CorrectionsMerge(spark, out, inputs)
        job.catch_up(job.watch(str(tmp_path / "inbox")))

    assert_same_rows(
        job.ledger.read().select("entry_id", "correction_id"), [(2, 2), (3, 3)]
    )
    assert_same_rows(
        job.result(),
        [
            (1, 1, "deleted", None, None, None, None),
            (2, 2, "updated", 2020, 1, 2, 2e6),
            (3, 3, "inserted", 2020, 0, 0, 3e6),
            (4, 4, "absent", None, None, None, None),
        ],
    )


@pytest.mark.parametrize("sink_committed", [True, False])
def test_streamed_export_lines_match_batch_ingestion(
    spark, awkward, tmp_path, out, sink_committed
):
    lines = pq.read_table(f"{awkward}/ledger_export_lines.parquet").to_pylist()
    for part in range(NUM_PARTS):
        write_table(
            tmp_path / "in" / f"{part}.parquet",
            "ledger_export_lines",
            lines[part::NUM_PARTS],
        )
        job = streaming.ExportIngest(spark, out)
        job.catch_up(job.watch(str(tmp_path / "in")))
        if part == 1:
            # Delete this batch's commit files to simulate a crash before they were written.
            log_dirs = [
                "_checkpoint/commits",
                *([] if sink_committed else ["landing/_spark_metadata"]),
            ]
            for commit_file in (
                Path(out, log_dir, name)
                for log_dir in log_dirs
                for name in ("1", ".1.crc")
            ):
                commit_file.unlink()

    entries_df = job.landing.entries()
    quarantined_df = job.landing.quarantine()
    assert_matches_sql(entries_df, build_query("ingest_ledger_export"), awkward)
    assert_matches_sql(quarantined_df, build_query("quarantine_export_lines"), awkward)
    assert_same_rows(
        job.result().groupBy().sum("line_count", "accepted_count", "refused_count"),
        [(len(lines), entries_df.count(), quarantined_df.count())],
    )


def test_running_stream_updates_output_after_each_micro_batch(spark, tmp_path, out):
    batches = [
        (
            [
                make_investment(10.0, (0, 2), year=2021),
                make_capital_payment(100.0, year=2021),
            ],
            0.0,
        ),
        ([make_investment(30.0, year=2019)], 25.0),
        ([make_investment(None, year=2019)], None),
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lookup_tables = source(spark, capital_agreements=[{"agreement_number": "CAP-1"}])
    job = streaming.ClimateAidChannels(spark, out, lookup_tables)
    query = job.start(job.watch(str(input_dir)), interval="100 milliseconds")
    try:
        for batch_id, (rows, expected_climate_capital) in enumerate(batches):
            write_table(tmp_path / "next.parquet", "aid_ledger", rows)
            (tmp_path / "next.parquet").rename(input_dir / f"{batch_id}.parquet")
            while not Path(out, "_checkpoint", "commits", str(batch_id)).exists():
                query.processAllAvailable()
            cell_df = (
                job.result().filter("row_order = 2 AND year = 2021").select("value")
            )
            assert_same_rows(cell_df, [(expected_climate_capital,)])
    finally:
        query.stop()
