"""Tests that streaming sums are bit-identical regardless of input order or batching."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from climatally import streaming
from climatally.operators.exact_sums import (
    build_accumulators,
    merge,
    merge_subtotals,
    finalize_accumulators,
)
from climatally.plans.tables import accounts
from climatally.policy import STANDARD_POLICY
from climatally.streaming.running_sums import MissingBatchesError, RunningSums
from tests.building import (
    make_core_contribution,
    make_entry,
    make_df,
    make_investment,
    source,
    write_table,
)


@pytest.fixture(params=["totals", "channels", "bookings"])
def new_job(request, spark, sample):
    return {
        "totals": partial(streaming.ClimateTotals, spark),
        "channels": partial(streaming.ClimateAidChannels, spark, source=sample),
        "bookings": partial(streaming.MonthlyBookings, spark, state_partitions=2),
    }[request.param]


def run_stream(job_factory, input_dir):
    job = job_factory(f"{input_dir}_job")
    job.catch_up(job.watch(str(input_dir), files_per_batch=1))
    return job.result()


def test_single_batch_and_three_reversed_batches_are_bit_identical(
    new_job, sample, tmp_path
):
    ledger = pq.read_table(f"{sample}/aid_ledger.parquet")
    results = []
    reversed_batches = [
        ledger.take(list(range(offset, len(ledger), 3))[::-1]) for offset in range(3)
    ]
    for name, batches in {"whole": [ledger], "backwards": reversed_batches}.items():
        (tmp_path / name).mkdir()
        for batch_index, batch in enumerate(batches):
            pq.write_table(batch, tmp_path / name / f"{batch_index}.parquet")
        results.append(set(run_stream(new_job, tmp_path / name).collect()))
    assert len(results[0]) > 40 and results[0] == results[1]


def test_large_booking_reversed_in_later_batch_causes_no_precision_loss(
    spark, tmp_path
):
    batches = [
        [make_entry(0.1, (2, 0)), make_entry(1e16, (2, 0))],
        [make_entry(-1e16, (2, 0))],
    ]
    for batch_index, rows in enumerate(batches):
        write_table(tmp_path / "inbox" / f"{batch_index}.parquet", "aid_ledger", rows)
    job_factory = partial(streaming.ClimateAidChannels, spark, source=source(spark))
    assert (
        run_stream(job_factory, tmp_path / "inbox")
        .filter("row_order = 1")
        .first()
        .value
        == 0.1
    )


def test_subtotal_state_does_not_grow_with_agreements_or_partners(spark):
    ledger = [
        make_investment(1.0, year=2023, agreement_number=f"A-{n}") for n in range(100)
    ]
    ledger += [
        make_core_contribution(1.0, agreement_partner=f"Body {n}") for n in range(100)
    ]
    series = list(accounts.SERIES)
    partials_df = accounts.aggregate_ledger_partials(
        spark, source(spark, aid_ledger=ledger), series, STANDARD_POLICY
    )
    assert merge_subtotals(partials_df, accounts.required_amounts(series)).count() == 2


def test_replayed_batch_is_idempotent_and_missing_batch_raises(spark, out):
    sums = RunningSums(spark, out, partial(merge, by=[]))
    batch_df = build_accumulators(make_df(spark, "x double", [(0.5,)]), [], {"x": "x"})
    with pytest.raises(MissingBatchesError):
        sums.add(batch_df, 1)
    for batch_id in (0, 1, 1):
        sums.add(batch_df, batch_id)
    with pytest.raises(MissingBatchesError):
        sums.add(batch_df, 3)
    assert finalize_accumulators(sums.read(), [], ["x"]).collect() == [(1.0,)]
