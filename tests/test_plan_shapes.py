"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from climatally import plans
from climatally.operators import membership
from climatally.plans.audit import ledger_rows
from climatally.plans.intake.exports import classify_lines
from climatally.plans.revisions import editions
from climatally.plans.revisions.corrections import StoredLedger
from climatally.plans.statements import build_query
from climatally.plans.tables.accounts import yearly_accounts
from climatally.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import find_plan_nodes, count_shuffled_rows

SINGLE_PASS_JOBS = [
    yearly_accounts,
    plans.agreement_list_audit,
    plans.aid_to_finance_bridge,
    plans.approx_agreement_counts,
    plans.climate_aid_change_breakdown,
    plans.climate_aid_vintages,
    plans.convention_climate_finance,
    plans.fund_share_by_investee,
    plans.imputed_by_body,
    plans.marker_change_history,
    plans.marker_weight_sensitivity,
    plans.partner_finance_by_channel,
    plans.provisional_imputed_aid,
    plans.recipient_key_figures,
    plans.reconcile_ledgers,
    plans.region_climate_rollup,
    plans.register_marker_conflicts,
    plans.restate_imputed_aid,
    plans.share_coverage_gaps,
    plans.top_climate_agreements,
]
# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxMetadataStringLength", "5000")

    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS)
def test_ledger_is_scanned_once_and_aggregated_before_shuffle(
    spark, sample, explain, job
):
    plan = explain(job(spark, sample))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert plan.count("/aid_ledger.parquet") == 1
    plan_above_scan = plan.partition("/aid_ledger.parquet")[0]
    assert (
        re.findall("Aggregate|Exchange|Join|Window", plan_above_scan)[-1] == "Aggregate"
    )


def test_account_scan_prunes_columns_and_pushes_down_filters(spark, sample, explain):
    plan = explain(yearly_accounts(spark, sample, ["climate_aid"]))
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == {
        "year",
        "type_of_flow",
        "type_of_agreement",
        "adaptation_marker",
        "mitigation_marker",
        "disbursed_mill_nok",
    }
    assert (
        "GreaterThanOrEqual(year,2014)" in plan and "EqualTo(type_of_flow,ODA)" in plan
    )


def test_export_parsing_avoids_shuffle_and_stays_under_jit_limit(
    spark, sample, explain
):
    classified_df = classify_lines(read_table(spark, sample, "ledger_export_lines"))
    quarantined_df = classified_df.filter("kind = 'quarantine'").select(
        "line_text", "fault", "bad_column"
    )
    for df in (classified_df, quarantined_df):
        assert "Exchange" not in explain(df)
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.fixture
def written_plans(spark, setting, monkeypatch):
    """Capture the physical plan of every subsequent DataFrame write."""
    setting("spark.sql.adaptive.enabled", "false")
    captured_plans = []
    original_write = type(spark.range(0)).write

    def spy(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan())
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy))
    return captured_plans


def with_full_row_shuffle_counts(write_fn, shuffle_counts):
    """Wrap `write_fn` to first append the number of full ledger rows shuffled to `shuffle_counts`."""
    return lambda df, *args: shuffle_counts.append(
        count_shuffled_rows(df, "sector")
    ) or write_fn(df, *args)


def get_scanned_paths(plan):
    scans = find_plan_nodes(plan, "Scan parquet")
    return [scan.relation().location().rootPaths().mkString(" ") for scan in scans]


@pytest.mark.usefixtures("nothing_fits")
def test_quality_report_limits_full_row_shuffles_to_suspect_rows(
    spark, sample, setting, monkeypatch
):
    setting("spark.sql.adaptive.enabled", "false")
    shuffle_counts = []
    for module, name in ((membership, "materialise"), (ledger_rows, "store_table")):
        monkeypatch.setattr(
            module,
            name,
            with_full_row_shuffle_counts(getattr(module, name), shuffle_counts),
        )
    plans.ledger_quality_report(spark, sample)
    assert 0 < sum(shuffle_counts) < read_table(spark, sample, "aid_ledger").count() / 8


@pytest.mark.usefixtures("nothing_fits")
def test_annual_update_avoids_shuffling_unchanged_rows(
    spark, sample, out, setting, monkeypatch
):
    setting("spark.sql.adaptive.enabled", "false")
    shuffle_counts = []
    monkeypatch.setattr(
        editions,
        "write_table",
        with_full_row_shuffle_counts(editions.write_table, shuffle_counts),
    )
    first_run_rows = plans.annual_update(spark, sample, out).collect()
    ledger_df = read_table(spark, sample, "aid_ledger")
    corrected_df = ledger_df.join(
        read_table(spark, sample, "ledger_corrections"), "entry_id", "semi"
    )
    assert (
        corrected_df.count() / 2
        < sum(shuffle_counts)
        < corrected_df.count() + ledger_df.count() / 100
    )
    assert_same_rows(plans.annual_update(spark, sample, out), first_run_rows)


@pytest.mark.usefixtures("nothing_fits")
def test_compaction_avoids_shuffling_stored_rows_and_reads_log_incrementally(
    spark, sample, out, written_plans, monkeypatch
):
    monkeypatch.setattr("climatally.plans.revisions.corrections.ROWS_PER_BUCKET", 7000)
    ledger = StoredLedger(spark, out)
    corrections_df = read_table(spark, sample, "ledger_corrections")
    ledger.create_if_absent(read_table(spark, sample, "aid_ledger"))
    for parity in (0, 1):
        ledger.record(corrections_df.filter(f"correction_id % 2 = {parity}"))
        written_plans.clear()
        ledger.fold()

    scanned_paths = [path for plan in written_plans for path in get_scanned_paths(plan)]
    assert any("/ledger/" in path for path in scanned_paths)
    assert set(
        re.findall(r"/correction_log/_versions/version=(\d+)", " ".join(scanned_paths))
    ) == {"2"}
    shuffles = [
        node for plan in written_plans for node in find_plan_nodes(plan, "Exchange")
    ]
    # Only the IDs and years of entries that match a correction are shuffled out of a bucket.
    (ledger_shuffle,) = [
        node for node in shuffles if "/ledger/" in " ".join(get_scanned_paths(node))
    ]
    assert (
        ledger_shuffle.schema().simpleString()
        == "struct<entry_id:bigint,ordinary:array<int>>"
    )
    assert "LeftSemi" in ledger_shuffle.toString()
    assert ledger.entries.buckets.count == 3 and not spark.catalog.listTables()
    assert_matches_sql(ledger.read(), build_query("merge_ledger_corrections"), sample)
