"""Tests that jobs with an equivalent SQL query return the same results as that query."""

from functools import partial

import pytest

from climatally import plans
from climatally.plans.statements import build_query, find_sql_files
from climatally.workspace import run_concurrently
from tests.comparing import assert_matches_sql

JOBS = sorted(set(plans.__all__) & set(find_sql_files()))
JOBS_WITH_LOOKUPS = [
    "agreement_lineage",
    "build_all_tables",
    "delivered_cell_trail",
    "framework_climate_rollup",
    "fund_share_trail",
    "guess_export_types",
    "imputed_multilateral_detail",
    "ledger_quality_report",
    "merge_ledger_corrections",
    "quarantine_export_lines",
    "refresh_changed_years",
    "share_revaluation_journal",
]


def assert_job_matches_sql(spark, job, *data_dirs):
    """Assert that `job` matches its SQL query on each dataset.

    The datasets are small, so the comparisons run concurrently.
    """

    def compare(data_dir):
        try:
            assert_matches_sql(
                getattr(plans, job)(spark, data_dir), build_query(job), data_dir
            )
        except AssertionError as exc:
            raise AssertionError(f"in {data_dir}: {exc}") from exc

    run_concurrently(spark, (partial(compare, data_dir) for data_dir in data_dirs))


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_job_matches_sql_when_tables_exceed_broadcast_threshold(
    spark, job, sample, awkward, empty
):
    assert_job_matches_sql(spark, job, sample, awkward, empty)
