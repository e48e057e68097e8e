"""Tests for audit trail contents and mismatch detection."""

import pytest
from pyspark.sql import functions as F

from climatally import plans
from tests.building import make_entry, table
from tests.comparing import assert_same_rows


def read_mismatches(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/trail/mismatches")


def test_trail_reports_mismatches_only_after_ledger_changes(spark, worked, out, caplog):
    plans.build_all_tables(spark, worked, out)
    trail_df = plans.delivered_cell_trail(spark, worked, out).filter(
        "table_name = 'oda_climate'"
    )
    assert_same_rows(
        trail_df.filter("year = 2015").select("route", "contribution_mnok"),
        [("marker", 40.0), ("marker", 30.0), ("capital", 200.0), ("imputed", 4.5)],
    )
    assert read_mismatches(spark, out).isEmpty() and "add up" not in caplog.text

    late_entries = [
        make_entry(1e-6, (2, 0), year=2014),
        make_entry(None, year=2015),
        make_entry(7.0, (2, 0), year=2019),
    ]
    ledger_df = worked["aid_ledger"].union(table(spark, "aid_ledger", late_entries))
    plans.delivered_cell_trail(spark, worked | {"aid_ledger": ledger_df}, out)
    assert_same_rows(
        read_mismatches(spark, out)
        .filter("table_name = 'oda_climate'")
        .drop("table_name", "label"),
        [(2014, 50.0, 50.000001), (2015, 70.0, None), (2019, None, 7.0)],
    )
    assert "do not add up" in caplog.text


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_fresh_build_has_no_trail_mismatches(spark, request, data, out):
    plans.delivered_cell_trail(spark, request.getfixturevalue(data), out)
    assert read_mismatches(spark, out).collect() == []


def test_investment_contributions_sum_to_fund_share(spark, sample):
    totals_df = (
        plans.fund_share_trail(spark, sample)
        .groupBy("share_year")
        .agg(F.sum("share_part"))
    )
    shares_df = plans.fund_capitalisation_share(spark, sample).filter("year > 2014")
    assert_same_rows(totals_df, shares_df.select("year", "share_2yr"))
