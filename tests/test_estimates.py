"""Tests for sketch-based estimates against exact counts and ranks."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from climatally import plans
from climatally.plans.statements import build_query
from tests.building import make_entry
from tests.comparing import assert_same_rows, connect_duckdb


def aid_rows(data_dir, columns):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(f"SELECT {columns} FROM ({build_query('aid_rows')})").fetchall()


def make_large_ledger(spark, num_rows, **columns):
    """Build `num_rows` climate-marked payments that differ only in `id` and the given columns."""
    default_columns = {
        name: lit(value) for name, value in make_entry(markers=(1, 0)).items()
    }
    return spark.range(num_rows).withColumns(default_columns | columns)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_distinct_counts_are_exact_within_sketch_capacity(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    columns = (
        "recipient_country, year, climate_weight, agreement_number, agreement_partner"
    )
    for country, year, weight, *agreement_fields in aid_rows(data_dir, columns):
        if weight:
            groups["country_year", country, year].append(agreement_fields)
            groups["country", country, None].append(agreement_fields)
            groups["year", None, year].append(agreement_fields)
            groups["all", None, None].append(agreement_fields)
    expected = [
        (*group, len(rows), *(len(set(values) - {None}) for values in zip(*rows)))
        for group, rows in groups.items()
    ]
    assert_same_rows(plans.approx_agreement_counts(spark, data_dir), expected)


def test_high_cardinality_counts_are_within_tolerance_and_ignore_duplicates(spark):
    ledger_df = make_large_ledger(
        spark, 300_000, agreement_number=col("id").cast("string")
    )
    baseline_df = plans.approx_agreement_counts(spark, {"aid_ledger": ledger_df}).drop(
        "row_count"
    )
    assert baseline_df.first().agreement_count == pytest.approx(300_000, rel=0.03)
    duplicated_inputs = {"aid_ledger": ledger_df.union(ledger_df).repartition(13)}
    assert_same_rows(
        plans.approx_agreement_counts(spark, duplicated_inputs).drop("row_count"),
        baseline_df,
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_quantiles_are_observed_payments_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for year, climate_type, amount in aid_rows(
        data_dir, "year, climate_aid_type, disbursed_nok"
    ):
        if amount is not None and amount > 0:
            groups[year, climate_type].append(amount)

    result = plans.approx_payment_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for year, climate_type, count, *estimates in result:
        amounts = groups[year, climate_type]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) / count <= quantile + 0.005
            )
            assert (
                sum(amount <= estimate for amount in amounts) / count
                >= quantile - 0.005
            )


def test_quantiles_stay_within_tolerance_after_merging_many_sketches(spark):
    ledger_df = make_large_ledger(
        spark, 500_000, disbursed_nok=col("id") + 1.0
    ).repartition(40)
    row = plans.approx_payment_quantiles(spark, {"aid_ledger": ledger_df}).first()
    assert row[3:] == pytest.approx((250_000, 450_000, 495_000), abs=500_000 * 0.001)
