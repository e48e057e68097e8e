"""Tests for the many-to-many join, compared with a nested-loop join."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from climatally import plans
from climatally.operators.grid_join import many_to_many_join
from tests.building import make_core_contribution, make_df, source
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "most_repeats, pairs_per_cell", [(3, 10), (50, 10), (50, 10**6)]
)
def test_emits_each_matching_pair_exactly_once(
    spark, how, most_repeats, pairs_per_cell
):
    rng = random.Random(1)
    counts = {
        "both": (40, 50),
        None: (25, 9),
        "left": (90, 1),
        "right": (1, 50),
        "few": (2, 2),
    }
    counts |= {"unmatched": (60, 0), "lonely": (1, 0), "unused": (0, 50)}
    left_rows, right_rows = [], []
    for key, (n_left, n_right) in counts.items():
        left_rows += [(rng.randrange(3), key, 1) for _ in range(n_left)]
        right_rows += [
            (key, 1, rng.choice([None, 1, 2]))
            for _ in range(min(n_right, most_repeats))
        ]
    expected = []
    for left_row in left_rows:
        matches = [
            right_row[2] for right_row in right_rows if right_row[:2] == left_row[1:]
        ]
        expected += [
            (*left_row, value) for value in matches or [None] * (how == "left")
        ]
    joined_df = many_to_many_join(
        make_df(spark, "a int, key string, year int", left_rows).repartition(3),
        make_df(spark, "key string, year long, b int", right_rows),
        ["key", "year"],
        how,
        pairs_per_cell,
    )
    assert joined_df.columns == ["a", "key", "year", "b"]
    assert_same_rows(joined_df, expected)


@pytest.mark.usefixtures("nothing_fits")
def test_hot_key_with_identical_rows_is_distributed_across_partitions(spark):
    def make_skewed_df(num_rows, value_col):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
        return spark.range(num_rows, numPartitions=1).select(
            key.alias("key"), key.alias(value_col)
        )

    left_df = make_skewed_df(6000, "a")
    right_df = make_skewed_df(1500, "b")
    joined_df = many_to_many_join(left_df, right_df, ["key"], pairs_per_cell=20_000)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 500 + 1000
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_handles_empty_inputs_and_rejects_unsupported_join_type(spark):
    non_empty_df = spark.range(2)
    empty_df = spark.range(0).withColumn("b", lit(1))
    assert_same_rows(
        many_to_many_join(non_empty_df, empty_df, ["id"], "left"),
        [(0, None), (1, None)],
    )
    assert many_to_many_join(empty_df, non_empty_df, ["id"]).isEmpty()
    with pytest.raises(ValueError, match="full"):
        many_to_many_join(non_empty_df, empty_df, ["id"], "full")


@pytest.mark.usefixtures("nothing_fits")
def test_duplicate_share_keys_fan_out_imputed_payments(spark):
    shares = [
        {"agreement_partner": "Bank", "year": 2020, "share": share}
        for share in (0.1, 0.5)
    ]
    inputs = source(
        spark,
        aid_ledger=[make_core_contribution(10.0), make_core_contribution(30.0)],
        imputed_shares=shares,
    )
    detail_df = plans.imputed_multilateral_detail(spark, inputs)
    assert_same_rows(detail_df.select("climate_aid_mnok"), zip([1.0, 3.0, 5.0, 15.0]))
