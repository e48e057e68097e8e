"""Tests for the DataFrame operators, compared with brute-force Python implementations."""

import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, spark_partition_id, when

from climatally.operators import hierarchy, joins, ranking, reshape, sampling, series
from tests.building import make_df
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("join", [joins.join_null_safe, joins.lookup, joins.split_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_joins_are_null_safe_and_preserve_duplicates(spark, join, how):
    keys = ["hot"] * 500 + [None] * 300 + [f"k{index}" for index in range(700)]
    value_by_key = {"hot": 1, None: 2, "k5": 3, "unused": 4}
    facts_df = make_df(spark, "key string", zip(keys)).repartition(5)
    expected = {
        "inner": [(key, value_by_key[key]) for key in keys if key in value_by_key],
        "left": [(key, value_by_key.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in value_by_key],
        "left_anti": [(key,) for key in keys if key not in value_by_key],
    }
    dimension_df = make_df(spark, "key string, value int", value_by_key.items())
    assert_same_rows(join(facts_df, dimension_df, ["key"], how), expected[how])


@pytest.mark.usefixtures("nothing_fits")
def test_non_broadcast_lookup_keeps_hot_key_distributed(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    facts_df = spark.range(0, 60_000, numPartitions=20).select(skewed_key)
    joined_df = joins.lookup(facts_df, spark.range(60_000), ["id"], "inner")
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*"), count_if(joined_df.id == 0)
    )
    _, row_counts, hot_key_counts = zip(*partition_stats_df.collect())
    assert (sum(row_counts), sum(hot_key_counts), max(hot_key_counts)) == (
        60_000,
        20_000,
        1000,
    )


def test_split_join_without_hot_keys_matches_regular_join(spark):
    joined_df = joins.split_join(
        spark.range(50_000), spark.range(10, 20), ["id"], "left_anti"
    )
    assert joined_df.count() == 49_990


def test_split_join_matches_int_and_long_keys(spark):
    joined_df = joins.split_join(
        spark.range(3), make_df(spark, "id int", [(2,)]), ["id"], "inner"
    )
    assert_same_rows(joined_df, [(2,)])


def test_flag_members_ignores_duplicates_and_is_null_safe(spark):
    df = make_df(spark, "key string", zip(["a", "b", None]))

    def flag_rows(*members):
        return joins.flag_members(
            df, make_df(spark, "key string", zip(members)), ["key"], "listed"
        )

    assert_same_rows(flag_rows("a", "a"), [("a", True), ("b", False), (None, False)])
    assert_same_rows(flag_rows(None), [("a", False), ("b", False), (None, True)])


def test_pivot_round_trip_preserves_values_and_fills_missing_cells_with_null(spark):
    cells = [("a", 2020, 1.0), ("a", 2021, None), (None, 2021, 2.0)]
    long_df = make_df(spark, "label string, year int, value double", cells)
    wide_df = reshape.pivot_years(long_df, ["label"], "value", [2020, 2021], "y")
    assert wide_df.columns == ["label", "y2020", "y2021"]
    unpivoted_df = reshape.unpivot_years(wide_df, ["label"], "value", "y")
    assert_same_rows(unpivoted_df, [*cells, (None, 2020, None)])


def test_total_rows_ignore_null_values_and_are_distinct_from_null_labels(spark):
    cells = [(1, "a", 1.0), (1, "b", None), (1, None, 2.0), (2, "a", None)]
    long_df = make_df(spark, "year int, label string, value double", cells)
    assert_same_rows(
        reshape.with_total_rows(long_df, ["year"], "label", "value", "Total"),
        [*cells, (1, "Total", 3.0), (2, "Total", 0.0)],
    )


def test_two_year_share_starts_at_zero_and_skips_missing_years(spark):
    rows = [
        ("a", 2014, 40.0, 100.0, 0.0),
        ("a", 2015, 60.0, 300.0, 0.25),
        ("a", 2017, 20.0, 100.0, 0.2),
        ("b", 2014, None, None, 0.0),
        ("b", 2015, 0.0, 0.0, None),
        ("b", 2016, 0.0, 0.0, None),
    ]
    yearly_df = make_df(
        spark, "entity string, year int, part double, whole double", rows
    )
    share = series.two_year_share(col("part"), col("whole"), ["entity"])
    assert_same_rows(yearly_df.withColumn("share", share), rows)


def test_as_of_join_matches_only_same_or_earlier_year(spark):
    query_rows = [("a", 1), ("a", 2), ("a", 9), (None, 5), ("b", 5)]
    query_df = make_df(spark, "key string, year int", query_rows)
    history_rows = [("a", 2, 20), ("a", 4, 40), ("a", None, 0), (None, 3, 30)]
    history_df = make_df(spark, "key string, year int, value int", history_rows)
    assert_same_rows(
        series.join_as_of_year(query_df, history_df, ["key"], "found").select(
            "key", "year", "found.value"
        ),
        [("a", 1, None), ("a", 2, 20), ("a", 9, 40), (None, 5, 30), ("b", 5, None)],
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = ranking.with_global_row_number(
        spark.range(1000).repartition(7), [desc("id")]
    )
    assert [tuple(row) for row in ranked_df.collect()] == [
        (n + 1, 999 - n) for n in range(1000)
    ]


@pytest.mark.parametrize("key_range", [2**9, 2**20, 2**40, 2**63])
@pytest.mark.parametrize("largest_size", [2, 10**16])
def test_systematic_sample_matches_exact_reference_across_key_ranges(
    spark, key_range, largest_size
):
    rng, num_draws = random.Random(key_range), 100
    rows, expected = [], []
    for group, count in enumerate([1, 200, 400]):
        keys = sorted({rng.randrange(-key_range, key_range) for _ in range(count)})
        sizes = [rng.randint(1, largest_size) for _ in keys]
        rows += [(group, key, size) for key, size in zip(keys, sizes)]
        for draw_number in range(1, num_draws + 1):
            selection_point = sum(sizes) * Fraction(2 * draw_number - 1, 2 * num_draws)
            index = next(
                i
                for i, cumulative in enumerate(accumulate(sizes))
                if cumulative >= selection_point
            )
            expected.append((group, keys[index], sizes[index], sum(sizes), draw_number))
    units_df = make_df(spark, "batch int, key bigint, size bigint", rows).repartition(3)
    assert_same_rows(
        sampling.systematic_sample(units_df, ["batch"], "key", "size", num_draws),
        expected,
    )


def reference_ancestors(parents, node):
    path, seen = [node], {node}
    while parents[path[-1]] in parents and parents[path[-1]] not in seen:
        path.append(parents[path[-1]])
        seen.add(path[-1])
    return path


def random_parent_links(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, -1, *range(150)]) for node in range(150)}


def make_cycle(start_id, length):
    nodes = random.Random(length).sample(range(start_id, start_id + length), length)
    return dict(zip(nodes, [*nodes[1:], nodes[0]]))


HIERARCHIES = {
    "roots only": {1: None, 2: 99},
    "own parent": {1: 1, 2: 1},
    "deep chain": {node: node - 1 or None for node in range(1, 1100)},
    "broken chain": {node: node - 1 for node in range(1, 34)},
    "star": {0: None} | dict.fromkeys(range(1, 500), 0),
    "rings": make_cycle(0, 2)
    | make_cycle(10, 3)
    | make_cycle(100, 16)
    | make_cycle(200, 37),
    "long tail into a ring": make_cycle(0, 4)
    | {node: node - 1 for node in range(4, 70)},
    "random": random_parent_links(1),
    "other random": random_parent_links(2),
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_roots_match_reference_traversal(spark, shape):
    parents, expected = HIERARCHIES[shape], []
    for node in parents:
        path = reference_ancestors(parents, node)
        next_parent = parents[path[-1]]
        status = "complete" if next_parent is None else "broken"
        root_info = (
            (None, None, "cycle")
            if next_parent in parents
            else (path[-1], len(path) - 1, status)
        )
        expected.append((node, *root_info))
    edges_df = make_df(spark, "node int, parent int", parents.items())
    assert_same_rows(hierarchy.trace_roots(edges_df), expected)


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_descendant_sums_match_reference_traversal(spark, shape):
    parents = HIERARCHIES[shape]
    descendants = {node: [] for node in parents}
    for node in parents:
        for ancestor in reference_ancestors(parents, node)[1:]:
            descendants[ancestor].append(node)
    rows = [(node, parent, 1, node / 4) for node, parent in parents.items()]
    nodes_df = make_df(spark, "node int, parent int, members int, amount double", rows)
    assert_same_rows(
        hierarchy.sum_descendants(nodes_df, ["members", "amount"]).drop("parent"),
        [
            (node, len(members), sum(members) / 4)
            for node, members in descendants.items()
        ],
    )


def test_pivot_rejects_duplicate_cells(spark):
    cells_df = make_df(
        spark, "label string, year int, value double", [("a", 1, 1.0), ("a", 1, None)]
    )
    with pytest.raises(Exception, match="same cell"):
        reshape.pivot_years(cells_df, ["label"], "value", [1]).collect()


def test_size_estimate_includes_binary_and_nested_values(spark):
    df = make_df(
        spark,
        "raw binary, inner struct<text: string>",
        [(bytes(500), {"text": "x" * 700})],
    )
    assert 1200 < df.select(joins.estimate_size_bytes(df)).first()[0] < 1400


def test_large_top_per_group_matches_full_sort(spark):
    df = spark.range(30_000).select((col("id") % 100 == 0).alias("rare"), "id")
    assert_same_rows(
        ranking.large_top_per_group(df, ["rare"], [desc("id")], 1200),
        [
            (is_rare, row_id, rank)
            for is_rare in (False, True)
            for rank, row_id in zip(
                range(1, 1201),
                (n for n in reversed(range(30_000)) if (n % 100 == 0) == is_rare),
            )
        ],
    )
