"""Tests that membership joins on large key sets are exact and shuffle only candidate rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when, xxhash64

from climatally.operators.bloom import BloomFilter, FilterShape
from climatally.operators.membership import (
    anti_join,
    add_membership_flags,
    semi_join,
    lookup_join,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.measuring import count_shuffled_rows


@pytest.fixture(params=["broadcast", "filter", "crowded filter", "no filter"])
def any_length(request, monkeypatch):
    """Force each size-dependent join strategy in turn, so small key sets exercise them all."""
    if request.param != "broadcast":
        request.getfixturevalue("nothing_fits")
    if limit_bytes := {"crowded filter": 32, "no filter": 8}.get(request.param):
        monkeypatch.setattr(
            "climatally.operators.bloom.FILTER_LIMIT_BYTES", limit_bytes
        )


@pytest.mark.parametrize(
    "bits_per_key, passing", [(16, 0.005), (8, 0.04), (4, 0.17), (1, 0.65)]
)
def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, bits_per_key, passing
):
    members_df = spark.range(100_000)
    key_hash = xxhash64("id")
    shape = FilterShape.holding(100_000, limit_bytes=100_000 * bits_per_key // 8)
    bloom_filter = BloomFilter.of(members_df, key_hash, shape)
    assert (
        bloom_filter.pages.select(F.sum(size("_words"))).first()[0] * 64
        <= 100_000 * bits_per_key
    )
    assert bloom_filter.strangers(members_df, key_hash).isEmpty()
    assert (
        bloom_filter.candidates(spark.range(-100_000, 0), key_hash).count()
        < passing * 100_000
    )


@pytest.mark.usefixtures("any_length")
def test_joins_match_python_membership_checks(spark):
    numbers = ["hot"] * 300 + [None] * 100 + [f"k{n}" for n in range(500)]
    rows = [(number, [2021, 2022, None][n % 3]) for n, number in enumerate(numbers)]
    member_keys = ["hot", "hot", None, "unused", *(f"k{n}" for n in range(0, 500, 5))]
    ledger_df = make_df(spark, "number string, year int", rows).repartition(3)
    members_df = make_df(
        spark,
        "number string, year string",
        [(number, "remark") for number in member_keys],
    )
    assert_same_rows(
        semi_join(ledger_df, members_df, ["number"]),
        [r for r in rows if r[0] in member_keys],
    )
    assert_same_rows(
        lookup_join(
            ledger_df, members_df.distinct().toDF("number", "note"), ["number"]
        ),
        [(*row, "remark") for row in rows if row[0] in member_keys],
    )
    assert_same_rows(
        anti_join(ledger_df, members_df, ["number"], where=col("year") >= 2022),
        [row for row in rows if row[0] not in member_keys or row[1] != 2022],
    )


@pytest.mark.usefixtures("any_length")
def test_each_membership_flag_uses_its_own_join_key(spark):
    rows = [(n // 2, None if n % 7 == 0 else f"c{n % 150}") for n in range(600)]
    ids = [*range(0, 300, 3), 0, 2**40]
    countries = [None, *(f"c{n}" for n in range(0, 150, 2))]
    members_by_flag = {
        "by_id": make_df(spark, "id long", zip(ids)),
        "by_country": make_df(spark, "country string", zip(countries)),
        "by_nothing": make_df(spark, "id int", []),
    }
    assert_same_rows(
        add_membership_flags(
            make_df(spark, "id int, country string", rows), members_by_flag
        ),
        [(*row, row[0] in ids, row[1] in countries, False) for row in rows],
    )


@pytest.mark.usefixtures("nothing_fits")
def test_unmatched_and_hot_key_rows_bypass_shuffle(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    df = spark.range(90_000).select(skewed_key, F.hex("id").alias("load"))
    members_df = spark.range(3000)
    for result_df in (
        semi_join(df, members_df, ["id"]),
        anti_join(df, members_df, ["id"]),
    ):
        assert 2000 <= count_shuffled_rows(result_df, "load") < 2000 + 0.01 * 58_000
