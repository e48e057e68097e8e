"""Test source mixing against hand-computed targets, and resampling on many documents."""

import math
import struct
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
import xxhash
from pyspark.sql.functions import col

from climatally.llm.corpus import read_corpus_table
from climatally.llm.jobs import STANDARD_RECIPE, compute_source_mix
from climatally.llm.mixing import (
    Recipe,
    mix_sources,
    named_weights,
    plan_mix,
    compute_source_rates,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)


def compute_sampling_rates(spark, sizes, recipe=STANDARD_RECIPE):
    rates = compute_source_rates(
        make_df(spark, "source string, size long", sizes), recipe
    )
    return rates.select("source", "weight", "target", "rate")


def test_redistributes_excess_budget_from_capped_sources(spark):
    # With a budget of 1500, Z and é are capped first. Their excess takes b to its cap, and the other two split 880.
    sizes = [(None, 400), ("é", 100), ("b", 100), ("a", 290), ("Z", 10), ("Z", 100)]
    assert_same_rows(
        compute_sampling_rates(spark, sizes),
        [
            ("Z", 5.0, 220.0, 2.0),
            ("a", 2.0, 440.0, 440 / 290),
            ("b", 1.0, 200.0, 2.0),
            ("é", 5.0, 200.0, 2.0),
            (None, 2.0, 440.0, 1.1),
        ],
    )


def test_skips_zero_weight_and_empty_sources_even_when_under_budget(spark):
    recipe = Recipe(named_weights({"books": 1, None: 3}))
    assert_same_rows(
        compute_sampling_rates(
            spark, [("books", 10), ("spam", 990), (None, 0)], recipe
        ),
        [("books", 1.0, 20.0, 2.0), ("spam", 0.0, 0.0, 0.0), (None, 3.0, 0.0, 0.0)],
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark):
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "string(id % 2) as source", "7 as tokens"
    )
    recipe = Recipe(named_weights({"0": 9, "1": 1}), budget=1.5, most_repeats=4)
    mix_plan = plan_mix(docs, recipe, col("tokens"))
    copies = mix_plan.toPandas().groupby("source").copies
    assert copies.agg(set).to_dict() == {"0": {2, 3}, "1": {0, 1}}
    assert copies.mean().to_dict() == pytest.approx({"0": 2.7, "1": 0.3}, abs=0.015)
    assert_same_rows(plan_mix(docs.repartition(5), recipe, col("tokens")), mix_plan)


@pytest.mark.usefixtures("nothing_fits")
def test_mix_replicates_complete_rows_as_planned(spark):
    rows = [
        (n, text, None, ["a", None][n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "no id", None, "a"), (20, "long " * 200_000, None, "b")]
    rows += [(21, "twice over", None, "b")] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    mix_plan = plan_mix(docs, STANDARD_RECIPE).collect()
    assert Counter((row.doc_id, row.size) for row in mix_plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    copies = {row.doc_id: row.copies for row in mix_plan}
    expected = [row for row in docs.collect() for _ in range(copies[row.doc_id])]
    assert_same_rows(mix_sources(docs, STANDARD_RECIPE), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(documents(spark, rows), STANDARD_RECIPE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        named_weights({"a": -1})


def test_job_meets_budget_without_python_udfs(spark, sample, capsys):
    result = compute_source_mix(spark, sample)
    mix = result.toPandas()
    assert (mix.taken <= 2 * mix["size"]).all()
    assert (mix.rate * mix["size"]).sum() == pytest.approx(1.5 * mix["size"].sum())
    assert mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.05)
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_job_matches_brute_force_and_approximates_source_targets(spark, sample):
    docs = read_corpus_table(spark, sample, "documents").collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights, targets = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in allocations
            if allocations[name] > 2 * sizes[name]
        }
        targets |= capped or allocations
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        if not capped:
            break

    expected = []
    sampled_sizes = Counter()
    variances = Counter()
    for doc in docs:
        size = len(split_words(doc.text))
        target = targets[doc.source]
        base_copies, fraction = divmod(Fraction(target, sizes[doc.source]), 1)
        seed = xxhash.xxh64_intdigest(struct.pack("<i", STANDARD_RECIPE.seed), 42)
        draw = xxhash.xxh64_intdigest(struct.pack("<q", doc.doc_id), seed) / 2**64
        n_words = size * (base_copies + (draw < fraction))
        expected.append((doc.doc_id, size, sizes[doc.source], float(target), n_words))
        sampled_sizes[doc.source] += n_words
        variances[doc.source] += size**2 * fraction * (1 - fraction)
    assert_same_rows(compute_source_mix(spark, sample).drop("copies", "rate"), expected)
    for name, target in targets.items():
        assert abs(sampled_sizes[name] - target) <= 3.5 * math.sqrt(variances[name])
