"""Test quality rule metrics against brute force, and outlier thresholds on synthetic documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from climatally.llm.corpus import read_corpus_table
from climatally.llm.jobs import evaluate_quality_rules
from climatally.llm.quality_rules import (
    SIGNALS,
    QualityRules,
    filter_by_rules,
    apply_quality_rules,
    compute_text_metrics,
)
from climatally.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from climatally.llm.statements import load_corpus_query
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def with_symbols(text):
    return text.replace(" ", " $")


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\n x\n\n\nx\r\nx",
        "#a|b <c>",
        "a b",
        "c a b c",
    ]
    texts += ["".join(rng.choices("ab \n\t#", k=rng.randrange(60))) for _ in range(200)]
    texts.append(generate_prose(300_000, "long"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert_same_rows(
        compute_text_metrics(documents(spark, enumerate(texts))).select(
            "doc_id", *columns
        ),
        [
            (doc_id, *reference_quality_counts(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 1700).tolist()
    df = make_df(
        spark, "part int, value double", [(n % 7, v) for n, v in enumerate(values)]
    )
    merged = merge_sketches(build_sketches(df, ["part"], "value"), [])
    assert_same_rows(merged, build_sketches(df, [], "value"))

    quantiles = {"low": 0.1, "median": 0.5, "high": 0.99}
    count, *estimates = estimate_quantiles(merged, [], quantiles).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=RELATIVE_ERROR
    )


def test_detects_outliers_relative_to_group_baseline(spark):
    news_rows = [(n, generate_prose(120, n), "en", "news") for n in range(70)]
    code_rows = [
        (100 + n, with_symbols(generate_prose(120, -n)), "en", None) for n in range(35)
    ]
    code_text = with_symbols(generate_prose(120, "listing"))
    injected_rows = [
        (200, code_text, "en", "news"),
        (201, code_text, "en", None),
        (202, code_text, "en", "tiny"),
        (203, generate_prose(120, "tiny"), "en", "tiny"),
        (204, generate_prose(120, "shout").upper(), None, "news"),
    ]
    rejected = apply_quality_rules(
        documents(spark, news_rows + code_rows + injected_rows)
    ).where("not kept")
    assert_same_rows(
        rejected.select("doc_id", "base_failed", "outlying"),
        [
            (200, False, ["symbols"]),
            (202, False, ["symbols"]),
            (204, False, ["capitals"]),
        ],
    )


def test_thresholds_differ_for_groups_with_same_median_and_different_spreads(spark):
    def make_text(n_symbols, seed):
        words = [f"{seed:03d}{n:03d}" for n in range(400)]
        return " ".join(
            ("#" if n < n_symbols else "x") + word for n, word in enumerate(words)
        )

    rows = [
        (n, make_text(100 + step * (n % 21 - 10), n), "en", source)
        for source, step in (("narrow", 1), ("wide", 8))
        for n in range(63)
    ]
    rows += [(-1, make_text(220, 999), "en", source) for source in ("narrow", "wide")]
    duplicates = [(0, make_text(90, 0), "en", "narrow")] * 500
    rejected = apply_quality_rules(documents(spark, rows + duplicates)).where(
        "not kept"
    )
    assert_same_rows(
        rejected.select("doc_id", "source", "outlying"), [(-1, "narrow", ["symbols"])]
    )


def test_outlier_flags_match_exact_quantiles_within_sketch_error(spark, sample):
    rules = QualityRules(reach=1.5, least_group=20)
    results = apply_quality_rules(
        read_corpus_table(spark, sample, "documents"), rules
    ).toPandas()
    assert (
        results.kept == ~results.base_failed & (results.outlying.map(len) == 0)
    ).all()
    n_outliers = n_borderline = 0
    for name, signal in SIGNALS.items():
        results["value"] = results[signal.count] / results[signal.per]
        eligible = results[results.value > 0] if signal.rare else results
        corpus = eligible.drop_duplicates(["lang", "source", "text_key"])
        for (lang, source), group in eligible.groupby(["lang", "source"]):
            lang_docs = corpus[corpus.lang == lang]
            levels = (lang_docs[lang_docs.source == source], lang_docs, corpus)
            baseline = next(
                level for level in levels if len(level) >= rules.least_group
            )
            p10, median, p90 = np.quantile(
                baseline.value, [0.1, 0.5, 0.9], method="inverted_cdf"
            )
            median_length = np.quantile(
                baseline[signal.per], 0.5, method="inverted_cdf"
            )
            threshold = rules.reach * (
                min(median - p10, p90 - median) or 1 / median_length
            )
            for value, doc_length, outlier_signals in zip(
                group.value, group[signal.per], group.outlying
            ):
                length_scale = math.sqrt(max(median_length / doc_length, 1))
                deviation = abs(value - median) if signal.two_sided else value - median
                tolerance = RELATIVE_ERROR * length_scale * (4 * p90 + 2 * threshold)
                if abs(deviation - threshold * length_scale) <= tolerance:
                    n_borderline += 1
                else:
                    assert (name in outlier_signals) == (
                        deviation > threshold * length_scale
                    )
                    n_outliers += name in outlier_signals
    assert n_outliers > 100 and n_borderline < 0.1 * len(SIGNALS) * len(results)


def test_base_rules_at_boundary_values(spark):
    words = [f"w{n:03d}" for n in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:26]]
    results = apply_quality_rules(documents(spark, enumerate(map(" ".join, texts))))
    assert_same_rows(
        results.select("doc_id", "base_failed"), enumerate([True, False, False, True])
    )


@pytest.mark.usefixtures("nothing_fits")
def test_filter_keeps_valid_rows_unchanged(spark):
    valid_rows = [(1, generate_prose(50, 1))] * 2 + [
        (None, generate_prose(99, 0)),
        (2, generate_prose(5000, 2)),
    ]
    docs = documents(
        spark,
        [
            *valid_rows,
            (2, generate_prose(49, 2)),
            *((5, text) for text in EDGE_CASE_TEXTS),
        ],
    )
    assert_same_rows(
        filter_by_rules(with_conflicting_columns(docs)),
        with_conflicting_columns(documents(spark, valid_rows)),
    )


def test_empty_table_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_and_separates_labelled_documents(spark, sample):
    results = evaluate_quality_rules(spark, sample)
    assert_matches_sql(
        results.drop("kept", "outlying"), load_corpus_query("rule_counts"), sample
    )
    labelled = results.join(
        read_corpus_table(spark, sample, "labels"), "doc_id"
    ).toPandas()
    pass_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
