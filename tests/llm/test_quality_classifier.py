"""Test positive-unlabelled (PU) learning: class prior estimation and held-out accuracy."""

import math
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from climatally.llm.corpus import held_out, read_corpus_table
from climatally.llm.jobs import compute_quality_scores
from climatally.llm.positive_unlabelled import estimate_prior, fit_non_negative_pu
from climatally.llm.quality_classifier import (
    filter_by_quality,
    fit_quality_model,
    score_quality,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
    write_tables,
)


def junk(seed):
    """Generate low-quality text using one of three corruption patterns."""
    text = generate_prose(100, seed)
    return [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        "buy now " * 60,
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    trusted_rows = [(n, generate_prose(20 + 3 * n, n)) for n in range(300)]
    unlabelled_rows = [
        (n, junk(n) if n % 4 == 0 else generate_prose(20 + n, -n))
        for n in range(1, 900)
    ]
    return fit_quality_model(
        documents(spark, trusted_rows),
        documents(spark, unlabelled_rows),
        sample_size=600,
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_prior_and_identifies_unlabelled_negatives(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(5000) < prior
    unlabelled = rng.normal(size=(5000, 4)) + np.outer(~is_positive, [6, -6, 0, 0])
    positives = rng.normal(size=(3000, 4))
    estimated_prior = estimate_prior(positives, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    scores = fit_non_negative_pu(positives, unlabelled, estimated_prior).probabilities(
        unlabelled
    )
    assert ((scores > 0.5) == is_positive).mean() > 0.99


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    good_rows = [
        (1, generate_prose(80, "a")),
        (1, generate_prose(80, "a")),
        (None, generate_prose(500, "b")),
    ]
    bad_rows = [(1, junk(1000)), (2, junk(1001)), (3, junk(1002)), (4, None), (5, " ")]
    assert model.prior == pytest.approx(0.75, abs=0.07)
    assert_same_rows(
        filter_by_quality(
            with_conflicting_columns(documents(spark, good_rows + bad_rows)), model
        ),
        with_conflicting_columns(documents(spark, good_rows)),
    )


def test_scores_all_texts_without_truncation(spark, model):
    prefix = generate_prose(500, "start")
    texts = [*EDGE_CASE_TEXTS, prefix, prefix + " $$$" * 500_000]
    scores = dict(score_quality(documents(spark, enumerate(texts)), model).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == scores[2] == 0
    assert scores[len(texts) - 2] > 0.5 and scores[len(texts) - 1] < 0.3


def test_warns_and_returns_neutral_score_without_trusted_texts(spark, caplog):
    docs = documents(spark, [(1, "some words"), (2, None)])
    empty_docs = documents(spark, [])
    model = fit_quality_model(empty_docs, docs)
    assert_same_rows(score_quality(docs, model), [(1, 0.5), (2, 0.0)])
    assert (
        score_quality(empty_docs, model).collect() == [] and "no trusted" in caplog.text
    )


def test_learns_from_five_trusted_texts(spark):
    trusted_docs = documents(
        spark, [(n, generate_prose(60 * n, n)) for n in range(1, 6)]
    )
    unlabelled_rows = [
        (n, junk(n) if n % 4 == 0 else generate_prose(20 + n, -n))
        for n in range(1, 200)
    ]
    docs = documents(spark, unlabelled_rows)
    filtered = filter_by_quality(docs, fit_quality_model(trusted_docs, docs))
    assert_same_rows(
        filtered.select("doc_id"), [(n,) for n, _ in unlabelled_rows if n % 4]
    )


def test_scores_match_reference_implementation(spark, model):
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\r\n",
        ".",
        ",;:",
        "!?",
        "'\"`",
    ]
    char_classes += ["()[]{}", "-_/\\", "|", "#*$%&", "<>=+~^@"]

    def reference_score(text):
        if not (words := split_words(text)):
            return 0.0
        char_ratios = [
            sum(map(text.count, chars)) / len(text.encode()) for chars in char_classes
        ]
        length_histogram = Counter(min(len(word).bit_length() - 1, 5) for word in words)
        features = [
            *char_ratios,
            1 - sum(char_ratios),
            *(length_histogram[bucket] / len(words) for bucket in range(6)),
        ]
        for width in (1, 2, 5):
            ngrams = list(zip(*(words[offset:] for offset in range(width))))
            ngram_counts = Counter(ngrams)
            repeat_starts = [
                i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
            ]
            features.append(
                len({i + n for i in repeat_starts for n in range(width)}) / len(words)
            )
        features += [math.log1p(len("".join(words)) / len(words))]
        features += [math.log(len(words)), len(words) ** -0.5]
        scorer = model.scorer
        z_scores = (features - scorer.centres) / scorer.spreads
        inputs = [
            math.log1p((max(z, 0) / 3.5) ** 6) / 2 for z in [*z_scores, *-z_scores]
        ]
        return 1 / (
            1 + math.exp(-scorer.weights["bias"][0] - scorer.weights["slopes"] @ inputs)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(3)),
        *(f"{generate_prose(9 * n, n)} {n}!" for n in range(30)),
    ]
    scores = score_quality(documents(spark, enumerate(texts)), model)
    assert_same_rows(scores, enumerate(map(reference_score, texts)))


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample, tmp_path
):
    labels = read_corpus_table(spark, sample, "labels")
    scores = compute_quality_scores(spark, sample)
    holdout = scores.where("held_out").join(labels, "doc_id").toPandas()
    accuracy = (holdout.predicted == holdout.quality).groupby(holdout.quality).mean()
    assert accuracy[1] > 0.98 and accuracy[0] > 0.9

    flipped_label = when(held_out(), 1 - col("quality")).when(col("quality") == 1, 1)
    relabelled_dir = write_tables(
        tmp_path,
        documents=read_corpus_table(spark, sample, "documents").select(
            "doc_id", "text"
        ),
        labels=labels.withColumn("quality", flipped_label),
    )
    assert_same_rows(compute_quality_scores(spark, relabelled_dir), scores)
