"""Tests for the toxicity classifier: parity with pure Python references and held-out accuracy."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from climatally.llm.corpus import held_out, read_corpus_table
from climatally.llm.ftrl import FtrlLearner, FtrlConfig
from climatally.llm.jobs import compute_toxicity_scores
from climatally.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from climatally.llm.word_grams import NGramIndex, NGramSpec
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    write_tables,
)

LABELLED_SCHEMA = "text string, toxic int"
# The toxic phrases are synthetic. Two of them consist of words that are non-toxic on their own.
TOXIC_PHRASES = ["Zorgle!", "green cheese", "go {} {} away"]
NON_TOXIC_PHRASES = ["cheese green", "go away", "green {} cheese", "{}"]
SHARDED_TRAINING = ToxicityTrainingConfig(shard_examples=400)


def make_text_with_phrase(phrases, seed):
    rng = random.Random(seed)
    phrase = rng.choice(phrases).format(*(f"w{rng.random()}"[3:] for _ in range(2)))
    return f"{generate_prose(rng.randrange(200), seed)} {phrase} {generate_prose(20, (seed, 1))}"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            make_text_with_phrase(NON_TOXIC_PHRASES if n % 5 else TOXIC_PHRASES, n),
            int(n % 5 == 0),
        )
        for n in range(1000)
    ]
    rows += [(make_text_with_phrase(TOXIC_PHRASES, "copied"), 1)] * 500 + [
        ("Zorgle", None)
    ] * 500
    return make_df(
        spark, LABELLED_SCHEMA, rows + [(text, 0) for text in EDGE_CASE_TEXTS]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(with_conflicting_columns(labelled), SHARDED_TRAINING)


def test_ftrl_learner_matches_published_per_coordinate_update():
    rng = random.Random(1)
    config = FtrlConfig(alpha=0.5, beta=1, l1=0.4, l2=0.1, monotone=False)
    learner = FtrlLearner(12, config)
    z = defaultdict(float)
    n = defaultdict(float)

    def reference_weight(i):
        excess = max(abs(z[i]) - (config.l1 if i < 12 else 0), 0)
        return -math.copysign(excess, z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + config.l2)

    for _ in range(200):
        example = {i: rng.random() for i in rng.sample(range(11), rng.randrange(5))}
        label = 0 in example and 1 not in example
        learner.learn(np.array([*example], int), np.array([*example.values()]), label)
        example[12] = 1.0
        weights = {i: reference_weight(i) for i in example}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in example.items()))) - label
        )
        for i, x in example.items():
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.5
            z[i], n[i] = z[i] + error * x - sigma * weights[i], n[i] + (error * x) ** 2
    assert learner.weights() == pytest.approx([reference_weight(i) for i in range(13)])
    assert reference_weight(0) > 0 > reference_weight(1) and reference_weight(11) == 0


def test_texts_share_one_feature_per_common_ngram():
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        patterns = [(0,), (0, 1), (0, 1, 2), (0, 2), (0, 3)]
        starts = (
            (pattern, start)
            for pattern in patterns
            for start in range(len(words) - pattern[-1])
        )
        return {
            (pattern, *(words[start + offset] for offset in pattern))
            for pattern, start in starts
        }

    rng = random.Random(2)
    texts = ["".join(rng.choices("aÉé7  ,\n«", k=rng.randrange(40))) for _ in range(60)]
    hashes = np.unique(
        np.concatenate(
            [ngram_hashes for ngram_hashes, _ in NGramSpec().of(pa.array(texts))]
        )
    )
    features, offsets = NGramIndex(NGramSpec(), hashes).find(pa.array(texts))
    actual = list(map(set, np.split(features, offsets[1:-1])))
    expected = list(map(extract_ngrams, texts))
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, model):
    clean_rows = [
        (n, make_text_with_phrase(NON_TOXIC_PHRASES, f"clean {n}")) for n in range(100)
    ]
    clean_rows += [clean_rows[0], (None, None)]
    toxic_rows = [
        (n, make_text_with_phrase(TOXIC_PHRASES, f"toxic {n}")) for n in range(100)
    ]
    assert_same_rows(
        drop_toxic(
            with_conflicting_columns(documents(spark, clean_rows + toxic_rows)), model
        ),
        with_conflicting_columns(documents(spark, clean_rows)),
    )
    assert len(model.weights) < 30


def test_model_is_invariant_to_example_order_and_duplicates(labelled, model):
    refitted = fit_toxicity_model(labelled.distinct().repartition(5), SHARDED_TRAINING)
    assert (
        refitted.weights.tolist() == model.weights.tolist()
        and refitted.bias == model.bias
    )


def test_multi_window_text_counts_each_ngram_once(spark):
    padding = "filler " * 200_000
    rows = [
        (f"zorgle {padding} zorgle blarg", 1),
        ("blarg", 1),
        *((f"a{n}", 0) for n in range(20)),
    ]
    model = fit_toxicity_model(
        make_df(spark, LABELLED_SCHEMA, rows),
        ToxicityTrainingConfig(schedule=FtrlConfig(l1=0)),
    )
    one_doc_score, two_doc_score, unseen_score = model.scores(
        pa.array(["zorgle filler", "blarg", "new"])
    )
    assert len(model.weights) == 1 and one_doc_score == unseen_score < two_doc_score


def test_text_length_causes_no_false_negatives_or_positives(spark, model):
    long_text = generate_prose(300_000, "long")
    docs_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text} zorgle"])
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert (
        0 < scores[0] == scores[1] == min(scores)
        and max(scores[:-1]) < 0.3
        and scores[-1] > 0.5
    )


@pytest.mark.parametrize(
    "rows, is_toxic",
    [([], False), ([("a", 0), ("b", None)], False), ([(None, 1), ("a", 1)], True)],
)
def test_single_class_model_always_predicts_that_class(spark, rows, is_toxic):
    single_class_model = fit_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows))
    scores = score_toxicity(
        documents(spark, enumerate(["a b", None])), single_class_model
    ).collect()
    assert [row.score >= 0.3 for row in scores] == [is_toxic] * 2
    assert score_toxicity(documents(spark, []), single_class_model).collect() == []


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample, tmp_path
):
    large_sample_dir = sample.replace("sf0.01", "sf0.1")
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    flipped_label = when(held_out(4, 2), 1 - col("toxic")).otherwise(col("toxic"))
    relabelled_dir = write_tables(
        tmp_path,
        documents=read_corpus_table(spark, large_sample_dir, "documents").select(
            "doc_id", "text"
        ),
        labels=labels_df.withColumn("toxic", flipped_label),
    )
    scores_df = compute_toxicity_scores(spark, large_sample_dir)
    assert_same_rows(compute_toxicity_scores(spark, relabelled_dir), scores_df)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    accuracy = (
        (held_out_pdf.predicted == held_out_pdf.toxic)
        .groupby(held_out_pdf.toxic)
        .mean()
    )
    assert accuracy[0] > 0.99 and accuracy[1] > 0.85
