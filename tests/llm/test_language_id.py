"""Test language identification against a reference naive Bayes and on held-out documents."""

import math
from collections import Counter

import pytest

from climatally.llm.corpus import read_corpus_table
from climatally.llm.jobs import predict_languages
from climatally.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_languages,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns


def extract_char_ngrams(text):
    padded = f" {text.lower()} "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def test_scores_match_naive_bayes_posteriors(spark):
    train_texts = {"x": ["Abba baba", "ab"], "y": ["bä bab cä"]}
    counts = {
        lang: Counter(g for t in texts for g in extract_char_ngrams(t))
        for lang, texts in train_texts.items()
    }
    vocab = counts["x"] + counts["y"]

    def compute_joint_score(lang, text):
        total = counts[lang].total() + len(vocab)
        likelihoods = (
            (counts[lang][ngram] + 1) / total
            for ngram in extract_char_ngrams(text)
            if ngram in vocab
        )
        return len(train_texts[lang]) * math.prod(likelihoods)

    expected = []
    test_texts = ["b", "Ä", "abc", "z", "ba cä"]
    for doc_id, text in enumerate(test_texts):
        joint_scores = {lang: compute_joint_score(lang, text) for lang in train_texts}
        best_lang = max(joint_scores, key=joint_scores.get)
        expected.append(
            (
                doc_id,
                best_lang,
                pytest.approx(
                    joint_scores[best_lang] / sum(joint_scores.values()), 1e-5
                ),
            )
        )
    labelled = documents(
        spark, [(0, text, lang) for lang in train_texts for text in train_texts[lang]]
    )
    model = fit_language_model(labelled, smoothing=1)
    predictions = identify_languages(documents(spark, enumerate(test_texts)), model)
    assert sorted(map(tuple, predictions.collect())) == expected


def test_handles_edge_case_rows(spark):
    train_rows = [
        (1, generate_prose(200, 1, "bdg"), "soft"),
        (2, generate_prose(200, 2, "ktp"), "hard"),
    ]
    train_rows += [
        (3, generate_prose(200, 2, "ktp"), "same"),
        (4, "zzz", None),
        (5, None, "none"),
        (6, "1", "1"),
    ]
    model = fit_language_model(with_conflicting_columns(documents(spark, train_rows)))
    assert model.languages == ("hard", "same", "soft")

    mixed_text = (
        generate_prose(1000, 3, "ktp") + " " + generate_prose(300_000, 3, "bdg")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, mixed_text),
        *[(5, generate_prose(50, 5, "ktp"))] * 2,
    ]
    assert_same_rows(
        identify_languages(with_conflicting_columns(documents(spark, rows)), model),
        [
            *((n, "und", 0.0) for n in (1, 2, 3)),
            (None, "soft", 1.0),
            *[(5, "hard", 0.5)] * 2,
        ],
    )


def test_untrained_model_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "text")]), model), [(1, "und", 0.0)]
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="room for 2 languages"):
        fit_language_model(
            documents(spark, [(1, "a", lang) for lang in "xyz"]), NgramHasher(bits=24)
        )


def test_job_is_accurate_on_held_out_documents(spark, sample):
    docs = read_corpus_table(spark, sample, "documents").select("doc_id", "lang")
    holdout = (
        predict_languages(spark, sample)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(holdout) > 100 and (holdout.lang_pred == holdout.lang).mean() > 0.97
