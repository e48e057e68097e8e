"""Test that saved and reloaded models produce the same output on new data as the originals."""

import numpy as np
import pytest

from climatally.llm.ftrl import FtrlConfig
from climatally.llm.stored_models import (
    load_toxicity_model,
    load_whitening,
    save_toxicity_model,
    save_whitening,
)
from climatally.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from climatally.llm.whitening import WhiteningModel, fit_whitening, whiten
from climatally.llm.word_grams import NGramSpec
from tests.building import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


@pytest.mark.parametrize("n_examples", [0, 60])
def test_loaded_toxicity_model_returns_same_scores(spark, out, n_examples):
    # "zorgle" is a made-up insult that marks the toxic examples.
    rows = [
        (generate_prose(30, n) + " you zorgle" * (n % 2), n % 2)
        for n in range(n_examples)
    ]
    config = ToxicityTrainingConfig(
        NGramSpec(longest=2, most_skipped=1), FtrlConfig(l1=0), epochs=1
    )
    model = fit_toxicity_model(make_df(spark, "text string, toxic int", rows), config)
    save_toxicity_model(spark, model, out)
    loaded = load_toxicity_model(spark, out)

    new_docs = documents(
        spark,
        enumerate([*EDGE_CASE_TEXTS, generate_prose(500, "later"), "You zorgle!"]),
    )
    scores = dict(score_toxicity(new_docs, loaded).collect())
    assert scores == dict(score_toxicity(new_docs, model).collect())
    assert loaded.index.grams == config.grams
    assert (max(scores.values()) > 0.5) == bool(n_examples)


@pytest.mark.parametrize("n_vectors", [0, 1, 50])
def test_loaded_whitening_model_returns_same_vectors(spark, out, n_vectors):
    vectors = np.random.default_rng(1).normal(size=(80, 5)).tolist()
    df = make_df(spark, "vec_id long, embedding array<double>", enumerate(vectors))
    model = fit_whitening(df.filter(f"vec_id < {n_vectors}"), n_components=3)
    save_whitening(spark, model, out)
    loaded = load_whitening(spark, out)
    assert whiten(df, loaded).collect() == whiten(df, model).collect()
    assert loaded.explained.tolist() == model.explained.tolist()


def test_save_overwrites_only_same_model_type_and_preserves_sums_beyond_64_bits(
    spark, out
):
    with pytest.raises(ValueError, match="no whitening model"):
        load_whitening(spark, out)
    for sums in [(1, 2), (2**70 + 1, -(2**70))]:
        save_whitening(spark, WhiteningModel(3, sums, np.eye(2), np.ones(2), 2.0), out)
    untrained = fit_toxicity_model(make_df(spark, "text string, toxic int", []))
    with pytest.raises(ValueError, match="something else"):
        save_toxicity_model(spark, untrained, out)
    assert load_whitening(spark, out).sums == sums
