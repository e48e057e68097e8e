"""A quality classifier trained on trusted documents and unlabelled web text.

No negative examples are needed. The fraction of high-quality web text is estimated first, and the
classifier then minimises the non-negative PU risk from `positive_unlabelled`. It is fitted on
features that the executors compute for at most `sample_size` documents from each input, and then
scores every text in full. The features describe a text's structure, not its topic or language.

Edge cases: a text that is null or has no words scores 0 and is excluded from training. One trusted
text is enough to train. With none, a warning is logged and every text with words scores 0.5. Long
texts are not truncated, and identical texts get identical scores. Empty input returns no rows.
Extra columns may have any name.
"""

import logging
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from climatally.llm.arrays import get_bytes_and_offsets, element_row_indices
from climatally.llm.corpus import id_column, text_column, downsample, uniform_draw
from climatally.llm.positive_unlabelled import (
    LinearScorer,
    estimate_prior,
    fit_non_negative_pu,
)
from climatally.llm.tasks import Batches, map_batches, prepare_workers, slice_batches
from climatally.llm.words import Words

SAMPLE_SIZE = 20_000
MIN_QUALITY_SCORE = 0.3

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"`",
    "()[]{}",
    "-_/\\",
    "|",
    "#*$%&",
    "<>=+~^@",
)
_WORD_LENGTH_BIN_EDGES = (2, 4, 8, 16, 32)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer and the estimated fraction of unlabelled documents that are high quality."""

    scorer: LinearScorer | None
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text matches the quality of the trusted documents."""
        features, has_words = extract_text_features(texts)
        scores = self.scorer.probabilities(features) if self.scorer else self.prior
        return np.where(has_words, scores, 0.0)


def fit_quality_model(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    prior: float | None = None,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on two `doc_id, text` DataFrames, estimating the class prior if not given."""
    positives = _sample_features(trusted_df, sample_size, seed)
    unlabelled = _sample_features(unlabelled_df, sample_size, seed + 1)
    if not len(positives) or not len(unlabelled):
        _log.warning("there is no trusted or no unlabelled text to learn quality from")
        return QualityModel(None, 0.5)
    if prior is None:
        prior = estimate_prior(positives, unlabelled, seed)
    return QualityModel(fit_non_negative_pu(positives, unlabelled, prior, seed), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id, score` for each row of `docs (doc_id, text)`, based only on the text."""
    return docs.select(id_column(), _score(docs, model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, unchanged and without a shuffle."""
    return docs.filter(_score(docs, model) >= min_score)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and a mask of the texts that have words."""
    words = Words.of(texts)
    n_words = np.maximum(words.counts, 1)
    content, offsets = get_bytes_and_offsets(texts)
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    lengths = pc.utf8_length(words.vocabulary)
    length_bins = np.digitize(lengths.to_numpy(), _WORD_LENGTH_BIN_EDGES)[words.codes]
    features = [
        _category_fractions(
            byte_to_class.take(content), np.diff(offsets), len(_CHARACTER_CLASSES) + 1
        ),
        _category_fractions(length_bins, words.counts, len(_WORD_LENGTH_BIN_EDGES) + 1),
        *(words.repeated(ngram_size) / n_words for ngram_size in (1, 2, 5)),
        np.log1p(words.total(lengths) / n_words),
        np.log(n_words),
        1 / np.sqrt(n_words),
    ]
    return np.column_stack(features), words.counts > 0


def _category_fractions(
    categories: np.ndarray, lengths: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return the fraction of each text's elements that falls in each category."""
    counts = np.bincount(
        element_row_indices(lengths) * n_categories + categories,
        minlength=len(lengths) * n_categories,
    )
    return counts.reshape(len(lengths), n_categories) / np.maximum(lengths, 1)[:, None]


def _score(docs: DataFrame, model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    prepare_workers(docs.sparkSession)
    return score(text_column())


def _sample_features(docs: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Collect features for at most `sample_size` texts with words, in an order set by the seed."""

    def extract_batch_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            features, has_words = extract_text_features(batch["text"])
            feature_batch = pa.record_batch(
                {"draw": batch["draw"], "features": list(features)}
            )
            yield feature_batch.filter(has_words)

    draws_df = docs.select(uniform_draw(seed, id_column()).alias("draw"), text_column())
    features_df = map_batches(
        downsample(draws_df, sample_size),
        extract_batch_features,
        "draw double, features array<double>",
    )
    feature_rows = (
        features_df.orderBy("draw", "features").limit(sample_size).toArrow()["features"]
    )
    return np.array(feature_rows.to_numpy().tolist())
