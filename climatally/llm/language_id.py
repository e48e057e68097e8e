"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating within each task before the
shuffle. The model is a matrix of log-probabilities with one row per hash bucket and one column per
language, whose size is checked before it is broadcast. A batch of texts is a sparse matrix of
(text, bucket) entries, and its product with the model gives all the scores at once.

Edge cases: null texts and texts with no letters are excluded from training and predicted as `und`
with score 0. An empty model predicts the same for every text. Rows with a null language are
excluded from training. Long texts are not truncated, duplicate rows are all counted, and ties go to
the first language in code-point order. Empty input returns no rows. Other columns are ignored.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from climatally.llm.arrays import lengths_to_offsets, row_sums
from climatally.llm.corpus import id_column, text_column
from climatally.llm.tasks import Batches, map_batches, slice_batches

UNDETERMINED = "und"
MODEL_LIMIT_BYTES = 128 * 1024 * 1024

_LETTER = r"\p{L}"
# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_CELLS_PER_CHUNK = 1 << 21
# Number of characters hashed at a time, regardless of text length.
_WINDOW = 1 << 20


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased character n-grams of length 1 to `longest` into `2 ** bits` buckets."""

    longest: int = 3
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-character bucket ids and text offsets for each window and n-gram length.

        N-grams that cross the end of their text map to a sentinel bucket after the last real one.
        """
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        joined = "".join(padded)
        text_offsets = lengths_to_offsets([len(text) for text in padded])
        for start in range(0, len(joined), _WINDOW):
            window = joined[start : start + _WINDOW + self.longest].encode("utf-32-le")
            code_points = np.frombuffer(window, "<u4")
            offsets = text_offsets - start
            hashes = np.zeros(min(_WINDOW, len(code_points)), np.uint32)
            for shift in range(self.longest):
                shifted = code_points[shift : shift + len(hashes)]
                hashes[: len(shifted)] += shifted
                hashes *= _HASH_MULTIPLIER
                buckets = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
                for from_end in range(1, shift + 1):
                    overruns = np.maximum(offsets[1:] - from_end, offsets[:-1])
                    buckets[overruns[(overruns >= 0) & (overruns < len(buckets))]] = (
                        self.buckets
                    )
                yield buckets, np.clip(offsets, 0, len(buckets))
                hashes ^= hashes >> np.uint32(15)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. The last (sentinel) row of `log_probabilities[bucket, language]` is 0."""

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        chunk_size = max(_MAX_CELLS_PER_CHUNK // len(self.languages), 1)
        for buckets, offsets in self.ngrams.of(texts):
            for start in range(0, len(buckets), chunk_size):
                rows = self.log_probabilities.take(
                    buckets[start : start + chunk_size], axis=0
                )
                log_joint += row_sums(
                    rows, np.clip(offsets - start, 0, len(rows)), np.float64
                )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predicted = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def fit_language_model(
    docs: DataFrame, ngrams: NgramHasher = NgramHasher(), smoothing: float = 0.05
) -> LanguageModel:
    """Fit the model on all rows of `docs (lang, text)`. `smoothing` is added to every count."""
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), text_column()
    ).dropna()
    max_languages = MODEL_LIMIT_BYTES // (4 * ngrams.buckets)
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"a model of {ngrams.bits} bits has room for {max_languages} languages; use fewer bits"
        )
    partial_counts = map_batches(
        labelled_df, partial(_count_ngrams, ngrams), "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((ngrams.buckets + 1, len(languages)))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["bucket"].to_numpy(), language_indices] = totals["n"].to_numpy()
    doc_counts, counts[-1] = counts[-1].copy(), 0
    # N-grams never seen in training do not contribute to any language's score.
    is_seen = counts.any(axis=1)
    smoothed = counts[is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[is_seen] = np.log(smoothed / smoothed.sum(axis=0))
    return LanguageModel(
        ngrams,
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score per row of `docs (doc_id, text)`, using only the text."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            languages, scores = broadcast_model.value.predict(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return map_batches(
        docs.select(id_column(), text_column()),
        predict,
        "doc_id long, lang_pred string, score double",
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _LETTER)


def _count_ngrams(ngrams: NgramHasher, batches: Batches) -> Batches:
    """Count a task's n-grams by language and bucket. The sentinel bucket counts documents."""
    counts_by_language = defaultdict(lambda: np.zeros(ngrams.buckets + 1, np.int64))
    for batch in slice_batches(batches, "text"):
        batch = batch.filter(_has_letter(batch["text"]))
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language[language.as_py()]
            counts[-1] += len(texts)
            for buckets, _ in ngrams.of(texts):
                counts[:-1] += np.bincount(buckets, minlength=len(counts))[:-1]
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )
