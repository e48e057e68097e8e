"""A toxicity classifier: FTRL-proximal logistic regression over word n-grams and skip-grams.

Training uses every labelled text and runs on the executors:

1. An n-gram enters the vocabulary only if it occurs in enough toxic texts, which bounds the size of
   the learner's state.
2. Features are presence-based and scaled by how far the toxic rate of the texts containing them
   exceeds the base rate. Common words therefore have little effect on the model, and an insult
   contributes the same regardless of text length.
3. The examples are hash-partitioned into shards. In each epoch, `ftrl` trains on every shard from
   the same initial state, and the updates are averaged (McDonald et al., "Distributed Training
   Strategies for the Structured Perceptron", 2010).

L1 regularisation keeps the model sparse. Scoring broadcasts only the non-zero weights and needs no
shuffle. Weights are non-negative by default, so abuse cannot be hidden by adding polite text.

Edge cases: a null or empty text has no features and gets the lowest score. Very long texts are
processed in windows, without truncation. Unlabelled rows are ignored, and training rows are
deduplicated by text and label. Identical texts get identical scores, and a score equal to the
threshold counts as toxic. With no toxic examples, every score is 0. Empty input returns no rows.
Other columns may have any name.
"""

import copy
import math
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from climatally.llm.arrays import lengths_to_offsets, row_sums
from climatally.llm.corpus import id_column, text_key, text_column
from climatally.llm.ftrl import FtrlLearner, FtrlConfig
from climatally.llm.learning import sigmoid
from climatally.llm.tasks import Batches, map_batches, prepare_workers, slice_batches
from climatally.llm.word_grams import NGramIndex, NGramSpec, max_single_window_bytes
from climatally.sources.scratch import Store, scratch_tables

TOXICITY_THRESHOLD = 0.3

# Additive smoothing: shrinks each feature's toxic rate towards the base rate.
_TEXT_PSEUDOCOUNT = 2
# Shard updates are quantised to integer multiples of this step, so their sum is order-independent.
_QUANTISATION_STEP = 2.0**-24


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity classifier.

    An n-gram must occur in at least `least_texts` toxic texts. The cutoff is raised if more than
    `most_features` n-grams qualify, which bounds the data collected and broadcast during training
    (32 bytes per feature).
    """

    grams: NGramSpec = NGramSpec()
    schedule: FtrlConfig = FtrlConfig()
    least_texts: int = 2
    most_features: int = 1 << 19
    shard_examples: int = 20_000
    epochs: int = 6
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the n-grams with non-zero weights and their log-odds contributions."""

    index: NGramIndex
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features, offsets = self.index.find(texts)
        return sigmoid(
            row_sums(self.weights[features], offsets, np.float64) + self.bias
        )


def fit_toxicity_model(
    labelled_df: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train a model on `labelled_df (text, toxic)`. Deterministic regardless of row order."""
    valid_df = labelled_df.select(text_column(), col("toxic").cast("boolean")).dropna()
    with scratch_tables(labelled_df.sparkSession) as store:
        texts_df = store(valid_df.distinct())
        n_texts, n_toxic = texts_df.select(count("*"), count_if("toxic")).first()
        if not n_toxic:
            return ToxicityModel(
                NGramIndex(config.grams, np.zeros(0, "u8")), np.zeros(0), -np.inf
            )
        index, toxic_doc_freqs = _select_vocabulary(
            texts_df.filter("toxic"), config, store
        )
        n_shards = math.ceil(n_texts / config.shard_examples)
        examples_df = store(
            _build_sharded_examples(texts_df, index, n_shards, config.seed)
        )
        base_rate = n_toxic / (n_texts + 1)
        doc_freqs = _compute_document_frequencies(examples_df, len(index))
        toxic_rates = (toxic_doc_freqs + _TEXT_PSEUDOCOUNT * base_rate) / (
            doc_freqs + _TEXT_PSEUDOCOUNT
        )
        feature_values = (toxic_rates - base_rate) / (1 - base_rate)
        if config.schedule.monotone:
            feature_values = np.maximum(feature_values, 0)
        learner = FtrlLearner(len(index), config.schedule)
        for _ in range(config.epochs):
            _run_epoch(learner, feature_values, examples_df, n_shards)
    weights = learner.weights()
    nonzero = np.flatnonzero(weights[:-1])
    pruned_index = NGramIndex(config.grams, index.hashes[nonzero])
    return ToxicityModel(
        pruned_index, weights[nonzero] * feature_values[nonzero], float(weights[-1])
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each row of `docs_df (doc_id, text)`, based only on its text."""
    return docs_df.select(id_column(), _score(docs_df, model).alias("score"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs_df` that score below `threshold`, unchanged."""
    return docs_df.filter(_score(docs_df, model) < threshold)


def _score(docs_df: DataFrame, model: ToxicityModel) -> Column:
    prepare_workers(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(broadcast_model.value.scores(batch["text"]) for batch in batches),
                ]
            )
        )

    return score(text_column())


def _select_vocabulary(
    toxic_df: DataFrame, config: ToxicityTrainingConfig, store: Store
) -> tuple[NGramIndex, np.ndarray]:
    """Return an index of the most common n-grams in toxic texts, and their document frequencies."""
    is_long = octet_length("text") > max_single_window_bytes()
    partial_counts_df = _count_grams_within_windows(
        toxic_df.filter(~is_long), config.grams
    ).union(_count_grams_across_windows(toxic_df.filter(is_long), config.grams))
    counts_df = partial_counts_df.groupBy("gram").agg(F.sum("texts").alias("texts"))
    counts_df = store(counts_df.filter(col("texts") >= config.least_texts))
    # The histogram is small enough to collect: k distinct counts require k * k / 2 n-gram occurrences.
    histogram = counts_df.groupBy("texts").count().orderBy(desc("texts")).toArrow()
    eligible_freqs = histogram["texts"].to_numpy()[
        np.cumsum(histogram["count"]) <= config.most_features
    ]
    vocabulary = counts_df.filter(
        col("texts") >= int(eligible_freqs.min(initial=2**62))
    ).toArrow()
    hashes = vocabulary["gram"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return (
        NGramIndex(config.grams, hashes[order]),
        vocabulary["texts"].to_numpy()[order],
    )


def _count_grams_within_windows(
    texts_df: DataFrame, ngram_spec: NGramSpec
) -> DataFrame:
    """Return per-window document frequencies as (gram, texts). Each text must fit in one window."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            for hashes, text_indices in ngram_spec.of(batch["text"]):
                occurrences = pa.table(
                    {"gram": hashes.view(np.int64), "text": text_indices}
                )
                counts = occurrences.group_by("gram", use_threads=False)
                counts = counts.aggregate([("text", "count_distinct")])
                counts = counts.select(["gram", "text_count_distinct"])
                yield from counts.rename_columns(["gram", "texts"]).to_batches()

    return map_batches(texts_df, count_ngrams, "gram long, texts long")


def _count_grams_across_windows(
    texts_df: DataFrame, ngram_spec: NGramSpec
) -> DataFrame:
    """Return partial document frequencies as (gram, texts) for distinct long texts.

    Each text's n-grams are deduplicated in Spark, which can spill to disk.
    """

    def extract_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            for hashes, text_indices in ngram_spec.of(batch["text"]):
                keys = batch["text_key"].take(text_indices)
                yield pa.record_batch({"gram": hashes.view(np.int64), "text_key": keys})

    ngrams_df = map_batches(
        texts_df.select("text", text_key()), extract_ngrams, "gram long, text_key long"
    )
    return ngrams_df.distinct().select("gram", lit(1).alias("texts"))


def _build_sharded_examples(
    texts_df: DataFrame, index: NGramIndex, n_shards: int, seed: int
) -> DataFrame:
    """Return (toxic, features, shard) per text, partitioned by shard and sorted by a seeded hash."""
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            features, offsets = broadcast_index.value.find(batch["text"])
            feature_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), features)
            yield batch.drop_columns("text").append_column("features", feature_lists)

    hashed_df = texts_df.withColumn("draw", xxhash64(lit(seed), "text", "toxic"))
    examples_df = map_batches(
        hashed_df, extract_features, "toxic boolean, draw long, features array<int>"
    )
    sharded_df = examples_df.withColumn(
        "shard", pmod("draw", lit(n_shards)).cast("int")
    )
    return (
        sharded_df.repartitionById(n_shards, "shard")
        .sortWithinPartitions("draw")
        .drop("draw")
    )


def _compute_document_frequencies(
    examples_df: DataFrame, n_features: int
) -> np.ndarray:
    def count_features(batches: Batches) -> Batches:
        counts = np.zeros(n_features, np.int64)
        for batch in batches:
            counts += np.bincount(
                batch["features"].flatten().to_numpy(), minlength=n_features
            )
        yield _to_sparse_batch(texts=counts)

    (counts,) = _sum_sparse_vectors(
        map_batches(examples_df, count_features, "feature long, texts long"), n_features
    )
    return counts


def _run_epoch(
    learner: FtrlLearner,
    feature_values: np.ndarray,
    examples_df: DataFrame,
    n_shards: int,
) -> None:
    broadcast_state = examples_df.sparkSession.sparkContext.broadcast(
        (learner, feature_values)
    )
    schema = "feature long, pulls long, squares long"
    deltas_df = map_batches(
        examples_df, partial(_train_on_shards, broadcast_state), schema
    )
    linear_delta, squared_grad_delta = _sum_sparse_vectors(
        deltas_df, len(learner.pulls)
    ) * (_QUANTISATION_STEP / n_shards)
    broadcast_state.destroy()
    learner.pulls += linear_delta
    learner.squares += squared_grad_delta


def _train_on_shards(shared: Broadcast, batches: Batches) -> Batches:
    """Train on each shard in a partition and yield its state delta. Holds one batch at a time."""
    initial_learner, feature_values = shared.value

    def iter_examples(batch: pa.RecordBatch) -> zip:
        features = batch["features"].flatten().to_numpy()
        is_nonzero = feature_values[features] != 0
        offsets = lengths_to_offsets(is_nonzero)[
            lengths_to_offsets(batch["features"].value_lengths().to_numpy())
        ]
        features = features[is_nonzero].astype(np.intp)
        feature_lists = (features[start:end] for start, end in pairwise(offsets))
        return zip(
            batch["shard"].to_pylist(), feature_lists, batch["toxic"].to_pylist()
        )

    examples = (example for batch in batches for example in iter_examples(batch))
    for _, shard in groupby(examples, itemgetter(0)):
        learner = copy.deepcopy(initial_learner)
        for _, features, label in shard:
            learner.learn(features, feature_values[features], label)
        yield _to_sparse_batch(
            pulls=np.rint(
                (learner.pulls - initial_learner.pulls) / _QUANTISATION_STEP
            ).astype(np.int64),
            squares=np.rint(
                (learner.squares - initial_learner.squares) / _QUANTISATION_STEP
            ).astype(np.int64),
        )


def _to_sparse_batch(**vectors: np.ndarray) -> pa.RecordBatch:
    """Return a batch with one row per feature that is non-zero in any of the vectors."""
    nonzero = np.flatnonzero(np.any(list(vectors.values()), axis=0))
    return pa.record_batch(
        {"feature": nonzero}
        | {name: vector[nonzero] for name, vector in vectors.items()}
    )


def _sum_sparse_vectors(sparse_df: DataFrame, length: int) -> np.ndarray:
    """Sum `_to_sparse_batch` output across tasks into a dense array with one row per vector."""
    value_columns = sparse_df.drop("feature").columns
    features, *sums = sparse_df.groupBy("feature").sum(*value_columns).toArrow().columns
    vectors = np.zeros((len(value_columns), length), np.int64)
    vectors[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return vectors
