"""Mine collocations per language: frequent phrases whose parts rarely occur separately.

Frequent phrase mining follows Toivonen, "Sampling Large Databases for Association Rules" (1996):

1. Mine a sample of the documents with a lowered threshold to generate candidates. Their negative
   border consists of all other phrases whose subphrases are all candidates. It is far too large to
   enumerate, so border phrases are detected in the text by their subphrases.
2. Count the candidates and the border exactly in one pass over the full corpus.
3. A border phrase that turns out to be frequent is a failure: longer phrases containing it may have
   been missed. Add it to the known phrases and count the new border in an expansion pass, repeating
   until a pass finds no failures. Every missed phrase contains one of the initial failures, so the
   text segments containing those are materialized once, and expansion passes scan only them.

The result depends neither on the sample nor on the size-bounded Bloom filters used to broadcast
the known phrases: a false positive only causes a phrase to be counted unnecessarily.

Edge cases: null text is treated as empty, and a null language as `und`. Very long texts are counted
in full, in windows. Duplicate rows and overlapping occurrences all count. Ties between split points
go to the earlier one; ranking ties are broken by higher frequency and then by UTF-8 byte order.
Empty input returns no rows. Extra columns are ignored.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from climatally.functions.sums import sum_ignoring_nulls
from climatally.llm.corpus import id_column, text_column, uniform_draw
from climatally.llm.language_id import UNDETERMINED
from climatally.llm.phrase_counts import (
    MATCH_ALL_FILTER,
    PARCEL_SEPARATOR,
    PhraseFilter,
    TextSegments,
    to_bloom_keys,
)
from climatally.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_batches
from climatally.operators.bloom import FILTER_LIMIT_BYTES, BloomFilter, FilterShape
from climatally.operators.joins import lookup
from climatally.operators.ranking import large_top_per_group
from climatally.sources.scratch import Store, scratch_tables, stored

MAX_SCORE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]
# Larger slices pre-aggregate more occurrences before the shuffle.
_SLICE_BYTES = 4 * SLICE_BYTES
_TEXT_BYTES_PER_TASK = 8 * 1024 * 1024
_MAX_TASKS = 100_000
_BUCKETS_PER_TASK = 8
# The failure filter is probed at every word of a segment, so oversize it to limit false positives.
_FAILURE_FILTER_HEADROOM = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and performance settings for collocation mining.

    A candidate has two to `longest` words and occurs at least `least_count` times. It is subsumed
    if a longer candidate containing it has at least `absorbed_percent` percent of its occurrences.

    The other settings affect only the cost, never the result. `sample_share` is the fraction of
    documents sampled, and the sample's count threshold is `least_count * sample_share * lowering`.
    """

    least_count: int = 30
    longest: int = 4
    absorbed_percent: int = 80
    sample_share: float = 0.15
    lowering: float = 0.6
    filter_bytes: int = FILTER_LIMIT_BYTES
    seed: int = 0

    def __post_init__(self) -> None:
        if self.least_count < 1 or self.longest < 2 or not 0 < self.sample_share <= 1:
            raise ValueError(
                "expected least_count >= 1, longest >= 2 and 0 < sample_share <= 1"
            )


def mine_collocations(
    docs: DataFrame, top: int, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the `top` collocations per language in `docs (doc_id, text, lang)`.

    The output has the columns of `score_phrases` plus a 1-based `rank` by descending score.
    """
    with scratch_tables(docs.sparkSession) as store:
        scored = store(
            score_phrases(find_frequent_phrases(docs, config, store), config, store)
        )
        ranked = large_top_per_group(
            scored, ["lang"], [desc("score"), desc("a"), "phrase"], top
        )
        rank = col("place").cast("long").alias("rank")
        return stored(ranked.select("lang", rank, *scored.drop("lang").columns))


def find_frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig(), store: Store = stored
) -> DataFrame:
    """Find all phrases of up to `longest` words that occur at least `least_count` times.

    The output columns are (lang, phrase, count). Single words are included, as is the empty phrase,
    whose count is the total number of words.
    """
    language = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED))
    columns = [language.alias("lang"), text_column()]
    is_sampled = uniform_draw(config.seed, id_column()) < config.sample_share
    texts = docs.select(columns)
    sample = store(docs.filter(is_sampled).select(columns))
    sample_bytes = _total_text_bytes(sample)

    # Skip maximum-length phrases in the sample: they are counted anyway as part of the border.
    sample_min_count = math.ceil(
        config.least_count * config.sample_share * config.lowering
    )
    match_all = [docs.sparkSession.sparkContext.broadcast(MATCH_ALL_FILTER)]
    candidates = store(
        _count_candidate_phrases(
            sample, sample_bytes, match_all, config.longest - 1, sample_min_count
        )
    )
    broadcast_filters = [_broadcast_bloom_filter(candidates, config)]

    def count_phrases(df: DataFrame, n_bytes: float) -> DataFrame:
        return store(
            _count_candidate_phrases(
                df, n_bytes, broadcast_filters, config.longest, config.least_count
            )
        )

    pass_results = [count_phrases(texts, sample_bytes / config.sample_share)]
    is_extendable = _n_words().between(1, config.longest - 1)
    failures = store(
        pass_results[0].filter(is_extendable).join(candidates, _PHRASE_KEY, "left_anti")
    )
    while n_failures := failures.count():
        _log.info(
            "expansion pass %d follows %d border failures",
            len(pass_results),
            n_failures,
        )
        broadcast_filters.append(
            _broadcast_bloom_filter(failures, config, _FAILURE_FILTER_HEADROOM)
        )
        if len(pass_results) == 1:
            texts = store(
                _select_segments_containing(
                    texts, broadcast_filters[-1], config.longest - 1
                )
            )
        pass_results.append(count_phrases(texts, _total_text_bytes(texts)))
        failures = pass_results[-1].filter(is_extendable)
    for broadcast in [*match_all, *broadcast_filters]:
        broadcast.destroy()
    return reduce(DataFrame.union, pass_results)


def score_phrases(
    frequent: DataFrame, config: MiningConfig = MiningConfig(), store: Store = stored
) -> DataFrame:
    """Score each non-subsumed candidate from `find_frequent_phrases` by its lowest-scoring split.

    Output columns:

    lang, phrase
    a, l, r    occurrence counts of the phrase and of its left and right parts at that split
    n          the total word count for the language
    score      the Dice coefficient 2a / (l + r) in millionths, rounded down exactly
    """
    candidates = _drop_subsumed_phrases(frequent.filter(_n_words() > 1), config)
    words = F.split("phrase", " ")
    splits = range(1, config.longest)
    parts = [
        _subphrase(words, *span)
        for split in splits
        for span in ((0, split), (split, config.longest))
    ]
    exploded = candidates.select(
        *_PHRASE_KEY, "a", posexplode(array(parts)).alias("slot", "part")
    )
    exploded = store(exploded.filter(col("slot") < 2 * (_n_words() - 1)))
    counts = frequent.withColumnRenamed("phrase", "part")
    parts_with_counts = lookup(exploded, counts, ["lang", "part"], "inner")

    def score_split(split: int) -> Column:
        slots = (2 * split - 2, 2 * split - 1)
        left, right = (F.max(when(col("slot") == slot, col("count"))) for slot in slots)
        score = dice_score(col("a"), left, right).alias("score")
        stats = struct(
            score, lit(split).alias("cut"), left.alias("l"), right.alias("r")
        )
        return when(left.isNotNull(), stats)

    weakest_split = array_min(array(*map(score_split, splits))).alias("weakest")
    scored = store(parts_with_counts.groupBy(*_PHRASE_KEY, "a").agg(weakest_split))
    totals = frequent.filter(_n_words() == 0).select("lang", col("count").alias("n"))
    return lookup(scored, totals, ["lang"], "inner").select(
        *_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def dice_score(count: Column, left: Column, right: Column) -> Column:
    """Return floor(2 * MAX_SCORE * count / (left + right)), using decimals to avoid overflow."""
    return call_function(
        "div",
        _to_decimal(count) * (2 * MAX_SCORE),
        _to_decimal(left) + _to_decimal(right),
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20, 0)")


def _count_candidate_phrases(
    texts: DataFrame,
    n_bytes: float,
    broadcast_filters: Sequence[Broadcast],
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Return exact counts of the phrases selected by `broadcast_filters` that reach `min_count`."""
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(
        min(math.ceil(n_bytes / _TEXT_BYTES_PER_TASK), _MAX_TASKS), shuffle_partitions
    )

    def count_phrases(batches: Batches) -> Batches:
        filters = [broadcast.value for broadcast in broadcast_filters]
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield from TextSegments(batch).parcels(
                filters, max_words, n_tasks * _BUCKETS_PER_TASK
            )

    return (
        map_batches(
            texts, count_phrases, "bucket long, lang string, count long, phrases string"
        )
        .repartition(n_tasks, "bucket")
        .withColumn("phrase", explode(F.split("phrases", PARCEL_SEPARATOR)))
        .groupBy("bucket", *_PHRASE_KEY)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
        .drop("bucket")
    )


def _broadcast_bloom_filter(
    phrases: DataFrame, config: MiningConfig, headroom: int = 1
) -> Broadcast:
    """Build a Bloom filter of `phrases` on the executors and broadcast it.

    Only the bit array, at most `filter_bytes` in size, is collected to the driver.
    """

    def compute_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"key": to_bloom_keys(TextSegments(batch).hashes()).view(np.int64)}
            )

    keys = map_batches(
        phrases.select("lang", col("phrase").alias("text")), compute_keys, "key long"
    )
    shape = FilterShape.holding(headroom * phrases.count(), config.filter_bytes)
    pages = BloomFilter.of(keys, col("key"), shape).pages.toArrow().sort_by("_page")
    bitset = pages["_words"].combine_chunks().flatten().to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(
        PhraseFilter(bitset, shape.probes)
    )


def _select_segments_containing(
    texts: DataFrame, phrase_filter: Broadcast, max_words: int
) -> DataFrame:
    def filter_segments(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            yield TextSegments(batch).containing(phrase_filter.value, max_words)

    return map_batches(texts, filter_segments, "lang string, text string")


def _drop_subsumed_phrases(candidates: DataFrame, config: MiningConfig) -> DataFrame:
    words = F.split("phrase", " ")
    subphrases = [
        when(
            (start + length <= _n_words()) & (length < _n_words()),
            _subphrase(words, start, length),
        )
        for length in range(2, config.longest + 1)
        for start in range(config.longest - length + 1)
    ]
    superphrase_counts = (
        candidates.withColumn("phrase", explode(array_compact(array(subphrases))))
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("count").alias("around"))
    )
    is_subsumed = 100 * _to_decimal(
        col("around")
    ) >= config.absorbed_percent * _to_decimal(col("a"))
    joined = candidates.withColumnRenamed("count", "a").join(
        superphrase_counts, _PHRASE_KEY, "left"
    )
    return joined.filter(~is_subsumed | isnull("around")).drop("around")


def _subphrase(words: Column, start: int, length: int) -> Column:
    return array_join(F.slice(words, start + 1, length), " ")


def _n_words() -> Column:
    return when(col("phrase") == "", 0).otherwise(size(F.split("phrase", " ")))


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.select(sum_ignoring_nulls(octet_length("text"))).first()[0]
