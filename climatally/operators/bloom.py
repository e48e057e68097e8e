"""A size-bounded blocked Bloom filter, built and probed using only DataFrame functions.

Each key sets a few bits in a single 64-bit word, so a probe costs one memory read (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Bits are partially aggregated before the
shuffle. Words are grouped into pages, and probing is a broadcast join on the page index.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from climatally.workspace import materialise

FILTER_LIMIT_BYTES = 128 * 1024 * 1024

# The low bits of a key's hash select bit positions (six bits each); the high bits select the word.
BITS_PER_PROBE = 6
MAX_PROBES = 6
WORD_SHIFT = BITS_PER_PROBE * MAX_PROBES

_WORD_BITS = 64
# Gives a false positive rate of about 1 in 250.
_BITS_PER_KEY = 16
_PAGE_WORDS = 4096


@dataclass(frozen=True)
class FilterShape:
    """Bloom filter dimensions: `n_words` words, with `probes` bits set per key."""

    n_words: int
    probes: int

    @classmethod
    def holding(
        cls, n_keys: int, limit_bytes: int = FILTER_LIMIT_BYTES
    ) -> "FilterShape":
        """Size a filter for `n_keys`. The size cap adds false positives, never false negatives."""
        target_words = math.ceil(n_keys * _BITS_PER_KEY / _WORD_BITS)
        n_words = max(min(target_words, limit_bytes // 8, 1 << (64 - WORD_SHIFT)), 1)
        probes = round(n_words * _WORD_BITS / max(n_keys, 1) / 2)
        return cls(n_words, min(max(probes, 1), MAX_PROBES))

    def word(self, key_hash: Column) -> Column:
        """Return the index of the word that a key maps to."""
        return shiftrightunsigned(key_hash, WORD_SHIFT) % self.n_words

    def bits(self, key_hash: Column) -> Column:
        """Return the bitmask that a key sets in its word."""
        shifted_hashes = (
            shiftright(key_hash, BITS_PER_PROBE * probe) for probe in range(self.probes)
        )
        positions = (
            shifted.bitwiseAND(_WORD_BITS - 1).cast("int") for shifted in shifted_hashes
        )
        one = lit(1).cast("long")
        masks = (call_function("shiftleft", one, position) for position in positions)
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, with possible false positives but no false negatives.

    `pages (_page, _words)` is materialised in the shared folder and holds every word of the filter.
    """

    shape: FilterShape
    pages: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, shape: FilterShape) -> "BloomFilter":
        """Build a filter from the `key_hash` of each row in `df`."""
        key_masks = df.select(shape.word(key_hash), shape.bits(key_hash))
        zero_words = df.sparkSession.range(shape.n_words).select(
            "id", lit(0).alias("bits")
        )
        words = (
            zero_words.union(key_masks).groupBy("id").agg(bit_or("bits").alias("bits"))
        )
        ordered_words = sort_array(collect_list(struct("id", "bits")))["bits"]
        pages = words.groupBy(_page_index(col("id")).alias("_page")).agg(
            ordered_words.alias("_words")
        )
        return cls(shape, materialise(pages))

    def candidates(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key may be in the filter, without shuffling `df`."""
        return self._probe(df, key_hash, "left_semi")

    def strangers(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(df, key_hash, "left_anti")

    def flag(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean `output_col` indicating whether each row's key may be in the filter."""
        probed = self._probe(df, key_hash, "left")
        return probed.withColumn(output_col, isnotnull("_page")).drop(
            *self.pages.columns
        )

    def _probe(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        word_index = self.shape.word(key_hash)
        mask = self.shape.bits(key_hash)
        stored_word = get("_words", (word_index % _PAGE_WORDS).cast("int"))
        join_conditions = [
            _page_index(word_index) == col("_page"),
            bitwise_not(stored_word).bitwiseAND(mask) == 0,
        ]
        # The broadcast size is bounded by the filter shape.
        return df.join(broadcast(self.pages), join_conditions, how)


def _page_index(word_index: Column) -> Column:
    return floor(word_index / _PAGE_WORDS)
