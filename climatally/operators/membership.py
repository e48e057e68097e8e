"""Membership tests of raw rows against key lists of any size, where most rows do not match.

A small list is broadcast. For a larger one, a bounded-size Bloom filter first rules out rows that
cannot match, without shuffling them. Only the remaining candidates are shuffled and joined to the
list itself, so results are exact. Matching is null-safe, and duplicates in a list have no effect.

At its size limit, the filter's false positive rate is about 0.4% for 67 million keys, 3% for twice
as many and 16% for four times as many. Beyond one key per bit it prunes too few rows to justify
its cost, so the join falls back to a plain `split_join`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, lit

from climatally.operators import bloom
from climatally.operators.bloom import BloomFilter, FilterShape
from climatally.operators.joins import (
    fits_broadcast,
    estimate_size_bytes,
    hash_join_key,
    join_null_safe,
    split_join,
)
from climatally.workspace import run_concurrently, materialise


def semi_join(df: DataFrame, members: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key `on` occurs in `members`."""
    return _KeyList.of(df, members.select(*on), on).join(df, "left_semi")


def lookup_join(df: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter like `semi_join` and add the other columns of a dimension with one row per key."""
    return _KeyList.of(df, dimension, on).join(df, "inner")


def anti_join(
    df: DataFrame, members: DataFrame, on: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Return the rows whose join key `on` does not occur in `members`.

    With `where`, only rows that satisfy it can be removed. All others are kept without a shuffle.
    """
    if where is None:
        return _KeyList.of(df, members.select(*on), on).join(df, "left_anti")
    # Add the condition to the join key, and set it to true for every member.
    flagged = df.withColumn("_applies", coalesce(where, lit(False)))
    members = members.withColumn("_applies", lit(True))
    return anti_join(flagged, members, [*on, "_applies"]).drop("_applies")


def add_membership_flags(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Add a boolean column named after each lookup, using all of its columns as the join key.

    Lookups may have different keys. A row is shuffled only if it may match a large lookup.
    """
    tasks = (partial(_KeyList.of, df, keys, keys.columns) for keys in lookups.values())
    key_lists = dict(zip(lookups, run_concurrently(df.sparkSession, tasks)))
    large_lists = {name: keys for name, keys in key_lists.items() if not keys.is_short}
    flagged = _flag_by_shuffle(df, large_lists) if large_lists else df
    for name, keys in key_lists.items():
        if keys.is_short:
            flagged = join_null_safe(
                flagged, broadcast(keys.flags(name)), keys.on, "left"
            )
    return flagged.select(
        *df.columns, *(isnotnull(name).alias(name) for name in lookups)
    )


@dataclass(frozen=True)
class _KeyList:
    """A key list with a join strategy chosen by size.

    A list that cannot be broadcast has a Bloom filter in `screen`, unless it is too large for one.
    """

    keys: DataFrame
    on: Sequence[str]
    key_hash: Column
    is_short: bool
    screen: BloomFilter | None

    @classmethod
    def of(cls, df: DataFrame, keys: DataFrame, on: Sequence[str]) -> "_KeyList":
        n_keys, n_bytes = keys.select(count("*"), estimate_size_bytes(keys)).first()
        key_hash = hash_join_key(df, on)
        can_broadcast = fits_broadcast(keys, n_bytes)
        if can_broadcast or n_keys > 8 * bloom.FILTER_LIMIT_BYTES:
            return cls(keys, on, key_hash, can_broadcast, None)
        shape = FilterShape.holding(n_keys, bloom.FILTER_LIMIT_BYTES)
        return cls(
            keys, on, key_hash, can_broadcast, BloomFilter.of(keys, key_hash, shape)
        )

    def flags(self, flag_col: str) -> DataFrame:
        return self.keys.distinct().withColumn(flag_col, lit(True))

    def join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_short:
            return join_null_safe(df, broadcast(self.keys), self.on, how)
        candidates = self.screen.candidates(df, self.key_hash) if self.screen else df
        joined = split_join(candidates, self.keys.distinct(), self.on, how)
        if self.screen and how == "left_anti":
            return self.screen.strangers(df, self.key_hash).union(joined)
        return joined

    def suspect(self, df: DataFrame, flag_col: str) -> DataFrame:
        if self.screen:
            return self.screen.flag(df, self.key_hash, flag_col)
        return df.withColumn(flag_col, lit(True))


def _flag_by_shuffle(df: DataFrame, key_lists: Mapping[str, _KeyList]) -> DataFrame:
    """Add a flag column for each key list: true for matching rows, null otherwise."""
    flagged = df
    for name, keys in key_lists.items():
        flagged = keys.suspect(flagged, name)
    is_candidate = reduce(or_, map(col, key_lists))
    candidates = flagged.filter(is_candidate).drop(*key_lists)
    for name, keys in key_lists.items():
        # A split join scans its input up to three times. Materialise so the scans do not compound.
        candidates = split_join(
            materialise(candidates), keys.flags(name), keys.on, "left"
        )
    unmatched = flagged.filter(~is_candidate).drop(*key_lists)
    return candidates.unionByName(unmatched, allowMissingColumns=True)
