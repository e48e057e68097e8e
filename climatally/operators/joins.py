"""Null-safe joins, with handling for heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from climatally.functions.sums import sum_ignoring_nulls, or_zero

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# A key is hot if it has at least 1% of the rows. Milder skew is left to adaptive query execution.
_MAX_HOT_KEYS = 100
_SKETCH_SIZE = 2000
_BYTES_PER_FIELD = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on the columns `on`.

    Intended for a left side that is already aggregated; use `lookup` for raw rows.
    """
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def flag_members(
    df: DataFrame, members: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each aggregated row's key is in `members`."""
    keys = members.select(*on).distinct().withColumn(flag_col, lit(True))
    return join_null_safe(df, keys, on, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory bytes of a table without arrays or maps."""
    return sum_ignoring_nulls(_estimate_value_bytes(struct(*df.columns), df.schema))


def fits_broadcast(dimension: DataFrame, dimension_bytes: int | None = None) -> bool:
    """Check whether a table is small enough to broadcast, estimating its size if not given."""
    if dimension_bytes is None:
        dimension_bytes = dimension.select(estimate_size_bytes(dimension)).first()[0]
    return dimension_bytes <= BROADCAST_LIMIT_BYTES


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    dimension_bytes: int | None = None,
) -> DataFrame:
    """Perform a null-safe join of raw fact rows to a dimension with one row per key.

    The dimension's size comes from `estimate_size_bytes` unless the caller provides it. A small
    dimension is broadcast to avoid shuffling the facts. A large one is joined with `split_join`.
    """
    if fits_broadcast(dimension, dimension_bytes):
        return join_null_safe(facts, broadcast(dimension), on, how)
    return split_join(facts, dimension, on, how)


def split_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join to a large dimension without shuffling fact rows with hot keys.

    One pass over the fact keys detects the hot keys. Their dimension rows (at most 100) are
    broadcast, and only the remaining facts are shuffled. Unlike salting, this both handles exact
    duplicate rows and partitions rows deterministically when a task is retried.
    """
    key_hash = hash_join_key(facts, on)
    hot_hashes = find_frequent_values(facts, key_hash)
    # Force a sort-merge join: Spark might broadcast a stored table based on its compressed size.
    hinted_dim = dimension.hint("merge")
    if not hot_hashes:
        return join_null_safe(facts, hinted_dim, on, how)
    is_hot = key_hash.isin(hot_hashes)
    hot_joined = join_null_safe(
        facts.filter(is_hot), broadcast(dimension.filter(is_hot)), on, how
    )
    return hot_joined.union(join_null_safe(facts.filter(~is_hot), hinted_dim, on, how))


def hash_join_key(facts: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key `on`, cast to the types in `facts` so that matching rows hash equally."""
    schema = facts.schema.toNullable()
    return xxhash64(*(col(key).try_cast(schema[key].dataType) for key in on))


def find_frequent_values(df: DataFrame, value: Column) -> list[int]:
    """Return the values that reach the hot key threshold, using a bounded-size top-k sketch."""
    top_k = call_function("approx_top_k", value, lit(_MAX_HOT_KEYS), lit(_SKETCH_SIZE))
    total, candidates = df.select(F.count("*"), top_k).first()
    return [item for item, count in candidates if count * _MAX_HOT_KEYS >= total]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    size = lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            size,
        )
    if isinstance(data_type, ArrayType | MapType):
        raise TypeError(f"the size of {data_type.simpleString()} is not measured")
    if isinstance(data_type, StringType | BinaryType):
        return size + or_zero(octet_length(value))
    return size
