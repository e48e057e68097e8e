"""A skew-resistant many-to-many join that spreads the output of a hot key across tasks.

Each key produces the cross product of its left and right rows. A large one is split into a grid of
bounded-size cells: each left row is salted with a grid row and replicated across all grid columns,
and vice versa for right rows, so every pair is joined in exactly one cell. This is a
fragment-and-replicate join with one grid per key (Okcan and Riedewald, "Processing Theta-Joins
using MapReduce", 2011).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from climatally.functions.sums import sum_ignoring_nulls
from climatally.operators.joins import (
    fits_broadcast,
    estimate_size_bytes,
    join_null_safe,
    lookup,
)
from climatally.workspace import materialise

PAIRS_PER_CELL = 4_000_000

# Up to this fan-out, a task's output stays proportional to its input.
_MAX_BROADCAST_FANOUT = 32
_MAX_TASKS = 100_000


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> DataFrame:
    """Perform a null-safe inner or left join, returning a row for every pair with the same key.

    If the right side is small and has low fan-out, it is broadcast to avoid shuffling the left.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    right_stats = right.groupBy(*on).agg(
        count("*").alias("_right"), estimate_size_bytes(right).alias("_b")
    )
    max_fanout, n_bytes = right_stats.select(
        F.max("_right"), sum_ignoring_nulls("_b")
    ).first()
    if (max_fanout or 0) <= _MAX_BROADCAST_FANOUT and fits_broadcast(right, n_bytes):
        return join_null_safe(left, broadcast(right), on, how)

    left_stats = left.groupBy(*on).agg(count("*").alias("_left"))
    key_stats = join_null_safe(left_stats, right_stats, on, "left").fillna(
        {"_right": 1}
    )
    grids = materialise(_compute_grid_sizes(key_stats, on, pairs_per_cell))
    hot_keys = grids.filter("_rows > 1 OR _columns > 1").drop("_pairs")
    # By default Spark sizes partitions by input size, which does not reflect the join's output.
    required_partitions = math.ceil(
        grids.select(sum_ignoring_nulls("_pairs")).first()[0] / pairs_per_cell
    )
    default_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(min(required_partitions, _MAX_TASKS), default_partitions)

    # The cell key must have the same type on both sides, or Spark would cast one and reshuffle it.
    cell_type = left.select(*on).union(right.select(*on)).schema.toNullable()
    cell_type = cell_type.add("_row", "long").add("_column", "long")
    cell_key = struct(*cell_type.names).cast(cell_type)

    def partition_by_cell(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = _salt_and_replicate(
            df, hot_keys, on, salt_col, replica_col
        ).withColumn("_cell", cell_key)
        return salted.drop("_row", "_column", "_rows").repartition(
            n_partitions, "_cell"
        )

    salted_right = (
        partition_by_cell(right, "_column", "_row")
        .drop(*on, "_columns")
        .withColumn("_met", lit(True))
    )
    joined = partition_by_cell(left, "_row", "_column").join(
        salted_right.hint("merge"), "_cell", how
    )
    # A replicated left row always matches in at least one cell, so drop its unmatched replicas.
    return joined.filter("_met OR _columns = 1").drop("_cell", "_met", "_columns")


def _compute_grid_sizes(
    key_stats: DataFrame, on: Sequence[str], pairs_per_cell: int
) -> DataFrame:
    """Compute each key's pair count and grid dimensions. Square cells minimise replication."""
    n_left = col("_left").cast("double")
    n_right = col("_right").cast("double")
    cell_side = lit(math.sqrt(pairs_per_cell))
    grid_columns = ceil(n_right * least(n_left, cell_side) / pairs_per_cell)
    grid_rows = ceil(n_left * n_right / grid_columns / pairs_per_cell)
    return key_stats.select(
        *on,
        (n_left * n_right).alias("_pairs"),
        grid_rows.alias("_rows"),
        grid_columns.alias("_columns"),
    )


def _salt_and_replicate(
    df: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    """Salt each row along the grid axis `salt_col` and replicate it along `replica_col`."""
    single_cell = {
        salt_col: lit(0),
        replica_col: lit(0),
        "_rows": lit(1),
        "_columns": lit(1),
    }
    if hot_keys.isEmpty():
        return df.withColumns(single_cell)
    # Duplicate rows differ only by position, so the salt is derived from a row id. Ids may change
    # on a task retry, so materialise the salts before the shuffle.
    salt = pmod(xxhash64(monotonically_increasing_id()), col(f"{salt_col}s"))
    salted = materialise(lookup(df, hot_keys, on, "inner").withColumn(salt_col, salt))
    replicated = salted.withColumn(
        replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
    )
    return (
        lookup(df, hot_keys, on, "left_anti")
        .withColumns(single_cell)
        .unionByName(replicated)
    )
