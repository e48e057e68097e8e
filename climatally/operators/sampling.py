"""Systematic sampling with probability proportional to size (PPS)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
)

from climatally.workspace import materialise

# Bits shifted off a 64-bit key at each block level, leaving 18 for the top level. The finest
# blocks are small, so few rows share a block with a sampled row.
_LEVEL_BITS = (10, 18, 18)


def systematic_sample(
    df: DataFrame, by: Sequence[str], key: str, weight: str, n_draws: int
) -> DataFrame:
    """Sample each group at evenly spaced points along the running total of `weight`.

    `key` is an integer column, unique within its group, that orders the rows; `weight` is a
    positive integer column. Draw d selects the first row whose running total reaches
    (d - 1/2) / `n_draws` of the group total. Returns one row per draw, with `draw_no` and
    `group_total` added.

    No group is sorted in full. Weights are aggregated into nested blocks by the key's leading
    bits, and the search descends only into blocks that contain a draw. A window partition
    therefore holds at most 2^18 rows, regardless of the key distribution.
    """
    if n_draws < 1:
        raise ValueError(f"draws must be at least 1, not {n_draws}")
    sampled = _select_sampled_rows(
        materialise(df), by, key, weight, n_draws, _LEVEL_BITS
    )
    draw_no = explode(sequence(col("_draws_before") + 1, "_draws_after"))
    return sampled.select(*df.columns, "group_total", draw_no.alias("draw_no"))


def _select_sampled_rows(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    weight: str,
    n_draws: int,
    levels: Sequence[int],
) -> DataFrame:
    """Return the sampled rows, each with the running total of its preceding rows in `_before`."""
    if not levels:
        window = Window.partitionBy(*by)
        candidates = df.withColumns(
            {"_start": lit(0), "group_total": F.sum(weight).over(window)}
        )
    else:
        block = shiftright(key, levels[0])
        blocks = df.groupBy(*by, block.alias(key)).agg(F.sum(weight).alias(weight))
        if levels == _LEVEL_BITS:
            # Materialise the finest level, since all coarser levels are aggregated from it.
            blocks = materialise(blocks)
        sampled_blocks = _select_sampled_rows(
            blocks, by, key, weight, n_draws, levels[1:]
        ).select(
            *by, col(key).alias("_block"), col("_before").alias("_start"), "group_total"
        )
        window = Window.partitionBy(*by, "_block")
        # Each sampled block contains a draw, so the broadcast is bounded by the sample size.
        candidates = df.withColumn("_block", block).join(
            broadcast(sampled_blocks), [*by, "_block"]
        )

    running_window = window.orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_total = col("_before")
    return (
        candidates.withColumn(
            "_before", F.sum(weight).over(running_window) - col(weight) + col("_start")
        )
        .withColumns(
            {
                "_draws_before": _cumulative_draw_count(preceding_total, n_draws),
                "_draws_after": _cumulative_draw_count(
                    preceding_total + col(weight), n_draws
                ),
            }
        )
        .filter(col("_draws_after") > col("_draws_before"))
    )


def _cumulative_draw_count(running_total: Column, n_draws: int) -> Column:
    """Count the draws at or below a running total, using decimals for exact arithmetic."""
    running = running_total.cast("decimal(19)")
    total = col("group_total").cast("decimal(19)")
    return call_function("div", running * (2 * n_draws) + total, total * 2).cast("int")
