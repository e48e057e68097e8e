"""Ranking operators that avoid moving a whole group or table into a single partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from climatally.workspace import materialise


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `order` value for each key.

    Partial aggregation runs before the shuffle, so each task emits one row per key.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    top_rows = df.groupBy(*keys).agg(max_by(payload, struct(*order)).alias("_best"))
    return top_rows.select(*keys, "_best.*")


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column `place`.

    Spark also applies the limit within each task, so only each task's top rows are shuffled.
    """
    row_num = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_num).filter(col("place") <= limit)


def large_top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Apply `top_per_group` with any `limit` to a materialised table without duplicate rows.

    Spark only pushes down window limits of up to 1,000, so each group is first hashed into buckets
    that are ranked separately. The bucket count makes each bucket about as large as the input to
    the final ranking, which merges their top rows.
    """
    n_buckets = math.ceil(math.sqrt(df.count() / limit)) or 1
    bucketed = df.withColumn("_heat", pmod(xxhash64(*df.columns), lit(n_buckets)))
    candidates = top_per_group(bucketed, [*by, "_heat"], order, limit).drop(
        "_heat", "place"
    )
    return top_per_group(candidates, by, order, limit)


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort all rows by `order` and number them from 1 in a leading column `place`.

    The table is range-partitioned. Each partition is numbered separately and offset by the row
    count of the preceding partitions. Range boundaries come from a sample, so the partitions are
    materialised before they are counted.
    """
    partitioned = materialise(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # One row per shuffle partition, which bounds both this window and the broadcast.
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    row_num = col("_before") + row_number().over(
        Window.partitionBy("_range").orderBy(*order)
    )
    ranked = partitioned.join(broadcast(offsets), "_range").select(
        row_num.alias("place"), *df.columns
    )
    return ranked.orderBy("place")
