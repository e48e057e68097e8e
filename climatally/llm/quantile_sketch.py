"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in logarithmic buckets, so every quantile is accurate to within
`RELATIVE_ERROR` and the size depends only on the range of the values (Masson et al., "DDSketch",
2019). Sketches merge by adding counts. Merging is exact and order-independent, so tasks can
pre-aggregate before the shuffle, and retries produce the same quantiles.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.005

_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values are clamped to the lowest bucket and reported as 0.
_MIN_VALUE = 1e-6
_ZERO_BUCKET = math.ceil(math.log(_MIN_VALUE, _BUCKET_RATIO))


def build_sketches(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as rows of the keys, `bucket` and `count`. Nulls are skipped."""
    bucket = ceil(log(_BUCKET_RATIO, greatest(col(value_col), lit(_MIN_VALUE)))).alias(
        "bucket"
    )
    return df.filter(isnotnull(value_col)).groupBy(*by, bucket).count()


def merge_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `by` keys, to roll up finer groups or combine several runs."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch with its keys, total `count` and a column for each quantile."""
    window = Window.partitionBy(*by)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_centre = 2 * F.pow(lit(_BUCKET_RATIO), col("bucket")) / (_BUCKET_RATIO + 1)
    value = when(col("bucket") > _ZERO_BUCKET, bucket_centre).otherwise(0.0)
    quantile_cols = (
        F.min(when(col("reached") >= probability, value)).alias(name)
        for name, probability in quantiles.items()
    )
    cumulative_df = sketches.withColumn("reached", cdf)
    return cumulative_df.groupBy(*by).agg(F.sum("count").alias("count"), *quantile_cols)
