"""Reshaping between long format, used for computation, and wide format, used for output."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, raise_error, substr, when

from climatally.functions.sums import sum_ignoring_nulls


def single_value(value_col: str) -> Column:
    """Return a pivot aggregate that takes a cell's only value and fails on multiple rows."""
    duplicate_error = raise_error(
        f"more than one row gives the {value_col} of the same cell"
    )
    return when(count(lit(1)) > 1, duplicate_error).otherwise(F.max(value_col))


def pivot_years(
    df: DataFrame,
    ids: Sequence[str],
    value_col: str,
    years: Iterable[int],
    prefix: str = "",
) -> DataFrame:
    """Pivot to one row per `ids` and one column for each of `years`.

    Missing cells are null. Duplicate rows for an id and year fail the job, so no value is lost.
    """
    years = list(years)
    wide_df = df.groupBy(*ids).pivot("year", years).agg(single_value(value_col))
    return wide_df.toDF(*ids, *(f"{prefix}{year}" for year in years))


def unpivot_years(
    df: DataFrame, ids: Sequence[str], value_col: str, prefix: str = ""
) -> DataFrame:
    """Unpivot the year columns to one row per cell, keeping null values."""
    year_pattern = re.compile(re.escape(prefix) + "[0-9]+")
    year_cols = [name for name in df.columns if year_pattern.fullmatch(name)]
    if not year_cols:
        null = lit(None)
        return df.filter(lit(False)).select(
            *ids, null.cast("int").alias("year"), null.cast("double").alias(value_col)
        )
    long_df = df.unpivot(list(ids), year_cols, "year", value_col)
    return long_df.withColumn("year", substr("year", lit(len(prefix) + 1)).cast("int"))


def with_total_rows(
    df: DataFrame, by: Sequence[str], label_col: str, value_col: str, total_label: str
) -> DataFrame:
    """Add a total row to each `by` group of a table with one row per group and label.

    Nulls count as 0 in the totals but remain null in the detail rows.
    """
    is_total = grouping(label_col) == 1
    grouped = df.groupingSets([[*by, label_col], by], *by, label_col).agg(
        is_total.alias("_is_total"),
        when(is_total, sum_ignoring_nulls(value_col))
        .otherwise(F.sum(value_col))
        .alias(value_col),
    )
    row_label = when(col("_is_total"), total_label).otherwise(col(label_col))
    return grouped.select(*by, row_label.alias(label_col), value_col)


def map_amounts(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply `transform` to every double column, regardless of its name."""
    amount_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: transform(col(name)) for name in amount_cols})
