"""Operators on yearly time series.

Inputs are already aggregated, so a window partition grows with an entity's number of years, not
its number of payments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lag,
    last,
    struct,
    try_divide,
    when,
)


def previous_value(value: Column | str, by: Sequence[Column | str]) -> Column:
    """Return the value from the entity's previous available year, regardless of gaps."""
    return lag(value).over(Window.partitionBy(*by).orderBy("year"))


def two_year_share(amount: Column, total: Column, by: Sequence[Column | str]) -> Column:
    """Divide `amount` by `total`, each summed over the current and previous available year.

    Returns 0 for an entity's first year. Otherwise, a null term or zero denominator gives null.
    """
    share = try_divide(
        previous_value(amount, by) + amount, previous_value(total, by) + total
    )
    return when(previous_value("year", by).isNull(), 0.0).otherwise(share)


def latest_year(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the rows for each entity's latest year."""
    is_latest = col("year") == F.max("year").over(Window.partitionBy(*by))
    return (
        df.withColumn("_is_latest", is_latest).filter("_is_latest").drop("_is_latest")
    )


def join_as_of_year(
    df: DataFrame, history: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the entity's latest `history` row as of each row's year, as the struct `output_col`.

    The tables are unioned and forward-filled, which avoids the fan-out of a range join.
    """
    versions = history.filter(isnotnull("year")).select(
        *by, "year", struct("*").alias(output_col)
    )
    timeline = df.unionByName(versions, allowMissingColumns=True).withColumn(
        "_asks", isnull(output_col)
    )
    window = (
        Window.partitionBy(*by)
        .orderBy("year", "_asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        output_col, last(output_col, ignorenulls=True).over(window)
    )
    return filled.filter("_asks").drop("_asks")
