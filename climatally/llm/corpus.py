"""Shared helpers for corpus operators: id and text columns, folds and deterministic sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from climatally.operators.membership import anti_join, semi_join
from climatally.sources.scratch import stored

_DRAW_BITS = 53


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name` in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_column(name: str = "doc_id") -> Column:
    """Cast an integer id column to long."""
    return col(name).cast("long").alias(name)


def text_column(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def text_key() -> Column:
    """Return a text hash that distinguishes rows with the same id but different texts."""
    return xxhash64(text_column()).alias("text_key")


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(True))


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across retries."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _DRAW_BITS)
        / 2.0**_DRAW_BITS
    )


def downsample(df: DataFrame, size: int) -> DataFrame:
    """Sample about `size` rows by the uniform `draw` column, or all if there are at most `size`."""
    return df.filter(col("draw") < size / max(df.count(), 1))


def wrap_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in the struct `row` to avoid name collisions, and add `extra_cols`."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unwrap_rows(df: DataFrame) -> DataFrame:
    """Restore the original columns from the output of `wrap_rows`."""
    return df.select("row.*")


def deduplicate_by_decisions(wrapped_df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate the output of `wrap_rows` according to `decisions`.

    The extra columns form the join key; `decisions` has the same columns plus the flag `kept`.
    A key keeps one row if any of its decisions is `kept`, and none otherwise. Rows without a
    decision are all retained.
    """
    key_cols = wrapped_df.drop("row").columns
    key_stats = decisions.groupBy(*key_cols).agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_keys = stored(key_stats.filter("not kept or n > 1").drop("n"))
    remaining = anti_join(wrapped_df, duplicate_keys, key_cols)
    keep_one_keys = duplicate_keys.filter("kept")
    if not keep_one_keys.isEmpty():
        remaining = remaining.union(
            semi_join(wrapped_df, keep_one_keys, key_cols).dropDuplicates(key_cols)
        )
    return unwrap_rows(remaining)
