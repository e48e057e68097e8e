"""Read text files into DataFrames with line numbers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    raise_error,
    rtrim,
    when,
)

from climatally.functions.records import COMMA, SEMICOLON, separator_of
from climatally.operators.joins import lookup
from climatally.session import temporary_settings
from climatally.workspace import materialise

SPLIT_KEY = ("file_name", "split_start")

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@contextmanager
def export_file_lines(spark: SparkSession, export_dir: str) -> Iterator[DataFrame]:
    """Yield the lines of all UTF-8 files under `export_dir`, in the `ledger_export_lines` schema.

    Each file is identified by its URI, and its separator is detected from its first line.

    Large files are read in parallel without being shuffled or copied: an initial scan counts the
    lines per split, and a cumulative sum gives the offsets. The DataFrame is valid only in the
    `with` block.
    """
    with split_lines(spark, export_dir) as lines_df:
        line = col("value")
        line_text = when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line)
        yield lookup(
            lines_df, materialise(_summarize_splits(lines_df)), SPLIT_KEY, "left"
        ).select(
            "line_id",
            "file_name",
            line_number().cast("int").alias("line_no"),
            "field_separator",
            line_text.alias("line_text"),
        )


@contextmanager
def split_lines(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield a DataFrame with the line_id, file_name, split_start and value of every line.

    IDs are consecutive within a split. Spark sizes splits by the current core count, so the minimum
    partition count is pinned in the `with` block to keep splits and IDs stable across scans.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    with temporary_settings(spark, {_MIN_PARTITIONS_CONF: str(min_partitions)}):
        reader = spark.read.schema("value string")
        yield reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            "value",
        )


def line_number() -> Column:
    """Compute a line's number in its file from its split's `length`, `first_id` and `first_no`."""
    offset = col("line_id") - col("first_id")
    line_no = when(offset.between(0, col("length") - 1), offset + col("first_no"))
    return line_no.otherwise(raise_error("the files changed between two scans"))


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's line count, first line ID and number, and its file's separator."""
    # One task reads a whole split in order, so `first` evaluates only the split's first line.
    splits_df = lines_df.groupBy(*SPLIT_KEY).agg(
        count("*").alias("length"),
        F.min("line_id").alias("first_id"),
        first(separator_of(col("value")) == SEMICOLON).alias("semicolons"),
    )
    running_window = Window.partitionBy("file_name").orderBy("split_start")
    return splits_df.withColumns(
        {
            "first_no": F.sum("length").over(running_window) - col("length") + 1,
            "field_separator": when(
                first("semicolons").over(running_window), SEMICOLON
            ).otherwise(COMMA),
        }
    )
