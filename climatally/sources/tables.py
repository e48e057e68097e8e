"""Read input tables by name and write Parquet outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from climatally.sources.schemas import SCHEMAS

# A job's input location: a directory containing `<table>.parquet` for each required table, or
# a mapping from table name to a DataFrame or a Parquet path.
Source = str | Mapping[str, DataFrame | str]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Return the input table `name`. Files are read with the table's declared schema."""
    table = _table_locations(source)[name]
    if isinstance(table, DataFrame):
        return table
    return spark.read.schema(SCHEMAS[name]).parquet(table)


def with_tables(source: Source, **overrides: DataFrame | str) -> Source:
    """Return a copy of `source` with the given tables overridden."""
    return {**_table_locations(source), **overrides}


def write_table(rows: DataFrame, path: str, folders_by: Sequence[str] = ()) -> None:
    """Overwrite an entire Parquet table, regardless of the session's partition overwrite mode."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*folders_by).parquet(path)


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _table_locations(source: Source) -> Mapping[str, DataFrame | str]:
    if isinstance(source, Mapping):
        return source
    return {name: f"{source}/{name}.parquet" for name in SCHEMAS}
