"""Read and write CSV files with a header row, RFC 4180 quoting and NA for nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, size, transform, translate, trim
from pyspark.sql.types import DoubleType, StructType

from climatally.functions.names import column_names
from climatally.functions.records import COMMA, NULL_MARKER, SEMICOLON, text_or_null
from climatally.operators.type_guessing import (
    ALL_TYPES,
    narrowest_type,
    profile_fields,
    cast_fields,
)
from climatally.sources.quoted_csv import csv_records, trimmed
from climatally.sources.scratch import Store, stored

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_MARKER,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, separator: str = COMMA) -> None:
    """Overwrite the directory at `path` with CSV files, one per task.

    Nulls are written as NA, so the string 'NA' reads back as null. Use Parquet to distinguish them.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS, sep=separator).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = COMMA,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, matching columns to `schema` by position.

    `multi_line` allows line breaks inside quoted fields, but limits parallelism to one task per
    file. Use `read_multi_line_csv` for large multiline files.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, sep=separator, multiLine=multi_line
    )
    return reader.csv(path)


def read_csv_by_headings(
    spark: SparkSession, path: str, schema: StructType, separator: str = COMMA
) -> DataFrame:
    """Read CSV files with official headers, matching columns to `schema` by normalized name.

    All files must have the same header. Columns may be in any order, and missing ones are omitted,
    so only jobs that need them fail. Semicolon-delimited files use decimal commas.
    A value that cannot be cast fails the job; use the intake jobs for untrusted exports.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, enforceSchema=False, mode="FAILFAST"
    )
    return _apply_schema(with_clean_names(reader.csv(path)), schema, separator)


def read_multi_line_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = COMMA,
    store: Store = stored,
) -> DataFrame:
    """Read like `read_csv_by_headings`, allowing line breaks in quoted fields and headers.

    Large files are read in parallel. Records are parsed once and persisted with `store`. A record
    whose field count differs from the header's raises an error that gives its line number.
    """
    names, records_df = _read_header_and_records(spark, path, separator, store)
    raw_df = records_df.select(
        *(get("fields", i).alias(name) for i, name in enumerate(names))
    )
    return _apply_schema(raw_df, schema, separator)


def read_csv_infer_schema(
    spark: SparkSession,
    path: str,
    separator: str = COMMA,
    candidate_types: Sequence[str] = ALL_TYPES,
    store: Store = stored,
) -> DataFrame:
    """Read CSV files, inferring for each column the narrowest type that fits all its values.

    All files must have the same header, which sets the snake_case names and required field count.
    Fields are trimmed of spaces and tabs, and may contain quoted line breaks. Semicolon-delimited
    files use decimal commas. Records are parsed once and persisted with `store`.
    """
    names, df = _read_header_and_records(spark, path, separator, store)
    df = df.withColumns(
        {"fields": transform("fields", trimmed), "field_separator": lit(separator)}
    )
    # Add a placeholder row of null markers so that header-only files still produce columns.
    null_row_df = spark.range(1).select(lit([NULL_MARKER] * len(names)), lit(separator))
    profiles_df = profile_fields(
        df.select("fields", "field_separator").union(null_row_df), [], candidate_types
    )
    types = [
        name
        for (name,) in profiles_df.orderBy("field_no")
        .select(narrowest_type())
        .collect()
    ]
    return df.select(cast_fields(list(zip(names, types))))


def with_clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to a unique ASCII snake_case name."""
    names_df = df.sparkSession.range(1).select(column_names(lit(df.columns)))
    return df.toDF(*names_df.first()[0])


def _read_header_and_records(
    spark: SparkSession, path: str, separator: str, store: Store
) -> tuple[list[str], DataFrame]:
    """Return normalized column names and data records, validating headers and field counts."""
    with csv_records(spark, path, separator) as parsed_df:
        records_df = store(parsed_df)
    header = column_names(transform("fields", trimmed))
    names = records_df.filter("is_heading").select(header).distinct().take(2)
    if len(names) != 1:
        raise ValueError(f"the files at {path} must have one and the same heading")
    ((names,),) = names
    data_df = records_df.filter("NOT is_heading")
    if bad_row := data_df.filter(size("fields") != len(names)).first():
        raise ValueError(
            f"line {bad_row.line_no} of {bad_row.file_name} has not {len(names)} fields"
        )
    return names, data_df


def _apply_schema(raw_df: DataFrame, schema: StructType, separator: str) -> DataFrame:
    columns = []
    for field in schema:
        if field.name not in raw_df.columns:
            continue
        value = text_or_null(trim(field.name))
        if separator == SEMICOLON and field.dataType == DoubleType():
            value = translate(value, ",", ".")
        columns.append(value.cast(field.dataType).alias(field.name))
    return raw_df.select(*columns)
