"""Ingest the agreement register from CSV files with multiline text fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, isnull, size, when
from pyspark.sql.types import DataType, DateType, StringType

from climatally.functions.labels import first_matching_label
from climatally.functions.records import (
    SEMICOLON,
    is_missing,
    parse_date,
    parse_integer,
    text_or_null,
)
from climatally.sources.quoted_csv import csv_records, trimmed
from climatally.sources.schemas import SCHEMAS
from climatally.sources.scratch import scratch_tables
from climatally.sources.tables import store_table, write_table
from climatally.workspace import run_concurrently, resolve_output_folder

_REGISTER_SCHEMA = SCHEMAS["agreements"]


def land_agreement_register(
    spark: SparkSession, register_files: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the register in the data folder `out_dir` from semicolon-delimited `register_files`.

    Each file has a header and the register's eight columns, with ISO dates. Fields are trimmed of
    spaces and tabs, then set to null if empty or NA; text is otherwise preserved. Files of any size
    are read in parallel. Returns the stored table, where `line_count` is the number of lines each
    record spanned.

    Records with the wrong field count or an invalid date or marker are written to
    `register_quarantine`. The existing register is overwritten only after all files have been read.
    """
    folder = resolve_output_folder(spark, out_dir)
    with scratch_tables(spark) as store:
        with csv_records(spark, register_files, SEMICOLON) as records:
            validated = store(_validate_records(records.filter("NOT is_heading")))
        accepted = validated.filter(isnull("fault")).select(
            *_REGISTER_SCHEMA.names, "line_count"
        )
        rejected = validated.filter(isnotnull("fault")).drop(*_REGISTER_SCHEMA.names)
        register, _ = run_concurrently(
            spark,
            [
                lambda: store_table(accepted, f"{folder}/agreements.parquet"),
                lambda: write_table(rejected, f"{folder}/register_quarantine"),
            ],
        )
    return register


def _validate_records(records: DataFrame) -> DataFrame:
    """Parse records into typed columns. Invalid records get a `fault` and keep their raw fields."""
    texts = {
        name: trimmed(get("fields", index))
        for index, name in enumerate(_REGISTER_SCHEMA.names)
    }
    parsed = {
        field.name: _parse_field(texts[field.name], field.dataType)
        for field in _REGISTER_SCHEMA
    }
    parse_errors = {
        f"bad_{field.name}": isnull(field.name) & ~is_missing(texts[field.name])
        for field in _REGISTER_SCHEMA
        if field.dataType != StringType()
    }
    error = first_matching_label(
        {"bad_shape": size("fields") != len(_REGISTER_SCHEMA), **parse_errors}
    )
    return (
        records.withColumns(parsed)
        .withColumn("fault", error)
        .withColumn("fields", when(isnotnull("fault"), col("fields")))
        .drop("is_heading")
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return text_or_null(text)
    return (
        parse_date(text) if data_type == DateType() else parse_integer(text, data_type)
    )
