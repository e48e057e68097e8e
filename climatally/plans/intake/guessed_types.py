"""Schema inference for exports: column names come from the header, and types from all values.

guessed/schemas/       one row per file and column
guessed/quarantine/    lines that are neither a header nor a record, with the rejection reason
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnull,
    lit,
    size,
    struct,
    trim,
    when,
)

from climatally.functions.labels import first_matching_label
from climatally.functions.records import COMMA, split_record
from climatally.functions.sums import or_zero
from climatally.operators.joins import lookup
from climatally.operators.type_guessing import (
    NUMBER_TYPES,
    narrowest_type,
    profile_fields,
    cast_fields,
)
from climatally.plans.intake.exports import (
    clean_export_headings,
    is_header_line,
    evaluate_once,
)
from climatally.sources.delimited import read_csv_infer_schema
from climatally.sources.scratch import scratch_tables
from climatally.sources.tables import Source, read_table, store_table, write_table
from climatally.workspace import run_concurrently, materialise, resolve_output_folder

EXPORT_TYPES = ("boolean", "bigint", "double", "string")


def guess_export_types(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Infer and store each export file's schema, using the narrowest type that fits each column.

    A file's header is its first well-formed line 1, and its records are its other well-formed lines
    with the same field count. There is no sampling, so a single value can widen a column from
    boolean to bigint, double or string. Empty columns default to boolean. Numeric columns include
    their min and max. All other lines are quarantined, and reruns overwrite both tables.
    """
    lines = read_table(spark, source, "ledger_export_lines")
    names = materialise(clean_export_headings(spark, source))
    field_count = F.max(struct(bitwise_not("line_id"), "field_no"))["field_no"]
    headers = materialise(
        names.groupBy("file_name").agg(
            F.min("line_id").alias("line_id"), field_count.alias("width")
        )
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/guessed"
    schemas, _ = run_concurrently(
        spark,
        [
            lambda: store_table(
                _infer_schemas(lines, names, headers), f"{folder}/schemas"
            ),
            lambda: write_table(
                _rejected_lines(lines, headers), f"{folder}/quarantine"
            ),
        ],
    )
    return schemas


def read_guessed_export(
    spark: SparkSession, source: Source, out_dir: str, file_name: str
) -> DataFrame:
    """Read one export file's records using the inferred schema stored in `out_dir`."""
    file_filter = col("file_name") == file_name
    stored_schema = spark.read.parquet(f"{out_dir}/guessed/schemas").filter(file_filter)
    schema = (
        stored_schema.orderBy("field_no").select("clean_name", "guessed_type").collect()
    )
    if not schema:
        raise LookupError(f"no schema has been guessed for {file_name!r}")
    lines = _with_fields(
        read_table(spark, source, "ledger_export_lines").filter(file_filter)
    )
    return lines.filter(_is_record(len(schema))).select(cast_fields(schema))


def land_csv(
    spark: SparkSession,
    path: str,
    table: str,
    out_dir: str | None = None,
    separator: str = COMMA,
) -> DataFrame:
    """Ingest arbitrary CSV files into `table` in the data folder `out_dir`, inferring the schema.

    Semicolon-delimited files use decimal commas. Overwrites any existing table with the same name.
    """
    with scratch_tables(spark) as store:
        df = read_csv_infer_schema(spark, path, separator, store=store)
        return store_table(
            df, f"{resolve_output_folder(spark, out_dir)}/{table}.parquet"
        )


def _infer_schemas(lines: DataFrame, names: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer column types, profiling by file and field count so only aggregates join to the headers."""
    split_lines = _with_fields(lines.filter(~is_header_line())).withColumn(
        "width", size("fields")
    )
    profiles = profile_fields(split_lines, ["file_name", "width"], EXPORT_TYPES)
    columns = names.join(headers, ["file_name", "line_id"])
    is_numeric = narrowest_type().isin(*NUMBER_TYPES)
    return columns.join(profiles, ["file_name", "width", "field_no"], "left").select(
        "file_name",
        "field_no",
        "clean_name",
        narrowest_type().alias("guessed_type"),
        *(or_zero(name).alias(name) for name in ("value_count", "missing_count")),
        *(
            when(is_numeric, col(name)).alias(name)
            for name in ("min_value", "max_value")
        ),
    )


def _rejected_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    headers = headers.withColumnRenamed("line_id", "heading_id")
    with_headers = _with_fields(lookup(lines, headers, ["file_name"], "left"))
    is_valid = col("line_id").eqNullSafe(col("heading_id")) | _is_record(col("width"))
    reason = first_matching_label(
        {
            "broken_quoting": isnull("fields"),
            "no_heading": isnull("heading_id"),
            "second_heading": is_header_line(),
            "blank": trim("line_text") == "",
        }
    )
    return with_headers.filter(~is_valid).select(
        *lines.columns, reason.otherwise("wrong_width").alias("reason")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = split_record(col("line_text"), col("field_separator"))
    return lines.withColumn("fields", evaluate_once(fields))


def _is_record(field_count: Column | int) -> Column:
    return ~is_header_line() & coalesce(size("fields") == field_count, lit(False))
