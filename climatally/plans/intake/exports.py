"""Parse raw CSV ledger exports into typed records and quarantine invalid lines.

Line 1 of each file is the header. Every other line should be one record of 17 fields: the ledger's
first 15 columns and two remarks, which are ignored. Each line is parsed once, and a single
partitioned write routes it to one of three tables:

    kind=entries/year=<year>/   typed ledger entries
    kind=quarantine/            rejected lines, with their file, line number and validation error
    kind=headings/              header lines
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from climatally.functions.labels import first_matching_label
from climatally.functions.names import column_names
from climatally.functions.records import (
    is_missing,
    parse_amount,
    parse_integer,
    split_record,
    text_or_null,
)
from climatally.functions.sums import sum_ignoring_nulls
from climatally.operators.joins import lookup
from climatally.sources.schemas import EXPORTED_FIELDS, SCHEMAS
from climatally.sources.tables import Source, read_table, store_table, write_table
from climatally.workspace import resolve_output_folder

ENTRIES = "entries"
QUARANTINE = "quarantine"
HEADINGS = "headings"
LANDING_PARTITION_COLUMNS = ("kind", "year")

_REMARK_FIELDS = 2
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_NUMBER_FIELDS = [
    name for name, data_type in EXPORTED_FIELDS.items() if data_type != StringType()
]
_POSITION_COLUMNS = ("line_id", "file_name", "line_no")


def ingest_ledger_export(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest export lines into a typed ledger partitioned by year, and quarantine invalid lines.

    Invalid lines never fail the job. Reruns overwrite the landing tables. Returns the valid entries.
    """
    landing = LandingTables(spark, resolve_output_folder(spark, out_dir))
    landing.replace(read_table(spark, source, "ledger_export_lines"))
    return landing.entries()


def quarantine_export_lines(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write invalid export lines with their rejection reasons, for the data owner to correct."""
    lines = read_table(spark, source, "ledger_export_lines")
    rejected = classify_lines(lines.filter(~is_header_line())).filter(
        col("kind") == QUARANTINE
    )
    with_reasons = _with_rejection_reasons(rejected, lines.filter(is_header_line()))
    return store_table(
        with_reasons, f"{resolve_output_folder(spark, out_dir)}/refused_lines"
    )


def clean_export_headings(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise each export file's header fields to unique ASCII snake-case column names.

    Returns one row per header line and field. Headers with malformed quoting produce no rows.
    """
    line = regexp_replace("line_text", rf"\A{_BYTE_ORDER_MARK}", "")
    names = posexplode(column_names(col("headings"))).alias("index", "clean_name")
    return (
        read_table(spark, source, "ledger_export_lines")
        .filter(is_header_line())
        .withColumn("headings", split_record(line, col("field_separator")))
        .select("line_id", "file_name", names)
        .select(
            "line_id", "file_name", (col("index") + 1).alias("field_no"), "clean_name"
        )
    )


class LandingTables:
    """The three landing tables for export lines, shared by batch and streaming ingestion."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.path = f"{folder}/landing"

    def replace(self, lines: DataFrame) -> None:
        """Classify `lines` and overwrite all landing tables with the result."""
        write_table(classify_lines(lines), self.path, LANDING_PARTITION_COLUMNS)

    def entries(self) -> DataFrame:
        """Return the valid, typed records with their source line_id."""
        return (
            self._read()
            .filter(col("kind") == ENTRIES)
            .select("line_id", *EXPORTED_FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with the rejection reason and the invalid column, if any."""
        lines, kind = self._read(), col("kind")
        return _with_rejection_reasons(
            lines.filter(kind == QUARANTINE), lines.filter(kind == HEADINGS)
        )

    def receipts(self) -> DataFrame:
        """Return each file's total, accepted and rejected line counts and accepted net amount."""
        kind = col("kind")
        return (
            self._read()
            .groupBy("file_name")
            .agg(
                count("*").alias("line_count"),
                count_if(kind == ENTRIES).alias("accepted_count"),
                count_if(kind == QUARANTINE).alias("refused_count"),
                sum_ignoring_nulls("disbursed_nok", kind == ENTRIES).alias("net_nok"),
            )
        )

    def _read(self) -> DataFrame:
        lines = SCHEMAS["ledger_export_lines"]
        ledger = SCHEMAS["aid_ledger"]
        schema = StructType(
            [
                *(lines[n] for n in _POSITION_COLUMNS),
                *(ledger[n] for n in EXPORTED_FIELDS),
            ]
        )
        for name in ("line_text", "fault", "bad_column", "kind"):
            schema.add(name, StringType())
        return self._spark.read.schema(schema).parquet(self.path)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and assign its `kind`. Non-entry lines keep their raw text.

    Each line is validated independently, so this needs no shuffle and supports streaming input.
    """
    separator = col("field_separator")
    split_lines = lines.withColumn(
        "fields", evaluate_once(split_record(col("line_text"), separator))
    )
    fields = {name: get("fields", index) for index, name in enumerate(EXPORTED_FIELDS)}
    parsed = split_lines.withColumns(
        {
            name: _parse_field(fields[name], data_type, separator)
            for name, data_type in EXPORTED_FIELDS.items()
        }
    )

    bad_column = first_matching_label(
        {name: isnull(name) & ~is_missing(fields[name]) for name in _NUMBER_FIELDS}
    )
    error = first_matching_label(
        {
            "blank": trim("line_text") == "",
            "bad_shape": ~size("fields").eqNullSafe(
                len(EXPORTED_FIELDS) + _REMARK_FIELDS
            ),
            "missing_id": is_missing(fields["entry_id"]),
            "bad_number": bad_column.isNotNull(),
        }
    )
    kind = first_matching_label(
        {HEADINGS: is_header_line(), QUARANTINE: isnotnull("fault")}
    )
    is_entry = col("kind") == ENTRIES
    return (
        parsed.withColumn("fault", evaluate_once(error))
        .withColumn("kind", kind.otherwise(ENTRIES))
        .select(
            *_POSITION_COLUMNS,
            *EXPORTED_FIELDS,
            when(~is_entry, col("line_text")).alias("line_text"),
            when(col("kind") == QUARANTINE, col("fault")).alias("fault"),
            when(col("fault") == "bad_number", bad_column).alias("bad_column"),
            "kind",
        )
        .withColumn("year", when(is_entry, col("year")))
    )


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so Spark does not inline and re-evaluate it in later filters."""
    return explode(array(value))


def _parse_field(text: Column, data_type: DataType, separator: Column) -> Column:
    if data_type == StringType():
        return text_or_null(text)
    if data_type == DoubleType():
        return parse_amount(text, separator)
    return parse_integer(text, data_type)


def is_header_line() -> Column:
    """Return whether a line is the first in its file."""
    return col("line_no") == 1


def _with_rejection_reasons(rejected: DataFrame, headers: DataFrame) -> DataFrame:
    """Add `reason`: 'repeated_heading' for a repeated non-blank header, otherwise the line's `fault`."""
    join_keys = ["file_name", "line_text"]
    distinct_headers = headers.select(
        *join_keys, lit(True).alias("is_heading")
    ).distinct()
    is_repeated_header = isnotnull("is_heading") & (col("fault") != "blank")
    return lookup(rejected, distinct_headers, join_keys, "left").select(
        *_POSITION_COLUMNS,
        "line_text",
        when(is_repeated_header, "repeated_heading")
        .otherwise(col("fault"))
        .alias("reason"),
        when(~is_repeated_header, col("bad_column")).alias("bad_column"),
    )
