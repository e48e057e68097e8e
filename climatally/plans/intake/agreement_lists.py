"""Ingest the two manually maintained agreement lists from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, get, lit

from climatally.functions.records import COMMA, SEMICOLON, text_or_null
from climatally.sources.quoted_csv import csv_records, trimmed
from climatally.sources.tables import store_table
from climatally.workspace import resolve_output_folder


def land_agreement_lists(
    spark: SparkSession,
    climate_file: str,
    capital_file: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite both agreement lists in the data folder `out_dir` with this year's files.

    `climate_file` contains semicolon-delimited agreement numbers and remarks; `capital_file`
    contains only numbers. Only the numbers are kept, trimmed of spaces and tabs. Returns the row
    count per list and agreement number.
    """
    folder = resolve_output_folder(spark, out_dir)
    agreement_number = text_or_null(trimmed(get("fields", 0))).alias("agreement_number")

    def ingest_list(name: str, path: str, separator: str) -> DataFrame:
        with csv_records(spark, path, separator) as records:
            entries = records.filter("NOT is_heading").select(agreement_number)
            stored = store_table(entries, f"{folder}/{name}.parquet")
        return stored.withColumn("list_name", lit(name))

    climate_list = ingest_list("climate_fund_agreements", climate_file, SEMICOLON)
    combined = climate_list.union(
        ingest_list("capital_agreements", capital_file, COMMA)
    )
    return combined.groupBy("list_name", "agreement_number").agg(
        count("*").alias("times_listed")
    )
