"""Factories for small test input tables. Columns omitted from a row default to null."""

from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from climatally.sources.schemas import SCHEMAS

_entry_ids = count(1_000_000)


def make_entry(
    mnok: float | None = 1.0, markers: tuple = (0, 0), **overrides: object
) -> dict:
    """Build a standard 2020 bilateral payment whose net and gross amounts are both `mnok`."""
    return {
        "entry_id": next(_entry_ids),
        "year": 2020,
        "type_of_flow": "ODA",
        "type_of_agreement": "Standard",
        "type_of_assistance": "Bilateral",
        "extending_agency": "Embassies",
        "agreement_partner": "Partner",
        "agreement_number": "A-1",
        "recipient_country": "Country",
        "sector": "Energy",
        "adaptation_marker": markers[0],
        "mitigation_marker": markers[1],
        "disbursed_nok": None if mnok is None else mnok * 1e6,
        "disbursed_mill_nok": mnok,
        "amounts_extended_1000_nok": None if mnok is None else mnok * 1e3,
        "booked_at": datetime(2020, 6, 15),
    } | overrides


def make_investment(
    mnok: float | None, markers: tuple = (0, 0), **overrides: object
) -> dict:
    """Build an entry for an investment made by the fund."""
    return (
        make_entry(mnok, markers, type_of_flow="OOF", extending_agency="Fund")
        | overrides
    )


def make_capital_payment(mnok: float | None, **overrides: object) -> dict:
    """Build an entry for capital paid into the fund under agreement CAP-1."""
    return (
        make_entry(mnok, agreement_partner="Fund", agreement_number="CAP-1") | overrides
    )


def make_core_contribution(mnok: float | None, **overrides: object) -> dict:
    """Build an entry for a core contribution to the multilateral partner Bank."""
    assistance = "Core contributions to multilat"
    return (
        make_entry(mnok, agreement_partner="Bank", type_of_assistance=assistance)
        | overrides
    )


def make_correction(
    correction_id: int, day: int, change_type: str | None, row: dict
) -> dict:
    """Build a correction issued on the given day of January 2024."""
    metadata = {"correction_id": correction_id, "issued_at": datetime(2024, 1, day)}
    return row | metadata | {"change_type": change_type}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(struct_type, [dict(zip(struct_type.names, r)) for r in rows]),
        struct_type,
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create the named input table from dictionaries."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], rows), SCHEMAS[name])


def source(spark: SparkSession, **rows_by_table: list[dict]) -> dict[str, DataFrame]:
    """Create a source with the given tables, leaving all others empty."""
    return {name: table(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS}


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write the rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[name], rows), path)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
