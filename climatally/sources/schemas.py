"""Explicit schemas for all input tables. Nothing is inferred from the data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Ledger entry fields, in the column order of the export files.
EXPORTED_FIELDS: dict[str, DataType] = {
    "entry_id": _LONG,
    "year": _INT,
    "type_of_flow": _TEXT,
    "type_of_agreement": _TEXT,
    "type_of_assistance": _TEXT,
    "extending_agency": _TEXT,
    "agreement_partner": _TEXT,
    "agreement_number": _TEXT,
    "recipient_country": _TEXT,
    "sector": _TEXT,
    "adaptation_marker": _INT,
    "mitigation_marker": _INT,
    "disbursed_nok": _DOUBLE,
    "disbursed_mill_nok": _DOUBLE,
    "amounts_extended_1000_nok": _DOUBLE,
}

SCHEMAS: dict[str, StructType] = {
    "aid_ledger": _schema(**EXPORTED_FIELDS, booked_at=_TIME),
    "report_ledger": _schema(
        entry_id=_LONG,
        year=_INT,
        type_of_flow=_TEXT,
        type_of_agreement=_TEXT,
        agreement_number=_TEXT,
        disbursed_mill_nok=_DOUBLE,
    ),
    "ledger_export_lines": _schema(
        line_id=_LONG,
        file_name=_TEXT,
        line_no=_INT,
        field_separator=_TEXT,
        line_text=_TEXT,
    ),
    "ledger_corrections": _schema(
        correction_id=_LONG,
        change_type=_TEXT,
        issued_at=_TIME,
        **EXPORTED_FIELDS,
        booked_at=_TIME
    ),
    "agreements": _schema(
        agreement_number=_TEXT,
        parent_agreement=_TEXT,
        type_of_agreement=_TEXT,
        signed_on=DateType(),
        title=_TEXT,
        description=_TEXT,
        adaptation_marker=_INT,
        mitigation_marker=_INT,
    ),
    "climate_fund_agreements": _schema(agreement_number=_TEXT, remark=_TEXT),
    "capital_agreements": _schema(agreement_number=_TEXT),
    "imputed_shares": _schema(agreement_partner=_TEXT, year=_INT, share=_DOUBLE),
    "share_releases": _schema(
        release_id=_LONG,
        agreement_partner=_TEXT,
        year=_INT,
        share=_DOUBLE,
        status=_TEXT,
        published_at=_TIME,
    ),
    "recipients": _schema(
        recipient_country=_TEXT,
        recipient_region=_TEXT,
        income_group=_TEXT,
        convention_eligible=BooleanType(),
    ),
}

LEDGER_COLUMNS = tuple(SCHEMAS["aid_ledger"].names)
# Ledger columns that determine whether a row is official aid, and how much of it is climate aid.
CLIMATE_AID_COLUMNS = (
    "type_of_flow",
    "type_of_agreement",
    "adaptation_marker",
    "mitigation_marker",
    "disbursed_mill_nok",
)
SHARE_KEY = ("agreement_partner", "year")
