"""Tests for the files that jobs write in addition to the DataFrames they return."""

from pathlib import Path

import pyarrow.parquet as pq

from climatally import plans
from climatally.plans.ledger.weighting import climate_columns
from climatally.sources.schemas import LEDGER_COLUMNS
from tests.building import make_entry, source
from tests.comparing import assert_same_rows


def test_views_have_all_columns_and_oda_is_subset_of_oda_oof(spark, awkward, out):
    plans.eligible_ledger_views(spark, awkward, out)
    oda_df, oda_oof_df = (
        spark.read.parquet(f"{out}/views/{name}") for name in ("oda", "oda_oof")
    )
    assert oda_df.columns == oda_oof_df.columns == [*LEDGER_COLUMNS, *climate_columns()]
    assert oda_df.exceptAll(oda_oof_df).isEmpty()
    assert 0 < oda_df.count() < oda_oof_df.count()


def test_open_data_has_plain_digits_and_decimal_commas(spark, out):
    ledger = [
        make_entry(1506.65, (1, 2), entry_id=1),
        make_entry(-0.04, entry_id=2, amounts_extended_1000_nok=None),
    ]
    plans.publish_rounded_extract(spark, source(spark, aid_ledger=ledger), out)
    parts = [
        part.read_text().splitlines() for part in Path(out, "open_data").glob("*.csv")
    ]
    assert {part[0] for part in parts} == {
        "entry_id;year;label;net_nok;net_mnok;gross_1000_nok;net_mnok_text"
    }
    assert sorted(line for part in parts for line in part[1:]) == [
        "1;2020;Begge;1506650000;1507;1506650;1506,6",
        "2;2020;NA;-40000;0;NA;0",
    ]


def test_recipient_totals_are_partitioned_by_country_and_sorted(spark, awkward, out):
    result_df = plans.recipient_type_totals(spark, awkward, out)
    files = Path(out, "recipient_type_totals").glob("recipient=*/*.parquet")
    partitions = [pq.ParquetFile(path).read().to_pylist() for path in files]
    assert len(partitions) == result_df.select("recipient_country").distinct().count()
    for rows in partitions:
        assert len({row["recipient_country"] for row in rows}) == 1
        assert rows == sorted(rows, key=lambda row: (row["year"], row["row_order"]))
    assert_same_rows(result_df, [row.values() for rows in partitions for row in rows])


def test_failing_rows_are_written_with_violated_rules(spark, out):
    duplicate_entry = make_entry(entry_id=2, recipient_country="Nowhere")
    inputs = source(
        spark,
        aid_ledger=[
            make_entry(entry_id=1),
            duplicate_entry,
            duplicate_entry,
            make_entry(None, (9, 0), entry_id=3),
        ],
        agreements=[{"agreement_number": "A-1"}],
        recipients=[{"recipient_country": "Country"}],
    )
    plans.ledger_quality_report(spark, inputs, out)
    failing_df = spark.read.parquet(f"{out}/failing_rows")
    assert failing_df.columns == [*LEDGER_COLUMNS, "broken_rules"]
    assert_same_rows(
        failing_df.select("entry_id", "broken_rules"),
        [
            *[(2, "unknown_recipient,repeated_entry")] * 2,
            (3, "bad_marker,missing_amount"),
        ],
    )


def test_jobs_overwrite_existing_tables(spark, awkward, sparse, out):
    jobs = [
        plans.agreement_year_matrix,
        plans.fund_capitalisation_share,
        plans.ingest_ledger_export,
        plans.quarantine_export_lines,
        plans.reusable_ledger_summary,
    ]
    for job in jobs:
        job(spark, awkward, out)
        assert_same_rows(job(spark, sparse, out), job(spark, sparse))


def test_ingestion_overwrites_all_partitions_in_dynamic_overwrite_mode(
    spark, awkward, sparse, out, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    plans.ingest_ledger_export(spark, awkward, out)
    assert_same_rows(
        plans.ingest_ledger_export(spark, sparse, out),
        plans.ingest_ledger_export(spark, sparse),
    )
