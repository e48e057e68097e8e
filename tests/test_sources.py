"""Tests for file sources, scratch tables and versioned tables."""

import secrets
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, substring_index
from climatally.sources.delimited import read_csv, read_csv_by_headings, write_csv
from climatally.sources.schemas import SCHEMAS
from climatally.sources.scratch import scratch_tables, stored, store_with_cleanup
from climatally.sources.tables import read_table, store_table, with_tables
from climatally.sources.text_files import export_file_lines
from climatally.sources.versions import VersionedTable
from tests.building import make_df
from tests.comparing import assert_same_rows

YEARLY_SCHEMA = "year int, value int"


def test_source_combines_directory_with_dataframe_and_path_overrides(
    spark, sample, empty
):
    inputs = with_tables(
        empty, agreements=spark.range(3), recipients=f"{sample}/recipients.parquet"
    )
    assert read_table(spark, inputs, "aid_ledger").isEmpty()
    assert read_table(spark, inputs, "agreements").count() == 3
    assert not read_table(spark, inputs, "recipients").isEmpty()


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_quotes_spaces_line_breaks_and_nulls(
    spark, out, separator
):
    rows = [
        ('a "b", c; d\\', 0.1),
        (" padded ", 1e-7),
        ("two\nlines", None),
        (None, -1e22),
    ]
    df = make_df(spark, "name string, amount double", rows)
    write_csv(df, out, separator)
    assert_same_rows(read_csv(spark, out, df.schema, separator, multi_line=True), rows)


def test_official_headers_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    lines = [
        "\ufeffDisbursed (mill NOK);Note;Type of Flow;YEAR",
        "1,5;x;ODA;2020",
        "NA;y;; 2021",
    ]
    path.write_text("\n".join(lines), encoding="utf-8")
    ledger_df = read_csv_by_headings(spark, str(path), SCHEMAS["report_ledger"], ";")
    assert ledger_df.columns == ["year", "type_of_flow", "disbursed_mill_nok"]
    assert_same_rows(ledger_df, [(2020, "ODA", 1.5), (2021, None, None)])


def test_csv_with_official_headers_raises_on_malformed_number(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text("Year\n2019/20\n")
    with pytest.raises(PySparkException, match="2019/20"):
        read_csv_by_headings(spark, str(tmp_path), SCHEMAS["report_ledger"]).collect()


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, out, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        "long.csv": (
            "\r\n",
            ";",
            ["a;b", *(f"{n};{'é' * (n % 40)}" for n in range(900)), "", "z"],
        ),
        "sub/short.csv": ("\n", ",", ["a,b", "x" * 9000, "", "1,2"]),
    }
    for file_name, (line_terminator, _, lines) in files.items():
        path = tmp_path / "exports" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(line_terminator.join(lines).encode())

    with export_file_lines(spark, str(tmp_path / "exports")) as numbered_df:
        stored_df = store_table(numbered_df, out)
    file_name = substring_index("file_name", "/exports/", -1)
    assert stored_df.select("line_id").distinct().count() == stored_df.count()
    assert_same_rows(
        stored_df.select(file_name, "line_no", "field_separator", "line_text"),
        [
            (file_name, line_no, separator, line)
            for file_name, (_, separator, lines) in files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    )


def test_versioned_table_supports_time_travel(spark, out):
    table = VersionedTable(spark, out)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_df(spark, YEARLY_SCHEMA, [(1, 1)]), batch_id=0)
    table.append(make_df(spark, YEARLY_SCHEMA, [(2, 2)]))
    table.replace(make_df(spark, YEARLY_SCHEMA, [(3, 3)]))

    reopened = VersionedTable(spark, out)
    assert_same_rows(reopened.read(), [(3, 3)])
    assert_same_rows(reopened.read(version=2), [(1, 1), (2, 2)])
    assert reopened.includes_batch(0) and not reopened.includes_batch(1)


def test_versions_are_hidden_from_parquet_reader_and_superseded_partitions_are_listed(
    spark, out
):
    table = VersionedTable(spark, out, by_year=True)
    table.replace(make_df(spark, YEARLY_SCHEMA, [(1, 1), (2, 1)]))
    table.replace_years(make_df(spark, YEARLY_SCHEMA, [(2, 2)]), [2])
    assert spark.read.schema(YEARLY_SCHEMA).parquet(out).isEmpty()
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(out)
    (superseded_dir,) = table.superseded_folders()
    assert (
        Path(superseded_dir).match("version=1/*/year=2")
        and Path(superseded_dir).is_dir()
    )


def test_commit_log_record_size_is_constant_across_appends(spark, out):
    table = VersionedTable(spark, out)
    for batch_id in range(4):
        table.append(make_df(spark, YEARLY_SCHEMA, [(batch_id, 0)]), batch_id=batch_id)
    assert (
        len(
            {
                commit_file.stat().st_size
                for commit_file in Path(out, "_journal").glob("*.json")
            }
        )
        == 1
    )
    assert_same_rows(table.read_with_versions(after=2), [(2, 0, 3), (3, 0, 4)])


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    with scratch_tables(spark) as store:
        scratch_df = store(spark.range(3))
        result_df = stored(scratch_df)
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in scratch_df.inputFiles()
    )
    assert result_df.count() == 3


def test_store_with_cleanup_deletes_intermediate_tables(spark, own_shared_folder):
    result_df = store_with_cleanup(
        spark, lambda: stored(stored(spark.range(3)).filter("id > 0"))
    )
    assert result_df.count() == 2 and len(list(own_shared_folder.iterdir())) == 1


def test_replace_years_preserves_other_partitions(spark, out):
    table = VersionedTable(spark, out, by_year=True)
    table.replace(make_df(spark, YEARLY_SCHEMA, [(1, 1), (11, 1), (2, 1), (None, 1)]))
    table.replace_years(
        make_df(spark, YEARLY_SCHEMA, [(2, 2), (3, 2)]), [1, 2, 3, None]
    )
    assert_same_rows(table.read_with_versions(), [(11, 1, 1), (2, 2, 2), (3, 2, 2)])


def test_failed_write_leaves_table_unchanged(spark, out):
    table = VersionedTable(spark, out)
    table.replace(spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 90).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert VersionedTable(spark, out).read().count() == 3
    table.replace(spark.range(5))
    assert VersionedTable(spark, out).read().count() == 5


def test_conflicting_write_fails_without_corrupting_table(spark, out):
    first_writer = VersionedTable(spark, out)
    second_writer = VersionedTable(spark, out)
    first_writer.replace(spark.range(3))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(5))
    assert VersionedTable(spark, out).read().count() == 3
