"""Tests for reading multiline CSV across input splits, using Python's csv module as a reference."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from climatally import plans
from climatally.cli import main
from climatally.sources.delimited import read_multi_line_csv
from climatally.sources.quoted_csv import UnclosedQuoteError, csv_records
from climatally.sources.schemas import SCHEMAS
from climatally.sources.tables import read_table
from climatally.sources.text_files import split_lines
from tests.comparing import assert_same_rows
from tests.measuring import count_shuffled_rows

HEADING = ";".join(SCHEMAS["agreements"].names)


@pytest.fixture(autouse=True)
def small_splits(setting):
    setting("spark.sql.files.maxPartitionBytes", "1500")


def to_csv_text(rows, separator, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator=line_terminator).writerows(
        rows
    )
    return buffer.getvalue()


def reference_csv_records(file_name, text, separator):
    reader = csv.reader((f"{line}\n" for line in text.split("\n")), delimiter=separator)
    line_offset, is_header = 0, True
    for fields in reader:
        if fields:
            yield file_name, line_offset + 1, reader.line_num - line_offset, is_header, fields
            is_header = False
        line_offset = reader.line_num


def assert_matches_python_csv(spark, input_dir, files, separator):
    for file_name, text in files.items():
        (input_dir / file_name).write_bytes(text.encode())
    with csv_records(spark, str(input_dir), separator) as records_df:
        assert_same_rows(
            records_df.withColumn("file_name", substring_index("file_name", "/", -1)),
            [
                record
                for file_name, text in files.items()
                for record in reference_csv_records(
                    file_name, text.removeprefix("\ufeff"), separator
                )
            ],
        )


@pytest.mark.parametrize("separator", [";", "|"])
def test_large_file_read_across_partitions_matches_python_csv(
    spark, tmp_path, separator
):
    rng = random.Random(separator)
    tokens = ["a", "é😀", " ", separator, '"', '""', "\n", "\r\n", "\n\n", "\\"]
    tokens.append(f'\nlike{separator}"a record"\n')
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(900)
    ]
    rows[300:300] = [["plain", str(n), ""] for n in range(400)]
    rows[100][1] = "a text that is longer than several splits\n" * 150
    rows[800][2] = 'one long line with "quotes" ' * 200
    files = {
        "large.csv": to_csv_text(rows, separator),
        "windows.csv": "\ufeff" + to_csv_text(rows[:60], separator, "\r\n"),
        "unfinished.csv": '\n\r\nheading\n\n"last\nrecord"',
        "empty.csv": "",
    }
    assert_matches_python_csv(spark, tmp_path, files, separator)
    with split_lines(spark, str(tmp_path / "large.csv")) as lines_df:
        assert lines_df.select(spark_partition_id()).distinct().count() > 20


def test_stray_quote_handling_matches_python_csv(spark, tmp_path):
    # Synthetic input of random characters. The last line closes any open quote.
    rng = random.Random(1)
    texts = ("".join(rng.choices('aab,,"\n', k=6000)) + '\nz"\n' for _ in range(5))
    assert_matches_python_csv(
        spark, tmp_path, {f"{n}.csv": text for n, text in enumerate(texts)}, ","
    )


def test_only_splits_with_quoted_line_breaks_are_shuffled(spark, tmp_path, setting):
    setting("spark.sql.adaptive.enabled", "false")
    rows = [[n, "one, two"] for n in range(2000)]
    rows[1000][1] = "one\ntwo"
    (tmp_path / "a.csv").write_text(to_csv_text(rows, ","))
    with csv_records(spark, str(tmp_path)) as records_df:
        assert 0 < count_shuffled_rows(records_df, "value") < 200
        assert records_df.count() == 2000


def test_register_ingestion_preserves_text_and_quarantines_invalid_records(
    spark, tmp_path, out
):
    text = f' "Quoted";\\ \r\n{HEADING}\nB-1;NA;Standard;2020-01-01;t;d;1;1\n'
    records = [
        [" A-1\t", "NA", "", "2024-02-29", "na", text, "2", " NA "],
        ["", "A-1", "Lån", "NA", "x" * 50_000, "\n", "-1", "0"],
        ["A-2", "", "", "2023-02-29", "", "", "", ""],
        ["A-3", "", "", "", "", "", "1,0", ""],
        ["A-4", "too short"],
    ]
    path = tmp_path / "register.csv"
    path.write_bytes(f"{HEADING}\r\n{to_csv_text(records, ';')}".encode())
    expected = [
        ("A-1", None, None, date(2024, 2, 29), "na", text[1:], 2, None, 4),
        (None, "A-1", "Lån", None, "x" * 50_000, "\n", -1, 0, 2),
    ]
    assert_same_rows(plans.land_agreement_register(spark, str(path), out), expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/register_quarantine").select(
            "line_no", "fault", "fields"
        ),
        zip(
            [8, 9, 10],
            ["bad_signed_on", "bad_adaptation_marker", "bad_shape"],
            records[2:],
        ),
    )

    path.write_text(f'{HEADING}\nA-5;;;;;"cut off\nin the middle')
    with pytest.raises(UnclosedQuoteError, match="register.csv"):
        plans.land_agreement_register(spark, str(path), out)
    assert_same_rows(
        read_table(spark, out, "agreements"), [row[:-1] for row in expected]
    )

    path.write_text(HEADING)
    assert plans.land_agreement_register(spark, str(path), out).isEmpty()


def test_multiline_csv_maps_columns_by_header(spark, tmp_path):
    header = ["Agreement\npartner", "Share", "Unknown", "Year"]
    partners = [f'Body {n}\n"like";0,5;a record;1999' for n in range(300)]
    records = [[partner, f"{n},5", "x", " 2020"] for n, partner in enumerate(partners)]
    path = tmp_path / "shares.csv"
    path.write_text(to_csv_text([header, *records, ["NA", "", "", "NA"]], ";"))
    shares_df = read_multi_line_csv(spark, str(path), SCHEMAS["imputed_shares"], ";")
    assert shares_df.schema == SCHEMAS["imputed_shares"]
    expected = [(partner, 2020, n + 0.5) for n, partner in enumerate(partners)]
    assert_same_rows(shares_df, [*expected, (None, None, None)])

    path.write_text(to_csv_text([header, records[0], ["too", "short"]], ";"))
    with pytest.raises(ValueError, match="line 5 of .*shares.csv has not 4 fields"):
        read_multi_line_csv(spark, str(path), SCHEMAS["imputed_shares"], ";")


def test_multiline_remark_is_not_parsed_as_payment_record(spark, tmp_path, out):
    header = (
        "Year,Type of Flow,Type of agreement,Adaptation marker,Mitigation marker,Sector"
    )
    payment = "2020,ODA,Standard,2,0,Energy,10,"
    (tmp_path / "ledger.csv").write_text(
        f'{header},Disbursed (mill NOK),Remark\n{payment}"replaces\n{payment}twice"\n'
    )
    source_args = [
        f"--source={tmp_path}",
        f"--csv=aid_ledger={tmp_path}/ledger.csv",
        "--multi-line",
    ]
    main(["sector_marker_overlap", *source_args, f"--save={out}"])
    assert_same_rows(
        spark.read.parquet(out), [("Energy", 2020, 1, 0, 10.0, 0.0, 10.0, 0.0)]
    )
