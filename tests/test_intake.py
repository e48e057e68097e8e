"""Tests for file ingestion. The malformed lines are synthetic test data."""

from pathlib import Path

from climatally import plans
from climatally.plans.intake.exports import LandingTables
from climatally.sources.tables import read_table
from tests.building import source
from tests.comparing import assert_same_rows

HEADING = "Entry id,Year,Type of Flow"
RECORDS = [
    '1,2020,ODA,Standard,Bilateral,Embassies,"A ""B""",A-1,North,Energy,2,0,1,1.5,1,NA,',
    "2, 2021 ,ODA,Standard,Bilateral,Embassies,P,A-1,North,Energy,0,1,1,10.25,1,NA,",
    "3,NA,ODA,Standard,Bilateral,Embassies,P,A-1,North,Energy,2,0,1,99,1,NA,",
]


def write_lines(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def to_semicolon_csv(lines):
    return [line.replace(",", ";").replace(".", ",") for line in lines]


def test_every_line_is_ingested_exactly_once(spark, awkward, out):
    entries_df = plans.ingest_ledger_export(spark, awkward, out)
    quarantined_df = LandingTables(spark, out).quarantine()
    lines_df = read_table(spark, awkward, "ledger_export_lines")
    headers_df = lines_df.filter("line_no = 1")
    ingested_df = entries_df.select("line_id").union(quarantined_df.select("line_id"))
    assert_same_rows(
        ingested_df.union(headers_df.select("line_id")), lines_df.select("line_id")
    )
    assert_same_rows(quarantined_df, plans.quarantine_export_lines(spark, awkward))
    year_partitions = list(Path(out, "landing", "kind=entries").glob("year=*"))
    assert len(year_partitions) == entries_df.select("year").distinct().count()


def test_tables_are_unaffected_by_file_layout_separators_or_quarantined_lines(
    spark, tmp_path, out
):
    write_lines(tmp_path / "plain" / "all.csv", [HEADING, *RECORDS])
    malformed = [
        " ",
        HEADING,
        RECORDS[0][:45],
        RECORDS[1][1:],
        RECORDS[0].replace("1.5", "1e3"),
    ]
    write_lines(tmp_path / "mixed" / "a.csv", [HEADING, RECORDS[0], *malformed])
    write_lines(tmp_path / "mixed" / "b.csv", to_semicolon_csv([HEADING, *RECORDS[1:]]))

    baseline_df = plans.build_from_exports(
        spark, source(spark), str(tmp_path / "plain")
    )
    mixed_df = plans.build_from_exports(
        spark, source(spark), str(tmp_path / "mixed"), out
    )
    assert_same_rows(mixed_df, baseline_df)
    assert_same_rows(
        mixed_df.filter("label = 'Total climate aid'").select("year", "value"),
        [(2020, 1.5), (2021, 4.1)],
    )
    assert_same_rows(
        LandingTables(spark, out)
        .quarantine()
        .select("line_no", "line_text", "reason", "bad_column"),
        [
            (3, malformed[0], "blank", None),
            (4, malformed[1], "repeated_heading", None),
            (5, malformed[2], "bad_shape", None),
            (6, malformed[3], "missing_id", None),
            (7, malformed[4], "bad_number", "disbursed_mill_nok"),
        ],
    )


def test_agreement_lists_are_cleaned_and_overwrite_previous_load(spark, tmp_path, out):
    old_path = write_lines(tmp_path / "old.csv", ["agreement_number", "OLD"])
    plans.land_agreement_lists(spark, old_path, old_path, out)

    climate_lines = [
        "agreement_number;remark",
        ' A-1\t;"moved; see',
        'A-9"',
        "A-1;NA",
        "NA;due",
        "a-1;",
    ]
    capital_lines = ["agreement_number", "CAP-1", '""', "  ", "#2"]
    ingested_df = plans.land_agreement_lists(
        spark,
        write_lines(tmp_path / "climate.csv", climate_lines),
        write_lines(tmp_path / "capital.csv", capital_lines),
        out,
    )
    assert_same_rows(
        ingested_df,
        [
            ("climate_fund_agreements", "A-1", 2),
            ("climate_fund_agreements", "a-1", 1),
            ("climate_fund_agreements", None, 1),
            ("capital_agreements", "CAP-1", 1),
            ("capital_agreements", "#2", 1),
            ("capital_agreements", None, 2),
        ],
    )
    assert read_table(spark, out, "capital_agreements").count() == 4
