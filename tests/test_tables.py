"""Tests for the table build and report, using a small ledger with hand-calculated results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nanvl, rand

from climatally import Policy, plans
from climatally.plans.tables import sheets
from climatally.plans.tables.accounts import ALL_ACCOUNTS, yearly_accounts
from climatally.plans.tables.delivery import Delivery, IncompleteOutputError
from climatally.sources.tables import read_table, with_tables
from tests.building import make_entry, make_df, make_investment, source
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def delivered(spark, worked, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("delivery") / "new" / "folder"
    plans.build_all_tables(spark, worked, str(output_dir))
    return output_dir


def read_stored_rows(path):
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def get_modification_times(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_oda_climate_is_written_sorted_in_wide_format(delivered):
    path = delivered / "tables" / "oda_climate"
    assert pq.read_table(path).column_names == ["label", "2014", "2015", "2017"]
    assert read_stored_rows(path) == [
        ("Earmarked climate aid (ex. Fund)", 50, 70, -10),
        ("Fund capitalisation (climate share)", 0, 200, None),
        ("Imputed multilateral climate share", 5.5, 4.5, 6),
        ("Total climate aid", 55.5, 274.5, -4),
    ]


def test_year_without_capital_has_null_mitigation_but_non_null_total(delivered):
    assert read_stored_rows(delivered / "tables" / "oda_climate_type_3levs") == [
        ("Adaptation", 50, None, -10),
        ("Mitigation", 0, 230, None),
        ("Cross-cutting", None, 40, None),
        ("Total earmarked climate aid", 50, 270, -10),
    ]


def test_finance_includes_investments_and_excludes_repayments(delivered):
    assert read_stored_rows(delivered / "tables" / "climate_finance") == [
        ("Earmarked climate finance (ex. Fund)", 50, 70, 0),
        ("Fund investments (climate share)", 40, 60, 20),
        ("Imputed multilateral climate share", 5.5, 4.5, 6),
        ("Total climate finance", 95.5, 134.5, 26),
    ]


@pytest.mark.parametrize(
    "name, lines",
    {
        "oda_climate_type_2levs": [
            ("Adaptation", 50, 40, -10),
            ("Mitigation", 0, 270, None),
        ],
        "oda_climate_type_2levs_pst": [
            ("Adaptation", 50 / 550, 40 / 930, 1),
            ("Mitigation", 0, 270 / 930, None),
        ],
        "oda_climate_type_3levs_pst": [
            ("Adaptation", 50 / 550, None, 1),
            ("Mitigation", 0, 230 / 930, None),
            ("Cross-cutting", None, 40 / 930, None),
        ],
        "climate_finance_type_2levs": [
            ("Adaptation", 50, 40, 0),
            ("Mitigation", 40, 130, 20),
        ],
        "climate_finance_type_3levs": [
            ("Adaptation", 50, None, 0),
            ("Mitigation", 40, 90, 20),
            ("Cross-cutting", None, 40, None),
            ("Total earmarked climate finance", 90, 130, 20),
        ],
    }.items(),
)
def test_standalone_table_by_type_matches_full_build(
    spark, worked, delivered, name, lines
):
    assert read_stored_rows(delivered / "tables" / name) == lines
    assert_same_rows(
        getattr(plans, name)(spark, worked),
        [
            (label, row_order, year, value)
            for row_order, (label, *values) in enumerate(lines, start=1)
            for year, value in zip((2014, 2015, 2017), values)
        ],
    )


def test_intermediate_tables_are_csv_with_header_and_na_for_nulls(delivered):
    (fund_csv,) = (delivered / "intermediate" / "fund_capitalisation_share").glob(
        "*.csv"
    )
    assert fund_csv.read_text().splitlines() == [
        "year,total_mnok,mitigation_mnok,share_2yr,capitalisation_mnok,climate_capital_mnok",
        "2014,100.0,40.0,0.0,500.0,0.0",
        "2015,300.0,60.0,0.25,800.0,200.0",
        "2017,100.0,20.0,0.2,NA,NA",
    ]
    detail_csvs = (delivered / "intermediate" / "imputed_multilateral_detail").glob(
        "*.csv"
    )
    assert any(
        "Bank,2016,0.5,NA,NA,NA,NA\n" in path.read_text() for path in detail_csvs
    )


def test_report_builds_from_stored_tables(spark, worked, delivered):
    report_inputs = {"report_ledger": worked["report_ledger"]}
    points_df = plans.report_from_delivery(spark, report_inputs, str(delivered))
    assert_same_rows(
        points_df.filter("series = 'climate_aid'").drop("series"),
        [
            ("earmarked", 2015, 270.0),
            ("multilateral", 2015, 4.0),
            ("total", 2015, 274.0),
            ("earmarked", 2017, None),
            ("multilateral", 2017, 6.0),
            ("total", 2017, -4.0),
        ],
    )
    figures = {
        row[0]: row[3] for row in read_stored_rows(delivered / "report" / "key_figures")
    }
    assert len(figures) == 11
    assert (figures["latest_year"], figures["total_bn"]) == ("2017", "0")
    assert (figures["pct_of_all_aid"], figures["mitigation_mnok"]) == ("-2", None)


def test_checks_detect_modified_table(spark, worked, out):
    plans.build_all_tables(spark, worked, out)
    modified_df = make_df(
        spark, "label string, `2015` double", [(sheets.AID_TYPES.total, 1.0)]
    )
    Delivery(spark, out).write_table(sheets.AID_TYPES, modified_df)
    failed_df = plans.check_delivery(spark, out).filter("outcome = 'fail'")
    assert_same_rows(failed_df, [("aid_types_add_up", 2015, 1.0, 270.0, "fail")])


def test_checks_include_year_present_in_only_one_table(spark, worked, out):
    assert plans.delivered_table_checks(spark, worked, out).count() == 4 * 3
    assert Delivery(spark, out).is_complete
    extra_year_df = make_df(spark, "label string, `2030` double", [("Adaptation", 1.0)])
    Delivery(spark, out).write_table(sheets.AID_OBJECTIVES, extra_year_df)
    outcomes_df = (
        plans.check_delivery(spark, out).filter("year = 2030").select("outcome")
    )
    assert_same_rows(outcomes_df, [("unknown",)] * 4)


@pytest.mark.parametrize("fault", ["missing", "corrupt"])
def test_rerun_with_invalid_input_preserves_existing_output(
    spark, worked, delivered, tmp_path, fault
):
    # Deliberately write a file that cannot be read as Parquet.
    (tmp_path / "corrupt").write_text("not Parquet")
    original_mtimes = get_modification_times(delivered)
    with pytest.raises(Exception, match=fault):
        invalid_inputs = with_tables(worked, aid_ledger=str(tmp_path / fault))
        plans.build_all_tables(spark, invalid_inputs, str(delivered))
    assert Delivery(spark, str(delivered)).is_complete
    assert get_modification_times(delivered) == original_mtimes


def test_rerun_overwrites_existing_output(spark, worked, sparse, out):
    plans.build_all_tables(spark, sparse, out)
    rerun_df = plans.build_all_tables(spark, worked, out)
    assert_same_rows(rerun_df, plans.build_all_tables(spark, worked))


def test_policy_change_requires_full_rebuild(spark, worked, out):
    other_policy = Policy(secondary_weight=0.5)
    plans.oda_climate(spark, worked, out)
    with pytest.raises(ValueError, match="another policy"):
        plans.resume_build(spark, worked, out, other_policy)
    assert list(Delivery(spark, out).finished) == ["oda_climate"]

    plans.build_all_tables(spark, worked, out, other_policy)
    assert Delivery(spark, out).is_complete


def test_row_order_and_pre_2014_rows_do_not_affect_output(spark, sample):
    shuffled_df = (
        read_table(spark, sample, "aid_ledger").filter("year >= 2014").orderBy(rand(1))
    )
    assert_same_rows(
        plans.build_all_tables(
            spark, with_tables(sample, aid_ledger=shuffled_df.repartition(5))
        ),
        plans.build_all_tables(spark, sample),
    )


def test_interrupted_build_resumes_from_intermediate_tables(
    spark, worked, out, monkeypatch
):
    write_table = Delivery.write_table

    def interrupt_fourth_write(delivery, sheet, wide_df):
        if sheet.number <= 4:
            write_table(
                delivery, sheet, wide_df.limit(1) if sheet.number == 4 else wide_df
            )
        if sheet.number >= 4:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Delivery, "write_table", interrupt_fourth_write)
        plans.build_all_tables(spark, worked, out)
    partial_delivery = Delivery(spark, out)
    assert not partial_delivery.is_complete
    with pytest.raises(IncompleteOutputError):
        partial_delivery.read_table(sheets.AID_TYPES)
    intermediate_mtimes = get_modification_times(f"{out}/intermediate")

    empty_inputs = {}
    resumed_df = plans.resume_build(spark, empty_inputs, out)
    assert_same_rows(
        resumed_df.drop("written_in_run"), plans.build_all_tables(spark, worked)
    )
    assert_same_rows(
        resumed_df.select("sheet", "written_in_run").distinct(),
        [(sheet_number, 1 if sheet_number <= 3 else 2) for sheet_number in range(1, 9)],
    )
    assert Delivery(spark, out).is_complete
    assert get_modification_times(f"{out}/intermediate") == intermediate_mtimes

    completed_mtimes = get_modification_times(out)
    plans.resume_build(spark, empty_inputs, out)
    assert get_modification_times(out) == completed_mtimes


def test_fund_share_excludes_listed_investments_from_portfolio_year_onwards(spark):
    ledger = [
        make_investment(mnok, markers, year=year, agreement_number=agreement_number)
        for year in (2021, 2022)
        for mnok, markers, agreement_number in [
            (10.0, (0, 2), "moved"),
            (15.0, (0, 0), None),
        ]
    ]
    fund_agreements = [{"agreement_number": "moved"}]
    inputs = source(spark, aid_ledger=ledger, climate_fund_agreements=fund_agreements)
    assert_same_rows(
        plans.fund_capitalisation_share(spark, inputs),
        [(2021, 25.0, 10.0, 0.0, None, None), (2022, 15.0, 0.0, 0.25, None, None)],
    )


def test_custom_policy_overrides_default_rules(spark):
    policy = Policy(
        fund="Impact",
        framework_type="Umbrella",
        climate_capital_agreements=["X"],
        secondary_weight=0.5,
        first_year=2010,
    )
    ledger = [
        make_entry(10.0, (1, 0), year=2010, type_of_agreement="Rammeavtale"),
        make_entry(99.0, (2, 0), year=2010, type_of_agreement="Umbrella"),
        make_entry(99.0, (2, 0), year=2010, agreement_number="X"),
        make_investment(2.0, (0, 2), year=2010, extending_agency="Impact"),
        make_investment(99.0, (0, 2), year=2010),
    ]
    cells_df = plans.climate_finance(
        spark, source(spark, aid_ledger=ledger), policy=policy
    )
    assert_same_rows(
        cells_df.select("row_order", "value"), [(1, 5.0), (2, 2.0), (4, 7.0)]
    )


@pytest.mark.parametrize(
    "rules",
    [
        {"secondary_weight": 40},
        {"last_year": 2014},
        {"climate_capital_agreements": "X"},
    ],
)
def test_policy_rejects_invalid_rules(rules):
    with pytest.raises(ValueError):
        Policy(**rules)


def test_yearly_accounts_rejects_unknown_account(spark, worked):
    with pytest.raises(ValueError, match="nonsense"):
        yearly_accounts(spark, worked, ["climate_aid", "nonsense"])


@pytest.mark.parametrize("entity", ["sector", "agreement_partner"])
def test_accounts_grouped_by_entity_match_filtered_ledger_results(
    spark, awkward, entity
):
    def select_comparable_values(accounts_df):
        nan_filled_cols = (nanvl(name, lit(-1e9)) for name in ALL_ACCOUNTS)
        return accounts_df.select("year", *nan_filled_cols)

    ledger_df = read_table(spark, awkward, "aid_ledger")
    grouped_df = yearly_accounts(spark, awkward, by=[entity])
    for value in (None, ""):
        entity_filter = col(entity).eqNullSafe(value)
        expected_df = yearly_accounts(
            spark, with_tables(awkward, aid_ledger=ledger_df.filter(entity_filter))
        )
        assert_same_rows(
            select_comparable_values(grouped_df.filter(entity_filter)),
            select_comparable_values(expected_df),
        )
