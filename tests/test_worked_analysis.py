"""Tests for the analysis jobs, covering hand-calculated results and general invariants."""

import pytest
from pyspark.sql import functions as F

from climatally import plans
from climatally.operators.reshape import pivot_years
from tests.building import make_core_contribution, make_entry, make_investment, source
from tests.comparing import assert_same_rows

RECIPIENTS = [
    dict(
        zip(
            (
                "recipient_country",
                "recipient_region",
                "income_group",
                "convention_eligible",
            ),
            row,
        )
    )
    for row in [
        ("A", "North", "Low", True),
        ("B", "North", "Low", False),
        ("C", None, "High", None),
    ]
]


def run_job(spark, job, ledger, **tables):
    return job(spark, source(spark, aid_ledger=ledger, **tables))


@pytest.mark.parametrize("last", [2022, 2027])
def test_change_breakdown_ends_at_latest_ledger_year(spark, last):
    ledger = [
        make_entry(10.0, (2, 0), year=last - 2, agreement_number="steady"),
        make_entry(15.0, (2, 0), year=last - 1, agreement_number="steady"),
        make_entry(50.0, (0, 0), year=last - 2, agreement_number="greener"),
        make_entry(50.0, (0, 1), year=last - 1, agreement_number="greener"),
        make_entry(99.0, (0, 0), year=last, agreement_number="unmarked"),
    ]
    assert_same_rows(
        run_job(spark, plans.climate_aid_change_breakdown, ledger),
        [
            (last - 2, "started", 1, 0.0, 10.0, 10.0),
            (last - 1, "continued", 1, 10.0, 15.0, 5.0),
            (last - 1, "re_marked", 1, 0.0, 20.0, 20.0),
            (last, "ended", 2, 35.0, 0.0, -35.0),
        ],
    )
    truncated_df = run_job(spark, plans.climate_aid_change_breakdown, ledger[:-1])
    assert truncated_df.select(F.max("year")).first()[0] == last - 1


def test_changes_sum_to_year_over_year_difference_in_oda_climate(spark, worked):
    earmarked_df = (
        plans.oda_climate(spark, worked).filter("row_order = 1").select("year", "value")
    )
    aid_by_year = {2016: 0.0} | dict(earmarked_df.collect())
    assert_same_rows(
        plans.climate_aid_change_breakdown(spark, worked)
        .groupBy("year")
        .sum("change_mnok"),
        [
            (year, aid_by_year[year] - aid_by_year[year - 1])
            for year in (2015, 2016, 2017)
        ],
    )


@pytest.mark.parametrize(
    "job, ratio, of_a_small_amount",
    [
        (plans.partner_climate_share, "adaptation_share", 1.0),
        (plans.recipient_key_figures, "climate_pct", 100.0),
        (plans.recipient_key_figures, "adaptation_pct", 100.0),
        (plans.oda_climate_type_2levs_pst, "value", 1.0),
        (plans.oda_climate_type_3levs_pst, "value", 1.0),
    ],
)
def test_zero_sum_denominator_returns_null_in_any_row_order(
    spark, job, ratio, of_a_small_amount
):
    payments = {
        2020: [0.1, 0.2, -0.1, -0.2],
        2021: [0.1, -0.1, 0.2, -0.2],
        2022: [9, -9, 1e-8],
    }
    ledger = [
        make_entry(mnok, (2, 2), year=year, recipient_country=str(year))
        for year, amounts in payments.items()
        for mnok in amounts
    ]
    inputs = source(spark, aid_ledger=ledger)
    inputs["aid_ledger"] = inputs["aid_ledger"].coalesce(1)
    assert_same_rows(
        job(spark, inputs).select("year", ratio).distinct(),
        [(2020, None), (2021, None), (2022, of_a_small_amount)],
    )


def test_panel_includes_all_years_and_pivots_to_matrix(spark):
    ledger = [
        make_entry(5.0, (1, 0)),
        make_entry(7.0, (2, 0), year=2014, agreement_number=None),
    ]
    panel_df = run_job(spark, plans.agreement_year_panel, ledger)
    years = range(2015, 2026)
    amounts = {("A-1", 2020): 2.0}
    assert_same_rows(
        panel_df,
        [
            (agreement, year, amounts.get((agreement, year)))
            for agreement in ("A-1", None)
            for year in years
        ],
    )
    matrix_df = run_job(spark, plans.agreement_year_matrix, ledger).filter(
        "NOT is_total"
    )
    assert_same_rows(
        pivot_years(panel_df, ["agreement_number"], "climate_mnok", years),
        matrix_df.drop("is_total", "y2014"),
    )


def test_top_agreements_limits_to_twenty_and_breaks_ties_by_agreement_number(spark):
    ledger = [make_entry(1.0, (2, 0), agreement_number=f"N{n:02d}") for n in range(22)]
    ledger += [
        make_investment(70.0, (0, 1), agreement_number="Z"),
        make_entry(None, (2, 2)),
        make_entry(-5.0, (2, 2)),
    ]
    assert_same_rows(
        run_job(spark, plans.top_climate_agreements, ledger),
        [
            (2020, 1, "Z", 28.0, 0.56),
            *((2020, n + 2, f"N{n:02d}", 1.0, 0.02) for n in range(19)),
        ],
    )


def test_fund_portfolio_split_and_investee_shares(spark):
    ledger = [
        make_investment(10.0, (0, 1), year=2019),
        make_investment(30.0, (0, 2), year=2021, type_of_agreement="Rammeavtale"),
        make_investment(99.0, (0, 2), year=2022),
        make_investment(-5.0, (0, 2), year=2022, agreement_number=None),
        make_investment(None, year=2022, agreement_number="B", agreement_partner=None),
        make_investment(99.0, type_of_assistance="Administration"),
    ]
    lookup_tables = {"climate_fund_agreements": [{"agreement_number": "A-1"}] * 2}
    assert_same_rows(
        run_job(spark, plans.fund_portfolio_split, ledger, **lookup_tables),
        [
            ("A-1", 2019, "ordinary", 10.0, 4.0),
            ("A-1", 2021, "ordinary", 30.0, 30.0),
            ("A-1", 2022, "climate", 99.0, 99.0),
            (None, 2022, "ordinary", 0.0, 0.0),
            ("B", 2022, "ordinary", None, None),
        ],
    )
    assert_same_rows(
        run_job(spark, plans.fund_share_by_investee, ledger, **lookup_tables),
        [
            ("Partner", 2019, 10.0, 4.0, None, 0.0),
            ("Partner", 2021, 30.0, 30.0, 2019, 0.85),
            ("Partner", 2022, 0.0, 0.0, 2021, 1.0),
            (None, 2022, None, None, None, 0.0),
        ],
    )


def test_aid_to_finance_bridge(spark):
    ledger = [
        make_entry(100.0, (1, 0)),
        make_entry(-10.0, (2, 0)),
        make_entry(None, (2, 0)),
        make_entry(200.0, (0, 2), agreement_number="CAP-22/00000099"),
        make_entry(1.0, (0, 2), agreement_number=None),
        make_investment(7.0, (0, 2)),
        make_investment(3.0, (0, 2), year=2021),
    ]
    assert_same_rows(
        run_job(spark, plans.aid_to_finance_bridge, ledger),
        [(2020, 231.0, 30.0, 40.0, 47.0), (2021, 0.0, 0.0, 0.0, 3.0)],
    )


def test_aid_is_linear_in_secondary_weight_and_matches_oda_climate_at_40_pct(
    spark, worked
):
    scenarios_df = plans.marker_weight_sensitivity(spark, worked)
    expected = []
    for pct in (0, 30, 40, 50, 100):
        earmarked, capital = 30.0 + pct, 120.0 + 2 * pct
        expected += [
            (pct, 2014, 50.0, 0.0, 55.5),
            (pct, 2015, earmarked, capital, earmarked + capital + 4.5),
            (pct, 2017, -10.0, None, -4.0),
        ]
    assert_same_rows(scenarios_df, expected)
    assert_same_rows(
        scenarios_df.filter("secondary_pct = 40").drop("secondary_pct"),
        plans.oda_climate(spark, worked)
        .groupBy("year")
        .pivot("row_order", [1, 2, 4])
        .max("value"),
    )


def test_imputed_support_net_and_gross(spark, worked):
    assert_same_rows(
        plans.imputed_by_body(spark, worked),
        [
            ("Bank", 2014, 0.5, 1, 5.5, 5.5),
            ("Bank", 2015, 0.5, 2, 4.5, 7.0),
            ("Bank", 2016, 0.5, 0, None, None),
            ("Bank", 2017, 0.5, 1, 6.0, 6.0),
        ],
    )
    assert_same_rows(
        plans.gross_imputed_climate_finance(spark, worked),
        [
            (2014, 5.5, 5.5, 95.5, 95.5),
            (2015, 4.5, 7.0, 134.5, 137.0),
            (2017, 6.0, 6.0, 26.0, 26.0),
        ],
    )


def test_provisional_share_is_forward_filled_and_never_backfilled(spark):
    published = {2018: 0.1, 2019: None, 2021: 0.3, 2030: 0.9}
    shares = [
        {"agreement_partner": "Bank", "year": y, "share": s}
        for y, s in published.items()
    ]
    ledger = [
        make_core_contribution(10.0, year=2017),
        make_core_contribution(10.0, year=2020),
        make_core_contribution(None, year=2020),
        make_core_contribution(None, year=2021),
    ]
    assert_same_rows(
        run_job(spark, plans.provisional_imputed_aid, ledger, imputed_shares=shares),
        [
            ("Bank", 2017, 10.0, None, None, "none", None),
            ("Bank", 2020, 10.0, 0.1, 2018, "provisional", 1.0),
            ("Bank", 2021, None, 0.3, 2021, "published", None),
        ],
    )


def test_accounts_by_partner_and_agency(spark, worked):
    assert_same_rows(
        plans.partner_finance_by_channel(spark, worked).filter("year = 2015"),
        [
            ("Partner", 2015, 70.0, 60.0, None, 130.0),
            ("Fund", 2015, 0.0, None, None, 0.0),
            ("Bank", 2015, 0.0, None, 4.5, 4.5),
        ],
    )
    assert_same_rows(
        plans.partner_climate_share(spark, worked).filter("year = 2015"),
        [
            ("Partner", 2015, 40.0, 70.0, 130.0, 40 / 130, 70 / 130),
            ("Fund", 2015, 0.0, 0.0, 800.0, 0.0, 0.0),
            ("Bank", 2015, 0.0, 0.0, None, None, None),
        ],
    )
    cells_df = plans.agency_finance_tables(spark, worked).filter("year = 2015")
    embassy_cells = [
        (6, 1, 70.0),
        (6, 3, 4.5),
        (6, 4, 74.5),
        (7, 1, 40.0),
        (7, 2, 70.0),
    ]
    embassy_cells += [(8, 2, 30.0), (8, 3, 40.0), (8, 4, 70.0)]
    fund_cells = [
        (6, 2, 60.0),
        (6, 4, 60.0),
        (7, 1, 0.0),
        (7, 2, 60.0),
        (8, 2, 60.0),
        (8, 4, 60.0),
    ]
    assert_same_rows(
        cells_df.select("extending_agency", "sheet", "row_order", "value"),
        [("Embassies", *cell) for cell in embassy_cells]
        + [("Fund", *cell) for cell in fund_cells],
    )


def test_key_figures_and_trends_by_country(spark):
    ledger = [
        make_entry(70.0, (2, 0), year=2016),
        make_entry(None, year=2017),
        make_entry(60.0, (2, 0), year=2018),
        make_entry(100.0, (1, 1)),
        make_entry(10.0, (0, 2)),
        make_entry(90.0),
        make_entry(5.0, (2, 0), year=2018, recipient_country=None),
        make_entry(5.0, year=2019, recipient_country=None),
    ]
    assert_same_rows(
        run_job(spark, plans.recipient_key_figures, ledger),
        [
            ("Country", 2020, 200.0, 50.0, 40.0, 50.0, 25.0, 80.0, 100.0),
            (None, 2019, 5.0, 0.0, 0.0, 0.0, 0.0, None, None),
        ],
    )
    trends_df = run_job(spark, plans.recipient_trend_forecast, ledger)
    assert_same_rows(trends_df, [("Country", 3, -5.0, 2021, 45.0)])


def test_accounts_by_country_group(spark):
    ledger = [
        make_entry(30.0, (2, 0), recipient_country="A"),
        make_entry(25.0, (1, 1), recipient_country="B", disbursed_mill_nok=None),
        make_entry(6.0, (0, 2), recipient_country="C"),
        make_entry(4.0, (0, 2), recipient_country="unlisted"),
    ]
    assert_same_rows(
        run_job(spark, plans.region_climate_rollup, ledger, recipients=RECIPIENTS).drop(
            "year"
        ),
        [
            ("country", "North", "A", 30.0, 0.75),
            ("country", "North", "B", None, None),
            ("country", None, "C", 6.0, 0.15),
            ("country", None, "unlisted", 4.0, 0.1),
            ("region", "North", None, 30.0, 0.75),
            ("region", None, None, 10.0, 0.25),
            ("world", None, None, 40.0, 1.0),
        ],
    )
    assert_same_rows(
        run_job(spark, plans.convention_climate_finance, ledger, recipients=RECIPIENTS),
        [
            (2020, "reported", 30.0, 30.0, 0.0),
            (2020, "left_out", 10.0, 10.0, 10.0),
            (2020, "unknown", 10.0, 0.0, 10.0),
        ],
    )
    assert_same_rows(
        run_job(spark, plans.income_group_allocation, ledger, recipients=RECIPIENTS),
        [
            (2020, "Low", 2, 40.0, 40.0, 100.0, 80.0),
            (2020, "High", 1, 6.0, 0.0, 0.0, 12.0),
            (2020, None, 1, 4.0, 0.0, 0.0, 8.0),
        ],
    )


def test_gross_amounts_are_never_negative(spark, sample):
    assert plans.climate_finance_type_2levs(spark, sample).filter("value < 0").isEmpty()
    portfolios_df = plans.fund_portfolio_split(spark, sample)
    assert portfolios_df.filter(
        "mitigation_mnok NOT BETWEEN 0 AND gross_mnok"
    ).isEmpty()


def test_imputed_aid_by_body_sums_to_imputed_total(spark, sample):
    assert_same_rows(
        plans.imputed_by_body(spark, sample)
        .groupBy("year")
        .sum("climate_aid_mnok")
        .dropna(),
        plans.oda_climate(spark, sample)
        .filter("row_order = 3")
        .select("year", "value")
        .dropna(),
    )
