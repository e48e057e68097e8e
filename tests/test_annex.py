"""Tests for the partner annex and the rounding and collation it depends on."""

import math
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from climatally import Policy, plans
from climatally.functions.labels import BINARY_COLLATION, level_sort_keys
from climatally.functions.numbers import to_nearer_tenth
from climatally.plans.statements import build_query
from climatally.sources.tables import read_table
from tests.building import make_entry, make_df, source
from tests.comparing import assert_same_rows, connect_duckdb


def round_to_tenth(number):
    if number is None or abs(number) >= 2**49:
        return number
    numerator, denominator = number.as_integer_ratio()
    floor_tenths = 10 * numerator // denominator
    return (
        min(
            (floor_tenths, floor_tenths + 1),
            key=lambda tenths: (abs(tenths / 10 - number), tenths % 2),
        )
        / 10
    )


def reference_annex(data_dir):
    """Compute the expected annex rows using `math.fsum` and DuckDB's Norwegian collation."""
    with connect_duckdb(data_dir) as conn:
        payments = conn.sql(f"""
            SELECT agreement_partner, dense_rank() OVER (
                ORDER BY agreement_partner IS DISTINCT FROM 'Fund',
                    agreement_partner COLLATE nb NULLS LAST, encode(agreement_partner)
            ), year, net * climate_weight
            FROM ({build_query("aid_rows")}) WHERE year > 2014 AND climate_weight > 0
        """).fetchall()
    groups = defaultdict(list)
    for *key, amount in payments:
        groups[tuple(key)].append(amount)
    sums = {
        key: None if None in amounts else math.fsum(amounts)
        for key, amounts in groups.items()
    }
    rows = [(*key, total, round_to_tenth(total)) for key, total in sums.items()]
    return sorted(rows, key=lambda row: row[1:3])


def test_apparent_ties_round_by_stored_float_value(spark):
    known_cases = {
        0.15: 0.1,
        0.25: 0.2,
        0.35: 0.3,
        0.45: 0.4,
        0.55: 0.6,
        -0.65: -0.7,
        0.75: 0.8,
    }
    assert {number: round_to_tenth(number) for number in known_cases} == known_cases
    rng = random.Random(1)
    numbers = [n / 20 for n in range(-3000, 3000)]
    numbers += [
        math.nextafter(number, direction)
        for number in numbers
        for direction in (-1000, 1000)
    ]
    numbers += [
        rng.randrange(10**digits) / 20 for digits in range(5, 19) for _ in range(200)
    ]
    numbers += [None, 1e300, -1e19, 2.0**49 + 0.25, 2.0**49 - 0.25]
    df = make_df(spark, "number double", zip(numbers))
    rounded = [row[0] for row in df.select(to_nearer_tenth("number")).collect()]
    assert list(map(repr, rounded)) == [
        repr(round_to_tenth(number)) for number in numbers
    ]


@pytest.mark.parametrize("as_stored, text", [(False, "0,2"), (True, "0,1")])
def test_policy_controls_rounding_of_published_figures(spark, as_stored, text):
    inputs = source(
        spark, aid_ledger=[make_entry(0.15, year=2019), make_entry(150.0, (2, 0))]
    )
    policy = Policy(tenths_as_stored=as_stored)
    figures_df = plans.report_key_figures(spark, inputs, policy=policy)
    assert figures_df.filter("metric = 'total_bn'").first().value_text == text
    extract_df = plans.publish_rounded_extract(spark, inputs, policy=policy)
    assert extract_df.filter("year = 2019").first().net_mnok_text == text


@pytest.mark.parametrize(
    "alphabet, others",
    [
        ("nb", "a-b ab Ab e\u0301 \xe9 Z Ære Øy Ås Aas"),
        ("sv", "a-b Aas ab Ab e\u0301 \xe9 Z Ås Ære Øy"),
        (BINARY_COLLATION, "Aas Ab Z a-b ab e\u0301 Ås Ære Øy \xe9"),
    ],
)
def test_labels_sort_by_fixed_levels_then_collation(spark, alphabet, others):
    labels = ["Øst", "Vest", *others.split(), None]
    df = make_df(spark, "label string", zip(reversed(labels)))
    sorted_df = df.orderBy(level_sort_keys(col("label"), labels[:2], alphabet))
    assert [row.label for row in sorted_df.collect()] == labels


def test_review_sheet_supports_locale_collation(spark, out):
    shares = [
        {"agreement_partner": partner, "year": 2020, "share": 0.5}
        for partner in "ÅØÆZa"
    ]
    plans.share_review_sheet(
        spark, source(spark, imputed_shares=shares), out, alphabet="nb"
    )
    assert pq.read_table(f"{out}/share_review/sheet")[
        "agreement_partner"
    ].to_pylist() == [*"aZÆØÅ"]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_annex_matches_reference_and_is_written_in_order(
    spark, request, data, out, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data_dir = request.getfixturevalue(data)
    shuffled_df = read_table(spark, data_dir, "aid_ledger").repartition(5)
    annex_df = plans.partner_annex(spark, {"aid_ledger": shuffled_df}, out)
    files = sorted(Path(out, "report/partner_annex").glob("*.parquet"))
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert written_rows == reference_annex(data_dir)
    assert_same_rows(annex_df, written_rows)
    assert annex_df.schema.simpleString() == (
        "struct<agreement_partner:string,partner_order:bigint,year:int,climate_mnok:double,"
        "rounded_mnok:double>"
    )
