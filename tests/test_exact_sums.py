"""Tests for exact summation, compared bit for bit with rational arithmetic."""

import math
import random
import struct
import sys
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nanvl, pmod

from climatally import plans
from climatally.operators.exact_sums import (
    build_accumulators,
    finalize_subtotals,
    exact_sums,
    merge,
    merge_subtotals,
    open_subtotals,
    subtotals,
    finalize_accumulators,
)
from climatally.plans.tables.accounts import yearly_accounts
from climatally.sources.tables import read_table, store_table, with_tables
from tests.building import make_correction, make_entry, make_df, source

LARGEST, SMALLEST = sys.float_info.max, 5e-324
AMOUNT_COLUMNS = {"x": "x"}


def rounded_once(amounts):
    total = sum(map(Fraction, amounts))
    try:
        return float(total)
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def random_finite_double(rng):
    (value,) = struct.unpack("d", rng.randbytes(8))
    return value if math.isfinite(value) else 0.0


def generate_edge_case_groups(seed):
    """Generate groups of doubles that are hard to sum accurately.

    Covers rounding ties, tiny tie-breaking terms, cancellation, exponent band boundaries, and
    both extremes of the double range.
    """
    rng = random.Random(seed)
    groups = [
        [1e16, 1.0, -1e16],
        [0.1] * 10,
        [0.0, -0.0],
        [SMALLEST] * 3,
        [-SMALLEST, 2.3e-308],
    ]
    groups += [
        [LARGEST, LARGEST, -LARGEST],
        [LARGEST] * 2,
        [-LARGEST, -(2.0**970), SMALLEST],
    ]
    for exponent in range(-1074, 1024):
        power = math.ldexp(rng.choice([1, -1]), exponent)
        groups.append([power, math.nextafter(power, 0), math.nextafter(-power, 0)])
        base_value = rng.choice(
            [power, math.nextafter(power, 0), power * rng.uniform(1, 2)]
        )
        tie_breaker = rng.choice([0, 1, -1]) * math.ldexp(
            power, -rng.randrange(54, 200)
        )
        groups.append(
            [
                base_value,
                rng.choice([0.5, -0.5, -0.25]) * math.ulp(base_value),
                tie_breaker,
            ]
        )
    for _ in range(300):
        random_values = [random_finite_double(rng) for _ in range(6)]
        groups += [
            random_values,
            [*random_values, *(-value for value in random_values[1:])],
        ]
        groups.append(
            [round(rng.gauss(0, 10 ** rng.randrange(7)), 2) for _ in range(40)]
        )
    return groups


def groups_to_df(spark, groups):
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    return make_df(spark, "key int, x double", random.Random(0).sample(rows, len(rows)))


def test_exact_sums_are_correctly_rounded(spark):
    groups = generate_edge_case_groups(1)
    actual = dict(
        exact_sums(
            groups_to_df(spark, groups).repartition(7), ["key"], AMOUNT_COLUMNS
        ).collect()
    )
    assert actual == dict(enumerate(map(rounded_once, groups)))


def test_exact_sums_propagate_carries_over_a_million_rows(spark):
    repeated_df = spark.range(1_000_000).select(lit(262143.9).alias("x"))
    assert exact_sums(repeated_df, [], AMOUNT_COLUMNS).first().x == float(
        Fraction(262143.9) * 1_000_000
    )


def test_stored_accumulators_from_separate_runs_merge_losslessly(spark, out):
    groups = generate_edge_case_groups(2)[::5]
    df = groups_to_df(spark, groups).withColumn("run", pmod(F.hash("x"), lit(3)))
    stored_df = store_table(build_accumulators(df, ["key", "run"], AMOUNT_COLUMNS), out)
    actual = dict(
        finalize_accumulators(
            merge(stored_df, ["key"]), ["key"], AMOUNT_COLUMNS
        ).collect()
    )
    assert actual == dict(enumerate(map(rounded_once, groups)))


def test_null_and_non_finite_handling_matches_builtin_sum(spark):
    inf, nan = math.inf, math.nan
    df = groups_to_df(
        spark, [[None], [None, 1.0], [nan, 1.0], [inf, -1.0, None], [inf, -inf], [-inf]]
    )
    amounts = {"never": lit(None), "x": "x", "known": nanvl("x", lit(None))}
    expected_df = df.groupBy("key").agg(
        *(F.sum(expr).alias(name) for name, expr in amounts.items())
    )
    actual_df = exact_sums(df, ["key"], amounts, divisors=["known"])
    assert repr(sorted(actual_df.collect())) == repr(sorted(expected_df.collect()))
    assert exact_sums(df.limit(0), [], AMOUNT_COLUMNS).collect() == [(None,)]


def test_decimal_cancellation_residual_is_zeroed_only_for_divisors(spark):
    groups = [[0.1, 0.2, -0.3], [9.0, -9.0, 1e-12], [1e-300], [LARGEST, -LARGEST / 2]]
    amounts = {"plain": "x", "divisor": "x"}
    actual = sorted(
        exact_sums(groups_to_df(spark, groups), ["key"], amounts, ["divisor"]).collect()
    )
    assert [row.plain for row in actual] == [2.0**-55, 1e-12, 1e-300, LARGEST / 2]
    assert [row.divisor for row in actual] == [0.0, 1e-12, 1e-300, LARGEST / 2]


def test_subtotals_are_order_independent_and_within_error_bound(spark):
    groups = [
        group for group in generate_edge_case_groups(3) if max(map(abs, group)) < 1e300
    ]
    df = groups_to_df(spark, groups)
    keys = {"key": col("key")}
    actual = sorted(subtotals(df, keys, AMOUNT_COLUMNS).collect())
    assert (
        sorted(subtotals(df.repartition(5, "x"), keys, AMOUNT_COLUMNS).collect())
        == actual
    )
    errors = [sum(map(Fraction, group)) for group in groups]
    for key, subtotal in actual:
        errors[key] -= Fraction(subtotal)
    for error, group in zip(errors, groups):
        assert abs(error) <= sum(abs(Fraction(value)) for value in group) / 2**51


def test_merging_stored_partial_subtotals_matches_single_run(spark, out):
    groups = [
        *generate_edge_case_groups(4)[::5],
        [None],
        [math.nan, 1.0],
        [math.inf, -math.inf, 2.0],
    ]
    df = groups_to_df(spark, groups)
    keys = {"key": col("key")}
    partials_df = open_subtotals(
        df, keys | {"run": pmod(F.hash("x"), lit(3))}, AMOUNT_COLUMNS
    )
    merged_df = finalize_subtotals(
        merge_subtotals(store_table(partials_df, out).drop("run"), AMOUNT_COLUMNS),
        AMOUNT_COLUMNS,
    )
    single_run_df = subtotals(df, keys, AMOUNT_COLUMNS)
    assert sorted(map(repr, merged_df.collect())) == sorted(
        map(repr, single_run_df.collect())
    )


def test_refreshed_year_equals_exact_sum_of_corrected_entries(spark):
    ledger = [
        make_entry(1e16, (2, 0)),
        make_entry(0.1, (2, 0)),
        make_entry(5.0, (2, 0), entry_id=1),
    ]
    reversal = make_correction(1, 1, "upsert", make_entry(-1e16, (2, 0), entry_id=1))
    inputs = source(spark, aid_ledger=ledger, ledger_corrections=[reversal])
    assert plans.refresh_changed_years(spark, inputs).collect() == [
        (2020, 3, 0.1, True)
    ]


def test_output_is_identical_regardless_of_ledger_order_and_partitioning(spark, sample):
    ledger_df = read_table(spark, sample, "aid_ledger")
    ledger_variants = [
        ledger_df.orderBy(desc("disbursed_nok")).coalesce(1),
        ledger_df.repartition(13),
    ]
    outputs = [
        set(
            plans.build_all_tables(
                spark, with_tables(sample, aid_ledger=variant_df)
            ).collect()
        )
        for variant_df in ledger_variants
    ]
    assert outputs[0] == outputs[1]

    expected = defaultdict(Fraction)
    scope_filter = (
        "type_of_flow = 'ODA' AND type_of_agreement != 'Rammeavtale' AND year >= 2018"
    )
    weighted_df = plans.weighted_ledger(
        spark, {"aid_ledger": ledger_df.filter(scope_filter)}
    )
    for year, amount in weighted_df.select("year", "climate_aid_nok_mill").collect():
        expected[year] += Fraction(amount)
    actual = {c.year: c.value for c in outputs[0] if (c.sheet, c.row_order) == (1, 1)}
    assert expected and all(
        abs(actual[y] - expected[y]) <= 2 * math.ulp(actual[y]) for y in expected
    )


@pytest.mark.parametrize("huge", [1e16, 1e300])
def test_large_entry_and_its_reversal_leave_accounts_unchanged(spark, huge):
    ledger = [make_entry(mnok, (2, 0)) for mnok in (huge, 0.1, -huge)]
    accounts_df = yearly_accounts(
        spark, source(spark, aid_ledger=ledger), ["climate_aid"]
    )
    assert accounts_df.collect() == [(2020, 0.1)]
