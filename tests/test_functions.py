"""Tests for column expressions, using hand-computed cases and Python reference implementations."""

import random
import re
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_EVEN, Context, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, size
from pyspark.sql.types import IntegerType

from climatally import Policy
from climatally.functions import labels, markers, names, numbers, records, scopes, sums
from tests.building import make_entry, make_df, table
from tests.comparing import assert_same_rows


def evaluate(spark, data_type, values, column_fn):
    """Apply `column_fn` to a column of `values` and return the results as a list in input order."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_null_propagates_in_strict_sum_but_not_in_sum_ignoring_nulls(spark):
    rows = [
        ("whole", 1.0),
        ("whole", 2.0),
        ("part", 1.0),
        ("part", None),
        ("none", None),
    ]
    grouped = make_df(spark, "key string, x double", rows).groupBy("key")
    assert_same_rows(
        grouped.agg(sums.strict_sum("x"), sums.sum_ignoring_nulls("x")),
        [("whole", 3.0, 3.0), ("part", None, 1.0), ("none", None, 0.0)],
    )


def test_strict_sum_ignores_nulls_in_rows_not_matching_condition(spark):
    df = make_df(
        spark, "counted boolean, x double", [(True, 1.0), (False, None), (None, None)]
    )
    assert df.select(sums.strict_sum("x", col("counted"))).first()[0] == 1.0


def test_add_tallies_skips_nulls_and_propagates_nan(spark):
    nan = float("nan")
    pairs = [
        (1.0, 2.0),
        (1.0, None),
        (None, 2.0),
        (None, None),
        (1.0, nan),
        (None, nan),
    ]
    total = sums.add_tallies(col("a"), col("b"))
    result_df = make_df(spark, "a double, b double", pairs).select(
        total.isNotNull(), sums.settle(total)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (True, 3.0),
        (True, 1.0),
        (True, 2.0),
        (False, None),
        (True, None),
        (True, None),
    ]


@pytest.mark.parametrize(
    ("pair", "weight", "climate_type"),
    [
        ((2, 0), 1.0, "Adaptation"),
        ((1, 1), 0.4, "Cross-cutting"),
        ((1, 2), 1.0, "Cross-cutting"),
        ((None, 1), 0.4, "Mitigation"),
        ((0, 0), 0.0, "None"),
        ((9, None), 0.0, "None"),
    ],
)
def test_markers_determine_weight_and_climate_type(spark, pair, weight, climate_type):
    ledger_df = table(spark, "aid_ledger", [make_entry(markers=pair)])
    result_df = ledger_df.select(markers.Weights(0.4).climate, markers.climate_type())
    assert tuple(result_df.first()) == (weight, climate_type)


def test_gross_counts_repayments_as_zero_and_keeps_nulls(spark):
    ledger_df = table(
        spark,
        "aid_ledger",
        [make_entry(-1.0), make_entry(0.0), make_entry(2.0), make_entry(None)],
    )
    assert [row[0] for row in ledger_df.select(markers.gross_mnok()).collect()] == [
        0,
        0,
        2,
        None,
    ]


@pytest.mark.parametrize("excluded", [(), ("X",)])
def test_finance_scope_excludes_null_agreement_numbers(spark, excluded):
    ledger_df = table(
        spark, "aid_ledger", [make_entry(agreement_number=None), make_entry()]
    )
    assert (
        ledger_df.filter(
            scopes.finance(Policy(climate_capital_agreements=excluded))
        ).count()
        == 1
    )


def test_to_whole_rounds_half_to_even_and_normalizes_negative_zero(spark):
    result = evaluate(
        spark, "double", [0.5, 1.5, 2.5, -0.5, -2.51, None], numbers.to_whole
    )
    assert list(map(repr, result)) == ["0.0", "2.0", "2.0", "0.0", "-3.0", "None"]


def test_formatted_tenths_match_decimal_arithmetic(spark):
    def reference_format(number):
        tenths = Decimal(repr(number)).quantize(
            Decimal("0.1"), ROUND_HALF_EVEN, Context(prec=400)
        )
        return f"{tenths:f}".removesuffix(".0").replace(".", ",") if tenths else "0"

    rng = random.Random(0)
    values = [hundredths / 100 for hundredths in range(-2000, 2000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 14) for _ in range(2000)]
    values += [1e7, 1e40, -1e300]
    result = evaluate(
        spark,
        "double",
        [*values, None],
        lambda x: numbers.decimal_comma(numbers.to_tenths(x)),
    )
    assert result == [*map(reference_format, values), None]


def test_unknown_labels_rank_last_and_map_to_null(spark):
    values = ["b", "a", "other", None]
    assert evaluate(spark, "string", values, lambda x: labels.label_rank(x, "ab")) == [
        2,
        1,
        3,
        3,
    ]
    mapped = evaluate(
        spark, "string", values, lambda x: labels.map_label(x, {"a": "A"})
    )
    assert mapped == [None, "A", None, None]


def test_headers_are_converted_to_snake_case(spark):
    expected = {
        "Disbursed (mill NOK)": "disbursed_mill_nok",
        " Type of Flow ": "type_of_flow",
        "% checked, by desk": "percent_checked_by_desk",
        "Note #": "note_number",
        'Desk\'s "note"': "desks_note",
        "deskNote": "desk_note",
        "caféÉté": "cafe_ete",
        "BELØP SÆRSKILT År": "belop_saerskilt_ar",
        "2nd note": "x2nd_note",
        "協会": "x",
        "": "x",
    }
    assert evaluate(spark, "string", expected, names.snake_case) == list(
        expected.values()
    )


def test_snake_case_strips_diacritics(spark):
    decomposed = {
        c: unicodedata.normalize("NFD", c) for c in map(chr, range(0x80, 0xD800))
    }
    letters = {
        c: parts for c, parts in decomposed.items() if re.match("[A-Za-z]", parts)
    }
    base_letters = [parts[0].lower() for parts in letters.values()]
    assert evaluate(spark, "string", letters, names.snake_case) == base_letters
    assert evaluate(spark, "string", letters.values(), names.snake_case) == base_letters


def test_duplicate_column_names_are_suffixed_until_unique(spark):
    def deduplicate_names(columns):
        while len(set(columns)) < len(columns):
            seen = Counter()
            for index, name in enumerate(columns):
                seen[name] += 1
                columns[index] = f"{name}_{seen[name]}" if seen[name] > 1 else name
        return columns

    headers = [
        list(header) for header in product(["a", "a_2", "a_3", "a_2_2"], repeat=5)
    ]
    result = evaluate(spark, "array<string>", headers, names.column_names)
    assert result == [deduplicate_names(list(header)) for header in headers]


def test_folder_names_are_short_safe_and_distinct(spark):
    texts = [None, "", "missing", "Rémar", "remar", "../a=b", "x" * 500, "x" * 501]
    folders = evaluate(spark, "string", texts, names.folder_name)
    assert len({folder.lower() for folder in folders}) == len(texts)
    assert all(re.fullmatch("[A-Za-z0-9_-]{1,80}", folder) for folder in folders)


def reference_csv_split(line, separator):
    """Split a CSV line with an RFC 4180 state machine, returning None for malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == separator:
            fields, state = [*fields, ""], "start"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else [field.strip(" ") for field in fields]


@pytest.mark.parametrize("separator", [",", ";"])
def test_split_record_matches_reference_on_all_short_lines(spark, separator):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('é", ;', repeat=length)
    ]
    result = evaluate(
        spark, "string", lines, lambda x: records.split_record(x, lit(separator))
    )
    assert result == [reference_csv_split(line, separator) for line in lines]


def test_split_record_handles_very_long_fields_and_lines(spark):
    lines = ['"' + 'a""' * 200_000 + '",b', '"a",' * 100_000, '"' + "a" * 1_000_000]
    field_counts = evaluate(
        spark, "string", lines, lambda x: size(records.split_record(x, lit(",")))
    )
    assert field_counts == [2, 100_001, None]


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    valid = {"7": 7, "-0": 0, "0" * 30 + "12": 12, "-2147483648": -(2**31)}
    invalid = ["2147483648", "+1", "1.0", "1e3", "١", "\t1", "1\n", "-", ""]
    result = evaluate(
        spark,
        "string",
        [*valid, *invalid],
        lambda text: records.parse_integer(text, IntegerType()),
    )
    assert result == [*valid.values(), *[None] * len(invalid)]


def test_parse_amount_infers_decimal_mark_from_field_separator(spark):
    def parse_amounts(separator):
        texts = ["-1.5", "-1,5", "2", "1.", ",5", "NaN", "Infinity", "1d", "9" * 400]
        return evaluate(
            spark, "string", texts, lambda x: records.parse_amount(x, lit(separator))
        )

    assert parse_amounts(",") == [-1.5, None, 2.0, *[None] * 6]
    assert parse_amounts(";") == [None, -1.5, 2.0, *[None] * 6]


def test_parse_amount_rejects_long_numbers_only_on_double_overflow(spark):
    texts = ["1" + "0" * 308, "-2" + "0" * 308, "0" * 400 + "7"]
    parsed = evaluate(
        spark, "string", texts, lambda x: records.parse_amount(x, lit(","))
    )
    assert parsed == [1e308, None, 7.0]


def test_labels_sort_by_level_then_code_point_with_nulls_last(spark):
    df = make_df(spark, "label string", zip([None, "b", "Second", "Z", "First", "a"]))
    sorted_df = df.orderBy(labels.level_sort_keys(col("label"), ["Second", "First"]))
    assert [row.label for row in sorted_df.collect()] == [
        "Second",
        "First",
        "Z",
        "a",
        "b",
        None,
    ]


def test_separator_detection_ignores_quoted_text(spark):
    headers = ["a;b", "a,b", '"a,b,c";d', '"a;b;c",d', "a, net;b;c", "single"]
    assert evaluate(spark, "string", headers, records.separator_of) == list(";,;,;,")
