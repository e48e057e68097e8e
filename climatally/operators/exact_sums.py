"""Exact summation of doubles, deterministic regardless of row order and partitioning.

Every double is an integer multiple of 2**-1074 and spans at most four 21-bit digits. Its *band* is
the position of its most significant digit, combined with its sign. Amounts in the same band are
summed digit by digit as longs, which is lossless and allows partial aggregation before the shuffle.
The final step propagates carries across a group's few bands and rounds once, to the nearest double
with ties to even (based on Neal, "Fast Exact Summation Using Small and Large Superaccumulators",
2015). A group may have up to 2**42 rows, with amounts of any magnitude.

Like `sum`, these sums ignore nulls, return null if there are no values, and propagate NaN and
infinity. They can therefore also sum tallies (see `climatally.functions.sums`).
"""

import sys
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

Amounts = Mapping[str, Column | str]

_DIGIT_BITS = 21
_BASE = 1 << _DIGIT_BITS
_HALF_BASE = _BASE // 2
_DIGIT_SUFFIXES = ("_first", "_second", "_third", "_fourth")
_PART_SUFFIXES = (*_DIGIT_SUFFIXES, "_not_finite")
# Fast path: monetary amounts fall within these bands, and comparisons are cheaper than a logarithm.
_COMMON_BAND_BOUNDARIES = (2.0**39, 2.0**18, 2.0**-3, 2.0**-24)

# Amounts approximate decimals. Storage, weighting and subtotalling round at most eight times.
_REPRESENTATION_ERROR = 4 * sys.float_info.epsilon


def exact_sums(
    rows: DataFrame,
    by: Sequence[str],
    amounts: Amounts,
    divisors: Collection[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Return one row per group, with the exact sum of each of the named `amounts`.

    The doubles nearest to 0.1, 0.2 and -0.3 sum to 3e-17, which is meaningless as a denominator.
    Sums listed in `divisors` are therefore set to 0 if they are within the accumulated decimal
    representation error of their inputs. Genuinely small amounts are preserved.

    Set `few_groups` for low-cardinality keys, such as years, to finalize all groups in one task and
    avoid a second shuffle.
    """
    accumulators = build_accumulators(rows, by, amounts)
    return finalize_accumulators(
        accumulators.coalesce(1) if few_groups else accumulators, by, amounts, divisors
    )


def build_accumulators(
    rows: DataFrame, by: Sequence[str], amounts: Amounts
) -> DataFrame:
    """Build unrounded sums that can be persisted and merged: one row per group, name and band."""
    values = array(*amounts.values()).cast("array<double>")
    terms = rows.select(*by, posexplode(values).alias("_index", "_term"))
    # Keep the first amount even if it is null, so that all-null groups are not dropped.
    terms = terms.filter("_index = 0 OR _term IS NOT NULL").selectExpr(
        "*", *_band_split_exprs("_term")
    )
    sums = (
        expr(f"{sql} AS {part}")
        for part, sql in zip(_PART_SUFFIXES, _part_sum_exprs("_term"))
    )
    name_col = expr(f"{_sql_string_array(amounts)}[_index] AS _name")
    grouped = terms.groupBy(*by, "_index", col("_term_band").alias("_band"))
    return grouped.agg(name_col, *sums).drop("_index")


def merge(accumulators: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge accumulators on the keys `by`, to roll up finer groups or combine several runs."""
    return accumulators.groupBy(*by, "_name", "_band").agg(
        *(F.sum(p).alias(p) for p in _PART_SUFFIXES)
    )


def finalize_accumulators(
    accumulators: DataFrame,
    by: Sequence[str],
    names: Collection[str],
    divisors: Collection[str] = (),
) -> DataFrame:
    """Round merged accumulators to totals: one row per group, with a column for each of `names`."""
    tolerance_sql = (
        f"(_first + _second / {_BASE}) * {_REPRESENTATION_ERROR}D * abs(_band)"
    )
    entry_sql = f"""named_struct(
        'name', _name,
        'place', int((log2(abs(_band)) + 1075) / {_DIGIT_BITS}),
        'digits', array({", ".join(f"if(_band < 0, -{digit}, {digit})" for digit in _DIGIT_SUFFIXES)}),
        'not_finite', _not_finite,
        'leeway', if(array_contains({_sql_string_array(divisors)}, _name), coalesce({tolerance_sql}, 0), 0))"""
    bands_sql = f"transform({_sql_string_array(names)}, name -> filter(_entries, entry -> entry.name = name))"
    collected = accumulators.groupBy(*by).agg(
        expr(f"sort_array(collect_list({entry_sql})) _entries")
    )
    rounded = collected.select(
        *by, expr(f"transform({bands_sql}, bands -> {_TOTAL_SQL}) AS _totals")
    )
    return rounded.select(
        *by, *(expr(f"_totals[{i}] AS {name}") for i, name in enumerate(names))
    )


def subtotals(
    rows: DataFrame, keys: Mapping[str, Column], amounts: Amounts
) -> DataFrame:
    """Compute order-independent subtotals in a single aggregation.

    Each group of `keys` yields one row per combination of bands in its amounts. No cancellation
    occurs within a band, so each subtotal is accurate to within its last one or two bits.
    """
    subtotal_exprs = (_subtotal_expr(name, _part_sum_exprs(name)) for name in amounts)
    return (
        _group_by_bands(rows, keys, amounts)
        .agg(*subtotal_exprs)
        .drop(*_band_columns(amounts))
    )


def open_subtotals(
    rows: DataFrame, keys: Mapping[str, Column], amounts: Amounts
) -> DataFrame:
    """Compute unrounded `subtotals` that can be persisted and merged incrementally."""
    sum_exprs = (sql for name in amounts for sql in _part_sum_exprs(name))
    agg_exprs = (
        expr(f"{sql} AS {part}") for sql, part in zip(sum_exprs, _part_columns(amounts))
    )
    return _group_by_bands(rows, keys, amounts).agg(*agg_exprs)


def merge_subtotals(opened: DataFrame, names: Collection[str]) -> DataFrame:
    """Merge the `open_subtotals` of the amounts in `names`, grouping by all other columns."""
    part_cols = _part_columns(names)
    return opened.groupBy(*opened.drop(*part_cols).columns).agg(
        *(F.sum(p).alias(p) for p in part_cols)
    )


def finalize_subtotals(opened: DataFrame, names: Collection[str]) -> DataFrame:
    """Round merged `open_subtotals`. The result equals `subtotals` over the combined input."""
    key_cols = opened.drop(*_part_columns(names), *_band_columns(names)).columns
    return opened.select(
        *key_cols, *(_subtotal_expr(name, _part_columns([name])) for name in names)
    )


def _group_by_bands(
    rows: DataFrame, keys: Mapping[str, Column], amounts: Amounts
) -> GroupedData:
    amount_cols = (
        col(amount) if isinstance(amount, str) else amount
        for amount in amounts.values()
    )
    columns = {
        **keys,
        **{name: amount.cast("double") for name, amount in zip(amounts, amount_cols)},
    }
    projected = rows.select(*(column.alias(name) for name, column in columns.items()))
    with_bands = projected.selectExpr(
        "*", *(sql for name in amounts for sql in _band_split_exprs(name))
    )
    return with_bands.groupBy(*keys, *_band_columns(amounts))


def _subtotal_expr(name: str, parts: Sequence[str]) -> Column:
    first, second, third, fourth, non_finite = parts
    significand_sql = (
        f"(({fourth} / {_BASE} + {third}) / {_BASE} + {second}) / {_BASE} + {first}"
    )
    return expr(f"coalesce({non_finite}, ({significand_sql}) * {name}_band) AS {name}")


def _band_columns(names: Collection[str]) -> list[str]:
    return [f"{name}_band" for name in names]


def _part_columns(names: Collection[str]) -> list[str]:
    return [name + suffix for name in names for suffix in _PART_SUFFIXES]


def _sql_string_array(names: Collection[str]) -> str:
    if not all(name.isidentifier() for name in names):
        raise ValueError(f"sums need plain names, unlike some of {list(names)}")
    return f"array({', '.join(map(repr, names)) or 'string(NULL)'})"


def _band_split_exprs(name: str) -> list[str]:
    """Build SQL for an amount's band, and its integer and fractional parts in units of that band.

    The band is the signed place value of the most significant digit. All three columns are null
    unless the amount is finite. Near a band boundary the logarithm may select the adjacent band;
    the digits have enough headroom for that.
    """
    magnitude, (upper_bound, *bounds) = f"abs({name})", _COMMON_BAND_BOUNDARIES
    common_cases = " ".join(
        f"WHEN {magnitude} >= {bound}D THEN {bound}D" for bound in bounds[:-1]
    )
    unit_sql = f"""CASE
        WHEN {magnitude} < {upper_bound}D AND ({magnitude} >= {bounds[-1]}D OR {name} = 0)
            THEN CASE {common_cases} ELSE {bounds[-1]}D END
        WHEN {magnitude} < double('inf')
            THEN pow(2, int((log2({magnitude}) + 1074) / {_DIGIT_BITS}) * {_DIGIT_BITS} - 1074) END"""
    return [
        f"if({name} < 0, -1D, 1D) * {unit_sql} AS {name}_band",
        f"floor({name} / {name}_band) AS {name}_whole",
        f"floor(({name} / {name}_band - {name}_whole) * {float(_BASE**3)}D) AS {name}_fraction",
    ]


def _part_sum_exprs(name: str) -> list[str]:
    """Build the SQL aggregates for an amount's four digits and for its non-finite values."""
    lower_digits = (
        f"shiftright({name}_fraction, {_DIGIT_BITS * n}) & {_BASE - 1}L"
        for n in (2, 1, 0)
    )
    parts = (f"{name}_whole", *lower_digits, f"if({name}_whole IS NULL, {name}, NULL)")
    return [f"sum({part})" for part in parts]


# Per-position digit totals across a sum's `bands`, from the lowest digit to the last possible carry.
_PLACES_SQL = """
    transform(
        sequence(array_min(bands.place) - 3, array_max(bands.place) + 3),
        place -> named_struct('place', place, 'held', aggregate(
            bands, 0L, (held, band) -> held + coalesce(get(band.digits, band.place - place), 0L))))
"""
# Carry propagation normalises digits to [-_HALF_BASE, _HALF_BASE), so a negative sum needs no second
# pass. At the highest non-zero digit, _HIGH_SQL and _LOW_SQL are exact doubles, and adding them is
# the only rounding step. Lower digits contribute only their sign, which breaks ties.
_DIGIT_SQL = f"(pmod(s.carry + p.held + {_HALF_BASE}L, {_BASE}L) - {_HALF_BASE}L)"
_REMAINDER_SQL = "if(s.fourth = 0L, s.rest, sign(s.fourth) / 4D)"
_HIGH_SQL = f"double({_DIGIT_SQL} * {_BASE}L + s.second)"
_LOW_SQL = f"(double(s.third * {_BASE}L + s.fourth) + s.rest) / {_BASE**2}D"
_VALUE_SQL = (
    f"({_HIGH_SQL} + {_LOW_SQL}) / {_BASE}D * pow(2D, {_DIGIT_BITS} * p.place - 1074)"
)
_TOTAL_SQL = f"""
    coalesce(array_max(bands.not_finite), aggregate(
        {_PLACES_SQL},
        named_struct('carry', 0L, 'second', 0L, 'third', 0L, 'fourth', 0L, 'rest', 0D, 'total', 0D),
        (s, p) -> named_struct(
            'carry', shiftright(s.carry + p.held + {_HALF_BASE}L, {_DIGIT_BITS}),
            'second', {_DIGIT_SQL}, 'third', s.second, 'fourth', s.third, 'rest', {_REMAINDER_SQL},
            'total', if({_DIGIT_SQL} = 0L, s.total, {_VALUE_SQL})),
        s -> if(abs(s.total) <= aggregate(bands.leeway, 0D, (sum, more) -> sum + more), 0D, s.total)
    ))
"""
