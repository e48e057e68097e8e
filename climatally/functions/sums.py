"""Sums with explicit null handling.

A published figure must not look complete when one of its inputs is missing, so most sums here are
*strict*: a single null amount makes the sum null. Total rows are *lenient*: they ignore nulls.

A *tally* is a strict sum that distinguishes "missing amount" from "no rows". It is null if there
are no rows and NaN if any amount is null. NaN propagates through addition, so a tally needs one
aggregation buffer, and tallies from different partitions, sources or micro-batches merge with a
plain `sum`.

The floating-point error of a plain sum depends on row order. Published cells and divisors must be
deterministic, so they are summed with `climatally.operators.exact_sums`.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, try_divide, when


def as_tally(amount: Column | str, where: Column | None = None) -> Column:
    """Convert an amount to a tally: null becomes NaN, and rows not matching `where` become null."""
    term = coalesce(amount, lit(float("nan")))
    return term if where is None else when(where, term)


def tally(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate `amount` into a tally over the rows matching `where`."""
    return F.sum(as_tally(amount, where))


def add_tallies(*tallies: Column) -> Column:
    """Add tallies row-wise, skipping nulls and propagating NaN."""
    return reduce(lambda left, right: coalesce(left + right, left, right), tallies)


def divide_tally(value: Column, divisor: Column | str) -> Column:
    """Divide two tallies. A null `value` stays null; otherwise a NaN, 0 or null divisor gives NaN."""
    return when(value.isNotNull(), as_tally(try_divide(value, divisor)))


def settle(value: Column | str) -> Column:
    """Finalize a tally by replacing NaN with null, so missing amounts and no rows both give null."""
    return nanvl(value, lit(None))


def strict_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning null if any of the amounts is null."""
    return settle(tally(amount, where))


def sum_ignoring_nulls(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null amounts over the rows matching `where`, returning 0 if there are none."""
    return or_zero(F.sum(amount if where is None else when(where, or_zero(amount))))


def add_ignoring_nulls(*amounts: Column | str) -> Column:
    """Add amounts row-wise, treating nulls as 0."""
    return reduce(add, map(or_zero, amounts))


def or_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0))
