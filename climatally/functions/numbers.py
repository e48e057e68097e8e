"""Half-even rounding and decimal-comma formatting for published numbers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    floor,
    format_string,
    least,
    lit,
    replace,
    rint,
    signum,
    substring_index,
    try_divide,
    when,
)

_EXACT_BELOW = 1e15
_NO_EXPONENT_BELOW = 1e7
# From this magnitude up, doubles are more than 0.1 apart, so rounding to one decimal is a no-op.
_FINER_THAN_TENTHS_BELOW = 2.0**49


def to_whole(number: Column | str) -> Column:
    """Round half-even to a whole number. Adding 0.0 normalizes negative zero."""
    return rint(number) + 0.0


def to_tenths(number: Column | str) -> Column:
    """Round half-even to one decimal place using the decimal representation: 0.15 becomes 0.2."""
    return bround(number, 1)


def to_nearer_tenth(number: Column | str) -> Column:
    """Round to one decimal place using the binary floating-point value.

    For example, 0.15 is stored as slightly less than 0.15 and rounds to 0.1. The two neighbouring
    tenths and the distances to them are also computed as doubles. Ties, such as 0.25 and 0.45,
    round to the even digit.
    """
    magnitude = least(F.abs(number), lit(_FINER_THAN_TENTHS_BELOW))
    floored = floor(magnitude * 10)
    adjacent = when(floored / 10 > magnitude, floored - 1).otherwise(floored + 1)
    margin = F.abs(adjacent / 10 - magnitude) - F.abs(floored / 10 - magnitude)
    nearest = when(
        (margin > 0) | (margin == 0) & (floored % 2 == 0), floored
    ).otherwise(adjacent)
    rounded = when(
        magnitude < _FINER_THAN_TENTHS_BELOW, signum(number) * (nearest / 10) + 0.0
    )
    return coalesce(rounded, number)


@dataclass(frozen=True)
class Rounding:
    """Rounding options for display.

    If `from_decimals` is set, values are first rounded to that many decimal places. Sums of a few
    payments often fall exactly on a rounding tie, and this step keeps floating-point error from
    deciding the direction. If `as_stored` is set, `tenths` uses `to_nearer_tenth`.
    """

    from_decimals: int | None = None
    as_stored: bool = False

    def whole(self, number: Column | str) -> Column:
        return to_whole(self._start(number))

    def tenths(self, number: Column | str) -> Column:
        return (to_nearer_tenth if self.as_stored else to_tenths)(self._start(number))

    def _start(self, number: Column | str) -> Column | str:
        return (
            number if self.from_decimals is None else bround(number, self.from_decimals)
        )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if either is null or `total` is 0."""
    return try_divide(part, total) * 100


def decimal_comma(number: Column) -> Column:
    """Format a number that has at most one decimal place, without an exponent: '5', '-12,3'."""
    # Casting is much faster than formatting, but is only correct below a certain magnitude.
    magnitude = F.abs(number)
    is_small_integer = (number == rint(number)) & (magnitude < _EXACT_BELOW)
    formatted = (
        when(is_small_integer, number.cast("long").cast("string"))
        .when(magnitude < _NO_EXPONENT_BELOW, number.cast("string"))
        .when(number.isNotNull(), format_string("%.1f", number))
    )
    return replace(substring_index(formatted, ".0", 1), lit("."), lit(","))
