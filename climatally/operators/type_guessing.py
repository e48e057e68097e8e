"""Type inference for CSV columns, based on all of their values.

Each value's compatible types are stored as a bitmask. A column's inferred type is the narrowest one
in the intersection of those masks. Intersection is a bitwise AND, so tasks can partially aggregate
before the shuffle, profiles from separate files or runs merge exactly, and the result does not
depend on row order.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import LongType

from climatally.functions.labels import first_matching_label
from climatally.functions.records import (
    parse_amount,
    parse_date,
    parse_flag,
    parse_time,
    parse_integer,
    text_or_null,
)

# Ordered from the narrowest type to the widest. Each parser takes a field and its record's
# separator, and returns null if the text is not a valid value of its type.
TYPE_PARSERS: dict[str, Callable[[Column, Column], Column]] = {
    "boolean": lambda text, _: parse_flag(text),
    "bigint": lambda text, _: parse_integer(text, LongType()),
    "double": parse_amount,
    "date": lambda text, _: parse_date(text),
    "timestamp_ntz": lambda text, _: parse_time(text),
    "string": lambda text, _: text_or_null(text),
}
ALL_TYPES = tuple(TYPE_PARSERS)
NUMBER_TYPES = ("bigint", "double")

_TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPE_PARSERS)}


def profile_fields(
    records: DataFrame, by: Sequence[str], type_names: Sequence[str] = ALL_TYPES
) -> DataFrame:
    """Profile `records (fields, field_separator)`, with one row per group and 1-based field_no.

    fits                        bitmask of `type_names` valid for all values; string always is
    value_count, missing_count  counts of populated fields and of empty or NA fields
    min_value, max_value        minimum and maximum of the numeric values
    """
    separator = col("field_separator")
    text = col("text")
    fields = records.select(*by, separator, posexplode("fields").alias("index", "text"))
    fields = fields.withColumns(
        {"text": text_or_null(text), "number": parse_amount(text, separator)}
    )
    parsed = {
        name: TYPE_PARSERS[name](text, separator)
        for name in type_names
        if name != "string"
    }
    if "double" in parsed:
        parsed["double"] = col("number")
    bits = (
        when(value.isNotNull(), _TYPE_BITS[name]).otherwise(0)
        for name, value in parsed.items()
    )
    type_mask = reduce(add, bits, lit(_TYPE_BITS["string"]))
    return fields.groupBy(*by, (col("index") + 1).alias("field_no")).agg(
        bit_and(when(text.isNotNull(), type_mask)).alias("fits"),
        count(text).alias("value_count"),
        count_if(text.isNull()).alias("missing_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def merge_profiles(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge profiles from finer groups or multiple runs into one per `by` group and field."""
    return profiles.groupBy(*by, "field_no").agg(
        bit_and("fits").alias("fits"),
        F.sum("value_count").alias("value_count"),
        F.sum("missing_count").alias("missing_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def narrowest_type(type_mask: Column | str = "fits") -> Column:
    """Return the name of the narrowest compatible type. A column with no values allows any type."""
    mask = coalesce(type_mask, lit(-1))
    return first_matching_label(
        {name: mask.bitwiseAND(bit) != 0 for name, bit in _TYPE_BITS.items()}
    )


def cast_fields(schema: Sequence[tuple[str, str]]) -> list[Column]:
    """Parse `fields` into a column per (name, type) pair in `schema`, using `field_separator`."""
    return [
        TYPE_PARSERS[type_name](get("fields", index), col("field_separator")).alias(
            name
        )
        for index, (name, type_name) in enumerate(schema)
    ]
