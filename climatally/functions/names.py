"""Sanitize free text into safe column and folder names."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

# Characters to remove or replace in a header before stripping accents.
_CHAR_REPLACEMENTS = {
    "'": "",
    '"': "",
    "%": "_percent_",
    "#": "_number_",
    "ø": "o",
    "Ø": "O",
    "æ": "ae",
    "Æ": "AE",
}
# Every character that decomposes into an ASCII letter and accents lies in this range.
_ACCENTED_RANGE = range(0xC0, 0x2200)
_MAX_FOLDER_NAME_LENGTH = 60


def snake_case(heading: Column) -> Column:
    """A heading as an ASCII name: 'Disbursed (mill NOK)' gives 'disbursed_mill_nok'."""
    for old, new in _CHAR_REPLACEMENTS.items():
        heading = replace(heading, lit(old), lit(new))
    unaccented = regexp_replace(
        translate(heading, *_build_accent_table()), r"\p{M}", ""
    )
    words = ascii_lower(regexp_replace(unaccented, "(?<=[a-z])(?=[A-Z])", "_"))
    name = btrim(regexp_replace(words, "[^a-z0-9]+", "_"), lit("_"))
    return regexp_replace(name, "^(?![a-z])", "x")


def column_names(headings: Column) -> Column:
    """Convert an array of headers to unique snake-case column names.

    Duplicates get the suffixes '_2', '_3' and so on. These can collide with existing names, so
    suffixing is repeated. Each pass finalizes at least one more name, so the array length bounds
    the number of passes.
    """
    names = transform(headings, snake_case)
    return aggregate(
        headings,
        names,
        lambda acc, _: when(size(array_distinct(acc)) == size(acc), acc).otherwise(
            _suffix_duplicate_names(acc)
        ),
    )


def folder_name(text: Column) -> Column:
    """Return a readable folder name for any string, including null.

    The hash suffix distinguishes strings that differ only in case, accents or the truncated part.
    """
    slug = left(snake_case(text), lit(_MAX_FOLDER_NAME_LENGTH))
    return coalesce(concat(slug, lit("-"), F.hex(xxhash64(text))), lit("missing"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _suffix_duplicate_names(names: Column) -> Column:
    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        return when(occurrence == 1, name).otherwise(concat_ws("_", name, occurrence))

    return transform(names, add_suffix)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return accented letters and their ASCII base letters as aligned strings for `F.translate`."""
    bases = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, _ACCENTED_RANGE)
    }
    letters = {
        char: base for char, base in bases.items() if base in string.ascii_letters
    }
    return "".join(letters), "".join(letters.values())
