"""Column expressions for mapping, ranking and selecting labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import collate, concat_ws, when

BINARY_COLLATION = "UTF8_BINARY"
NORWEGIAN_COLLATION = "nb"


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null. Chain `.otherwise` for a default."""
    return _build_case_when((condition, name) for name, condition in conditions.items())


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose conditions are true, comma-separated and in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def map_label(label: Column, replacements: Mapping[str | int, str | int]) -> Column:
    """Map a label to its replacement, or to null if it has none."""
    return _build_case_when((label == old, new) for old, new in replacements.items())


def label_rank(label: Column, order: Iterable[str]) -> Column:
    """Return the label's 1-based rank in `order`. Unlisted labels share the rank after the last."""
    ranks = {name: rank for rank, name in enumerate(order, start=1)}
    return map_label(label, ranks).otherwise(len(ranks) + 1)


def level_sort_keys(
    label: Column, levels: Iterable[str], collation: str = BINARY_COLLATION
) -> list[Column]:
    """Return sort keys for `levels` in order, then other labels by collation, then nulls."""
    return [label_rank(label, levels), *collation_sort_keys(label, collation)]


def collation_sort_keys(
    label: Column, collation: str = BINARY_COLLATION
) -> list[Column]:
    """Return sort keys for any Spark collation, including locales such as 'nb' or 'sv'.

    Nulls sort last, and ties under the collation are broken by code point. The collation applies
    only to sorting, so the labels themselves still compare exactly.
    """
    return [collate(label, collation).asc_nulls_last(), label.asc()]


def _build_case_when(branches: Iterable[tuple[Column, str | int]]) -> Column:
    first, *rest = branches
    case_expr = when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr
