"""Definitions of the eight output tables in terms of the yearly accounts."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
)

from climatally.functions.labels import label_rank
from climatally.functions.sums import (
    add_tallies,
    divide_tally,
    add_ignoring_nulls,
    settle,
)
from climatally.operators.reshape import pivot_years, unpivot_years
from climatally.plans.tables.accounts import CLIMATE_CAPITAL
from climatally.policy import ADAPTATION, CROSS_CUTTING, MITIGATION


@dataclass(frozen=True, eq=False)
class Sheet:
    """Definition of an output table with one row per label and one column per year.

    Attributes:
        number: The table's 1-based position in the delivery.
        name: The name of the table's folder.
        lines: A mapping from each row label to the accounts it sums, in display order.
        total: Optional label of a final row that sums the lines, treating nulls as 0.
        divisor: Optional account that every line is divided by.
    """

    number: int
    name: str
    lines: Mapping[str, tuple[str, ...]]
    total: str | None = None
    divisor: str | None = None

    @property
    def labels(self) -> list[str]:
        """All labels in row order."""
        return [*self.lines, self.total] if self.total else list(self.lines)

    @property
    def terms(self) -> list[str]:
        """The names of the accounts summed by the lines."""
        return [account for line in self.lines.values() for account in line]


_IMPUTED_LINE = {"Imputed multilateral climate share": ("imputed_aid",)}
_AID_BY_CHANNEL = {
    "Earmarked climate aid (ex. Fund)": ("climate_aid",),
    "Fund capitalisation (climate share)": (CLIMATE_CAPITAL,),
    **_IMPUTED_LINE,
}
_AID_BY_OBJECTIVE = {
    ADAPTATION: ("adaptation_aid",),
    MITIGATION: ("mitigation_aid", CLIMATE_CAPITAL),
}
_AID_BY_TYPE = {
    ADAPTATION: ("adaptation_only_aid",),
    MITIGATION: ("mitigation_only_aid", CLIMATE_CAPITAL),
    CROSS_CUTTING: ("cross_cutting_aid",),
}
# The imputed channel uses net amounts, even in the climate finance table.
_FINANCE_BY_CHANNEL = {
    "Earmarked climate finance (ex. Fund)": ("earmarked_finance",),
    "Fund investments (climate share)": ("fund_climate_finance",),
    **_IMPUTED_LINE,
}
_FINANCE_BY_OBJECTIVE = {
    ADAPTATION: ("adaptation_finance",),
    MITIGATION: ("mitigation_finance",),
}
_FINANCE_BY_TYPE = {
    ADAPTATION: ("adaptation_only_finance",),
    MITIGATION: ("mitigation_only_finance",),
    CROSS_CUTTING: ("cross_cutting_finance",),
}

# The tables by objective have no total, as it would double-count rows with both objectives.
AID_CHANNELS = Sheet(1, "oda_climate", _AID_BY_CHANNEL, total="Total climate aid")
AID_OBJECTIVES = Sheet(2, "oda_climate_type_2levs", _AID_BY_OBJECTIVE)
AID_OBJECTIVE_SHARES = Sheet(
    3, "oda_climate_type_2levs_pst", _AID_BY_OBJECTIVE, divisor="all_earmarked_aid"
)
AID_TYPES = Sheet(
    4, "oda_climate_type_3levs", _AID_BY_TYPE, total="Total earmarked climate aid"
)
AID_TYPE_SHARES = Sheet(
    5, "oda_climate_type_3levs_pst", _AID_BY_TYPE, divisor="all_earmarked_aid"
)
FINANCE_CHANNELS = Sheet(
    6, "climate_finance", _FINANCE_BY_CHANNEL, total="Total climate finance"
)
FINANCE_OBJECTIVES = Sheet(7, "climate_finance_type_2levs", _FINANCE_BY_OBJECTIVE)
FINANCE_TYPES = Sheet(
    8,
    "climate_finance_type_3levs",
    _FINANCE_BY_TYPE,
    total="Total earmarked climate finance",
)

SHEETS = (
    AID_CHANNELS,
    AID_OBJECTIVES,
    AID_OBJECTIVE_SHARES,
    AID_TYPES,
    AID_TYPE_SHARES,
    FINANCE_CHANNELS,
    FINANCE_OBJECTIVES,
    FINANCE_TYPES,
)


def required_accounts(sheets: Iterable[Sheet]) -> set[str]:
    """Return the names of the accounts needed to build `sheets`."""
    return {name for sheet in sheets for name in (*sheet.terms, sheet.divisor) if name}


def build_wide_table(
    accounts: DataFrame, sheet: Sheet, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot stored yearly accounts to a wide table of the labels and years that have data.

    If the accounts are grouped by the `by` columns, each group gets its own block of rows.
    """
    # Ungrouped accounts have one row per year, so coalesce to one partition to avoid a shuffle.
    cells = populated_cells(accounts if by else accounts.coalesce(1), sheet, by)
    years = sorted(cells.select(collect_set("year")).first()[0])
    wide_df = pivot_years(cells, [*by, "row_order", "label"], "value", years)
    return wide_df.orderBy(*map(asc_nulls_last, by), "row_order").drop("row_order")


def populated_cells(
    accounts: DataFrame, sheet: Sheet, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cells that have source rows, including null-valued cells and totals."""
    return _cells(accounts, sheet, by).filter("is_filled").drop("is_filled")


def dense_cells_per_entity(
    accounts: DataFrame, sheet: Sheet, by: Sequence[str]
) -> DataFrame:
    """Return a cell for every combination of each entity's own labels and years."""
    label_has_data = bool_or("is_filled").over(Window.partitionBy(*by, "label"))
    cells = _cells(accounts, sheet, by).withColumn("is_filled", label_has_data)
    return cells.filter("is_filled").drop("is_filled")


def unpivot_table(wide_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Unpivot all year columns of a wide table into rows of label, row_order, year and value."""
    row_order = label_rank(col("label"), sheet.labels).alias("row_order")
    return unpivot_years(wide_df, ["label"], "value").select(
        "label", row_order, "year", "value"
    )


def union_tables(cells_by_sheet: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Union the cells of several tables, adding table_name and sheet columns to identify each."""
    tagged_dfs = (
        df.select(
            lit(sheet.name).alias("table_name"), lit(sheet.number).alias("sheet"), "*"
        )
        for sheet, df in cells_by_sheet.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def _cells(accounts: DataFrame, sheet: Sheet, by: Sequence[str]) -> DataFrame:
    """Return a cell per label for each year with data; `is_filled` flags those with source rows."""
    tallies = [
        add_tallies(*map(col, account_names)) for account_names in sheet.lines.values()
    ]
    if sheet.divisor:
        tallies = [divide_tally(tally, sheet.divisor) for tally in tallies]
    if sheet.total:
        tallies.append(add_ignoring_nulls(*map(settle, tallies)))
    exploded_lines = posexplode(map_from_arrays(lit(sheet.labels), array(tallies)))
    return (
        accounts.filter(coalesce(*sheet.terms).isNotNull())
        .select(*by, "year", exploded_lines.alias("index", "label", "tally"))
        .select(
            *by, "label", col("index") + 1, "year", settle("tally"), isnotnull("tally")
        )
        .toDF(*by, "label", "row_order", "year", "value", "is_filled")
    )
