"""Report series derived from the cells of the delivered tables.

The report shows whole millions and computes its percentages from those rounded values. The order
of rounding and division below is therefore part of each metric's definition.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from climatally.functions import scopes
from climatally.functions.labels import label_rank, map_label
from climatally.functions.markers import net_mnok
from climatally.functions.numbers import Rounding, decimal_comma, percent
from climatally.functions.sums import as_tally, settle
from climatally.operators.exact_sums import exact_sums
from climatally.operators.joins import join_null_safe
from climatally.operators.reshape import single_value, pivot_years
from climatally.operators.series import latest_year
from climatally.plans.tables import sheets
from climatally.policy import ADAPTATION, MITIGATION, PUBLISHED_LABELS, Policy

KINDS = ("earmarked", "multilateral")
KINDS_AND_TOTAL = (*KINDS, "total")
REPORT_SHEETS = (
    sheets.AID_CHANNELS,
    sheets.AID_OBJECTIVES,
    sheets.AID_OBJECTIVE_SHARES,
    sheets.FINANCE_CHANNELS,
)


class Report:
    """Computes the report series. `cells` only needs the tables that the requested series use.

    If `by` is set, the cells and `report_ledger` must contain those grouping columns, which come
    first in every series. Each group's report is then computed independently from its own rows.
    See `Rounding` for `from_decimals`.
    """

    def __init__(
        self,
        cells: Mapping[sheets.Sheet, DataFrame],
        policy: Policy,
        by: Sequence[str] = (),
        from_decimals: int | None = None,
    ) -> None:
        self._policy, self._by = policy, list(by)
        self.rounding = Rounding(from_decimals, policy.tenths_as_stored)
        self._year = [*by, "year"]
        self._in_report = col("year") >= policy.report_years.start
        # An ungrouped table has at most four cells per year; use one partition to avoid shuffles.
        self._tables = {
            sheet: df if by else df.coalesce(1) for sheet, df in cells.items()
        }

    def aid_totals(self) -> DataFrame:
        """Return earmarked, multilateral and total climate aid by year, in whole millions."""
        return self._totals(sheets.AID_CHANNELS)

    def finance_totals(self) -> DataFrame:
        """Earmarked, multilateral and total climate finance by year, in whole millions."""
        return self._totals(sheets.FINANCE_CHANNELS)

    def aid_by_kind(self) -> DataFrame:
        """Return earmarked and multilateral climate aid in long format."""
        return self._lengthen(self.aid_totals(), KINDS)

    def transposed_aid_totals(self) -> DataFrame:
        """Return the three climate aid series as rows, with one column per report year."""
        points = self._lengthen(self.aid_totals(), KINDS_AND_TOTAL)
        # Keep a row for each series even if the delivery has no data for the report years.
        groups = self._tables[sheets.AID_CHANNELS].groupBy(*self._by).count()
        labels = groups.select(
            *self._by, explode(lit([*KINDS_AND_TOTAL])).alias("label")
        )
        cells = points.unionByName(labels, allowMissingColumns=True).withColumn(
            "row_order", label_rank(col("label"), KINDS_AND_TOTAL)
        )
        id_cols = [*self._by, "label", "row_order"]
        years = self._policy.report_years
        pivoted = pivot_years(
            cells if self._by else cells.coalesce(1), id_cols, "value", years, "y"
        )
        return pivoted.orderBy(*self._by, "row_order")

    def share_of_all_aid(self, report_ledger: DataFrame) -> DataFrame:
        """Return climate aid as a percentage of all official aid in `report_ledger`."""
        official_aid = report_ledger.filter(
            self._in_report & scopes.official_aid(self._policy)
        )
        measures = {"net": as_tally(net_mnok())}
        sums = exact_sums(
            official_aid,
            self._year,
            measures,
            divisors=measures,
            few_groups=not self._by,
        )
        total_aid = sums.select(*self._year, settle("net").alias("total_oda_mnok"))
        climate_aid = (
            self._cells(sheets.AID_CHANNELS)
            .filter(col("label") == sheets.AID_CHANNELS.total)
            .select(*self._year, col("value").alias("climate_aid_mnok"))
        )
        joined = join_null_safe(total_aid, climate_aid, self._year, "left")
        aid_pct = self.rounding.tenths(percent("climate_aid_mnok", "total_oda_mnok"))
        return joined.withColumn("aid_pct", aid_pct)

    def type_amounts(self) -> DataFrame:
        """Return adaptation and mitigation aid by year, in whole millions."""
        return self._by_objective(sheets.AID_OBJECTIVES, self.rounding.whole("value"))

    def type_pct_of_climate(self) -> DataFrame:
        """Adaptation and mitigation as percentages of earmarked climate aid."""
        share = self.rounding.tenths(percent("value", "earmarked_mnok"))
        joined = join_null_safe(
            self.type_amounts(), self.aid_totals(), self._year, "left"
        )
        return joined.select(*self._by, "label", "year", share.alias("value"))

    def type_pct_of_earmarked(self) -> DataFrame:
        """Return adaptation and mitigation as percentages of all earmarked aid."""
        share = self.rounding.tenths(col("value") * 100)
        return self._by_objective(sheets.AID_OBJECTIVE_SHARES, share)

    def aid_points(self, report_ledger: DataFrame) -> DataFrame:
        """Return the data points for the climate aid charts as series, label, year and value."""
        share = self.share_of_all_aid(report_ledger)
        return self._stack(
            climate_aid=self._lengthen(self.aid_totals(), KINDS_AND_TOTAL),
            share_of_all_aid=share.select(*self._by, lit("total"), "year", "aid_pct"),
            type_amounts=self.type_amounts(),
            type_pct_of_climate=self.type_pct_of_climate(),
            type_pct_of_earmarked=self.type_pct_of_earmarked(),
        )

    def chart_points(self, report_ledger: DataFrame) -> DataFrame:
        """Return the data points for all charts: `aid_points` plus the climate finance chart."""
        finance_points = self._lengthen(self.finance_totals(), KINDS_AND_TOTAL)
        return self.aid_points(report_ledger).union(
            self._stack(climate_finance=finance_points)
        )

    def _cells(self, sheet: sheets.Sheet) -> DataFrame:
        return self._tables[sheet].filter(self._in_report)

    def _totals(self, sheet: sheets.Sheet) -> DataFrame:
        """Pivot yearly channels, counting the fund as earmarked and using the delivered total."""
        by_year = self._cells(sheet).groupBy(*self._year)
        round_whole = self.rounding.whole
        channels = by_year.pivot("label", sheet.labels).agg(single_value("value"))
        return channels.toDF(
            *self._year, "direct", "fund", "multilateral", "total"
        ).select(
            *self._year,
            round_whole(col("direct") + col("fund")).alias("earmarked_mnok"),
            round_whole("multilateral").alias("multilateral_mnok"),
            round_whole("total").alias("total_mnok"),
        )

    def _by_objective(self, sheet: sheets.Sheet, value: Column) -> DataFrame:
        label = map_label(col("label"), PUBLISHED_LABELS).alias("label")
        return self._cells(sheet).select(*self._by, label, "year", value.alias("value"))

    def _lengthen(self, totals: DataFrame, labels: tuple[str, ...]) -> DataFrame:
        value_cols = [col(f"{label}_mnok").alias(label) for label in labels]
        points = totals.unpivot(self._year, value_cols, "label", "value")
        return points.select(*self._by, "label", "year", "value")

    def _stack(self, **charts: DataFrame) -> DataFrame:
        """Union (label, year, value) DataFrames, tagging each with its chart name in `series`."""
        point_cols = ["label", "year", "value"]
        series_dfs = (
            points.toDF(*self._by, *point_cols).select(
                *self._by, lit(name).alias("series"), *point_cols
            )
            for name, points in charts.items()
        )
        return reduce(DataFrame.union, series_dfs)


def key_figures(
    points: DataFrame, by: Sequence[str] = (), rounding: Rounding = Rounding()
) -> DataFrame:
    """Return the key figures quoted in the report text, each for the latest year of its series."""
    value = col("value")
    billions = rounding.tenths(value / 1000)
    rounded = rounding.whole(value)
    metric_specs = {
        "latest_year": ("climate_aid", "total", col("year").cast("double")),
        **{f"{kind}_bn": ("climate_aid", kind, billions) for kind in KINDS_AND_TOTAL},
        "pct_of_all_aid": ("share_of_all_aid", "total", rounded),
    }
    for objective in (ADAPTATION, MITIGATION):
        name, label = objective.lower(), PUBLISHED_LABELS[objective]
        metric_specs[f"{name}_mnok"] = ("type_amounts", label, value)
        metric_specs[f"{name}_pct_of_climate"] = ("type_pct_of_climate", label, rounded)
        metric_specs[f"{name}_pct_of_earmarked"] = (
            "type_pct_of_earmarked",
            label,
            rounded,
        )

    metric_structs = array(
        *(
            when(
                (col("series") == series) & (col("label") == label),
                struct(lit(metric).alias("metric"), value_expr.alias("value")),
            )
            for metric, (series, label, value_expr) in metric_specs.items()
        )
    )
    latest_points = latest_year(points, [*by, "series"])
    metrics = latest_points.select(*by, "year", inline(array_compact(metric_structs)))
    return metrics.select(
        *by, "metric", "year", "value", decimal_comma(value).alias("value_text")
    )
