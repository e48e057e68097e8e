"""Preview the impact of pending changes on the delivered tables before publishing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from climatally.functions.labels import first_matching_label
from climatally.plans.revisions.corrections import (
    apply_corrections,
    get_latest_corrections,
)
from climatally.plans.revisions.share_releases import merge_releases
from climatally.plans.tables.accounts import yearly_accounts
from climatally.plans.tables.sheets import (
    SHEETS,
    required_accounts,
    populated_cells,
    union_tables,
)
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, with_tables
from climatally.workspace import run_concurrently, materialise

_CELL_KEY = ("table_name", "sheet", "label", "row_order", "year")
# Smaller relative differences are floating-point noise from the summation order.
_TOLERANCE = 1e-10


def pending_revision_impact(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compare each delivered figure before and after the pending corrections and share releases.

    `effect` is 'unchanged', 'revised', 'blanked' (the value would become null) or 'filled' (a null
    cell would get a value). Cells that are null in both are excluded, and no output is written.
    """
    read = partial(read_table, spark, source)

    def compute_current_cells() -> DataFrame:
        return _compute_cell_values(spark, source, policy, "current_value")

    def compute_revised_cells() -> DataFrame:
        latest_corrections = materialise(
            get_latest_corrections(read("ledger_corrections"))
        )
        revised_source = with_tables(
            source,
            aid_ledger=apply_corrections(read("aid_ledger"), latest_corrections),
            imputed_shares=merge_releases(
                read("imputed_shares"), read("share_releases")
            ),
        )
        return _compute_cell_values(spark, revised_source, policy, "revised_value")

    current_cells, revised_cells = run_concurrently(
        spark, [compute_current_cells, compute_revised_cells]
    )
    current = col("current_value")
    revised = col("revised_value")
    effect = first_matching_label(
        {
            "filled": current.isNull(),
            "blanked": revised.isNull(),
            "revised": F.abs(revised - current) > _TOLERANCE * (1 + F.abs(current)),
        }
    )
    return current_cells.join(revised_cells, list(_CELL_KEY), "full").withColumns(
        {"change": revised - current, "effect": effect.otherwise("unchanged")}
    )


def _compute_cell_values(
    spark: SparkSession, source: Source, policy: Policy, output_col: str
) -> DataFrame:
    accounts = materialise(
        yearly_accounts(spark, source, required_accounts(SHEETS), policy)
    )
    cells = union_tables({sheet: populated_cells(accounts, sheet) for sheet in SHEETS})
    return cells.filter(isnotnull("value")).withColumnRenamed("value", output_col)
