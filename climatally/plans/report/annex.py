"""The report annex, which lists climate aid by partner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from climatally.functions import scopes
from climatally.functions.labels import NORWEGIAN_COLLATION, level_sort_keys
from climatally.functions.markers import climate_aid_mnok, is_marked
from climatally.functions.numbers import to_nearer_tenth
from climatally.functions.sums import as_tally, settle
from climatally.operators.exact_sums import exact_sums
from climatally.operators.ranking import with_global_row_number
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, write_table
from climatally.workspace import materialise, resolve_output_folder


def partner_annex(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    collation: str = NORWEGIAN_COLLATION,
) -> DataFrame:
    """Publish climate aid per partner and year, with bit-for-bit reproducible figures.

    `climate_mnok` is the exact sum of climate aid over the marked payments, or null if any amount
    is missing. `rounded_mnok` is that sum rounded to the nearest tenth. `partner_order` numbers the
    partners from 1: the fund first, the others sorted by `collation`, and the unnamed partner last.
    The annex is written in partner and then year order, overwriting any previous output.
    """
    in_report = col("year") >= policy.report_years.start
    in_scope = in_report & scopes.official_aid(policy) & is_marked()
    sums = exact_sums(
        read_table(spark, source, "aid_ledger").filter(in_scope),
        ["agreement_partner", "year"],
        {"aid": as_tally(climate_aid_mnok(policy))},
    )
    # Collect each partner's few yearly totals into an array before numbering to avoid a join.
    yearly_totals = sort_array(
        collect_list(struct("year", settle("aid").alias("climate_mnok")))
    )
    partners = materialise(
        sums.groupBy("agreement_partner").agg(yearly_totals.alias("years"))
    )
    sort_keys = level_sort_keys(col("agreement_partner"), [policy.fund], collation)
    annex = (
        with_global_row_number(partners, sort_keys)
        .select(
            "agreement_partner", col("place").alias("partner_order"), inline("years")
        )
        .withColumn("rounded_mnok", to_nearer_tenth("climate_mnok"))
    )
    write_table(annex, f"{resolve_output_folder(spark, out_dir)}/report/partner_annex")
    return annex
