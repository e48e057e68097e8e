"""Enrich ledger rows with their climate type and weighted climate amounts."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from climatally.functions import scopes
from climatally.functions.markers import (
    NOK_PER_MNOK,
    Weights,
    climate_type,
    gross_mnok,
    net_mnok,
)
from climatally.functions.sums import strict_sum
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, store_table
from climatally.workspace import run_concurrently, resolve_output_folder

VIEWS = {"oda": scopes.aid, "oda_oof": scopes.aid_and_fund_flows}


def climate_columns(policy: Policy = STANDARD_POLICY) -> dict[str, Column]:
    """Return the ledger's climate column expressions, for use with `DataFrame.withColumns`.

    In the column names, `nok_mill` means millions of NOK, and `gross_fix` means the gross amount
    with repayments treated as 0.
    """
    weights = Weights(policy.secondary_weight)
    net = net_mnok()
    gross = gross_mnok()
    return {
        "climate_aid_type": climate_type(),
        "climate_aid_nok_mill": net * weights.climate,
        "climate_adaptation_nok_mill": net * weights.adaptation,
        "climate_mitigation_nok_mill": net * weights.mitigation,
        "climate_aid_nok_gross_fix": gross * weights.climate * NOK_PER_MNOK,
        "climate_adaptation_nok_mill_gross_fix": gross * weights.adaptation,
        "climate_mitigation_nok_mill_gross_fix": gross * weights.mitigation,
    }


def weighted_ledger(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the climate type and the net and gross climate amounts for each ledger row."""
    columns = (column.alias(name) for name, column in climate_columns(policy).items())
    return read_table(spark, source, "aid_ledger").select("entry_id", "year", *columns)


def eligible_ledger_views(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Store the two filtered views underlying the tables: aid, and aid plus the fund's own flows.

    Both include all ledger and climate columns. Returns control totals for the stored data by view,
    year and type of assistance.
    """
    folder = resolve_output_folder(spark, out_dir)
    weighted = read_table(spark, source, "aid_ledger").withColumns(
        climate_columns(policy)
    )

    def store_view(name: str) -> DataFrame:
        view = store_table(
            weighted.filter(VIEWS[name](policy)), f"{folder}/views/{name}"
        )
        return view.withColumn("view_name", lit(name))

    views = run_concurrently(spark, (partial(store_view, name) for name in VIEWS))
    return (
        reduce(DataFrame.union, views)
        .groupBy("view_name", "year", "type_of_assistance")
        .agg(count("*").alias("row_count"), strict_sum(net_mnok()).alias("net_mnok"))
    )
