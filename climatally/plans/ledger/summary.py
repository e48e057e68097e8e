"""A summary of the ledger that is small enough to work with interactively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from climatally.functions.markers import Weights, climate_type, gross_mnok, net_mnok
from climatally.functions.sums import sum_ignoring_nulls
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, store_table
from climatally.workspace import resolve_output_folder

_DIMENSIONS = (
    "year",
    "type_of_flow",
    "type_of_agreement",
    "type_of_assistance",
    "extending_agency",
)


def reusable_ledger_summary(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Store a summary of the full ledger that can be rolled up along any of its dimensions.

    All measures are additive. Sums ignore null amounts, and the accompanying null counts let
    analysts check whether a slice's total is complete.
    """
    net = net_mnok()
    gross = gross_mnok()
    weight = Weights(policy.secondary_weight).climate
    summary = (
        read_table(spark, source, "aid_ledger")
        .groupBy(*_DIMENSIONS, climate_type().alias("climate_aid_type"))
        .agg(
            count("*").alias("row_count"),
            count_if(net.isNull()).alias("missing_net"),
            count_if(gross.isNull()).alias("missing_gross"),
            sum_ignoring_nulls(net).alias("net_mnok"),
            sum_ignoring_nulls(gross).alias("gross_mnok"),
            sum_ignoring_nulls(net * weight).alias("climate_net_mnok"),
            sum_ignoring_nulls(gross * weight).alias("climate_gross_mnok"),
        )
    )
    return store_table(
        summary, f"{resolve_output_folder(spark, out_dir)}/ledger_summary"
    )
