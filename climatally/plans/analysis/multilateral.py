"""Core support and imputed climate aid by multilateral organisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from climatally.functions import scopes
from climatally.functions.labels import first_matching_label
from climatally.functions.markers import NOK_PER_MNOK, gross_mnok
from climatally.functions.sums import or_zero
from climatally.operators.joins import join_null_safe
from climatally.operators.series import join_as_of_year
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.schemas import SHARE_KEY
from climatally.sources.tables import Source, read_table


def core_support(spark: SparkSession, source: Source, policy: Policy) -> DataFrame:
    """Aggregate core contributions by organisation and year.

    Returns `payment_count`, `core_mnok` and `gross_core_mnok`. The sums ignore nulls and are null
    only if every amount is null. An organisation has one share per year, so the share can be
    applied after aggregation instead of per payment.
    """
    return (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.core_aid(policy))
        .groupBy(*SHARE_KEY)
        .agg(
            count("*").alias("payment_count"),
            (F.sum("disbursed_nok") / NOK_PER_MNOK).alias("core_mnok"),
            F.sum(gross_mnok()).alias("gross_core_mnok"),
        )
    )


def imputed_by_body(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute net and gross imputed climate support for each published share."""
    shares = read_table(spark, source, "imputed_shares").filter(
        scopes.in_period(policy)
    )
    share = col("share")
    return join_null_safe(
        shares, core_support(spark, source, policy), SHARE_KEY, "left"
    ).select(
        *SHARE_KEY,
        share,
        or_zero("payment_count").alias("payment_count"),
        (col("core_mnok") * share).alias("climate_aid_mnok"),
        (col("gross_core_mnok") * share).alias("climate_finance_mnok"),
    )


def provisional_imputed_aid(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Estimate multilateral climate aid before a year's shares are published.

    Shares are published long after year end. Until then, each organisation's most recent share is
    forward-filled, and `basis` flags the figure as provisional.
    """
    shares = read_table(spark, source, "imputed_shares").filter(isnotnull("share"))
    support = core_support(spark, source, policy)
    share = col("latest.share")
    share_year = col("latest.year")
    basis = first_matching_label(
        {"published": share_year == col("year"), "provisional": share_year.isNotNull()}
    )
    return join_as_of_year(support, shares, ["agreement_partner"], "latest").select(
        *SHARE_KEY,
        "core_mnok",
        share.alias("share"),
        share_year.alias("share_year"),
        basis.otherwise("none").alias("basis"),
        (col("core_mnok") * share).alias("climate_aid_mnok"),
    )
