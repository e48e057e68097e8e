"""Check the manually maintained agreement lists and the share table against the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, trim

from climatally.functions import scopes
from climatally.functions.labels import first_matching_label
from climatally.functions.names import ascii_lower
from climatally.functions.sums import or_zero
from climatally.operators.joins import flag_members, join_null_safe
from climatally.plans.analysis.multilateral import core_support
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.schemas import SHARE_KEY
from climatally.sources.tables import Source, read_table

_CAPITAL_LIST = "capital_agreements"
_CLIMATE_LIST = "climate_fund_agreements"


def agreement_list_audit(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Validate both agreement lists against the ledger before their yearly manual update.

    Flags null, duplicate and unused entries, as well as ordinary capital that is paid under an
    unlisted agreement and is therefore omitted from the accounts.
    """
    list_scopes = {
        _CAPITAL_LIST: scopes.paid_to_fund(policy),
        _CLIMATE_LIST: scopes.fund_flow(policy),
    }
    agreement_refs = (
        read_table(spark, source, "aid_ledger")
        .filter(list_scopes[_CAPITAL_LIST] | list_scopes[_CLIMATE_LIST])
        .select(first_matching_label(list_scopes), "agreement_number", lit(False))
        .toDF("list_name", "agreement_number", "in_list")
    )
    for name in list_scopes:
        entries = read_table(spark, source, name)
        agreement_refs = agreement_refs.union(
            entries.select(lit(name), "agreement_number", lit(True))
        )

    counts = agreement_refs.groupBy("list_name", "agreement_number").agg(
        count_if("in_list").alias("times_listed"),
        count_if(~col("in_list")).alias("ledger_rows"),
    )
    times_listed = col("times_listed")
    should_be_listed = (col("list_name") == _CAPITAL_LIST) & scopes.not_climate_capital(
        policy
    )
    finding = first_matching_label(
        {
            "null_entry": isnull("agreement_number"),
            "unlisted": times_listed == 0,
            "unused": col("ledger_rows") == 0,
            "repeated": times_listed > 1,
        }
    )
    audited = counts.filter((times_listed > 0) | should_be_listed)
    return audited.withColumn("finding", finding.otherwise("ok"))


def share_coverage_gaps(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Find core contributions missing from the imputed channel and classify the cause.

    The organisation's share for that year is null, is stored under a different spelling, exists
    only for other years, or the organisation is absent from the share table.
    """
    normalized_name = _normalize_name(col("agreement_partner"))
    shares = read_table(spark, source, "imputed_shares").withColumn(
        "loose_name", normalized_name
    )
    support = core_support(spark, source, policy).withColumn(
        "loose_name", normalized_name
    )

    share_lookup = shares.select(*SHARE_KEY, "share", lit(True).alias("null_share"))
    gaps = join_null_safe(support, share_lookup, SHARE_KEY, "left").filter(
        isnull("share")
    )
    gaps = flag_members(gaps, shares, ["loose_name", "year"], "spelling")
    gaps = flag_members(gaps, shares, ["agreement_partner"], "year_missing")
    causes = {cause: col(cause) for cause in ("null_share", "spelling", "year_missing")}
    return gaps.select(
        *SHARE_KEY,
        first_matching_label(causes).otherwise("body_missing").alias("cause"),
        "payment_count",
        or_zero("core_mnok").alias("core_mnok"),
    )


def _normalize_name(name: Column) -> Column:
    return ascii_lower(trim(name))
