"""Climate aid and finance aggregated by agreement partner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from climatally.functions import scopes
from climatally.functions.markers import (
    NOK_PER_MNOK,
    Weights,
    climate_finance_mnok,
    net_mnok,
)
from climatally.functions.sums import as_tally, add_ignoring_nulls, settle, tally
from climatally.operators.exact_sums import exact_sums
from climatally.operators.joins import join_null_safe
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.schemas import SHARE_KEY
from climatally.sources.tables import Source, read_table

_CHANNELS = ("earmarked_mnok", "fund_mnok", "imputed_mnok")


def partner_finance_by_channel(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Aggregate climate finance by partner and year, with one column per channel and a total."""
    is_earmarked = scopes.aid_finance(policy)
    is_fund = scopes.fund_finance(policy)
    is_core = scopes.core_aid(policy)
    finance = climate_finance_mnok(policy)
    sums = (
        read_table(spark, source, "aid_ledger")
        .filter(is_earmarked | is_fund | is_core)
        .groupBy(*SHARE_KEY)
        .agg(
            tally(finance, is_earmarked).alias("earmarked_mnok"),
            tally(finance, is_fund).alias("fund_mnok"),
            F.sum(when(is_core, col("disbursed_nok"))).alias("core_nok"),
        )
    )
    return (
        join_null_safe(
            sums, read_table(spark, source, "imputed_shares"), SHARE_KEY, "left"
        )
        .withColumn("imputed_mnok", col("core_nok") * col("share") / NOK_PER_MNOK)
        .filter(coalesce(*_CHANNELS).isNotNull())
        .select(*SHARE_KEY, *(settle(channel).alias(channel) for channel in _CHANNELS))
        .withColumn("total_mnok", add_ignoring_nulls(*_CHANNELS))
    )


def partner_climate_share(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute adaptation and mitigation aid as fractions of earmarked aid, by partner and year."""
    net = net_mnok()
    weights = Weights(policy.secondary_weight)
    amounts = {
        "adaptation_mnok": as_tally(net * weights.adaptation),
        "mitigation_mnok": as_tally(net * weights.mitigation),
        "earmarked_mnok": as_tally(net, scopes.earmarked_aid(policy)),
    }
    aid = read_table(spark, source, "aid_ledger").filter(scopes.aid(policy))
    sums = exact_sums(aid, SHARE_KEY, amounts, divisors=["earmarked_mnok"])
    return sums.withColumns({name: settle(name) for name in amounts}).withColumns(
        {
            "adaptation_share": try_divide("adaptation_mnok", "earmarked_mnok"),
            "mitigation_share": try_divide("mitigation_mnok", "earmarked_mnok"),
        }
    )
