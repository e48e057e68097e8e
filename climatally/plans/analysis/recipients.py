"""Climate aid and finance aggregated by recipient country and region.

Every job aggregates the ledger by country before any join to the recipients table. This avoids
join skew from hot keys such as 'Global unspecified'.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lit,
    regr_slope,
    try_add,
    try_divide,
    when,
)

from climatally.functions import scopes
from climatally.functions.labels import first_matching_label, label_rank
from climatally.functions.markers import (
    Weights,
    climate_finance_mnok,
    climate_type,
    gross_mnok,
    is_marked,
    net_mnok,
)
from climatally.functions.names import folder_name
from climatally.functions.numbers import percent
from climatally.functions.sums import as_tally, or_zero, settle, strict_sum, tally
from climatally.operators.exact_sums import exact_sums
from climatally.operators.reshape import with_total_rows
from climatally.operators.series import latest_year
from climatally.policy import CLIMATE_TYPES, STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table, write_table
from climatally.workspace import materialise, resolve_output_folder

_MIN_TREND_POINTS = 3
_AID_SUMS = ("total_mnok", "climate_mnok", "adaptation_mnok", "mitigation_mnok")


def recipient_key_figures(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return key climate aid metrics for the latest year in which each country received aid."""
    latest = latest_year(_aid_by_country(spark, source, policy), ["recipient_country"])
    return latest.withColumns(
        {
            "climate_pct": percent("climate_mnok", "total_mnok"),
            "adaptation_pct": percent("adaptation_mnok", "climate_mnok"),
            "mitigation_pct": percent("mitigation_mnok", "climate_mnok"),
        }
    )


def recipient_trend_forecast(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Fit a least-squares line to each country's yearly climate aid and forecast the next year.

    Years whose sum is null because of a missing amount are excluded. A country needs at least
    three remaining years to get a forecast.
    """
    trends = (
        _aid_by_country(spark, source, policy, ["climate_mnok"])
        .filter(isnotnull("climate_mnok"))
        .groupBy("recipient_country")
        .agg(
            count("*").alias("point_count"),
            regr_slope("climate_mnok", "year").alias("slope_mnok"),
            try_add(F.max("year"), lit(1)).alias("forecast_year"),
            avg("year").alias("mean_year"),
            avg("climate_mnok").alias("mean_mnok"),
        )
        .filter(col("point_count") >= _MIN_TREND_POINTS)
    )
    years_from_mean = col("forecast_year") - col("mean_year")
    forecast = col("mean_mnok") + col("slope_mnok") * years_from_mean
    return trends.withColumn("forecast_mnok", forecast).drop("mean_year", "mean_mnok")


def region_climate_rollup(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Roll up yearly climate aid to country, region and world level.

    A null amount makes its country's sum null, which counts as 0 in the region and world totals.
    """
    countries = _aid_by_country(spark, source, policy, ["climate_mnok"]).join(
        read_table(spark, source, "recipients"), "recipient_country", "left"
    )
    group_cols = ["year", "recipient_region", "recipient_country"]
    level = col("geo_level")
    aid = col("climate_mnok")
    exploded = countries.withColumn(
        "geo_level", explode(lit(["country", "region", "world"]))
    ).withColumns(
        {
            "recipient_region": when(level != "world", col("recipient_region")),
            "recipient_country": when(level == "country", col("recipient_country")),
        }
    )
    amounts = {"climate_mnok": when(level == "country", aid).otherwise(or_zero(aid))}
    rollup = exact_sums(exploded, ["geo_level", *group_cols], amounts, divisors=amounts)
    world_total = F.max(when(col("geo_level") == "world", col("climate_mnok")))
    world_share = try_divide(
        "climate_mnok", world_total.over(Window.partitionBy("year"))
    )
    return rollup.select(
        "geo_level", *group_cols, "climate_mnok", world_share.alias("world_share")
    )


def convention_climate_finance(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Sum climate finance by year and recipient eligibility for climate convention reporting."""
    is_eligible = col("convention_eligible")
    eligibility = first_matching_label(
        {"reported": is_eligible, "left_out": ~is_eligible}
    )
    amount_cols = ("finance_mnok", "adaptation_mnok", "mitigation_mnok")
    return (
        _finance_by_country(spark, source, policy)
        .groupBy("year", eligibility.otherwise("unknown").alias("eligibility"))
        .agg(*(strict_sum(name).alias(name) for name in amount_cols))
    )


def income_group_allocation(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Break down yearly climate finance by income group, with each group's adaptation share.

    This tracks the pledges to prioritise the poorest countries and to balance adaptation and
    mitigation. `pct_of_year` is null for the whole year if any group has a null amount.
    """
    group_totals = (
        _finance_by_country(spark, source, policy)
        .groupBy("year", "income_group")
        .agg(
            count("recipient_country").alias("country_count"),
            strict_sum("finance_mnok").alias("finance_mnok"),
            strict_sum("adaptation_mnok").alias("adaptation_mnok"),
        )
    )
    year_total = settle(tally("finance_mnok").over(Window.partitionBy("year")))
    return group_totals.withColumns(
        {
            "adaptation_pct": percent("adaptation_mnok", "finance_mnok"),
            "pct_of_year": percent("finance_mnok", year_total),
        }
    )


def recipient_type_totals(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write climate finance by type, with yearly totals, partitioned by recipient country.

    Country names are free text, so partition directories use a sanitised name while the rows keep
    the original.
    """
    type_totals = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.finance(policy) & is_marked())
        .groupBy("recipient_country", "year", climate_type().alias("label"))
        .agg(strict_sum(climate_finance_mnok(policy)).alias("finance_mnok"))
    )
    group_cols = ["recipient_country", "year"]
    row_order = label_rank(col("label"), CLIMATE_TYPES).alias("row_order")
    result = materialise(
        with_total_rows(
            type_totals, group_cols, "label", "finance_mnok", "Total"
        ).select(*group_cols, "label", row_order, "finance_mnok")
    )
    partitioned = (
        result.withColumn("recipient", folder_name(col("recipient_country")))
        .repartition(spark.sparkContext.defaultParallelism, "recipient")
        .sortWithinPartitions("recipient", "year", "row_order")
    )
    write_table(
        partitioned,
        f"{resolve_output_folder(spark, out_dir)}/recipient_type_totals",
        ["recipient"],
    )
    return result


def _aid_by_country(
    spark: SparkSession,
    source: Source,
    policy: Policy,
    amount_cols: Sequence[str] = _AID_SUMS,
) -> DataFrame:
    """Aggregate total, climate, adaptation and mitigation aid by country and year."""
    net = net_mnok()
    weights = Weights(policy.secondary_weight)
    weight_by_col = dict(
        zip(_AID_SUMS, (1, weights.climate, weights.adaptation, weights.mitigation))
    )
    sums = exact_sums(
        read_table(spark, source, "aid_ledger").filter(scopes.aid(policy)),
        ["recipient_country", "year"],
        {name: as_tally(net * weight_by_col[name]) for name in amount_cols},
        divisors=["total_mnok", "climate_mnok"],
    )
    return sums.withColumns({name: settle(name) for name in amount_cols})


def _finance_by_country(
    spark: SparkSession, source: Source, policy: Policy
) -> DataFrame:
    """Aggregate climate-marked finance by country and year, then join recipient attributes."""
    gross = gross_mnok()
    weights = Weights(policy.secondary_weight)
    return (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.finance(policy) & is_marked())
        .groupBy("recipient_country", "year")
        .agg(
            strict_sum(gross * weights.climate).alias("finance_mnok"),
            strict_sum(gross * weights.adaptation).alias("adaptation_mnok"),
            strict_sum(gross * weights.mitigation).alias("mitigation_mnok"),
        )
        .join(read_table(spark, source, "recipients"), "recipient_country", "left")
    )
