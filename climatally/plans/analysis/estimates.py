"""Approximate aggregates using bounded-size sketches, where exact results would be expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    isnotnull,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from climatally.functions import scopes
from climatally.functions.labels import map_label
from climatally.functions.markers import climate_type, is_marked
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table

# A sketch keeps the 2^14 smallest hashes. Distinct counts are exact up to that size and have a
# standard error of 0.8% above it.
_SKETCH_BITS = 14
_GRAINS = {0b00: "country_year", 0b01: "country", 0b10: "year", 0b11: "all"}
_DISTINCT_COUNT_COLUMNS = {
    "agreement_count": "agreement_number",
    "partner_count": "agreement_partner",
}

# A quantile's rank error is at most 1 / _QUANTILE_ACCURACY of the payment count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_nok": 0.5, "p90_nok": 0.9, "p99_nok": 0.99}


def approx_agreement_counts(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Estimate distinct counts of climate aid agreements and partners by country, year and overall.

    Payments are first pre-aggregated per agreement with a hash aggregate, because Spark falls back
    to sort-based aggregation for sketches with many groups. Sketches are then built once per
    country and year, and merged for the coarser grains. A theta sketch depends only on the set of
    values, so duplicates and row order do not affect the estimates.
    """
    keys = ["recipient_country", "year"]
    sketches = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy) & is_marked())
        .groupBy(
            *keys,
            *(
                _hash_for_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            *(
                theta_sketch_agg(name, _SKETCH_BITS).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )
    estimates = sketches.cube(*keys).agg(
        map_label(grouping_id(), _GRAINS).alias("grain"),
        F.sum("row_count").alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return estimates.select("grain", *keys, "row_count", *_DISTINCT_COUNT_COLUMNS)


def approx_payment_quantiles(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Estimate p50, p90 and p99 payment amounts by year and climate type, excluding repayments."""
    quantiles = percentile_approx(
        "disbursed_nok", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy) & (col("disbursed_nok") > 0))
        .groupBy("year", climate_type().alias("climate_aid_type"))
        .agg(
            count("*").alias("payment_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that empty strings, which sketches ignore, are still counted."""
    return when(isnotnull(column), xxhash64(column))
