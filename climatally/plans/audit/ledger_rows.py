"""Row-level ledger audits: rule violations, scope exclusions, null amounts and duplicates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    split,
)

from climatally.functions import scopes
from climatally.functions.labels import concat_matching_labels, first_matching_label
from climatally.functions.markers import (
    MARKERS,
    NOK_PER_MNOK,
    climate_aid_mnok,
    climate_type,
    gross_mnok,
    is_marked,
    net_mnok,
)
from climatally.functions.numbers import percent
from climatally.functions.sums import sum_ignoring_nulls, or_zero
from climatally.operators.exact_sums import exact_sums
from climatally.operators.membership import add_membership_flags
from climatally.policy import (
    KNOWN_FLOWS,
    MAIN_OBJECTIVE,
    NO_OBJECTIVE,
    STANDARD_POLICY,
    Policy,
)
from climatally.sources.tables import Source, read_table, store_table
from climatally.workspace import run_concurrently, materialise, resolve_output_folder

_UNIT_TOLERANCE_NOK = 1


def ledger_quality_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate the ledger against ten rules, write failing rows and count them by year and rule.

    Each written row lists its violations in `broken_rules`. Three rules depend on other rows or
    tables, so their violating keys are computed first from the key columns alone. A full ledger
    row is shuffled only if a key set is too large to broadcast and the row is a likely match.
    """
    ledger = read_table(spark, source, "aid_ledger")
    agreements = read_table(spark, source, "agreements")
    recipients = read_table(spark, source, "recipients")
    key_checks = {
        "unregistered_agreement": lambda: _find_orphan_keys(
            ledger, agreements, "agreement_number"
        ),
        "unknown_recipient": lambda: _find_orphan_keys(
            ledger, recipients, "recipient_country"
        ),
        "repeated_entry": lambda: _find_duplicate_ids(ledger),
    }
    flagged = add_membership_flags(
        ledger, dict(zip(key_checks, run_concurrently(spark, key_checks.values())))
    )

    rules = {**_single_row_rules(), **{rule: col(rule) for rule in key_checks}}
    failing_rows = store_table(
        flagged.filter(reduce(or_, rules.values())).select(
            *ledger.columns, concat_matching_labels(rules).alias("broken_rules")
        ),
        f"{resolve_output_folder(spark, out_dir)}/failing_rows",
    )

    violations = failing_rows.select(
        "year",
        explode(split("broken_rules", ",")).alias("rule_name"),
        lit(1).alias("failed_count"),
    )
    row_counts = (
        ledger.groupBy("year")
        .agg(count("*").alias("row_count"))
        .withColumn("rule_name", explode(lit(list(rules))))
    )
    return (
        row_counts.unionByName(violations, allowMissingColumns=True)
        .groupBy("year", "rule_name")
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in ("row_count", "failed_count")
            )
        )
    )


def scope_exclusion_waterfall(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Summarise all ledger rows by year and first reason for exclusion from climate finance.

    Rows that match no exclusion get the outcome `counted`.
    """
    is_flow_in_scope = coalesce(scopes.oda_or_fund_flow(policy), lit(False))
    exclusion_reason = first_matching_label(
        {
            "no_year": isnull("year"),
            f"before_{policy.first_year}": ~scopes.in_period(policy),
            "other_flow": ~is_flow_in_scope,
            "no_agreement_type": isnull("type_of_agreement"),
            "framework": ~scopes.not_framework(policy),
            "no_agreement_number": isnull("agreement_number"),
            "climate_fund_capital": ~scopes.not_climate_capital(policy),
            "unmarked": ~is_marked(),
        }
    )
    return (
        read_table(spark, source, "aid_ledger")
        .groupBy("year", exclusion_reason.otherwise("counted").alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            sum_ignoring_nulls(gross_mnok()).alias("gross_mnok"),
        )
    )


def missing_amount_trace(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List the entries whose null amount propagates to a yearly net or gross sum.

    Total rows treat null cells as 0, so a single such entry silently understates the yearly total.
    """
    null_conditions = {
        "net": scopes.aid(policy) & net_mnok().isNull(),
        "gross": scopes.finance(policy) & isnull("amounts_extended_1000_nok"),
    }
    entries = (
        read_table(spark, source, "aid_ledger")
        .filter(null_conditions["net"] | null_conditions["gross"])
        .select(
            "entry_id",
            explode(split(concat_matching_labels(null_conditions), ",")).alias(
                "measure"
            ),
            "year",
            "agreement_number",
            "extending_agency",
            climate_type().alias("climate_aid_type"),
        )
    )
    return entries.groupBy(*entries.columns).agg(count("*").alias("copies"))


def repeated_entry_impact(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Measure how much of each year's earmarked climate aid comes from entries booked again.

    The tables count every row, copies included. Only marked rows are looked at, and missing amounts
    count as 0.
    """
    occurrences = col("count")
    aid = col("aid_mnok")
    entries = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy) & is_marked())
        .groupBy(
            "entry_id", "year", or_zero(climate_aid_mnok(policy)).alias("aid_mnok")
        )
        .count()
    )
    counts = {"row_count": occurrences, "extra_rows": occurrences - 1}
    amounts = {
        "climate_mnok": aid * occurrences,
        "overcounted_mnok": aid * (occurrences - 1),
    }
    return exact_sums(
        entries, ["year"], counts | amounts, divisors=["climate_mnok"]
    ).select(
        "year",
        *(col(name).cast("long") for name in counts),
        *amounts,
        percent("overcounted_mnok", "climate_mnok").alias("overcounted_pct"),
    )


def _single_row_rules() -> dict[str, Column]:
    """Return the violation predicate for each row-level rule. A null result counts as a pass."""
    flow = col("type_of_flow")
    nok = col("disbursed_nok")
    markers = MARKERS.values()
    return {
        "no_year": isnull("year"),
        "no_agreement_type": isnull("type_of_agreement"),
        "no_agreement_number": isnull("agreement_number"),
        "unknown_flow": flow.isNull() | ~flow.isin(*KNOWN_FLOWS),
        "bad_marker": (least(*markers) < NO_OBJECTIVE)
        | (greatest(*markers) > MAIN_OBJECTIVE),
        "missing_amount": nok.isNull() | net_mnok().isNull() | gross_mnok().isNull(),
        "unit_mismatch": F.abs(nok - net_mnok() * NOK_PER_MNOK) > _UNIT_TOLERANCE_NOK,
    }


def _find_orphan_keys(
    ledger: DataFrame, reference_table: DataFrame, key: str
) -> DataFrame:
    ledger_keys = ledger.select(key).dropna().distinct()
    return materialise(ledger_keys.join(reference_table, key, "left_anti"))


def _find_duplicate_ids(ledger: DataFrame) -> DataFrame:
    id_counts = ledger.select("entry_id").dropna().groupBy("entry_id").count()
    return materialise(id_counts.filter("count > 1").select("entry_id"))
