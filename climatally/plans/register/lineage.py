"""The agreement hierarchy, where a parent is either a framework or an earlier phase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from climatally.functions import scopes
from climatally.functions.markers import climate_aid_mnok, net_mnok
from climatally.functions.sums import or_zero
from climatally.operators.hierarchy import sum_descendants, trace_roots
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table


def agreement_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each agreement through its frameworks and earlier phases to its root agreement.

    `status` flags data quality issues in the register: 'broken' if the chain references a missing
    parent, and 'cycle' if it runs into a cycle.
    """
    return trace_roots(_links(spark, source)).select(
        col("node").alias("agreement_number"),
        col("root").alias("root_agreement"),
        col("depth").cast("int"),
        "status",
    )


def framework_climate_rollup(
    spark: SparkSession, source: Source, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Roll up aid payments to each framework, including all its sub-agreements and their phases.

    A payment contributes to every ancestor framework. Null amounts are treated as 0.
    """
    aggregations = {
        "payment_count": count("*"),
        "net_mnok": F.sum(net_mnok()),
        "climate_mnok": F.sum(climate_aid_mnok(policy)),
    }
    payments = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy))
        .groupBy(col("agreement_number").alias("node"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    node_measures = {
        "member_count": lit(1),
        **{name: or_zero(name) for name in aggregations},
    }
    nodes = (
        _links(spark, source).join(payments, "node", "left").withColumns(node_measures)
    )
    return (
        sum_descendants(nodes, list(node_measures))
        .filter(col("type_of_agreement") == policy.framework_type)
        .select(col("node").alias("framework_number"), *node_measures)
    )


def _links(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "agreements").select(
        col("agreement_number").alias("node"),
        col("parent_agreement").alias("parent"),
        "type_of_agreement",
    )
