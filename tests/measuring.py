"""Helpers for inspecting physical plans and their execution metrics."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def find_plan_nodes(plan: JavaObject, prefix: str) -> list[JavaObject]:
    """Return the nodes whose names start with `prefix`. Adaptive (AQE) plans are not supported."""
    children = plan.children()
    child_matches = [
        node
        for n in range(children.size())
        for node in find_plan_nodes(children.apply(n), prefix)
    ]
    return (
        [plan, *child_matches] if plan.nodeName().startswith(prefix) else child_matches
    )


def measure_shuffles(df: DataFrame) -> Iterator[tuple[list[str], int]]:
    """Execute the query and yield the column names and row count of each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    for node in find_plan_nodes(execution.executedPlan(), "Exchange"):
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        yield list(node.schema().fieldNames()), records_written


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the rows written by shuffles that include `column`."""
    return sum(
        records_written
        for columns, records_written in measure_shuffles(df)
        if column in columns
    )
