"""Operators on hierarchies stored as edges from each `node` to at most one `parent`.

A hierarchy may have any depth, reference missing parents or contain cycles. Both operators use
pointer doubling: each iteration doubles the distance covered, so a chain of n edges takes about
log2(n) iterations. Most nodes are leaves and need only their parent's result, so only non-leaf
nodes are iterated over. Each iteration holds one row per non-leaf node and is checkpointed.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from climatally.functions.sums import or_zero
from climatally.operators.joins import estimate_size_bytes, lookup
from climatally.sources.tables import store_table
from climatally.workspace import materialise, resolve_output_folder

COMPLETE = "complete"
BROKEN = "broken"
CYCLE = "cycle"

_PASSES_PER_WRITE = 8


def trace_roots(edges: DataFrame) -> DataFrame:
    """Return each node's `root`, its `depth` below that root, and a `status`.

    The status is `COMPLETE` if the root has no parent, and `BROKEN` if its parent is not a known
    node. Nodes on or leading into a cycle have the status `CYCLE`, and a null root and depth.
    """
    paths = _initial_paths(_non_leaf_links(edges))
    prev_unresolved_count = None
    for iteration in count(1):
        unresolved_count, size_bytes = paths.select(
            count_if(_is_unresolved()), estimate_size_bytes(paths)
        ).first()
        # Each iteration resolves the topmost unresolved node of every chain, so if the count stops
        # falling, only cycles and the chains that lead into them remain.
        if unresolved_count in (0, prev_unresolved_count):
            break
        paths = _truncate_lineage(_extend_paths(paths, paths, size_bytes), iteration)
        prev_unresolved_count = unresolved_count

    return _extend_paths(_initial_paths(edges), paths, size_bytes).select(
        "node",
        when(~_is_unresolved(), col("root")).alias("root"),
        when(~_is_unresolved(), col("depth")).alias("depth"),
        coalesce("status", lit(CYCLE)).alias("status"),
    )


def sum_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each node's `measures` with their sums over its descendants.

    `nodes` holds the edges and each node's own values, which must be non-null. A descendant is any
    other node with a path to this one; it counts once, even on a cycle. Sums are propagated up the
    hierarchy, which avoids building the transitive closure, whose size is quadratic in the depth.
    """
    nodes = materialise(nodes)
    sums = _sum_children_by_parent(nodes.filter(isnotnull("parent")), measures)
    joined = nodes.drop(*measures).join(sums, "node", "left")
    return joined.withColumns({name: or_zero(name) for name in measures})


def _sum_children_by_parent(children: DataFrame, measures: Sequence[str]) -> DataFrame:
    non_leaf_edges = _non_leaf_links(children)
    jump_tables, cycle_jumps = _build_jump_tables(non_leaf_edges)

    descendant_sums = child_sums = _sum_by(
        children, col("parent").alias("node"), measures
    )
    for jump_table in jump_tables:
        # The sums cover descendants 1 to n levels down; propagating n levels up adds n + 1 to 2n.
        target_node = explode(array("node", "parent")).alias("node")
        propagated = descendant_sums.join(jump_table, "node", "left").select(
            target_node, *measures
        )
        descendant_sums = _sum_by(
            propagated.filter(isnotnull("node")), "node", measures
        )
    if cycle_jumps is None:
        return descendant_sums

    # The descendants of a cycle node are all nodes on or leading into the cycle, except itself.
    cycles = _label_cycles(non_leaf_edges, cycle_jumps)
    incoming_sums = _sum_by(
        child_sums.join(cycle_jumps, "node"), col("parent").alias("node"), measures
    )
    cycle_totals = _sum_by(incoming_sums.join(cycles, "node"), "cycle", measures)
    cycle_totals = materialise(
        cycle_totals.toDF("cycle", *(f"cycle_{name}" for name in measures))
    )
    cycle_node_sums = lookup(
        cycles.join(children, "node"), cycle_totals, ["cycle"], "inner"
    ).select(
        "node", *((col(f"cycle_{name}") - col(name)).alias(name) for name in measures)
    )
    return descendant_sums.join(cycles, "node", "left_anti").unionByName(
        cycle_node_sums
    )


def _truncate_lineage(df: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage after an iteration.

    A checkpoint retains Spark's size estimate, which every self-join squares until the number is
    too large to compute. Periodically writing to a table resets the estimate.
    """
    if iteration % _PASSES_PER_WRITE:
        return materialise(df)
    return store_table(df, resolve_output_folder(df.sparkSession, None))


def _non_leaf_links(edges: DataFrame) -> DataFrame:
    parents = edges.select(col("parent").alias("node")).distinct()
    return materialise(
        edges.join(parents, "node", "left_semi").select("node", "parent")
    )


def _initial_paths(edges: DataFrame) -> DataFrame:
    """Build zero-length paths. `root` is the highest ancestor so far, and `parent` its parent."""
    return edges.select(
        "node",
        col("node").alias("root"),
        lit(0).cast("long").alias("depth"),
        "parent",
        when(isnull("parent"), COMPLETE).alias("status"),
    )


def _is_unresolved() -> Column:
    return isnull("status")


def _extend_paths(
    paths: DataFrame, known_paths: DataFrame, known_paths_bytes: int
) -> DataFrame:
    """Extend each unresolved path with the known path that starts at its `parent`."""
    parent_paths = known_paths.toDF(
        "parent", "next_root", "next_depth", "next_parent", "next_status"
    )
    has_match = isnotnull("next_root")
    # Resolved paths have a null parent. That null is a hot key, so those rows are not shuffled.
    return lookup(paths, parent_paths, ["parent"], "left", known_paths_bytes).select(
        "node",
        coalesce("next_root", "root").alias("root"),
        (col("depth") + when(has_match, col("next_depth") + 1).otherwise(0)).alias(
            "depth"
        ),
        col("next_parent").alias("parent"),
        coalesce("status", when(has_match, col("next_status")).otherwise(BROKEN)).alias(
            "status"
        ),
    )


def _sum_by(df: DataFrame, key: Column | str, measures: Sequence[str]) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in measures))


def _build_jump_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Build tables of each node's ancestor 1, 2, 4, ... levels up, covering the longest chain.

    The set of target nodes shrinks as the jumps get longer, until only cycle nodes remain. The
    second return value is that final jump table, or None if there are no cycles.
    """
    jump_tables = []
    jump_table = edges
    prev_target_count = None
    for iteration in count(1):
        target_count, size_bytes = jump_table.select(
            count_distinct("parent"), estimate_size_bytes(jump_table)
        ).first()
        if target_count == 0:
            return jump_tables, None
        if target_count == prev_target_count:
            return jump_tables[:-1], jump_table
        jump_tables.append(jump_table)
        doubled = lookup(
            jump_table,
            jump_table.toDF("parent", "next_parent"),
            ["parent"],
            "inner",
            size_bytes,
        )
        jump_table = _truncate_lineage(
            doubled.select("node", col("next_parent").alias("parent")), iteration
        )
        prev_target_count = target_count


def _label_cycles(edges: DataFrame, cycle_jumps: DataFrame) -> DataFrame:
    """Return the nodes on cycles, each labelled with its cycle's minimum node id as `cycle`."""
    cycle_nodes = cycle_jumps.select(col("parent").alias("node")).distinct()
    labels = edges.join(cycle_nodes, "node").withColumn(
        "cycle", least("node", "parent")
    )
    for iteration in count(1):
        parent_labels = labels.select("node", "parent", "cycle").toDF(
            "parent", "next_parent", "next_cycle"
        )
        updated_labels = labels.join(parent_labels, "parent").select(
            "node",
            col("next_parent").alias("parent"),
            least("cycle", "next_cycle").alias("cycle"),
            (col("next_cycle") < col("cycle")).alias("renamed"),
        )
        labels = _truncate_lineage(updated_labels, iteration)
        if not labels.select(bool_or("renamed")).first()[0]:
            return labels.select("node", "cycle")
