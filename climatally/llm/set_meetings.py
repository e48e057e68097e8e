"""Partition a set-similarity self-join into tasks of bounded size.

Two sets are candidates if they share a prefix shingle that passes the size and position filters.
This is decided from ids and set statistics alone, without materialising any pairs. The candidates
for a shingle form a block, keyed by their minimum set id (the `venue` column). Near-duplicates
share most of their shingles and so fall into few blocks, and no set has more blocks than prefix
shingles. Full sets are joined in only after blocking, and each is shuffled only to blocks in which
it has a candidate.

An oversized block is split into partitions, which are compared pairwise. Each partition pair is one
small task, joined by `set_skipping`. It emits a spanning forest and link counts, never set pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from climatally.llm.arrays import lengths_to_offsets, row_sums, span_indices
from climatally.llm.components import connected_components
from climatally.llm.set_skipping import TokenSets, find_similar_sets
from climatally.llm.shingles import SimilarityConfig
from climatally.operators.joins import lookup
from climatally.sources.scratch import Store

# Within a block, sets known to be connected may share a component group (the `camp` column).
# This sentinel group holds all remaining sets.
_MIXED_COMPONENT = -1


class SetJoin:
    """Self-join of materialised `sets (set_id, copies, size, shingles)`, shingles rarest first.

    Both join modes return rows of `set_id, root, links`, one for each partition pair in which a
    set has a match. The root is the minimum set id it is connected to within that partition pair.
    """

    def __init__(
        self, sets: DataFrame, similarity: SimilarityConfig, store: Store
    ) -> None:
        self._sets = sets
        self._similarity = similarity
        self._store = store

    def every_link(self) -> DataFrame:
        """Return rows whose `links` sum to each set's match count, including duplicates.

        A pair is counted in the lowest block that contains both sets. All partitions of a block
        must be compared, so the cost is quadratic in the size of a near-duplicate cluster.
        """
        set_window = Window.partitionBy("set_id").orderBy("venue")
        earlier_blocks = collect_list("venue").over(
            set_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        members = self._dealt(self._attendance()).withColumn("earlier", earlier_blocks)
        return self._meet(_assign_all_partitions(members))

    def connecting_links(self) -> DataFrame:
        """Return links with the same components as `every_link`, skipping redundant comparisons.

        When many sets share the same lowest block, its partitions are first compared along a tree.
        Sets found to be connected need not be compared again, so a huge cluster has linear cost.
        """
        memberships = self._attendance()
        min_blocks = memberships.groupBy("set_id", "size", "camp").agg(
            F.min("venue").alias("venue")
        )
        oversized = self._dealt(self._store(min_blocks)).filter("parts > 1")
        if oversized.isEmpty():
            return self._meet(_assign_all_partitions(self._dealt(memberships)))
        tree_links = self._meet(_assign_tree_partitions(oversized))
        unresolved = self._store(self._encamped(memberships, tree_links))
        if unresolved.isEmpty():
            return tree_links
        return tree_links.union(
            self._meet(_assign_all_partitions(self._dealt(unresolved)))
        )

    def roots(self, links: DataFrame) -> DataFrame:
        """Return `set_id, root` (the component's minimum id) for every linked non-root set."""
        forest = links.filter("set_id > root").selectExpr(
            "set_id as node", "root as parent"
        )
        return connected_components(forest, self._store).toDF("set_id", "root")

    def _attendance(self) -> DataFrame:
        """Return `set_id, size, venue, camp` for each block in which a set has a candidate."""
        entries = self._store(_build_prefix_entries(self._sets, self._similarity))
        blocks = self._store(_assign_candidate_blocks(entries))
        memberships = lookup(entries, blocks, ["shingle", "size", "reach"], "inner")
        default_group = lit(_MIXED_COMPONENT).cast("long").alias("camp")
        return self._store(
            memberships.select("set_id", "size", "venue", default_group).distinct()
        )

    def _encamped(self, memberships: DataFrame, links: DataFrame) -> DataFrame:
        """Drop single-component blocks, and give each large component in the rest its own group."""
        rooted = memberships.join(self.roots(links), "set_id", "left")
        rooted = self._store(
            rooted.withColumn("root", coalesce("root", "set_id")).drop("camp")
        )
        components = self._store(
            rooted.groupBy("venue", "root").agg(self._parts_needed())
        )
        unresolved_blocks = (
            components.groupBy("venue").count().filter("count > 1").select("venue")
        )
        groups = components.filter("needed > 1").select(
            "venue", "root", col("root").alias("camp")
        )
        unresolved = self._store(
            lookup(rooted, self._store(unresolved_blocks), ["venue"], "semi")
        )
        return lookup(unresolved, groups, ["venue", "root"], "left").fillna(
            {"camp": _MIXED_COMPONENT}
        )

    def _parts_needed(self) -> Column:
        by_count = count("*") / self._similarity.part_sets
        by_size = F.sum("size") / self._similarity.part_shingles
        return ceil(greatest(by_count, by_size)).alias("needed")

    def _dealt(self, memberships: DataFrame) -> DataFrame:
        """Add each member's `part`, its block's `parts` count, and its group's partition range."""
        block_window = Window.partitionBy("venue")
        groups = memberships.groupBy("venue", "camp").agg(self._parts_needed())
        groups = groups.withColumns(
            {
                "first_part": F.sum("needed").over(block_window.orderBy("camp"))
                - col("needed"),
                "parts": F.sum("needed").over(block_window),
            }
        )
        partition_ranges = self._store(groups.filter("parts > 1"))
        members = lookup(memberships, partition_ranges, ["venue", "camp"], "left")
        part = col("first_part") + pmod(xxhash64("set_id"), col("needed"))
        return members.fillna({"needed": 1, "first_part": 0, "parts": 1}).withColumns(
            {"part": part, "earlier": array().cast("array<long>")}
        )

    def _meet(self, assignments: DataFrame) -> DataFrame:
        """Compare each assigned set with partitions `first_met` through `last_met` of its block."""
        part, other_part = col("part"), col("met")
        pair_keys = [
            least(part, other_part).alias("host"),
            greatest(part, other_part).alias("guest"),
        ]
        threshold = Fraction(self._similarity.percent, 100)
        return self._store(
            self._sets.join(assignments.drop("size").hint("merge"), "set_id")
            .withColumn("met", explode(sequence("first_met", "last_met")))
            .select(
                "venue",
                *pair_keys,
                (part > other_part).alias("is_guest"),
                "earlier",
                *self._sets.columns,
            )
            .groupBy("venue", "host", "guest")
            .applyInArrow(
                lambda sets: _solve(sets, threshold),
                "set_id long, root long, links long",
            )
        )


def _build_prefix_entries(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's prefix shingles: those that can be the first shared with a matching set.

    `reach` is the maximum size of such a match. It decreases with the shingle's position, since
    fewer shingles are left to overlap.
    """
    percent = similarity.percent
    n_listed = F.size("shingles")
    min_overlap = floor((percent * col("size") + 99) / 100).cast("int")
    prefix = F.slice("shingles", 1, n_listed - min_overlap + 1)
    max_match_size = f"bigint(listed - place) * {100 + percent} div {percent} - size"
    return (
        sets.select("set_id", "size", n_listed.alias("listed"), prefix.alias("prefix"))
        .select(
            "set_id", "size", "listed", posexplode("prefix").alias("place", "shingle")
        )
        .selectExpr("shingle", "set_id", "size", f"{max_match_size} as reach")
    )


def _assign_candidate_blocks(entries: DataFrame) -> DataFrame:
    """Return `shingle, size, reach, venue` for the prefix entries that have a candidate.

    Two entries are candidates if each one's `reach` is at least the other's `size`. When sorted by
    `least(size, reach)`, the earlier of two candidates always has a size within both its own reach
    and the later one's, so a running maximum and a running minimum find them all. Identical entries
    are aggregated before the shuffle, which keeps even the hottest shingle's window small.
    """
    size = col("size")
    max_match_size = col("reach")
    entry_groups = entries.groupBy("shingle", size, max_match_size)
    entry_groups = entry_groups.agg(
        count("*").alias("holders"), F.min("set_id").alias("lowest")
    )
    sort_keys = [least(size, max_match_size), size, max_match_size]
    shingle_window = Window.partitionBy("shingle")
    preceding, following = (
        shingle_window.orderBy(keys).rowsBetween(Window.unboundedPreceding, -1)
        for keys in (sort_keys, [key.desc() for key in sort_keys])
    )
    size_limit = when(size <= max_match_size, max_match_size)
    min_other_size = when(col("holders") > 1, size).otherwise(
        F.min(size).over(following)
    )
    has_candidate = (F.max(size_limit).over(preceding) >= size) | (
        min_other_size <= size_limit
    )
    return (
        entry_groups.withColumn("has_candidate", has_candidate)
        .filter("has_candidate")
        .select(
            "shingle",
            size,
            max_match_size,
            F.min("lowest").over(shingle_window).alias("venue"),
        )
    )


def _assign_all_partitions(members: DataFrame) -> DataFrame:
    """Pair each member with all partitions of its block, except its own connected group's."""
    first_part = col("first_part")
    n_skipped = when(col("camp") == _MIXED_COMPONENT, 0).otherwise(col("needed"))
    ranges = ((lit(0), first_part - 1), (first_part + n_skipped, col("parts") - 1))
    range_structs = (
        struct(first.alias("first_met"), last.alias("last_met"))
        for first, last in ranges
    )
    return members.select("*", inline(array(*range_structs))).filter(
        "first_met <= last_met"
    )


def _assign_tree_partitions(members: DataFrame) -> DataFrame:
    """Pair each member with its own partition and that partition's neighbours in a binary tree."""
    part = col("part")
    neighbours = array(part, floor((part - 1) / 2), 2 * part + 1, 2 * part + 2)
    return (
        members.withColumn("first_met", explode(neighbours))
        .filter("first_met between 0 and parts - 1")
        .withColumn("last_met", col("first_met"))
    )


def _solve(partition_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Probe the indexed `host` partition with the `guest` partition, or self-join if they match."""
    members = partition_pair.sort_by(
        [(name, "ascending") for name in ("is_guest", "size", "set_id")]
    )
    set_ids, copies, sizes = (
        members[name].to_numpy() for name in ("set_id", "copies", "size")
    )
    shingles, earlier_blocks = (
        members[name].combine_chunks() for name in ("shingles", "earlier")
    )
    tokens = shingles.flatten().dictionary_encode().indices.to_numpy()
    token_offsets = lengths_to_offsets(shingles.value_lengths().to_numpy())
    block_ids = earlier_blocks.flatten().to_numpy()
    n_blocks = earlier_blocks.value_lengths().to_numpy()
    block_offsets = lengths_to_offsets(n_blocks)

    def slice_sets(start: int, end: int) -> TokenSets:
        offsets = token_offsets[start : end + 1]
        return TokenSets(
            tokens[offsets[0] : offsets[-1]], offsets - offsets[0], sizes[start:end]
        )

    def drop_already_counted(member: int, others: np.ndarray) -> np.ndarray:
        member_blocks = block_ids[block_offsets[member] : block_offsets[member + 1]]
        is_shared = np.isin(
            block_ids[span_indices(block_offsets[others], n_blocks[others])],
            member_blocks,
        )
        return others[row_sums(is_shared, lengths_to_offsets(n_blocks[others])) == 0]

    n_indexed = len(members) - pc.sum(members["is_guest"]).as_py()
    first_probe = 0 if members["host"][0] == members["guest"][0] else n_indexed
    probes = slice_sets(first_probe, len(members))
    indexed = slice_sets(0, n_indexed)
    roots = set_ids.copy()
    link_counts = np.zeros(len(members), np.int64)
    for probe_offset, matches in find_similar_sets(probes, indexed, threshold):
        probe = first_probe + probe_offset
        matches = matches[matches < probe]
        if n_blocks[probe]:
            matches = drop_already_counted(probe, matches)
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        linked_roots = np.append(roots[matches], roots[probe])
        if linked_roots.min() < linked_roots.max():
            roots[np.isin(roots, linked_roots[linked_roots > linked_roots.min()])] = (
                linked_roots.min()
            )
    return pa.table({"set_id": set_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
