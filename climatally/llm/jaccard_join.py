"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Identical shingle sets are deduplicated, so duplicate documents add no further cost.
2. A set with too many unique shingles cannot reach the threshold with any other. Counting just
   a slice of the hash range is enough to prune most sets. The rest are candidates.
3. The candidates' shingles are ordered rarest first, so that boilerplate stays out of the prefixes.
4. `set_meetings` partitions the join into bounded tasks, and `set_skipping` solves each by skipping
   blocks of posting lists and by deriving a set's matches from those of a similar set.
5. The tasks' spanning forests are merged into connected components.

No step samples or truncates: every link is found, barring a collision of 64-bit shingle hashes.

Edge cases: a null text, or one without words, has an empty set and no links. Long texts are
processed in full. Duplicate rows each get an output row and link with each other, and the
similarity threshold is inclusive. A component's id is null only if all its ids are null. An empty
table returns no rows. Other columns may have any name.
"""

from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from climatally.llm.corpus import (
    id_column,
    text_key,
    text_column,
    deduplicate_by_decisions,
    wrap_rows,
)
from climatally.llm.set_meetings import SetJoin
from climatally.llm.shingles import SimilarityConfig, compute_shingle_sets
from climatally.llm.tasks import Batches, map_batches, slice_batches
from climatally.operators.joins import lookup
from climatally.operators.membership import semi_join
from climatally.sources.scratch import Store, scratch_tables, stored

_ROW_KEY = ["doc_id", "text_key"]
# Hash slice size, as a multiple of the largest fraction of unique shingles a linked set can have.
_SLICE_MARGIN = Fraction(3, 2)


def link_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Assign each row of `docs (doc_id, text)` to a component of near-duplicates, returning:

    doc_id, text_key   the row key
    n_shingles         the size of its shingle set
    component_id       the smallest doc_id in its connected component, including its own
    is_first           whether this row is that document
    n_links            with `count_links`, the number of other rows linked to it

    Counting links also compares near-duplicates that are already known to be connected, which
    takes quadratic time in the size of a very large group.
    """
    texts = docs.select(id_column(), text_key(), text_column())
    with scratch_tables(docs.sparkSession) as store:
        hash_fraction = _SLICE_MARGIN * (100 - similarity.percent) / 100
        summaries = store(
            _summarise_shingle_sets(texts, similarity.width, hash_fraction)
        )
        sets = store(_deduplicate_sets(summaries))
        candidates = store(_select_candidate_sets(summaries, sets, similarity))
        full_sets = _build_full_sets(texts, candidates, similarity, store)
        set_join = SetJoin(
            store(_order_shared_shingles_by_frequency(full_sets, similarity, store)),
            similarity,
            store,
        )
        matches = set_join.every_link() if count_links else set_join.connecting_links()
        result = _join_components_to_rows(
            summaries, _get_linked_sets(sets, matches, set_join.roots(matches)), store
        )
        return stored(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates from `docs`, keeping one row with the smallest id per component."""
    components = link_documents(docs, similarity).filter("n_shingles > 0")
    decisions = components.withColumnRenamed("is_first", "kept")
    return deduplicate_by_decisions(wrap_rows(docs, id_column(), text_key()), decisions)


def _summarise_shingle_sets(
    texts: DataFrame, width: int, hash_fraction: Fraction
) -> DataFrame:
    """Return each row's set size, digest, and shingles in the lowest `hash_fraction` of hashes."""
    max_hash = int(min(hash_fraction, 1) * (2**64 - 1)) - 2**63

    def summarise_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = compute_shingle_sets(batch["text"], width)
            sliced_sets = [
                shingles[: shingles.searchsorted(max_hash, "right")]
                for shingles in sets
            ]
            summary_cols = {
                "size": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "shingles": pa.array(sliced_sets, pa.list_(pa.int64())),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _ROW_KEY} | summary_cols
            )

    schema = (
        "doc_id long, text_key long, size long, digest binary, shingles array<long>"
    )
    summaries = map_batches(texts, summarise_batches, schema)
    return summaries.withColumn("row_no", monotonically_increasing_id())


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, using its `first` row's number as the set id."""
    first_row = F.min(struct(isnull("doc_id").alias("lacks_id"), *_ROW_KEY, "row_no"))
    sets = summaries.filter("size > 0").groupBy("digest", "size")
    sets = sets.agg(first_row.alias("first"), count("*").alias("copies"))
    return sets.withColumn("set_id", col("first.row_no"))


def _select_candidate_sets(
    summaries: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that could still link after excluding their unique shingles in the slice."""
    sliced_sets = summaries.select(col("row_no").alias("set_id"), "shingles")
    shingle_counts = (
        lookup(sliced_sets, sets.select("set_id"), ["set_id"], "semi")
        .select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("set_id")
        .agg(count("*").alias("own"))
    )
    max_overlap = col("size") - coalesce("own", lit(0))
    is_candidate = similarity.could_link(max_overlap, col("size"))
    candidates = sets.join(unique_counts, "set_id", "left").filter(is_candidate)
    return candidates.select("first.doc_id", "first.text_key", "set_id", "copies")


def _build_full_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Re-read each candidate's text and return its set_id, copies, size and all its shingles."""
    candidate_texts = semi_join(texts, candidates, _ROW_KEY).dropDuplicates(_ROW_KEY)
    full_sets = store(
        _summarise_shingle_sets(candidate_texts, similarity.width, Fraction(1))
    )
    sets_with_ids = lookup(full_sets, candidates, _ROW_KEY, "inner")
    return sets_with_ids.select("set_id", "copies", "size", "shingles")


def _order_shared_shingles_by_frequency(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Keep each set's shared shingles, rarest first, and drop sets with too few to link."""
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    shared_shingles = store(postings.groupBy("shingle").count().filter("count > 1"))
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    return (
        lookup(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("set_id")
        .agg(sorted_shingles.alias("shingles"))
        .join(sets.drop("shingles"), "set_id")
        .filter(similarity.could_link(size("shingles"), col("size")))
    )


def _get_linked_sets(
    sets: DataFrame, matches: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the sets that have a duplicate or a match, with the `root` of their component."""
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    return (
        sets.join(link_counts.join(roots, "set_id", "left"), "set_id", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter("n_links > 0")
        .select("digest", "first", "n_links", coalesce("root", "set_id").alias("root"))
    )


def _join_components_to_rows(
    summaries: DataFrame, linked_sets: DataFrame, store: Store
) -> DataFrame:
    """Join each set's link count and component back to the document rows."""
    linked_sets = store(linked_sets)
    first_rows = store(linked_sets.groupBy("root").agg(F.min("first").alias("first")))
    set_components = store(
        lookup(linked_sets.drop("first"), first_rows, ["root"], "inner")
    )
    row_key = struct(*_ROW_KEY)
    first_key = struct("first.doc_id", "first.text_key")
    first_key = when(isnull("root"), row_key).otherwise(first_key)
    return lookup(
        summaries.drop("shingles"), set_components, ["digest"], "left"
    ).select(
        *_ROW_KEY,
        col("size").alias("n_shingles"),
        first_key["doc_id"].alias("component_id"),
        first_key.eqNullSafe(row_key).alias("is_first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
