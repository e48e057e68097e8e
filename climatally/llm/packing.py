"""Sum-of-squares bin packing of tokenised documents into training sequences.

Let N(g) be the number of open sequences with room for g more tokens. Each piece is placed to
minimise the sum of N(g)^2, which fills sequences exactly when possible and otherwise keeps many gap
sizes available (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). Since all
pieces are known up front, the longest are placed first and a sequence is opened only when no gap
fits. Pieces are hash-partitioned into pools of bounded size, which are packed in parallel.

Edge cases: a null or empty text produces one piece containing the end token. Long texts are split
without losing tokens. Duplicate rows and null ids are packed normally. Ties go to the smaller gap.
Empty input returns no pieces. Other document columns are ignored.
"""

import math
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from climatally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    element_row_indices,
    span_indices,
)
from climatally.llm.corpus import id_column, text_column, wrap_rows
from climatally.llm.tasks import Batches, map_batches, prepare_workers, slice_batches
from climatally.llm.tokenizer import Encoding
from climatally.sources.scratch import stored

SEQUENCE_TOKENS = 1024
POOL_PIECES = 20_000


def split_into_pieces(
    docs: DataFrame, encoding: Encoding, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise documents into rows of doc_id, piece, start, length and `ids` (little-endian uint32).

    Only documents longer than `capacity` are split. The first piece holds the remainder, so every
    later piece fills a sequence.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(id_column(), text_column()),
        partial(_tokenize_and_split, encoding, capacity),
        schema,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`."""
    keyed_df = stored(
        wrap_rows(
            pieces.drop("sequence_id", "offset"),
            col("length").cast("long").alias("length"),
            monotonically_increasing_id().alias("sequence_id"),
            lit(0).cast("long").alias("offset"),
        )
    )
    is_full = col("length").eqNullSafe(capacity)
    num_pools = math.ceil(keyed_df.filter(~is_full).count() / pool_pieces) or 1
    prepare_workers(pieces.sparkSession)
    pools = keyed_df.filter(~is_full).groupBy(
        pmod(xxhash64("sequence_id"), lit(num_pools))
    )
    packed_df = pools.applyInArrow(
        lambda pool: _pack_pool(pool, capacity), keyed_df.schema
    )
    return (
        keyed_df.filter(is_full)
        .union(packed_df)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, `ids`, and its pieces' doc_ids and offsets."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(lengths: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """Return (bin id, offset) for each item in order. A bin's id is the index of its first item."""
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    assignments = []
    for item_index, length in enumerate(lengths):
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot go into a sequence of {capacity}"
            )
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if len(gaps):
            # N(gap) decreases by one and N(gap - length) increases by one, unless the bin is now full.
            cost_delta = (
                1
                - 2 * gap_counts[gaps]
                + (2 * gap_counts[gaps - length] + 1) * (gaps > length)
            )
            gap = int(gaps[cost_delta.argmin()])
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            bin_id, gap = item_index, capacity
        assignments.append((bin_id, capacity - gap))
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
    return assignments


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack a pool, replacing each piece's unique sequence_id with that of its bin's first piece."""
    pool = pool.sort_by([("length", "descending"), ("sequence_id", "ascending")])
    bin_ids, offsets = zip(*pack_sum_of_squares(pool["length"].to_pylist(), capacity))
    columns = [
        pool["row"],
        pool["length"],
        pool["sequence_id"].take(list(bin_ids)),
        list(offsets),
    ]
    return pa.table(columns, names=pool.column_names)


def _tokenize_and_split(encoding: Encoding, capacity: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        token_ids, offsets = encoding.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = element_row_indices(piece_counts)
        piece_indices = span_indices(np.zeros_like(piece_counts), piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": to_binary_array(token_ids, lengths_to_offsets(ends - starts)),
            }
        )
