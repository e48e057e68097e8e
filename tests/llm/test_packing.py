"""Test sum-of-squares bin packing against its definition, and packed sequence round trips."""

import math
import random
from collections import Counter

import pytest

from climatally.llm.jobs import pack_documents
from climatally.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from climatally.llm.tokenizer import Encoding
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)


def squares(gaps):
    return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)


def test_each_placement_minimizes_sum_of_squares():
    lengths = random.Random(1).choices(range(1, 21), k=400)
    gaps = {}
    for item_id, (length, (chosen_bin, offset)) in enumerate(
        zip(lengths, pack_sum_of_squares(lengths, 20))
    ):
        feasible_bins = {bin_id: gap for bin_id, gap in gaps.items() if gap >= length}
        costs = {
            bin_id: (squares(gaps | {bin_id: gap - length}), gap)
            for bin_id, gap in feasible_bins.items()
        }
        assert (
            costs[chosen_bin] == min(costs.values())
            if feasible_bins
            else chosen_bin == item_id
        )
        assert offset == 20 - gaps.get(chosen_bin, 20)
        gaps[chosen_bin] = 20 - offset - length


def test_prefers_common_gap_size_over_tighter_fit():
    assert pack_sum_of_squares([7, 6, 6, 2], 10)[-1] == (2, 6)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        pack_sum_of_squares([length], 10)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_prose(60_000, "long"),
    ]
    rows = [
        *enumerate(texts + [generate_prose(n, n) for n in range(60)]),
        (3, "one"),
        (None, "no id"),
    ]
    pieces = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)), Encoding.default(), 64
    )
    packed = pack_pieces(pieces, 64, pool_pieces=20)

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids([text for _, text in rows], Encoding.default())
    ):
        for piece_index, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    pack_token_ids(ids[start:end]),
                )
            )
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    for row in packed.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_empty_table_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), Encoding.default())
        ).collect()
        == []
    )


def test_job_packs_contiguously_with_near_optimal_sequence_count(spark, sample):
    pieces = (
        pack_documents(spark, sample).toPandas().sort_values(["sequence_id", "offset"])
    )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - pieces.length == pieces.offset
    ).all() and end_offsets.max() == 1024
    assert pieces.sequence_id.nunique() <= 1.01 * math.ceil(pieces.length.sum() / 1024)
