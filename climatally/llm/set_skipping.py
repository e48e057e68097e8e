"""Jaccard similarity join of two bounded collections of sets, with two skipping optimisations.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

- Index level. A token's posting list is split into blocks of equal-sized sets, each sorted by the
  token's position in the set. A probe skips blocks that fail the size filter, and skips the rest of
  a block from the first position that leaves too few tokens for a match.
- Answer level. Sets that are highly similar to a leader do not probe at all. The leader probes with
  a threshold lowered by their distance, which by the triangle inequality finds all their matches.
  Each follower then adjusts the leader's overlaps for the few tokens in which the two differ.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from climatally.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    row_sums,
    span_indices,
)

# Maximum Jaccard distance from a follower to its leader, as a fraction of the similarity threshold.
_MAX_LEADER_DISTANCE = 0.4
# Tolerance that biases floating-point filters towards keeping a candidate.
_EPSILON = 1e-6


@dataclass(frozen=True)
class TokenSets:
    """Set `i` has `sizes[i]` tokens, of which `tokens[bounds[i]:bounds[i + 1]]` are stored.

    Tokens are small integers, stored in a global order shared by all sets. Tokens unique to one set
    may be omitted and are treated as sorting first.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.bounds[number] : self.bounds[number + 1]]


class BlockIndex:
    """Inverted index over sets, with postings sorted by token, then set size, then position."""

    def __init__(self, sets: TokenSets, n_tokens: int) -> None:
        self._sets = sets
        set_indices = element_row_indices(np.diff(sets.bounds))
        sizes = sets.sizes[set_indices]
        positions = sizes - (sets.bounds[set_indices + 1] - np.arange(len(set_indices)))
        order = np.lexsort((positions, sizes, sets.tokens))
        tokens = sets.tokens[order]
        sizes = sizes[order]
        self._holders = set_indices[order]
        is_block_start = (np.diff(tokens, prepend=-1) != 0) | (
            np.diff(sizes, prepend=-1) != 0
        )
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sizes[self._block_starts]
        self._entries_of = lengths_to_offsets(np.bincount(tokens, minlength=n_tokens))
        self._blocks_of = lengths_to_offsets(
            np.bincount(tokens[self._block_starts], minlength=n_tokens)
        )
        # The keys ascend across all postings, so one binary search finds a position within a block.
        self._stride = int(sets.sizes.max(initial=1))
        self._places = (np.cumsum(is_block_start) - 1) * self._stride + positions[order]

    def candidates(self, tokens: np.ndarray, size: int, threshold: float) -> np.ndarray:
        """Return the indices of the sets that pass the prefix, size and position filters."""
        prefix = tokens[
            : max(len(tokens) - math.ceil(threshold * size - _EPSILON) + 1, 0)
        ]
        n_blocks = self._blocks_of[prefix + 1] - self._blocks_of[prefix]
        blocks = span_indices(self._blocks_of[prefix], n_blocks)
        sizes = self._block_sizes[blocks]
        min_overlap = np.ceil(
            threshold / (1 + threshold) * (size + sizes) - _EPSILON
        ).astype(np.int64)
        can_match = min_overlap <= np.minimum(
            len(tokens) - element_row_indices(n_blocks), sizes
        )
        starts = self._block_starts[blocks[can_match]]
        ends = np.searchsorted(
            self._places,
            (blocks * self._stride + sizes - min_overlap)[can_match],
            "right",
        )
        return np.flatnonzero(
            np.bincount(self._holders[span_indices(starts, ends - starts)])
        )

    def overlaps(self, token_mask: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Count the tokens flagged in `token_mask` in each of the given sets."""
        starts = self._sets.bounds[set_indices]
        lengths = self._sets.bounds[set_indices + 1] - starts
        return row_sums(
            token_mask[self._sets.tokens[span_indices(starts, lengths)]],
            lengths_to_offsets(lengths),
        )

    def hits(self, tokens: np.ndarray) -> np.ndarray:
        """Return every indexed set's overlap with a small array of tokens."""
        starts = self._entries_of[tokens]
        postings = span_indices(starts, self._entries_of[tokens + 1] - starts)
        return np.bincount(self._holders[postings], minlength=len(self._sets))


def find_similar_sets(
    probes: TokenSets, indexed: TokenSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index with the indexed sets whose similarity is at least `threshold`."""
    n_tokens = int(max(probes.tokens.max(initial=0), indexed.tokens.max(initial=0))) + 1
    index = BlockIndex(indexed, n_tokens)
    in_leader, in_follower = np.zeros((2, n_tokens), bool)
    leader = 0
    while leader < len(probes):
        leader_tokens = probes[leader]
        in_leader[leader_tokens] = True
        end, radius = _find_follower_run(
            probes, leader, in_leader, _MAX_LEADER_DISTANCE * threshold
        )
        candidates = index.candidates(
            leader_tokens, probes.sizes[leader], float(threshold) - radius
        )
        leader_overlaps = index.overlaps(in_leader, candidates)
        for probe in range(leader, end):
            overlaps = leader_overlaps
            if probe != leader and len(candidates):
                tokens = probes[probe]
                in_follower[tokens] = True
                added = tokens[~in_leader[tokens]]
                removed = leader_tokens[~in_follower[leader_tokens]]
                in_follower[tokens] = False
                overlaps = (
                    overlaps + (index.hits(added) - index.hits(removed))[candidates]
                )
            union_sizes = probes.sizes[probe] + indexed.sizes[candidates] - overlaps
            yield probe, candidates[
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            ]
        in_leader[leader_tokens] = False
        leader = end


def _find_follower_run(
    sets: TokenSets, leader: int, in_leader: np.ndarray, max_distance: float
) -> tuple[int, float]:
    """Return the end of the run within `max_distance` of the leader, and its largest distance."""
    radius = 0.0
    for follower in range(leader + 1, len(sets)):
        overlap = np.count_nonzero(in_leader[sets[follower]])
        distance = 1 - overlap / (sets.sizes[leader] + sets.sizes[follower] - overlap)
        if distance > max_distance:
            return follower, radius
        radius = max(radius, distance)
    return len(sets), radius
