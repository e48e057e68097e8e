"""Represent each text as a set of shingles (word n-grams), stored as 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from climatally.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, span_indices
from climatally.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `width`-word shingle sets have at least `percent` Jaccard similarity.

    `part_sets` and `part_shingles` limit the work per task. They do not change the result.
    """

    width: int = 5
    percent: int = 80
    part_sets: int = 1000
    part_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def could_link(self, overlap: Column, size: Column) -> Column:
        """Return whether a set of this size could meet the threshold with the given overlap."""
        return 100 * overlap.cast("long") >= self.percent * size


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle of
    all its words, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[span_indices(padded_offsets[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        hashes += padded[step : step + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    signed = hashes.view(np.int64)
    return [
        _sorted_unique(signed[start : start + count])
        for start, count in zip(padded_offsets, counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
