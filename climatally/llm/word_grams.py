"""Represent texts as sets of hashed word n-grams and skip-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from climatally.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    element_row_indices,
)
from climatally.llm.words import iter_word_windows

# Approximate number of bytes tokenized at a time, regardless of the length of any single text.
_WINDOW_BYTES = 1 << 20
_NON_WORD_PATTERN = r"[^\pL\pN\pM ]+"
_PREFILTER_BITS = range(16, 25)


@dataclass(frozen=True)
class NGramSpec:
    """N-grams of up to `longest` words, and skip-bigrams that skip up to `most_skipped` words.

    A word is a lowercased sequence of letters and digits in any script.
    """

    longest: int = 3
    most_skipped: int = 2

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash and text index of each occurrence, batched by window and n-gram type."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_WORD_PATTERN, " "
        )
        overlap_size = max(self.longest - 1, self.most_skipped + 1)
        overlap = (np.zeros(0, np.uint64), np.zeros(0, np.int32))
        for window in iter_word_windows(normalised, _WINDOW_BYTES):
            hashes, text_indices = map(np.concatenate, zip(overlap, window))
            yield from self._ending_from(len(overlap[0]), hashes, text_indices)
            overlap = (hashes[-overlap_size:], text_indices[-overlap_size:])

    def _ending_from(
        self, min_end: int, hashes: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-grams of each type whose last word is at index `min_end` or later."""

        def extend_ngrams(ngrams: np.ndarray, offset: int) -> np.ndarray:
            next_hashes = hashes[offset:]
            return combine_hashes(
                ngrams[: len(next_hashes)] + np.uint64(offset), next_hashes
            )

        def filter_within_text(
            ngrams: np.ndarray, offset: int
        ) -> tuple[np.ndarray, np.ndarray]:
            end_text_indices = text_indices[offset:]
            is_valid = text_indices[: len(end_text_indices)] == end_text_indices
            is_valid[: max(min_end - offset, 0)] = False
            return ngrams[is_valid], end_text_indices[is_valid]

        contiguous_ngrams = unigrams = extend_ngrams(np.zeros_like(hashes), 0)
        yield unigrams[min_end:], text_indices[min_end:]
        for offset in range(1, self.longest):
            contiguous_ngrams = extend_ngrams(contiguous_ngrams, offset)
            yield filter_within_text(contiguous_ngrams, offset)
        for offset in range(2, self.most_skipped + 2):
            yield filter_within_text(extend_ngrams(unigrams, offset), offset)


def max_single_window_bytes() -> int:
    """Return the text size in bytes that always fits one window, even if lowercasing expands it."""
    return _WINDOW_BYTES // 2


@dataclass(frozen=True)
class NGramIndex:
    """Maps n-grams to ids given by their position in the sorted `hashes` array.

    Full 64-bit hashes are used. With feature hashing into a few million buckets, the many n-grams
    of a long text would inevitably collide with an informative word.
    """

    grams: NGramSpec
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ids of each text's indexed n-grams, as a flat array and offsets."""
        prefilter, shift = self._sieve
        packed_matches = [np.zeros(0, np.int64)]
        for hashes, text_indices in self.grams.of(texts):
            candidates = np.flatnonzero(
                prefilter.take((hashes >> shift).view(np.int64))
            )
            positions = np.searchsorted(self.hashes[:-1], hashes[candidates])
            is_match = self.hashes[positions] == hashes[candidates]
            packed_matches.append(
                text_indices[candidates[is_match]].astype(np.int64) << 32
                | positions[is_match]
            )
            if sum(map(len, packed_matches[1:])) > _WINDOW_BYTES:
                packed_matches = [_sorted_unique(packed_matches)]
        packed_matches = _sorted_unique(packed_matches)
        return packed_matches.astype(np.int32), lengths_to_offsets(
            np.bincount(packed_matches >> 32, minlength=len(texts))
        )

    @cached_property
    def _sieve(self) -> tuple[np.ndarray, np.uint64]:
        """A hash-prefix prefilter and its bit shift. Lets most n-grams skip the binary search."""
        prefix_bits = min(
            max(len(self).bit_length() + 7, _PREFILTER_BITS[0]), _PREFILTER_BITS[-1]
        )
        prefilter = np.zeros(1 << prefix_bits, bool)
        shift = np.uint64(64 - prefix_bits)
        prefilter[self.hashes >> shift] = True
        return prefilter, shift


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(arrays))
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]
