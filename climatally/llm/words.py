"""Tokenize batches of texts into word arrays by splitting on ASCII whitespace."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from climatally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    element_row_indices,
    row_sums,
    span_indices,
)

_WHITE_SPACE = re.compile(rb"\s")


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, text_bytes), np.uint64, len(text_bytes)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` has `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. `texts` must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        counts = row_sums(
            is_word, lengths_to_offsets(tokens.value_lengths().to_numpy())
        )
        return cls(encoded.dictionary, codes[is_word], lengths_to_offsets(counts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum a count or flag, given per vocabulary entry, over the words of each text."""
        return row_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_texts(self.vocabulary)[self.codes]

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Count the words in each text that are covered by an n-gram repeated within that text."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        starts = span_indices(self.bounds[:-1], ngram_counts)
        group_ids = element_row_indices(ngram_counts)
        # Group n-grams by prefix, one word at a time, and drop those whose prefix is unique.
        for offset in range(ngram_size):
            prefix_keys = (
                group_ids.astype(np.int64) * len(self.vocabulary)
                + self.codes[starts + offset]
            )
            group_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
            is_duplicate = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_duplicate]
            group_ids = group_ids[is_duplicate]
        covered = np.zeros(len(self.codes), bool)
        for offset in range(ngram_size):
            covered[starts + offset] = True
        return row_sums(covered, self.bounds)


def iter_word_windows(
    texts: pa.Array, window_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word hashes and their text indices in windows of about `window_bytes` bytes.

    Windows end on word boundaries. A text is split only if it is longer than `window_bytes`.
    """
    data, offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(data):
        min_end = min(start + window_bytes, len(data))
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, min_end)
        end = offsets[last]
        if end - offsets[last - 1] > window_bytes and (
            separator := _WHITE_SPACE.search(data, min_end, end)
        ):
            end = separator.start()
        segments = to_binary_array(
            data[start:end], offsets[first : last + 1].clip(start, end) - start
        )
        words = Words.of(segments.view(pa.string()))
        yield words.hashes(), (element_row_indices(words.counts) + first).astype(
            np.int32
        )
        start = end
