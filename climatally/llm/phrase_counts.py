"""Count the candidate phrases (n-grams) in a batch of texts that extend already known phrases.

Each text is ASCII-lowercased and split into segments at punctuation and line breaks, then into
words at spaces and tabs. A phrase is a run of words within one segment, scoped to a language.
Phrases are compared by their words. Hashes are used only for Bloom filter lookups and bucketing.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from climatally.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    combine_hashes,
    element_row_indices,
    span_indices,
)
from climatally.llm.words import Words, hash_texts
from climatally.operators.bloom import BITS_PER_PROBE, WORD_SHIFT

SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
PARCEL_SEPARATOR = "\n"

_BYTE_NORMALISATION_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_NORMALISATION_TABLE[list(string.ascii_uppercase.encode())] = list(
    string.ascii_lowercase.encode()
)
_BYTE_NORMALISATION_TABLE[list(SEGMENT_DELIMITERS.encode())] = ord("\n")
# Number of phrase start positions processed at a time, regardless of text length.
_WINDOW = 1 << 19


@dataclass(frozen=True)
class PhraseFilter:
    """The 64-bit words of a `BloomFilter` of phrase hashes, for lookups in NumPy."""

    words: np.ndarray
    probes: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the phrase hashes that the filter might contain."""
        keys = to_bloom_keys(hashes)
        word_indices = (keys >> np.uint64(WORD_SHIFT)).astype(np.uint32) % np.uint32(
            len(self.words)
        )
        filter_words = self.words.take(word_indices)
        candidates = np.arange(len(keys))
        for _ in range(self.probes):
            hits = np.flatnonzero(
                (filter_words >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)
            )
            filter_words = filter_words[hits]
            candidates = candidates[hits]
            keys = keys[hits] >> np.uint64(BITS_PER_PROBE)
        might_contain = np.zeros(len(hashes), bool)
        might_contain[candidates] = True
        return might_contain


MATCH_ALL_FILTER = PhraseFilter(~np.zeros(1, np.uint64), 1)


def to_bloom_keys(hashes: np.ndarray) -> np.ndarray:
    """Remix phrase hashes into Bloom filter keys, since the filter relies on every bit range."""
    return combine_hashes(hashes, HASH_MULTIPLIER)


class TextSegments:
    """The segments of a `lang, text` batch. Word positions are indexed across all segments."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        content, offsets = get_bytes_and_offsets(batch["text"])
        segments_by_text = pc.split_pattern(
            to_binary_array(_BYTE_NORMALISATION_TABLE[content], offsets), "\n"
        )
        self._texts = segments_by_text.flatten().cast(pa.string())
        self._words = Words.of(self._texts)
        self._word_hashes = self._words.hashes()
        encoded_langs = batch["lang"].dictionary_encode()
        self._languages = encoded_langs.dictionary
        self._language_of = np.repeat(
            encoded_langs.indices.to_numpy(),
            segments_by_text.value_lengths().to_numpy(),
        )
        self._seeds = hash_texts(self._languages)[self._language_of]
        self._piece_at = element_row_indices(self._words.counts).astype(np.int32)

    def hashes(self) -> np.ndarray:
        """Hash each whole segment as a single phrase."""
        hashes = self._seeds.copy()
        counts = self._words.counts
        for offset in range(counts.max(initial=0)):
            active = np.flatnonzero(counts > offset)
            next_word_hashes = self._word_hashes[self._words.bounds[active] + offset]
            hashes[active] = combine_hashes(hashes[active], next_word_hashes)
        return hashes

    def containing(self, phrase_filter: PhraseFilter, longest: int) -> pa.RecordBatch:
        """Return `lang, text` for segments that may have a known phrase of up to `longest` words."""
        has_match = np.zeros(len(self._texts), bool)
        hashes = self._seeds[self._piece_at]
        for offset in range(longest):
            end_segments = self._piece_at[offset:]
            hashes = combine_hashes(
                hashes[: len(end_segments)], self._word_hashes[offset:]
            )
            in_same_segment = self._piece_at[: len(end_segments)] == end_segments
            has_match[end_segments[in_same_segment & phrase_filter.holds(hashes)]] = (
                True
            )
        languages = self._languages.take(self._language_of[has_match])
        return pa.record_batch(
            {"lang": languages, "text": self._texts.filter(has_match)}
        )

    def parcels(
        self, filters: Sequence[PhraseFilter], longest: int, n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield `bucket, lang, count, phrases` for the new candidates added by the last filter.

        A phrase becomes a candidate once each of its subphrases is in some filter. Single words are
        candidates from the start, as is the empty phrase, which occurs once per word. Phrases with
        the same bucket, language and count are packed into one row, which avoids most of the
        per-phrase shuffle overhead.
        """
        for window_start in range(0, len(self._piece_at), _WINDOW):
            candidates = map(
                np.concatenate, zip(*self._due(window_start, filters, longest))
            )
            starts, lengths, hashes, counts = candidates
            buckets = (hashes >> np.uint64(32)).astype(np.int64) % n_buckets
            languages = self._language_of[self._piece_at[starts]]
            group_keys = (buckets * len(self._languages) + languages) * (
                _WINDOW + 1
            ) + counts
            order = np.argsort(group_keys)
            group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
            codes = self._words.codes[span_indices(starts[order], lengths[order])]
            phrases = _join_strings(
                self._words.vocabulary.take(codes),
                lengths_to_offsets(lengths[order]),
                " ",
            )
            first_indices = order[group_starts]
            offsets = np.append(group_starts, len(order))
            yield pa.record_batch(
                {
                    "bucket": buckets[first_indices],
                    "lang": self._languages.take(languages[first_indices]),
                    "count": counts[first_indices],
                    "phrases": _join_strings(phrases, offsets, PARCEL_SEPARATOR),
                }
            )

    def _due(
        self, window_start: int, filters: Sequence[PhraseFilter], longest: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, lengths, hashes and counts of a window's new candidates, by length.

        Phrases just past the window are tracked too, as they are suffixes of those starting in it.
        """
        window_end = window_start + _WINDOW
        current_round = len(filters) - 1
        starts = np.arange(window_start, min(window_end + longest, len(self._piece_at)))
        phrase_ids = self._language_of[self._piece_at[starts]]
        hashes = hash_texts(self._languages)
        candidate_since = np.zeros(len(starts), np.int8)
        for length in range(longest + 1):
            if length:
                last_positions = starts + length - 1
                prefix_ids = phrase_ids
                phrase_keys = (
                    phrase_ids.astype(np.int64) << 32
                    | self._words.codes[last_positions]
                )
                phrase_ids = (
                    pa.array(phrase_keys).dictionary_encode().indices.to_numpy()
                )
            representatives = np.zeros(phrase_ids.max(initial=-1) + 1, np.int64)
            representatives[phrase_ids] = np.arange(len(phrase_ids))
            if length:
                hashes = combine_hashes(
                    hashes[prefix_ids[representatives]],
                    self._word_hashes[last_positions[representatives]],
                )
            counts = np.bincount(
                phrase_ids[(starts < window_end) & (candidate_since == current_round)]
            )
            candidates = np.flatnonzero(counts)
            yield starts[representatives[candidates]], np.full(
                len(candidates), length
            ), hashes[candidates], counts[candidates]
            if 0 < length < longest:
                known_since = np.maximum(
                    candidate_since, _first_matching_filter(filters, hashes)[phrase_ids]
                )
                candidate_since = np.maximum(known_since[:-1], known_since[1:])
                is_contiguous = (np.diff(starts) == 1) & (
                    np.diff(self._piece_at[starts]) == 0
                )
                extendable = np.flatnonzero(
                    is_contiguous & (candidate_since <= current_round)
                )
                starts = starts[extendable]
                phrase_ids = phrase_ids[extendable]
                candidate_since = candidate_since[extendable]


def _first_matching_filter(
    filters: Sequence[PhraseFilter], hashes: np.ndarray
) -> np.ndarray:
    """Return the index of the first filter matching each phrase, or `len(filters)` if none does."""
    matches = [phrase_filter.holds(hashes) for phrase_filter in filters]
    return np.select(
        matches, np.arange(len(filters), dtype=np.int8), np.int8(len(filters))
    )


def _join_strings(texts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), texts), separator
    )
