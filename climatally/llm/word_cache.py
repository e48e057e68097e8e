"""A fixed-size cache mapping words to token ids, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np

from climatally.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    span_indices,
)

# There are 2**20 slots, each for a word of up to 24 bytes and 11 ids: 50 MB with 16-bit ids.
_SLOT_BITS = 20
_KEY_BYTES = 24
_MAX_IDS_PER_SLOT = 11

# A flat array of token ids, and the offsets that delimit each word's ids.
WordIds = tuple[np.ndarray, np.ndarray]


class WordCache:
    """A direct-mapped cache: a collision evicts the old entry. `encode` tokenizes cache misses."""

    def __init__(
        self, max_token_id: int, encode: Callable[[np.ndarray], WordIds]
    ) -> None:
        self._ask = encode
        self._id_type = np.min_scalar_type(max_token_id)
        key_field = ("key", np.uint64, _KEY_BYTES // 8)
        count_field = ("count", self._id_type)
        self._slots = np.zeros(
            1 << _SLOT_BITS,
            [key_field, count_field, ("ids", self._id_type, _MAX_IDS_PER_SLOT)],
        )

    def ids_of(self, data: np.ndarray, offsets: np.ndarray) -> WordIds:
        """Encode the words delimited by `offsets` in the UTF-8 buffer `data`."""
        keys, slots = _compute_keys_and_slots(data, offsets)
        fits_key = np.diff(offsets) <= _KEY_BYTES
        cached = self._slots.take(slots)
        diff0, diff1, diff2 = (cached["key"] ^ keys).T
        is_hit = ((diff0 | diff1 | diff2) == 0) & fits_key & (cached["count"] > 0)
        misses = np.flatnonzero(~is_hit)

        missed_words = to_binary_array(data, offsets).take(misses).dictionary_encode()
        encoded_ids, encoded_offsets = self._ask(
            missed_words.dictionary.to_numpy(zero_copy_only=False)
        )
        dict_indices = missed_words.indices.to_numpy()
        ids = np.concatenate([cached["ids"].ravel(), encoded_ids.astype(self._id_type)])
        starts = np.arange(len(cached)) * _MAX_IDS_PER_SLOT
        counts = cached["count"].astype(np.int64)
        starts[misses] = len(cached) * _MAX_IDS_PER_SLOT + encoded_offsets[dict_indices]
        counts[misses] = np.diff(encoded_offsets)[dict_indices]

        cacheable = misses[fits_key[misses] & (counts[misses] <= _MAX_IDS_PER_SLOT)]
        entries = np.empty(len(cacheable), cached.dtype)
        entries["key"], entries["count"] = keys[cacheable], counts[cacheable]
        entries["ids"] = ids.take(
            starts[cacheable, None] + np.arange(_MAX_IDS_PER_SLOT), mode="clip"
        )
        self._slots[slots[cacheable]] = entries
        return ids.take(span_indices(starts, counts)), lengths_to_offsets(counts)


def _compute_keys_and_slots(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key (its prefix, padded with the invalid UTF-8 byte 0xFF) and slot."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=1)
    padding_masks = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
        np.uint64
    )
    keys = padding_masks.take(np.diff(offsets), axis=0, mode="clip")
    keys |= windows[offsets[:-1]].view(np.uint64).reshape(keys.shape)
    hashes = np.zeros(len(keys), np.uint64)
    for key_part in keys.T:
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ key_part) * HASH_MULTIPLIER
    return keys, (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.intp)
