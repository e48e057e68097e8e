"""A wavelet matrix: an integer sequence stored as bit planes, supporting access, rank and select.

Plane 0 holds the most significant bit of every value. The values are then stably partitioned by
that bit, zeros first, and the next plane holds their next bit. A rank query maps a position from
one plane to the next in constant time, using a rank directory with one count per 512 bits.
See Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES
_COUNT_TYPE = np.dtype("<u4")
# Number of positions processed at a time, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class BitPlane:
    """A bit vector with rank and select support.

    `bits` is packed least significant bit first and padded to whole blocks. `ranks` holds the
    number of set bits before each block, followed by the total.
    """

    bits: bytes
    ranks: bytes

    @classmethod
    def of(cls, mask: np.ndarray) -> "BitPlane":
        bits = np.packbits(mask, bitorder="little").tobytes()
        bits += bytes(-len(bits) % _BLOCK_BYTES)
        cumulative_ones = np.cumsum(
            np.bitwise_count(np.frombuffer(bits, np.uint64)), dtype=np.int64
        )
        words_per_block = _BLOCK_BYTES // 8
        ranks = np.append(0, cumulative_ones[words_per_block - 1 :: words_per_block])
        return cls(bits, ranks.astype(_COUNT_TYPE).tobytes())

    def bit(self, position: int) -> int:
        return self.bits[position >> 3] >> (position & 7) & 1

    def rank(self, bit: int, position: int) -> int:
        """Count the occurrences of `bit` before `position`."""
        block, bit_offset = divmod(position, _BLOCK_BITS)
        block_bits = int.from_bytes(
            self.bits[block * _BLOCK_BYTES : (block + 1) * _BLOCK_BYTES], "little"
        )
        n_ones = int(np.frombuffer(self.ranks, _COUNT_TYPE)[block])
        n_ones += (block_bits & ((1 << bit_offset) - 1)).bit_count()
        return n_ones if bit else position - n_ones

    def select(self, bit: int, n: int) -> int:
        """Return the position of the `n`-th occurrence of `bit` (zero-based)."""
        ends = range(1, 8 * len(self.bits) + 1)
        return bisect_right(ends, n, key=lambda end: self.rank(bit, end))

    def flags(self, length: int) -> np.ndarray:
        packed = np.frombuffer(self.bits, np.uint8)
        return np.unpackbits(packed, count=length, bitorder="little").view(bool)


class WaveletMatrix:
    """A sequence of fewer than 2**32 unsigned integers, with one plane per bit of the maximum value."""

    def __init__(self, length: int, planes: list[BitPlane]) -> None:
        self.length = length
        self.planes = planes
        self._zeros = [plane.rank(0, length) for plane in planes]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            is_set = (values & (1 << shift)) != 0
            planes.append(BitPlane.of(is_set))
            partitioned = np.empty_like(values)
            for source_slice, positions, target_slice in _iter_partition_moves(is_set):
                values[source_slice].take(
                    positions, out=partitioned[target_slice], mode="clip"
                )
            values = partitioned
        return cls(len(values), planes)

    def access(self, position: int) -> int:
        """Return the value at `position`."""
        if not 0 <= position < self.length:
            raise IndexError(f"position {position} is outside 0..{self.length - 1}")
        value = 0
        for plane, n_zeros in zip(self.planes, self._zeros):
            bit = plane.bit(position)
            position = bit * n_zeros + plane.rank(bit, position)
            value = value << 1 | bit
        return value

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the values at positions `[start, end)`. Long ranges are decoded plane by plane."""
        positions = range(self.length)[max(start, 0) : max(end, 0)]
        if len(positions) * _BLOCK_BITS <= self.length:
            return np.array([self.access(position) for position in positions], np.int64)
        return self.values()[positions.start : positions.stop].astype(np.int64)

    def rank(self, value: int, end: int) -> int:
        """Count the occurrences of `value` before position `end`."""
        return len(self._bottom_range(value, min(max(end, 0), self.length)))

    def select(self, value: int, n: int) -> int:
        """Return the position of the `n`-th occurrence of `value` (zero-based)."""
        position = self._bottom_range(value, self.length)[n]
        for shift, (plane, n_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bit = value >> shift & 1
            position = plane.select(bit, position - bit * n_zeros)
        return position

    def occurrences(self, value: int) -> np.ndarray:
        """Return all positions of `value`, ascending. Frequent values use a bulk select per plane."""
        bottom_range = self._bottom_range(value, self.length)
        if len(bottom_range) * _BLOCK_BITS * _BLOCK_BYTES <= self.length:
            return np.array(
                [self.select(value, n) for n in range(len(bottom_range))], np.int64
            )
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for shift, (plane, n_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bit = value >> shift & 1
            matching_positions = np.flatnonzero(plane.flags(self.length) == bool(bit))
            positions = matching_positions[positions - bit * n_zeros]
        return positions

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each stable partition, from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, (plane, n_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            is_set = plane.flags(self.length)
            restored = np.empty_like(values)
            values[n_zeros:] |= 1 << shift
            for source_slice, positions, target_slice in _iter_partition_moves(is_set):
                restored[source_slice][positions] = values[target_slice]
            values = restored
        return values

    def _bottom_range(self, value: int, end: int) -> range:
        """Map the occurrences of `value` before `end` to their range after the final partition."""
        if value >> len(self.planes):
            return range(0)
        start = 0
        for level, (plane, n_zeros) in enumerate(zip(self.planes, self._zeros), 1):
            bit = value >> (len(self.planes) - level) & 1
            start, end = (
                bit * n_zeros + plane.rank(bit, position) for position in (start, end)
            )
        return range(start, end)


def _iter_partition_moves(
    is_set: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a plane's stable partition in chunks: (source slice, positions within it, target slice)."""
    offset = 0
    for mask in (~is_set, is_set):
        for start in range(0, len(mask), _CHUNK_SIZE):
            source_slice = slice(start, start + _CHUNK_SIZE)
            (positions,) = mask[source_slice].nonzero()
            yield source_slice, positions, slice(offset, offset + len(positions))
            offset += len(positions)
