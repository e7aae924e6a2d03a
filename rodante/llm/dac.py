"""Directly addressable codes: variable-length integers with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Each value is replaced by its frequency rank, and the rank is split into chunks. Level 0 stores the
lowest chunk of every rank, level 1 the next chunk of those that need one, and so on. Each level has a
continuation bitmap; the number of set bits before an entry gives its index in the next level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Chunks of these widths never cross a byte boundary.
_WIDTHS = (8, 4, 2, 1)
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_BITS_PER_MARK = 1 + 32 / _BLOCK_BITS


def optimal_chunk_widths(frequencies: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, given frequencies in descending order."""
    total_bits = max(1, (len(frequencies) - 1).bit_length())
    plans: dict[int, tuple[float, list[int]]] = {}
    for bit_offset in reversed(range(total_bits)):
        n_values = int(frequencies[1 << bit_offset if bit_offset else 0 :].sum())
        candidates = []
        for width in _WIDTHS:
            cost, next_widths = plans.get(bit_offset + width, (0, []))
            candidates.append(
                (
                    n_values * (width + (_BITS_PER_MARK if next_widths else 0)) + cost,
                    [width, *next_widths],
                )
            )
        plans[bit_offset] = min(candidates)
    return plans[0][1]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


@dataclass(frozen=True)
class Level:
    """One DAC level: `count` chunks of `width` bits, a continuation bitmap, and a rank directory of 512-bit blocks."""

    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, width: int, has_next: np.ndarray) -> "Level":
        lanes = _pad_to_multiple(chunks, 8 // width).reshape(-1, 8 // width)
        packed = lanes[:, 0].copy()
        for lane in range(1, 8 // width):
            packed |= lanes[:, lane] << (lane * width)
        continuation_bits = (
            _pad_to_multiple(has_next, _BLOCK_BITS) if has_next.any() else has_next[:0]
        )
        bitmap = np.packbits(continuation_bits, bitorder="little").view("<u8")
        block_counts = (
            np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_BLOCK).sum(axis=1)
        )
        return cls(
            width,
            len(chunks),
            packed,
            bitmap,
            (np.cumsum(block_counts) - block_counts).astype("<u4"),
        )

    def all_chunks(self) -> np.ndarray:
        lanes = [
            (self.chunks >> shift) & ((1 << self.width) - 1)
            for shift in range(0, 8, self.width)
        ]
        return np.stack(lanes, axis=1).ravel()[: self.count].astype(np.uint32)

    def all_marked(self) -> np.ndarray:
        return np.flatnonzero(
            np.unpackbits(self.bitmap.view(np.uint8), bitorder="little").view(bool)
        )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.width
        return (self.chunks[bit_offset >> 3] >> (bit_offset & 7)) & (
            (1 << self.width) - 1
        )

    def is_marked(self, indices: np.ndarray) -> np.ndarray:
        return (
            (self.bitmap[indices >> 6] >> (indices & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def marks_before(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using one directory lookup and a popcount of at most eight words."""
        block, word = indices // _BLOCK_BITS, indices >> 6
        words = block[:, None] * _WORDS_PER_BLOCK + np.arange(_WORDS_PER_BLOCK)
        prefix_count = (
            np.bitwise_count(self.bitmap[words]) * (words < word[:, None])
        ).sum(axis=1, dtype=np.int64)
        low_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        return (
            self.directory[block]
            + prefix_count
            + np.bitwise_count(self.bitmap[word] & low_mask)
        )


@dataclass(frozen=True)
class AddressableCodes:
    """A DAC-encoded sequence of uint32 values. `alphabet` lists the distinct values by descending frequency."""

    alphabet: np.ndarray
    levels: Sequence[Level]

    @classmethod
    def of(cls, values: np.ndarray) -> "AddressableCodes":
        encoded = pa.array(values, pa.uint32()).dictionary_encode()
        indices = encoded.indices.to_numpy()
        frequencies = np.bincount(indices)
        by_frequency = np.argsort(-frequencies, kind="stable")
        remaining_bits = np.argsort(by_frequency).astype(np.uint32)[indices]
        levels = []
        for width in optimal_chunk_widths(frequencies[by_frequency]):
            has_next = remaining_bits >= (1 << width)
            levels.append(
                Level.of(
                    remaining_bits.astype(np.uint8) & ((1 << width) - 1),
                    width,
                    has_next,
                )
            )
            remaining_bits = remaining_bits.compress(has_next) >> width
        return cls(encoded.dictionary.to_numpy()[by_frequency].astype("<u4"), levels)

    def __len__(self) -> int:
        return self.levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`. Each costs a few reads per level, without decoding adjacent values."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"a position lies outside the {len(self)} values")
        ranks = self.levels[0].chunks_at(indices)
        pending = np.arange(len(indices))
        shift = 0
        for level, next_level in zip(self.levels, self.levels[1:]):
            has_next = level.is_marked(indices)
            pending = pending[has_next]
            indices = level.marks_before(indices[has_next])
            shift = shift + level.width
            ranks[pending] |= next_level.chunks_at(indices) << shift
        return self.alphabet[ranks]

    def to_array(self) -> np.ndarray:
        """Decode all values. A full scan reads continuation bits in order, so the rank directories are not needed."""
        ranks = self.levels[-1].all_chunks()
        for level in reversed(self.levels[:-1]):
            high_bits = ranks << level.width
            ranks = level.all_chunks()
            ranks[level.all_marked()] |= high_bits
        return self.alphabet[ranks]

    def sections(self) -> list[np.ndarray]:
        """Return the arrays to serialize: the alphabet, each level's width and count, then three arrays per level."""
        shapes = np.array(
            [(level.width, level.count) for level in self.levels], "<i8"
        ).ravel()
        buffers = [
            buffer
            for level in self.levels
            for buffer in (level.chunks, level.bitmap, level.directory)
        ]
        return [self.alphabet, shapes, *buffers]

    @classmethod
    def from_sections(cls, sections: Sequence[np.ndarray]) -> "AddressableCodes":
        """Return a zero-copy view over serialized `sections`."""
        alphabet, shapes, *buffers = sections
        level_data = zip(
            shapes.view("<i8").reshape(-1, 2).tolist(),
            buffers[0::3],
            buffers[1::3],
            buffers[2::3],
            strict=True,
        )
        levels = [
            Level(*shape, chunks, bitmap.view("<u8"), directory.view("<u4"))
            for shape, chunks, bitmap, directory in level_data
        ]
        return cls(alphabet.view("<u4"), levels)
