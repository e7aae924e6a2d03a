"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the indices of a stable sort by integer `keys`, most significant key first.

    NumPy's sort is many times faster than its argsort, so the varying bits of the keys are packed
    into as few 64-bit words as possible, each with the element's index in its lowest bits.
    """
    indices = np.arange(len(keys[0]), dtype=np.uint64)
    index_bits = len(indices).bit_length()
    words = []
    used_bits = 64
    for key in reversed(keys) if len(indices) else ():
        remainder = key.astype(np.uint64)
        remainder -= key.min().astype(np.uint64)
        remaining_bits = int(remainder.max()).bit_length()
        while remaining_bits:
            if used_bits == 64:
                words = [*words, np.zeros_like(indices)]
                used_bits = index_bits
            chunk_bits = min(remaining_bits, 64 - used_bits)
            words[-1] |= remainder << used_bits
            remainder >>= chunk_bits
            used_bits = used_bits + chunk_bits
            remaining_bits = remaining_bits - chunk_bits
    order = indices.view(np.int64)
    for i, word in enumerate(words):
        permutation = (
            np.sort((word.take(order) if i else word) | indices).view(np.int64)
            & (1 << index_bits) - 1
        )
        order = order.take(permutation) if i else permutation
    return order


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most `limit`. An element over the limit gets its own slice."""
    cumulative_costs = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so that each input bit affects all output bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of length `size`."""
    count = max(len(values) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for shift in range(size):
        hashes *= _GOLDEN_RATIO_64
        hashes += values[shift : shift + count]
    return mix64(hashes)


def ngram_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and per-sequence counts of the n-grams of length `size` within each sequence."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def winnow(
    values: np.ndarray, offsets: np.ndarray, size: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the minimum hash in every `window` consecutive n-grams of length `size`.

    Sequences that share `size + window - 1` consecutive elements share one of these fingerprints
    (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Ties go to the leftmost n-gram.
    """
    hashes = ngram_hashes(values, size)
    position_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    fingerprints = minima[ngram_starts(offsets, size + window - 1)[0]]
    positions = (fingerprints[run_offsets(fingerprints)[:-1]] & position_mask).astype(
        np.int64
    )
    return positions, hashes[positions]


class HashIndex:
    """An index of 64-bit hash `keys` that allows duplicates. A bitmap filters out most misses before binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._occupied = np.zeros(1 << min(len(keys).bit_length() + 6, 25), bool)
        self._occupied[self._slots(keys)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching pairs as indices into `hashes` (ascending) and indices into the keys."""
        candidates = np.flatnonzero(self._occupied.take(self._slots(hashes)))
        starts = np.searchsorted(self._keys, hashes[candidates], "left")
        counts = np.searchsorted(self._keys, hashes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_list(values: pa.Array) -> list:
    """Convert strings or bytes to a list like `to_pylist`, without creating an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()
