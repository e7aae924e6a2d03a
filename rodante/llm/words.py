"""Word tokenization for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rodante.llm.arrays import (
    as_list,
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

_LENGTH_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a byte mask for a-z, 0-9 and non-ASCII characters outside the punctuation blocks U+0080-00BF and U+2000-303F."""
    mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    cjk = np.flatnonzero(data == 0xE3)
    punctuation = (
        (np.flatnonzero(data == 0xC2), 2),
        (np.flatnonzero(data == 0xE2), 3),
        (cjk[data[cjk + 1] == 0x80], 3),
    )
    for lead_offsets, length in punctuation:
        mask[lead_offsets[:, None] + np.arange(length)] = False
    return mask


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text `t` spans word indices `first[t] .. first[t + 1]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    inside: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalization."""
        data, offsets = flatten_bytes(texts)
        return cls._of(data, offsets, ~is_ascii_space(data))

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words, ignoring punctuation and whitespace."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        return cls._of(data, offsets, _is_alphanumeric(data))

    @classmethod
    def _of(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = word_mask[:-1] & word_mask[1:]
        mid_word[offsets] = False
        starts = np.flatnonzero(word_mask & ~mid_word[:-1])
        ends = np.flatnonzero(word_mask & ~mid_word[1:]) + 1
        return cls(
            data, offsets, starts, ends, np.searchsorted(starts, offsets), word_mask
        )

    @cached_property
    def spellings(self) -> pa.Array:
        return binary_array(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary of distinct words and each word's index into it."""
        encoded = self.spellings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        dictionary, indices = self.distinct
        return hash_strings(dictionary)[indices]

    @cached_property
    def digests(self) -> np.ndarray:
        """A faster alternative to `hashes` when any 64-bit hash will do, vectorized over all words in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (blocks[starts] << 64 - 8 * np.minimum(remaining, 8))
                + remaining * _LENGTH_STEP
            )

        lengths = self.ends - self.starts
        digests = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = np.add.reduceat(
            hash_blocks(self.starts[indices] + offsets, lengths[indices] - offsets),
            sizes_to_offsets(n_tail_blocks)[:-1],
        )
        digests[long_words] += mix64(tail_hashes)
        return digests

    def spelled(self, start: int, stop: int) -> list[bytes]:
        return as_list(self.spellings[start:stop])

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)

    def span(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Return the code point range of words `start .. stop` within the given text, end exclusive."""
        byte_offsets = np.array(
            [self.text_offsets[text_index], self.starts[start], self.ends[stop - 1]]
        )
        text_start, span_start, span_end = (
            byte_offsets - self._continuation_bytes.searchsorted(byte_offsets)
        ).tolist()
        return span_start - text_start, span_end - text_start

    def code_points_before(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the code point offset of each given word within its text."""
        byte_offsets = np.array(
            [self.text_offsets[self.text_of(word_indices)], self.starts[word_indices]]
        )
        text_starts, word_starts = byte_offsets - self._continuation_bytes.searchsorted(
            byte_offsets
        )
        return word_starts - text_starts


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(strings)), np.uint64, len(strings)
    )
