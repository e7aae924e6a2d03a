"""Token id cache that avoids re-tokenizing repeated chunks of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rodante.llm.arrays import as_list, flatten_bytes

TOKEN_DTYPE = np.dtype("<u4")
_ENTRY_OVERHEAD = 120
_FILLS_PER_RESET = 8


class ChunkCache:
    """Per-worker cache of token ids by chunk, limited to roughly `capacity` bytes.

    Frequent chunks appear early, so a full cache stops admitting entries instead of evicting. It is
    cleared once misses total several times its capacity, in case the word distribution has shifted.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._missed = 0
        self._known: dict[bytes, bytes] = {}

    def token_ids(
        self,
        chunks: pa.Array,
        row_offsets: np.ndarray,
        encode: Callable[[list[bytes]], list[bytes]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `chunks`, and the token offset of each chunk index in `row_offsets`.

        `encode` is called on the cache misses and returns their packed ids.
        """
        if self._missed > _FILLS_PER_RESET * self._capacity:
            self._known, self._missed = {}, 0
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = as_list(dict_encoded.dictionary)
        packed_ids = list(map(self._known.get, distinct_chunks))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            miss_indices,
            encode([distinct_chunks[index] for index in miss_indices]),
            strict=True,
        ):
            packed_ids[index] = ids
            self._missed += _ENTRY_OVERHEAD + len(distinct_chunks[index]) + len(ids)
            if self._missed <= self._capacity:
                self._known[distinct_chunks[index]] = ids
        data, offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(TOKEN_DTYPE), offsets[row_offsets] // TOKEN_DTYPE.itemsize
