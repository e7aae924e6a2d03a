"""Byte-level BPE encoding and decoding, with merges vectorized in NumPy.

Token ids match those of the `tokenizers` library for the same file, without special-token insertion,
truncation or padding. Rows are processed independently, so no shuffle is needed.
"""

import json
import re
import sys
from collections.abc import Sequence
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from rodante.llm.arrays import (
    as_list,
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from rodante.llm.chunk_cache import TOKEN_DTYPE, ChunkCache
from rodante.llm.tasks import make_batch_udf, whole_text
from rodante.llm.words import is_ascii_space

_NO_MERGE = np.iinfo(np.int32).max

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class MergeTable:
    """Lookup table of BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray):
        creation_ranks = np.full(rules.max(initial=0) + 1, -1)
        creation_ranks[rules[:, 2]] = np.arange(len(rules))
        if (creation_ranks[rules[:, :2]] >= np.arange(len(rules))[:, None]).any():
            raise ValueError("a merge rule uses a token that a later rule makes")
        keys = rules[:, 0] << 32 | rules[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = rules[:, 2]

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position, by binary search over the sorted pair keys."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        key_idx = np.searchsorted(self._keys, keys)
        has_rule = (
            (self._keys[key_idx] == keys)
            & (word_ids[positions] == word_ids[next_positions])
            & (next_positions > positions)
        )
        return np.where(has_rule, self._ranks[key_idx], _NO_MERGE)

    def merge(
        self, symbols: np.ndarray, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to a flattened batch of words. Return the token ids and per-word offsets.

        In each round, every word merges all occurrences of its lowest-ranked pair. Words with
        no mergeable pair are finished and removed from the working array.
        """
        symbols = symbols.astype(np.int32)
        word_ids = segment_ids(word_lengths).astype(np.int32)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            word_offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_word_ids.append(word_ids[~is_active])

            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaaa", so merge only every other one.
            run_lengths = np.diff(run_offsets(positions - np.arange(len(positions))))
            positions = positions[concat_ranges(0, run_lengths) % 2 == 0]
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[np.maximum(positions - 1, 0)] = -1
            is_active[positions + 1] = False

            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, word_ids)
        word_ids = np.concatenate(finished_word_ids)
        ids = np.concatenate(finished_symbols)[np.argsort(word_ids, kind="stable")]
        return ids, sizes_to_offsets(np.bincount(word_ids, minlength=len(word_lengths)))


@cache
def _word_pattern() -> re.Pattern:
    """Compile the word regex with explicit character ranges, since regex engines differ in Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def expand_class(character_class: str) -> str:
        splitter = pre_tokenizers.Split(
            Regex(f"{character_class}+"), "removed", invert=True
        )
        blocks = (
            all_chars[start : start + 0x10000]
            for start in range(0, len(all_chars), 0x10000)
        )
        runs = (run for block in blocks for run, _ in splitter.pre_tokenize_str(block))
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)

    return re.compile(
        _WORD_PATTERN.format(
            L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in config["added_tokens"]),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries detectable from raw bytes. Return the chunks and per-text chunk offsets."""
    data, offsets = flatten_bytes(texts)
    is_space = is_ascii_space(data)
    may_be_space = is_space | np.isin(data, _SPACE_LEAD_BYTES, kind="sort")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[:-2] |= (data[:-1] == 0x20) & ~may_be_space[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _ids_type(packed: bool) -> pa.DataType:
    return pa.binary() if packed else pa.list_(pa.int32())


def _flatten_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list or packed binary column of token ids. Return the ids and per-row offsets."""
    if pa.types.is_list(token_ids.type):
        sizes = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        return token_ids.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
    data, offsets = flatten_bytes(token_ids.fill_null(b""))
    if (offsets % TOKEN_DTYPE.itemsize).any():
        raise ValueError("packed token ids take four bytes each")
    return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


class BytePairCodec:
    """Byte-level BPE encoder and decoder using the vocabulary and merge rules of a `tokenizers` JSON file."""

    def __init__(self, tokenizer_file: str, cache_bytes: int = 48 << 20):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(rules, np.int64).reshape(-1, 3))
        self._byte_ids = np.array([vocabulary[char] for char in byte_chars], np.int32)
        self._words = _word_pattern()
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cache = ChunkCache(cache_bytes)

        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        # Unknown ids all map to an empty sentinel entry after the last id.
        self._content = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def _packed_ids(self, chunks: Sequence[bytes]) -> list[bytes]:
        words = []
        chunk_offsets = [0]
        special_ids_by_word = {}
        for chunk in chunks:
            for index, part in enumerate(self._specials.split(chunk.decode())):
                if index % 2:
                    # Treat a special token as a one-symbol word; its id replaces this placeholder byte below.
                    special_ids_by_word[len(words)] = self._special_ids[part]
                    words.append("\0")
                else:
                    words += self._words.findall(part)
            chunk_offsets.append(len(words))
        data, offsets = flatten_bytes(pa.array(words, pa.large_string()))
        symbols = self._byte_ids[data]
        symbols[offsets[list(special_ids_by_word)]] = list(special_ids_by_word.values())
        ids, id_offsets = self._merges.merge(symbols, np.diff(offsets))
        return as_list(
            binary_array(
                ids.astype(TOKEN_DTYPE),
                id_offsets[chunk_offsets] * TOKEN_DTYPE.itemsize,
            )
        )

    def encode(self, texts: pa.Array, packed: bool = False) -> pa.Array:
        ids, offsets = self._cache.token_ids(
            *_split_into_chunks(texts), self._packed_ids
        )
        return (
            binary_array(ids, offsets * TOKEN_DTYPE.itemsize)
            if packed
            else list_array(ids.astype(np.int32), offsets)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        (ids, row_offsets), unknown_id = _flatten_ids(token_ids), len(self._content) - 1
        data, offsets = flatten_bytes(
            self._content.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = as_list(binary_array(data, offsets[row_offsets]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array, packed: bool = False) -> pa.Array:
        token_ids = self.encode(texts, packed)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], ["token_ids", "decoded"]
        )


def encode(docs: DataFrame, codec: BytePairCodec, packed: bool = False) -> DataFrame:
    """Tokenize each row's full `text` into `token_ids`, replacing any existing column of that name.

    The ids are an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
    Null or empty text yields no ids, and special tokens in the text map to their ids. Rows are
    otherwise unchanged, including any nulls or duplicates.
    """
    encode_udf = make_batch_udf(
        docs.sparkSession, partial(codec.encode, packed=packed), _ids_type(packed)
    )
    return docs.withColumn("token_ids", encode_udf(whole_text()))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` (array or packed binary) into `decoded`, replacing any existing column of that name.

    Null arrays and null or unknown ids produce no text. Invalid UTF-8 is replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded",
        make_batch_udf(df.sparkSession, codec.decode, pa.string())(col("token_ids")),
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass."""
    result_type = pa.struct({"token_ids": _ids_type(packed), "decoded": pa.string()})
    result = make_batch_udf(
        docs.sparkSession, partial(codec.round_trip, packed=packed), result_type
    )(whole_text())
    return docs.withColumn("token_ids", result).withColumns(
        {name: col("token_ids")[name] for name in result_type.names}
    )
