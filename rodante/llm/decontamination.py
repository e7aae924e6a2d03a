"""Detect short benchmark items inside long documents using size-partitioned MinHash.

An item is a tiny fraction of a long document, so their MinHashes almost never collide. As in LSH
Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016), the items are partitioned by size, and each
partition converts the containment threshold into its own collision probability. A document
probes a partition with one signature for each block of about that partition's size.

If a document contains a fraction `t` of an item's `q` shingles, at any positions, a MinHash of the
item equals that of one of its blocks of `w` shingles with probability at least `t * q / (q + w - 1)`.
Each partition uses enough hashes to keep the false negative rate below `miss_rate`, regardless of
document length. Candidates are then verified against their words, so there are no false positives.

Items shorter than one shingle go into a separate partition, which is searched by exact matching.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, octet_length, size

from rodante import settings
from rodante.llm.arrays import (
    HashIndex,
    ngram_hashes,
    ngram_starts,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)
from rodante.llm.tasks import make_batch_udf, whole_text, write_temp_table
from rodante.llm.words import Words
from rodante.operators.ordered import OrderedGroups, running_total
from rodante.operators.rows import union_all

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "shared_shingles": pa.int64(),
            "item_shingles": pa.int64(),
        }
    )
)
# A single matching hash is often just a common phrase.
_MIN_MATCHING_HASHES = 2
# Conservative estimate of the index size per byte of text and per item.
_INDEX_BYTES_PER_BYTE = 24
_INDEX_BYTES_PER_ITEM = 4096
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class Containment:
    """Matching rule: a document must contain at least a `threshold` fraction of an item's distinct shingles."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")

    def hashes_needed(self, item_shingles: int, block_shingles: int) -> int:
        hit_prob = self.threshold * item_shingles / (item_shingles + block_shingles - 1)

        def miss_probability(num_hashes: int) -> float:
            return sum(
                math.comb(num_hashes, n)
                * hit_prob**n
                * (1 - hit_prob) ** (num_hashes - n)
                for n in range(_MIN_MATCHING_HASHES)
            )

        return next(
            num_hashes
            for num_hashes in count(_MIN_MATCHING_HASHES)
            if miss_probability(num_hashes) <= self.miss_rate
        )

    def hashed_shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all texts and the shingle count per text."""
        starts, counts = ngram_starts(words.first, self.shingle_words)
        return ngram_hashes(words.hashes, self.shingle_words)[starts], counts

    def shingles(self, words: Words, text_idx: int) -> set[tuple[bytes, ...]]:
        tokens = words.spelled(words.first[text_idx], words.first[text_idx + 1])
        return set(zip(*(tokens[shift:] for shift in range(self.shingle_words))))


def _minhash_signatures(
    shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    num_hashes: int,
) -> np.ndarray:
    """Compute a row of `num_hashes` MinHashes for each block `start .. end` of at most `width` shingles."""
    # Pad short blocks by repeating the last shingle, which does not affect the minimum.
    blocks = shingles[np.minimum(starts + np.arange(width)[:, None], ends - 1)]
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack(
        [(blocks * multiplier).min(axis=0) for multiplier in multipliers], axis=1
    )


class _SizePartition:
    """MinHash index of the items with more than `width / 2` and at most `width` distinct shingles."""

    def __init__(
        self,
        width: int,
        items: Sequence[int],
        shingles: Sequence[np.ndarray],
        rule: Containment,
    ):
        offsets = sizes_to_offsets([len(item_shingles) for item_shingles in shingles])
        self._width, self._items = width, np.array(items)
        self._hashes = rule.hashes_needed(int(np.diff(offsets).min()), width)
        signatures = _minhash_signatures(
            np.concatenate(shingles), offsets[:-1], offsets[1:], width, self._hashes
        )
        self._index = HashIndex(signatures.ravel())

    def candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the (text, item) pairs with enough matching MinHashes across all blocks of the text."""
        block_counts = -(-counts // self._width)
        offsets = sizes_to_offsets(counts)
        text_idx = segment_ids(block_counts)
        starts = offsets[text_idx] + self._width * concat_ranges(0, block_counts)
        signatures = _minhash_signatures(
            shingles, starts, offsets[text_idx + 1], self._width, self._hashes
        )
        probe_idx, entry_idx = self._index.matches(signatures.ravel())
        collisions = np.unique(
            text_idx[probe_idx // self._hashes] * len(self._items) * self._hashes
            + entry_idx
        )
        pairs, collision_counts = np.unique(
            collisions // self._hashes, return_counts=True
        )
        candidate_texts, candidate_items = np.divmod(
            pairs[collision_counts >= _MIN_MATCHING_HASHES], len(self._items)
        )
        return list(
            zip(candidate_texts.tolist(), self._items[candidate_items].tolist())
        )


def _space_delimit_words(texts: pa.Array) -> list[str]:
    """Normalize each text and put one space around every word. In scripts without spaces, each letter is a word."""
    words = Words.normalized(
        pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 ")
    )
    joined = pc.binary_join(
        list_array(words.spellings.cast(pa.string()), words.first), " "
    )
    return [f" {text} " for text in joined.to_pylist()]


class _ShortItemPartition:
    """Aho-Corasick index of non-empty items shorter than one shingle, which are matched as exact phrases."""

    def __init__(self, items: np.ndarray, texts: pa.Array):
        self._automaton = ahocorasick.Automaton()
        for item, phrase in zip(
            items.tolist(), _space_delimit_words(texts.take(items))
        ):
            self._automaton.add_word(phrase, (*self._automaton.get(phrase, ()), item))
        self._automaton.make_automaton()

    def held(self, texts: pa.Array) -> list[set[int]]:
        """Return the set of items contained in each text."""
        return [
            {item for _, items in self._automaton.iter(text) for item in items}
            for text in _space_delimit_words(texts)
        ]


class BenchmarkIndex:
    """Size-partitioned index of benchmark items that also stores their words for exact verification."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: pa.Array, rule: Containment
    ):
        self._item_ids = item_ids
        self._rule = rule
        self._words = Words.normalized(texts)
        shingles, counts = rule.hashed_shingles(self._words)
        distinct_shingles = [
            np.unique(hashes)
            for hashes in np.split(shingles, sizes_to_offsets(counts)[1:-1])
        ]

        def partition_width(item: int) -> int:
            return 1 << (len(distinct_shingles[item]) - 1).bit_length()

        self._partitions = []
        for width, group in groupby(
            sorted(np.flatnonzero(counts), key=partition_width), partition_width
        ):
            items = list(group)
            self._partitions.append(
                _SizePartition(
                    width, items, [distinct_shingles[item] for item in items], rule
                )
            )
        short_items = np.flatnonzero((counts == 0) & (self._words.counts > 0))
        self._short = (
            _ShortItemPartition(short_items, texts) if len(short_items) else None
        )

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.normalized(texts)
        matches = [[] for _ in range(len(texts))]
        hashed = self._rule.hashed_shingles(words)
        candidates = sorted(
            pair
            for partition in self._partitions
            for pair in partition.candidates(*hashed)
        )
        for text_idx, pairs in groupby(candidates, lambda pair: pair[0]):
            text_shingles = self._rule.shingles(words, text_idx)
            for _, item in pairs:
                item_shingles = self._rule.shingles(self._words, item)
                num_shared = len(item_shingles & text_shingles)
                if num_shared / len(item_shingles) >= self._rule.threshold:
                    matches[text_idx].append(
                        (self._item_ids[item], num_shared, len(item_shingles))
                    )
        if self._short:
            for text_matches, items in zip(matches, self._short.held(texts)):
                text_matches += [(self._item_ids[item], 1, 1) for item in sorted(items)]
        return pa.array(matches, _MATCHES_TYPE)


def _build_match_columns(items: DataFrame, rule: Containment) -> list[Column]:
    """Split the items into blocks whose indexes fit in a broadcast, and return one match column per block."""
    spark = items.sparkSession
    distinct_items = items.select(
        col("item_id").cast("long"), whole_text().alias("text")
    ).distinct()
    index_bytes = (
        octet_length("text").cast("long") * _INDEX_BYTES_PER_BYTE
        + _INDEX_BYTES_PER_ITEM
    )
    sized_items = (
        OrderedGroups.of(distinct_items, [], ["item_id", "text"])
        .with_columns(spent=running_total(index_bytes))
        .frame
    )
    blocks = sized_items.withColumn(
        "block", floor((col("spent") - index_bytes) / settings.broadcast_bytes(spark))
    )

    def build_match_column(block: int) -> Column:
        table = blocks.where(col("block") == block).toArrow()
        index = BenchmarkIndex(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), rule
        )
        return make_batch_udf(spark, index.search, _MATCHES_TYPE)(whole_text())

    return [
        build_match_column(block)
        for block in range((blocks.agg(F.max("block")).first()[0] or 0) + 1)
    ]


def find_contained_items(
    docs: DataFrame, items: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and `containment` for each item in a document.

    Case and punctuation are ignored. An item shorter than one shingle counts as a single shingle
    and must appear in full, possibly inside a clause written without spaces. Null texts and texts
    without words never match, on either side. Duplicate documents are reported once each, while
    duplicate items are deduplicated. Null ids are preserved, other columns are ignored, and empty
    input returns no rows. The documents are scanned once per block of items and never shuffled.
    """
    matched_items = union_all(
        docs.select("doc_id", inline(matches))
        for matches in _build_match_columns(items, rule)
    )
    return matched_items.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item, preserving all columns; see `find_contained_items`."""
    for block, matches in enumerate(_build_match_columns(items, rule)):
        # Materialize between passes so that a worker holds only one block's index at a time.
        docs = (
            write_temp_table(docs, "decontaminated").frame if block else docs
        ).where(size(matches) == 0)
    return docs
