"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their 8 bytes. The index maps
each (position, byte) to a posting list of fingerprints. Pairs that share enough postings become
candidates, and their Hamming distance is then verified.

A single index over the whole corpus would have only 2,048 posting lists, so it is sharded by the
bytes at a few positions, chosen so that every qualifying pair shares a shard. Fingerprints are
deduplicated first, oversized shards are split into tiles, and each tile returns a spanning forest
rather than all matching pairs.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from rodante.llm.arrays import (
    bounded_slices,
    flatten_bytes,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from rodante.llm.tasks import (
    Batches,
    make_batch_udf,
    map_groups,
    whole_text,
    write_temp_table,
)
from rodante.llm.words import Words
from rodante.operators.components import (
    connected_components,
    local_connected_components,
    relabel,
)
from rodante.operators.lookup import lookup

_SEED = 42
_BYTES = 8
_PAIRS_PER_BATCH = 1 << 19
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash by a bitwise majority vote over the XXH64 hashes of its shingles. Ties give 0."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_bytes, offsets = flatten_bytes(words.spellings)
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    word_starts = offsets + np.arange(len(offsets))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    first_words = concat_ranges(words.first[:-1], shingle_counts)
    bounds = zip(
        word_starts[first_words].tolist(),
        (
            word_starts[first_words + np.repeat(shingle_lengths, shingle_counts)] - 1
        ).tolist(),
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(joined_words[start:end], _SEED)
            for start, end in bounds
        ],
        "<u8",
    )

    bin_offsets = 256 * segment_ids(shingle_counts)
    set_bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, _BYTES).T
    ]
    majority = 2 * np.hstack(set_bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def shard_positions(min_matches: int, shard_bytes: int) -> list[tuple[int, ...]]:
    """Greedily select sets of up to `shard_bytes` positions so that any `min_matches` positions contain at least one set."""
    candidates = list(combinations(range(_BYTES), min(shard_bytes, min_matches - 1)))
    uncovered, selected = [
        set(matching) for matching in combinations(range(_BYTES), min_matches)
    ], []
    while uncovered:
        selected.append(
            max(
                candidates,
                key=lambda positions: sum(
                    matching.issuperset(positions) for matching in uncovered
                ),
            )
        )
        uncovered = [
            matching for matching in uncovered if not matching.issuperset(selected[-1])
        ]
    return selected


def _byte_mask(positions: Sequence[int]) -> int:
    return int.from_bytes(
        bytes(255 * (position in positions) for position in range(_BYTES)),
        "little",
        signed=True,
    )


def _count_shared_postings(
    fingerprints: np.ndarray, masks: np.ndarray, tile_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row pairs that share postings in a tile's index, with their counts. Masked bytes are not indexed."""
    row_ids, positions = np.nonzero(masks.view(np.uint8).reshape(-1, _BYTES) == 0)
    posting_keys = (tile_ids[row_ids] * _BYTES + positions) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, _BYTES)[row_ids, positions]
    order = np.argsort(posting_keys, kind="stable")
    row_ids = row_ids[order]
    posting_offsets = run_offsets(posting_keys[order])
    ranks = concat_ranges(0, np.diff(posting_offsets))
    left = row_ids[concat_ranges(np.arange(len(row_ids)) - ranks, ranks)]
    right = np.repeat(row_ids, ranks)
    pairs, shared_counts = np.unique(left * len(tile_ids) + right, return_counts=True)
    return *np.divmod(pairs, len(tile_ids)), shared_counts


def _find_tile_edges(
    batch: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Batches:
    sizes = np.diff(offsets)
    for tile_slice in bounded_slices(sizes**2, _PAIRS_PER_BATCH):
        rows = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
        fingerprints = rows["fingerprint"].to_numpy()
        masks = rows["mask"].to_numpy()
        left, right, shared_counts = _count_shared_postings(
            fingerprints, masks, segment_ids(sizes[tile_slice])
        )
        is_candidate = (
            shared_counts + np.bitwise_count(masks.view(np.uint64))[left] // 8
            >= _BYTES - max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = local_connected_components(left[is_match], right[is_match], len(rows))
        non_roots = np.flatnonzero(roots != np.arange(len(rows)))
        yield pa.record_batch(
            [fingerprints[non_roots], fingerprints[roots[non_roots]]],
            schema=_EDGE_SCHEMA,
        )


def spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 256
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all fingerprints within Hamming distance `max_distance` of each other.

    A shard with more than `block_rows` fingerprints is hash-partitioned into blocks, and each pair of blocks forms a tile.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(f"the bit distance must lie between 0 and {_BYTES - 1}")
    distinct = write_temp_table(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    # Three-byte shard keys replicate each fingerprint less than four-byte keys, but give too few shards for billions of rows.
    position_sets = shard_positions(
        _BYTES - max_distance, 3 if 4 * distinct.row_count < block_rows * 256**3 else 4
    )
    masks = array(
        *[lit(_byte_mask(positions)).cast("long") for positions in position_sets]
    )
    sharded = distinct.frame.withColumn("mask", explode(masks)).withColumn(
        "shard", expr("fingerprint & mask")
    )
    block_counts = sharded.groupBy("mask", "shard").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    with_block_counts = lookup(
        sharded, block_counts.where("blocks > 1"), ["mask", "shard"]
    ).fillna({"blocks": 1})
    own_block_expr = "pmod(xxhash64(fingerprint), blocks) AS own"
    other_block_expr = "explode(sequence(0, blocks - 1)) AS other"
    block_pairs = with_block_counts.selectExpr("*", own_block_expr, other_block_expr)
    tiled = block_pairs.selectExpr(
        "mask",
        "shard",
        "least(own, other) * blocks + greatest(own, other) AS tile",
        "fingerprint",
    )
    return map_groups(
        tiled,
        ["mask", "shard", "tile"],
        partial(_find_tile_edges, max_distance=max_distance),
        _EDGE_SCHEMA,
    )


def _assign_duplicate_groups(
    docs: DataFrame, columns: Sequence[str], shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `columns`, its `fingerprint`, and a `group` that identifies its connected component."""
    fingerprint_udf = make_batch_udf(
        docs.sparkSession,
        partial(fingerprint_texts, shingle_words=shingle_words),
        pa.int64(),
    )
    fingerprinted = write_temp_table(
        docs.select(*columns, fingerprint_udf(whole_text()).alias("fingerprint")),
        "simhash",
    ).frame
    components = connected_components(spanning_edges(fingerprinted, max_distance))
    return relabel(
        fingerprinted.withColumn("group", col("fingerprint")), "group", components
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A null or empty text has fingerprint 0 and is matched like any
    other. Duplicate rows are preserved. The minimum ignores nulls, so `component_id` is null only
    if every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_duplicate_groups(docs, ["doc_id"], shingle_words, max_distance)
    min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(grouped, min_ids, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the minimum `doc_id` is kept, with nulls sorted last. Ties are broken by a hash
    of the text, and arbitrarily if both id and text are equal.
    """
    row = struct(*[docs[index] for index in range(len(docs.columns))]).alias("row")
    keyed = docs.select("doc_id", "text", xxhash64("text").alias("digest"), row)
    grouped = _assign_duplicate_groups(
        keyed, ["doc_id", "digest"], shingle_words, max_distance
    )
    key_counts = grouped.groupBy("group", "doc_id", "digest").agg(
        count("*").alias("copies")
    )
    min_key = F.min(struct(isnull("doc_id"), "doc_id", "digest", "copies")).alias(
        "first"
    )
    representatives = (
        key_counts.groupBy("group")
        .agg(min_key)
        .select("first.doc_id", "first.digest", "first.copies")
    )
    representatives = write_temp_table(representatives, "keepers")

    rows = keyed.drop("text")
    join_keys = ["doc_id", "digest"]
    unique_rows = (
        lookup(rows, representatives, join_keys, "inner")
        .where("copies = 1")
        .select("row.*")
    )
    duplicate_keys = representatives.frame.where("copies > 1")
    if duplicate_keys.isEmpty():
        return unique_rows
    return unique_rows.union(
        lookup(rows, duplicate_keys, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )
