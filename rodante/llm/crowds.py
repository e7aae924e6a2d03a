"""Find the sources of near-duplicate passages among all occurrences of a high-frequency seed.

Each occurrence carries its *context*: short hashes of the words around the seed, zero-padded past the text bounds.
Two filters with no false negatives, on shared bigrams and on edit distance, leave few candidate pairs to align.
Occurrences within a single-word tandem repeat are first filtered as a group; see `loops`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rodante.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_bytes,
    ngram_hashes,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    stable_argsort,
)
from rodante.llm.chaining import align_chain, extend_alignment, within_x_drop
from rodante.llm.loops import TandemRepeats
from rodante.llm.tasks import Batches
from rodante.llm.words import Words, hash_strings

# `is_open` marks an uncovered occurrence: at least one of its words is not yet part of a passage. `follows` means
# the previous occurrence in the text searches on its behalf among candidates with the same `preceding` word.
CONTEXT_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "doc_id": pa.int64(),
        "position": pa.int64(),
        "component": pa.int64(),
        "is_open": pa.bool_(),
        "follows": pa.bool_(),
        "preceding": pa.int64(),
        "context": pa.binary(),
    }
)
# Shuffle format for contexts. Occurrences in the same tandem repeat share a row, with one `flags` byte each.
SPAN_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "doc_id": pa.int64(),
        "position": pa.int64(),
        "component": pa.int64(),
        "preceding": pa.int64(),
        "flags": pa.binary(),
        "words": pa.binary(),
    }
)
# Stats that decide whether to search a seed group: component range, first document and last uncovered document.
SEED_GROUP_SCHEMA = pa.schema(
    dict.fromkeys(
        ["crowd", "low_component", "high_component", "first_doc", "last_open"],
        pa.int64(),
    )
)
PEER_KEY_SCHEMA = pa.schema({"kin": pa.int64()})

SeedGroupPredicate = Callable[[np.ndarray], np.ndarray]

_CONTEXTS_PER_BATCH = 8192
_COLLISIONS_PER_STEP = 1 << 18
_PAIRS_PER_STEP = 1024
_MAX_PATTERNS = 1 << 16
_MAX_OCCURRENCES = 1024
_WORD_CLASSES = 128
_FINE_WORD_CLASSES = 1024
# Fixed-point cost of one edit, so that edit costs fit in small integer types.
_EDIT = 20
_OCCURRENCE_HASH_STEP = np.uint32(0x9E3779B9)
_ROW_BITS = 31
_ROW_MASK = (1 << _ROW_BITS) - 1


def _run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each element's run of equal `keys`."""
    offsets = run_offsets(*keys)
    return np.repeat(offsets[:-1], np.diff(offsets)), np.repeat(
        offsets[1:], np.diff(offsets)
    )


def _reduce_per_run(ufunc: np.ufunc, values: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Reduce `values` over each run of equal `key` and broadcast the result to the run's elements."""
    offsets = run_offsets(key)
    return np.repeat(ufunc.reduceat(values, offsets[:-1]), np.diff(offsets))


def _unpack_tuples(lists: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Explode lists of flattened tuples into each tuple's list index, followed by one array per field."""
    fields = lists.flatten().to_numpy().astype(np.int64).reshape(-1, width)
    return segment_ids(lists.value_lengths().to_numpy() // width), *fields.T


def _peer_keys(
    batch: pa.RecordBatch, doc_idx: np.ndarray, group_id: np.ndarray
) -> np.ndarray:
    """Return a hash of (component, seed group) for each run."""
    return mix64(
        mix64(batch["component"].to_numpy().view(np.uint64))[doc_idx]
        + group_id.astype(np.uint64)
    ).view("i8")


def _filter_runs(batch: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    """Filter the `crowded` runs by `mask` and drop documents that have none left."""
    doc_idx, *fields = _unpack_tuples(batch["crowded"], 4)
    sizes = len(fields) * np.bincount(doc_idx[mask], minlength=len(batch))
    filtered_runs = list_array(
        np.column_stack(fields)[mask].ravel().astype(np.int32), sizes_to_offsets(sizes)
    )
    return batch.set_column(
        batch.schema.get_field_index("crowded"), "crowded", filtered_runs
    ).filter(sizes > 0)


def _range_max(
    values: np.ndarray, positions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the maximum value in each inclusive range [`low`, `high`] of the sorted `positions`, or 0 if empty."""
    bounds = np.column_stack(
        [positions.searchsorted(low), positions.searchsorted(high, "right")]
    )
    return np.maximum.reduceat(np.append(values, 0), bounds.ravel())[::2] * (
        bounds[:, 0] < bounds[:, 1]
    )


def _seeds_shared_with_unlinked_docs(
    batch: pa.RecordBatch, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of `rare` seeds shared with a document not in `linked`, and its seed count in `radius`."""
    doc_idx, pos, n_seeds, other_doc = _unpack_tuples(batch["rare"], 3)
    linked_idx, linked_doc = _unpack_tuples(batch["linked"], 1)
    pair_id = (
        np.append(doc_idx, linked_idx) << 32
        | np.unique(np.append(other_doc, linked_doc), return_inverse=True)[1]
    )
    pair_id, linked_pair_id = np.split(
        np.unique(pair_id, return_inverse=True)[1], [len(doc_idx)]
    )
    n_seeds = n_seeds * ~np.isin(pair_id, linked_pair_id)
    positions, keys = (
        concat_ranges((prefix << 32) + pos, n_seeds) for prefix in (doc_idx, pair_id)
    )
    sorted_keys = np.sort(keys)
    order = stable_argsort(positions)
    return (
        positions[order],
        (
            sorted_keys.searchsorted(keys + radius)
            - sorted_keys.searchsorted(keys - radius)
        )[order],
    )


def select_candidate_runs(
    batch: pa.RecordBatch,
    is_uncovered: SeedGroupPredicate,
    has_uncovered_peer: SeedGroupPredicate,
    is_mixed: SeedGroupPredicate,
    seed_words: int,
    seed_spans: dict[int, int],
) -> pa.RecordBatch:
    """Keep the runs needed by an uncovered occurrence in their component, or that may match another component.

    A match requires the number of seeds given by `seed_spans`. Across components, those seeds must belong to
    mixed (multi-component) seed groups, or be `rare` seeds that are all shared with the same document.
    """
    doc_idx, pos, n_seeds, _, group_id = _unpack_tuples(batch["crowded"], 4)
    start = (doc_idx << 32) + pos
    in_mixed = is_mixed(group_id)
    is_selected = is_uncovered(group_id) & has_uncovered_peer(
        _peer_keys(batch, doc_idx, group_id)
    )
    mixed_pos = concat_ranges(start[in_mixed], n_seeds[in_mixed])
    max_span = max(seed_spans.values())
    rare_pos, n_rare = _seeds_shared_with_unlinked_docs(batch, max_span)
    candidates = np.flatnonzero(in_mixed & ~is_selected)
    low = start[candidates] - max_span
    high = start[candidates] + max_span
    n_nearby = (
        mixed_pos.searchsorted(high)
        - mixed_pos.searchsorted(low)
        + _range_max(n_rare, rare_pos, low, high)
    )
    for min_seeds, n_words in seed_spans.items():
        span = n_words - seed_words
        runs = candidates[~is_selected[candidates] & (n_nearby >= min_seeds)]
        run_pos = start[runs]
        n_ahead = mixed_pos.searchsorted(mixed_pos + span, "right") - np.arange(
            len(mixed_pos)
        )
        max_seeds = _range_max(
            n_ahead, mixed_pos, run_pos - span, run_pos
        ) + _range_max(n_rare, rare_pos, run_pos - span, run_pos + span)
        is_selected[runs] = max_seeds >= min_seeds
    return _filter_runs(batch, is_selected)


def _pieces(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return the given slices of `values` as a binary array with one element per slice."""
    data = values[concat_ranges(starts, sizes)].view(np.uint8)
    return binary_array(data, sizes_to_offsets(sizes * values.itemsize)).cast(
        pa.binary()
    )


def _hashes_within(words: Words, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash the words inside the given ranges, leaving 0 for all other words."""
    hashes = np.zeros(words.first[-1], np.uint64)
    n_starts, n_stops = (
        np.bincount(bounds.clip(0, len(hashes)), minlength=len(hashes) + 1)
        for bounds in (starts, stops)
    )
    is_inside = np.cumsum(n_starts - n_stops)[:-1] > 0
    encoded = words.spellings.filter(is_inside).dictionary_encode()
    hashes[is_inside] = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    return hashes


def _steps(pairs: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(pairs, range(_PAIRS_PER_STEP, pairs.shape[1], _PAIRS_PER_STEP))


def _expand_group_pairs(
    pairs: np.ndarray, *sides: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Expand each pair of groups into the cross product of their members. Each side is (members, group offsets)."""
    for side, (members, offsets) in enumerate(sides):
        starts = offsets[pairs[side]]
        sizes = offsets[pairs[side] + 1] - offsets[pairs[side]]
        pairs = np.repeat(pairs, sizes, axis=1)
        pairs[side] = members[concat_ranges(starts, sizes)]
    return pairs


def _shared_bigrams(
    contexts: np.ndarray, rows: np.ndarray, tile: np.ndarray, min_shared: int
) -> tuple[np.ndarray, ...]:
    """Return (bigram ID, row) postings for the `rows` that share at least `min_shared` bigrams within their tile."""
    hashes = contexts[rows].astype(np.uint32)
    bigrams = np.sort(
        (hashes[:, :-1] << 16 | hashes[:, 1:])
        * ((hashes[:, :-1] > 0) & (hashes[:, 1:] > 0)),
        axis=1,
    )
    bigram = bigrams[bigrams > 0]
    row = np.repeat(rows, np.count_nonzero(bigrams, axis=1))
    # Number repeated bigrams so that the overlap of two contexts is a multiset intersection.
    bigram += (
        concat_ranges(0, np.diff(run_offsets(bigram, row))).astype(np.uint32)
        * _OCCURRENCE_HASH_STEP
    )
    # Add sentinel bigram 0 to every row, so rows still collide when the rule requires no real shared bigram.
    keys = np.sort(np.append(bigram.astype(np.int64) << _ROW_BITS | row, rows))
    row = keys & _ROW_MASK
    sizes = np.diff(run_offsets(keys >> _ROW_BITS, tile[row]))
    bigram = segment_ids(sizes[sizes > 1])
    row = row[np.repeat(sizes > 1, sizes)]
    meets_threshold = np.bincount(row)[row] >= min_shared
    return bigram[meets_threshold], row[meets_threshold]


def _find_candidate_pairs(
    postings: tuple, is_query: np.ndarray, group_key: np.ndarray, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each query row with every row that has a different `group_key` and may share `min_shared` bigrams."""
    (bigram, row), group_key = postings, np.unique(group_key, return_inverse=True)[1]
    queried = np.flatnonzero(np.bincount(bigram, is_query[row])[bigram])
    order = queried[stable_argsort(bigram[queried], group_key[row[queried]])]
    bigram, row = bigram[order], row[order]
    (start, stop), (group_start, group_stop) = _run_bounds(bigram), _run_bounds(
        bigram, group_key[row]
    )
    group_size = group_stop - group_start
    n_hits = stop - start - group_size
    probes = np.flatnonzero(is_query[row] & (n_hits > 0))
    probes = probes[stable_argsort(row[probes], -n_hits[probes])]
    # Prefix filtering: any bigrams can be skipped if the threshold drops to match, so skip the most frequent ones.
    min_hits = min(min_shared, 3)
    probes = probes[
        concat_ranges(0, np.diff(run_offsets(row[probes]))) >= min_shared - min_hits
    ]
    query_offsets = run_offsets(row[probes])
    for chunk in bounded_slices(
        np.diff(sizes_to_offsets(n_hits[probes])[query_offsets]), _COLLISIONS_PER_STEP
    ):
        entries = probes[query_offsets[chunk.start] : query_offsets[chunk.stop]]
        entry = np.repeat(entries, n_hits[entries])
        hit = concat_ranges(start[entries], n_hits[entries])
        hit += (hit >= group_start[entry]) * group_size[entry]
        pair_keys, counts = np.unique(
            row[entry] << _ROW_BITS | row[hit], return_counts=True
        )
        yield pair_keys[counts >= min_hits] >> _ROW_BITS, pair_keys[
            counts >= min_hits
        ] & _ROW_MASK


def _flank_match_patterns(query: np.ndarray, source: np.ndarray) -> list[bytes]:
    """Build a cache key per flank pair: the common prefix, then each later word's last position in the other flank."""
    query, source = np.ascontiguousarray(query.T), np.ascontiguousarray(source.T)
    in_prefix = np.logical_and.accumulate((query == source) & (query > 0))
    positions = np.arange(2, len(query) + 2, dtype=np.min_scalar_type(len(query) + 1))[
        :, None
    ]
    query_pos, source_pos = (
        positions * ((side > 0) & ~in_prefix) for side in (query, source)
    )
    last_in_source = np.zeros_like(query_pos)
    last_in_query = np.zeros_like(source_pos)
    for index, word in enumerate(query):
        is_equal = (source == word).view(np.uint8)
        (is_equal * source_pos).max(axis=0, out=last_in_source[index])
        np.maximum(last_in_query, is_equal * query_pos[index], out=last_in_query)
    patterns = np.ascontiguousarray(
        np.vstack(
            [side * ~in_prefix + in_prefix for side in (last_in_source, last_in_query)]
        ).T
    )
    return patterns.view(f"V{patterns.shape[1] * patterns.itemsize}").ravel().tolist()


class _FlankCache:
    """Memoize `score_fn` by the word-match pattern of each flank pair.

    Edit costs depend only on this pattern, and repetitive or templated text yields millions of pairs but few patterns.
    """

    def __init__(
        self, score_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
    ):
        self._measure, self._known = score_fn, {}

    def __call__(self, query: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, ...]:
        if len(self._known) > _MAX_PATTERNS:
            self._known.clear()
        patterns = _flank_match_patterns(query, source)
        if misses := {
            pattern: index
            for index, pattern in enumerate(patterns)
            if pattern not in self._known
        }:
            rows = list(misses.values())
            self._known.update(
                zip(
                    misses,
                    map(
                        np.ndarray.tobytes,
                        np.vstack(self._measure(query[rows], source[rows])).T,
                    ),
                )
            )
        scores = (
            np.frombuffer(b"".join(map(self._known.get, patterns)))
            .reshape(len(patterns), -1)
            .T
        )
        return scores[0].astype(np.int64), scores[1:-2], scores[-2], scores[-1] > 0


@dataclass(frozen=True)
class FrequentSeedSearch:
    """Search frequent seeds using the thresholds of a `PassageRule`.

    Every match contains a short match with at most `most_edits` edits and at least `least_pairs` shared bigrams.
    A seed with more than `tile_side` occurrences has them hashed into buckets; each pair of buckets forms a *tile*.
    """

    min_words: int
    min_identity: float
    seed_words: int
    most_edits: int
    least_pairs: int
    tile_side: int

    @property
    def reach(self) -> int:
        """Number of context words on each side of a seed. Longer matches still have `least_pairs` bigrams in range."""
        return max(
            self.least_pairs + 2 * self.most_edits - self.seed_words + 1, self.min_words
        )

    @property
    def _width(self) -> int:
        return 2 * self.reach + self.seed_words

    def _runs(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return each `crowded` run's document index, its fields, and whether it has a word not covered by `spans`."""
        doc_idx, first_word, n_words = _unpack_tuples(batch["spans"], 2)
        starts = (doc_idx << 32) + first_word
        gaps = np.array(
            [
                np.append(-1, np.sort(starts + n_words)),
                np.append(np.sort(starts), len(batch) << 32),
            ]
        )
        gap_starts, gap_stops = gaps[:, gaps[0] < gaps[1]]
        doc_idx, pos, n_seeds, frequency, group_id = _unpack_tuples(batch["crowded"], 4)
        start = (doc_idx << 32) + pos
        is_uncovered = (
            gap_starts[gap_stops.searchsorted(start, "right")]
            < start + n_seeds + self.seed_words - 1
        )
        return doc_idx, pos, n_seeds, frequency, group_id, is_uncovered

    def crowds(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Aggregate the runs in a batch into partial seed group stats (`SEED_GROUP_SCHEMA`)."""
        doc_idx, *_, group_id, is_uncovered = self._runs(batch)
        order = stable_argsort(group_id)
        starts = run_offsets(group_id[order])[:-1]
        doc, component = (
            batch[name].to_numpy()[doc_idx[order]] for name in ("doc_id", "component")
        )
        uncovered_doc = np.where(is_uncovered[order], doc, np.iinfo(np.int64).min)
        aggs = zip(
            (np.minimum, np.maximum) * 2, (component, component, doc, uncovered_doc)
        )
        return pa.record_batch(
            [
                group_id[order[starts]],
                *(ufunc.reduceat(column, starts) for ufunc, column in aggs),
            ],
            schema=SEED_GROUP_SCHEMA,
        )

    def open_kin(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the distinct `_peer_keys` of the uncovered runs in a batch."""
        doc_idx, *_, group_id, is_uncovered = self._runs(batch)
        return pa.record_batch(
            [
                np.unique(
                    _peer_keys(batch, doc_idx[is_uncovered], group_id[is_uncovered])
                )
            ],
            schema=PEER_KEY_SCHEMA,
        )

    @staticmethod
    def only_crowds(
        batch: pa.RecordBatch, is_wanted: SeedGroupPredicate
    ) -> pa.RecordBatch:
        """Keep the runs whose seed group satisfies `is_wanted` and drop documents that have none left."""
        return _filter_runs(batch, is_wanted(_unpack_tuples(batch["crowded"], 4)[-1]))

    def context_bytes(self, batch: pa.RecordBatch) -> np.ndarray:
        """Estimate the size in bytes of the `stretches` output for each document."""
        doc_idx, pos, _, frequency, group_id = _unpack_tuples(batch["crowded"], 4)
        span_starts = run_offsets(doc_idx, group_id, pos - np.arange(len(pos)))[:-1]
        n_rows = np.bincount(
            doc_idx[span_starts],
            -(-frequency[span_starts] // self.tile_side),
            len(batch),
        )
        return n_rows.astype(np.int64) * (2 * self._width + 8 * len(SPAN_SCHEMA))

    def stretches(self, batch: pa.RecordBatch, words: Words) -> Batches:
        """Yield the word hashes around each `crowded` run as `SPAN_SCHEMA` rows, replicated to each of its tiles."""
        doc_idx, pos, n_seeds, frequency, _, is_uncovered = self._runs(batch)
        start = words.first[doc_idx] + pos
        follows = (
            (doc_idx == np.roll(doc_idx, 1))
            & (pos == np.roll(pos + n_seeds, 1))
            & (is_uncovered <= np.roll(is_uncovered, 1))
        )
        follows &= pos // self.reach == np.roll(pos, 1) // self.reach
        flags, n_buckets = (is_uncovered + 2 * follows).astype(np.uint8), -(
            -frequency // self.tile_side
        )

        hashes = _hashes_within(
            words, start - self.reach, start - self.reach + self._width
        )
        seed, hashed_idx = ngram_hashes(hashes, self.seed_words)[start], np.flatnonzero(
            hashes
        )
        short_hashes = np.zeros(
            len(hashes) + self.reach * len(words.first) + self.seed_words, np.uint16
        )
        short_hashes[
            hashed_idx + self.reach * (segment_ids(words.counts)[hashed_idx] + 1)
        ] = (hashes[hashed_idx] % 0xFFFF + 1)
        # Keep the occurrences of a tandem repeat in one bucket so they can be compared as a group.
        repeat_idx = concat_ranges(
            0,
            np.diff(
                run_offsets(doc_idx, seed, n_buckets, start - np.arange(len(start)))
            ),
        )
        span_starts = np.flatnonzero(repeat_idx % _MAX_OCCURRENCES == 0)
        span_sizes = np.diff(span_starts, append=len(start))
        doc_idx, pos, start, seed, n_buckets = (
            column[span_starts] for column in (doc_idx, pos, start, seed, n_buckets)
        )
        doc, component = (
            batch[name].to_numpy()[doc_idx] for name in ("doc_id", "component")
        )
        # Encode the preceding word as its XOR with the seed's first word, which is 0 inside a tandem repeat.
        columns = (
            doc,
            pos,
            component,
            (hashes[start - 1] * (pos > 0) ^ hashes[start]).view(np.int64),
        )
        bucket = (
            mix64(mix64(doc.astype(np.uint64)) + pos.astype(np.uint64)).view(np.int64)
            % n_buckets
        )
        for chunk in bounded_slices(n_buckets, _CONTEXTS_PER_BATCH):
            row, other_bucket = chunk.start + segment_ids(
                n_buckets[chunk]
            ), concat_ranges(0, n_buckets[chunk])
            bucket_pair = np.minimum(bucket[row], other_bucket) << 32 | np.maximum(
                bucket[row], other_bucket
            )
            tile = (seed[row] + mix64(bucket_pair.view(np.uint64))).view(np.int64)
            span_flags = _pieces(flags, span_starts[row], span_sizes[row])
            span_words = _pieces(
                short_hashes,
                start[row] + self.reach * doc_idx[row],
                self._width + span_sizes[row] - 1,
            )
            yield pa.record_batch(
                [tile, *(column[row] for column in columns), span_flags, span_words],
                schema=SPAN_SCHEMA,
            )

    def contexts(self, spans: pa.RecordBatch, tile_offsets: np.ndarray) -> Batches:
        """Explode spans into one `CONTEXT_SCHEMA` row per occurrence, splitting batches only at `tile_offsets`."""
        tile_sizes = np.diff(flatten_bytes(spans["flags"])[1][tile_offsets])
        for chunk in bounded_slices(tile_sizes, _CONTEXTS_PER_BATCH):
            batch = spans[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            (flags, flag_offsets), (words, byte_offsets) = flatten_bytes(
                batch["flags"]
            ), flatten_bytes(batch["words"])
            row, repeat_idx = segment_ids(np.diff(flag_offsets)), concat_ranges(
                0, np.diff(flag_offsets)
            )
            tile, doc, pos, component, preceding = (
                batch[name].to_numpy()[row] for name in SPAN_SCHEMA.names[:-2]
            )
            context = sliding_window_view(words, 2 * self._width)[
                byte_offsets[row] + 2 * repeat_idx
            ]
            context = binary_array(
                context.ravel(), np.arange(len(row) + 1) * context.shape[1]
            ).cast(pa.binary())
            columns = [
                tile,
                doc,
                pos + repeat_idx,
                component,
                flags & 1 > 0,
                flags & 2 > 0,
                preceding * (repeat_idx == 0),
                context,
            ]
            yield pa.record_batch(columns, schema=CONTEXT_SCHEMA)

    def matches(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return the document, position, source document and source position of seeds that lead to a new passage.

        The batch must contain whole tiles. Each occurrence is compared with every earlier one, but once covered by a
        passage it skips its own connected component. Thousands of near-duplicates thus yield at most one match each.
        """
        contexts = (
            flatten_bytes(batch["context"])[0].view(np.uint16).reshape(len(batch), -1)
        )
        digest = contexts @ (
            mix64(np.arange(1, contexts.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
        )
        columns = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in CONTEXT_SCHEMA.names[:-1]
        ]
        order = stable_argsort(columns[0], digest, *columns[1:3])
        tile, doc, pos, component, is_uncovered, follows, preceding = (
            column[order] for column in columns
        )
        contexts, rows, (tile_start, tile_stop) = (
            contexts[order],
            np.arange(len(doc)),
            _run_bounds(tile),
        )
        matched_pairs, confirmed_sources = [], {}

        def is_candidate(query, source):
            return (doc[source] < doc[query]) & (
                is_uncovered[query] | (component[query] != component[source])
            )

        # Deduplicate contexts: the first row is canonical and searches on behalf of duplicates in its own document.
        canonical = _run_bounds(tile, digest[order])[0]
        is_cross_doc_dup = doc[canonical] < doc
        same_doc_dups = rows[~is_cross_doc_dup & (canonical < rows) & is_uncovered]
        is_uncovered[canonical[same_doc_dups]], follows[canonical[same_doc_dups]] = (
            True,
            False,
        )
        # In a single-component tile, only uncovered occurrences are queried, and only against earlier ones.
        first_doc = _reduce_per_run(np.minimum, doc, tile)
        last_uncovered_doc = _reduce_per_run(
            np.maximum, np.where(is_uncovered, doc, first_doc), tile
        )
        is_needed = _reduce_per_run(
            np.logical_or, component != component[tile_start], tile
        )
        is_needed |= (first_doc < last_uncovered_doc) & (doc <= last_uncovered_doc)
        is_active = is_needed & (canonical == rows)
        min_shared = max(self.least_pairs, 0) + 1
        seeds = contexts[:, self.reach : -self.reach]
        is_tandem = (seeds == seeds[:, :1]).all(axis=1)
        postings = _shared_bigrams(
            contexts, rows[is_active & ~is_tandem], tile, min_shared
        )
        query_specs = (
            (~is_uncovered, component.copy()),
            (is_uncovered & follows, preceding),
            (is_uncovered & ~follows, doc),
        )
        searches = [
            _find_candidate_pairs(postings, is_query, group_key, min_shared)
            for is_query, group_key in query_specs
        ]
        if len(tandem_rows := rows[is_tandem & is_needed]):
            tandem_rows = tandem_rows[
                stable_argsort(
                    tile_start[tandem_rows], doc[tandem_rows], pos[tandem_rows]
                )
            ]
            repeats = TandemRepeats(contexts, self.reach, tandem_rows, tile, doc, pos)
            searches.append(
                self._alike_in_loops(repeats, tile, doc, is_active, query_specs)
            )
        for query, source in chain(
            [(rows[is_cross_doc_dup], canonical[is_cross_doc_dup])], *searches
        ):
            pairs = np.array([query, source])[:, is_candidate(query, source)]
            # Try the source with the longest common prefix first, so its passage also covers the following seeds.
            prefix_len = np.logical_and.accumulate(
                np.equal(*contexts[pairs, self.reach :]), axis=1
            ).sum(axis=1)
            pairs = pairs[:, stable_argsort(pairs[0], -prefix_len, doc[pairs[1]])]
            pairs = pairs[
                :, stable_argsort(concat_ranges(0, np.diff(run_offsets(pairs[0]))))
            ]
            pairs = self._with_enough_words(contexts, pairs)
            while pairs.size:
                pair_batch, pairs = np.hsplit(pairs, [_PAIRS_PER_STEP])
                for row, source_row in pair_batch[
                    :, self._may_repeat(*contexts[pair_batch])
                ].T.tolist():
                    is_match = (
                        self._repeats(contexts[row], contexts[source_row])
                        if is_candidate(row, source_row)
                        else False
                    )
                    if is_match is not False:
                        matched_pairs.append((row, source_row))
                    if is_match:
                        tile_components, is_uncovered[row], confirmed_sources[row] = (
                            component[tile_start[row] : tile_stop[row]],
                            False,
                            source_row,
                        )
                        tile_components[tile_components == component[row]] = component[
                            source_row
                        ]
                pairs = pairs[:, is_candidate(*pairs)]
        sources = {**dict(matched_pairs), **confirmed_sources}
        matched_pairs += [
            (dup, sources[canonical[dup]])
            for dup in same_doc_dups.tolist()
            if canonical[dup] in sources
        ]
        query, source = np.array(matched_pairs, np.int64).reshape(-1, 2).T
        return [doc[query], pos[query], doc[source], pos[source]]

    def _alike_in_loops(
        self,
        repeats: TandemRepeats,
        tile: np.ndarray,
        doc: np.ndarray,
        is_active: np.ndarray,
        query_specs: tuple,
    ) -> Iterator[np.ndarray]:
        """Like `_find_candidate_pairs`, but yield one row pair per relative offset of two candidate tandem repeats."""
        min_shared = max(self.least_pairs, 0) + 1
        repeat_doc = doc[repeats.first]
        (_, component), thresholds = query_specs[0], (self.min_words, self.min_identity)
        postings = _shared_bigrams(
            repeats.contexts(min_shared),
            np.arange(len(repeat_doc)),
            tile[repeats.first],
            min_shared,
        )
        sources = repeats.members(is_active), repeats.members(repeats.heads(is_active))
        for is_query, group_key in query_specs:
            # Two rows that both continue a tandem repeat have the same relative offset as their predecessors. However,
            # an uncovered occurrence without `follows` must search other documents for its own passage.
            is_query = is_query & is_active
            is_head = is_query if group_key is doc else repeats.heads(is_query)
            queries = repeats.members(is_head), repeats.members(is_query & ~is_head)
            repeat_key = component if group_key is component else doc
            for query, source in _find_candidate_pairs(
                postings, repeats.has(is_query), repeat_key[repeats.first], min_shared
            ):
                batches = _steps(
                    np.array([query, source])[:, repeat_doc[source] < repeat_doc[query]]
                )
                pairs = np.hstack(
                    [
                        batch[:, repeats.may_repeat(*batch, *thresholds)]
                        for batch in batches
                    ]
                )
                query_offsets = run_offsets(pairs[0])
                cumulative_cost = sizes_to_offsets(repeats.length[pairs].sum(axis=0))
                for chunk in bounded_slices(
                    np.diff(cumulative_cost[query_offsets]), _COLLISIONS_PER_STEP // 4
                ):
                    batch = pairs[
                        :, query_offsets[chunk.start] : query_offsets[chunk.stop]
                    ]
                    for row_pairs in (
                        _expand_group_pairs(batch, *sides)
                        for sides in zip(queries, sources)
                    ):
                        yield row_pairs[:, np.not_equal(*group_key[row_pairs])]

    def _with_enough_words(self, contexts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row pairs that pass the `_share_enough` word overlap filter."""
        rows, inverse = np.unique(pairs.ravel(), return_inverse=True)
        histograms = self._tallies(contexts[rows])
        batches = _steps(inverse.reshape(pairs.shape))
        return pairs[
            :,
            np.hstack(
                [
                    self._share_enough(contexts[rows[batch]], histograms[batch])
                    for batch in batches
                ]
            ),
        ]

    def _tallies(self, contexts: np.ndarray) -> np.ndarray:
        """Return a histogram of word hashes for both flanks of each context."""
        flanks = np.hstack(
            [contexts[:, : self.reach], contexts[:, -self.reach :]]
        ).reshape(-1, self.reach)
        histograms = np.zeros(
            len(flanks) * _WORD_CLASSES, np.min_scalar_type(self.reach)
        )
        bin_offsets = np.arange(len(flanks)) * _WORD_CLASSES
        for words in flanks.T:
            histograms[bin_offsets + words % _WORD_CLASSES] += words > 0
        return histograms.reshape(-1, 2, _WORD_CLASSES)

    def _share_enough(self, contexts: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Return False for pairs whose flanks have too little bag-of-words overlap to pass `_may_repeat`."""
        (query, source), overlap = contexts, np.minimum(*histograms).sum(
            axis=2, dtype=histograms.dtype
        ).astype(np.int64)
        mismatch = np.pad(
            (query != source) | (query == 0), [(0, 0), (1, 1)], constant_values=True
        )
        prefix_len = np.column_stack(
            [
                mismatch[:, self.reach :: -1].argmax(1),
                mismatch[:, -self.reach - 1 :].argmax(1),
            ]
        )
        exact_len, max_matches = (
            self.seed_words + counts.sum(axis=1) for counts in (prefix_len, overlap)
        )
        # An alignment must end on matching words, so it has no edits unless a word matches beyond the exact region.
        min_matches = (
            self.min_words * np.where(max_matches > exact_len, self.min_identity, 1)
            - 1e-5
        )
        min_cost = (self.reach - overlap) * int(_EDIT * self.min_identity)
        return (max_matches >= min_matches) | self._may_run_out(
            min_cost, self.reach - prefix_len
        ).any(axis=1)

    def _may_run_out(self, cost: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Return whether the fixed-point edit `cost` is within budget for the last `n_words` of a flank."""
        return cost / _EDIT <= (1 - self.min_identity) * (self.min_words + n_words) + 3

    def _flank(self, query: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, ...]:
        """Score how flank pairs can extend a match. An insertion also adds length, so it costs less than a full edit.

        Returns the common prefix length; the slack (unused edit budget) for each extension length that ends on
        matching words; the maximum slack excluding isolated chance matches; and whether an alignment may reach
        the end of the flank.
        """
        prefix_len = np.logical_and.accumulate(
            (query == source) & (query > 0), axis=1
        ).sum(axis=1)
        lengths = np.arange(self.reach + 1)[:, None]
        pair_idx = np.arange(len(query))
        remaining = self.reach - prefix_len
        query, source = (
            np.pad(side, [(0, 0), (0, self.reach)])[pair_idx, prefix_len + lengths[:-1]]
            for side in (query, source)
        )
        inf_cost = 2 * _EDIT * self.reach
        edit_cost, inf_cost = np.array(
            [_EDIT, inf_cost], np.min_scalar_type(-3 * inf_cost)
        )
        gap_costs = (lengths * int(_EDIT * self.min_identity)).astype(edit_cost.dtype)
        costs = np.repeat(gap_costs, len(pair_idx), axis=1)
        prev_mismatch = np.ones(source.shape, bool)
        end_cost = np.zeros_like(costs)
        strict_end_cost = np.full_like(costs, inf_cost)
        edge_cost = costs[remaining, pair_idx]
        for length, word in enumerate(query, start=1):
            mismatch = (source != word) | (word == 0)
            match_cost = costs[:-1] + mismatch * inf_cost
            is_isolated = prev_mismatch & (
                match_cost
                > (np.maximum(lengths[1:], length) * _EDIT // 2).astype(edit_cost.dtype)
            )
            end_cost[length], strict_end_cost[length] = match_cost.min(axis=0), (
                match_cost + is_isolated * inf_cost
            ).min(axis=0)
            costs[1:] = (
                np.minimum(costs[:-1] + mismatch * edit_cost, costs[1:] + edit_cost)
                - gap_costs[1:]
            )
            costs[0], prev_mismatch[1:] = length * _EDIT, mismatch[:-1]
            for shift in 1 << np.arange(self.reach.bit_length()):
                costs[shift:] = np.minimum(costs[shift:], costs[:-shift])
            costs += gap_costs
            edge_cost = np.minimum(
                edge_cost,
                np.where(
                    remaining == length, costs.min(axis=0), costs[remaining, pair_idx]
                ),
            )
        max_edit_rate = 1 - self.min_identity
        slack, strict_slack = (
            max_edit_rate * lengths - cost / _EDIT
            for cost in (end_cost, strict_end_cost)
        )
        return (
            prefix_len,
            slack,
            strict_slack.max(axis=0),
            self._may_run_out(edge_cost, remaining),
        )

    @cached_property
    def _known_flank(self) -> _FlankCache:
        return _FlankCache(self._flank)

    def _reachable(
        self, query: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flank pairs with words that no alignment can reach set to 0."""
        bin_offsets = np.arange(len(query))[:, None] * _FINE_WORD_CLASSES
        for _ in range(2):
            is_present = np.zeros(len(query) * _FINE_WORD_CLASSES, bool)
            is_present[bin_offsets + source % _FINE_WORD_CLASSES] = True
            may_match = is_present.take(bin_offsets + query % _FINE_WORD_CLASSES) & (
                query > 0
            )
            query, source = source, query * within_x_drop(
                may_match, self.min_words, self.min_identity
            )
        return query, source

    def _may_repeat(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Vectorized prefilter: return False for context pairs that `_repeats` is guaranteed to reject."""
        sides = np.s_[:, self.reach - 1 :: -1], np.s_[:, -self.reach :]
        flanks = [self._reachable(query[side], source[side]) for side in sides]
        prefix_len, (left_slack, right_slack), strict_slack, may_reach_edge = zip(
            *(self._known_flank(*pair) for pair in flanks)
        )
        may_reach_edge = np.array(may_reach_edge) & np.array(flanks)[..., -1].any(
            axis=1
        )
        exact_len = self.seed_words + sum(prefix_len)
        slack = (1 - self.min_identity) * exact_len + 1e-6
        right_slack = np.maximum.accumulate(right_slack[::-1])[::-1]
        min_right_len = np.maximum(
            self.min_words - exact_len - np.arange(self.reach + 1)[:, None], 0
        )
        is_long_enough = (
            left_slack + slack + np.take_along_axis(right_slack, min_right_len, axis=0)
        ).max(axis=0) >= 0
        is_significant = (
            np.maximum(
                strict_slack[0] + right_slack[0],
                strict_slack[1] + left_slack.max(axis=0),
            )
            + slack
            >= 0
        )
        return (
            (exact_len >= self.min_words)
            | (is_long_enough & is_significant)
            | np.logical_or(*may_reach_edge)
        )

    def _repeats(self, query: np.ndarray, source: np.ndarray) -> bool | None:
        """Return whether the seed extends into a passage, or None if that depends on words outside the contexts."""
        left, right = (memoryview(context[context > 0]) for context in (query, source))
        anchor = tuple(
            int(np.count_nonzero(context[: self.reach])) for context in (query, source)
        )
        is_truncated = [
            context[edge] for context in (query, source) for edge in (0, -1)
        ]
        for core in align_chain(left, right, [anchor], self.min_identity):
            if core.x_end - core.x >= self.min_words:
                return True
            extended, reaches_edge = extend_alignment(
                left, right, core, is_truncated, self.min_words, self.min_identity
            )
            if extended.x_end - extended.x >= self.min_words:
                return True
            if reaches_edge:
                return None
        return False
