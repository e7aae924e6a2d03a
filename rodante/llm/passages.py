"""Detect exact and near-duplicate passages across documents using seed-chain-align.

1. Extract every word k-mer as a seed. Seeds are short enough that the allowed edits cannot destroy them all.
2. Join each occurrence of a seed to two others: the first in the corpus and the immediately preceding
   one. A passage in a million documents therefore produces two million matches instead of all pairs.
3. Chain the matches between a document and each earlier document.
4. Fetch and align only the words around candidate chains. An alignment that reaches the edge of its
   excerpt is retried with a wider one, until it is stopped by its score or by the end of the text.

Step 2 can miss a source if documents both before and after it contain fragments of the passage.
Two fallback searches compensate for this, and both consider every occurrence:

- Where a long run of shared seeds is not covered by a passage, the four steps run again, using every
  minimum-length passage around those seeds as a seed. This finds the exact repeats.
- For seeds with more occurrences than step 2 joins, all occurrences are compared by their context; see
  `crowds`. This finds the edited repeats. The cost is quadratic in the number of similar occurrences,
  where all occurrences within one run of a repeated word count as one.

A repeat then goes unreported only if other passages already cover its seeds and connect its documents.

Full texts are never joined to each other. There is one seed per word, so seeds are never persisted;
seeds and matches are shuffled in compressed blocks to partitions of bounded size. The texts are
shuffled once, by id, and all excerpt requests are co-partitioned with them.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from rodante.llm.arrays import (
    as_list,
    bounded_slices,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    stable_argsort,
    winnow,
)
from rodante.llm.blocks import BLOCK_SCHEMA, PartitionedRows, Shares, to_blocks
from rodante.llm.chaining import (
    Alignment,
    Match,
    align_chain,
    collinear_chains,
    lcs_length,
    extend_alignment,
)
from rodante.llm.crowds import (
    SEED_GROUP_SCHEMA,
    PEER_KEY_SCHEMA,
    SPAN_SCHEMA,
    FrequentSeedSearch,
    select_candidate_runs,
)
from rodante.llm.tasks import (
    SLICE_BYTES,
    Batches,
    to_record_batch,
    checkpoint_by_key,
    map_batches,
    map_groups,
    iter_slices,
    whole_text,
    checkpoint_and_release_shuffle,
    write_temp_table,
)
from rodante.llm.words import Words
from rodante.operators.components import connected_components, relabel
from rodante.operators.lookup import lookup, bloom_filter_lookup
from rodante.operators.ordered import (
    OrderedGroups,
    first_value,
    group_total,
    previous_non_null,
)
from rodante.operators.rows import union_all
from rodante.operators.sizing import Measured
from rodante.operators.skew import find_hot_keys
from rodante.settings import get_shuffle_partitions, task_bytes, get_task_rows

_CHAINS_PER_BUNDLE = 1024
# Starting a Python task costs about as much as aligning this many chains.
_LEAST_CHAINS_PER_TASK = 256
_MARGIN_GROWTH = 16
_TEXT_BYTES_PER_SHARE = 2 << 20
# These low bits of a seed select its partition; only the remaining bits are shuffled.
_SHARE_BITS = 24
# Expected count in the hot-seed sample for a seed with enough occurrences to fill one task.
_HITS_IF_HOT = 100
_MOST_HITS_PER_TEXT = 10
_MOST_HOT_SEEDS = 100_000
_MOST_HOLDERS_PER_SIDE = 16_384
# Disk budget for the contexts stored at any one time, as a multiple of the total text size.
_CONTEXT_BYTES_PER_TEXT_BYTE = 1.5
# Maximum linked documents tracked per document. Any others are searched as if they were not linked.
_MOST_KNOWN_LINKS = 32
_BITMAP_CELLS = 1 << 19
# A seed with this many occurrences is frequent: joining to the first and previous ones no longer covers all pairs.
_CROWD = 4
# Each occurrence of a frequent seed has one row with the occurrence count, `holders`, and `shape`: a hash of all their
# locations relative to this one. A row whose source is not an earlier document only marks the seed as shared.
_MATCH_COLUMNS = (
    "doc_id",
    "position",
    "source_id",
    "source_position",
    "holders",
    "shape",
)

_POSITIONS = pa.list_(pa.int32())
_SIDE = pa.struct(
    {"doc_id": pa.int64(), "is_source": pa.bool_(), "anchors": _POSITIONS}
)
_SEEDS = pa.schema({"seed": pa.int64(), "doc_id": pa.int64(), "position": pa.int32()})
_CHAINS = pa.schema(
    {
        "doc_id": pa.int64(),
        "chains": pa.list_(pa.list_(_SIDE)),
        "suspects": _POSITIONS,
        "crowded": pa.list_(pa.int32()),
        "rare": pa.list_(pa.int64()),
    }
)
_CROWDED = pa.schema(
    {
        "doc_id": pa.int64(),
        "crowded": pa.list_(pa.int32()),
        "component": pa.int64(),
        "spans": pa.list_(pa.int64()),
    }
)
_SIZED_CROWDED = _CROWDED.append(pa.field("context_bytes", pa.int64()))
_EXCERPTS = pa.schema(
    {
        "pair": pa.int64(),
        "is_source": pa.bool_(),
        "doc_id": pa.int64(),
        "offset": pa.int64(),
        "first_word": pa.int64(),
        "is_cut": pa.list_(pa.bool_()),
        "chains": pa.list_(pa.struct({"chain": pa.int64(), "anchors": _POSITIONS})),
        "text": pa.string(),
    }
)
_PASSAGES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "source_doc_id": pa.int64(),
        "source_start": pa.int64(),
        "source_end": pa.int64(),
        "n_words": pa.int64(),
        "identity": pa.float64(),
        "first_word": pa.int64(),
        "unfinished_chain": pa.int64(),
    }
)


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria: a repeat has at least `min_words` words, of which a `min_identity` fraction is unedited.

    Any `seed_words + window - 1` consecutive words contain a seed. Unless `seed_words` is set, this is
    the longest unedited run guaranteed in every repeat: 4 words by default. Longer or sparser seeds are
    cheaper but miss edited repeats. A chain scores 1 per matched word and is penalized `gap_cost` per
    skipped word.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int | None = None
    window: int = 1
    gap_cost: float = 0.05

    def __post_init__(self):
        if self.seed_words is None:
            unedited_run = min(
                words // (edits + 1) for words, edits in self._hardest_repeats()
            )
            object.__setattr__(self, "seed_words", unedited_run - self.window + 1)
        if self.seed_words < 1 or self.seed_words + self.window - 1 > self.min_words:
            raise ValueError("the shortest passage must be long enough to hold a seed")

    def _hardest_repeats(self) -> Iterator[tuple[int, int]]:
        """Yield the shortest repeat lengths, each with its maximum number of edits."""
        for words in range(self.min_words, 2 * self.min_words + 1):
            yield words, int(words * (1 - self.min_identity) + 1e-9)

    @property
    def exact_span(self) -> int:
        """Minimum number of words spanned by the seeds of an exact repeat."""
        return self.min_words - 2 * (self.window - 1)

    @property
    def least_seeds(self) -> int:
        """Minimum number of intact seeds in a repeat, given that an edit destroys only the seeds it overlaps."""
        return min(self.seed_spans)

    @property
    def seed_spans(self) -> dict[int, int]:
        """Maximum length in words of a short repeat, keyed by its guaranteed number of intact seeds."""
        run = self.seed_words + self.window - 1
        repeats = self._hardest_repeats()
        return {
            max(1, (words + 1 - run * (edits + 1)) // self.window): words
            for words, edits in repeats
        }

    @property
    def short_excerpt(self) -> int:
        """Length in words below which an excerpt is prefiltered by its shared word count before alignment."""
        return 3 * self.min_words

    def crowd_search(self, tile_side: int) -> FrequentSeedSearch:
        max_edits = max(edits for _, edits in self._hardest_repeats())
        min_pairs = min(
            words - 1 - 2 * edits for words, edits in self._hardest_repeats()
        )
        return FrequentSeedSearch(
            self.min_words,
            self.min_identity,
            self.seed_words,
            max_edits,
            min_pairs,
            tile_side,
        )


def _words(texts: pa.Array) -> Words:
    return Words.between_spaces(pc.ascii_lower(texts))


def _text_slices(batches: Batches) -> Batches:
    return (batch[part] for batch in batches for part in iter_slices(batch["text"]))


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an integer list array and the offset of each list."""
    return lists.flatten().to_numpy().astype(np.int64), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _number_repeated_seeds(
    seeds: np.ndarray, text: np.ndarray, positions: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """For seeds repeated within a text, return rows to drop, rows that also get a numbered seed, and those seeds.

    A periodic text has the same seed in every period. Keeping two per window plus the last is enough.
    Numbering them matches the n-th occurrence to the n-th in another document, which aligns the two.
    """
    digests = (seeds >> 24) + text.view(np.uint64)
    order = stable_argsort(digests)
    is_equal = np.diff(digests[order]) == 0
    is_repeated = np.zeros(len(seeds), bool)
    is_repeated[order[1:][is_equal]] = is_repeated[order[:-1][is_equal]] = True
    rows = np.flatnonzero(is_repeated)[stable_argsort(seeds[is_repeated])]
    seeds = seeds[rows]
    text = text[rows]
    positions = positions[rows]
    half_window = max(1, window // 2)
    periodic_runs = run_offsets(
        seeds, text, np.cumsum(np.diff(positions, prepend=0) > half_window)
    )
    is_kept = np.zeros(len(seeds), bool)
    is_kept[run_offsets(seeds, text, positions // half_window)[:-1]] = is_kept[
        periodic_runs[1:] - 1
    ] = True
    kept_idx = np.flatnonzero(is_kept)
    ordinal = concat_ranges(
        0, np.diff(run_offsets(seeds[kept_idx], text[kept_idx]))
    ).astype(np.uint64)
    repeat_idx = kept_idx[ordinal > 0]
    return (
        rows[~is_kept],
        rows[repeat_idx],
        mix64(seeds[repeat_idx] + ordinal[ordinal > 0]),
    )


def _extract_seeds(
    batches: Batches,
    rule: PassageRule,
    is_wanted: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Batches:
    """Yield the seeds of each text or, if there is an `around` column, only those covering one of its word positions.

    `is_wanted` filters seeds by hash. Numbered seeds are kept or dropped together with their base seed.
    """
    for batch in _text_slices(batches):
        words = _words(batch["text"])
        # The hash only affects which k-mers become seeds when the window is larger than 1.
        hashes = words.hashes if rule.window > 1 else words.digests
        word_idx, seeds = winnow(hashes, words.first, rule.seed_words, rule.window)
        if is_wanted:
            is_selected = is_wanted(seeds.view(np.int64))
            word_idx = word_idx[is_selected]
            seeds = seeds[is_selected]
        text_idx = segment_ids(np.diff(word_idx.searchsorted(words.first)))
        positions = word_idx - words.first[text_idx]
        dropped_rows, repeat_rows, numbered_seeds = _number_repeated_seeds(
            seeds, text_idx, positions, rule.window
        )
        kept_rows = np.delete(np.arange(len(seeds)), dropped_rows)
        rows = np.append(kept_rows, repeat_rows)
        seeds = np.append(seeds[kept_rows], numbered_seeds)
        if "around" in batch.schema.names:
            around = batch["around"]
            targets = np.sort(
                np.repeat(words.first[:-1], around.value_lengths())
                + around.flatten().to_numpy()
            )
            has_target = targets.searchsorted(word_idx[rows]) < targets.searchsorted(
                word_idx[rows] + rule.seed_words
            )
            rows, seeds = rows[has_target], seeds[has_target]
        columns = [
            seeds.view(np.int64),
            batch["doc_id"].take(text_idx[rows]),
            positions[rows].astype(np.int32),
        ]
        yield pa.record_batch(columns, schema=_SEEDS)


def _link_seed_occurrences(seeds: Measured) -> OrderedGroups:
    """Annotate each seed occurrence with the seed's first (`first`) and previous (`before`) occurrences."""
    location = struct(
        F.col("doc_id").alias("source_id"), F.col("position").alias("source_position")
    )
    # A heavily duplicated text makes all its seeds hot at once, so even moderately hot seeds must not share a task.
    hot_threshold = (
        1 + seeds.row_count // get_shuffle_partitions(seeds.frame.sparkSession) // 2
    )
    occurrences = OrderedGroups.of(
        seeds, ["seed"], ["doc_id", "position"], hot_threshold
    )
    return occurrences.with_columns(
        first=first_value(location), before=previous_non_null(location)
    )


def _seed_matches(linked: DataFrame) -> DataFrame:
    """Convert linked seed occurrences to rows of `_MATCH_COLUMNS`."""
    sources = posexplode(
        array_compact(array_distinct(F.array("first", "before")))
    ).alias("index", "source")
    seed_stats = [
        when(F.col("index") == 0, F.col(name)).otherwise(0).alias(name)
        for name in ("holders", "shape")
    ]
    return linked.select("*", sources).select(
        "doc_id", "position", "source.*", *seed_stats
    )


def _match_hot_seeds(seeds: Measured) -> DataFrame:
    """Compute the matches of `_match_seed_partition` for seeds with too many occurrences for one task."""
    offset = F.col("position") - F.col("first.source_position")
    totals = {
        "size": group_total(lit(1)),
        "shape": group_total(F.hash("doc_id", offset)),
    }
    groups = _link_seed_occurrences(seeds).with_columns(**totals)
    stats = {
        "holders": when(F.col("size") >= _CROWD, F.col("size")).otherwise(0),
        "shape": F.col("shape") + offset,
    }
    return _seed_matches(groups.frame.where("size > 1").withColumns(stats))


def _find_hot_seeds(texts: DataFrame, rule: PassageRule) -> np.ndarray:
    """Estimate which seeds are too frequent for one task. This only affects how their matches are computed."""
    max_rows = get_task_rows(texts.sparkSession)
    rate = min(1.0, _HITS_IF_HOT / max_rows)
    sample = map_batches(
        texts.sample(fraction=rate, seed=0), partial(_extract_seeds, rule=rule), _SEEDS
    )
    # A few repetitive texts do not imply a hot seed, so a text's occurrences count in full only up to a cap.
    hits = F.sum(
        least("count", greatest(lit(_MOST_HITS_PER_TEXT), rate * F.col("count")))
    ).alias("hits")
    counts = sample.groupBy("seed", "doc_id").count().groupBy("seed").agg(hits)
    hottest = (
        counts.where(F.col("hits") > max(rate * max_rows, _CROWD))
        .orderBy(desc("hits"))
        .take(_MOST_HOT_SEEDS)
    )
    return np.array([row.seed for row in hottest], np.int64)


def _partition_seeds(
    batches: Batches, rule: PassageRule, hot_seeds: np.ndarray, shares: Shares
) -> Iterator[PartitionedRows]:
    for batch in _extract_seeds(batches, rule):
        regular_seeds = (
            batch.filter(~np.isin(batch["seed"], hot_seeds))
            if len(hot_seeds)
            else batch
        )
        seed, doc, position = (column.to_numpy() for column in regular_seeds.columns)
        high_bits = (seed.view(np.uint64) >> _SHARE_BITS).view(np.int64)
        partition_ids = (seed.astype(np.uint32) & (1 << _SHARE_BITS) - 1) % shares.count
        yield partition_ids, np.column_stack([doc, position, high_bits])


def _partition_matches(columns: list[np.ndarray], shares: Shares) -> PartitionedRows:
    rows = np.column_stack(columns)
    return mix64(rows[:, 0].astype(np.uint64)) % np.uint64(shares.count), rows


def _match_seed_partition(seeds: np.ndarray) -> list[np.ndarray]:
    """Return the `_MATCH_COLUMNS` for a partition that contains all occurrences of its seeds."""
    order = stable_argsort(seeds[:, 2])
    sizes = np.diff(run_offsets(seeds[:, 2].take(order)))
    seeds = seeds.take(order[np.repeat(sizes > 1, sizes)], axis=0)
    sizes = sizes[sizes > 1]
    doc, x, seed = seeds.take(
        stable_argsort(segment_ids(sizes), seeds[:, 0], seeds[:, 1]), axis=0
    ).T
    groups = run_offsets(seed)
    first = np.repeat(groups[:-1], sizes)
    last = np.repeat(groups[1:] - 1, sizes)
    rows = np.arange(len(doc))
    frequency = np.repeat(sizes * (sizes >= _CROWD), sizes) * (doc[first] < doc[last])
    offset = x - x[first]
    digests = mix64(mix64(doc.astype(np.uint64)) + offset.view(np.uint64)).view(
        np.int64
    )
    shape = (
        (np.repeat(np.add.reduceat(digests, groups[:-1]), sizes) + offset)
        % (1 << 32)
        * (frequency > 0)
    )
    # Infrequent seeds also link to later occurrences, so each occurrence lists every document that shares its seed.
    links = [
        ((frequency > 0) | (doc[first] < doc), first),
        ((first < rows - 1) & (np.roll(doc, 1) < doc), rows - 1),
        ((frequency == 0) & (rows + 1 < last) & (doc < np.roll(doc, -1)), rows + 1),
        ((frequency == 0) & (doc < doc[last]), last),
    ]
    linked = [np.flatnonzero(is_linked) for is_linked, _ in links]
    target = np.concatenate(linked)
    source = np.concatenate([other[idx] for idx, (_, other) in zip(linked, links)])
    seed_stats = (
        np.pad(column[linked[0]], (0, len(target) - len(linked[0])))
        for column in (frequency, shape)
    )
    return [
        doc[target],
        x[target],
        doc[source],
        x[source] * (source <= target),
        *seed_stats,
    ]


def _build_match_blocks(
    texts: DataFrame, rule: PassageRule, shares: Shares
) -> DataFrame:
    """Return all seed matches for the texts, in blocks partitioned by document."""
    hot_seeds = _find_hot_seeds(texts, rule)

    def match_partitions(parts: Iterator[np.ndarray]) -> Batches:
        return to_blocks(
            _partition_matches(_match_seed_partition(part), shares) for part in parts
        )

    def extract_hot_seeds(batches: Batches) -> Batches:
        return (
            batch.filter(np.isin(batch["seed"], hot_seeds))
            for batch in _extract_seeds(batches, rule)
        )

    seeds = map_batches(
        texts,
        lambda batches: to_blocks(_partition_seeds(batches, rule, hot_seeds, shares)),
        BLOCK_SCHEMA,
    )
    matches = shares.map(
        seeds, columns=3, key=2, work=match_partitions, returns=BLOCK_SCHEMA
    )
    if not len(hot_seeds):
        return matches
    hot_occurrences = write_temp_table(
        map_batches(texts, extract_hot_seeds, _SEEDS), "seeds"
    )
    return matches.union(_matches_to_blocks(_match_hot_seeds(hot_occurrences), shares))


def _matches_to_blocks(matches: DataFrame, shares: Shares) -> DataFrame:
    def partition_batches(batches: Batches) -> Batches:
        return to_blocks(
            _partition_matches([col.to_numpy() for col in batch.columns], shares)
            for batch in batches
        )

    return map_batches(matches.select(*_MATCH_COLUMNS), partition_batches, BLOCK_SCHEMA)


def _find_candidate_chains(
    batch: pa.RecordBatch, rule: PassageRule, least_seeds: int
) -> Iterator[tuple[int, int, list[Match]]]:
    """Yield (document, source, matches) for each chain with enough seeds, ordered by document."""
    doc, x, source, y = (
        batch[name].to_numpy()
        for name in ("doc_id", "position", "source_id", "source_position")
    )
    order = stable_argsort(doc, source, x - y, x)
    doc = doc[order]
    x = x[order]
    source = source[order]
    y = y[order]
    # Merge adjacent seeds on the same diagonal into one match.
    runs = run_offsets(
        doc, source, x - y, np.cumsum(np.diff(x, prepend=0) > rule.window)
    )
    run_starts = runs[:-1]
    matches = np.column_stack(
        [
            x[run_starts],
            y[run_starts],
            x[runs[1:] - 1] - x[run_starts] + rule.seed_words,
        ]
    )
    pairs = run_offsets(doc[run_starts], source[run_starts])
    is_candidate = (
        np.add.reduceat(matches[:, 2] - rule.seed_words + 1, pairs[:-1]) >= least_seeds
    )
    # All seeds in a periodic run may match the same source seed, which a chain can use only once.
    is_candidate &= (
        np.maximum.reduceat(y, runs[pairs[:-1]])
        - np.minimum.reduceat(y, runs[pairs[:-1]])
        + 1
        >= least_seeds
    )
    for low, high in zip(
        pairs[:-1][is_candidate].tolist(), pairs[1:][is_candidate].tolist()
    ):
        hits = [Match(*match) for match in matches[low:high].tolist()]
        for chain in (
            collinear_chains(hits, rule.gap_cost, max_gap=2 * rule.min_words)
            if len(hits) > 1
            else [hits]
        ):
            if (
                sum(match.length - rule.seed_words + 1 for match in chain)
                >= least_seeds
            ):
                yield doc[run_starts[low]], source[run_starts[low]], chain


def _sides_to_align(
    doc_id: int, candidates: Iterator[tuple[int, int, list[Match]]], rule: PassageRule
) -> Iterator[list]:
    """Yield both sides of each chain between a document and one source, greedily by most uncovered words.

    Words are covered by a match of at least `min_words`, and chains entirely within covered words are
    skipped. A periodic text, which matches at every word, is therefore covered only once.
    """
    chains = sorted(
        (-sum(match.length for match in chain), source_id, chain)
        for _, source_id, chain in candidates
    )
    covered = bytearray(max(chain[-1].x + chain[-1].length for _, _, chain in chains))
    while chains:
        priority, source_id, chain = heapq.heappop(chains)
        if 0 not in covered[chain[0].x : chain[-1].x + chain[-1].length]:
            continue
        new_words = sum(covered.count(0, x, x + length) for x, _, length in chain)
        if new_words < -priority:
            heapq.heappush(chains, (-new_words, source_id, chain))
            continue
        xs, ys = zip(
            *(
                (x + shift, y + shift)
                for x, y, length in chain
                for shift in (0, length - 1)
            )
        )
        yield [(doc_id, False, xs), (source_id, True, ys)]
        for x, _, length in chain:
            if length >= rule.min_words:
                covered[x : x + length] = b"\1" * length


def _find_exact_repeat_candidates(
    batch: pa.RecordBatch, rule: PassageRule
) -> dict[int, np.ndarray]:
    """Return, per document, the positions of matched seeds in runs dense and long enough to be an exact repeat."""
    doc, x = batch["doc_id"].to_numpy(), batch["position"].to_numpy()
    order = stable_argsort(doc, x)
    doc, x = doc[order], x[order]
    runs = run_offsets(doc, np.cumsum(np.diff(x, prepend=0) > rule.window))
    is_long = np.repeat(
        x[runs[1:] - 1] - x[runs[:-1]] + rule.seed_words >= rule.exact_span,
        np.diff(runs),
    )
    candidate_idx = np.flatnonzero(is_long)[run_offsets(doc[is_long], x[is_long])[:-1]]
    doc, x = doc[candidate_idx], x[candidate_idx].astype(np.int32)
    return {doc[low]: x[low:high] for low, high in pairwise(run_offsets(doc))}


def _group_by_document(doc_ids: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    return {
        doc_ids[low]: rows[low:high].ravel()
        for low, high in pairwise(run_offsets(doc_ids))
    }


def _rare_seed_runs(matches: np.ndarray) -> dict[int, np.ndarray]:
    """Return, per document, the position, length and matching document of each run of matches."""
    doc, x, other_doc = matches[
        stable_argsort(matches[:, 0], matches[:, 2], matches[:, 1]), :3
    ].T
    runs = run_offsets(doc, other_doc, x - np.arange(len(x)))
    return _group_by_document(
        doc[runs[:-1]],
        np.column_stack([x[runs[:-1]], np.diff(runs), other_doc[runs[:-1]]]),
    )


def _frequent_seed_runs(
    matches: np.ndarray, rule: PassageRule
) -> tuple[dict[int, np.ndarray], ...]:
    """Return, per document, the position, length, frequency and group id of each run of co-occurring frequent seeds.

    The group id is a hash of the first occurrence. The second result is the `_rare_seed_runs` of the other seeds.
    A run is dropped if too few nearby seeds are shared, across all other documents combined, to form a repeat.
    """
    doc, x, _, _, frequency, shape = matches.T
    order = stable_argsort(doc, x, -frequency)
    seed_offsets = run_offsets(doc[order], x[order])
    doc, x, source, y, frequency, shape = matches.take(
        order[seed_offsets[:-1]], axis=0
    ).T
    location = (segment_ids(np.diff(run_offsets(doc))) << 32) + x
    coverage_delta = np.zeros(len(x) + 1, np.int64)
    for n_seeds, max_words in rule.seed_spans.items():
        last = location[n_seeds - 1 :]
        is_dense = last - location[: len(last)] + rule.seed_words <= max_words
        coverage_delta[: len(last)] += is_dense
        coverage_delta[n_seeds:] -= is_dense
    runs = run_offsets(location - np.arange(len(x)), frequency, shape)
    is_dense = np.cumsum(coverage_delta)[:-1] > 0
    rare_matches = matches.take(
        order[np.repeat(is_dense & (frequency == 0), np.diff(seed_offsets))], axis=0
    )
    is_kept = (is_dense & (frequency > 0))[runs[:-1]]
    run_starts = runs[:-1][is_kept]
    group_ids = mix64(
        mix64(source[run_starts].view(np.uint64)) + y[run_starts].view(np.uint64)
    ).view(np.int64)
    frequency = np.minimum(frequency[run_starts], np.iinfo(np.int32).max)
    frequent_runs = np.column_stack(
        [x[run_starts], np.diff(runs)[is_kept], frequency, group_ids]
    ).astype(np.int32)
    return _group_by_document(doc[run_starts], frequent_runs), _rare_seed_runs(
        rare_matches
    )


def _chain_documents(
    parts: Iterator[np.ndarray], rule: PassageRule, least_seeds: int
) -> Batches:
    for rows in parts:
        matches = pa.record_batch(list(rows.T), _MATCH_COLUMNS)
        chains = {}
        matches = matches.filter(pc.less(matches["source_id"], matches["doc_id"]))
        for (doc_id, _), group in groupby(
            _find_candidate_chains(matches, rule, least_seeds), lambda chain: chain[:2]
        ):
            chains.setdefault(doc_id, []).extend(_sides_to_align(doc_id, group, rule))
        columns = (
            chains,
            _find_exact_repeat_candidates(matches, rule),
            *_frequent_seed_runs(rows, rule),
        )
        yield to_record_batch(
            [
                (doc, *(col.get(doc, []) for col in columns))
                for doc in set().union(*columns)
            ],
            _CHAINS,
        )


def _extract_excerpts(batches: Batches, margin: int) -> Batches:
    """Extract an excerpt for each requested side of a pair's chains, padded by `margin` words so alignments can extend."""
    for batch in _text_slices(batches):
        words, sides = _words(batch["text"]), batch["sides"].flatten()
        text_idx, (anchors, bounds) = segment_ids(
            batch["sides"].value_lengths().to_numpy()
        ), _flatten_lists(sides.field("anchors"))
        pair, is_source = (
            sides.field(name).to_numpy(zero_copy_only=False)
            for name in ("pair", "is_source")
        )
        groups = run_offsets(text_idx, pair, is_source)
        text_idx, pair, is_source = (
            column[groups[:-1]] for column in (text_idx, pair, is_source)
        )
        first = words.first[text_idx]
        count = words.counts[text_idx]
        low = np.maximum(
            np.minimum.reduceat(anchors[bounds[:-1]], groups[:-1]) - margin, 0
        )
        high = np.minimum(
            np.maximum.reduceat(anchors[bounds[1:] - 1], groups[:-1]) + 1 + margin,
            count,
        )
        anchors = list_array(
            (anchors - np.repeat(low, np.diff(bounds[groups]))).astype(np.int32), bounds
        )
        chains = list_array(
            pa.StructArray.from_arrays(
                [sides.field("chain"), anchors], ["chain", "anchors"]
            ),
            groups,
        )
        is_cut = list_array(
            np.column_stack([low > 0, high < count]).ravel(), 2 * np.arange(len(groups))
        )
        starts, ends, doc = (
            words.starts[first + low],
            words.ends[first + high - 1],
            batch["doc_id"].take(text_idx),
        )
        columns = (
            pair,
            is_source,
            doc,
            words.code_points_before(first + low),
            low,
            is_cut,
            chains,
        )
        for part in bounded_slices(ends - starts, SLICE_BYTES):
            excerpts = [
                words.data[start:end].tobytes()
                for start, end in zip(starts[part], ends[part])
            ]
            yield pa.record_batch(
                [*(column[part] for column in columns), excerpts], schema=_EXCERPTS
            )


def _is_within_passage(start: int, stop: int, passages: list[Alignment]) -> bool:
    return any(passage.x <= start and stop <= passage.x_end for passage in passages)


def _add_chain(
    passages: list[Alignment],
    left: memoryview,
    right: memoryview,
    anchors: list,
    is_cut: list,
    rule: PassageRule,
) -> list[Alignment] | None:
    """Return `passages` plus those aligned from a chain's anchors, or None if one reaches a truncated edge (`is_cut`)."""
    start, stop = anchors[0][0], anchors[-1][0] + 1
    if _is_within_passage(start, stop, passages):
        return passages
    # Most short chains are a common phrase in unrelated text, which the LCS length rules out faster than an alignment.
    if (
        len(left) < rule.short_excerpt
        and lcs_length(left, right) / rule.min_words < rule.min_identity
    ):
        return passages
    for core in align_chain(left, right, anchors, rule.min_identity):
        if not _is_within_passage(core.x, core.x_end, passages):
            if any(
                compress(
                    (
                        not core.x,
                        core.x_end == len(left),
                        not core.y,
                        core.y_end == len(right),
                    ),
                    is_cut,
                )
            ):
                return None
            extended, is_truncated = extend_alignment(
                left, right, core, is_cut, rule.min_words, rule.min_identity
            )
            if is_truncated:
                return None
            if extended.x_end - extended.x >= rule.min_words:
                passages = [
                    *(
                        prev
                        for prev in passages
                        if not _is_within_passage(prev.x, prev.x_end, [extended])
                    ),
                    extended,
                ]
    return passages


def _count_shared_words(words: Words) -> np.ndarray:
    """For texts stored in consecutive pairs, count the words each shares with the other, ignoring order."""
    text_idx = segment_ids(words.counts)
    keys = np.sort(
        text_idx >> 1 << 32 | (words.digests >> 33).view(np.int64) << 1 | text_idx & 1
    )
    runs = run_offsets(keys >> 1)
    second_counts = np.add.reduceat(keys & 1, runs[:-1])
    return np.repeat(
        np.bincount(
            keys[runs[:-1]] >> 32,
            np.minimum(second_counts, np.diff(runs) - second_counts),
        ),
        2,
    )


def _align_excerpts(
    batch: pa.RecordBatch, offsets: np.ndarray, rule: PassageRule
) -> Batches:
    sizes = np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), offsets[:-1])
    for part in bounded_slices(sizes, SLICE_BYTES):
        excerpts = batch[offsets[part.start] : offsets[part.stop]]
        words, chains, rows = _words(excerpts["text"]), excerpts["chains"].flatten(), []
        doc, offset, first_word = (
            as_list(excerpts[name]) for name in ("doc_id", "offset", "first_word")
        )
        digests, first = memoryview(words.digests), words.first.tolist()
        truncated_edges = (
            excerpts["is_cut"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, 2)
            .tolist()
        )
        positions, bounds = (
            array.tolist() for array in _flatten_lists(chains.field("anchors"))
        )
        anchors = [positions[low:high] for low, high in pairwise(bounds)]
        chain_ranges = [
            range(*span)
            for span in pairwise(
                sizes_to_offsets(as_list(excerpts["chains"].value_lengths()))
            )
        ]

        def locate_span(side: int, start: int, stop: int) -> tuple[int, int, int]:
            begin, end = words.span(side, first[side] + start, first[side] + stop)
            return doc[side], offset[side] + begin, offset[side] + end

        is_candidate = _count_shared_words(words) / rule.min_words >= rule.min_identity
        is_candidate |= words.counts >= rule.short_excerpt
        for target in np.flatnonzero(
            is_candidate & ~excerpts["is_source"].to_numpy(zero_copy_only=False)
        ).tolist():
            source, passages = target ^ 1, []
            left, right = (
                digests[first[side] : first[side + 1]] for side in (target, source)
            )
            is_cut = truncated_edges[target] + truncated_edges[source]
            for chain, source_chain in zip(chain_ranges[target], chain_ranges[source]):
                updated = _add_chain(
                    passages,
                    left,
                    right,
                    list(zip(anchors[chain], anchors[source_chain])),
                    is_cut,
                    rule,
                )
                if updated is None:
                    rows.append(
                        (
                            *[None] * (len(_PASSAGES) - 1),
                            chains.field("chain")[chain].as_py(),
                        )
                    )
                else:
                    passages = updated
            for passage in passages:
                spans = *locate_span(target, passage.x, passage.x_end), *locate_span(
                    source, passage.y, passage.y_end
                )
                rows.append(
                    (
                        *spans,
                        passage.x_end - passage.x,
                        passage.identity,
                        first_word[target] + passage.x,
                        None,
                    )
                )
        yield to_record_batch(rows, _PASSAGES)


def _deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).where(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = write_temp_table(
        texts.groupBy("doc_id").count().where("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if not duplicate_ids.row_count:
        return texts
    deduped = (
        lookup(texts, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    return lookup(texts, duplicate_ids, ["doc_id"], "left_anti").unionByName(deduped)


def _join_texts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join requests to texts partitioned by id with `checkpoint_by_key`. More partitions would reshuffle the texts."""
    return texts.join(
        requests.repartition(max(texts.rdd.getNumPartitions(), 1), "doc_id").hint(
            "merge"
        ),
        "doc_id",
    )


def _chain_matches(
    matches: DataFrame, rule: PassageRule, shares: Shares, least_seeds: int = 1
) -> DataFrame:
    """Compute each document's `chains`, exact-repeat candidates (`suspects`) and frequent-seed runs (`crowded`)."""
    chain_documents = partial(_chain_documents, rule=rule, least_seeds=least_seeds)
    return checkpoint_and_release_shuffle(
        shares.map(
            matches, len(_MATCH_COLUMNS), key=0, work=chain_documents, returns=_CHAINS
        )
    )


def _align_chains(chained: DataFrame, texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Align the `chains` into passages, widening each `pair` of excerpts until the alignment fits."""
    spark = texts.sparkSession
    chains = chained.select("doc_id", explode("chains").alias("sides"))
    chains = chains.withColumn("chain", monotonically_increasing_id()).checkpoint()
    # Bundling caps the requests per row, even for a document that a third of the corpus copies.
    bundle = expr(f"pair div {_CHAINS_PER_BUNDLE}").alias("bundle")
    sides = sort_array(
        collect_list(struct("pair", "is_source", "chain", "anchors"))
    ).alias("sides")
    # Wide excerpts would overlap, so the unfinished chains between two documents share one pair.
    shared_pair = F.min("chain").over(
        Window.partitionBy("doc_id", F.col("sides")[1]["doc_id"])
    )
    pending = chains.withColumn("pair", F.col("chain"))
    margin = rule.min_words
    passages = []
    count = chains.count()
    max_tasks = get_shuffle_partitions(spark)
    is_balanced = count <= get_task_rows(spark) or not find_hot_keys(
        spark, chains.select(inline("sides")), ["doc_id"]
    )
    while True:
        requests = (
            pending.select("pair", "chain", inline("sides"))
            .groupBy("doc_id", bundle)
            .agg(sides)
        )
        joined = _join_texts(requests.drop("bundle"), texts)
        n_tasks = min(1 + count // _LEAST_CHAINS_PER_TASK, max_tasks)
        joined = (
            joined.coalesce(n_tasks) if is_balanced else joined.repartition(n_tasks)
        )
        excerpts = map_batches(
            joined, partial(_extract_excerpts, margin=margin), _EXCERPTS
        )
        aligned = map_groups(
            excerpts, ["pair"], partial(_align_excerpts, rule=rule), _PASSAGES, n_tasks
        )
        aligned = write_temp_table(
            checkpoint_and_release_shuffle(aligned), "passages"
        ).frame
        passages.append(
            aligned.where("unfinished_chain IS NULL").drop("unfinished_chain")
        )
        unfinished = aligned.select(F.col("unfinished_chain").alias("chain")).dropna()
        if not (count := unfinished.count()):
            return union_all(passages)
        pending = lookup(chains, unfinished, ["chain"], "left_semi").withColumn(
            "pair", shared_pair
        )
        margin *= _MARGIN_GROWTH


def _uncovered_candidates(suspects: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the `doc_id` and `position` of candidate seeds not covered by any passage."""
    spans = passages.groupBy("doc_id").agg(
        collect_set(struct("first_word", "n_words")).alias("spans")
    )
    covered = "transform(spans, span -> sequence(int(span.first_word), int(span.first_word + span.n_words - 1)))"
    uncovered = coalesce(array_except("suspects", flatten(expr(covered))), "suspects")
    # Candidate positions are sorted, and in most documents a single passage covers them all.
    covers_all = "span.first_word <= suspects[0] AND element_at(suspects, -1) < span.first_word + span.n_words"
    unresolved = lookup(suspects, spans, ["doc_id"]).where(
        f"exists(spans, span -> {covers_all}) IS NOT TRUE"
    )
    return unresolved.select("doc_id", explode(uncovered).alias("position"))


def _matches_covering_positions(
    matches: DataFrame, targets: DataFrame, match_words: int
) -> DataFrame:
    """Keep the matches whose `match_words` words cover one of the `targets`. Both have `doc_id` and `position`."""
    # A match that covers a position starts in the same bucket of `match_words` words, or in the previous one.
    bucket = expr(f"position div {match_words}")
    join_keys = ["doc_id", "stretch"]
    bucketed = targets.withColumn("stretch", explode(F.array(bucket - 1, bucket)))
    nearby = bucketed.groupBy(*join_keys).agg(collect_set("position").alias("places"))
    covers_target = (
        f"exists(places, place -> place - position BETWEEN 0 AND {match_words - 1})"
    )
    return (
        matches.withColumn("stretch", bucket)
        .join(nearby, join_keys)
        .where(covers_target)
        .select(*matches.columns)
    )


def _build_bitmap_filter(hashes_df: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a fixed-size bitmap of one hash column and return a membership test that allows false positives."""
    cell = expr(f"shiftright(hash, 6) & {_BITMAP_CELLS - 1}").alias("cell")
    bits = expr(
        "bit_or(shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 25) & 63)))"
    )
    cell_bits = hashes_df.toDF("hash").groupBy(cell).agg(bits).toArrow()
    bitmap = np.zeros(_BITMAP_CELLS, np.int64)
    bitmap[cell_bits[0].to_numpy()] = cell_bits[1].to_numpy()
    broadcast_bitmap = hashes_df.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        cells = broadcast_bitmap.value.take(hashes >> 6 & _BITMAP_CELLS - 1)
        return (cells >> (hashes & 63)) & (cells >> (hashes >> 25 & 63)) & 1 > 0

    return might_contain


def _find_missed_passages(
    uncovered: Measured, texts: DataFrame, rule: PassageRule, shares: Shares
) -> DataFrame:
    """Find exact repeats that contain an uncovered seed by searching all minimum-length passages."""
    exhaustive = replace(rule, seed_words=rule.min_words, window=1)
    unresolved = _join_texts(
        uncovered.frame.groupBy("doc_id").agg(collect_set("position").alias("around")),
        texts,
    )
    targets = (
        map_batches(unresolved, partial(_extract_seeds, rule=exhaustive), _SEEDS)
        .select("seed")
        .distinct()
    )
    targets = write_temp_table(targets, "seeds")
    candidates = map_batches(
        texts,
        partial(
            _extract_seeds,
            rule=exhaustive,
            is_wanted=_build_bitmap_filter(targets.frame),
        ),
        _SEEDS,
    )
    linked = _link_seed_occurrences(
        write_temp_table(
            bloom_filter_lookup(candidates, targets, ["seed"], "left_semi"), "seeds"
        )
    ).frame
    matches = _seed_matches(
        linked.withColumns({"holders": lit(0), "shape": lit(0)})
    ).where("source_id < doc_id")
    blocks = _matches_to_blocks(
        _matches_covering_positions(matches, uncovered.frame, rule.min_words), shares
    )
    return _align_chains(_chain_matches(blocks, exhaustive, shares), texts, exhaustive)


def _components_and_spans(passages: DataFrame) -> DataFrame:
    """Return each linked document's `component` (the minimum id in it), `spans` and a capped list of `linked` documents."""
    edges = passages.selectExpr("doc_id AS a", "source_doc_id AS b")
    labels = connected_components(edges).frame
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    components = lookup(labels, min_ids, ["component"]).selectExpr(
        "node AS doc_id", "least AS component"
    )
    spans = passages.groupBy("doc_id").agg(
        flatten(collect_set(F.array("first_word", "n_words"))).alias("spans")
    )
    links = edges.union(edges.select("b", "a")).distinct().toDF("doc_id", "other")
    links = links.withColumn(
        "number", row_number().over(Window.partitionBy("doc_id").orderBy("other"))
    )
    links = links.where(F.col("number") <= _MOST_KNOWN_LINKS).groupBy("doc_id")
    return components.join(
        links.agg(collect_list("other").alias("linked")), "doc_id"
    ).join(spans, "doc_id", "left")


def _unresolved_frequent_runs(
    crowded: DataFrame,
    passages: DataFrame,
    rule: PassageRule,
    search: FrequentSeedSearch,
) -> DataFrame:
    """Return the `_SIZED_CROWDED` runs to search. Most others are copies that passages already cover and connect."""
    defaults = {"component": F.col("doc_id"), "spans": F.array(), "linked": F.array()}
    requests = lookup(crowded, _components_and_spans(passages), ["doc_id"])
    requests = requests.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
    # The first document of a component has no source within it, so treat all its words as covered.
    spans = when(expr("doc_id = component"), F.array(lit(0), lit(1 << 31))).otherwise(
        F.col("spans")
    )
    runs = requests.select(*_CROWDED.names).withColumn("spans", spans)
    has_open_peer = _build_bitmap_filter(
        map_batches(
            runs.where("doc_id > component"),
            partial(map, search.open_kin),
            PEER_KEY_SCHEMA,
        )
    )
    groups = map_batches(runs, partial(map, search.crowds), SEED_GROUP_SCHEMA).groupBy(
        "crowd"
    )
    flags = (
        "min(first_doc) < max(last_open) AS is_open",
        "min(low_component) < max(high_component) AS is_mixed",
    )
    groups = checkpoint_and_release_shuffle(
        groups.agg(*map(expr, flags)).where("is_open OR is_mixed")
    )
    is_open, is_mixed = (
        _build_bitmap_filter(groups.where(flag).select("crowd"))
        for flag in ("is_open", "is_mixed")
    )

    def filter_unresolved(batches: Batches) -> Batches:
        for batch in batches:
            for part in iter_slices(batch["crowded"]):
                candidates = select_candidate_runs(
                    batch[part],
                    is_open,
                    has_open_peer,
                    is_mixed,
                    rule.seed_words,
                    rule.seed_spans,
                )
                yield candidates.select(_CROWDED.names).append_column(
                    "context_bytes", search.context_bytes(candidates)
                )

    return checkpoint_and_release_shuffle(
        map_batches(requests, filter_unresolved, _SIZED_CROWDED)
    )


def _crowd_matches(
    requests: DataFrame,
    texts: DataFrame,
    search: FrequentSeedSearch,
    shares: Shares,
    wave: int,
    waves: int,
) -> DataFrame:
    """Search the frequent-seed groups assigned to one pass (`wave`) and return the matches as blocks."""

    def extract_spans(batches: Batches) -> Batches:
        in_wave = (
            search.only_crowds(batch, lambda group_id: group_id % waves == wave)
            for batch in batches
        )
        return (
            spans
            for batch in _text_slices(in_wave)
            for spans in search.stretches(batch, _words(batch["text"]))
        )

    def match_contexts(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        matches = map(search.matches, search.contexts(batch, offsets))
        return to_blocks(
            _partition_matches([*columns, *np.zeros_like(columns[:2])], shares)
            for columns in matches
        )

    spans_df = map_batches(_join_texts(requests, texts), extract_spans, SPAN_SCHEMA)
    return checkpoint_and_release_shuffle(
        map_groups(spans_df, ["tile"], match_contexts, BLOCK_SCHEMA)
    )


def _passages_from_frequent_seeds(
    crowded: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    text_bytes: int,
    rule: PassageRule,
    shares: Shares,
) -> DataFrame:
    """Search all occurrences of the frequent seeds in `crowded` for repeats that add words or links to `passages`."""
    spark = texts.sparkSession
    search = rule.crowd_search(min(get_task_rows(spark), _MOST_HOLDERS_PER_SIDE))
    requests = _unresolved_frequent_runs(
        crowded.coalesce(texts.rdd.getNumPartitions()), passages, rule, search
    )
    # More seeds are frequent in a larger corpus. Searching in multiple passes bounds the disk usage of their contexts.
    disk_budget = max(
        _CONTEXT_BYTES_PER_TEXT_BYTE * text_bytes,
        task_bytes(spark) * spark.sparkContext.defaultParallelism,
    )
    waves = 1 + int(
        (requests.agg(F.sum("context_bytes")).first()[0] or 0) / disk_budget
    )
    matches = union_all(
        [
            _crowd_matches(requests, texts, search, shares, wave, waves)
            for wave in range(waves)
        ]
    )
    return _align_chains(_chain_matches(matches, rule, shares), texts, rule)


def repeated_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Find the passages in each document that repeat a passage from a document with a smaller id.

    Returns `doc_id`, `start`, `end`, their `source_` counterparts, `n_words` and `identity`. Offsets
    are in code points, ends are exclusive, and passages from different sources may overlap. Text is
    split into words on ASCII whitespace, with A-Z lowercased.

    Null or empty texts have no passages, and rows with a null id are skipped. Rows with the same id
    are deduplicated, keeping the lexicographically smallest text. Other columns are ignored, and an
    empty input returns no rows.
    """
    texts = _deduplicate_texts_by_id(docs)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shares = Shares.of(docs.sparkSession, math.ceil(text_bytes / _TEXT_BYTES_PER_SHARE))
    chained = _chain_matches(
        _build_match_blocks(texts, rule, shares), rule, shares, rule.least_seeds
    )
    exact_candidates = chained.where(size("suspects") > 0).select("doc_id", "suspects")
    frequent_runs = chained.where(size("crowded") > 0).select(
        "doc_id", "crowded", "rare"
    )
    # Checkpoint the texts now, reusing the disk space just released by the seed shuffle.
    texts = checkpoint_by_key(texts, "doc_id", text_bytes)
    passages = _align_chains(chained, texts, rule)

    uncovered = write_temp_table(
        _uncovered_candidates(exact_candidates, passages), "unexplained"
    )
    if uncovered.row_count:
        passages = passages.union(_find_missed_passages(uncovered, texts, rule, shares))
    if not frequent_runs.isEmpty():
        passages = passages.union(
            _passages_from_frequent_seeds(
                frequent_runs, passages, texts, text_bytes, rule, shares
            )
        )
    return passages.drop("first_word").distinct()


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return `doc_id` and `text` with all `repeated_passages` removed, keeping only the first occurrence of each."""

    def remove_span(acc: Column, span: Column) -> Column:
        gap_text = substring("text", acc["end"] + 1, span["start"] - acc["end"])
        kept_text = concat(acc["kept"], gap_text)
        end = greatest(acc["end"], span["end"])
        return struct(kept_text.alias("kept"), end.alias("end"))

    span = struct(
        F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")
    )
    spans = (
        repeated_passages(docs, rule)
        .groupBy("doc_id")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    initial = struct(lit("").alias("kept"), lit(0).alias("end"))
    cleaned = aggregate(
        "spans",
        initial,
        remove_span,
        lambda acc: concat(acc["kept"], substr("text", acc["end"] + 1)),
    )
    return lookup(_deduplicate_texts_by_id(docs), spans, ["doc_id"]).select(
        "doc_id", coalesce(cleaned, "text").alias("text")
    )
