"""Collinear chaining of exact matches between two word sequences, and X-drop alignment of the chains.

`x` is a position in the left sequence and `y` a position in the right one.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, compress, count, pairwise, product
from operator import ne
from typing import NamedTuple

import numpy as np

# The lengths of two aligned prefixes, and the number of edits between them.
Point = tuple[int, int, int]

_CORE_PATIENCE = 8


class Match(NamedTuple):
    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    x: int
    y: int
    x_end: int
    y_end: int
    edits: int

    @property
    def identity(self) -> float:
        length = max(self.x_end - self.x, self.y_end - self.y)
        return (length - self.edits) / length


class PrefixMaximum:
    """Fenwick tree for prefix-maximum queries over (score, item) entries at positions 1 .. `size`."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, None)] * (size + 1)

    def offer(self, position: int, score: float, item: int) -> None:
        while position < len(self._nodes):
            if score > self._nodes[position][0]:
                self._nodes[position] = (score, item)
            position += position & -position

    def best_through(self, position: int) -> tuple[float, int | None]:
        best = self._nodes[0]
        while position:
            if self._nodes[position][0] > best[0]:
                best = self._nodes[position]
            position &= position - 1
        return best


def chain_scores(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int | None]]:
    """Return the best score of a chain ending at each match, and its predecessor. Matches must be sorted by `x`.

    A chain scores the sum of its match lengths, minus `gap_cost` per word skipped in either
    sequence. The penalty separates into one term per match, so a sweep over `x` finds the best
    predecessor as a prefix maximum over `y`, in O(n log n) (Abouelhoda and Ohlebusch, 2005).
    """
    ends = [
        (match.x + match.length, match.y + match.length, index)
        for index, match in enumerate(matches)
    ]
    y_ends = sorted(y_end for _, y_end, _ in ends)
    pending = sorted(ends, reverse=True)
    prefix_max = PrefixMaximum(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while pending[-1][0] <= match.x:
            x_end, y_end, index = pending.pop()
            prefix_max.offer(
                bisect_right(y_ends, y_end),
                scores[index] + gap_cost * (x_end + y_end),
                index,
            )
        prefix_score, index = prefix_max.best_through(bisect_right(y_ends, match.y))
        gain = prefix_score - gap_cost * (match.x + match.y)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)
    return scores, predecessors


def collinear_chains(
    matches: Sequence[Match], gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Group matches into disjoint chains, highest score first, splitting at gaps longer than `max_gap` words."""
    matches = sorted(matches)
    scores, predecessors = chain_scores(matches, gap_cost)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            match = matches[index]
            if (
                chain
                and max(chain[-1].x - match.x, chain[-1].y - match.y) - match.length
                > max_gap
            ):
                break
            unassigned.remove(index)
            chain.append(match)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def lcs_length(left: Sequence, right: Sequence) -> int:
    """Compute the length of the longest common subsequence using bit vectors (Crochemore et al., 2001)."""
    position_masks = {}
    shared_words = set(left).intersection(right)
    left, right = (
        list(filter(shared_words.__contains__, sequence)) for sequence in (left, right)
    )
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := unmatched & position_masks[word]:
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


def _edit_cost(min_identity: float) -> float:
    return 1 / max(1 - min_identity, 1e-9)


def _flank_x_drop(min_words: int, edit_cost: float) -> int:
    return round(min_words / edit_cost) + 1


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    """Return the length of the longest common prefix."""
    return next(compress(count(), map(ne, left, right)), min(len(left), len(right)))


def _furthest_points(
    left: Sequence,
    right: Sequence,
    edit_cost: float,
    patience: int,
    match_length: int = 0,
) -> Iterator[Point]:
    """Yield prefix alignments that end on a matching word or at the end of a sequence, by ascending edit count.

    Each pair of words scores 1 and each edit costs `edit_cost`. For each edit count, only the furthest-reaching
    point per diagonal is kept, until all score `patience * edit_cost` (the X-drop threshold) below the best
    (Zhang, Schwartz, Wagner and Miller, "A greedy algorithm for aligning DNA sequences", 2000).
    The first `match_length` words are assumed to match.
    """
    best_score, x_drop = 0.0, patience * edit_cost
    frontier = {0: match_length}
    edits = 0
    left_size = len(left)
    right_size = len(right)
    while frontier:
        next_frontier, cost = {}, edit_cost * edits
        get_furthest_x = next_frontier.get
        for diagonal, x in frontier.items():
            y = x - diagonal
            if x == left_size or y == right_size:
                yield x, y, edits
            elif left[x] == right[y]:
                match_length = _common_prefix_length(left[x:], right[y:])
                x, y = x + match_length, y + match_length
                yield x, y, edits
            elif x and y and left[x - 1] == right[y - 1]:
                yield x, y, edits
            score = (x + y) / 2 - cost
            if score > best_score:
                best_score = score
            if score > best_score - x_drop:
                if x < left_size:
                    if y < right_size and x >= get_furthest_x(diagonal, -1):
                        next_frontier[diagonal] = x + 1
                    if x >= get_furthest_x(diagonal + 1, -1):
                        next_frontier[diagonal + 1] = x + 1
                if y < right_size and x > get_furthest_x(diagonal - 1, -1):
                    next_frontier[diagonal - 1] = x
        frontier, edits = next_frontier, edits + 1


def within_x_drop(
    may_match: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return a mask over flanks (last axis) that is False from the word where X-drop has ended every alignment.

    The bound is conservative: it holds even if every word that `may_match` one in the other flank is aligned to it.
    """
    edit_cost = _edit_cost(min_identity)
    x_drop = edit_cost * max(_CORE_PATIENCE, _flank_x_drop(min_words, edit_cost))
    gains = np.where(may_match, 1, 1 - edit_cost)
    prefix_scores = gains.cumsum(axis=-1) - gains
    can_extend = may_match | (
        np.maximum.accumulate(prefix_scores, axis=-1) - prefix_scores < x_drop + 1e-3
    )
    return np.logical_and.accumulate(can_extend, axis=-1)


def _is_dead_end(left: Sequence, right: Sequence, words: int | None) -> bool:
    """Return whether the prefixes of length `words` share no bigram. Always False if `words` is None."""
    return words is not None and set(pairwise(left[:words])).isdisjoint(
        pairwise(right[:words])
    )


def _max_reach_without_bigram(edit_cost: float, patience: int) -> int | None:
    """Return a strict upper bound on the words `_furthest_points` covers with no shared bigram, or None if unbounded."""
    return (
        2 * math.ceil(patience * edit_cost / (edit_cost - 2)) + 4
        if edit_cost > 2
        else None
    )


def extend(
    left: Sequence, right: Sequence, edit_cost: float, patience: int = _CORE_PATIENCE
) -> Point:
    """Return the best-scoring prefix alignment of two sequences as (left length, right length, edits)."""
    prefix_length = _common_prefix_length(left, right)
    best = (prefix_length, prefix_length, 0)
    best_score = prefix_length
    max_score = (len(left) + len(right)) / 2
    if _is_dead_end(
        left[prefix_length:],
        right[prefix_length:],
        _max_reach_without_bigram(edit_cost, patience),
    ):
        return best
    for x, y, edits in _furthest_points(
        left, right, edit_cost, patience, prefix_length
    ):
        cost = edit_cost * edits
        if (x + y) / 2 - cost > best_score:
            best = (x, y, edits)
            best_score = (x + y) / 2 - cost
        if max_score - cost <= best_score:
            break
    return best


def _bounded_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> int:
    """Return the edit distance, or the longer sequence's length if the distance is certain to exceed `max_edits`."""
    length = max(len(left), len(right))
    common_length = lcs_length(left, right)
    if not common_length or length - common_length > max_edits:
        return length
    points = _furthest_points(left, right, edit_cost=1, patience=2 * length)
    return next(edits for x, y, edits in points if x == len(left) and y == len(right))


def align_chain(
    left: memoryview,
    right: memoryview,
    anchors: Sequence[tuple[int, int]],
    min_identity: float,
) -> list[Alignment]:
    """Extend a chain's anchors into alignments of at least `min_identity`, merging across gaps if that still holds."""
    edit_cost = _edit_cost(min_identity)
    alignments = []
    for x, y in anchors:
        prev = alignments[-1] if alignments else None
        if (prev and x < prev.x_end) or left[x] != right[y]:
            continue
        x_fwd, y_fwd, edits = extend(left[x:], right[y:], edit_cost)
        if prev and y >= prev.y_end:
            x_bwd, y_bwd, edits_bwd = extend(
                left[prev.x_end : x][::-1], right[prev.y_end : y][::-1], edit_cost
            )
            edit_budget = (
                max(x + x_fwd - prev.x, y + y_fwd - prev.y) / edit_cost
                - prev.edits
                - edits_bwd
                - edits
            )
            gap_edits = _bounded_edit_distance(
                left[prev.x_end : x - x_bwd],
                right[prev.y_end : y - y_bwd],
                math.ceil(edit_budget),
            )
            merged = Alignment(
                prev.x,
                prev.y,
                x + x_fwd,
                y + y_fwd,
                prev.edits + gap_edits + edits_bwd + edits,
            )
            if merged.identity >= min_identity:
                alignments[-1] = merged
                continue
        x_bwd, y_bwd, edits_bwd = extend(left[:x][::-1], right[:y][::-1], edit_cost)
        alignments.append(
            Alignment(x - x_bwd, y - y_bwd, x + x_fwd, y + y_fwd, edits_bwd + edits)
        )
    return alignments


class _FlankExtension:
    """Candidate endpoints for extending an alignment into the prefixes of two flanking sequences.

    All `possible` points end on a matching word, and `loose` points end on more than an isolated match.
    Every segment that ends at a `firm` point has more matching words than edits.
    """

    def __init__(
        self, left: Sequence, right: Sequence, edit_cost: float, patience: int
    ):
        self.firm = [(0, 0, 0)]
        self.loose = [(0, 0, 0)]
        best_margin = 0
        self._search = (left, right, edit_cost, patience)
        self._reach = _max_reach_without_bigram(edit_cost, patience)
        # Most flanks are unrelated and can only end on an isolated match, so search them lazily.
        if _is_dead_end(left, right, self._reach) and {*left[:2]}.isdisjoint(right[:2]):
            return
        self._reach = math.inf
        for x, y, edits in self.possible[1:]:
            match_margin = max(x, y) - 2 * edits
            if match_margin > best_margin:
                self.firm.append((x, y, edits))
                best_margin = match_margin
            if match_margin >= 0 or (min(x, y) > 1 and left[x - 2] == right[y - 2]):
                self.loose.append((x, y, edits))

    @cached_property
    def _points(self) -> list[Point]:
        return list(_furthest_points(*self._search))

    @cached_property
    def possible(self) -> list[Point]:
        left, right = self._search[:2]
        return [
            (0, 0, 0),
            *(
                (x, y, edits)
                for x, y, edits in self._points
                if x and y and left[x - 1] == right[y - 1]
            ),
        ]

    def runs_out(self, side: int) -> bool:
        """Return whether the search reaches the end of the left (0) or right (1) sequence."""
        size = len(self._search[side])
        return size <= self._reach and any(
            point[side] == size for point in self._points
        )


def _longest(
    core: Alignment,
    bwd_points: Sequence[Point],
    fwd_points: Sequence[Point],
    min_identity: float,
) -> Alignment:
    """Return the longest alignment that extends `core` to one endpoint in each direction and meets `min_identity`."""
    best, fwd_points, max_edit_rate = (
        core,
        sorted(fwd_points, key=lambda point: (-point[0], point[2])),
        1 - min_identity + 1e-12,
    )
    # Identity is measured on the longer side. On each side, the edit budgets of the three parts are additive.
    for side, length in enumerate((core.x_end - core.x, core.y_end - core.y)):
        max_budgets = list(
            accumulate((max_edit_rate * fwd[side] - fwd[2] for fwd in fwd_points), max)
        )
        for bwd in bwd_points:
            edits = core.edits + bwd[2]
            index = bisect_right(
                max_budgets, edits - max_edit_rate * (length + bwd[side])
            )
            for x, y, edits_fwd in fwd_points[index : index + 1]:
                extended = Alignment(
                    core.x - bwd[0],
                    core.y - bwd[1],
                    core.x_end + x,
                    core.y_end + y,
                    edits + edits_fwd,
                )
                is_better = (extended.x_end - extended.x, -extended.edits) > (
                    best.x_end - best.x,
                    -best.edits,
                )
                if is_better and extended.identity >= min_identity:
                    best = extended
    return best


def extend_alignment(
    left: memoryview,
    right: memoryview,
    core: Alignment,
    is_cut: Sequence[bool],
    min_words: int,
    min_identity: float,
) -> tuple[Alignment, bool]:
    """Extend an alignment into its more heavily edited flanks while overall identity meets `min_identity`.

    Also return whether the search hit a truncated edge. `is_cut` flags the start and end of `left`, then of `right`.
    """
    edit_cost = _edit_cost(min_identity)
    patience = _flank_x_drop(min_words, edit_cost)
    bwd = _FlankExtension(
        left[: core.x][::-1], right[: core.y][::-1], edit_cost, patience
    )
    fwd = _FlankExtension(left[core.x_end :], right[core.y_end :], edit_cost, patience)
    extended = _longest(core, bwd.firm, fwd.firm, min_identity)
    if extended.x_end - extended.x < min_words:
        extended = _longest(core, bwd.loose, fwd.loose, min_identity)
    # An isolated match can plausibly end an edited passage, but next to an exact copy it is coincidental.
    if extended.x_end - extended.x < min_words and extended.edits:
        extended = _longest(core, bwd.possible, fwd.possible, min_identity)
    return extended, any(
        flank.runs_out(side)
        for side, flank in compress(product((0, 1), (bwd, fwd)), is_cut)
    )
