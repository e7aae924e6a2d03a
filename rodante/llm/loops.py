"""Compare *tandem repeats* (runs of one repeated word) as units instead of seed by seed.

Every seed in a run matches every seed in another run of the same word, but all of these pairs share
the same flanking words. A single check of the flanks can therefore prune them all.
"""

import numpy as np

from rodante.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges, run_offsets
from rodante.llm.chaining import within_x_drop

_WORD_CLASSES = 4096


def _count_leading_true(mask: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(mask, axis=-1).sum(axis=-1)


class TandemRepeats:
    """The runs containing `rows`, which are occurrences of single-word seeds sorted by tile, document and position.

    Each run has a `first` row, a repeated `word`, a `length`, and two `flanks` ordered outwards from the run.
    """

    def __init__(
        self,
        contexts: np.ndarray,
        flank_size: int,
        rows: np.ndarray,
        *location_columns: np.ndarray
    ):
        tile, doc, position = (column[rows] for column in location_columns)
        offsets = run_offsets(tile, doc, position - np.arange(len(rows)))
        self.rows = rows
        self.of_row = segment_ids(np.diff(offsets))
        self.first = rows[offsets[:-1]]
        self.word = contexts[self.first, flank_size]
        flanks = np.stack(
            [
                contexts[self.first, flank_size - 1 :: -1],
                contexts[rows[offsets[1:] - 1], -flank_size:],
            ],
            axis=1,
        )
        flank_overlap = _count_leading_true(flanks == self.word[:, None, None])
        self.length = (
            np.diff(offsets)
            + contexts.shape[1]
            - 2 * flank_size
            - 1
            + flank_overlap.sum(axis=1)
        )
        # If a run extends beyond its rows, its flank is truncated by the context window.
        self._is_cut = flank_overlap.any(axis=1)
        flank_idx = flank_overlap[..., None] + np.arange(flank_size)
        self.flanks = np.take_along_axis(
            np.pad(flanks, [(0, 0), (0, 0), (0, flank_size)]), flank_idx, axis=2
        )
        self._word_count = self.length + (self.flanks == self.word[:, None, None]).sum(
            axis=(1, 2)
        )
        # Bitset with one bit per side and word bucket, set if the flank or the run itself has a word in that bucket.
        words = np.dstack([self.flanks, np.column_stack([self.word, self.word])])
        buckets = words % _WORD_CLASSES + np.array([[0], [_WORD_CLASSES]], np.uint16)
        byte_idx = buckets // 8
        bit_masks = ((words > 0) << buckets % 8).astype(np.uint8)
        self._holds = np.zeros((len(words), 2 * _WORD_CLASSES // 8), np.uint8)
        np.bitwise_or.at(
            self._holds, (np.arange(len(words))[:, None, None], byte_idx), bit_masks
        )
        self._cells = byte_idx[..., :-1]
        self._bits = bit_masks[..., :-1]

    def contexts(self, max_words: int) -> np.ndarray:
        """Return each run, truncated to `max_words`, between its two flanks."""
        run_words = self.word[:, None] * (
            np.arange(max_words + 1) < np.minimum(self.length, max_words)[:, None]
        )
        return np.hstack(
            [self.flanks[:, 0, ::-1], run_words, self.word[:, None], self.flanks[:, 1]]
        )

    def has(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each run contains a row selected by `mask`."""
        return np.bincount(self.of_row, mask[self.rows]) > 0

    def may_repeat(
        self,
        runs: np.ndarray,
        other_runs: np.ndarray,
        min_words: int,
        min_identity: float,
    ) -> np.ndarray:
        """Return False for each pair of runs in which no seed pair can be extended into a matching passage."""
        is_match = np.array(
            [self._equal_words(runs, other_runs), self._equal_words(other_runs, runs)]
        )
        pair, side = np.nonzero(is_match.any(axis=(0, 3)))
        is_reachable = within_x_drop(is_match[:, pair, side], min_words, min_identity)
        # Once an alignment extends past one flank's context window, any word of the other flank may match.
        is_match[:, pair, side] &= is_reachable | is_reachable[::-1, :, -1:]
        is_long_enough, can_extend = self._prospects(
            runs, other_runs, is_match[0], min_words, min_identity
        )
        min_source_words = int(np.ceil(min_words * min_identity - 1e-5))
        source_is_long_enough, source_can_extend = self._prospects(
            other_runs, runs, is_match[1], min_source_words, min_identity
        )
        both_runs_long_enough = (
            np.minimum(self.length[runs], self.length[other_runs]) >= min_words
        )
        is_truncated = self._is_cut[runs] | self._is_cut[other_runs]
        return (
            both_runs_long_enough
            | is_truncated
            | (
                is_long_enough
                & source_is_long_enough
                & (can_extend | source_can_extend)
            )
        )

    def _equal_words(self, runs: np.ndarray, other_runs: np.ndarray) -> np.ndarray:
        """Return whether each flank word of `runs` may occur in the paired run or its flank on the same side."""
        bitset_offsets = other_runs[:, None, None] * self._holds.shape[1]
        return (
            self._holds.take(self._cells[runs] + bitset_offsets) & self._bits[runs] > 0
        )

    def _prospects(
        self,
        runs: np.ndarray,
        other_runs: np.ndarray,
        is_match: np.ndarray,
        min_words: int,
        min_identity: float,
    ) -> np.ndarray:
        """Return whether an alignment may reach `min_words`, and whether it may extend past the run by more than an isolated match."""
        is_feasible = np.array(
            [self.length[runs] >= min_words, np.zeros(len(runs), bool)]
        )
        pairs = np.flatnonzero(is_match.any(axis=(1, 2)))
        runs, other_runs, is_match, flank_size = (
            runs[pairs],
            other_runs[pairs],
            is_match[pairs].T,
            is_match.shape[2],
        )
        lengths = np.arange(flank_size + 1)[:, None]
        is_match = np.concatenate([np.ones((1, 2, len(pairs)), bool), is_match])
        slack = is_match.cumsum(axis=0, dtype=np.float32) - (
            1 + min_identity * lengths[..., None]
        ).astype(np.float32)
        run_slack = (1 - min_identity) * np.minimum(
            self.length[runs], self._word_count[other_runs]
        ) + 1e-3
        may_exceed_window = (slack[-1] >= -(1 - min_identity) * 2 * min_words - 3).any(
            axis=0
        )
        slack[~is_match] = -np.inf
        is_anchored = is_match[1:] & (is_match[:-1] | (lengths[1:, :, None] <= 2))
        max_slack = slack.max(axis=0)
        anchored_slack = np.where(is_anchored, slack[1:], -np.inf).max(axis=0)
        right_slack = np.maximum.accumulate(slack[::-1, 1])[::-1]
        right_slack = np.take_along_axis(
            right_slack, np.maximum(min_words - self.length[runs] - lengths, 0), axis=0
        )
        flank_slack = np.array(
            [
                (slack[:, 0] + right_slack).max(axis=0),
                (anchored_slack + max_slack[::-1]).max(axis=0),
            ]
        )
        is_feasible[:, pairs] |= may_exceed_window | (flank_slack + run_slack >= 0)
        return is_feasible

    def members(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows selected by `mask` and each run's offsets into them."""
        is_selected = mask[self.rows]
        return self.rows[is_selected], sizes_to_offsets(
            np.bincount(self.of_row[is_selected], minlength=len(self.word))
        )

    def heads(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the first row in each group of consecutive selected rows within a run."""
        is_group_start = np.zeros_like(mask)
        is_group_start[self.rows[run_offsets(self.of_row, mask[self.rows])[:-1]]] = True
        return is_group_start & mask
