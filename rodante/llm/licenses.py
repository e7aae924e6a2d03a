"""Detect licence statements with winnowed fingerprints and verify them with banded alignment.

Every task holds a small inverted index of the template fingerprints. A text's fingerprints
vote for a template and a diagonal, which is the offset in the text where the template would
start. Alignment runs only in a band around diagonals with enough votes. No shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from rodante.llm.arrays import HashIndex, flatten_bytes, run_offsets, winnow
from rodante.llm.license_templates import Template, load_known_templates
from rodante.llm.tasks import make_batch_udf, whole_text
from rodante.llm.words import Words, hash_strings

# Any 11 consecutive letters yield a fingerprint, so even a one-line notice retains some if one word is changed.
_GRAM_LETTERS, _WINDOW = 8, 4
_MIN_VOTE_FRACTION = 0.1
_LEAST_BAND, _WIDEST_BAND = 8, 128
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Every task holds the index, which takes about 32 bytes per template character.
_MAX_TEMPLATE_CHARACTERS = 8 << 20

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def align_in_band(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> tuple[int, np.ndarray]:
    """Find the best Smith-Waterman local alignment within `band` words of `diagonal`.

    Returns the score and one (template position, text position) row for each pair of matching words.
    """
    shifts = np.arange(diagonal - band, diagonal + band + 1)
    positions = np.arange(len(template))[:, None] + shifts
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(len(shifts))
    scores = np.zeros((len(template) + 1, len(shifts) + 1), int)
    for row, row_match_scores in enumerate(match_scores):
        from_prev_row = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties
        )

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    best_score, pairs = int(scores[row, column]), []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                pairs.append((row, positions[row, column]))
        elif score == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, np.array(pairs[::-1], int).reshape(-1, 2)


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the winnowed hashes of the texts' letters, their start positions, and each word's start offset."""
    letters, offsets = flatten_bytes(words.spellings)
    positions, hashes = winnow(letters, offsets[words.first], _GRAM_LETTERS, _WINDOW)
    return hashes, positions, offsets


def _locate_positions(
    words: Words, positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each letter position to its text index and the word index within that text."""
    word_idx = np.searchsorted(offsets, positions, "right") - 1
    text_idx = words.text_of(word_idx)
    return text_idx, word_idx - words.first[text_idx]


def _word_hashes(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes, words.first[1:-1])


class _Match(NamedTuple):
    score: int
    coverage: float
    template: int
    start: int
    stop: int


class TemplateIndex:
    """Fingerprint index of `templates`. A match needs at least a `min_coverage` fraction of a template's words, in order."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        words = Words.normalized(
            pa.array([template.text for template in templates], pa.string())
        )
        required = Words.normalized(
            pa.array([template.required for template in templates], pa.string())
        )
        self._words = _word_hashes(words)
        self._required = [
            set(word_hashes.tolist()) for word_hashes in _word_hashes(required)
        ]
        excluded = Words.normalized(
            pa.array([template.excluded for template in templates], pa.string())
        )
        self._excluded = [
            set(word_hashes.tolist()) for word_hashes in _word_hashes(excluded)
        ]
        hashes, positions, offsets = _fingerprints(words)
        self._index = HashIndex(hashes)
        self._owner, self._word = _locate_positions(words, positions, offsets)
        self._fingerprint_counts = np.bincount(self._owner, minlength=len(templates))
        if not self._fingerprint_counts.all():
            raise ValueError(
                f"a template needs at least {_GRAM_LETTERS + _WINDOW - 1} letters or digits"
            )

    def _candidates(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (text index, template indices, diagonals) for each text that has candidates with enough votes."""
        hashes, positions, offsets = _fingerprints(words)
        probe_idx, entry_idx = self._index.matches(hashes)
        text_idx, word_idx = _locate_positions(words, positions[probe_idx], offsets)
        template_idx = self._owner[entry_idx]
        diagonals = word_idx - self._word[entry_idx]
        vote_keys = ((text_idx * len(self._licenses) + template_idx) << 32) + diagonals
        order = np.argsort(vote_keys)
        vote_keys = vote_keys[order]
        template_idx = template_idx[order]
        votes = vote_keys.searchsorted(
            vote_keys + _LEAST_BAND, "right"
        ) - vote_keys.searchsorted(vote_keys - _LEAST_BAND)
        selected = run_offsets(vote_keys)[:-1]
        selected = selected[
            votes[selected]
            >= _MIN_VOTE_FRACTION * self._fingerprint_counts[template_idx[selected]]
        ]
        text_idx = text_idx[order[selected]]
        template_idx = template_idx[selected]
        diagonals = diagonals[order[selected]]
        for low, high in pairwise(run_offsets(text_idx)):
            yield text_idx[low], template_idx[low:high], diagonals[low:high]

    def _occurrences(
        self, text: np.ndarray, template_idx: int, diagonals: Sequence[int]
    ) -> Iterator[_Match]:
        """Yield the matches at each diagonal, temporarily masking aligned spans so adjacent occurrences are also found."""
        template_words = self._words[template_idx]
        required = self._required[template_idx]
        band = min(max(len(template_words) // 4, _LEAST_BAND), _WIDEST_BAND)
        masked_spans = []
        for diagonal in diagonals:
            while required.issubset(
                text[
                    max(diagonal - band, 0) : max(
                        diagonal + len(template_words) + band, 0
                    )
                ].tolist()
            ):
                score, pairs = align_in_band(template_words, text, diagonal, band)
                coverage = len(pairs) / len(template_words)
                if coverage < self._min_coverage:
                    break
                start, stop = pairs[0, 1], pairs[-1, 1] + 1
                has_excluded_word = not self._excluded[template_idx].isdisjoint(
                    text[start:stop].tolist()
                )
                if (
                    required.issubset(template_words[pairs[:, 0]].tolist())
                    and not has_excluded_word
                ):
                    yield _Match(score, coverage, template_idx, start, stop)
                masked_spans.append((start, text[start:stop].copy()))
                text[start:stop] = 0
        for start, original in reversed(masked_spans):
            text[start : start + len(original)] = original

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.normalized(texts)
        results = [[] for _ in range(len(texts))]
        for text_idx, templates, diagonals in self._candidates(words):
            first_word = words.first[text_idx]
            hashes = hash_strings(
                words.spellings[first_word : words.first[text_idx + 1]]
            )
            matches = []
            for low, high in pairwise(run_offsets(templates).tolist()):
                matches += self._occurrences(
                    hashes, templates[low], diagonals[low:high].tolist()
                )
            is_covered = np.zeros(len(hashes), bool)
            for match in sorted(
                matches,
                key=lambda match: (-match.score, -match.coverage, match.template),
            ):
                if not is_covered[match.start : match.stop].any():
                    is_covered[match.start : match.stop] = True
                    span = words.span(
                        text_idx, first_word + match.start, first_word + match.stop
                    )
                    results[text_idx].append(
                        (self._licenses[match.template], match.coverage, *span)
                    )
        return pa.array(results, _MATCHES_TYPE)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, `license`, `coverage`, `start` and `end` for every licence statement in each full `text`.

    Coverage is the fraction of the template's words that matched, ignoring case and punctuation.
    Offsets are in code points, and the end is exclusive. When matches overlap, the best alignment
    is kept, with ties broken by template order. Null or empty texts produce no rows, duplicate
    documents produce duplicate rows, null ids are preserved, and other columns are ignored.
    `templates` defaults to `load_known_templates()`.
    """
    templates = load_known_templates() if templates is None else templates
    if not 0 < min_coverage <= 1:
        raise ValueError("the least coverage must lie between 0 and 1")
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates may hold {_MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    scan_udf = make_batch_udf(
        docs.sparkSession, TemplateIndex(templates, min_coverage).scan, _MATCHES_TYPE
    )
    return docs.select("doc_id", inline(scan_udf(whole_text())))
