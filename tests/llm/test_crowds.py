"""The search among the holders of a crowded seed. All contexts are made up for the tests."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rodante.llm.crowds import CONTEXT_SCHEMA, FrequentSeedSearch, select_candidate_runs
from rodante.llm.loops import TandemRepeats
from rodante.llm.passages import PassageRule
from rodante.llm.tasks import to_record_batch
from rodante.llm.words import Words


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(20, 0.9), PassageRule(30, 0.67)]
)
def test_word_count_prefilter_and_pattern_lookup_preserve_results(rule):
    search = rule.crowd_search(100)
    rng = np.random.default_rng(1)
    width = 2 * search.reach + search.seed_words
    seed_slice = np.s_[:, search.reach : -search.reach]
    original = rng.integers(1, rng.choice([2, 4, 5000], (900, 1)), (900, width))
    is_mutated = rng.random(original.shape) < rng.choice([0, 0.1, 0.2, 0.3], (900, 1))
    contexts = np.array(
        [original, np.where(is_mutated, np.roll(original, 1, axis=1) + 1, original)],
        np.uint16,
    )
    for side, filler in zip(contexts, (6000, 6001)):
        start, stop = np.sort(rng.integers(-20, width + 20, (2, 900, 1)), axis=0)
        in_bounds = (start <= np.arange(width)) & (np.arange(width) < stop)
        side[:] = np.where(in_bounds, side, rng.choice([0, filler], (900, 1)))
        side[seed_slice] = original[seed_slice]

    flanks = contexts[:, :, -search.reach :]
    for actual, expected in zip(
        search._known_flank(*flanks), search._flank(*flanks), strict=True
    ):
        assert np.array_equal(actual, expected)
    passes_prefilter = search._share_enough(
        contexts, np.array([*map(search._tallies, contexts)])
    )
    may_repeat = search._may_repeat(*contexts)
    assert (
        may_repeat.any()
        and passes_prefilter[may_repeat].all()
        and not passes_prefilter.all()
    )


def test_tandem_repeats_below_min_passage_length_skip_pairwise_alignment(monkeypatch):
    search = PassageRule().crowd_search(1000)
    original_flank = FrequentSeedSearch._flank
    alignment_counts = []

    def flank_spy(self, left, right):
        alignment_counts.append(len(left))
        return original_flank(self, left, right)

    def make_occurrence(doc: int, repeat_length: int) -> tuple:
        context = np.full(2 * search.reach + search.seed_words, doc + 2, np.uint16)
        context[search.reach : search.reach + repeat_length] = 1
        return 0, doc, 100, doc, True, False, doc, context.tobytes()

    monkeypatch.setattr(FrequentSeedSearch, "_flank", flank_spy)
    rows = [make_occurrence(doc, 31 + doc % 15) for doc in range(100)] + [
        make_occurrence(100, 55),
        make_occurrence(101, 55),
    ]
    assert np.transpose(
        search.matches(to_record_batch(rows, CONTEXT_SCHEMA))
    ).tolist() == [[101, 100, 100, 100]]
    assert sum(alignment_counts) < len(rows)


def loop_contexts(
    search: FrequentSeedSearch,
    prefix: np.ndarray,
    repeat_length: int,
    suffix: np.ndarray,
) -> np.ndarray:
    """Return the context of each seed in a tandem repeat of word 1, flanked by `search.reach` words on each side."""
    words = np.concatenate([prefix, np.ones(repeat_length), suffix]).astype(np.uint16)
    return np.lib.stride_tricks.sliding_window_view(
        words, 2 * search.reach + search.seed_words
    )


def test_seeds_in_unrelated_tandem_repeats_are_not_paired(monkeypatch):
    search = PassageRule().crowd_search(10_000)
    original_prefilter = FrequentSeedSearch._share_enough
    pair_counts = []

    def prefilter_spy(self, contexts, word_counts):
        pair_counts.append(contexts.shape[1])
        return original_prefilter(self, contexts, word_counts)

    rows = []
    for doc, repeat_length in enumerate(
        [31 + doc % 15 for doc in range(30)] + [55, 55]
    ):
        flank = np.full(search.reach, doc + 2)
        for offset, context in enumerate(
            loop_contexts(search, flank, repeat_length, flank)
        ):
            rows.append(
                (
                    0,
                    doc,
                    100 + offset,
                    doc,
                    doc % 2 == 0,
                    offset > 0,
                    1 if offset else doc + 2,
                    context.tobytes(),
                )
            )
    monkeypatch.setattr(FrequentSeedSearch, "_share_enough", prefilter_spy)
    doc, _, source, _ = search.matches(to_record_batch(rows, CONTEXT_SCHEMA))
    assert set(zip(doc, source)) == {(31, 30)}
    assert sum(pair_counts) < len(rows)


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(20, 0.9), PassageRule(30, 0.67)]
)
def test_tandem_repeats_are_pruned_only_if_no_seed_pair_extends_to_a_passage(rule):
    search = rule.crowd_search(1000)
    rng = np.random.default_rng(2)
    num_pruned = 0
    for _ in range(240):
        common = rng.integers(2, 60_000, (2, search.reach))
        contexts = []
        for repeat_length in rng.integers(
            rule.min_words * 3 // 4, rule.min_words + 4, 2
        ):
            match_rate = rng.choice([0.1, 0.3, 0.6, 0.9], (2, 1))
            flanks = np.where(
                rng.random(common.shape) < match_rate,
                common,
                rng.integers(2, 60_000, common.shape),
            )
            flanks[:, 1:][rng.random((2, search.reach - 1)) < rng.choice([0, 0.1])] = 1
            contexts.append(
                loop_contexts(search, flanks[0, ::-1], repeat_length, flanks[1])
            )
        rows = np.arange(sum(map(len, contexts)))
        doc_ids = np.repeat([0, 1], [*map(len, contexts)])
        repeats = TandemRepeats(
            np.vstack(contexts), search.reach, rows, np.zeros_like(rows), doc_ids, rows
        )
        if not repeats.may_repeat(
            np.array([0]), np.array([1]), rule.min_words, rule.min_identity
        )[0]:
            num_pruned += 1
            for left, right in [
                *product(contexts[0], contexts[1][:1]),
                *product(contexts[0][:1], contexts[1]),
            ]:
                assert not search._repeats(left, right)
    assert 10 < num_pruned < 220


def test_frequent_seeds_are_aggregated_and_filtered_without_document_text():
    search = PassageRule().crowd_search(1000)
    # The last run spans two adjacent passages, and the previous run ends one word past its passage.
    requests = pa.record_batch(
        {
            "doc_id": [1, 2, 3],
            "crowded": [
                [0, 1, 4, 7, 60, 1, 4, 8],
                [0, 1, 4, 7, 46, 2, 4, 8],
                [48, 1, 4, 7],
            ],
            "component": [1, 1, 3],
            "spans": [[], [0, 50], [50, 50, 0, 50]],
        }
    )
    assert [tuple(row.values()) for row in search.crowds(requests).to_pylist()] == [
        (7, 1, 3, 1, 1),
        (8, 1, 1, 1, 2),
    ]
    filtered = search.only_crowds(requests, lambda seed_id: seed_id == 8)
    assert filtered["doc_id"].to_pylist() == [1, 2] and filtered[
        "crowded"
    ].to_pylist() == [[60, 1, 4, 8], [46, 2, 4, 8]]


def test_seed_occurrences_in_a_tandem_repeat_are_packed_into_one_row():
    search = PassageRule().crowd_search(1000)
    words = Words.between_spaces(pa.array(["first " + "again " * 33 + "last"]))
    frequent_runs = [value for x in range(1, 31) for value in (x, 1, 90, 7)]
    requests = pa.record_batch(
        {
            "doc_id": [5],
            "crowded": [frequent_runs],
            "component": [2],
            "spans": [[0, 10]],
        }
    )
    (segment,) = search.stretches(requests, words)
    (occurrences,) = search.contexts(segment, np.array([0, 1]))
    assert len(segment) == 1 and occurrences["position"].to_pylist() == [*range(1, 31)]
    assert occurrences["is_open"].to_pylist() == [False] * 6 + [True] * 24
    padded_hashes = np.pad((words.hashes % 0xFFFF + 1).astype(np.uint16), search.reach)
    width = 2 * search.reach + 4
    assert occurrences["context"].to_pylist() == [
        padded_hashes[x : x + width].tobytes() for x in range(1, 31)
    ]


def test_matching_words_outside_alignment_range_produce_no_candidate():
    search = PassageRule().crowd_search(1000)
    flanks = [
        np.array([[filler] * gap + [9] * (search.reach - gap) for gap in (5, 20)])
        for filler in (2, 3)
    ]
    left, right = (
        np.vstack(
            [loop_contexts(search, np.zeros(search.reach), 4, flank) for flank in side]
        )
        for side in flanks
    )
    assert (
        search._may_repeat(left, right).tolist()
        == [*map(search._repeats, left, right)]
        == [True, False]
    )


def test_cross_component_seed_is_searched_only_with_enough_nearby_seeds():
    rule = PassageRule()
    # The cross-component seed is near seeds shared with a duplicate (doc 1), one unrelated document (doc 2) or
    # six unrelated documents (doc 3). Doc 4 has nearby frequent seeds, and doc 5 has an unresolved occurrence.
    requests = pa.record_batch(
        {
            "doc_id": [1, 2, 3, 4, 5],
            "component": [1, 2, 3, 4, 5],
            "crowded": [[0, 1, 4, 7]] * 3 + [[0, 1, 4, 7, 41, 6, 4, 7], [0, 1, 4, 8]],
            "rare": [
                [1, 60, 9],
                [41, 6, 9],
                [value for x in range(10, 16) for value in (x, 1, x)],
                [],
                [],
            ],
            "linked": [[9], [], [], [], []],
        }
    )
    predicates = (
        (lambda seed_id: seed_id == 8),
        (lambda groups: np.ones(len(groups), bool)),
        (lambda seed_id: seed_id == 7),
    )
    assert select_candidate_runs(
        requests, *predicates, rule.seed_words, rule.seed_spans
    )["doc_id"].to_pylist() == [2, 4, 5]
