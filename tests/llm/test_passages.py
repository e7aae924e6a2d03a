import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rodante.llm import chaining
from rodante.llm import passages as operator
from rodante.llm.chaining import (
    Match,
    align_chain,
    chain_scores,
    collinear_chains,
    lcs_length,
    extend,
    extend_alignment,
)
from rodante.llm.passages import (
    PassageRule,
    remove_repeated_passages,
    repeated_passages,
)
from rodante.llm.queries import shared_passages
from rodante.registry.tables import read
from rodante.session import session_settings
from tests.llm.corpus import documents, mutate_text, make_edge_case_rows, prose
from tests.support import TINY_LIMITS_CONF, assert_rows_equal, edit_distance

POSITIONS = st.integers(0, 80)
MATCHES = st.lists(
    st.builds(Match, POSITIONS, POSITIONS, st.integers(1, 12)), min_size=1, max_size=25
)
WORDS = st.lists(st.integers(0, 2), max_size=14)


@settings(deadline=None)
@given(MATCHES.map(sorted))
def test_fenwick_chain_scores_match_brute_force(matches):
    expected = []
    for match in matches:
        gaps = [
            (match.x - other.x - other.length, match.y - other.y - other.length)
            for other in matches
        ]
        gains = [
            score - 0.25 * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= 0
        ]
        expected.append(match.length + max([0, *gains]))
    assert chain_scores(matches, 0.25)[0] == expected
    assert (
        sorted(
            match for chain in collinear_chains(matches, 0.25, 20) for match in chain
        )
        == matches
    )


@settings(deadline=None)
@given(WORDS, WORDS)
def test_greedy_extension_finds_best_scoring_prefixes(left, right):
    def score(x: int, y: int) -> float:
        return (x + y) / 2 - 3 * edit_distance(left[:x], right[:y])

    x, y, edits = extend(left, right, edit_cost=3, patience=30)
    assert edits == edit_distance(left[:x], right[:y])
    assert score(x, y) == max(
        score(x, y) for x in range(len(left) + 1) for y in range(len(right) + 1)
    )


def assert_coverage_and_similarity(passages, texts: dict[int, str]) -> None:
    """Assert that every 50-gram seen in an earlier document is covered and short passages meet their reported identity."""
    covered = {doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()}
    for row in passages:
        covered[row.doc_id][row.start : row.end] = True
        target = texts[row.doc_id][row.start : row.end].encode().lower().split()
        source = (
            texts[row.source_doc_id][row.source_start : row.source_end]
            .encode()
            .lower()
            .split()
        )
        assert (
            row.source_doc_id < row.doc_id
            and len(target) == row.n_words >= 50
            and row.identity >= 0.8
        )
        if len(target) < 250:
            assert (
                1 - edit_distance(target, source) / max(len(target), len(source))
                >= row.identity - 1e-9
            )
    first_doc_by_ngram = {}
    for doc_id, text in sorted(texts.items()):
        word_matches = list(re.finditer(r"[^ \t-\r]+", text))
        words = [match[0] for match in word_matches]
        for start in range(len(word_matches) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert covered[doc_id][
                    word_matches[start].start() : word_matches[start + 49].end()
                ].all(), (doc_id, start)


def test_detects_injected_passages_without_false_positives(spark, either_plan):
    rng = random.Random(3)
    exact, short, fuzzy, other, fragmented, frequent = (
        prose(rng, length) for length in (50, 49, 200, 80, 56, 60)
    )

    def add_filler(*passages: str) -> str:
        return " ".join(
            f"{prose(rng, 120)} {rng.random()} {passage} {rng.random()}"
            for passage in passages
        )

    texts = dict(
        enumerate(
            [
                add_filler(exact, short, fuzzy, other),
                add_filler(exact),
                add_filler(short),
                add_filler(mutate_text(rng, fuzzy, 20)),
                add_filler(other, exact, exact),
                prose(rng, 500),
                "round and " * 100,
                "round and " * 90,
                add_filler(" ".join(fragmented.split()[:32])),
                add_filler(" ".join(fragmented.split()[24:])),
                add_filler(fragmented),
                add_filler(fragmented),
                *(add_filler(frequent) for _ in range(30)),
            ],
            start=1000,
        )
    )
    edge_case_rows = make_edge_case_rows()
    texts[2000] = edge_case_rows[-6][1]
    actual = repeated_passages(
        documents(
            spark, [*edge_case_rows, *texts.items(), (None, exact), (1001, texts[1001])]
        )
    ).collect()

    assert_coverage_and_similarity(actual, {900: texts[2000], **texts})
    sources = defaultdict(set)
    for row in actual:
        sources[row.doc_id].add(row.source_doc_id)
    assert set(sources) == {1001, 1003, 1004, 1007, 1011, *range(1013, 1042), 2000}
    assert sources[1011] == {1010} and max(map(len, sources.values())) <= 2
    (fuzzy_match,) = (row for row in actual if row.doc_id == 1003)
    assert fuzzy_match.n_words > 190 and 0.9 < fuzzy_match.identity < 1


def test_detects_passages_up_to_max_edit_rate(spark):
    rng = random.Random(8)
    cases = [
        (length, range(step - 1, length - 1, step))
        for length in (51, 101)
        for step in (5, 6, 8)
    ]
    for length, percent, _ in product((50, 60, 100), (10, 15, 20), range(10)):
        cases.append(
            (length, rng.sample(range(2, length - 2), length * percent // 100))
        )
    texts = {}
    for i, (length, edit_positions) in enumerate(cases):
        words = prose(rng, length).split()
        edited = list(words)
        for pos in edit_positions:
            edited[pos] = rng.choice(["changed", f"{words[pos]} added"])
        for doc_id, passage in enumerate((words, edited), start=2 * i):
            texts[doc_id] = " ".join([prose(rng, 70), *passage, prose(rng, 70)])
    actual = repeated_passages(documents(spark, texts.items())).collect()
    assert {(row.doc_id, row.source_doc_id) for row in actual} == {
        (i, i - 1) for i in range(1, len(texts), 2)
    }
    assert_coverage_and_similarity(actual, texts)


def test_extends_passage_far_beyond_outermost_seeds(spark):
    words = [f"w{i}" for i in range(2100)]
    edited = [
        "changed" if pos % 8 == 7 and not 1000 < pos < 1100 else word
        for pos, word in enumerate(words)
    ]
    docs = documents(spark, enumerate(map(" ".join, (words, edited))))
    # Eight-word seeds match only in the unedited middle section.
    actual = repeated_passages(docs, PassageRule(seed_words=8, window=12))
    assert_rows_equal(
        actual.select("doc_id", "start", "end", "n_words"),
        [(1, 0, len(" ".join(edited)), 2100)],
    )


def test_seed_length_is_derived_from_min_identity():
    assert [
        PassageRule(min_identity=identity).seed_words for identity in (0.7, 0.8, 0.9, 1)
    ] == [3, 4, 8, 50]
    assert PassageRule().least_seeds == 7


@given(WORDS, WORDS)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    table = defaultdict(int)
    for x, y in product(range(len(left)), range(len(right))):
        table[x, y] = max(
            table[x - 1, y],
            table[x, y - 1],
            table[x - 1, y - 1] + (left[x] == right[y]),
        )
    assert lcs_length(left, right) == table[len(left) - 1, len(right) - 1]


def test_finds_source_masked_by_earlier_and_later_fragments(spark):
    rng = random.Random(6)
    passage = prose(rng, 50).split()
    fragments = [passage[:49], passage[1:]]
    texts = [
        f"<{doc_id} {' '.join(words)} {doc_id}>"
        for doc_id, words in enumerate([*fragments, passage] * 2)
    ]
    actual = repeated_passages(documents(spark, enumerate(texts)))
    assert_rows_equal(
        actual.select("doc_id", "source_doc_id", "n_words", "identity"),
        [(5, 2, 50, 1.0)],
    )


def test_finds_many_masked_sources_including_at_document_boundaries(spark):
    rng = random.Random(11)
    passages = [prose(rng, 50).split() for _ in range(40)]
    spans = [slice(49), slice(1, None), slice(None)] * 2
    texts = {
        doc_id: f" <{doc_id}> ".join(" ".join(words[span]) for words in passages)
        for doc_id, span in enumerate(spans)
    }
    texts[5] = f" {prose(rng, 120)} ".join(
        " ".join(words) for words in reversed(passages)
    )
    with session_settings(spark, TINY_LIMITS_CONF):
        actual = repeated_passages(documents(spark, texts.items())).collect()
    assert_coverage_and_similarity(actual, texts)


def test_aligns_match_overlapped_by_previous_alignment():
    first = [*range(60)]
    second = [*range(100, 150)]
    inserted = [100, *range(200, 280)]
    left, right = (
        memoryview(np.array(words))
        for words in (first + second, first + inserted + second)
    )
    alignments = align_chain(
        left, right, [(0, 0), (59, 59), (60, 141), (109, 190)], min_identity=0.8
    )
    assert alignments == [(0, 0, 61, 61, 0), (60, 141, 110, 191, 0)]


def test_periodic_text_longer_than_source_is_covered_by_few_passages(spark):
    texts = {1: "again " * 70, 2: "again " * 2000}
    actual = repeated_passages(documents(spark, texts.items())).collect()
    assert len(actual) <= 2000 // 50 + 2
    assert_coverage_and_similarity(actual, texts)


def test_detects_repeats_composed_of_short_frequent_word_runs(spark):
    rng = random.Random(7)
    lengths = [rng.randint(25, 40) for _ in range(80)]
    doc_runs = [
        [f"w{word} " * length for word in rng.sample(range(12), 3)]
        for length in lengths
    ]
    texts = {
        doc_id: prose(rng, doc_id % 7) + " " + "".join(runs)
        for doc_id, runs in enumerate(doc_runs)
    }
    run_pairs = [set(pairwise(run.split()[0] for run in runs)) for runs in doc_runs]
    expected = {
        doc_id
        for doc_id, pairs in enumerate(run_pairs)
        if any(pairs & other for other in run_pairs[:doc_id])
    }
    assert expected <= {
        row.doc_id
        for row in repeated_passages(documents(spark, texts.items())).collect()
    }


def test_splitting_skewed_seeds_preserves_passages(spark):
    rng = random.Random(5)
    frequent = prose(rng, 55)
    docs = documents(
        spark,
        [(doc_id, prose(rng, 25) if doc_id % 3 else frequent) for doc_id in range(300)],
    )
    with session_settings(spark, TINY_LIMITS_CONF):
        actual = repeated_passages(docs).select("doc_id", "source_doc_id", "n_words")
    assert_rows_equal(
        actual,
        {
            (doc_id, source_id, 55)
            for doc_id in range(3, 300, 3)
            for source_id in (0, doc_id - 3)
        },
    )


def test_removes_repeated_passages_from_all_but_first_document(spark):
    passage = prose(random.Random(4), 70)
    rows = [
        (1, f"first {passage}"),
        (2, f"é🎉 {passage} between {passage}"),
        (3, None),
        (4, passage),
    ]
    expected = [rows[0], (2, "é🎉  between "), (3, ""), (4, "")]
    assert_rows_equal(remove_repeated_passages(documents(spark, rows)), expected)
    assert repeated_passages(documents(spark, [])).isEmpty()


def test_shared_passages_job_covers_every_exact_repeat(spark, medium_dir):
    texts = dict(
        read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert_coverage_and_similarity(shared_passages(spark, medium_dir).collect(), texts)


def test_detects_fuzzy_repeat_when_all_source_seeds_are_masked_by_fragments(
    spark, either_plan
):
    words = [f"w{i}" for i in range(60)]
    linking_text = prose(random.Random(12), 60)
    edited = ["changed" if pos % 10 == 5 else word for pos, word in enumerate(words)]
    fragments = [words[start : start + 24] for start in (0, 18, 36)] * 7
    texts = [
        f"<{i} {' '.join(passage)} {i}>"
        for i, passage in enumerate([*fragments, words, *fragments, edited])
    ]
    # This document contains the same passage with different edits and also shares text with another document.
    texts += [
        " ".join(
            ["other" if pos % 10 == 2 else word for pos, word in enumerate(words)]
            + [linking_text]
        ),
        linking_text,
    ]
    actual = repeated_passages(documents(spark, enumerate(texts))).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert {(43, 21, 60), (45, 44, 60)} <= set(actual.collect())
    assert {row.doc_id for row in actual.collect()} == {43, 44, 45}


def test_finds_masked_source_for_already_matched_passage(spark):
    words = [f"w{i}" for i in range(60)]
    known, masked = (
        ["changed" if pos % 8 == offset else word for pos, word in enumerate(words)]
        for offset in (1, 5)
    )
    fragments = [words[start : start + 24] for start in (0, 18, 36)]
    texts = [
        f"<{i} {' '.join(passage)} {i}>"
        for i, passage in enumerate([known, *fragments, masked, *fragments, words])
    ]
    actual = repeated_passages(documents(spark, enumerate(texts)))
    assert_rows_equal(
        actual.select("doc_id", "source_doc_id").distinct(), [(8, 0), (8, 4)]
    )


@pytest.mark.parametrize("min_identity", [0.5, 0.7, 0.8, 0.9])
def test_pruning_unrelated_flanks_preserves_alignments(min_identity, monkeypatch):
    rng, cases = np.random.default_rng(3), []
    for _ in range(150):
        passage, vocab_size = np.arange(1000, 1000 + rng.integers(40, 55)), rng.choice(
            [20, 60, 500]
        )
        flanks = [
            rng.integers(0, vocab_size, length)
            for length in rng.choice([0, 3, 14, 20, 50], 4)
        ]
        left, right = (
            memoryview(np.concatenate([flanks[side], passage, flanks[side + 2]]))
            for side in (0, 1)
        )
        cases.append(
            (left, right, (len(flanks[0]), len(flanks[1])), rng.random(4) < 0.5)
        )

    def compute_alignments() -> list:
        return [
            (core, extend_alignment(left, right, core, is_truncated, 50, min_identity))
            for left, right, anchor, is_truncated in cases
            for core in align_chain(left, right, [anchor], min_identity)
        ]

    actual = compute_alignments()
    monkeypatch.setattr(chaining, "_is_dead_end", lambda *_: False)
    assert actual == compute_alignments()


def test_text_join_preserves_partitioning_regardless_of_shuffle_partitions(spark):
    with session_settings(
        spark, {**TINY_LIMITS_CONF, "spark.sql.shuffle.partitions": "300"}
    ):
        texts = operator.checkpoint_by_key(
            operator._deduplicate_texts_by_id(documents(spark, [(1, "a"), (2, "b")])),
            "doc_id",
            2,
        )
        joined = operator._join_texts(
            spark.range(2, 4).toDF("doc_id").groupBy("doc_id").count(), texts
        )
        assert joined.rdd.getNumPartitions() == texts.rdd.getNumPartitions()
        assert_rows_equal(joined, [(2, "b", 1)])


def test_finds_masked_source_with_split_partitions_and_batched_contexts(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(60)]
    known, masked = (
        ["changed" if pos % 8 == offset else word for pos, word in enumerate(words)]
        for offset in (1, 5)
    )
    fragments = [words[start : start + 24] for start in (0, 18, 36)]
    texts = [
        f"<{i} {' '.join(passage)} {i}>"
        for i, passage in enumerate([known, *fragments, masked, *fragments, words])
    ]
    original_search = operator._crowd_matches
    calls = []
    monkeypatch.setattr(
        operator,
        "_crowd_matches",
        lambda *args: calls.append(args) or original_search(*args),
    )
    monkeypatch.setattr(operator, "_CONTEXT_BYTES_PER_TEXT_BYTE", 16)
    monkeypatch.setattr(operator, "task_bytes", lambda _: 1)
    monkeypatch.setattr(operator.Shares, "of", lambda *_: operator.Shares(2, 3))
    actual = repeated_passages(documents(spark, enumerate(texts)))
    assert_rows_equal(
        actual.select("doc_id", "source_doc_id").distinct(), [(8, 0), (8, 4)]
    )
    assert len(calls) > 1
