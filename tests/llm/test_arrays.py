import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rodante.llm.arrays import (
    HashIndex,
    bounded_slices,
    ngram_hashes,
    sizes_to_offsets,
    winnow,
)
from rodante.llm.tasks import map_groups
from rodante.llm.words import Words
from rodante.session import session_settings


@settings(deadline=None)
@given(st.lists(st.text("aÉ \t\n 語🎉", max_size=12), max_size=6))
def test_words_and_spans_match_regex_tokenization(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    for doc_idx, text in enumerate(texts):
        expected = list(re.finditer(r"[^ \t-\r]+", text))
        word_range = range(words.first[doc_idx], words.first[doc_idx + 1])
        assert words.spelled(word_range.start, word_range.stop) == [
            match[0].encode() for match in expected
        ]
        assert [words.span(doc_idx, i, i + 1) for i in word_range] == [
            match.span() for match in expected
        ]


def test_normalization_ignores_case_and_punctuation_and_preserves_spans():
    words = Words.normalized(pa.array(["“İÉ”—Ka_2, «語»。"]))
    assert [word.decode() for word in words.spelled(0, 9)] == ["ié", "ka", "2", "語"]
    assert words.span(0, 1, 4) == (5, 13)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=30), min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(1, 7),
)
def test_winnowing_selects_minimum_hash_in_each_window(sequences, ngram_size, window):
    values = np.array(sum(sequences, []), np.uint64)
    offsets = sizes_to_offsets([len(seq) for seq in sequences])
    hashes = ngram_hashes(values, ngram_size) >> np.uint64(32)
    expected = {
        start + hashes[start : start + window].argmin()
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - ngram_size - window + 2)
    }
    assert winnow(values, offsets, ngram_size, window)[0].tolist() == sorted(expected)


def test_hash_index_returns_all_matching_pairs():
    index = HashIndex(np.array([7, 2**64 - 1, 7], np.uint64))
    probe_indices, key_indices = index.matches(
        np.array([2**64 - 1, 7 + 2**40, 7], np.uint64)
    )
    assert list(zip(probe_indices, key_indices)) == [(0, 1), (2, 0), (2, 2)]


def test_oversized_element_gets_its_own_slice():
    assert list(bounded_slices(np.array([2, 3, 9, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_groups_are_not_split_across_arrow_batches(spark):
    def count_group_rows(batch, offsets):
        yield pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}
        )

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = map_groups(
            df,
            ["key"],
            count_group_rows,
            pa.schema({"key": pa.int64(), "size": pa.int64()}),
        ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(20)]
