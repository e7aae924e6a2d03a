import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rodante.llm import bpe
from rodante.llm.chunk_cache import ChunkCache
from rodante.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    tokenizer_file,
)
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.tables import read
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows
from tests.support import assert_rows_equal, get_formatted_plan

TEXT_FRAGMENTS = [
    *EDGE_CASE_TEXTS[1:],
    *" \n\t\r\x1f   's1.é€",
    "'ll",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


def assert_matches_reference_tokenizer(codec, reference_tokenizer, texts):
    actual = codec.round_trip(pa.array(texts, pa.string())).to_pylist()
    encodings = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert actual == [
        {"token_ids": encoding.ids, "decoded": text}
        for encoding, text in zip(encodings, texts)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=10
        ).map("".join),
        max_size=8,
    )
)
def test_encoding_arbitrary_text_matches_reference(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_character_classes_match_reference_across_unicode_planes(codec, library):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 41) if not 0xD800 <= cp < 0xE000
    ]
    assert_matches_reference_tokenizer(
        codec, library, ["".join(f"a{chr(cp)}'s 1{chr(cp)}" for cp in code_points)]
    )


def test_long_words_and_overlapping_pairs_merge_left_to_right(codec, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    assert_matches_reference_tokenizer(
        codec,
        library,
        [long_word, " " * 5001, *(char * n for char in "a-0" for n in range(70))],
    )


def test_full_cache_retains_earliest_chunks_and_eventually_resets():
    cache, cache_misses = ChunkCache(capacity=200), []

    def encode(chunks):
        cache_misses.append([chunk[0] for chunk in chunks])
        return [chunk.ljust(4, b"\0") for chunk in chunks]

    for ids in ([1, 1], [1, 2], [2, 1], list(range(1, 20)), [2, 1]):
        chunks = pa.array([bytes([token]) for token in ids])
        assert (
            cache.token_ids(chunks, np.array([0, len(ids)]), encode)[0].tolist() == ids
        )
    assert cache_misses == [[1], [2], [2], list(range(2, 20)), [2, 1]]


def test_rejects_non_byte_level_tokenizers_and_out_of_order_merge_rules():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(tokenizer_file(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="later rule"):
        bpe.MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, library, packed):
    rows = make_edge_case_rows()
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), codec, packed), codec)
    expected = [
        (doc_id, library.encode(text or "").ids, text or "", "extra")
        for doc_id, text in rows
    ]
    if packed:
        expected = [
            (doc_id, np.array(ids, "<u4").tobytes(), *rest)
            for doc_id, ids, *rest in expected
        ]
    assert_rows_equal(
        decoded_df.select("doc_id", "token_ids", "decoded", "score"), expected
    )
    assert bpe.round_trip(documents(spark, []), codec, packed).isEmpty()


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library):
    rng = random.Random(3)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(12)]
        for _ in range(200)
    ]
    df = create_local_dataframe(
        spark,
        [[ids] for ids in [*id_sequences, None, [None, -5, 64]]],
        "token_ids array<int>",
    )
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    assert_rows_equal(
        bpe.decode(df, codec), [*expected, (None, ""), ([None, -5, 64], "a")]
    )


def test_job_encodes_once_without_shuffle_and_matches_reference(
    spark, small_dir, library
):
    expected = []
    for doc_id, text in (
        read(spark, small_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(library.encode(text).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    result = bpe_round_trip(spark, small_dir)
    assert (
        "Exchange" not in get_formatted_plan(result)
        and get_formatted_plan(result).count(") ArrowEvalPython") == 1
    )
    assert_rows_equal(result, expected)
