import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rodante.llm.dac import AddressableCodes
from rodante.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    addressable_tokens,
    tokenizer_file,
)
from rodante.llm.token_store import Shard, TextEncoder, TokenStore
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.tables import read
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file(WORD_TOKENIZER), end_id=1, by_word=True)


def round_trip_codes(codes: AddressableCodes) -> AddressableCodes:
    return AddressableCodes.from_sections(
        [np.frombuffer(section.tobytes(), np.uint8) for section in codes.sections()]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**32 - 1), max_size=700))
def test_values_round_trip_via_scan_and_random_access(values):
    codes = round_trip_codes(AddressableCodes.of(np.array(values, np.uint32)))
    assert codes.to_array().tolist() == values
    assert codes.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_skewed_values_compress_using_multiple_levels():
    rng = np.random.default_rng(0)
    values = rng.permutation(50_000)[rng.zipf(1.3, 300_000) % 50_000]
    codes = round_trip_codes(AddressableCodes.of(values))
    positions = rng.integers(len(values), size=20_000)
    assert len(codes.levels) > 2 and 8 * sum(
        section.nbytes for section in codes.sections()
    ) < 10 * len(values)
    assert (codes.take(positions) == values[positions]).all()
    with pytest.raises(IndexError):
        codes.take([len(values)])


def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids):
    rng = random.Random(1)
    fragments = [*EDGE_CASE_TEXTS[1:], *string.punctuation, *"aJs9é\u030c\u0338" * 3]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(2000)]
    ids, lengths = encoder(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == list(map(library_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_full_text():
    ids, _ = TextEncoder(tokenizer_file(BYTE_TOKENIZER), end_id=0)(
        pa.array(["two  words\n"])
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER)).encode("two  words\n").ids,
        0,
    ]


def test_store_sorts_edge_case_rows_by_id_and_supports_random_access(
    spark, either_plan, tmp_path, encoder, library_ids
):
    rng = random.Random(2)
    rows = [*((-i, prose(rng, 40)) for i in range(1, 150)), *make_edge_case_rows()]
    TokenStore(spark, str(tmp_path / "a store")).write(
        documents(spark, rows), encoder, shard_tokens=500
    )
    store = TokenStore(spark, str(tmp_path / "a store"))
    actual = sorted(store.documents().collect(), key=lambda row: row.start)

    assert store.manifest().count() > 12
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert sorted(repr((row.doc_id, row.token_ids)) for row in actual) == sorted(
        repr((doc_id, library_ids(text))) for doc_id, text in rows
    )
    stream = [token for row in actual for token in row.token_ids]
    assert all(
        stream[row.start : row.start + row.n_tokens] == row.token_ids for row in actual
    )

    valid_positions = [0, 0, len(stream) - 1, *rng.sample(range(len(stream)), 300)]
    positions_df = create_local_dataframe(
        spark,
        [[pos] for pos in [*valid_positions, -1, len(stream), None]],
        "position long",
    )
    assert_rows_equal(
        store.tokens_at(positions_df), [(pos, stream[pos]) for pos in valid_positions]
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path, encoder):
    store = TokenStore(spark, str(tmp_path)).write(documents(spark, []), encoder)
    assert store.documents().isEmpty()
    with pytest.raises(FileExistsError):
        store.write(documents(spark, [(1, "late")]), encoder)


def test_ignores_orphan_files_and_rejects_truncated_shards(spark, tmp_path, encoder):
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, [(1, "some words")]), encoder
    )
    (shard_path,) = tmp_path.glob("shards/*.dac")
    shard_path.with_name("lost-attempt.dac").write_bytes(shard_path.read_bytes()[:-8])
    assert store.documents().count() == 1
    with pytest.raises(ValueError, match="bytes instead of"):
        Shard.open(str(shard_path.with_name("lost-attempt.dac")))


def test_addressable_tokens_job_matches_reference_tokenizer(
    spark, small_dir, library_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(
        read(spark, small_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(library_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_rows_equal(addressable_tokens(spark, small_dir), expected)
