import random
import re

import pyarrow as pa
import pytest

from rodante import settings
from rodante.llm.decontamination import (
    BenchmarkIndex,
    Containment,
    find_contained_items,
    drop_contaminated,
)
from rodante.llm.queries import benchmark_contamination
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.tables import read
from rodante.session import session_settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_formatted_plan


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_overlaps(docs, items) -> list[tuple]:
    shingled_items = [
        (item_id, item_grams)
        for item_id, text in set(items)
        if (item_grams := shingles(text))
    ]
    return [
        (
            doc_id,
            item_id,
            len(item_grams & doc_grams),
            len(item_grams),
            len(item_grams & doc_grams) / len(item_grams),
        )
        for doc_id, doc_grams in ((doc_id, shingles(text)) for doc_id, text in docs)
        for item_id, item_grams in shingled_items
        if 5 * len(item_grams & doc_grams) >= 4 * len(item_grams)
    ]


def benchmark(spark, items):
    return with_clashing_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(4)
    items = [(length, prose(rng, length)) for length in (5, 6, 9, 14, 24, 40, 70, 300)]
    docs = make_edge_case_rows()
    for item_id, text in items:
        words = text.split()
        middle = len(words) // 2
        fragmented = " ".join(
            [*words[middle - 2 :], prose(rng, 3000), *words[: middle + 2]]
        )
        variants = [
            ", ".join(words).upper(),
            fragmented,
            *(" ".join(words[:-n]) for n in (1, 2, 3, 4, 5, 8, 59, 60)),
        ]
        docs += [
            (1000 * item_id + i, f"{prose(rng, 200)}\n{variant} end")
            for i, variant in enumerate(variants)
        ]
    docs += [docs[-3], (None, items[0][1]), (901, items[1][1])]
    return docs, [
        *items,
        items[2],
        (None, items[3][1]),
        (1, None),
        (2, ""),
        (3, "too few words"),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000000", "40000"], ids=["one_block", "several_blocks"]
)
def test_results_match_brute_force_comparison(spark, planted, broadcast_bytes):
    rows, items = planted
    docs = documents(spark, rows)
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: broadcast_bytes}):
        assert_rows_equal(
            find_contained_items(docs, benchmark(spark, items)),
            brute_force_overlaps(rows, items),
        )
        clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not brute_force_overlaps([row], items)],
    )


def test_finds_all_items_at_containment_threshold_in_one_long_document():
    rng = random.Random(6)
    items = [prose(rng, 4 + 5 * rng.randint(1, 14)).split() for _ in range(1500)]
    text = " | filler ".join(
        " ".join(words[: 4 + 4 * (len(words) - 4) // 5]) for words in items
    )
    index = BenchmarkIndex(
        range(len(items)), pa.array(map(" ".join, items)), Containment()
    )
    assert len(index.search(pa.array([text]))[0]) == len(items)


def test_items_shorter_than_a_shingle_require_a_full_match(spark):
    items = [
        (1, "Too few words"),
        (2, "too, few words!"),
        (3, "lone"),
        (4, "青い山の名前は何ですか"),
        (5, "?!"),
        (6, None),
    ]
    contaminated = [
        (1, "so TOO few\nwords, too few words"),
        (2, "Lone"),
        (3, "さて青い山の名前は何ですかと聞いた"),
    ]
    clean = [
        (4, "alone too few wordsmiths, words too few"),
        (5, "words ?!"),
        (6, "青い山の名前は"),
        (7, None),
    ]
    docs = documents(spark, contaminated + clean)
    expected = [(*pair, 1, 1, 1.0) for pair in ((1, 1), (1, 2), (2, 3), (3, 4))]
    assert_rows_equal(find_contained_items(docs, benchmark(spark, items)), expected)
    assert_rows_equal(
        drop_contaminated(docs, benchmark(spark, items)).select("doc_id", "text"), clean
    )


def test_empty_tables_give_no_matches(spark, planted):
    rows, items = planted
    assert find_contained_items(documents(spark, []), benchmark(spark, items)).isEmpty()
    assert drop_contaminated(
        documents(spark, rows), benchmark(spark, [])
    ).count() == len(rows)


def test_job_finds_all_contamination_without_shuffle(spark, medium_dir):
    docs = read(spark, medium_dir, "documents")
    items = read(spark, medium_dir, "benchmark")
    expected = brute_force_overlaps(
        docs.select("doc_id", "text").collect(), items.collect()
    )
    matches_df = benchmark_contamination(spark, medium_dir)
    assert expected and "Exchange" not in get_formatted_plan(matches_df)
    assert_rows_equal(matches_df, expected)
