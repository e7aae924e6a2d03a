"""Test the generic operators against brute-force results, using both their simple and distributed plans."""

import random
import re
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha1, spark_partition_id

from rodante.operators.components import connected_components
from rodante.operators.lookup import lookup
from rodante.operators.ordered import (
    OrderedGroups,
    first_value,
    next_non_null,
    group_total,
    number_rows,
    previous_non_null,
    row_number,
    running_total,
)
from rodante.operators.percentiles import exact_percentiles
from rodante.operators.rows import concatenate, select_once
from rodante.operators.sizing import materialize, create_local_dataframe
from rodante.operators.skew import find_hot_keys
from rodante.operators.spelling import edit_distance_join, single_edit_edges
from rodante.session import session_settings
from tests.support import (
    TINY_LIMITS_CONF,
    assert_rows_equal,
    reference_connected_components,
    edit_distance,
    get_formatted_plan,
)


def make_skewed_rows(count: int = 300) -> list[tuple]:
    """Generate (key, position, amount) rows with mostly null amounts and two hot keys, one of which is null."""
    rng = random.Random(1)
    keys = rng.choices(
        ["hot", None, *map(str, range(30))], weights=[30, 20, *[1] * 30], k=count
    )
    positions = rng.sample(range(-(10**15), 10**15), count)
    return [
        (key, position, rng.choice([None] * 12 + [1, 5]))
        for key, position in zip(keys, positions)
    ]


SKEWED_SCHEMA = "key string, position long, amount long"


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_is_null_safe(spark, either_plan, how):
    rows = make_skewed_rows()
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("4", 4), ("unused", 5)]
    matches = {
        row: [number for key, number in lookup_rows if key == row[0]] for row in rows
    }
    expected = {
        "left": [(*row, number) for row in rows for number in matches[row] or [None]],
        "inner": [(*row, number) for row in rows for number in matches[row]],
        "left_semi": [row for row in rows if matches[row]],
        "left_anti": [row for row in rows if not matches[row]],
    }
    result = lookup(
        create_local_dataframe(spark, rows, SKEWED_SCHEMA),
        create_local_dataframe(spark, lookup_rows, "key string, number int"),
        ["key"],
        how,
    )
    assert_rows_equal(result, expected[how])


def test_lookup_broadcasts_small_table_and_otherwise_splits_hot_key_across_partitions(
    spark,
):
    df = spark.range(4000).withColumn("key", lit(7).cast("long"))
    lookup_df = create_local_dataframe(spark, [(7, "seven")], "key int, name string")
    assert "BroadcastHashJoin" in get_formatted_plan(
        lookup(materialize(df).frame, lookup_df, ["key"])
    )

    with session_settings(
        spark, {**TINY_LIMITS_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup(materialize(df).frame, lookup_df, ["key"], "inner")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


def test_uniformly_distributed_keys_are_not_hot(spark):
    with session_settings(spark, TINY_LIMITS_CONF):
        assert find_hot_keys(spark, spark.range(1000), ["id"]) is None


def test_ordered_groups(spark, either_plan):
    rows, expected = make_skewed_rows(), []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [amount for *_, amount in group[:index] if amount]
            following = [amount for *_, amount in group[index + 1 :] if amount]
            running_sum = sum(preceding) + (row[2] or 0)
            neighbours = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            expected.append(
                (
                    *row,
                    index + 1,
                    running_sum,
                    running_sum + sum(following),
                    *neighbours,
                )
            )

    amount = coalesce("amount", lit(0))
    result = (
        OrderedGroups.of(
            create_local_dataframe(spark, rows, SKEWED_SCHEMA), ["key"], ["position"]
        )
        .with_columns(
            number=row_number(),
            running=running_total(amount),
            total=group_total(amount),
        )
        .with_columns(
            previous=previous_non_null(col("amount")), next=next_non_null(col("amount"))
        )
    )
    assert_rows_equal(result.frame, expected)
    first_df = result.with_columns(first=first_value(col("position"))).frame
    assert_rows_equal(
        first_df.select("key", "first").distinct(),
        first_df.groupBy("key").agg(F.min("position")),
    )


def test_only_hot_groups_are_sliced(spark):
    with session_settings(spark, TINY_LIMITS_CONF):
        groups = OrderedGroups.of(
            create_local_dataframe(spark, make_skewed_rows(), SKEWED_SCHEMA),
            ["key"],
            ["position"],
        )
    slice_sizes = groups.sliced.groupBy("key", "_slice").count().collect()
    assert {row.key for row in slice_sizes} == {"hot", None}
    assert max(row["count"] for row in slice_sizes) < 40


def test_row_numbers_depend_only_on_sort_order(spark, either_plan):
    positions = [-(2**63), 2**63 - 1, *range(50), *range(10**18, 10**18 + 50)]
    df = create_local_dataframe(
        spark, [(position,) for position in positions], "position long"
    ).repartition(5)
    assert_rows_equal(
        number_rows(df, ["position"], "n"),
        [(p, n) for n, p in enumerate(sorted(positions), start=1)],
    )


def test_concatenate_preserves_order_for_extreme_positions(spark):
    positions = [-(2**63), -1, 2**63 - 1]
    dfs = [
        create_local_dataframe(
            spark,
            [(pos, part, pos) for pos in positions],
            "at long, part int, was long",
        )
        for part in range(3)
    ]
    sorted_rows = concatenate(dfs, "at").orderBy("at").collect()
    assert [(row.part, row.was) for row in sorted_rows] == [
        (part, pos) for part in range(3) for pos in positions
    ]
    assert len({row.at for row in sorted_rows}) == 9


def test_select_once_prevents_inlining_expression_into_filters(spark):
    hashed_df = select_once(
        spark.range(5), sha1(col("id").cast("string")).alias("digest")
    )
    assert get_formatted_plan(hashed_df.where(col("digest") > "5")).count("sha1(") == 1


def test_exact_percentiles(spark, either_plan):
    rows = [(key, float(position % 97)) for key, position, _ in make_skewed_rows()]
    quantiles = {
        "least": 0.0,
        "quartile": 0.25,
        "median": 0.5,
        "high": 0.95,
        "greatest": 1.0,
    }
    histogram_df = (
        create_local_dataframe(spark, rows, "key string, value double")
        .groupBy("key", "value")
        .count()
    )
    expected = [
        (
            key,
            *map(
                float,
                np.quantile(
                    [value for row_key, value in rows if row_key == key],
                    list(quantiles.values()),
                ),
            ),
        )
        for key in {key for key, _ in rows}
    ]
    assert_rows_equal(
        exact_percentiles(histogram_df, ["key"], "value", col("count"), quantiles),
        expected,
    )


def test_connected_components_of_paths_stars_and_cycles(spark, either_plan):
    rng = random.Random(2)
    edges = [
        *pairwise(range(60)),
        *[(leaf, 100) for leaf in range(101, 140)],
        (-1, -2),
        (-2, -1),
        (-1, -1),
    ]
    edges += [tuple(rng.sample(range(200, 260), 2)) for _ in range(30)]
    labels = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).frame.collect()
    components = {
        label: frozenset(row.node for row in labels if row.component == label)
        for _, label in labels
    }
    assert set(components.values()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert all(label in members for label, members in components.items())


def random_texts(rng: random.Random, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("AB1\U0001f697", k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join(spark, max_distance):
    rng = random.Random(3)
    texts = random_texts(rng, 150, 9)
    words = random_texts(rng, 60, 9)
    distances = [
        (text, word, edit_distance(text, word)) for text in texts for word in words
    ]
    matches_df = edit_distance_join(
        create_local_dataframe(spark, [(text,) for text in texts], "text string"),
        "text",
        create_local_dataframe(spark, [(word,) for word in words], "word string"),
        "word",
        max_distance,
    )
    assert_rows_equal(
        matches_df, [pair for pair in distances if pair[2] <= max_distance]
    )


def test_single_edit_edges_yield_same_components_as_all_pairs_comparison(spark):
    rng = random.Random(4)
    names = [("short", text) for text in random_texts(rng, 120, 6)]
    for length in (63, 64, 65, 128, 129):
        for index in (0, 62, 63, 64, length - 1, length):
            text = "".join(rng.choices("ABCD", k=length))
            head, tail = text[:index], text[index:]
            variants = [
                head + suffix
                for suffix in (
                    "X" + tail,
                    "X" + tail[1:],
                    tail[1:],
                    "1" + tail,
                    "XY" + tail,
                )
            ]
            names += {
                (f"{length} {index} {n}", name)
                for n, variant in enumerate(variants)
                for name in (text, variant)
            }
    names = sorted(set(names))

    def is_match(left: tuple, right: tuple) -> bool:
        same_digits = re.sub(r"\D", "", left[1]) == re.sub(r"\D", "", right[1])
        return (
            left[0] == right[0]
            and same_digits
            and edit_distance(left[1], right[1]) == 1
        )

    node_rows = [(node, *name) for node, name in enumerate(names)]
    df = create_local_dataframe(
        spark, node_rows, "node long, brand string, name string"
    )
    edges = single_edit_edges(df, "node", "name", ["brand"]).collect()
    nodes = range(len(names))
    assert all(is_match(names[a], names[b]) for a, b in edges)
    all_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if names[a][0] == names[b][0] and is_match(names[a], names[b])
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, all_edges)
