"""Test the matching jobs against brute-force results and the vehicle master against ground truth."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rodante.matching import queries, vehicle_master
from rodante.operators.sizing import create_local_dataframe
from rodante.plans.star import FACT, VEHICULO, Mode, load_star
from rodante.registry import sql
from rodante.session import session_settings
from tests.support import (
    TINY_LIMITS_CONF,
    assert_rows_equal,
    reference_connected_components,
    edit_distance,
    registrations,
    run_sql,
)


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(spark, request):
    with session_settings(
        spark, TINY_LIMITS_CONF if request.param == "awkward_dir" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def rows(data_dir):
    return run_sql(f"FROM {sql.REGISTRATIONS}", data_dir).to_pylist()


def test_brand_suggestions(spark, data_dir, rows):
    known_brands = run_sql(
        f"SELECT {sql.cleaned('marca')} AS brand FROM brand_sheet WHERE brand <> ''",
        data_dir,
    )
    known_brands, expected = set(known_brands["brand"].to_pylist()), []
    for brand, count in Counter(row["marca"] for row in rows).items():
        if brand and brand not in known_brands:
            distance, nearest = min(
                (edit_distance(brand, candidate), candidate)
                for candidate in known_brands
            )
            expected.append(
                (brand, count, nearest, distance)
                if distance <= 2
                else (brand, count, None, None)
            )
    assert_rows_equal(queries.brand_spelling_match(spark, data_dir), expected)


def test_model_clusters(spark, data_dir, rows):
    counts = Counter(
        (row["marca"], row["modelo"]) for row in rows if row["marca"] and row["modelo"]
    )
    edges = [
        (left, right)
        for left, right in combinations(counts, 2)
        if left[0] == right[0]
        and re.findall("[0-9]", left[1]) == re.findall("[0-9]", right[1])
        and edit_distance(left[1], right[1]) == 1
    ]
    expected = [
        (
            *model,
            counts[model],
            min(cluster, key=lambda member: (-counts[member], member))[1],
            len(cluster),
        )
        for cluster in reference_connected_components(counts, edges)
        for model in cluster
    ]
    assert_rows_equal(queries.model_spelling_clusters(spark, data_dir), expected)


def test_category_families(spark, data_dir, rows):
    counts = Counter(row["categoria"] for row in rows if row["categoria"] is not None)
    by_model = defaultdict(set)
    for row in rows:
        if row["categoria"] is not None and row["marca"] and row["modelo"]:
            by_model[row["marca"], row["modelo"]].add(row["categoria"])
    edges = [
        pair for categories in by_model.values() for pair in combinations(categories, 2)
    ]
    expected = [
        (category, min(family), len(family), sum(counts[member] for member in family))
        for family in reference_connected_components(counts, edges)
        for category in family
    ]
    assert_rows_equal(queries.category_model_families(spark, data_dir), expected)


def test_every_member_gets_one_master_and_no_fact_is_lost(spark, data_dir, tmp_path):
    mapping = queries.vehicle_master_resolution(
        spark, data_dir, str(tmp_path)
    ).collect()
    master_by_key = {row.vehiculo_key: row.master_key for row in mapping}
    assert sorted(row.vehiculo_key for row in mapping) == list(
        range(1, len(mapping) + 1)
    )
    assert all(master_by_key[master] == master for master in master_by_key.values())

    def read_table(name: str):
        return spark.read.parquet(str(tmp_path / name))

    assert read_table(VEHICULO.name).count() == len(mapping)
    assert {
        row.vehiculo_key for row in read_table(vehicle_master.MASTER_TABLE).collect()
    } == set(master_by_key.values())
    expected_facts = [
        (fact[0], master_by_key[fact[1]], *fact[2:])
        for fact in read_table(FACT).collect()
    ]
    assert_rows_equal(read_table(vehicle_master.REPOINTED_FACT_TABLE), expected_facts)


def resolve(spark, tmp_path, rows: list[dict], brands: list[str]) -> list:
    star = load_star(registrations(spark, rows), str(tmp_path), Mode.CONFORMED)
    brands_df = create_local_dataframe(
        spark, list(enumerate(brands)), "rec_no long, marca string"
    )
    return (
        vehicle_master.resolve_vehicles(
            star[VEHICULO.name], star[FACT].frame, brands_df
        )
        .orderBy(VEHICULO.key)
        .collect()
    )


def test_resolution_assigns_expected_master_and_match_reason(spark, tmp_path):
    def make_row(**overrides) -> dict:
        return {"marca": "ÑANDUCAR", "modelo": "PAMPERO BQ 1.6", **overrides}

    # Each case is (synthetic row, number of copies, expected match reason).
    cases = [
        (make_row(), 30, "master"),
        (
            make_row(marca="NANDUCAR", modelo="PAMPERO-BQ 1,6", clase="auto "),
            1,
            "formatting",
        ),
        (make_row(modelo="PAMPERO BQ 1.6 OBS: " + "LOTE 7, " * 200), 1, "formatting"),
        (make_row(anio_modelo="24"), 1, "formatting"),
        (make_row(anio_modelo="2024.0"), 1, "formatting"),
        (make_row(modelo="PAMPREO BQ 1.6"), 1, "typo"),
        (make_row(marca="ÑANDUCARR", categoria=None), 1, "typo"),
        (make_row(modelo="PAMPERO TOPE 2.0"), 2, "renamed_model"),
        (make_row(pais="null ", anio_modelo=None), 1, "missing_attribute"),
        (make_row(tipo=None, categoria="900"), 1, "missing_attribute"),
        (make_row(modelo="PAMPERO LQ 1.6", categoria="200"), 2, "master"),
        (make_row(modelo="PAMPERO BQ 1.8", categoria="300"), 1, "master"),
        (make_row(modelo="ZONDA 3.0"), 1, "master"),
        (make_row(anio_modelo="2023"), 1, "master"),
        (make_row(marca="ÑANDUCAY"), 1, "master"),
    ]
    rows = [case for case, copies, _ in cases for _ in range(copies)]
    mapping = resolve(spark, tmp_path, rows, ["Ñanducar", "ÑANDUCAY"])
    expected = [
        (reason, key if reason == "master" else 1)
        for key, (*_, reason) in enumerate(cases, start=1)
    ]
    assert [(member.match_reason, member.master_key) for member in mapping] == expected


def test_randomly_corrupted_rows_resolve_to_ground_truth(spark, tmp_path):
    rng = random.Random(5)

    def random_word() -> str:
        return "".join(rng.choice("BDGKLMRT") + rng.choice("AEIOU") for _ in range(4))

    def add_typo(text: str) -> str:
        index = rng.randrange(len(text) - 1)
        head = text[:index]
        first = text[index]
        second = text[index + 1]
        tail = text[index + 2 :]
        return (
            head
            + rng.choice([second, second + first, "H" + second, first + first + second])
            + tail
        )

    brands = [random_word() for _ in range(6)]
    ground_truth = [
        {
            "categoria": str(code),
            "marca": rng.choice(brands),
            "modelo": f"{random_word()} {code % 4}.0",
        }
        for code in range(40)
    ]
    # Inject synthetic typos and missing values.
    rows = []
    for vehicle in rng.choices(ground_truth, k=1500):
        field = rng.choice(["marca", "modelo"])
        errors = [
            {field: add_typo(vehicle[field])},
            {field: add_typo(vehicle[field]), "categoria": None},
            {"clase": "NA"},
        ]
        rows.append(({**vehicle, **rng.choice(errors + [{}] * 12)}, vehicle))

    mapping = resolve(spark, tmp_path, [row for row, _ in rows], brands[1:])
    master_by_name = {
        (m.marca, m.modelo): (m.master_marca, m.master_modelo) for m in mapping
    }
    correct = [
        master_by_name[row["marca"], row["modelo"]] == (clean["marca"], clean["modelo"])
        for row, clean in rows
    ]
    assert len(mapping) > 200 and sum(correct) >= 0.99 * len(rows)
    assert (
        len(ground_truth)
        <= len({member.master_key for member in mapping})
        <= 1.25 * len(ground_truth)
    )


def test_merges_renamed_models_but_not_distinct_trims(spark, tmp_path):
    rng, rows = random.Random(6), []
    families = [
        "".join(rng.choice("BDGKLMRT") + rng.choice("AEIOU") for _ in range(4))
        for _ in range(20)
    ]
    trims = ["GL 1.6", "GS 1.6", "GL 2.0 4X4"]
    # Synthetic data: each trim has a subcategory and an old name, and some rows use a sibling trim's subcategory.
    for _ in range(1500):
        family = rng.choice(families)
        trim = rng.choices(range(3), weights=[10, 4, 1])[0]
        error_type = rng.choices(["none", "old_name", "misfiled"], weights=[90, 7, 3])[
            0
        ]
        name = f"{family} {trims[trim]}" + " CLASICO" * (error_type == "old_name")
        rows.append(
            {
                "categoria": f"{family}{(trim + (error_type == 'misfiled')) % 3}",
                "modelo": name,
            }
        )

    mapping = resolve(spark, tmp_path, rows, ["ALFA"])
    merged = [member for member in mapping if member.match_reason != "master"]
    false_matches = [
        m
        for m in merged
        if m.modelo.removesuffix(" CLASICO") != m.master_modelo.removesuffix(" CLASICO")
    ]
    old_name_count = sum(member.modelo.endswith("CLASICO") for member in mapping)
    assert len(false_matches) <= 0.05 * len(mapping) and sum(
        m.fact_rows for m in false_matches
    ) <= 0.005 * len(rows)
    assert len(merged) - len(false_matches) >= 0.9 * old_name_count > 30
