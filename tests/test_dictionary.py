"""Tests for the published data dictionary and column profiling. The dictionary content is synthetic."""

import pytest

from rodante.cli import main
from rodante.errors import DamagedSourceError
from rodante.quality.dictionary_checks import rule_violations
from rodante.quality.profiles import profile_columns
from rodante.quality.published_dictionary import (
    apply_dictionary,
    load_dictionary,
    read_rules,
)
from tests.support import assert_rows_equal, registrations

DICTIONARY = """\
Un título;;;;;;;;;
Descripción:;"Dos
líneas"
;;;;;
Código;Nombre de la variable ;Valor máximo;Formato del dato;Valor mínimo;Riesgo
a;AVALÚO;5;Numérico;2;Bajo
b;PAIS;veinte;Texto;4;"Bajo; ""casi"" nulo"
c;FECHA PROCESO (DD/MM/AA);8;Numérico;8
d;PAÍS;1;Numérico;1;
e;PESO;9;Numérico;1;
f;COLOR 2;3;Texto;3;
;;;;;
"""
ROWS = [
    {"avaluo": "123456", "pais": "USA", "fecha_proceso": "13/01/24"},
    {"avaluo": "1,5", "fecha_proceso": "01/13/24"},
    {"avaluo": "NA", "pais": "USA"},
]


def test_dictionary_skips_title_rows_and_applies_all_rules(spark, tmp_path):
    path = tmp_path / "dictionary.csv"
    target = str(tmp_path / "rules")
    df = registrations(spark, ROWS)
    path.write_bytes(DICTIONARY.replace("\n", "\r").encode("utf-8-sig"))
    expected = [
        ("avaluo", "number", 2.0, 5.0, 2, 2),
        ("pais", "text", 4.0, None, 3, 2),
        ("fecha_proceso", "date", 8.0, 8.0, 3, 2),
        ("color_2", "text", 3.0, 3.0, 0, 0),
    ]
    assert_rows_equal(apply_dictionary(df, str(path), target), expected)
    violations_df = rule_violations(df, read_rules(spark, target)).where("row_ord = 2")
    assert_rows_equal(
        violations_df.select("field_name", "violation"),
        [("avaluo", "not_number"), ("fecha_proceso", "not_date")],
    )
    gaps = spark.read.parquet(f"{target}/DICTIONARY_GAPS").collect()
    assert (
        ("unknown_name", "PESO") in gaps
        and ("no_rule", "marca") in gaps
        and len(gaps) == 1 + 16
    )

    df.write.parquet(str(tmp_path / "registrations.parquet"))
    assert main(["validate", str(tmp_path), str(path), target]) == 0


def test_dictionary_without_expected_header_is_rejected(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a;b\n1;2\n")
    with pytest.raises(DamagedSourceError, match="no header"):
        load_dictionary(spark, str(tmp_path / "other.csv"), str(tmp_path / "rules"))


def test_profile_counts_raw_values_and_breaks_ties_by_code_point(spark):
    profile_df = profile_columns(registrations(spark, ROWS)).where(
        "field_name IN ('avaluo', 'pais', 'color_2')"
    )
    expected = [
        ("avaluo", 1, 2, 3, 6, "1,5", 1),
        ("pais", 0, 2, 3, 7, "USA", 2),
        ("color_2", 3, 0, None, None, None, 0),
    ]
    assert_rows_equal(profile_df, expected)
