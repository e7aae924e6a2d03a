"""Test reports, audits and extension tables on small synthetic datasets against hand-computed results.

Each row is `DEFAULT_RECORD` with the given overrides. The default is an ALFA UNO 1.6 (1600 cc) appraised
at 10000 and registered in canton 17001 (PICHINCHA) on 15 January 2024.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

import pytest

from rodante.catalog import jobs
from rodante.operators.sizing import create_local_dataframe
from tests.support import assert_rows_equal, at, checks_in_background, registrations

Q1, Q2 = date(2024, 1, 1), date(2024, 4, 1)
PICHINCHA = "PICHINCHA"
GUAYAS = "GUAYAS"
UNKNOWN = "NO IDENTIFICADA"
UNDATED = {"fecha_proceso": "--"}
REQUIRED_HEADERS = (
    "CATEGORÍA,MARCA,MODELO,PAÍS,AÑO MODELO,CLASE,SUB CLASE,TIPO,"
    "AVALÚO,FECHA PROCESO,CILINDRAJE,TIPO COMBUSTIBLE,CANTÓN"
)
SHEET_COLUMNS = {
    "brand_sheet": "etiqueta marca segmento familia",
    "canton_fuel_sheet": "codigo descripcion provincia nivel combustible definicion",
    "subclass_service_sheet": "subclase descripcion servicio significado",
    "transaction_sheet": "etiqueta valor definicion",
    "field_sheet": "campo definicion formato longitud_min longitud_max",
    "export_lines": "file_name line_text",
}


class Example(NamedTuple):
    """A job test case. `rows` holds the input registrations; `columns` selects the columns to compare (default: all)."""

    rows: Sequence[Mapping]
    expected: Sequence[tuple]
    columns: str = "*"
    tables: Mapping[str, Sequence[Mapping]] = {}


def rows_with_values(field: str, *values, **common_fields) -> list[dict]:
    return [{field: value, **common_fields} for value in values]


def table(fields: str, *rows: tuple) -> list[dict]:
    return [dict(zip(fields.split(), row, strict=True)) for row in rows]


def row_on_day(day: float, code: str = "1", **overrides) -> dict:
    return {"received_at": at(days=day), "codigo_vehiculo": code, **overrides}


def naive_timestamp(day: int):
    return at(days=day).replace(tzinfo=None)


CANTON_SHEET = {
    "canton_fuel_sheet": table(
        "codigo descripcion provincia",
        ("0300X", "Tres", "17"),
        ("09001", "Nueve", "9"),
        (" 17001", "Uno", " 17 "),
        ("17001", "Otra", "01"),
        ("01001", "Sin", " "),
    )
}

EXAMPLES = {
    "registration_cube": Example(
        [*rows_with_values("avaluo", "30", "-10", "?", marca=None), UNDATED],
        [
            (
                mask,
                None,
                None if mask & 4 else PICHINCHA,
                None if mask & 2 else "GASOLINA",
                None if mask & 1 else Q1,
                3,
                20.0,
                10.0,
            )
            for mask in range(16)
        ],
    ),
    "geography_rollup": Example(
        [
            {},
            {"canton": " 17001", "marca": "B"},
            {"canton": "17002"},
            {"canton": None, "avaluo": "?"},
            UNDATED,
        ],
        [
            ("canton", PICHINCHA, "17001", 2, 2, 20000.0, 2 / 3),
            ("canton", PICHINCHA, "17002", 1, 1, 10000.0, 1 / 3),
            ("canton", UNKNOWN, None, 1, 1, None, 1.0),
            ("province", PICHINCHA, None, 3, 2, 30000.0, 0.75),
            ("province", UNKNOWN, None, 1, 1, None, 0.25),
            ("total", None, None, 4, 2, 30000.0, 1.0),
        ],
    ),
    "fuel_band_pivot": Example(
        [
            *rows_with_values(
                "cilindraje", "?", "-1", "1000", "1000.5", "2000", "3000", "3001"
            ),
            {"tipo_combustible": "NA", "fecha_proceso": "04/01/24"},
        ],
        [("GASOLINA", Q1, 1, 2, 2, 1, 1, 7), (None, Q2, 0, 0, 1, 0, 0, 1)],
    ),
    "daily_registration_trend": Example(
        [
            *rows_with_values(
                "fecha_proceso", "01/03/24", "2024-03-01", "08/03/24", "03/13/24"
            )
        ],
        [
            (date(2024, 3, day), day in (2, 3), 2 * (day == 1), 2 / day, 2)
            for day in range(1, 8)
        ]
        + [(date(2024, 3, 8), False, 1, 1 / 7, 3)],
    ),
    "unusual_intake_days": Example(
        [
            row_on_day(7 * week)
            for week, count in enumerate([3, 0, 7, 6, 1])
            for _ in range(count)
        ],
        [
            (date(2024, 1, 8), 0, 3.0, "closed"),
            (date(2024, 1, 15), 7, 3.0, "rush"),
            (date(2024, 1, 29), 1, 3.0, "slow"),
        ],
    ),
    "top_models_by_province": Example(
        rows_with_values("modelo", *"ÑKJIHGFEDCBA", " z", "Z", " ", None),
        [
            (1, "Z", 2, 2 / 14),
            *(
                (rank, model, 1, 1 / 14)
                for rank, model in enumerate("ABCDEFGHI", start=2)
            ),
        ],
        "rank_no modelo row_count province_share",
    ),
    "brand_monthly_share": Example(
        [
            {"marca": "A", "fecha_proceso": "31/12/23"},
            *rows_with_values("marca", *"AaBBC", " "),
            {"marca": "A", "fecha_proceso": "01/03/24"},
        ],
        [
            ("A", date(2023, 12, 1), 1, 1.0, 1, 0, 1),
            ("A", Q1, 2, 0.4, 1, 1, 2),
            ("B", Q1, 2, 0.4, 1, 0, 2),
            ("C", Q1, 1, 0.2, 3, 0, 1),
            ("A", date(2024, 3, 1), 1, 1.0, 1, 0, 3),
        ],
    ),
    "canton_brand_concentration": Example(
        [*rows_with_values("marca", *"CCBbA", None), {"canton": None, "clase": None}],
        [("17001", "AUTO", 5, 3, 0.36, "B", 0.4), (None, None, 1, 1, 1.0, "ALFA", 1.0)],
    ),
    "model_volume_ranking": Example(
        rows_with_values("modelo", *"Z" * 16, *"YYBA", None),
        [
            ("Z", 16, 1, 0.8, "A"),
            ("Y", 2, 2, 0.9, "B"),
            ("A", 1, 3, 0.95, "B"),
            ("B", 1, 4, 1.0, "C"),
        ],
        "modelo row_count rank_no cumulative_share volume_class",
    ),
    "model_launch_cohorts": Example(
        [
            row_on_day(30.99, modelo="A"),
            row_on_day(0, modelo="B"),
            row_on_day(60, modelo="a"),
            row_on_day(61, modelo="A"),
            row_on_day(31),
        ],
        [(Q1, 0, 2, 2, 2), (Q1, 2, 2, 1, 2), (date(2024, 2, 1), 0, 1, 1, 1)],
    ),
    "appraisal_percentiles": Example(
        [
            *rows_with_values("avaluo", "10", "10", "30", "70", "0", "-5", "?"),
            {"clase": None, "cilindraje": None, **UNDATED},
        ],
        [
            ("AUTO", "MEDIANO (1001-2000cc)", 4, 10.0, 20.0, 40.0, 64.0),
            (None, "NO ESPECIFICADO", 1, *[10000.0] * 4),
        ],
    ),
    "purchase_to_registration_lag": Example(
        [
            *rows_with_values(
                "fecha_compra",
                "15/01/24",
                "10/01/24",
                "16/12/23",
                "15/12/23",
                "16/01/24",
                "?",
            ),
            {"fecha_compra": "01/02/24", "tipo_persona": None},
        ],
        [
            (PICHINCHA, "COMPRA", "NATURAL", 5, 1, 1, 16.5, 17.5),
            (PICHINCHA, "COMPRA", None, 1, 1, 0, None, None),
        ],
    ),
    "province_transfer_flows": Example(
        [
            row_on_day(0),
            row_on_day(1, canton="99"),
            row_on_day(1.5, canton="09"),
            row_on_day(1.5),
            row_on_day(4, canton="09"),
            row_on_day(5, "0"),
        ],
        [(PICHINCHA, GUAYAS, 2, 1, 2.0), (GUAYAS, PICHINCHA, 1, 1, 0.0)],
    ),
    "registration_history": Example(
        [
            row_on_day(0, canton="A"),
            row_on_day(1, canton=" a"),
            row_on_day(2, canton="LOST"),
            row_on_day(3, canton="A"),
        ],
        [
            (1, "A", naive_timestamp(0), naive_timestamp(2), False),
            (2, None, naive_timestamp(2), naive_timestamp(3), False),
            (3, "A", naive_timestamp(3), None, True),
        ],
        "version_no canton valid_from valid_to is_current",
        {"registration_updates": [row_on_day(2, canton=None)]},
    ),
    "fleet_month_end_snapshot": Example(
        [
            row_on_day(0, avaluo="1e300"),
            row_on_day(30.99, "2"),
            row_on_day(60, "2", canton="01"),
            row_on_day(99, "0"),
        ],
        [
            (Q1, PICHINCHA, "GASOLINA", 0, 2, 0, 0, 2, 1e300),
            (date(2024, 2, 1), PICHINCHA, "GASOLINA", 2, 0, 0, 0, 2, 1e300),
            (date(2024, 3, 1), PICHINCHA, "GASOLINA", 2, 0, 0, 1, 1, 5.0),
            (date(2024, 3, 1), GUAYAS, None, 0, 0, 1, 0, 1, None),
        ],
        tables={
            "registration_updates": [
                row_on_day(70, avaluo="5"),
                row_on_day(60, "2", canton="09", tipo_combustible=None, avaluo="?"),
            ]
        },
    ),
    "update_field_diff": Example(
        [row_on_day(1, marca="OLDER"), row_on_day(2), row_on_day(0, "2")],
        [("1", "marca", "ALFA", "alfa"), ("1", "color_1", "BLA", None)],
        tables={
            "registration_updates": [
                row_on_day(0, " 1", marca="alfa", color_1="NA", color_2="NA"),
                row_on_day(0, "3"),
            ]
        },
    ),
    "csv_infer_schema": Example(
        [],
        [
            ("bigint", 0, 1),
            ("double", 0, 0),
            ("double", 1, 0),
            ("string", 0, 0),
            *[("double", 2, 0)] * 9,
        ],
        "inferred_type null_count leading_zero_count",
        {
            "export_lines": rows_with_values(
                "line_text",
                REQUIRED_HEADERS,
                f"01,{2**63},NA,1",
                " -2,1,3,1d",
                file_name="a",
            )
        },
    ),
    "dim_registro": Example(
        rows_with_values("codigo_vehiculo", "S/N", "7", "07", "00", " 7"),
        [(1, "7", 2, 2), (2, "07", 3, 1)],
    ),
    "dim_perfil_with_keys": Example(
        table("color_1 color_2", ("A", None), (None, "A"), (" a", "NA"), ("A", " ")),
        [(1, 1, None), (2, 2, "A"), (3, 1, None), (4, 3, "")],
        "row_ord perfil_key color_2",
    ),
    "dim_vehiculo_brand_enriched": Example(
        rows_with_values("marca", "a", " ", "B"),
        [(1, "A", True, None), (2, "", False, None), (3, "B", False, None)],
        "vehiculo_key marca is_listed segmento",
        {
            "brand_sheet": table(
                "marca segmento", (" ", "BLANK"), (" A", "NA"), ("A", "LATER")
            )
        },
    ),
    "dim_ubicacion_canton_enriched": Example(
        rows_with_values("canton", "0300x", "09001", "17001 ", "01001", "05001", None),
        [
            (1, "0300x", "17", PICHINCHA, "Tres", True),
            (2, "09001", "09", GUAYAS, "Nueve", False),
            (3, "17001", "17", PICHINCHA, "Uno", True),
            (4, "01001", "01", "AZUAY", "Sin", False),
            (5, "05001", "05", "COTOPAXI", None, False),
            (6, None, None, UNKNOWN, None, False),
        ],
        tables=CANTON_SHEET,
    ),
    "province_rule_audit": Example(
        rows_with_values("canton", "0300x", "17001", " 17001", "01001", "5", " "),
        [
            ("0300X", "Tres", "03", "17", "differs", 1),
            ("17001", "Uno", "17", "17", "agrees", 2),
            ("01001", "Sin", "01", "", "no_province", 1),
            ("5", None, "5", None, "unlisted", 1),
        ],
        tables=CANTON_SHEET,
    ),
    "fact_rejects": Example(
        [
            {"pais": "NA", "canton": None},
            {"pais": "peru", **UNDATED},
            {"canton": "17001 "},
        ],
        [
            (2, True, False, True, "peru", "17001", "--"),
            (3, False, True, False, "ECUADOR", "17001 ", "2024-01-15"),
        ],
    ),
    "row_count_reconciliation": Example(
        [
            {},
            {},
            {"canton": " 17001", "pais": "peru"},
            {"canton": "17001 ", **UNDATED},
            UNDATED,
            {"canton": None},
        ],
        [(PICHINCHA, 5, 1, 1, 1, 4, 6), (UNKNOWN, 1, 0, 0, 0, 0, 1)],
    ),
    "lookup_fanout_audit": Example(
        rows_with_values("canton", "a", "a", " a", "a ", "a ", "A", " ", ""),
        [("a", 3, 2, 3, 4), ("", 1, 0, 1, 0)],
    ),
    "key_drift_audit": Example(
        rows_with_values("marca", "A", "B", "b"),
        [(1, 1, "same", 1), (2, None, "added", 0), (3, 2, "moved", 2)],
        tables={"registration_updates": rows_with_values("marca", "a", None)},
    ),
    "csv_null_token_audit": Example(
        rows_with_values("marca", "NA", "NA", "na", " ", "", None, "NADA"),
        [
            ("marca", "NA", True, 2),
            ("marca", "na", False, 1),
            ("marca", " ", False, 1),
            ("marca", "", True, 1),
        ],
    ),
    "cleaning_merge_audit": Example(
        rows_with_values("pais", "a", "a", " A", " A", "A", " ", "\t", "b"),
        [("pais", "A", 3, 5, 4, " A"), ("pais", "", 2, 2, 2, "\t")],
    ),
    "number_coercion_audit": Example(
        rows_with_values("avaluo", "9,5", "18500,50", "9,5", "1e999", "NA", " 1e3 "),
        [("avaluo", "9,9", 3, 2, "9,5"), ("avaluo", "9e9", 1, 1, "1e999")],
    ),
    "date_ambiguity_audit": Example(
        rows_with_values(
            "fecha_proceso",
            "NA",
            "30/02/24",
            "02/13/24",
            "13/02/24",
            "02/02/24",
            "02/03/24",
            "03/04/24",
        ),
        [
            ("same", 7, 0),
            ("missing", 1, 0),
            ("unreadable", 1, 0),
            ("month_first_only", 1, 0),
            ("same", 2, 0),
            ("different", 2, 1),
        ],
        "outcome row_count other_quarter_rows",
    ),
    "delivery_drift": Example(
        rows_with_values("marca", "A", "A", "A", "B"),
        [
            ("marca", 2 / 3, 1, 2, 1),
            *(
                (name, 0.0, 0, 0, 0)
                for name in ("modelo", "pais", "clase", "tipo_combustible", "canton")
            ),
        ],
        tables={"registration_updates": rows_with_values("marca", " a", None, "NA")},
    ),
    "field_rule_validation": Example(
        table(
            "avaluo fecha_compra",
            ("12", "13/01/24"),
            ("123", "01/13/24"),
            ("ñ", None),
            (" 123", "NA"),
        ),
        [
            (2, "fecha_compra", "not_date", "01/13/24"),
            (3, "avaluo", "too_short", "ñ"),
            (3, "avaluo", "not_number", "ñ"),
            (4, "avaluo", "too_long", " 123"),
        ],
        tables={
            "field_sheet": table(
                "campo formato longitud_min longitud_max",
                (" avaluo", "numero", "2", "3"),
                ("AVALUO", "FECHA", "9", "9"),
                ("FECHA_COMPRA", "FECHA", "diez", None),
            )
        },
    ),
    "code_list_validation": Example(
        table(
            "marca tipo_servicio",
            ("alfa ", "PAR"),
            ("ÁLFA", "clave"),
            ("álfa", " "),
            (None, "PAR"),
        ),
        [
            ("marca", "ÁLFA", 2, 2),
            ("tipo_servicio", "CLAVE", 1, 2),
            ("tipo_transaccion", "COMPRA", 4, 1),
        ],
        tables={
            "brand_sheet": rows_with_values("marca", " Alfa", "ALFA"),
            "canton_fuel_sheet": [{"codigo": "17001"}, {"combustible": "gasolina"}],
            "subclass_service_sheet": table(
                "subclase servicio", ("SEDAN", "CLAVE"), (None, "PAR")
            ),
            "transaction_sheet": [{}],
        },
    ),
    "duplicate_record_audit": Example(
        table(
            "codigo_vehiculo marca",
            ("1", None),
            (" 1", "NA"),
            ("2", "A"),
            ("0", "A"),
            ("0", "A"),
            ("2", "a"),
            ("3", "A"),
        ),
        [("1", 2, 1, False, 1, 2), ("2", 2, 2, True, 3, 6)],
    ),
    "category_conflict_audit": Example(
        [
            *rows_with_values("marca", None, "B", "A", "a", "B"),
            *rows_with_values("marca", "A", "a", categoria="2"),
            *rows_with_values("marca", *"AB", categoria=None),
        ],
        [("100", 5, 3, "B", 2)],
        "categoria row_count vehicle_count marca prevailing_rows",
    ),
    "appraisal_outliers": Example(
        [
            *rows_with_values("avaluo", "9", "10", "20", "40", "90", "91", "0"),
            *rows_with_values("avaluo", "1", "1", "1", "99", categoria="2"),
        ],
        [(1, "100", 9.0, 30.0, "low"), (6, "100", 91.0, 30.0, "high")],
    ),
    "ambiguous_date_repair": Example(
        [
            row_on_day(15.99, fecha_proceso="01/02/24"),
            row_on_day(16, fecha_proceso="01/02/24"),
            {"fecha_proceso": "02/02/24"},
        ],
        [(1, date(2024, 1, 2), 0), (2, date(2024, 2, 1), 30)],
        "row_ord repaired shift_days",
    ),
    "appraisal_as_of_fill": Example(
        [
            row_on_day(day, avaluo=value)
            for day, value in [
                (1, "?"),
                (1, "5"),
                (1, "6"),
                (2, "0"),
                (3, None),
                (0, "?"),
            ]
        ],
        [(1, "100", 3, 6.0), (5, "100", 3, 6.0), (6, "100", None, None)],
    ),
}


@pytest.fixture(scope="module")
def outcome(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def check_example(name: str) -> None:
        example = EXAMPLES[name]
        for table_name, rows in {
            "registrations": example.rows,
            **example.tables,
        }.items():
            if columns := SHEET_COLUMNS.get(table_name, "").split():
                index_column = "line_id" if table_name == "export_lines" else "rec_no"
                schema = ", ".join(
                    [
                        f"{index_column} long",
                        *(f"{column} string" for column in columns),
                    ]
                )
                indexed_rows = [
                    (index, *map(row.get, columns)) for index, row in enumerate(rows)
                ]
                df = create_local_dataframe(spark, indexed_rows, schema)
            else:
                df = registrations(spark, rows)
            df.coalesce(2).write.parquet(str(root / name / f"{table_name}.parquet"))
        assert_rows_equal(
            jobs()[name](spark, str(root / name)).select(*example.columns.split()),
            example.expected,
        )

    with checks_in_background(request, check_example) as wait:
        yield wait


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(outcome, name):
    outcome(name=name)
