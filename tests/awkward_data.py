"""A small edge-case dataset: unusual text, ties, extreme positions and skewed keys covering a third of the rows.

All of the data, including the corrupted lines, is synthetic.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rodante.registry.fields import FIELDS, HEADERS, REQUIRED_FIELDS
from tests.support import at

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "NA",
    "na",
    " NA",
    "null",
    "Null ",
    "#N/A N/A",
    "\u3000",
    "x\u2028",
    "\x1cx",
    "a\nb",
    "a\r\nb",
    'say "hi"',
    '"',
    "a,b;c",
    "back\\",
    "straße",
    "ñu",
    "n\u0303u",
    "Ａ",
    "\U0001f697",
    "~x~",
    "y" * 200,
]
NUMBERS = [
    "1000",
    "1000.5",
    " 1600",
    "1600.0",
    "2000",
    "3000",
    "3001",
    "0",
    "-0",
    "-5",
    "+7",
    ".5",
    "5.",
    "1e3",
    "1E+2",
    "\n16\n",
    "16\u00a0",
    "16\u0085",
    "1e999",
    "1,6",
    "1600d",
    "0x1p3",
    "1_000",
    "inf",
    "Infinity",
    "١٢",
    "007",
    "9223372036854775807",
    "9223372036854775808",
]
DATES = [
    "05/03/24",
    "13/03/24",
    "03/13/24",
    "5/3/2024",
    " 01/01/24\u2003",
    "29/02/24",
    "29/02/23",
    "31/02/24",
    "00/05/24",
    "12/00/24",
    "1/1/0000",
    "0000-01-01",
    "1/2/024",
    "2024-03-05",
    "2024-03-05 23:59:59",
    "2024-03-05T00:00:00",
    "2024-03-05 24:00:00",
    "2024-3-5",
    "2024-13-40",
    "2023-12-31",
    "2024-01-01\n",
    "2024-02-01",
    "20240305",
    "4/4/27",
]
TYPICAL_VALUES = {
    "categoria": ["7", "10", "100", "0100", "101", "102"],
    "codigo_vehiculo": ["77", " 77", "077", "0", "000", "S/N", *map(str, range(1, 25))],
    "marca": ["KIRA", " kira", "Kira\u00a0", "KIRO", "KRIA", "ÑANDÚ", "ñandú", "OSO"],
    "modelo": [
        "RIO 1.6",
        "rio 1.6",
        "RIA 1.6",
        "RIO 1.8",
        "RIO1.6",
        "RA 1.6",
        'ARO 17"',
    ],
    "pais": ["PERÚ", "PERÚ", "CHILE", "chile", "CHILE "],
    "avaluo": NUMBERS[:-2],
    "cilindraje": NUMBERS,
    "fecha_proceso": DATES,
    "fecha_compra": DATES,
    "canton": [
        "17001",
        " 17001",
        "17001\t",
        "09001",
        "02003",
        "\u20030300x",
        "9001",
        "2",
        "99999",
    ],
}


def _record(rng: random.Random) -> dict[str, str | None]:
    def sample_value(field: str) -> str | None:
        typical = TYPICAL_VALUES.get(field, ["UNO", "UNO", "uno", "DOS"])
        draw = rng.random()
        return (
            typical[0]
            if draw < 0.35
            else rng.choice(typical if draw < 0.92 else EDGE_CASE_TEXTS)
        )

    return {field: sample_value(field) for field in FIELDS}


def _generate_registrations(rng: random.Random, count: int) -> list[dict]:
    positions = {
        -(2**63),
        2**63 - 1,
        0,
        *[rng.randrange(-(2**62), 2**62) for _ in range(count)],
    }
    records = [dict.fromkeys(FIELDS)]
    while len(records) < count:
        records.append(rng.choice(records) if rng.random() < 0.15 else _record(rng))
    timestamps = [
        at(
            days=rng.choice([0, 0, 1, 30, 31, 59, 200]),
            minutes=30 * rng.randrange(8),
            microseconds=jitter,
        )
        for jitter in rng.choices([0, 0, 0, 1, -1], k=count)
    ]
    return [
        {"row_ord": pos, "received_at": ts, **record}
        for pos, ts, record in zip(positions, timestamps, records)
    ]


def _format_csv_line(
    cells: list[str | None], separator: str, rng: random.Random
) -> str:
    def format_cell(cell: str | None) -> str:
        text = (cell or "").replace("\n", " ").replace("\r", " ")
        needs_quotes = separator in text or text.startswith('"') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return separator.join(map(format_cell, cells))


def _generate_export_lines(rng: random.Random, count: int) -> list[dict]:
    files = {}
    for file_index, fields in enumerate(
        [
            FIELDS,
            REQUIRED_FIELDS,
            [*FIELDS, "marca", "extra"],
            FIELDS,
            REQUIRED_FIELDS[1:],
            FIELDS,
        ]
    ):
        fields, separator = rng.sample(list(fields), len(fields)), ",;"[file_index % 2]
        header = _format_csv_line(
            [rng.choice(HEADERS.get(name, ["Nota"])) for name in fields], separator, rng
        )
        files[f"envío {file_index}%.csv"] = (
            fields,
            separator,
            "\ufeff" * (file_index % 3 == 0) + header,
        )
    lines = [(name, header) for name, (_, _, header) in files.items()]
    lines += [
        ("null.csv", None),
        ("null.csv", "a,b"),
        ("empty.csv", ""),
        ("open.csv", '"MARCA;MODELO'),
    ]

    for name in rng.choices(list(files), weights=[5, 2, 2, 1, 1, 0], k=count):
        fields, separator, _ = files[name]
        record = _record(rng)
        line = _format_csv_line(
            [record.get(field, "x") for field in fields], separator, rng
        )
        malformed_lines = [None, "", " ", separator * 3, line + separator, line[:25]]
        malformed_lines += [f'"a"b{line}', f'{line[:9]}{separator}"a""']
        lines.append(
            (name, rng.choice(malformed_lines) if rng.random() < 0.25 else line)
        )
    return [
        {"line_id": 1000 * index - 5000, "file_name": name, "line_text": text}
        for index, (name, text) in rng.sample(list(enumerate(lines)), len(lines))
    ]


SHEETS = {
    "brand_sheet": (
        ("etiqueta", "marca", "segmento", "familia"),
        [
            ("m", " kira ", None, "NA"),
            ("m", "KIRA", "B", 'a;"b"'),
            ("m", "Ñandú", "C", "x\ry"),
            ("m", " ", "D", ""),
            ("m", "NA", "E", "e"),
            ("m", "X", "F", "f"),
        ],
    ),
    "canton_fuel_sheet": (
        ("codigo", "descripcion", "provincia", "nivel", "combustible", "definicion"),
        [
            (" 17001", "Uno", " 17", "c", "uno", None),
            ("17001", "Otro", "09", "c", "UNO", "d"),
            ("09001", "NA", "9", "c", None, None),
            ("0300X", "Tres", " ", "c", None, None),
        ],
    ),
    "subclass_service_sheet": (
        ("subclase", "descripcion", "servicio", "significado"),
        [("Uno", "a", " clave", "SENTIDO"), ("CLAVE", "b", "DOS", "c")],
    ),
    "transaction_sheet": (("etiqueta", "valor", "definicion"), [("t", "dos", "d")]),
    "field_sheet": (
        ("campo", "definicion", "formato", "longitud_min", "longitud_max"),
        [
            ("Título", None, None, None, None),
            (" Avaluo", "", "numero ", "2", "5.5"),
            ("AVALUO", "", "FECHA", "1", "1"),
            ("fecha_compra", "", "FECHA", "libre", "1e1"),
            ("modelo", "", None, "3", None),
        ],
    ),
}


def write_data_folder(folder: Path, rows: int, seed: int = 1) -> str:
    """Write all tables, with about `rows` registrations. If `rows` is 0, every table is empty."""
    rng = random.Random(seed)

    def write_parquet(
        name: str,
        records: list[dict],
        leading_fields: list[tuple],
        string_cols: tuple[str, ...],
    ) -> None:
        schema = pa.schema(
            [*leading_fields, *[(col, pa.string()) for col in string_cols]]
        )
        pq.write_table(
            pa.Table.from_pylist(records if rows else [], schema),
            folder / f"{name}.parquet",
        )

    leading_fields = [
        ("row_ord", pa.int64()),
        ("received_at", pa.timestamp("us", "UTC")),
    ]
    write_parquet(
        "registrations", _generate_registrations(rng, rows), leading_fields, FIELDS
    )
    write_parquet(
        "registration_updates",
        _generate_registrations(rng, rows // 4),
        leading_fields,
        FIELDS,
    )
    write_parquet(
        "export_lines",
        _generate_export_lines(rng, rows // 2),
        [("line_id", pa.int64())],
        ("file_name", "line_text"),
    )
    for name, (columns, sheet_rows) in SHEETS.items():
        records = [
            {"rec_no": 2 * index, **dict(zip(columns, row))}
            for index, row in enumerate([*sheet_rows, (), ()])
        ]
        write_parquet(name, records[::-1], [("rec_no", pa.int64())], columns)
    return str(folder)
