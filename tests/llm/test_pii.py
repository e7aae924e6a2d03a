"""All addresses, numbers and credentials in this file are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rodante.llm.pii import Scanner, find_personal_data, redact_personal_data
from rodante.llm.queries import personal_data
from rodante.registry.tables import read
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows_equal


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def is_card(text: str) -> bool:
    weighted = [
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(weighted) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.+- ()a9é٣\n",
    "0",
    "255",
    "256",
    "0001",
    "1.2.3.4",
    "x@y.zz",
    "4111 1111 1111 1111",
    "+1 555",
    "0100 22",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_regex_reference(text):
    assert [
        span for span in Scanner().spans(text) if span.kind in REFERENCE_PATTERNS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "write to ana.p [at] example [dot] org today",
            "masked_email",
            "ana.p [at] example [dot] org",
        ),
        ("host 2001:db8::8a2e:370:7334.", "ipv6", "2001:db8::8a2e:370:7334"),
        ("Tel: (02) 555-0100, mornings", "local_phone", "(02) 555-0100"),
        ("see ftp://ana:pw1@localhost/x", "url_login", "ana:pw1"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("é Account no. 0012-345678 closed", "account", "0012-345678"),
        ("SSN 123-45-6789", "ssn", "123-45-6789"),
        ('authToken = "0a1b2c3d4e5f"', "secret", "0a1b2c3d4e5f"),
        ("Authorization: Bearer abc1.def2.ghi3.", "secret", "abc1.def2.ghi3"),
        (
            "lives at\n221B Old Madeup Street, upstairs",
            "address",
            "221B Old Madeup Street",
        ),
        ("to P.O. Box 1234", "address", "P.O. Box 1234"),
    ],
)
def test_detects_pii_from_context_keywords_and_formats(text, kind, value):
    assert [
        (span.kind, text[span.start : span.end]) for span in Scanner().spans(text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "at 12:30:45 in std::vector, ratio 1:2",
        "the hotel 5550100",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "@home a@b",
        "https://example.org:8080/path",
        "token = next_token",
        "ran 5 miles down the road",
        "account 2024",
        "SSN 000-12-3456",
        "version 1.2.3.400",
        "4111 1111 1111 1112",
        "12 Main Streetcars",
    ],
)
def test_near_misses_produce_no_false_positives(text):
    assert Scanner().spans(text) == []


@pytest.mark.parametrize(
    "unit", ["7", "1.", "a@", "+1", "0:", "://", "token=", "a[at]"]
)
def test_long_runs_of_anchors_take_linear_time(unit):
    assert Scanner().spans(unit * 40_000 + "\nz@example.org")[-1].kind == "email"


def test_scans_and_redacts_edge_case_rows(spark):
    rows = make_edge_case_rows()
    long_text = rows[-6][1]
    docs = documents(
        spark, [*rows, (1000, f"{long_text} 🎉 +1.20.30.40 5550 or b@example.org")]
    )
    scanned = find_personal_data(docs).collect()
    spans = [
        (span.kind, span.start - len(long_text))
        for row in scanned
        for span in row.spans
    ]
    assert spans == [("phone", 3), ("ip", 4), ("email", 23)]
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert_rows_equal(
        redacted.select("doc_id", "text"),
        [*rows, (1000, f"{long_text} 🎉 <PHONE> or <EMAIL>")],
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_personal_data_job_counts_and_hashes_base_spans(spark, medium_dir):
    expected = []
    for doc_id, text in (
        read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    ):
        spans = reference_pii_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        )
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest.hexdigest(),
            )
        )
    assert_rows_equal(personal_data(spark, medium_dir).drop("spans"), expected)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pay 4111 1111 1111 1111 12/29", "pay <ADJOINED_CARD> 12/29"),
        ("4111111111111111 5500000000000004", "<ADJOINED_CARD> <ADJOINED_CARD>"),
        ("order 4000 4111-1111-1111-1111.", "order 4000 <ADJOINED_CARD>."),
        ("3782 822463 10005 123456", "<ADJOINED_CARD> 123456"),
        ("+1 (202) 555-0143 192.0.2.17", "<ADJOINED_PHONE> <IP>"),
        (
            "call +44 20 7946 0958. 2024 was busy",
            "call <ADJOINED_PHONE>. 2024 was busy",
        ),
        ("+44 20 7946 0958 4111 1111 1111 1111", "<ADJOINED_PHONE> <ADJOINED_CARD>"),
    ],
)
def test_redacts_pii_adjacent_to_other_numbers(text, expected):
    assert Scanner().redacted(text) == expected


def test_reports_standalone_numbers_once_and_ignores_numeric_sequences():
    standalone = "4111 1111 1111 1111 or +1 (202) 555-0143 now"
    assert [span.kind for span in Scanner().spans(standalone)] == ["card", "phone"]
    assert (
        Scanner().spans(
            " ".join(map(str, range(1900, 2100))) + ", 4111 1111 1111 1112 123456"
        )
        == []
    )
