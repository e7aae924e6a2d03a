import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rodante.llm.license_templates import (
    STANDARD_TEMPLATES,
    Template,
    load_known_templates,
)
from rodante.llm.licenses import TemplateIndex, align_in_band, find_licenses
from rodante.llm.queries import license_statements
from rodante.registry.tables import read
from tests.llm.corpus import documents, mutate_text, make_edge_case_rows, prose
from tests.support import assert_rows_equal

WORDS = st.lists(st.integers(1, 4), min_size=1, max_size=12)


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(STANDARD_TEMPLATES, min_coverage=0.75)

    def find_statements(text: str) -> list[tuple]:
        matches = sorted(
            index.scan(pa.array([text]))[0].as_py(), key=lambda match: match["start"]
        )
        return [
            (match["license"], match["coverage"], text[match["start"] : match["end"]])
            for match in matches
        ]

    return find_statements


@settings(deadline=None, max_examples=300)
@given(WORDS, WORDS, st.integers(-3, 8), st.integers(0, 5))
def test_banded_alignment_score_matches_naive_smith_waterman(
    template, text, diagonal, band
):
    dp_table = {}
    for row, template_word in enumerate(template):
        for column, word in enumerate(text):
            if abs(column - row - diagonal) <= band:
                match_score = dp_table.get((row - 1, column - 1), 0) + (
                    2 if word == template_word else -1
                )
                gap_score = (
                    max(
                        dp_table.get((row - 1, column), 0),
                        dp_table.get((row, column - 1), 0),
                    )
                    - 1
                )
                dp_table[row, column] = max(0, match_score, gap_score)
    score, pairs = align_in_band(np.array(template), np.array(text), diagonal, band)
    assert score == max(dp_table.values(), default=0)
    assert (
        all(template[row] == text[column] for row, column in pairs)
        and (np.diff(pairs, axis=0) > 0).all()
    )


def test_each_template_matches_only_its_own_license(scan):
    rng = random.Random(1)
    for template in STANDARD_TEMPLATES:
        text = f"{prose(rng, 30)}\n{template.text}\n{prose(rng, 30)}"
        assert scan(text) == [(template.license, 1.0, template.text.rstrip("."))]


def test_edited_license_in_comment_block_matches_with_partial_coverage(scan):
    text = max(
        (template.text for template in STANDARD_TEMPLATES if template.license == "MIT"),
        key=len,
    )
    ((name, coverage, excerpt),) = scan(
        " * " + mutate_text(random.Random(2), text, 9).upper().replace(", ", ",\n * ")
    )
    assert (
        name == "MIT"
        and 0.85 < coverage < 1
        and excerpt.startswith("PERMISSION IS")
        and excerpt.endswith("SOFTWARE")
    )
    assert scan(text[: len(text) // 2]) == []


def test_full_license_texts_are_identified_with_complete_spans(spark):
    templates = load_known_templates()
    full_texts = {
        template.license: template.text
        for template in templates
        if template not in STANDARD_TEMPLATES
    }
    assert (
        "must not be misrepresented" in full_texts["Zlib"]
        and "WITHOUT WARRANTY" in full_texts["MIT"]
    )
    docs = documents(
        spark,
        [
            (doc_id, f"ba {template.text} bo")
            for doc_id, template in enumerate(templates)
        ],
    )
    ends = [3 + len(template.text.rstrip("./>!\n")) for template in templates]
    assert_rows_equal(
        find_licenses(docs),
        [
            (n, template.license, 1.0, 3, ends[n])
            for n, template in enumerate(templates)
        ],
    )


def test_more_restrictive_variant_does_not_match_base_license():
    template = max(
        (t for t in load_known_templates() if t.license == "CC-BY-SA-4.0"),
        key=lambda t: len(t.text),
    )
    # This is synthetic wording, not the official license text.
    text = template.text.replace(
        "Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike"
    )
    assert TemplateIndex([template], min_coverage=0.75).scan(
        pa.array([text])
    ).to_pylist() == [[]]


def test_short_notice_matches_with_one_word_missing(scan):
    assert scan("Licensed under MIT License.") == [
        ("MIT", 0.8, "Licensed under MIT License")
    ]


def test_unknown_license_names_and_versions_do_not_match(scan):
    assert scan("Licensed under the Madeup License. Some rights reserved.") == []
    assert scan("licensed under the GNU General Public License, version 7") == []


def test_reports_every_occurrence_of_a_notice(scan):
    assert (
        scan("All rights reserved. " * 300)
        == [("LicenseRef-All-Rights-Reserved", 1.0, "All rights reserved")] * 300
    )


def test_edge_case_rows_with_custom_template(spark):
    rows = make_edge_case_rows()
    templates = [Template("Own", "for the eyes of the guild only")]
    text = f"{rows[-6][1]} 🎉 For the eyes of our guild only."
    matches_df = find_licenses(
        documents(spark, [*rows, (None, text), (7, text), (7, text)]), templates
    )
    assert_rows_equal(
        matches_df,
        [
            (doc_id, "Own", 6 / 7, len(text) - 31, len(text) - 1)
            for doc_id in (None, 7, 7)
        ],
    )
    assert (
        find_licenses(documents(spark, [])).isEmpty()
        and find_licenses(documents(spark, rows), []).isEmpty()
    )
    with pytest.raises(ValueError, match="at least"):
        find_licenses(documents(spark, rows), [Template("Short", "MIT")])


def test_job_finds_same_notices_as_substring_search(spark, medium_dir):
    phrases = {
        "MIT": "under the MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    rows = read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, name)
        for doc_id, text in rows
        for name in phrases
        for _ in range(text.count(phrases[name]))
    ]
    assert expected
    assert_rows_equal(
        license_statements(spark, medium_dir).select("doc_id", "license"), expected
    )
