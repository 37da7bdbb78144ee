"""Tests for license scanning on texts with known licenses, and for banded alignment against a naive reference."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.license_templates import COMMON_LICENSES, Template
from starloom.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    LicenseScanner,
    align_in_band,
    scan_licenses,
)
from tests.llm.texts import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, get_physical_plan, collect_tuples

MIT_GRANT = max(
    (template.text for template in COMMON_LICENSES if template.license == "MIT"),
    key=len,
)


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner()


def test_detects_each_template_with_correct_license_and_span(scanner):
    random = Random(12)
    for name, template_text in COMMON_LICENSES:
        prefix = generate_text(random, 40, "cc") + "\n# "
        text = (
            prefix
            + template_text.upper().replace(" ", "\n")
            + " "
            + generate_text(random, 40)
        )
        assert scanner.scan(text) == [
            (name, 1.0, len(prefix), len(prefix) + len(template_text.rstrip(".")))
        ]


def test_license_file_match_spans_title_to_last_word(scanner):
    text = Path(__file__).with_name("LGPL-3.0.txt").read_text()
    assert scanner.scan(text) == [
        ("LGPL-3.0", 1.0, text.index("GNU"), text.rindex("."))
    ]
    shortened = text[:3000] + text[3700:]
    ((name, coverage, _, end),) = scanner.scan(shortened)
    assert (name, end) == ("LGPL-3.0", shortened.rindex(".")) and 0.88 < coverage < 0.93


def test_edited_license_coverage_is_fraction_of_matched_words(scanner):
    words = MIT_GRANT.split()
    edited = [
        *words[:10],
        *words[14:40],
        "some",
        "added",
        "words",
        *words[40:60],
        "other",
        *words[61:],
    ]
    (match,) = scanner.scan(" ".join(edited))
    word_count = len(MIT_GRANT.replace("/", " ").split())
    assert (match.license, match.coverage, match.start) == (
        "MIT",
        (word_count - 5) / word_count,
        0,
    )
    assert scanner.scan(" ".join(words[:45])) == []
    assert scanner.scan("Licensed under the Apache License, Version 1.1") == []


@pytest.mark.parametrize(
    ("tag", "expected"),
    [
        ("MIT", ["MIT"]),
        ("GPL-2.0-or-later", ["GPL-2.0"]),
        ("LGPL-3.0-only", ["LGPL-3.0"]),
        ("CC-BY-NC-SA-4.0", ["CC-BY-NC-SA-4.0"]),
        ("Apache-1.1", []),
        ("Zlib", []),
    ],
)
def test_spdx_tag_matches_its_license_only_if_supported(scanner, tag, expected):
    matches = scanner.scan(
        f"// SPDX-License-Identifier: {tag}\nint main(void) {{ return 0; }}"
    )
    assert [match.license for match in matches] == expected


def test_each_occurrence_is_reported(scanner):
    matches = scanner.scan(
        "All rights reserved. " * 30 + "Released under the MIT License"
    )
    assert [match.license for match in matches] == ["All-Rights-Reserved"] * 30 + [
        "MIT"
    ]


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="letters and digits"):
        LicenseScanner([Template("Short", "too short")])


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=12),
    st.lists(st.integers(0, 3), min_size=12, max_size=20),
)
def test_banded_alignment_matches_naive_dynamic_programming(template, words):
    scores = Counter()
    band_width = len(words) - len(template) + 1
    for row, word in enumerate(template):
        for column in range(row, row + band_width):
            diagonal_score = scores[row - 1, column - 1] + (
                MATCH if word == words[column] else MISMATCH
            )
            scores[row, column] = max(
                0,
                diagonal_score,
                scores[row - 1, column] + GAP,
                scores[row, column - 1] + GAP,
            )
    assert align_in_band(np.array(template), np.array(words)).score == max(
        scores.values()
    )


def test_edge_cases_have_no_license_and_long_text_is_fully_scanned(spark):
    long_text = f"{generate_text(Random(13), 30_000)} {MIT_GRANT[:-30]} Licensed under CC BY-NC 4.0. All rights reserved."
    scanned = scan_licenses(
        with_clashing_columns(
            create_documents_df(spark, [*edge_case_rows(), (20, long_text)])
        )
    )
    actual = collect_multiset(
        scanned.selectExpr("license", "coverage", "size(matches)", "key")
    )
    assert actual == {
        (None, None, 0, "own key"): len(edge_case_rows()),
        ("CC-BY-NC-4.0", 1.0, 3, "own key"): 1,
    }
    assert (
        "Exchange" not in get_physical_plan(scanned)
        and collect_tuples(scan_licenses(create_documents_df(spark, []))) == []
    )
