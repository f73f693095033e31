import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as some

from govlake.llm import queries
from govlake.llm.license_templates import build_standard_templates
from govlake.llm.licenses import (
    LicenseScanConfig,
    TemplateIndex,
    banded_alignment,
    scan_licenses,
    winnow,
)
from tests.comparing import row_multiset, data_folder
from tests.llm.building import make_documents, prose

TEMPLATES = build_standard_templates()
INDEX = TemplateIndex(TEMPLATES, LicenseScanConfig())
LICENSE_TEXTS = {
    (template.license, template.form): re.sub("[{}]", "", template.wording)
    for template in TEMPLATES
}
MIT_NOTICE = "Released under the MIT License"
SEQUENCES = some.lists(some.integers(0, 3), min_size=1, max_size=14)


def test_every_window_has_a_fingerprint():
    positions = winnow(np.random.default_rng(0).integers(1000, size=500), 4)
    assert np.diff([-1, *positions, 500]).max() <= 4 and len(positions) < 250


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, some.integers(-14, 5), some.integers(0, 28))
def test_banded_alignment_matches_reference_recurrence(
    template, words, min_diagonal, band_width
):
    scores = {}
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            if min_diagonal <= column - row <= min_diagonal + band_width:
                gap_score = (
                    max(
                        scores.get((row - 1, column), 0),
                        scores.get((row, column - 1), 0),
                    )
                    - 1
                )
                match_score = scores.get((row - 1, column - 1), 0) + (
                    2 if template_word == word else -1
                )
                scores[row, column] = max(0, gap_score, match_score)
    score, pairs = banded_alignment(
        np.array(template), np.array(words), min_diagonal, min_diagonal + band_width
    )
    assert score == max(scores.values(), default=0)
    assert (
        all(template[row] == words[column] for row, column in pairs)
        and (np.diff(pairs, axis=0) > 0).all()
    )


def test_distinguishes_similar_license_templates():
    for template_key, license_text in LICENSE_TEXTS.items():
        commented_text = license_text.upper().replace("\n", "\n * ")
        assert [
            match[:3]
            for match in INDEX.scan(f"{prose(1, 30)} {commented_text} {prose(2, 30)}")
        ] == [(*template_key, 1.0)]


def test_edited_license_reports_partial_coverage():
    words = LICENSE_TEXTS["MIT", "text"].split()
    text = " ".join(["😀 é", *words[:40], prose(3, 25), *words[40:90], *words[100:]])
    [(license_name, _, coverage, start, end, spans)] = INDEX.scan(text)
    assert (license_name, start, end) == (
        "MIT",
        4,
        len(text) - 1,
    ) and 0.9 < coverage < 0.95
    assert len(spans) == 2 and text[spans[0][1] : spans[1][0]].strip(", ") == prose(
        3, 25
    )


def test_near_misses_do_not_match():
    near_misses = [
        "Released under the XYZ License",
        "Licensed under the Apache License, Version 1.1",
        "All rights",
    ]
    for text in [*near_misses, LICENSE_TEXTS["MIT", "text"][:300], prose(0, 5000)]:
        assert list(INDEX.scan(text)) == []


def test_finds_every_occurrence_of_repeated_notice():
    assert sorted(match[3] for match in INDEX.scan(f"{MIT_NOTICE}. " * 300)) == list(
        range(0, 32 * 300, 32)
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, MIT_NOTICE),
        (3, MIT_NOTICE),
        (3, MIT_NOTICE),
        (4, f"{long_text} {MIT_NOTICE}"),
    ]
    assert row_multiset(
        scan_licenses(make_documents(spark, rows), TEMPLATES),
        "doc_id",
        "license",
        "start",
        "end",
    ) == row_multiset(
        [
            (None, "MIT", 0, 30),
            (3, "MIT", 0, 30),
            (3, "MIT", 0, 30),
            (4, "MIT", len(long_text) + 1, len(long_text) + 31),
        ]
    )
    assert scan_licenses(make_documents(spark, []), TEMPLATES).collect() == []


def test_query_matches_literal_search(spark):
    data_dir = data_folder("sf0.01")
    expected = [
        (row.doc_id, license_name, *match.span())
        for row in queries.read_table(spark, data_dir, "documents").collect()
        for (license_name, _), license_text in LICENSE_TEXTS.items()
        for match in re.finditer(re.escape(license_text), row.text)
    ]
    matches_df = queries.license_matches(spark, data_dir)
    assert expected and row_multiset(
        matches_df, "doc_id", "license", "start", "end"
    ) == row_multiset(expected)
