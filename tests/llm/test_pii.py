"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from govlake.llm.pii import (
    BASE_KINDS,
    find_personal_data,
    find_candidate_spans,
    redact_personal_data,
    train_span_model,
)
from govlake.llm.queries import build_personal_data_report
from tests.comparing import row_multiset
from tests.llm.building import assert_columns_intact, make_documents, prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@. -+_(😀é\n07",
    "a@b.c",
    "10.0.0.255",
    "256",
    "4111 1111 1111 1111",
    "+1 (555) 555-0100",
    "x",
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_report(doc_id, text) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *[sum(span[0] == kind for span in spans) for kind in BASE_KINDS],
        sha256(serialized_spans.encode()).hexdigest(),
    )


def make_snippets(doc_ids: range) -> list[tuple]:
    """Generate snippets that use the same number formats in a PII context for even IDs and a non-PII one for odd IDs."""
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        phone = f"0{rng.randrange(10, 99)} 555 {rng.randrange(1000, 9999)}"
        date = f"{doc_id % 28 + 1}/3/1980"
        phrases = (
            [f"order {phone}", f"published {date}"]
            if doc_id % 2
            else [f"call {phone}", f"born {date}"]
        )
        rows.append(
            (doc_id, f"{prose(doc_id, 9)} {rng.choice(phrases)} {prose(-doc_id, 9)}")
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    candidates_df = find_candidate_spans(
        make_documents(spark, make_snippets(range(400)))
    )
    return train_span_model(
        candidates_df.withColumn("is_personal", col("doc_id") % 2 == 0)
    )


def test_base_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))))
        for doc_id in range(1500)
    ]
    rows += [
        (None, "a@b.c_d@e.f"),
        (-1, None),
        (-2, "001.02.3.0255 1.2.3.4.5.6.7.8"),
        (-2, "x@y.z " * 3000),
    ] * 2
    report_df = build_personal_data_report(make_documents(spark, rows), model).drop(
        "spans"
    )
    assert row_multiset(report_df) == row_multiset(
        [reference_report(*row) for row in rows]
    )


def test_detects_pii_after_very_long_character_runs(spark, model):
    prefixes = ["a" * 500_000, "1" * 200_000, "1 " * 50_000, "@a" + ".b" * 50_000]
    pii_df = find_personal_data(
        make_documents(
            spark, [(len(prefix), f"{prefix}; a@b.c") for prefix in prefixes]
        ),
        model,
    )
    assert all(
        row.spans[0][:3] == ("email", row.doc_id + 2, row.doc_id + 7)
        for row in pii_df.collect()
    )


def test_classifies_held_out_spans_by_context(spark, model):
    rows = find_personal_data(
        make_documents(spark, make_snippets(range(1000, 1200))), model
    ).collect()
    assert sum(bool(row.spans) == (row.doc_id % 2 == 0) for row in rows) >= 196
    assert {span.kind for row in rows for span in row.spans} == {
        "local_phone",
        "birth_date",
    }
    assert all(0.5 < span.probability < 1 for row in rows for span in row.spans)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, model):
    rows = [
        (1, "😀 a@b.c\ufeff or +1.22.33.44555 é"),
        (2, None),
        (3, ""),
        (4, "call 030 555 0100!"),
        (5, "1.2.3.4@x.y"),
    ]
    docs_df = make_documents(spark, rows)
    redacted_df = redact_personal_data(docs_df, model)
    assert row_multiset(redacted_df, "doc_id", "text") == row_multiset(
        [
            (1, "😀 [EMAIL]\ufeff or [PHONE] é"),
            (2, None),
            (3, ""),
            (4, "call [LOCAL_PHONE]!"),
            (5, "[EMAIL]"),
        ]
    )
    assert_columns_intact(redacted_df, docs_df)


def test_detection_plan_has_no_python_udfs_or_shuffles(spark, model, capsys):
    find_personal_data(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"), model
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_handles_empty_input(spark, model):
    assert find_personal_data(make_documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="is_personal"):
        train_span_model(
            find_candidate_spans(make_documents(spark, [])).withColumn(
                "is_personal", lit(True)
            )
        )
