from collections import Counter

import pytest

from govlake.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    mix_documents,
    compute_mixing_rates,
)
from tests.comparing import row_multiset
from tests.llm.building import assert_columns_intact, make_documents, prose, table

LANGUAGES = ["en"] * 7 + ["de"] * 2 + ["fr"]
ROWS = [(doc_id, prose(doc_id, 40, LANGUAGES[doc_id % 10])) for doc_id in range(2000)]
LABEL_SCHEMA = "doc_id long, domain string"


@pytest.fixture
def labels(spark):
    return table(
        spark,
        LABEL_SCHEMA,
        [
            *[(doc_id, LANGUAGES[doc_id % 10]) for doc_id in range(300)],
            (None, "x"),
            (5, None),
        ],
    )


def test_meets_token_targets_and_predicts_held_out_domains(spark, labels):
    bilingual_row = (5000, f"{prose(0, 2, 'en')} {prose(7, 2, 'de')}")
    config = MixtureConfig(
        {"en": 1, "de": 1, "fr": 2}, total_tokens=60_000, max_rate=float("inf")
    )
    rates = compute_mixing_rates(
        make_documents(spark, [*ROWS, bilingual_row]), labels, config
    ).collect()
    for domain, target in {"en": 15_000, "de": 15_000, "fr": 30_000}.items():
        assert sum(
            row.rate * row.n_tokens * row.memberships[domain] for row in rates
        ) == pytest.approx(target, 0.01)
        assert sum(
            row.copies * row.n_tokens for row in rates if row.domain == domain
        ) == pytest.approx(target, 0.1)
    assert all(
        row.domain == LANGUAGES[row.doc_id % 10] for row in rates if row.doc_id != 5000
    )
    assert all(
        max(row.memberships.values()) < 0.99 for row in rates if row.doc_id == 5000
    )


def test_rates_reach_constrained_optimum_with_overlapping_memberships(spark):
    rows = [(1, 100, [0.8, 0.2]), (1, 100, [0.2, 0.8])]
    memberships_df = table(
        spark, "n_rows long, n_tokens long, posterior array<double>", rows, 1
    )
    for weights, optimum in (
        ({"a": 0.65, "b": 0.35}, [1.5, 0.5]),
        ({"a": 1}, [1.6 / 0.68, 0]),
    ):
        rate_col = fit_sampling_rates(
            memberships_df,
            ["a", "b"],
            MixtureConfig(weights, total_tokens=200, max_rate=9),
        )
        assert [
            row[0] for row in memberships_df.select(rate_col).collect()
        ] == pytest.approx(optimum, abs=0.01)


def test_default_budget_keeps_all_of_smallest_domain_without_upsampling(spark, labels):
    docs_df = make_documents(spark, ROWS)
    mixed_df = mix_documents(docs_df, labels, MixtureConfig(flattening=0))
    doc_ids = [row.doc_id for row in mixed_df.collect()]
    assert len(doc_ids) == len(set(doc_ids))
    assert Counter(LANGUAGES[doc_id % 10] for doc_id in doc_ids) == pytest.approx(
        {"en": 200, "de": 200, "fr": 200}, 0.2
    )
    assert_columns_intact(mixed_df, docs_df)


def test_unlabeled_edge_case_rows_form_single_domain(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "a\tb\n c"),
        (3, "a b"),
        (3, "a b"),
        (4, prose(0, 199_993)),
    ]
    docs_df = make_documents(spark, rows)
    empty_labels_df = table(spark, LABEL_SCHEMA, [])
    upsample_config = MixtureConfig(total_tokens=400_000, max_rate=5)
    assert row_multiset(
        compute_mixing_rates(docs_df, empty_labels_df, upsample_config),
        "doc_id",
        "n_tokens",
        "domain",
        "copies",
    ) == row_multiset(
        [(doc_id, len((text or "").split()), "all", 2) for doc_id, text in rows]
    )
    assert row_multiset(
        mix_documents(docs_df, empty_labels_df, upsample_config), "doc_id", "text"
    ) == row_multiset(rows * 2)


def test_handles_empty_input(spark, labels):
    assert compute_mixing_rates(make_documents(spark, []), labels).collect() == []
