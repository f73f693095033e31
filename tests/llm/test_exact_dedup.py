from collections import Counter

import numpy as np
import pytest

from govlake.llm import queries
from govlake.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.comparing import assert_matches_sql, row_multiset, data_folder
from tests.llm.building import assert_columns_intact, make_documents, prose

LONG_TEXT = prose(0, 200_000)
EDGE_CASE_ROWS = [
    *[
        (5, "a b"),
        (3, "a \t\r\n b"),
        (3, "a \t\r\n b"),
        (None, "a\x0bb"),
        (4, "A b"),
        (6, " a b"),
        (7, "a\xa0b"),
    ],
    *[
        (9, None),
        (8, ""),
        (None, "no id"),
        (None, "no id"),
        (10, LONG_TEXT),
        (11, LONG_TEXT + "!"),
        (12, LONG_TEXT),
    ],
    *[(doc_id, "hot") for doc_id in [100, *range(100, 140)]],
]


def test_misra_gries_estimates_are_within_error_bound():
    stream = np.random.default_rng(0).zipf(1.3, 20_000)
    keys, counts = misra_gries(np.array_split(stream, 17), 20)
    estimates = dict(zip(keys, counts))
    assert len(keys) <= 20
    assert all(
        0 <= count - estimates.get(key, 0) <= len(stream) / 21
        for key, count in Counter(stream).items()
    )


@pytest.mark.parametrize("counters", [1, 1000])
def test_marks_heavy_hitters_and_regular_keys_consistently(spark, counters):
    marked_df = mark_exact_duplicates(make_documents(spark, EDGE_CASE_ROWS), counters)
    assert row_multiset(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == row_multiset(
        [
            *[(5, 3, 4, False), (3, 3, 4, True), (3, 3, 4, False), (None, 3, 4, False)],
            *[
                (4, 4, 1, True),
                (6, 6, 1, True),
                (7, 7, 1, True),
                (9, 8, 2, False),
                (8, 8, 2, True),
            ],
            *[
                (None, None, 2, True),
                (None, None, 2, False),
                (10, 10, 2, True),
                (11, 11, 1, True),
                (12, 10, 2, False),
            ],
            *[
                (100, 100, 41, True),
                *[(doc_id, 100, 41, False) for doc_id in range(100, 140)],
            ],
        ]
    )


def test_keeps_one_row_per_distinct_text(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df, counters=4)
    assert row_multiset(deduped_df, "doc_id") == row_multiset(
        [(doc_id,) for doc_id in (3, 4, 6, 7, 8, None, 10, 11, 100)]
    )
    assert_columns_intact(deduped_df, docs_df)


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    result = queries.exact_duplicates(spark, data_dir).toArrow()
    assert_matches_sql(
        result, queries.load_equivalent_sql("exact_duplicates"), data_dir
    )
