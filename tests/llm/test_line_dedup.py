import numpy as np
import pytest
from pyspark.sql.functions import length, sha2

from govlake.llm import queries
from govlake.llm.line_dedup import (
    LineDedupConfig,
    remove_frequent_lines,
    trim_frequent_lines,
)
from govlake.llm.perfect_hash import PerfectHash
from tests.comparing import assert_matches_sql, row_multiset, data_folder
from tests.llm.building import assert_columns_intact, make_documents, prose

BANNER = "Subscribe to our Newsletter for more Éclairs"
SHORT_LINE = "é" * 39
RARE_LINE = "this long line is found in only four of the documents"
LONG_TEXT = "\n".join(prose(seed, 12) for seed in range(20_000))
EDGE_CASE_ROWS = [
    (1, f"{BANNER}\n{SHORT_LINE}\n{RARE_LINE}\n{BANNER}"),
    (2, f" \t{BANNER}\r\n{SHORT_LINE}\n{RARE_LINE}\n"),
    *[(3, f"{BANNER.replace('our', 'OUR')}\n{SHORT_LINE}\n{RARE_LINE}")] * 3,
    (4, f"{BANNER.lower()}\n{SHORT_LINE}\n{RARE_LINE}"),
    (5, f"{LONG_TEXT}\n{BANNER}"),
    (None, BANNER),
    (9, f"{BANNER}\n{SHORT_LINE}\n{BANNER}"),
    (10, None),
    (11, ""),
]
NO_BROADCAST_SETTINGS = LineDedupConfig(
    shard_keys=50, probes_per_task=5, broadcast_bytes=0
)


@pytest.mark.parametrize("count", [0, 1, 63, 5000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes * 8 <= 4 * count + 256
    assert (perfect_hash.slots(keys + np.uint64(1)) < max(count, 1)).all()


@pytest.mark.parametrize(
    "settings",
    [
        LineDedupConfig(),
        LineDedupConfig(shard_keys=1, probes_per_task=3000, broadcast_bytes=0),
    ],
)
def test_keeps_frequent_line_only_in_last_document(spark, settings):
    trimmed_df = trim_frequent_lines(make_documents(spark, EDGE_CASE_ROWS), settings)
    assert row_multiset(
        trimmed_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == row_multiset(
        [
            (1, f"{SHORT_LINE}\n{RARE_LINE}", 4, 2),
            (2, f"{SHORT_LINE}\n{RARE_LINE}\n", 4, 1),
            *[(3, f"{SHORT_LINE}\n{RARE_LINE}", 3, 1)] * 3,
            (4, f"{BANNER.lower()}\n{SHORT_LINE}\n{RARE_LINE}", 3, 0),
            (5, LONG_TEXT, 20_001, 1),
            (None, "", 1, 1),
            (9, f"{BANNER}\n{SHORT_LINE}\n{BANNER}", 3, 0),
            (10, "", 1, 0),
            (11, "", 1, 0),
        ]
    )


def test_removal_updates_n_chars_and_drops_only_newly_empty_documents(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    cleaned_df = remove_frequent_lines(docs_df)
    rows = cleaned_df.collect()
    assert sorted(row.doc_id for row in rows) == [1, 2, 3, 3, 3, 4, 5, 9, 10, 11]
    assert all(
        row.n_chars == (None if row.doc_id == 10 else len(row.text)) for row in rows
    )
    assert_columns_intact(cleaned_df, docs_df)


def test_handles_empty_input(spark):
    assert remove_frequent_lines(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql_with_and_without_broadcast(spark):
    data_dir = data_folder("sf0.001")
    sql = queries.load_equivalent_sql("frequent_lines")
    assert_matches_sql(queries.frequent_lines(spark, data_dir).toArrow(), sql, data_dir)
    for config in (NO_BROADCAST_SETTINGS, LineDedupConfig(shard_keys=10)):
        trimmed_df = trim_frequent_lines(
            queries.read_table(spark, data_dir, "documents"), config
        )
        result = trimmed_df.withColumn("kept_sha256", sha2("text", 256)).toArrow()
        assert_matches_sql(result, sql, data_dir, all_columns=False)
