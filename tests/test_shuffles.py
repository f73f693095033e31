"""Check that jobs avoid unnecessary shuffles of full rows."""

import pytest
from pyspark.sql import DataFrameWriter

from govlake.model.feeds import CARD_DELIVERIES
from govlake.model.support import WITHDRAWN_CARDS
from govlake.model.tables import RAW_CARDS, define_table
from govlake.operators.history import build_scd2_history
from govlake.plans.ingest import ingest_raw_cards
from govlake.sources.lake import UNDATED, Lake, LakeReader
from tests.building import (
    SimulatedCrash,
    make_card,
    day,
    make_delivery,
    make_df,
    stopping_at,
)
from tests.comparing import row_multiset

NOTES = define_table("core", "notes", "key text created_ts")


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Record the uncompressed shuffle size, in bytes, of each table write."""
    bytes_per_write = []
    original_save = DataFrameWriter.save

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    def save_spy(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        bytes_per_write.append(sum_shuffle_bytes(execution.executedPlan()))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return bytes_per_write


@pytest.mark.parametrize(
    "day_number, share",
    [("n div 2000", 0.3), ("n % 3", 1.3)],
    ids=["in order", "scattered"],
)
def test_large_batch_is_shuffled_only_if_not_clustered_by_day(
    spark, lake, shuffled_bytes, day_number, share
):
    notes = (
        spark.range(0, 6200, 1, 6)
        .selectExpr("id % 6000 AS n")
        .selectExpr(
            "string(n) AS key",
            "repeat(md5(string(n)), 125) AS text",
            f"timestamp_seconds(86400 * ({day_number})) AS created_ts",
        )
    )
    lake.append_new(NOTES, notes, ["key"])
    assert 0 < sum(shuffled_bytes) < share * 6200 * 4000
    assert row_multiset(lake.read(NOTES)) == row_multiset(notes.distinct())
    assert all(
        len(lake.file_sizes(NOTES, partition)) <= 4
        for partition in lake.stored_days(NOTES)
    )


@pytest.mark.parametrize("words", [1, 2**19], ids=["colliding", "roomy"])
def test_large_batch_ingest_skips_duplicates_replays_and_withdrawn_cards(
    spark, lake, monkeypatch, words
):
    monkeypatch.setattr("govlake.sources.lake.LARGE_BATCH_BYTES", 0)
    monkeypatch.setattr("govlake.operators.repeats.FILTER_WORDS", words)
    cards = [make_card(str(i), 1 + i / 100) for i in range(300)] + [
        make_delivery("empty", 1, None)
    ]
    lake.append(WITHDRAWN_CARDS, make_df(spark, WITHDRAWN_CARDS, cards[:10]))
    ingest_raw_cards(lake, make_df(spark, CARD_DELIVERIES, cards[5:30]))
    ingest_raw_cards(
        lake, make_df(spark, CARD_DELIVERIES, cards + cards[20:40] + cards[-1:] * 50)
    )
    expected = [(str(i), "LOADED") for i in range(10, 300)] + [("empty", "FAILED")]
    assert row_multiset(
        lake.read(RAW_CARDS), "ingest_id", "load_status"
    ) == row_multiset(expected)


def test_scd2_history_breaks_ties_and_builds_versions_in_one_shuffle(spark, capsys):
    rows = [
        ("a", "1", day(1), "lost"),
        ("a", "2", day(1), "A"),
        ("a", "3", day(2), "A"),
        ("a", "4", day(3), "B"),
    ]
    observations = make_df(
        spark,
        "key string, ingest_id string, ingested_at timestamp, text string",
        rows * 2,
    )
    history = build_scd2_history(observations, ["key"], ["text"])
    history.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert row_multiset(
        history, "text", "valid_from_ts", "valid_to_ts"
    ) == row_multiset([("A", day(1), day(3)), ("B", day(3), None)])


def test_compaction_writes_evenly_sized_files_without_shuffle(
    spark, lake, shuffled_bytes, monkeypatch
):
    monkeypatch.setattr("govlake.sources.lake._FILES_PER_REWRITE", 4, raising=False)
    columns = [
        "string(id) AS key",
        "sha2(string(id), 256) AS text",
        "timestamp_seconds(id % 2 * 86400) AS created_ts",
    ]
    for row_count in (6000, *[100] * 6):
        lake.append(NOTES, spark.range(row_count).selectExpr(*columns))
    expected = row_multiset(lake.read(NOTES))
    target_bytes = sum(lake.file_sizes(NOTES, "1970-01-01")) * 2 // 5
    with stopping_at(monkeypatch, Lake, "_publish"), pytest.raises(SimulatedCrash):
        lake.compact(NOTES, target_bytes)
    assert row_multiset(LakeReader(spark, lake.root.uri).read(NOTES)) == expected

    shuffled_bytes.clear()
    lake.compact(NOTES, target_bytes)
    assert set(shuffled_bytes) == {0} and row_multiset(lake.read(NOTES)) == expected
    for partition in ("1970-01-01", "1970-01-02"):
        sizes = lake.file_sizes(NOTES, partition)
        assert (
            len(sizes) == 3
            and target_bytes / 2 < min(sizes) <= max(sizes) < target_bytes
        )


def test_compaction_handles_partition_exceeding_rewrite_file_limit(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("govlake.sources.lake._FILES_PER_REWRITE", 1)
    for _ in range(8):
        lake.append(
            NOTES,
            spark.range(300).selectExpr(
                "string(id) AS key", "sha2(string(rand()), 256) AS text"
            ),
        )
    expected = row_multiset(lake.read(NOTES))
    lake.compact(NOTES, sum(lake.file_sizes(NOTES, UNDATED)) // 3 + 1)
    assert (
        len(lake.file_sizes(NOTES, UNDATED)) == 3
        and row_multiset(lake.read(NOTES)) == expected
    )
