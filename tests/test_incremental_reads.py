"""Incremental loads must not scan all the data written by earlier batches."""

from collections import defaultdict
from pathlib import Path

import pytest

from govlake.model import sections, support, tables
from govlake.model.feeds import ASSESSMENT_FEED, CARD_DELIVERIES
from govlake.plans import feeds, ingest
from govlake.plans.normalize import load_cards
from govlake.sources.lake import Lake
from tests.building import (
    SimulatedCrash,
    make_card,
    day,
    make_df,
    make_revision,
    stopping_at,
)
from tests.comparing import row_multiset


@pytest.fixture
def days_read(monkeypatch):
    """Track the daily partitions read from each table, as day numbers in January."""
    days_by_table = defaultdict(set)
    original_read = Lake.read

    def spy_read(lake, table, days=None):
        df = original_read(lake, table, days)
        days_by_table[table] |= {
            int(Path(path).parent.name[-2:]) for path in df.inputFiles()
        }
        return df

    monkeypatch.setattr(Lake, "read", spy_read)
    return days_by_table


def test_assessment_load_reads_only_relevant_partitions(spark, lake, days_read):
    def load_batch(*revisions):
        days_read.clear()
        rows = [
            make_revision(
                f"{assessment_id}{day_num}",
                day_num,
                assessment_id,
                "x",
                state_name=state,
            )
            for assessment_id, day_num, state in revisions
        ]
        feeds.load_assessments(lake, make_df(spark, ASSESSMENT_FEED, rows))
        return days_read[support.ASSESSMENT_REVISIONS]

    load_batch(("r", 1, "A"), ("other", 2, "A"), ("r", 3, "A"), ("r", 5, "A"))
    assert load_batch(("new", 9, "A")) == {9}
    assert load_batch(("r", 4, "B")) == {1, 4, 5, 9}
    history_df = lake.read(tables.RISK_ASSESSMENTS).filter("risk_assessment_id = 'r'")
    assert row_multiset(history_df, "state_name", "valid_from_ts") == row_multiset(
        [("A", day(1)), ("B", day(4)), ("A", day(5))]
    )


@pytest.mark.parametrize(
    "unwritten",
    [support.ASSESSMENT_REVISIONS, tables.RISK_ASSESSMENTS],
    ids=lambda table: table.name,
)
def test_rerun_completes_interrupted_initial_assessment_load(
    spark, lake, monkeypatch, unwritten
):
    rows = [
        make_revision(str(day_num), day_num, "r", "x", state_name=state)
        for day_num, state in ((1, "A"), (1, "A"), (2, "B"))
    ]
    feed_df = make_df(spark, ASSESSMENT_FEED, rows)
    with stopping_at(
        monkeypatch, Lake, "append", lambda _, table, *args: table == unwritten
    ), pytest.raises(SimulatedCrash):
        feeds.load_assessments(lake, feed_df)
    feeds.load_assessments(lake, feed_df)
    assert row_multiset(
        lake.read(support.ASSESSMENT_REVISIONS), "ingest_id"
    ) == row_multiset([("1",), ("2",)])
    assert row_multiset(
        lake.read(tables.RISK_ASSESSMENTS), "state_name", "is_current"
    ) == row_multiset([("A", False), ("B", True)])


def test_run_logging_reads_only_partitions_for_that_run(spark, lake, days_read):
    for rows in (
        [{**make_card("1", 1), "ingestion_run_id": "old"}, make_card("2", 5)],
        [make_card("3", 6)],
    ):
        days_read.clear()
        ingest.ingest_raw_cards(lake, batch_df := make_df(spark, CARD_DELIVERIES, rows))
        ingest.log_runs_from_raw(lake, batch_df, "test")
    assert days_read[tables.RAW_CARDS] == {5, 6}
    assert row_multiset(
        lake.read(tables.INGESTION_LOG), "ingestion_run_id", "record_count"
    ) == row_multiset([("old", 1), ("run-1", 2)])


def test_digests_are_read_once_for_all_tables(spark, lake, monkeypatch):
    card_sections = [sections.HEADER, sections.TOOLS, sections.RESOURCES]
    load_cards(
        lake,
        make_df(spark, CARD_DELIVERIES, [make_card("1", 1, tools=[{"tool_id": "t"}])]),
        card_sections,
    )
    df_class, reads_digests = type(spark.range(0)), []
    original_write_getter = df_class.write.fget

    def spy_write(df):
        reads_digests.append(
            any(support.CARD_DIGESTS.name in path for path in df.inputFiles())
        )
        return original_write_getter(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    load_cards(
        lake,
        make_df(spark, CARD_DELIVERIES, [make_card("2", 2, tools=[{"tool_id": "t"}])]),
        card_sections,
    )
    assert sum(reads_digests) == 1
    load_cards(lake, make_df(spark, CARD_DELIVERIES, []), card_sections)
    assert row_multiset(
        lake.read(tables.TOOLS), "created_ts", "updated_ts"
    ) == row_multiset([(day(1), day(2))])
