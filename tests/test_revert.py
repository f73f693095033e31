from pathlib import Path

import pytest

from govlake.model import sections
from govlake.model.feeds import CARD_DELIVERIES
from govlake.model.support import WITHDRAWN_CARDS
from govlake.model.tables import AGENT_KEY, AGENTS, RAW_CARDS, TOOLS
from govlake.plans.ingest import ingest_raw_cards
from govlake.plans.normalize import load_cards
from govlake.plans.revert import revert_load, withdrawal_report
from govlake.sources.dataset import Dataset
from govlake.sources.lake import Lake
from tests.building import (
    SimulatedCrash,
    make_card,
    day,
    make_delivery,
    make_df,
    stopping_at,
)
from tests.comparing import row_multiset, data_folder

REPORTED_SECTIONS = (sections.HEADER, sections.CONFIGURATION, sections.TOOLS)


def ingest_deliveries(lake, deliveries, card_sections=sections.ALL):
    ingest_raw_cards(lake, deliveries)
    load_cards(lake, deliveries, card_sections)


def make_release_card(ingest_id, ingest_day, name, tool_ids, **ids):
    tools = [{"tool_id": tool_id} for tool_id in tool_ids]
    return make_card(
        ingest_id,
        ingest_day,
        agent_name=name,
        configuration={"memory_type": name},
        tools=tools,
        **ids
    )


def test_revert_recovers_from_crash_and_replay_skips_withdrawn_cards(
    spark, lake, monkeypatch
):
    cards = [
        make_release_card("1", 1, "A", "t"),
        make_release_card("2", 2, "B", "u"),
        make_release_card("3", 3, "A", "tu"),
        make_release_card("4", 2, "only", "t", agent="new"),
        make_release_card("5", 2, "other", "t", source="south"),
        make_delivery("6", 2.5, "not a card"),
    ]
    deliveries = make_df(spark, CARD_DELIVERIES, cards * 2)
    ingest_deliveries(lake, deliveries, REPORTED_SECTIONS)
    with stopping_at(
        monkeypatch, Lake, "replace", lambda _, table, *args: table == TOOLS
    ), pytest.raises(SimulatedCrash):
        revert_load(lake, "north", day(2), day(3))
    revert_load(lake, "north", day(2), day(3))

    root = Path(lake.root.uri.removeprefix("file:"))
    files_before_rerun = set(root.rglob("*.parquet"))
    revert_load(lake, "north", day(2), day(3))
    assert set(root.rglob("*.parquet")) == files_before_rerun

    ingest_deliveries(lake, deliveries, REPORTED_SECTIONS)
    assert row_multiset(lake.read(WITHDRAWN_CARDS), "ingest_id") == row_multiset(
        [("2",), ("4",), ("6",)]
    )
    assert row_multiset(lake.read(RAW_CARDS), "ingest_id") == row_multiset(
        [("1",), ("3",), ("5",)]
    )
    assert row_multiset(
        lake.read(TOOLS).filter("tool_id = 'u'"), "created_ts"
    ) == row_multiset([(day(3),)])
    assert row_multiset(withdrawal_report(lake)) == row_multiset(
        [
            ("north", "a", 1, 1, day(1), "A", 2),
            ("north", "new", 1, 0, None, None, 0),
            ("south", "a", 0, 1, day(2), "other", 1),
        ]
    )


def test_revert_restores_imported_version_as_current(spark, lake):
    ids = {"source_system": "north", "agent_id": "a", AGENT_KEY: "issued elsewhere"}
    lake.append(
        AGENTS,
        make_df(
            spark, AGENTS, [{**ids, "agent_name": "imported", "valid_from_ts": day(1)}]
        ),
    )
    ingest_deliveries(
        lake,
        make_df(spark, CARD_DELIVERIES, [make_release_card("1", 2, "bad", "")]),
        [sections.HEADER],
    )
    revert_load(lake, "north", day(2), day(3))
    restored = row_multiset(
        lake.read(AGENTS), AGENT_KEY, "agent_name", "valid_to_ts", "is_current"
    )
    assert restored == row_multiset([("issued elsewhere", "imported", None, True)])


def test_item_table_revert_broadcasts_only_affected_agents(spark, lake, monkeypatch):
    df_class = type(spark.range(0))
    broadcast_joins = []
    original_write = df_class.write.fget

    def write_spy(df):
        if {"tool_id", "updated_ts"} & set(df.columns):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            broadcast_joins.extend(
                line for line in plan.splitlines() if "BroadcastHashJoin" in line
            )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    cards = [make_release_card("1", 1, "A", "t"), make_release_card("2", 2, "B", "u")]
    ingest_deliveries(lake, make_df(spark, CARD_DELIVERIES, cards), [sections.TOOLS])
    assert not broadcast_joins
    revert_load(lake, "north", day(2), day(3))
    assert len(broadcast_joins) == 2 and not [
        line for line in broadcast_joins if "tool_id" in line or "_ts" in line
    ]
    assert row_multiset(lake.read(TOOLS), "tool_id", "created_ts") == row_multiset(
        [("t", day(1))]
    )


def test_reverted_tables_match_load_without_withdrawn_cards(spark, lake, tmp_path):
    deliveries = Dataset(spark, data_folder("sf0.001")).read(CARD_DELIVERIES)
    largest_source = (
        deliveries.groupBy("source_system")
        .count()
        .orderBy("count", "source_system")
        .tail(1)[0][0]
    )
    start, end = day(66), day(88)
    is_reverted = (
        (deliveries.source_system == largest_source)
        & (deliveries.ingested_at >= start)
        & (deliveries.ingested_at < end)
    )
    expected_lake = Lake(spark, str(tmp_path / "spared"))
    ingest_deliveries(expected_lake, deliveries.filter(~is_reverted))
    ingest_deliveries(lake, deliveries)
    assert row_multiset(lake.read(TOOLS)) != row_multiset(expected_lake.read(TOOLS))
    revert_load(lake, largest_source, start, end)
    for table in (RAW_CARDS, *[section.table for section in sections.ALL]):
        assert row_multiset(lake.read(table)) == row_multiset(
            expected_lake.read(table)
        ), table.name
