import pytest

from govlake.model.support import QUARANTINE_TABLES
from govlake.model.tables import AGENT_KEY, AGENTS, IDENTIFICATIONS, TOOLS
from govlake.plans.repair import repair_tables
from govlake.sources.lake import Lake
from tests.building import SimulatedCrash, day, make_df, stopping_at
from tests.comparing import row_multiset


def make_version(agent, start_day, end_day, is_current):
    timestamps = {
        "valid_from_ts": start_day and day(start_day),
        "valid_to_ts": end_day and day(end_day),
        "created_ts": day(1),
    }
    return {AGENT_KEY: agent, "is_current": is_current, **timestamps}


def make_tool(agent, tool_id, day_num):
    return {
        AGENT_KEY: agent,
        "tool_id": tool_id,
        "created_ts": day(day_num),
        "updated_ts": day(day_num),
    }


STORED_ROWS = {
    AGENTS: [
        make_version("a", 1, None, True),
        make_version("a", 3, 9, False),
        make_version("a", 3, None, True),
        make_version("undated", None, None, True),
    ],
    IDENTIFICATIONS: [
        {AGENT_KEY: "a", "updated_ts": day(2), "is_current": None},
        {AGENT_KEY: "a", "created_ts": day(4), "is_current": False},
    ],
    TOOLS: [
        *[make_tool("a", "t", 2)] * 2,
        make_tool("a", "t", 1),
        make_tool("a", None, 2),
        *[make_tool("stranger", None, 2)] * 2,
        make_tool(None, "t", 2),
        make_tool("undated", "t", 2),
    ],
}


@pytest.fixture
def dirty_lake(spark, lake):
    for table, rows in STORED_ROWS.items():
        lake.append(table, make_df(spark, table, rows))
    return lake


def assert_repaired(lake):
    assert row_multiset(
        lake.read(AGENTS), AGENT_KEY, "valid_from_ts", "valid_to_ts", "is_current"
    ) == row_multiset([("a", day(1), day(3), False), ("a", day(3), None, True)])
    assert row_multiset(
        lake.read(IDENTIFICATIONS), "created_ts", "is_current"
    ) == row_multiset([(None, False), (day(4), False)])
    assert row_multiset(lake.read(TOOLS), AGENT_KEY, "updated_ts") == row_multiset(
        [("a", day(2)), ("undated", day(2))]
    )
    assert row_multiset(
        lake.read(QUARANTINE_TABLES[AGENTS]),
        "table_name",
        AGENT_KEY,
        "quarantine_reason",
    ) == row_multiset([("agents", "a", "superseded"), ("agents", "undated", "keyless")])
    quarantined_df = lake.read(QUARANTINE_TABLES[TOOLS])
    assert row_multiset(quarantined_df, AGENT_KEY, "quarantine_reason") == row_multiset(
        [("a", reason) for reason in ("copy", "superseded", "keyless")]
        + [("stranger", "copy"), ("stranger", "orphan"), (None, "orphan")]
    )
    assert row_multiset(quarantined_df, *TOOLS.columns) + row_multiset(
        lake.read(TOOLS)
    ) == row_multiset(make_df(lake.spark, TOOLS, STORED_ROWS[TOOLS]))


def test_repair_quarantines_invalid_rows_intact_and_fixes_version_history(dirty_lake):
    report = row_multiset(repair_tables(dirty_lake))
    assert len(report) == 9
    assert {row for row in report if any(row[1:])} == {
        ("agents", 4, 0, 0, 1, 1, 1, 2),
        ("agent_identifications", 2, 0, 0, 0, 0, 1, 2),
        ("agent_tools", 8, 2, 2, 1, 1, 0, 2),
    }
    assert_repaired(dirty_lake)


def test_restarted_repair_matches_uninterrupted_run(dirty_lake, monkeypatch):
    with stopping_at(
        monkeypatch, Lake, "replace", lambda _, table, *args: table == TOOLS
    ), pytest.raises(SimulatedCrash):
        repair_tables(dirty_lake)
    repair_tables(dirty_lake)
    assert_repaired(dirty_lake)
