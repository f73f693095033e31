import pytest

from govlake.model import sections, tables
from govlake.model.feeds import CARD_DELIVERIES
from govlake.model.support import PENDING_ERASURES, UNREGISTERED_CARDS
from govlake.plans import maintenance
from govlake.plans.normalize import load_cards
from govlake.sources.lake import Lake
from tests.building import SimulatedCrash, make_card, day, make_df, stopping_at
from tests.comparing import row_multiset


@pytest.fixture
def agents(spark):
    rows = [
        {"source_system": "north", "agent_id": name, "agent_internal_id": name.upper()}
        for name in "abc"
    ]
    return make_df(spark, tables.AGENTS, rows)


def append_section_rows(lake, section, *rows):
    columns = ("agent_internal_id", *section.key, "created_ts", "updated_ts")
    records = [
        dict(zip(columns, (agent, key, day(created), day(updated))))
        for agent, key, created, updated in rows
    ]
    lake.append(section.table, make_df(lake.spark, section.table, records))


def read_section_rows(lake, section):
    rows = row_multiset(
        lake.read(section.table),
        "agent_internal_id",
        *section.key,
        "created_ts",
        "updated_ts"
    )
    return row_multiset(
        (agent, key, created.day, updated.day)
        for agent, key, created, updated in rows.elements()
    )


def test_replace_children_applies_only_newer_cards_for_registered_agents(
    spark, lake, agents
):
    unchanged_rows = [("C", "t", 1, 5), (None, "t", 1, 1), (None, "t", 1, 1)]
    append_section_rows(
        lake,
        sections.TOOLS,
        ("A", "stays", 1, 2),
        ("A", "goes", 1, 2),
        ("B", "goes", 3, 3),
        *unchanged_rows
    )
    card_tools = [{"tool_id": "stays"}, {"tool_id": "new"}]
    cards = [
        make_card("1", 5, "a", tools=card_tools),
        make_card("2", 5, "b"),
        make_card("3", 5, "c"),
    ]
    cards.append(make_card("4", 5, "stranger", tools=card_tools))
    for _ in range(2):
        maintenance.replace_children(
            lake, make_df(spark, CARD_DELIVERIES, cards), agents, sections.TOOLS
        )
        assert read_section_rows(lake, sections.TOOLS) == row_multiset(
            [("A", "stays", 1, 5), ("A", "new", 5, 5), *unchanged_rows]
        )
        assert row_multiset(
            lake.read(UNREGISTERED_CARDS), "ingest_id", "agent_id"
        ) == row_multiset([("4", "stranger")])


def test_upsert_updates_inserts_and_ignores_stale_changes(spark, lake, agents):
    section = sections.AI_MODELS
    append_section_rows(
        lake,
        section,
        ("A", "twice", 1, 2),
        ("A", "twice", 2, 3),
        ("A", "fresh", 1, 9),
        ("A", "unlisted", 1, 1),
    )
    models = [{"ai_model_id": name} for name in ("twice", "fresh", "new")]
    cards_df = make_df(spark, CARD_DELIVERIES, [make_card("1", 5, ai_models=models)])
    for expected_actions in ([("A", "twice", "UPDATED"), ("A", "new", "INSERTED")], []):
        assert row_multiset(
            maintenance.upsert_children(lake, cards_df, agents, section)
        ) == row_multiset(expected_actions)
        assert read_section_rows(lake, section) == row_multiset(
            [
                ("A", "twice", 1, 5),
                ("A", "new", 5, 5),
                ("A", "fresh", 1, 9),
                ("A", "unlisted", 1, 1),
            ]
        )


def test_interrupted_erasure_resumes_after_retired_status_is_deleted(
    spark, lake, monkeypatch
):
    statuses = [
        ("A", " Retired ", True),
        ("B", "retired", False),
        ("B", "approved", True),
        (None, "retired", True),
    ]
    schema = "agent_internal_id string, governance_status string, is_current boolean"
    lake.append(tables.IDENTIFICATIONS, make_df(spark, schema, statuses))
    append_section_rows(
        lake, sections.TOOLS, ("A", "t", 1, 1), ("B", "t", 2, 2), (None, "t", 2, 2)
    )
    target_tables = [tables.IDENTIFICATIONS, tables.TOOLS, tables.CONTROLS]

    with stopping_at(
        monkeypatch, Lake, "delete", lambda _, table, ids: table == tables.TOOLS
    ), pytest.raises(SimulatedCrash):
        maintenance.erase_retired_agents(lake, target_tables)
    assert row_multiset(
        maintenance.erase_retired_agents(lake, target_tables)
    ) == row_multiset(
        [
            ("agent_identifications", 3, 0, 3, 1),
            ("agent_tools", 3, 1, 2, 1),
            ("agent_controls", 0, 0, 0, 0),
        ]
    )
    assert lake.read(PENDING_ERASURES).isEmpty()
    assert (
        maintenance.erase_retired_agents(lake, target_tables)
        .filter("rows_deleted > 0")
        .isEmpty()
    )


def test_erased_agent_is_reregistered_by_new_card_but_not_by_replay(spark, lake):
    def load_statuses(*cards):
        load_cards(
            lake, make_df(spark, CARD_DELIVERIES, cards), [sections.IDENTIFICATION]
        )
        return row_multiset(lake.read(tables.IDENTIFICATIONS), "governance_status")

    statuses = enumerate(("approved", "retired", "draft"), 1)
    approved, retired, draft = (
        make_card(status, day_num, identification={"governance_status": status})
        for day_num, status in statuses
    )
    load_statuses(approved, retired)
    maintenance.erase_agents(
        lake, maintenance.find_retired_agents(lake.read(tables.IDENTIFICATIONS))
    )
    assert load_statuses(approved, retired) == row_multiset([])
    assert load_statuses(approved, draft) == row_multiset([("draft",)])
