from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from govlake.model import sections, tables
from govlake.model.feeds import CARD_DELIVERIES
from govlake.model.support import CARD_DIGESTS
from govlake.plans.normalize import load_cards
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


def load(lake, section, *cards):
    load_cards(lake, make_df(lake.spark, CARD_DELIVERIES, cards), [section])
    return lake.read(section.table)


def test_late_arriving_card_splits_existing_version(lake):
    load(
        lake,
        sections.HEADER,
        make_card("1", 1, agent_name="A"),
        make_card("3", 3, agent_name="A"),
    )
    agents_df = load(
        lake,
        sections.HEADER,
        make_card("2", 2, agent_name="B"),
        make_delivery("4", 4, "{"),
    )
    assert row_multiset(
        agents_df, "agent_name", "valid_from_ts", "valid_to_ts", "is_current"
    ) == row_multiset(
        [
            ("A", day(1), day(2), False),
            ("B", day(2), day(3), False),
            ("A", day(3), None, True),
        ]
    )


def test_highest_ingest_id_breaks_timestamp_ties_regardless_of_load_order(lake):
    load(
        lake,
        sections.HEADER,
        make_card("1", 1, agent_name="A"),
        make_card("5", 2, agent_name="B"),
    )
    load(lake, sections.HEADER, make_card("9", 2, agent_name="A"))
    agents_df = load(lake, sections.HEADER, make_card("7", 2, agent_name="C"))
    assert row_multiset(
        agents_df, "agent_name", "valid_from_ts", "valid_to_ts"
    ) == row_multiset([("A", day(1), None)])


def test_load_preserves_history_and_ids_and_assigns_ids_to_new_agents(spark, lake):
    def make_agent_row(agent_id, internal_id, name, valid_from):
        ids = {
            "source_system": "north",
            "agent_id": agent_id,
            "agent_internal_id": internal_id,
        }
        return {**ids, "agent_name": name, "valid_from_ts": valid_from}

    unaffected_row = make_agent_row("b", None, "idle", None)
    rows = [
        make_agent_row("a", "id-2", "old", day(1)),
        make_agent_row("a", "id-1", "undated", None),
        unaffected_row,
        unaffected_row,
    ]
    lake.append(tables.AGENTS, make_df(spark, tables.AGENTS, rows))
    agents_df = load(
        lake,
        sections.HEADER,
        make_card("1", 5, agent_name="new"),
        make_card("2", 5, source="south"),
    )
    assert row_multiset(
        agents_df.filter("source_system = 'north'"),
        "agent_internal_id",
        "agent_name",
        "valid_to_ts",
    ) == row_multiset(
        [
            ("id-1", "old", day(5)),
            ("id-1", "new", None),
            (None, "idle", None),
            (None, "idle", None),
        ]
    )
    assert agents_df.filter(
        "source_system = 'south'"
    ).first().agent_internal_id not in (None, "id-1", "id-2")


def test_latest_card_determines_child_rows(lake):
    def load_tools(*cards):
        return row_multiset(
            load(lake, sections.TOOLS, *cards),
            "tool_id",
            "tool_name",
            "created_ts",
            "updated_ts",
        )

    card_tools = [
        {"tool_id": "t", "tool_name": "z"},
        None,
        {"tool_name": "keyless"},
        "word",
    ]
    card_tools.append({"tool_id": "t", "tool_name": 7})
    assert load_tools(make_card("5", 5, tools=card_tools)) == row_multiset(
        [("t", "7", day(5), day(5))]
    )
    assert load_tools(
        make_card("2", 2, tools=[{"tool_id": "t"}, {"tool_id": "gone"}])
    ) == row_multiset([("t", "7", day(2), day(5))])
    assert load_tools(make_card("6", 6, tools="none")) == row_multiset([])
    assert load_tools(make_card("3", 3, tools=[{"tool_id": "late"}])) == row_multiset(
        []
    )
    assert load_tools(make_card("7", 7, tools=[{"tool_id": "gone"}])) == row_multiset(
        [("gone", None, day(2), day(7))]
    )


def test_null_and_empty_string_are_distinct_key_values(lake):
    models = [
        {"name": "m"},
        {"name": "m", "version_number": None},
        {"name": "m", "version_number": ""},
        {"name": None},
    ]
    models_df = load(lake, sections.LLM_MODELS, make_card("1", 1, llm_models=models))
    assert row_multiset(models_df, "version_number", "created_ts") == row_multiset(
        [(None, day(1)), ("", day(1))]
    )


def test_use_case_counts_are_updated_for_agents_outside_the_batch(lake):
    shared_use_cases = [
        {
            "identifier": "u",
            "inherent_risk_classification_score": 6.995,
            "residual_risk_classification": "own",
        }
    ]
    load(
        lake,
        sections.AI_USE_CASES,
        make_card("1", 1, "a", ai_use_cases=shared_use_cases),
    )
    use_cases_df = load(
        lake,
        sections.AI_USE_CASES,
        make_card("2", 2, "b", ai_use_cases=shared_use_cases),
    )
    risk_columns = (
        "inherent_risk_classification_score",
        "inherent_risk_classification",
        "residual_risk_classification",
    )
    assert row_multiset(
        use_cases_df, "no_of_associated_agents", *risk_columns
    ) == row_multiset([(2, Decimal(7), "HIGH", "own")] * 2)
    assert row_multiset(
        load(lake, sections.AI_USE_CASES, make_card("3", 3, "b")),
        "no_of_associated_agents",
    ) == row_multiset([(1,)])


def test_resources_are_upserted_and_never_deleted(lake):
    def make_servers(**resource_names):
        return [
            {
                "identifier": "s",
                "resources": [
                    {"identifier": key, "name": name}
                    for key, name in resource_names.items()
                ],
            }
        ]

    load(
        lake,
        sections.RESOURCES,
        make_card(
            "5",
            2,
            "a",
            mcp_servers=make_servers(r="first") + make_servers(r="last", kept="k"),
        ),
    )
    load(
        lake,
        sections.RESOURCES,
        make_card("4", 2, "b", mcp_servers=make_servers(r="tied")),
        make_card("6", 3, "a"),
    )
    resources_df = load(
        lake,
        sections.RESOURCES,
        make_card("9", 1, "c", mcp_servers=make_servers(r="older", new="n")),
    )
    assert row_multiset(
        resources_df, "identifier", "name", "created_ts", "updated_ts"
    ) == row_multiset(
        [
            ("r", "last", day(1), day(2)),
            ("kept", "k", day(2), day(2)),
            ("new", "n", day(1), day(1)),
        ]
    )


def test_imported_rows_are_overwritten_only_by_newer_cards(spark, lake):
    ids = {"source_system": "north", "agent_id": "a", "agent_internal_id": "A"}
    imported_row = {
        **ids,
        "tool_id": "t",
        "tool_name": "imported",
        "created_ts": day(1),
        "updated_ts": day(5),
    }
    lake.append(tables.AGENTS, make_df(spark, tables.AGENTS, [ids]))
    lake.append(tables.TOOLS, make_df(spark, tables.TOOLS, [imported_row]))
    for day_num, expected_name in ((4, "imported"), (6, "listed")):
        tools_df = load(
            lake,
            sections.TOOLS,
            make_card(
                str(day_num), day_num, tools=[{"tool_id": "t", "tool_name": "listed"}]
            ),
        )
        assert row_multiset(tools_df, "tool_name", "created_ts") == row_multiset(
            [(expected_name, day(1))]
        )


@pytest.mark.parametrize(
    "unwritten", [tables.TOOLS, CARD_DIGESTS], ids=lambda table: table.name
)
def test_rerun_completes_interrupted_load(lake, monkeypatch, unwritten):
    card = make_card("2", 2, tools=[{"tool_id": "t"}], guardrails=[{"name": ""}])
    with stopping_at(
        monkeypatch, Lake, "append", lambda _, table, df: table == unwritten
    ), pytest.raises(SimulatedCrash):
        load(lake, sections.TOOLS, card)
    load(
        lake,
        sections.TOOLS,
        make_card("1", 2, tools=[{"tool_id": "loaded in between"}]),
    )
    assert row_multiset(load(lake, sections.TOOLS, card), "tool_id") == row_multiset(
        [("t",)]
    )
    assert row_multiset(load(lake, sections.GUARDRAILS, card), "name") == row_multiset(
        [("",)]
    )


def test_overlapping_out_of_order_batches_match_full_load(spark, lake, tmp_path):
    deliveries_df = Dataset(spark, data_folder("sf0.001")).read(CARD_DELIVERIES)
    full_load_lake = Lake(spark, str(tmp_path / "at once"))
    load_cards(full_load_lake, deliveries_df)
    bucket = pmod(xxhash64("ingest_id"), lit(3))
    for batch_filter in (bucket >= 1, bucket <= 1):
        load_cards(lake, deliveries_df.filter(batch_filter))
    for section in sections.ALL:
        assert row_multiset(lake.read(section.table)) == row_multiset(
            full_load_lake.read(section.table)
        ), section.name
