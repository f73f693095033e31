import json
from decimal import Decimal

import pytest

from govlake.model.feeds import EXPORTED_TABLES
from govlake.model.tables import (
    AGENT_KEY,
    AGENTS,
    AI_USE_CASES,
    CONFIGURATIONS,
    IDENTIFICATIONS,
    TOOLS,
)
from govlake.plans.export import get_current_export_path, export_cards
from govlake.sources.folders import Folder
from tests.building import SimulatedCrash, day, make_df, stopping_at


def make_core_tables(spark, rows_by_table):
    return {
        table: make_df(spark, table, rows_by_table.get(table, []))
        for table in EXPORTED_TABLES
    }


def make_current_row(**columns):
    return {AGENT_KEY: "x", "is_current": True, **columns}


def read_export(spark, folder):
    return [
        json.loads(line)
        for (line,) in spark.read.text(
            get_current_export_path(spark, str(folder))
        ).collect()
    ]


def test_exported_card_uses_latest_records_and_preserves_types(spark, tmp_path):
    rows_by_table = {
        AGENTS: [
            make_current_row(agent_id="z", agent_name="undated"),
            make_current_row(
                agent_id="a", agent_name='two\n"lines" é', valid_from_ts=day(1)
            ),
            {AGENT_KEY: "past", "is_current": False},
            {"is_current": True},
        ],
        CONFIGURATIONS: [{AGENT_KEY: "x", "is_current": False, "memory_type": "past"}],
        IDENTIFICATIONS: [make_current_row(tags=["b", None, "b"])],
        TOOLS: [
            *[
                {
                    AGENT_KEY: "x",
                    "tool_id": "b",
                    "input_schema_json_text": "{}",
                    "updated_ts": day(2),
                }
            ]
            * 2,
            {
                AGENT_KEY: "x",
                "tool_id": "b",
                "tool_name": "older",
                "updated_ts": day(1),
            },
            {AGENT_KEY: "x", "tool_id": "Z", "delegation_possible": False},
            {AGENT_KEY: "x", "tool_name": "keyless"},
        ],
        AI_USE_CASES: [
            {
                AGENT_KEY: "x",
                "identifier": "u",
                "inherent_risk_classification_score": Decimal("7.25"),
            }
        ],
    }
    (row,) = export_cards(
        make_core_tables(spark, rows_by_table), str(tmp_path)
    ).collect()
    assert row[:4] == ("x", None, "a", 3)
    assert read_export(spark, tmp_path) == [json.loads(row.payload_json_text)]
    assert json.loads(row.payload_json_text) == {
        "agent_id": "a",
        "agent_name": 'two\n"lines" é',
        "identification": {"tags": ["b", None, "b"]},
        "tools": [
            {"tool_id": "Z", "delegation_possible": False},
            {"tool_id": "b", "input_schema_json_text": "{}"},
        ],
        "ai_models": [],
        "data_sources": [],
        "business_applications": [],
        "business_processes": [],
        "ai_use_cases": [
            {"identifier": "u", "inherent_risk_classification_score": 7.25}
        ],
    }


def test_previous_export_is_replaced_only_on_success(spark, tmp_path, monkeypatch):
    export_cards(
        make_core_tables(spark, {AGENTS: [make_current_row(agent_id="a")]}),
        str(tmp_path),
    )
    with stopping_at(monkeypatch, Folder, "write_text"), pytest.raises(SimulatedCrash):
        export_cards(make_core_tables(spark, {}), str(tmp_path))
    assert [card["agent_id"] for card in read_export(spark, tmp_path)] == ["a"]
    export_cards(make_core_tables(spark, {}), str(tmp_path))
    assert read_export(spark, tmp_path) == []
