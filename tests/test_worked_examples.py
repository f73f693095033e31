"""Compare built-in reports with hand-computed results on a small inventory with ties, nulls and duplicates."""

from decimal import Decimal as D
from hashlib import sha256

import pytest

from govlake.model import tables
from govlake.model.feeds import ASSESSMENT_FEED, CARD_DELIVERIES, GOVERNANCE_FEED
from govlake.queries import discover_queries
from tests.building import (
    make_card,
    day,
    make_delivery,
    make_event,
    make_revision,
    write_parquet,
)
from tests.comparing import row_multiset

DAY_MICROS = 86_400_000_000


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build input rows, including each twice to verify that duplicates do not affect results."""
    return [
        dict(zip(["agent_internal_id", *columns.split()], row)) for row in values
    ] * 2


LATEST_CARD = make_card(
    "3",
    2,
    tools=[{"tool_id": "new"}, {"tool_id": None}],
    controls=[{"identifier": "c"}],
    regulations=[
        {"name": "act", "requirement": "one"},
        {"name": "act", "jurisdiction": "EU"},
    ],
    mcp_servers=[
        {"identifier": "s", "name": "first"},
        {"identifier": "s", "name": "last"},
    ],
    prompt_templates=[
        {"identifier": "p", "mcp_server_id": "s"},
        {"identifier": "q", "mcp_server_id": "unlisted"},
    ],
)
LATEST_CARD_HASH = sha256(LATEST_CARD["payload_json_text"].encode()).hexdigest()
OLD_SERVER = {
    "identifier": "s",
    "resources": [{"identifier": "r", "tags": "b, a,,b"}, {"identifier": None}],
}
UNKNOWN_AGENT = {"source_system": "south", "agent_id": "z"}

INPUTS = {
    tables.AGENTS: rows(
        "source_system agent_id agent_name is_current valid_from_ts source_hash",
        ("A", "north", "a", "Alpha", True, day(1), "0"),
        ("A", "north", "a", "Omega", True, day(1), LATEST_CARD_HASH),
        ("B", "north", "b", None, True, None, None),
        ("C", None, "c", "Gamma", True, day(1), None),
        ("D", "north", "d", "Former", False, day(1), None),
    ),
    tables.CONFIGURATIONS: rows(
        "is_current valid_from_ts autonomy_level human_in_the_loop_flag",
        ("A", False, day(1), "low", True),
        ("A", False, day(80), None, True),
        ("A", True, day(80), "Low", None),
        ("B", True, None, "high", True),
    ),
    tables.IDENTIFICATIONS: rows(
        "is_current owner environment tags",
        ("A", True, "ann", " PROD", ["b", " a", None]),
        ("A", True, None, None, ["a", ""]),
        ("B", True, None, "prod", None),
        ("C", False, "old", "prod", ["x"]),
    ),
    tables.AI_MODELS: rows(
        "ai_model_id model_provider model_name model_version is_primary_model",
        ("A", "m", "p", "n", "1.10", True),
        ("B", "m", "p", "n", "1.1", None),
        ("C", "m", "p", "n", None, False),
        (None, "m", "q", "n", "2", True),
    ),
    tables.BUSINESS_APPLICATIONS: rows(
        "business_application_id application_name criticality",
        *[(agent, "app", "Shop", " Critical") for agent in ("A", "B", "C", "D")],
        ("A", None, "keyless", "critical"),
    ),
    tables.BUSINESS_PROCESSES: rows(
        "business_process_id process_name", ("D", "pay", None)
    ),
    tables.AI_USE_CASES: rows(
        "identifier inherent_risk_classification_score residual_risk_classification_score",
        ("A", "u", D(1), D(1)),
        ("B", "u", D(9), D(4)),
        ("A", "v", D(9), None),
    ),
    tables.TOOLS: [],
    tables.DATA_SOURCES: rows(
        "relationship_id source_object_domain target_object_domain contains_pii",
        ("A", "f", "hr", "HR", True),
        ("A", "f", "hr", "HR", None),
        ("B", "f", "hr", "HR", None),
        ("B", "g", "hr", "hr", True),
        ("B", "h", "hr", None, True),
    ),
    ASSESSMENT_FEED: [
        make_revision(
            "1",
            1,
            "r1",
            "A",
            assessment_ts=day(70),
            blended_risk_score=D(2),
            state_name=" Approved",
        ),
        make_revision("2", 2, "r2", "C", assessment_ts=day(70)),
        make_revision(
            "3",
            2,
            "r2",
            "A",
            assessment_ts=day(70),
            aivss_score=D(7),
            regulatory_risk_score=D("6.99"),
        ),
        make_revision(
            "4",
            3,
            "r3",
            "B",
            assessment_ts=day(9),
            blended_risk_score=D(7),
            blended_risk_class="High",
        )
        | {"state_name": "approved"},
        make_revision("5", 4, "r0", "A"),
        make_revision("6", 4, "r9", None, **UNKNOWN_AGENT),
    ],
    CARD_DELIVERIES: [
        make_card("1", 1, tools=[{"tool_id": "old"}], mcp_servers=[OLD_SERVER]),
        make_card("2", 2, tools=[{"tool_id": "tied"}]),
        LATEST_CARD,
        LATEST_CARD,
        make_card(
            "4", 1, "b", regulations=[{"name": "act"}], controls=[{"identifier": None}]
        ),
        make_card("5", 3, "d"),
        make_card("6", 3, "z", "south"),
        make_delivery("7", 9, "{"),
    ],
    GOVERNANCE_FEED: [
        *[make_event("1", 5, "A", event_type="incident", status="open")] * 2,
        make_event("2", 6, "A", event_type=" Incident", status="OPEN")
        | {"ingested_at": day(5)},
        make_event("3", 7, "A", event_type="incident", status="closed")
        | {"ingested_at": day(90)},
        make_event("4", 90, "A", event_type="incident", status="open"),
        make_event("5", None, None, **UNKNOWN_AGENT),
    ],
}

EXPECTED = {
    "current_agent_inventory": [
        (
            "A",
            "north",
            "a",
            "Omega",
            None,
            "Low",
            None,
            None,
            "ann",
            " PROD",
            None,
            None,
        ),
        ("B", "north", "b", None, None, "high", None, True, None, "prod", None, None),
        ("C", None, "c", "Gamma", *[None] * 8),
    ],
    "config_changes": [
        ("A", day(80), "autonomy_level", "low", "Low"),
        ("A", day(80), "human_in_the_loop_flag", "true", None),
    ],
    "capability_changes": [
        ("north", "a", day(2), "tools", "new", "ADDED"),
        ("north", "a", day(2), "tools", "old", "REMOVED"),
        ("north", "a", day(2), "controls", "c", "ADDED"),
    ],
    "detect_source_changes": [
        ("north", "a", "3", LATEST_CARD_HASH, "UNCHANGED"),
        ("north", "b", "4", None, "CHANGED"),
        ("north", "d", "5", None, "NEW"),
        ("south", "z", "6", None, "NEW"),
    ],
    "agent_risk_dashboard": [
        (
            "a",
            "A",
            "Omega",
            day(70),
            D(7),
            "HIGH",
            D(7),
            "HIGH",
            D("6.99"),
            "MEDIUM",
            None,
            "n",
            1,
            0,
            day(91),
        ),
        (
            "b",
            "B",
            None,
            day(9),
            D(7),
            "High",
            None,
            None,
            None,
            None,
            "approved",
            None,
            1,
            0,
            day(91),
        ),
    ],
    "risk_trend": [
        ("r0", "A", None, 1, None, None, None, None, None),
        ("r1", "A", day(70), 2, D(2), "LOW", None, None, 2.0),
        ("r2", "A", day(70), 3, D(7), "HIGH", D(5), True, 4.5),
        ("r3", "B", day(9), 1, D(7), "High", None, None, 7.0),
    ],
    "risk_reduction": [
        (0, "CRITICAL", "MEDIUM", 1, 1, 5.0),
        (0, "CRITICAL", None, 1, 0, None),
        (1, "CRITICAL", None, 2, 1, 5.0),
        (2, None, "MEDIUM", 1, 1, 5.0),
        (2, None, None, 1, 0, None),
        (3, None, None, 2, 1, 5.0),
    ],
    "risk_by_ownership": [
        (0, " PROD", None, "ann", 1, 1, 1, 7.0, D(7)),
        *[(level, " PROD", None, None, 1, 1, 1, 7.0, D(7)) for level in (1, 2)],
        *[(level, "prod", None, None, 1, 1, 1, 7.0, D(7)) for level in (0, 1, 2)],
        (3, None, None, None, 2, 2, 2, 7.0, D(7)),
    ],
    "business_exposure": [
        ("application", "app", "Shop", 3, 0, 0, 1, 0, 2),
        ("process", "pay", None, 0, 0, 0, 0, 0, 0),
    ],
    "top_risk_agents": [
        (scope, *row)
        for scope in ("overall", "source_system")
        for row in (("A", "north", "Omega", D(7), 1), ("B", "north", None, D(7), 2))
    ],
    "oversight_gaps": [("A", D(7), 1, 0)],
    "overdue_reviews": [
        ("A", "RECONFIGURED", day(70), day(80)),
        ("B", "STALE", day(9), None),
        ("C", "NEVER_APPROVED", None, None),
    ],
    "compliance_coverage": [("act", None, 2, 1, 1, 0.5), ("act", "EU", 1, 1, 0, 1.0)],
    "model_usage": [
        (0, "p", "n", "1.10", 1, 1, 1 / 3),
        (0, "p", "n", "1.1", 1, 0, 1 / 3),
        (0, "p", "n", None, 1, 0, 1 / 3),
        (1, "p", "n", None, 3, 1, 1.0),
        (2, "p", None, None, 3, 1, 1.0),
    ],
    "mcp_capabilities": [("north", "a", "s", "last", 0, 1, 1)],
    "cross_domain_flows": [("hr", "HR", 2, 2, 1, 0, 0, 1)],
    "normalize_tags": [
        ("agent", None, "A", ["a", "b"]),
        ("agent", None, "B", []),
        ("resource", "s", "r", ["a", "b"]),
    ],
    "shadow_agents": [("south", "z", 1, 1, 1, day(1), day(4))],
    "shared_asset_conflicts": [
        ("agent_ai_models", "m", "model_version", 2, "1.10", 1, 1)
    ],
    "event_feed_health": [
        (None, day(5).date(), 2, 1, 0, 1, 0, 0, 0),
        (None, day(90).date(), 2, 0, 1, 0, 0, 0, 83 * DAY_MICROS),
        ("south", day(1).date(), 1, 0, 0, 0, 1, 1, None),
    ],
    "incident_episodes": [
        ("A", "1", day(5), day(7), 2 * DAY_MICROS),
        ("A", "4", day(90), None, DAY_MICROS),
    ],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    folder = tmp_path_factory.mktemp("inventory")
    for table, records in INPUTS.items():
        write_parquet(folder / f"{table.name}.parquet", table, records)
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, inputs, name):
    assert row_multiset(
        discover_queries()[name](spark, inputs).drop("payload_hash")
    ) == row_multiset(EXPECTED[name])
