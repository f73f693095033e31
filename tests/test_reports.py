"""Edge cases missing from the sample data, and error bounds of the approximate reports."""

import json
from datetime import timedelta

from govlake import identity
from govlake.model import tables
from govlake.model.feeds import CARD_DELIVERIES, GOVERNANCE_FEED
from govlake.reports import (
    changes,
    delegation,
    governance,
    integrity,
    interfaces,
    posture,
    queries,
)
from tests.building import make_card, day, make_event, make_df
from tests.comparing import row_multiset, data_folder, run_sql

MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def cards(spark, *rows):
    return make_df(spark, CARD_DELIVERIES, rows)


def test_new_internal_ids_depend_only_on_natural_key(spark):
    def assign_ids(*natural_keys):
        agents = make_df(
            spark,
            "source_system string, agent_id string, agent_internal_id string",
            [("s", "old", "kept")],
        )
        ids_df = identity.assign_internal_ids(
            agents,
            [make_df(spark, "source_system string, agent_id string", natural_keys)],
        )
        return {
            (row.source_system, row.agent_id): row.agent_internal_id
            for row in ids_df.collect()
        }

    ids = assign_ids(
        ("ab", "c"), ("a", "bc"), ("s", "old"), (" ", "blank"), ("s", None)
    )
    assert len(ids) == len(set(ids.values())) == 3 and ids["s", "old"] == "kept"
    assert assign_ids(("a", "bc"))["a", "bc"] == ids["a", "bc"]


def test_tool_parameters_handle_schema_edge_cases(spark):
    schema = """{"properties": {"page.size": {"type": "integer", "default": 20}, "any": true,
        "twice": {"type": "first"}, "名": {"type": ["string", "null"], "default": {"b": 1, "a": null}},
        "twice": {"type": "last"}}, "required": ["any", null]}"""
    tool = {
        "agent_internal_id": "x",
        "tool_id": "t",
        "input_schema_json_text": schema,
        # Intentionally truncated JSON.
        "output_schema_json_text": '{"properties": {"lost": {"type": "string"}}, "requ',
        "default_config_json_text": '{"page.size": 50, "名": null}',
    }
    assert row_multiset(
        interfaces.tool_parameters(make_df(spark, tables.TOOLS, [tool])).drop(
            tables.AGENT_KEY, "tool_id"
        )
    ) == row_multiset(
        [
            ("input", "page.size", "integer", False, "50"),
            ("input", "any", None, True, None),
            ("input", "twice", "last", False, None),
            ("input", "名", '["string","null"]', False, '{"b":1,"a":null}'),
        ]
    )


def test_prompt_arguments_keep_their_positions(spark):
    arguments = json.dumps(
        [
            7,
            {"type": "nameless"},
            {"name": "q", "required": "true", "default": [1]},
            {"name": "q"},
        ]
    )
    prompts = [
        {"identifier": "p", "arguments": '[{"name": "replaced"}]'},
        {"identifier": "p", "arguments": arguments},
    ]
    prompts.append({"identifier": "not an array", "arguments": '{"name": "q"}'})
    result = interfaces.prompt_arguments(
        cards(spark, make_card("1", 1, prompt_templates=prompts))
    )
    assert row_multiset(
        result, "argument_no", "is_required", "default_value"
    ) == row_multiset([(3, False, "[1]"), (4, False, None)])


def test_unguarded_sensitive_agents_use_only_effective_items(spark):
    pii_source = {"relationship_id": "r", "contains_pii": True}
    deliveries = cards(
        spark,
        make_card(
            "1",
            1,
            "withdrawn",
            data_sources=[pii_source, {"relationship_id": "r"}, {"contains_pii": True}],
        ),
        make_card(
            "2",
            1,
            "nameless guard",
            data_sources=[pii_source],
            guardrails=[{"name": ""}],
        ),
        make_card(
            "3", 1, "exposed", data_sources=[pii_source], guardrails=[{"name": "once"}]
        ),
        make_card(
            "4",
            2,
            "exposed",
            data_sources=[pii_source],
            guardrails=[{"name": None}, None],
        ),
    )
    assert row_multiset(
        posture.unguarded_sensitive_agents(deliveries), "agent_id"
    ) == row_multiset([("exposed",)])


def test_server_changes_compare_raw_values(spark):
    def make_server(name, updated_ts="2025-01-01T01:00:00Z", **fields):
        return {"identifier": name, "last_updated_ts": updated_ts, **fields}

    old = [make_server("same"), make_server("renotated"), make_server("dropped")]
    new = [
        make_server("same", resources=[], url=None),
        make_server("renotated", "2025-01-01T02:00:00+01:00"),
        make_server("added"),
    ]
    deliveries = cards(
        spark, make_card("1", 1, mcp_servers=old), make_card("2", 5, mcp_servers=new)
    )
    stale_deliveries = cards(spark, make_card("3", 1, "silent", mcp_servers=old))
    assert row_multiset(
        changes.server_changes(deliveries.union(stale_deliveries), day(5)),
        "mcp_server_id",
        "change_type",
    ) == row_multiset(
        [
            ("same", "UNCHANGED"),
            ("renotated", "CHANGED"),
            ("dropped", "REMOVED"),
            ("added", "NEW"),
        ]
    )


def test_tied_events_have_zero_duration_and_split_status_intervals(spark):
    statuses = [
        ("1", 1, "up"),
        ("2", 2, "down"),
        ("3", 2, "up"),
        ("3", 2, "up"),
        ("4", 3, None),
        ("5", 5, "down"),
    ]
    events = make_df(
        spark,
        GOVERNANCE_FEED,
        [
            make_event(event_id, event_day, status=status)
            for event_id, event_day, status in statuses
        ],
    )
    assert row_multiset(governance.time_in_status(events, day(5))) == row_multiset(
        [
            ("x", "up", 4 * MICROS_PER_DAY, 2, 3 * MICROS_PER_DAY, True),
            ("x", "down", 0, 1, 0, False),
        ]
    )


def test_review_applies_to_deployment_with_same_timestamp(spark):
    rows = [
        make_event(f"deploy-{event_day}", event_day, event_type="Deployment")
        for event_day in (1, 2, 4)
    ]
    reviews = [
        ("review-a", 2, "rejected"),
        ("review-b", 2, " APPROVED"),
        ("review-c", 3, None),
    ]
    rows += [
        make_event(event_id, event_day, event_type="review_completed", status=status)
        for event_id, event_day, status in reviews
    ]
    result = governance.unapproved_deployments(make_df(spark, GOVERNANCE_FEED, rows))
    assert row_multiset(
        result, "governance_event_id", "review_event_id"
    ) == row_multiset([("deploy-1", None), ("deploy-4", "review-c")])


def test_delegates_resolve_within_the_source_system(spark):
    agent_rows = [
        ("n", "a", "A"),
        ("n", "b", "B"),
        ("n", "b", "B2"),
        ("s", "c", "C"),
        ("n", "", "E"),
        (None, "b", "N"),
    ]
    agents = make_df(
        spark,
        "source_system string, agent_id string, agent_internal_id string",
        agent_rows,
    )
    tool_rows = [
        ("A", True, " b ,c,,a"),
        ("B", True, '["a"]'),
        ("B2", None, "a"),
        ("N", True, "b"),
        (None, True, "a"),
    ]
    tools = make_df(
        spark,
        "agent_internal_id string, delegation_possible boolean, allowed_delegates string",
        tool_rows,
    )
    assert row_multiset(delegation.delegation_links(tools, agents)) == row_multiset(
        [("A", "B"), ("A", "B2"), ("B", "A")]
    )


def test_orphan_counts_include_checks_with_no_references(spark):
    data_sources = make_df(
        spark,
        tables.DATA_SOURCES,
        [{"relationship_id": "r", "parent_relationship_id": "r"}],
    )
    counts = integrity.orphan_counts(
        make_df(spark, tables.AGENTS, []),
        {"agent_data_sources": data_sources},
        cards(spark),
    )
    assert row_multiset(counts.drop("table_name")) == row_multiset(
        [
            ("agent_internal_id", 0, 0),
            ("parent_relationship_id", 1, 1),
            ("tools.mcp_server_id", 0, 0),
            ("prompt_templates.mcp_server_id", 0, 0),
        ]
    )


def test_redundant_agents_match_brute_force_comparison(spark):
    folder = data_folder("sf0.1")
    all_pairs_sql = """
        WITH sets AS (
            SELECT agent_internal_id AS agent, list(DISTINCT tool_id) AS tools FROM agent_tools
            WHERE tool_id IS NOT NULL GROUP BY ALL HAVING len(tools) >= 3)
        SELECT a.agent AS one, b.agent AS other, len(list_intersect(a.tools, b.tools)) AS shared,
            len(a.tools) + len(b.tools) - shared AS total, shared / total
        FROM sets AS a JOIN sets AS b ON a.agent < b.agent WHERE shared * 5 >= total * 4"""
    assert row_multiset(queries.redundant_agents(spark, folder)) == row_multiset(
        run_sql(all_pairs_sql, folder)
    )


def test_approx_distinct_counts_are_within_five_percent(spark):
    folder = data_folder("sf0.1")
    exact_counts_sql = """
        WITH dated AS (SELECT *, event_ts::DATE AS day FROM governance_feed WHERE event_ts IS NOT NULL)
        SELECT g.day, g.event_type, count(DISTINCT agent_internal_id), count(DISTINCT actor_name)
        FROM (SELECT DISTINCT day, event_type FROM dated) AS g
        JOIN dated AS e ON e.event_type IS NOT DISTINCT FROM g.event_type AND e.day BETWEEN g.day - 6 AND g.day
        GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2:] for row in row_multiset(run_sql(exact_counts_sql, folder))
    }
    estimates = {
        row[:2]: row[2:]
        for row in row_multiset(queries.approx_active_agents(spark, folder))
    }
    assert estimates.keys() == exact_counts.keys()
    for group, counts in exact_counts.items():
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(estimates[group], counts)
        )


def test_quantiles_are_observed_scores_within_one_percent_rank_error(spark):
    folder = data_folder("sf0.1")
    all_scores_sql = """
        SELECT source_system, date_trunc('month', assessment_ts)::DATE, name, list(score)
        FROM (
            SELECT * FROM assessment_feed
            QUALIFY row_number() OVER (PARTITION BY risk_assessment_id ORDER BY ingested_at DESC, ingest_id DESC) = 1
        ) UNPIVOT (score FOR name IN (blended_risk_score, aivss_score, regulatory_risk_score)) GROUP BY ALL"""
    scores_by_group = {
        row[:3]: row[3] for row in row_multiset(run_sql(all_scores_sql, folder))
    }
    for row in row_multiset(queries.risk_score_quantiles(spark, folder)):
        scores = scores_by_group[row[:3]]
        for probability, value in zip((0.5, 0.9, 0.99), row[-3:]):
            assert value in scores
            assert (
                sum(score < value for score in scores) / len(scores)
                <= probability + 0.01
            )
            assert (
                sum(score <= value for score in scores) / len(scores)
                >= probability - 0.01
            )
