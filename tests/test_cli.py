import json

from govlake.cli import main
from govlake.model import support, tables
from govlake.model.feeds import ASSESSMENT_FEED, CARD_DELIVERIES, GOVERNANCE_FEED
from govlake.queries import discover_queries
from tests.building import make_card, make_event, write_parquet
from tests.comparing import row_multiset, data_folder


def test_commands_load_landing_folder_into_curated_layer(spark, lake, tmp_path):
    def run_cli(*args):
        main([*args, "--root", lake.root.uri, "--prefix", "stepwise_"])

    (tmp_path / "drop/north").mkdir(parents=True)
    for agent_id, status in (("stays", "approved"), ("leaves", "retired")):
        card = {
            "agent_id": agent_id,
            "identification": {"governance_status": status},
            "tools": [{"tool_id": "t"}],
        }
        (tmp_path / f"drop/north/{agent_id}.json").write_text(json.dumps(card))

    run_cli("land-files", "--drop", str(tmp_path / "drop"), "--run-id", "manual")
    run_cli("normalize", "--first-day", "2000-01-01", "--last-day", "2999-12-31")
    run_cli("erase-retired")
    run_cli("publish", "--snapshot-ts", "2025-04-01")
    assert row_multiset(
        spark.table("stepwise_catalog_raw.ingestion_log"), "record_count", "status"
    ) == row_multiset([(2, "SUCCESS")])
    profiles_df = spark.table("stepwise_catalog_curated.agent_360").filter(
        "p_day = '2025-04-01'"
    )
    assert row_multiset(profiles_df, "agent_id", "tool_count") == row_multiset(
        [("stays", 1)]
    )


def test_backfill_runs_on_imported_and_streamed_data(lake, tmp_path):
    def run_cli(*args):
        main([*args, "--root", lake.root.uri, "--prefix", "imported_"])

    input_args = ("--inputs", data_folder("sf0.001"))
    run_cli("import", *input_args)
    run_cli(
        "stream", "latest-risk", *input_args, "--checkpoint", str(tmp_path / "progress")
    )
    run_cli("backfill", "--first-day", "2025-02-27", "--last-day", "2025-02-28")
    assert lake.stored_days(support.RISK_SNAPSHOTS) == {"2025-02-27", "2025-02-28"}


def test_lists_queries_and_writes_query_output(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_queries()
    )
    main(
        [
            "query",
            "model_usage",
            "--inputs",
            data_folder("sf0.001"),
            "--output",
            str(tmp_path / "usage"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "usage")).isEmpty()


def test_streams_and_reports_are_consistent_with_refreshed_lake(spark, lake, tmp_path):
    def run_cli(*args):
        main([*map(str, args), "--root", lake.root.uri, "--prefix", "refreshed_"])

    def run_report(name):
        main(["query", name, "--root", lake.root.uri, "--output", str(tmp_path / name)])
        return spark.read.parquet(str(tmp_path / name))

    # The URL and its password are synthetic.
    server = {
        "identifier": "s",
        "name": "S",
        "url": "https://u:p@host.invalid/x",
        "resources": [{"identifier": "r"}],
    }
    regulations = [
        {"name": "act", "requirement": "one"},
        {"name": "act", "requirement": "two"},
    ]
    unguarded_sections = {
        "tools": [
            {
                "tool_id": "t",
                "mcp_server_id": "s",
                "input_schema_json_text": {"properties": {"q": {}}},
            }
        ],
        "prompt_templates": [
            {"identifier": "p", "arguments": [{"name": "topic", "required": True}]}
        ],
        "knowledge_sources": [{"identifier": "k", "is_sensitive": True}],
    }
    guarded_sections = {
        "guardrails": [{"name": "g"}],
        "controls": [{"identifier": "c"}],
    }
    guarded_sections["data_sources"] = [{"relationship_id": "f", "contains_pii": True}]
    cards = [
        make_card(
            "1", 1, mcp_servers=[server], regulations=regulations, **unguarded_sections
        )
    ]
    cards.append(make_card("2", 1, "b", regulations=regulations, **guarded_sections))
    agent_key = {"source_system": "north", "agent_id": "a"}
    write_parquet(tmp_path / "batch/card_deliveries.parquet", CARD_DELIVERIES, cards)
    write_parquet(tmp_path / "batch/assessment_feed.parquet", ASSESSMENT_FEED, [])
    write_parquet(
        tmp_path / "batch/governance_feed.parquet",
        GOVERNANCE_FEED,
        [make_event("1", 2, status="approved", **agent_key)],
    )
    write_parquet(
        tmp_path / "later/governance_feed.parquet",
        GOVERNANCE_FEED,
        [make_event("2", 3, status="suspended", **agent_key)],
    )

    run_cli("refresh", "--inputs", tmp_path / "batch", "--snapshot-ts", "2025-04-01")
    run_cli(
        "stream",
        "append-events",
        "--inputs",
        tmp_path / "later",
        "--checkpoint",
        tmp_path / "progress",
    )
    run_cli("publish", "--snapshot-ts", "2025-04-01")
    assert row_multiset(
        lake.read(tables.AGENT_360), "agent_id", "latest_event_status"
    ) == row_multiset([("a", "suspended"), ("b", None)])

    assert row_multiset(run_report("lake_posture_report")) == row_multiset(
        [
            ("north", "a", 0, 1, 0, 0, 0, 0, 1, 1, 1, 1, 1),
            ("north", "b", 1, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0),
        ]
    )
    assert row_multiset(run_report("unguarded_sensitive_agents")) == row_multiset(
        [("north", "a", None, False, False, False, True)]
    )
    assert row_multiset(run_report("compliance_coverage")) == row_multiset(
        [("act", None, 2, 1, 2, 0.5)]
    )
    assert row_multiset(run_report("mcp_capabilities")) == row_multiset(
        [("north", "a", "s", "S", 1, 0, 1)]
    )
    assert row_multiset(run_report("endpoint_inventory")) == row_multiset(
        [("server", "https", "host.invalid", 1, 1)]
    )
    assert row_multiset(run_report("prompt_arguments")) == row_multiset(
        [("north", "a", "p", 1, "topic", None, True, None)]
    )
    assert row_multiset(
        run_report("tool_parameters"), "tool_id", "parameter_name"
    ) == row_multiset([("t", "q")])
