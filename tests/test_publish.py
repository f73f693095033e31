from decimal import Decimal

import pytest

from govlake import facts
from govlake.model import tables
from govlake.model.feeds import ASSESSMENT_FEED, CARD_DELIVERIES, GOVERNANCE_FEED
from govlake.model.sections import USE_CASE_ROLLUPS
from govlake.model.support import RISK_SNAPSHOTS
from govlake.plans import feeds, publish
from govlake.plans.catalog import Catalog
from govlake.plans.refresh import refresh
from govlake.reports.inventory import snapshot_diff
from govlake.sources.lake import Lake
from tests.building import (
    SimulatedCrash,
    make_card,
    day,
    make_delivery,
    make_event,
    make_df,
    make_revision,
    stopping_at,
)
from tests.comparing import row_multiset


def test_late_arriving_revision_splits_assessment_version(spark, lake):
    def load_revisions(*revisions):
        feeds.load_assessments(lake, make_df(spark, ASSESSMENT_FEED, revisions))
        return lake.read(tables.RISK_ASSESSMENTS)

    equivalent_revision = make_revision(
        "3", 3, "r", "x", aivss_score=Decimal(2), blended_risk_score=Decimal(2)
    )
    assert (
        load_revisions(
            make_revision("1", 1, "r", "x", aivss_score=Decimal(2)), equivalent_revision
        ).count()
        == 1
    )
    for _ in range(2):
        versions_df = load_revisions(
            make_revision("2", 2, "r", "x", aivss_score=Decimal(8))
        )
        assert row_multiset(
            versions_df, "blended_risk_class", "valid_from_ts", "valid_to_ts"
        ) == row_multiset(
            [("LOW", day(1), day(2)), ("HIGH", day(2), day(3)), ("LOW", day(3), None)]
        )
    assert len(row_multiset(versions_df, "record_hash")) == 2


def test_unscored_latest_assessment_supersedes_older_scores(spark):
    revisions = [
        make_revision("1", 1, "old", "x", assessment_ts=day(1), aivss_score=Decimal(9)),
        make_revision("2", 2, "draft", "x", assessment_ts=day(2)),
        make_revision("3", 3, "undated", "x", aivss_score=Decimal(5)),
    ]
    latest_df = facts.get_latest_risk(make_df(spark, ASSESSMENT_FEED, revisions))
    assert row_multiset(
        latest_df, "risk_assessment_id", "risk_score", "risk_class"
    ) == row_multiset([("draft", None, None)])


def test_snapshot_overwrites_only_its_own_partition(spark, lake):
    def publish_agents(day_num, **agent_names):
        rows = [
            {"agent_internal_id": agent, "agent_name": name, "is_current": True}
            for agent, name in agent_names.items()
        ]
        lake.replace(tables.AGENTS, make_df(spark, tables.AGENTS, rows))
        return publish.publish_snapshot(
            lake, publish.CoreInputs.of_lake(lake), tables.AGENT_360, day(day_num)
        )

    previous_df = publish_agents(6, x="first", y="leaves")
    publish_agents(7, x="draft")
    current_df = publish_agents(7.5, x="second")
    assert lake.read(tables.AGENT_360).count() == 3
    assert row_multiset(
        current_df, "tool_count", "contains_pii", "latest_risk_score"
    ) == row_multiset([(0, False, None)])
    assert row_multiset(snapshot_diff(previous_df, current_df)) == row_multiset(
        [("x", "CHANGED", ["agent_name"]), ("y", "REMOVED", [])]
    )
    assert publish_agents(7).isEmpty()


def test_backfilled_snapshots_are_point_in_time_correct(spark, lake):
    agents_df = make_df(
        spark,
        tables.AGENTS,
        [{"agent_internal_id": name, "valid_from_ts": day(1)} for name in "xy"],
    )
    revisions = [
        make_revision("1", 1, "early", "x", assessment_ts=day(0)),
        make_revision("2", 1.5, "moves", "x", assessment_ts=day(1)),
        make_revision("3", 3, "moves", "y", assessment_ts=day(1)),
    ]
    for first_day, last_day in ((1, 2), (2, 3)):
        revisions_df = make_df(spark, ASSESSMENT_FEED, revisions)
        publish.backfill_risk_snapshots(
            lake, agents_df, revisions_df, day(first_day).date(), day(last_day).date()
        )
    assert row_multiset(
        lake.read(RISK_SNAPSHOTS),
        "snapshot_ts",
        "agent_internal_id",
        "risk_assessment_id",
    ) == row_multiset(
        [
            (day(1), "x", "early"),
            (day(2), "x", "moves"),
            (day(3), "x", "early"),
            (day(3), "y", "moves"),
        ]
    )


def test_use_case_risk_rollup_updates_existing_rows(spark, lake):
    links = [("u", "x"), ("u", "x"), ("u", "y"), ("u", "unscored"), (None, "x")]
    lake.append(
        tables.AI_USE_CASES,
        make_df(spark, "identifier string, agent_internal_id string", links),
    )
    scores = [("x", Decimal("7.00")), ("y", Decimal("1.01"))]
    publish.publish_use_case_risk(
        lake,
        make_df(spark, "agent_internal_id string, risk_score decimal(10,2)", scores),
    )
    expected_rollup = (3, Decimal("7.00"), "HIGH", Decimal("4.01"))
    assert row_multiset(
        lake.read(tables.AI_USE_CASES), *USE_CASE_ROLLUPS
    ) == row_multiset([expected_rollup] * 4 + [(None,) * 4])


def test_restarted_refresh_matches_uninterrupted_run(
    spark, lake, tmp_path, monkeypatch
):
    natural_key = {"source_system": "north", "agent_id": "a"}
    populated_card = make_card(
        "2", 2, tools=[{"tool_id": "t"}], ai_use_cases=[{"identifier": "u"}]
    )
    inputs = (
        make_df(
            spark,
            CARD_DELIVERIES,
            [make_card("1", 1), populated_card, make_delivery("3", 2, None)],
        ),
        make_df(
            spark,
            ASSESSMENT_FEED,
            [
                make_revision(
                    "1", 1, "r", "foreign id", aivss_score=Decimal(8), **natural_key
                )
            ],
        ),
        make_df(
            spark,
            GOVERNANCE_FEED,
            [make_event("e", 1, None, status="open", **natural_key)],
        ),
    )
    baseline_lake = Lake(spark, str(tmp_path / "undisturbed"))
    refresh(Catalog(baseline_lake, "undisturbed_"), *inputs, day(9))

    failing_tables = (tables.INGESTION_LOG, tables.TOOLS, tables.RISK_ASSESSMENTS)
    with stopping_at(
        monkeypatch, Lake, "append", lambda _, table, df: table in failing_tables
    ), pytest.raises(SimulatedCrash):
        refresh(Catalog(lake, "restarted_"), *inputs, day(9))
    refresh(Catalog(Lake(spark, lake.root.uri), "restarted_"), *inputs, day(9))

    for table in tables.PUBLISHED_TABLES:
        assert row_multiset(lake.read(table)) == row_multiset(
            baseline_lake.read(table)
        ), table.name
    agent_360_df = spark.table("restarted_catalog_curated.agent_360")
    assert row_multiset(
        agent_360_df, "tool_count", "latest_risk_class", "latest_event_status"
    ) == row_multiset([(1, "HIGH", "open")])
