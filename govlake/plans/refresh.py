"""Run the end-to-end pipeline, from the three feeds to the curated snapshots."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.identity import get_externally_issued_ids, with_internal_ids
from govlake.model import tables
from govlake.plans.catalog import Catalog
from govlake.plans.feeds import append_events, load_assessments
from govlake.plans.ingest import ingest_raw_cards, log_runs_from_raw
from govlake.plans.normalize import load_cards
from govlake.plans.publish import publish_all
from govlake.session import run_concurrently
from govlake.sources.scratch import Scratch


def refresh(
    catalog: Catalog,
    deliveries: DataFrame,
    assessments: DataFrame,
    events: DataFrame,
    snapshot_ts: datetime,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> None:
    """Install missing tables, load the raw and core layers from a batch of each feed, and publish the snapshots.

    Agents are identified by source system and agent id in all three feeds. Every step is idempotent, so an
    interrupted run can be resumed by rerunning the same batch.
    """
    lake, spark = catalog.lake, catalog.lake.spark
    catalog.install()

    def ingest_and_log() -> None:
        ingest_raw_cards(lake, deliveries)
        log_runs_from_raw(lake, deliveries, "refresh")

    with Scratch(spark) as scratch:
        # The card load rewrites `agents` while the other feeds are loading, so they look up ids in a materialized copy.
        id_registry = scratch.keep(get_externally_issued_ids(lake.read(tables.AGENTS)))
        run_concurrently(
            spark,
            [
                partial(load_cards, lake, deliveries, policy=policy),
                ingest_and_log,
                partial(load_assessments, lake, assessments, policy, id_registry),
                partial(append_events, lake, with_internal_ids(events, id_registry)),
            ],
        )
    publish_all(lake, snapshot_ts, policy)
