"""Ingest all delivered cards, valid or not, into the raw layer and maintain the ingestion audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
)

from govlake import __version__
from govlake.model.support import WITHDRAWN_CARDS
from govlake.model.tables import INGESTION_LOG, RAW_CARDS
from govlake.operators.frames import union_all
from govlake.operators.joins import semi_join
from govlake.sources.card_files import read_card_files, read_card_lines
from govlake.sources.cards import validate_cards
from govlake.sources.lake import Lake, collect_partition_days
from govlake.sources.scratch import Scratch

RUN_KEY = ("ingestion_run_id", "source_system")


def _append_new_cards(lake: Lake, deliveries: DataFrame) -> None:
    existing_ids = union_all(
        lake.stored_keys(table, deliveries, ["ingest_id"])
        for table in (RAW_CARDS, WITHDRAWN_CARDS)
    )
    lake.append(
        RAW_CARDS,
        validate_cards(deliveries.join(existing_ids, "ingest_id", "left_anti")),
    )


def ingest_raw_cards(lake: Lake, deliveries: DataFrame) -> None:
    """Validate and store deliveries not yet ingested. Invalid cards are stored with their error message."""
    lake.land(
        RAW_CARDS,
        deliveries,
        ["ingest_id"],
        barred=[WITHDRAWN_CARDS],
        complete=validate_cards,
    )


def land_card_files(lake: Lake, folder: str, run_id: str) -> None:
    """Ingest a landing folder with one card per file."""
    _append_new_cards(lake, read_card_files(lake.spark, folder, run_id))


def land_card_lines(lake: Lake, folder: str, run_id: str) -> None:
    """Ingest a landing folder of JSON Lines files with one card per line."""
    _append_new_cards(lake, read_card_lines(lake.spark, folder, run_id))


def summarize_runs(
    raw_cards: DataFrame, job_name: str, job_version: str = __version__
) -> DataFrame:
    """Build one ingestion log row per run and source system. Expects validated, deduplicated cards."""
    return (
        raw_cards.groupBy(*RUN_KEY)
        .agg(
            count_distinct("source_file_path").alias("file_count"),
            count("*").alias("record_count"),
            count("load_error_message").alias("failure_count"),
            F.min("ingested_at").alias("started_at"),
            F.max("ingested_at").alias("completed_at"),
            sort_array(collect_set("load_error_message")).alias("reasons"),
        )
        .withColumns(
            {
                "pipeline_name": lit(job_name),
                "pipeline_version": lit(job_version),
                "success_count": expr("record_count - failure_count"),
                "status": expr(
                    "CASE failure_count WHEN 0 THEN 'SUCCESS' WHEN record_count THEN 'FAILED' ELSE 'PARTIAL' END"
                ),
                "error_summary": expr("nullif(array_join(reasons, ','), '')"),
                "created_at": col("completed_at"),
            }
        )
        .select(*INGESTION_LOG.columns)
    )


def log_runs(lake: Lake, raw_cards: DataFrame, job_name: str) -> None:
    """Upsert the ingestion log rows for the runs in `raw_cards`, which must contain every card of those runs."""
    with Scratch(lake.spark) as scratch:
        summary = scratch.keep(summarize_runs(raw_cards, job_name))
        lake.replace(INGESTION_LOG, summary, summary.select(*RUN_KEY))


def log_runs_from_raw(lake: Lake, deliveries: DataFrame, job_name: str) -> None:
    """Log the deliveries' runs from the raw layer, including cards that earlier batches ingested for those runs.

    Reads only the deliveries' daily partitions and those in the date range of the runs' existing log rows.
    """
    run_ids = deliveries.select("ingestion_run_id").distinct()
    days = collect_partition_days(RAW_CARDS, deliveries)
    existing_logs = semi_join(lake.read(INGESTION_LOG), run_ids)
    time_bounds = existing_logs.selectExpr(
        "explode(array(started_at, completed_at)) AS ingested_at"
    )
    if logged_days := collect_partition_days(RAW_CARDS, time_bounds):
        days |= {
            day
            for day in lake.stored_days(RAW_CARDS)
            if min(logged_days) <= day <= max(logged_days)
        }
    log_runs(lake, semi_join(lake.read(RAW_CARDS, days), run_ids), job_name)
