"""Run the jobs and queries from a shell or a scheduler. A failed job exits with a non-zero status."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from govlake.model import support, tables
from govlake.model.feeds import (
    ASSESSMENT_FEED,
    CARD_DELIVERIES,
    EXPORTED_TABLES,
    GOVERNANCE_FEED,
)
from govlake.plans import (
    compaction,
    export,
    feeds,
    ingest,
    maintenance,
    migrate,
    normalize,
    publish,
    repair,
    revert,
)
from govlake.plans.catalog import Catalog
from govlake.plans.refresh import refresh
from govlake.queries import discover_queries
from govlake.reports.stored import run_report
from govlake.session import build_session
from govlake.sources.card_files import read_card_files
from govlake.sources.dataset import Dataset, read_inputs
from govlake.sources.lake import TARGET_FILE_BYTES, Lake, LakeReader
from govlake.streaming import jobs as streams

Options = argparse.Namespace

_STREAM_JOBS = {
    "land-cards": (CARD_DELIVERIES, streams.land_cards, ()),
    "load-cards": (CARD_DELIVERIES, streams.load_cards, ()),
    "append-events": (GOVERNANCE_FEED, streams.append_identified_events, ()),
    "count-events": (GOVERNANCE_FEED, streams.count_events, ()),
    "latest-risk": (ASSESSMENT_FEED, streams.track_latest_risk, ()),
    "incident-alerts": (
        GOVERNANCE_FEED,
        streams.alert_on_incidents,
        (tables.DATA_SOURCES, tables.IDENTIFICATIONS),
    ),
}

_ARGUMENTS = {
    "--root": {"required": True, "help": "storage root of the lake"},
    "--prefix": {
        "default": "",
        "help": "put this in front of the three namespace names",
    },
    "--catalog": {
        "help": "Spark catalog that holds the namespaces; by default the current one"
    },
    "--inputs": {
        "required": True,
        "help": "folder that holds each input as <name>.parquet",
    },
    "--snapshot-ts": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time; UTC unless it has a zone",
    },
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat},
    "--drop": {
        "required": True,
        "help": "folder with one subfolder of card files per source system",
    },
    "--run-id": {"required": True, "help": "name of this run in the ingestion log"},
    "--lines": {"action": "store_true", "help": "the files hold one card per line"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--files-per-batch": {"type": int, "help": "most feed files in one batch"},
    "--follow": {
        "action": "store_true",
        "help": "keep running instead of stopping when caught up",
    },
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing its first rows"
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size that merged files aim for",
    },
    "--source-system": {
        "required": True,
        "help": "the platform whose deliveries are withdrawn",
    },
    "--start": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first instant; UTC unless it has a zone",
    },
    "--end": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first instant after the period",
    },
    "--folder": {
        "required": True,
        "help": "folder that holds the editions of the export",
    },
    "job": {"choices": list(_STREAM_JOBS)},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
}


def _get_spark_session(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.local)


def _build_catalog(options: Options) -> Catalog:
    return Catalog(
        Lake(_get_spark_session(options), options.root),
        options.prefix,
        catalog_name=options.catalog,
    )


def _run_install(options: Options) -> Lake:
    """Create any missing namespaces and tables."""
    catalog = _build_catalog(options)
    catalog.install()
    return catalog.lake


def _run_import(options: Options) -> None:
    """Sync the nine inventory tables from an export and verify the copy."""
    inputs = Dataset(_get_spark_session(options), options.inputs)
    migrate.migrate(
        {table: inputs.read(table) for table in EXPORTED_TABLES},
        _build_catalog(options),
    )


def _run_refresh(options: Options) -> None:
    """Load a batch of the three feeds into all layers and publish the snapshots."""
    batch = read_inputs(
        _get_spark_session(options),
        options.inputs,
        CARD_DELIVERIES,
        ASSESSMENT_FEED,
        GOVERNANCE_FEED,
    )
    refresh(_build_catalog(options), *batch, options.snapshot_ts)


def _run_land(options: Options) -> None:
    """Ingest a batch of card deliveries into the raw layer and log the runs."""
    lake = _run_install(options)
    deliveries = Dataset(lake.spark, options.inputs).read(CARD_DELIVERIES)
    ingest.ingest_raw_cards(lake, deliveries)
    ingest.log_runs_from_raw(lake, deliveries, "land")


def _run_land_files(options: Options) -> None:
    """Ingest card files from a drop folder into the raw layer and log the run."""
    lake = _run_install(options)
    ingest_fn = ingest.land_card_lines if options.lines else ingest.land_card_files
    ingest_fn(lake, options.drop, options.run_id)
    ingest.log_runs_from_raw(
        lake, read_card_files(lake.spark, options.drop, options.run_id), "land-files"
    )


def _run_normalize(options: Options) -> None:
    """Load raw cards from an ingestion date range into the core tables."""
    lake = _run_install(options)
    days = [
        day
        for day in lake.stored_days(tables.RAW_CARDS)
        if str(options.first_day) <= day <= str(options.last_day)
    ]
    normalize.load_cards(
        lake, lake.read(tables.RAW_CARDS, days).filter("load_status = 'LOADED'")
    )


def _publish(options: Options) -> None:
    """Publish both snapshots and the use-case roll-ups from the core tables."""
    publish.publish_all(_run_install(options), options.snapshot_ts)


def _run_backfill(options: Options) -> None:
    """Backfill the daily risk snapshots for a date range."""
    lake = _run_install(options)
    history = lake.read(tables.AGENTS), feeds.read_stored_revisions(lake)
    publish.backfill_risk_snapshots(lake, *history, options.first_day, options.last_day)


def _run_erase_retired(options: Options) -> None:
    """Delete retired agents from the inventory tables."""
    maintenance.erase_retired_agents(_run_install(options)).show(
        len(maintenance.INVENTORY_TABLES), truncate=False
    )


def _run_compact(options: Options) -> None:
    """Compact the small files produced by frequent loads."""
    compaction.compact(
        _run_install(options),
        (*tables.PUBLISHED_TABLES, *support.ALL),
        options.target_bytes,
    )


def _run_repair(options: Options) -> None:
    """Quarantine duplicate, orphaned, missing-key and superseded inventory rows, and repair the version histories."""
    repair.repair_tables(_run_install(options)).show(truncate=False)


def _run_revert(options: Options) -> None:
    """Roll back one source system's cards for a time range and restore the core tables."""
    revert.revert_load(
        _run_install(options), options.source_system, options.start, options.end
    )


def _run_export(options: Options) -> None:
    """Export the current agents' cards as JSON Lines and print the output path."""
    lake = LakeReader(_get_spark_session(options), options.root)
    export.export_cards(
        {table: lake.read(table) for table in EXPORTED_TABLES}, options.folder
    )
    print(export.get_current_export_path(lake.spark, options.folder))


def _run_stream(options: Options) -> None:
    """Process new feed files with a streaming job."""
    lake = _run_install(options)
    feed, job, lookup_tables = _STREAM_JOBS[options.job]
    stream_df = Dataset(lake.spark, options.inputs).stream(
        feed, options.files_per_batch
    )
    writer = job(lake, stream_df, *map(lake.read, lookup_tables))
    if options.follow:
        streams.start(writer, options.checkpoint).awaitTermination()
    else:
        streams.run_available_now(writer, options.checkpoint)


def _run_query(options: Options) -> None:
    """Run a built-in query on an input directory, or a posture report on a lake."""
    if options.root:
        result = run_report(_get_spark_session(options), options.root, options.name)
    else:
        result = discover_queries()[options.name](
            _get_spark_session(options), options.inputs
        )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(options: Options) -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="govlake", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with settings to suit it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Options], object],
        *arguments: str,
        one_of: Sequence[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for argument in one_of:
                exclusive_group.add_argument(
                    argument, help=_ARGUMENTS[argument]["help"]
                )

    lake_args = ("--root", "--prefix", "--catalog")
    add_command("install", _run_install, *lake_args)
    add_command("import", _run_import, *lake_args, "--inputs")
    add_command("refresh", _run_refresh, *lake_args, "--inputs", "--snapshot-ts")
    add_command("land", _run_land, *lake_args, "--inputs")
    add_command(
        "land-files", _run_land_files, *lake_args, "--drop", "--run-id", "--lines"
    )
    add_command("normalize", _run_normalize, *lake_args, "--first-day", "--last-day")
    add_command("publish", _publish, *lake_args, "--snapshot-ts")
    add_command("backfill", _run_backfill, *lake_args, "--first-day", "--last-day")
    add_command("erase-retired", _run_erase_retired, *lake_args)
    add_command("compact", _run_compact, *lake_args, "--target-bytes")
    add_command("repair", _run_repair, *lake_args)
    add_command(
        "revert", _run_revert, *lake_args, "--source-system", "--start", "--end"
    )
    add_command("export", _run_export, "--root", "--folder")
    add_command(
        "stream",
        _run_stream,
        "job",
        *lake_args,
        "--inputs",
        "--checkpoint",
        "--files-per-batch",
        "--follow",
    )
    add_command("query", _run_query, "name", "--output", one_of=("--inputs", "--root"))
    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(options)
