"""Test streaming jobs with multiple micro-batches, duplicates, late records and checkpoint restarts."""

from collections import Counter
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from govlake.model import sections, support, tables
from govlake.model.feeds import ASSESSMENT_FEED, CARD_DELIVERIES, GOVERNANCE_FEED
from govlake.sources.dataset import read_stream
from govlake.sources.lake import Lake
from govlake.streaming import jobs
from tests.building import (
    make_card,
    day,
    make_delivery,
    make_event,
    make_df,
    make_revision,
    stopping_at,
    write_parquet,
)
from tests.comparing import row_multiset


@pytest.fixture
def run(spark, lake, tmp_path):
    """Return a runner that writes one input file per batch, then processes all available data from the checkpoint."""
    file_counter = count()

    def run_job(job, feed, *batches, **options):
        for rows in batches:
            write_parquet(
                tmp_path / "inbox" / f"{next(file_counter)}.parquet", feed, rows
            )
        stream = read_stream(spark, feed, str(tmp_path / "inbox"), files_per_batch=1)
        jobs.run_available_now(
            job(lake, stream, **options), str(tmp_path / "checkpoint")
        )

    return run_job


def test_backlog_is_fully_processed_in_bounded_batches(spark, tmp_path, monkeypatch):
    input_dir, batch_sizes = tmp_path / "inbox", []
    for i in range(5):
        write_parquet(
            input_dir / f"{i}.parquet", GOVERNANCE_FEED, [make_event(str(i), 1)]
        )
    max_batch_bytes = 2 * max(path.stat().st_size for path in input_dir.iterdir())
    monkeypatch.setattr("govlake.sources.dataset.BYTES_PER_BATCH", max_batch_bytes)
    writer = read_stream(spark, GOVERNANCE_FEED, str(input_dir)).writeStream
    jobs.run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count())),
        str(tmp_path / "checkpoint"),
    )
    assert batch_sizes == [2, 2, 1]


def test_cards_are_ingested_exactly_once_and_every_batch_is_logged(
    lake, run, monkeypatch
):
    first = make_card("1", 5)
    malformed = make_delivery("2", 6, "{", "south")
    late = make_card("3", 1)
    with stopping_at(monkeypatch, Lake, "replace"), pytest.raises(
        StreamingQueryException
    ):
        run(jobs.land_cards, CARD_DELIVERIES, [first, first, malformed])
    run(jobs.land_cards, CARD_DELIVERIES, [first, late])

    raw_df = lake.read(tables.RAW_CARDS)
    log_df = lake.read(tables.INGESTION_LOG)
    assert row_multiset(raw_df, "ingest_id") == row_multiset([("1",), ("2",), ("3",)])
    counts_per_run = raw_df.groupBy("ingestion_run_id", "source_system").count()
    assert row_multiset(
        log_df, "ingestion_run_id", "source_system", "record_count"
    ) == row_multiset(counts_per_run)
    assert (
        len(
            row_multiset(
                log_df.filter("ingestion_run_id RLIKE '^stream-[0-9a-f-]{36}-[01]$'"),
                "ingestion_run_id",
            )
        )
        == 2
    )


def test_history_has_one_current_row_after_each_batch(lake, run):
    for ingest_day, name, expected_versions in (
        (1, "A", "A"),
        (3, "A", "A"),
        (2, "B", "ABA"),
        (2, "B", "ABA"),
    ):
        run(
            jobs.load_cards,
            CARD_DELIVERIES,
            [make_card(str(ingest_day), ingest_day, agent_name=name)],
            parts=[sections.HEADER],
        )
        history = lake.read(tables.AGENTS).orderBy("valid_from_ts").collect()
        assert "".join(row.agent_name for row in history) == expected_versions
        assert [row.is_current for row in history] == [False] * (
            len(expected_versions) - 1
        ) + [True]


def test_events_are_appended_exactly_once(lake, run):
    recent = make_event("1", 80)
    undated = make_event("2", None, None)
    late = make_event("3", 1)
    run(jobs.append_events, GOVERNANCE_FEED, [recent, undated, recent], [undated])
    run(jobs.append_events, GOVERNANCE_FEED, [late, recent])
    assert row_multiset(
        lake.read(tables.GOVERNANCE_EVENTS), "governance_event_id"
    ) == row_multiset([("1",), ("2",), ("3",)])


@pytest.mark.parametrize("length, slide", [(24, 6), (60, 12)])
def test_late_events_are_counted_once_per_event_time_window(
    lake, run, monkeypatch, length, slide
):
    window_options = {
        "length": timedelta(hours=length),
        "slide": timedelta(hours=slide),
    }
    event_days = [40, 40.3, 41.99, 1.5, 39.9, 43]
    events = [make_event(str(i), event_day) for i, event_day in enumerate(event_days)]
    run(
        jobs.count_events,
        GOVERNANCE_FEED,
        events[:3],
        [make_event("undated", None)],
        **window_options,
    )
    with stopping_at(monkeypatch, Lake, "replace_days"), pytest.raises(
        StreamingQueryException
    ):
        run(jobs.count_events, GOVERNANCE_FEED, events[2:4], **window_options)
    run(jobs.count_events, GOVERNANCE_FEED, events[4:5], events[5:], **window_options)

    window_starts = [day(-4) + step * window_options["slide"] for step in range(250)]
    expected = Counter(
        start
        for start in window_starts
        for event_day in event_days
        if start <= day(event_day) < start + window_options["length"]
    )
    assert sum(expected.values()) == len(event_days) * length // slide
    assert row_multiset(
        lake.read(support.EVENT_COUNTS), "window_start", "event_count"
    ) == row_multiset(expected.items())


def test_latest_risk_falls_back_when_assessment_is_reassigned(lake, run, monkeypatch):
    def process_revisions(*revisions):
        run(jobs.track_latest_risk, ASSESSMENT_FEED, revisions)
        return row_multiset(
            lake.read(support.LATEST_RISK), "agent_internal_id", "risk_assessment_id"
        )

    assert process_revisions(
        make_revision("1", 1, "r1", "x"), make_revision("2", 2, "r2", "x")
    ) == row_multiset([("x", "r2")])
    with stopping_at(monkeypatch, Lake, "replace"), pytest.raises(
        StreamingQueryException
    ):
        process_revisions(make_revision("3", 5, "r2", "y"))
    assert process_revisions(make_revision("4", 3, "r2", "z")) == row_multiset(
        [("x", "r1"), ("y", "r2")]
    )
    assert process_revisions(make_revision("5", 6, "r1", None)) == row_multiset(
        [("y", "r2")]
    )


def test_open_incident_on_sensitive_agent_alerts_once(spark, lake, run):
    inventory = {
        "data_sources": make_df(
            spark,
            tables.DATA_SOURCES,
            [{"agent_internal_id": "x", "contains_phi": True}],
        ),
        "identifications": make_df(
            spark,
            tables.IDENTIFICATIONS,
            [{"agent_internal_id": "x", "owner": "clinic", "is_current": True}],
        ),
    }
    open_incident = {"event_type": " Incident", "status": "OPEN "}
    alerting_events = [
        make_event("1", 9, **open_incident),
        make_event("2", None, **open_incident),
    ]
    ignored_events = [
        make_event("3", 9, "harmless", **open_incident),
        make_event("4", 9, event_type="incident", status="closed"),
    ]
    run(
        jobs.alert_on_incidents,
        GOVERNANCE_FEED,
        alerting_events[:1] + ignored_events,
        **inventory,
    )
    run(
        jobs.alert_on_incidents,
        GOVERNANCE_FEED,
        alerting_events,
        alerting_events,
        **inventory,
    )
    alerts = row_multiset(
        lake.read(support.INCIDENT_ALERTS),
        "governance_event_id",
        "contains_pii",
        "contains_phi",
        "owner",
    )
    assert alerts == row_multiset(
        [("1", False, True, "clinic"), ("2", False, True, "clinic")]
    )
