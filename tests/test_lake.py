from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from govlake.model.tables import define_table
from govlake.sources.lake import UNDATED, Lake, LakeReader
from govlake.sources.scratch import Scratch, get_checkpoint_dir
from tests.building import SimulatedCrash, day, make_df, stopping_at, write_parquet
from tests.comparing import row_multiset

NOTES = define_table("core", "notes", "key text created_ts")
FLAT_NOTES = define_table("core", "flat_notes", "key text created_ts", day_of=None)
TICK = timedelta(microseconds=1)
STORED_ROWS = [
    ("a", "old", day(1)),
    ("b", "old", day(2)),
    ("b", "old", day(2)),
    ("a", "old", None),
    (None, "old", day(3)),
]


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def files(lake, table=NOTES) -> set:
    return set(local(lake.location(table)).rglob("*.parquet"))


def keys(spark, *values):
    return make_df(spark, "key string", [(value,) for value in values])


def test_append_writes_snappy_parquet_partitioned_by_utc_day(spark, lake):
    rows = [("a", "", day(2) - TICK), ("b", None, day(2)), ("c", "undated", None)]
    lake.append(NOTES, make_df(spark, NOTES, rows))
    assert lake.stored_days(NOTES) == {"2025-01-01", "2025-01-02", UNDATED}
    assert row_multiset(lake.read(NOTES)) == row_multiset(rows)
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in files(lake)
    } == {"SNAPPY"}


def test_reads_table_with_only_undated_partition(spark, lake):
    lake.append(NOTES, make_df(spark, NOTES, [("a", "undated", None)]))
    assert row_multiset(lake.read(NOTES)) == row_multiset([("a", "undated", None)])


def test_read_range_is_half_open_and_prunes_partitions(spark, lake):
    timestamps = [day(1), day(2.5) - TICK, day(2.5), day(4) - TICK, day(4), None]
    lake.append(NOTES, make_df(spark, NOTES, [("a", "", ts) for ts in timestamps]))
    result_df = lake.read_range(NOTES, day(2.5), day(4))
    assert row_multiset(result_df, "created_ts") == row_multiset(
        [(day(2.5),), (day(4) - TICK,)]
    )
    assert {Path(path).parent.name for path in result_df.inputFiles()} == {
        "p_day=2025-01-02",
        "p_day=2025-01-03",
    }


def test_read_around_scans_only_partitions_with_matching_keys(spark, lake):
    lake.append(NOTES, make_df(spark, NOTES, STORED_ROWS))
    result_df = lake.read_around(NOTES, keys(spark, "b"))
    assert row_multiset(result_df) == row_multiset(
        [row for row in STORED_ROWS if row[0] == "b"]
    )
    assert {Path(path).parent.name for path in result_df.inputFiles()} == {
        "p_day=2025-01-02"
    }


def test_append_new_deduplicates_by_key(spark, lake):
    first = ("a", "", day(1))
    second = ("b", "", day(1))
    undated = ("c", "", None)
    lake.append_new(NOTES, make_df(spark, NOTES, [first, first, undated]), ["key"])
    lake.append_new(NOTES, make_df(spark, NOTES, [first, second, undated]), ["key"])
    assert row_multiset(lake.read(NOTES)) == row_multiset([first, second, undated])


def test_append_does_not_commit_temporary_files_from_killed_job(spark, lake):
    row = ("a", "", day(1))
    uncommitted_path = (
        local(lake.location(NOTES))
        / "_temporary/0/task_1_0001_m_000000/p_day=2025-01-01/part-0.parquet"
    )
    write_parquet(uncommitted_path, NOTES, [row])
    lake.append_new(NOTES, make_df(spark, NOTES, [row]), ["key"])
    assert row_multiset(lake.read(NOTES)) == row_multiset([row])


@pytest.mark.parametrize("table", [NOTES, FLAT_NOTES], ids=lambda table: table.name)
def test_replace_overwrites_only_matching_keys_and_is_idempotent(spark, lake, table):
    lake.append(table, make_df(spark, table, STORED_ROWS))
    new_rows = [("a", "new", day(2)), ("z", "new", day(9))]
    lake.replace(table, make_df(spark, table, new_rows), keys(spark, "a", "z"))
    assert row_multiset(lake.read(table)) == row_multiset(
        [row for row in STORED_ROWS if row[0] != "a"] + new_rows
    )
    written_files = files(lake, table)
    lake.replace(table, make_df(spark, table, new_rows), keys(spark, "a", "z"))
    assert files(lake, table) == written_files


@pytest.mark.parametrize("table", [NOTES, FLAT_NOTES], ids=lambda table: table.name)
def test_delete_physically_removes_rows(spark, lake, table):
    lake.append(table, make_df(spark, table, STORED_ROWS))
    lake.delete(table, keys(spark, "a", "b", None))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in local(lake.root.uri).rglob("*.parquet")
        )
        == 0
    )


def test_delete_does_not_rewrite_unaffected_partitions(spark, lake):
    lake.append(NOTES, make_df(spark, NOTES, STORED_ROWS))
    files_before = files(lake)
    lake.delete(NOTES, keys(spark, "b"))
    assert {path.parent.name for path in files_before - files(lake)} == {
        "p_day=2025-01-02"
    }


def test_interrupted_rewrite_is_recovered_exactly_once(spark, lake, monkeypatch):
    lake.append(
        NOTES,
        make_df(
            spark,
            NOTES,
            [("a", "old", day(1)), ("b", "kept", day(1)), ("a", "old", day(2))],
        ),
    )
    with stopping_at(monkeypatch, Lake, "_publish"), pytest.raises(SimulatedCrash):
        lake.replace(
            NOTES, make_df(spark, NOTES, [("a", "new", day(3))]), keys(spark, "a")
        )
    # Simulate the worst-case crash: a partition's old files are deleted before its new files are published.
    for path in files(lake):
        if path.parent.name == "p_day=2025-01-01":
            path.unlink()

    reader = LakeReader(spark, lake.root.uri)
    paths_before = set(local(lake.root.uri).rglob("*"))
    assert row_multiset(reader.read(NOTES)) == row_multiset(
        [("b", "kept", day(1)), ("a", "new", day(3))]
    )
    with pytest.raises(PermissionError):
        reader.delete(NOTES, keys(spark, "b"))
    assert set(local(lake.root.uri).rglob("*")) == paths_before

    restarted_lake = Lake(spark, lake.root.uri)
    assert row_multiset(restarted_lake.read(NOTES)) == row_multiset(
        [("b", "kept", day(1)), ("a", "new", day(3))]
    )
    restarted_lake.delete(NOTES, keys(spark, "b"))
    assert row_multiset(Lake(spark, lake.root.uri).read(NOTES)) == row_multiset(
        [("a", "new", day(3))]
    )


def test_failure_computing_replacement_rows_leaves_table_unchanged(spark, lake):
    lake.append(NOTES, make_df(spark, NOTES, STORED_ROWS))
    failing_df = spark.range(1).selectExpr("string(raise_error('out of order')) AS key")
    with pytest.raises(Exception, match="out of order"):
        lake.replace_days(NOTES, failing_df, ["2025-01-01"])
    assert row_multiset(lake.read(NOTES)) == row_multiset(STORED_ROWS)


def test_scratch_uses_checkpoint_dir_and_removes_only_its_subdirectory(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert local(scratch.uri).parent == local(get_checkpoint_dir(spark))
    assert not local(scratch.uri).exists() and local(get_checkpoint_dir(spark)).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize("table", [NOTES, FLAT_NOTES], ids=lambda table: table.name)
def test_compaction_merges_files_and_keeps_every_row(spark, lake, table):
    for _ in range(3):
        lake.append(table, make_df(spark, table, STORED_ROWS))
    lake.compact(table)
    assert len(files(lake, table)) == len(lake.stored_days(table))
    assert row_multiset(lake.read(table)) == row_multiset(STORED_ROWS * 3)


def test_compaction_respects_target_size_recovers_from_crash_and_is_idempotent(
    spark, lake, monkeypatch
):
    notes_df = spark.range(3000).selectExpr(
        "string(id) AS key", "sha2(string(id), 256) AS text"
    )
    for bucket in range(12):
        lake.append(NOTES, notes_df.filter(f"int(key) % 12 = {bucket}"))
    small_files = files(lake)
    lake.append(NOTES, make_df(spark, NOTES, [("a", "compact already", day(1))]))
    expected_rows = row_multiset(lake.read(NOTES))
    unaffected_files = files(lake) - small_files
    target_bytes = sum(lake.file_sizes(NOTES, UNDATED)) // 3 + 1

    with stopping_at(monkeypatch, Lake, "_publish"), pytest.raises(SimulatedCrash):
        lake.compact(NOTES, target_bytes)
    lake.compact(NOTES, target_bytes)
    compacted_files = files(lake)
    assert (
        len(lake.file_sizes(NOTES, UNDATED)) == 3
        and unaffected_files <= compacted_files
    )
    lake.compact(NOTES, target_bytes)
    assert (
        files(lake) == compacted_files
        and row_multiset(lake.read(NOTES)) == expected_rows
    )
