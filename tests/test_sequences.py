"""Compare window operators with plain Python, using regular keys and a hot key that spans many blocks."""

import random
from itertools import groupby

import pytest

from govlake.operators.history import audit_history, filter_as_of
from govlake.operators.intervals import join_as_of, build_timeline
from govlake.operators.sequences import (
    Lag,
    drop_consecutive_duplicates,
    count_preceding,
    max_preceding,
    last_preceding,
    add_window_columns,
    profile_keys,
)
from tests.building import day, make_df, settings
from tests.comparing import row_multiset

KEYS = ["hot"] * 8 + ["a", "b", "z", None]
VERSION_SCHEMA = (
    "key string, valid_from_ts timestamp, valid_to_ts timestamp, is_current boolean"
)


@pytest.fixture(autouse=True)
def small_keys_can_be_hot(spark, monkeypatch):
    monkeypatch.setattr("govlake.operators.sequences.LEAST_HOT_ROWS", 1)
    with settings(
        spark, {"adaptive.coalescePartitions.enabled": False, "shuffle.partitions": 13}
    ):
        yield


def group_by_key(rows):
    return [[row for row in rows if row[0] == key] for key in set(KEYS)]


@pytest.mark.parametrize("size, gaps", [(0, 0), (14, 0.3), (400, 0.3), (400, 0.99)])
def test_window_columns_match_sequential_scan(spark, size, gaps):
    rng = random.Random(size)
    rows = [
        (rng.choice(KEYS), position, None if rng.random() < gaps else rng.randrange(99))
        for position in range(size)
    ]
    expected = []
    for group in group_by_key(rows):
        for index, row in enumerate(group):
            preceding = [None, None, *(value for *_, value in group[:index])]
            non_null = [value for value in preceding if value is not None]
            expected.append(
                (
                    *row,
                    preceding[-1],
                    preceding[-2],
                    index,
                    max(non_null, default=None),
                    [None, *non_null][-1],
                )
            )
    observations = make_df(spark, "key string, at int, value int", rows)
    key_profile = profile_keys(observations, "key")
    assert bool(key_profile.hot_hashes) == bool(rows)
    result = add_window_columns(
        observations,
        key_profile,
        ["at"],
        one=Lag("value"),
        two=Lag("value", 2),
        count=count_preceding(),
        greatest=max_preceding("value"),
        last=last_preceding("value"),
    )
    assert row_multiset(result) == row_multiset(expected)


@pytest.mark.parametrize(
    "size, changes", [(14, 0.5), (400, 0), (400, 0.02), (400, 0.7)]
)
def test_consecutive_duplicates_are_dropped_across_blocks(spark, size, changes):
    rng, value, rows = random.Random(size), None, []
    for position in range(size):
        value = rng.choice(["A", "B", None]) if rng.random() < changes else value
        rows.append((rng.choice(KEYS), position // 5, position, value))
    expected = []
    for group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        starts = [run[0][1] for run in runs]
        expected += [
            (*run[0], run[-1][1], next_start)
            for run, next_start in zip(runs, [*starts[1:], None])
        ]
    observations = make_df(spark, "key string, at int, id int, value string", rows)
    assert row_multiset(
        drop_consecutive_duplicates(
            observations, profile_keys(observations, "key"), ["at", "id"], ["value"]
        )
    ) == row_multiset(expected)


@pytest.mark.parametrize("left_open", [0, 0.1, 1])
def test_as_of_join_resolves_overlaps_to_latest_valid_version(spark, left_open):
    rng = random.Random(7)
    versions = [("hot", None, None, True)]
    for _ in range(120):
        start = rng.randrange(200)
        end = (
            None
            if rng.random() < left_open
            else day(start + rng.choice([-1, 0, 1, 1, 2, 5, 30]))
        )
        versions += [
            (rng.choice(KEYS), day(start), end, rng.choice([True, False, None]))
        ] * rng.choice([1, 2])
    probes = [
        (rng.choice(KEYS), None if i % 50 == 0 else day(i // 2 - 5), i)
        for i in range(500)
    ]

    def get_version_as_of(key, ts):
        valid_versions = [
            (start, is_current)
            for version_key, start, end, is_current in versions
            if key
            and ts
            and start
            and version_key == key
            and start <= ts
            and (end is None or ts < end)
        ]
        return max(
            valid_versions,
            key=lambda version: (version[0], -1 if version[1] is None else version[1]),
            default=None,
        )

    timeline = build_timeline(
        make_df(spark, VERSION_SCHEMA, versions),
        ["key"],
        ["valid_from_ts", "is_current"],
    )
    probes_df = make_df(spark, "key string, at timestamp, id int", probes)
    result = join_as_of(probes_df, timeline, profile_keys(probes_df, "key"), "at", "id")
    assert row_multiset(result) == row_multiset(
        [(*probe, get_version_as_of(*probe[:2])) for probe in probes]
    )


def test_filter_as_of_returns_only_newer_version_at_boundary(spark):
    history = make_df(
        spark,
        VERSION_SCHEMA,
        [("old", day(1), day(2)), ("new", day(2), None), ("undated", None, None)],
    )
    assert row_multiset(filter_as_of(history, day(2)), "key") == row_multiset(
        [("new",)]
    )


def test_audit_history_detects_each_violation_type(spark):
    intervals_by_key = {
        "sound": [(1, 2), (2, None)],
        "gap": [(1, 2), (3, None)],
        "covered": [(1, 9), (2, 3), (4, 5), (9, None)],
        "copied": [(1, None), (1, None), (1, None)],
        "inverted": [(3, 3), (3, 2), (4, None)],
        "closed": [(1, 2)],
    }
    rows = [
        (key, day(start), end and day(end), end is None)
        for key, intervals in intervals_by_key.items()
        for start, end in intervals
    ]
    rows += [("twins", day(1), None, True), ("twins", day(1), None, False)]
    assert row_multiset(
        audit_history(make_df(spark, VERSION_SCHEMA, rows), ["key"])
    ) == row_multiset(
        [
            ("gap", 1, 0, 0, 1, 0),
            ("covered", 1, 0, 0, 0, 2),
            ("copied", 1, 2, 0, 0, 0),
            ("inverted", 1, 0, 2, 0, 0),
            ("closed", 0, 0, 0, 0, 0),
            ("twins", 1, 0, 0, 0, 1),
        ]
    )
