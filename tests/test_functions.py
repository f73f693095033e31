from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from govlake.functions.hashing import record_hash
from govlake.functions.json import is_json, parse_json
from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy, mean_score
from govlake.functions.text import endpoint, is_filled, split_list
from govlake.functions.times import next_midnight_number, parse_rfc3339, utc_day
from tests.building import day, make_df


def assert_maps(spark, column_fn, cases: dict, *input_types: str) -> None:
    """Assert that a column function maps each key of `cases` to its expected value."""
    input_types = input_types or ("string",)
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    df = make_df(
        spark,
        ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(input_types)),
        inputs,
    )
    results = (
        df.select(column_fn(*map(col, df.columns))).toArrow().column(0).to_pylist()
    )
    assert dict(zip(cases, results)) == cases


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_json_syntax_is_strict(spark):
    valid = [
        "{}",
        " [1, 2]\r\n",
        '"text"',
        "404",
        "null",
        "-0.5e+3",
        '{"a": 1, "a": 2}',
    ]
    # Synthetic, deliberately malformed inputs.
    malformed = [
        None,
        "",
        " \n",
        "{",
        '{"a": 1',
        '{"a": [1,]}',
        "{'a': 1}",
        "{a: 1}",
        "NaN",
        "01",
        '"\t"',
        '"\\x"',
    ]
    malformed += [
        "{} {}",
        "{}}",
        '{"a": 1}, "b": 2}',
        "404 Not Found",
        "// note\n{}",
        "\ufeff{}",
        "<html>",
    ]
    assert_maps(
        spark,
        is_json,
        {**dict.fromkeys(valid, True), **dict.fromkeys(malformed, False)},
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    schema = DataType.fromDDL(
        "items array<struct<id: string, flag: boolean>>, last string"
    )
    all_null_item = {"id": None, "flag": None}
    cases = {
        '{"items": [{"id": 7, "flag": true}], "last": "z"}': {
            "items": [{"id": "7", "flag": True}],
            "last": "z",
        },
        '{"items": [5, [1], null, {"flag": "yes", "id": {"b": 1, "a": [2]}}], "last": "z"}': {
            "items": [
                all_null_item,
                all_null_item,
                None,
                {"id": '{"b":1,"a":[2]}', "flag": None},
            ],
            "last": "z",
        },
        '{"items": {"id": "a"}, "last": false}': {"items": None, "last": "false"},
        '{"items": "none", "last": "z"}': {"items": None, "last": "z"},
        '{"last": "z", "items": [{"id"': None,
        '[{"last": "z"}]': None,
        "7": None,
    }
    assert_maps(spark, lambda text: parse_json(text, schema), cases)


def test_split_list_parses_json_string_arrays_or_splits_on_commas(spark):
    cases = {
        '["a,b", " c"]': ["a,b", " c"],
        "[]": [],
        "a, b": ["a", " b"],
        "[1,2]": ["[1", "2]"],
        None: None,
    }
    cases |= {'["a","b"': ['["a"', '"b"'], '["a"],b': ['["a"]', "b"]}
    assert_maps(spark, split_list, cases)


def test_is_filled_trims_only_ascii_spaces(spark):
    assert_maps(
        spark,
        is_filled,
        {None: False, "": False, "  ": False, "\t": True, "\u00a0": True, " a ": True},
    )


def test_endpoint_strips_credentials(spark):
    def make_endpoint(scheme, host, has_credentials=False):
        return {"scheme": scheme, "host": host, "has_credentials": has_credentials}

    # The usernames and passwords are synthetic.
    cases = {
        " HTTPS://svc:p@ss@Tools.Example:8443/a@b ": make_endpoint(
            "https", "tools.example", True
        ),
        "jdbc:sql://db.example:5400;user=me@home": make_endpoint("sql", "db.example"),
        "http://[::1]:80?x": make_endpoint("http", "[::1]"),
        "ws://ÉCOLE.example:": make_endpoint("ws", "École.example:"),
        "file:///srv/data": make_endpoint("file", None),
        "Server=db.example;Password=made-up": make_endpoint(None, None),
        "jdbc://db.example": make_endpoint(None, None),
        "1x://db.example": make_endpoint(None, None),
    }
    assert_maps(spark, endpoint, cases)


def test_rfc3339_requires_valid_timestamp_with_offset(spark):
    cases = {
        "2025-03-01T10:00:00Z": utc(2025, 3, 1, 10),
        "2025-03-01t10:00:00.25z": utc(2025, 3, 1, 10, 0, 0, 250_000),
        "2025-03-01T10:00:00+05:30": utc(2025, 3, 1, 4, 30),
        "2025-03-01T10:00:00-00:30": utc(2025, 3, 1, 10, 30),
        "2025-03-01T10:00:00-23:00": utc(2025, 3, 2, 9),
    }
    rejected = [
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T10:00:00",
        "2025-03-01",
        "now",
        "",
        None,
    ]
    assert_maps(spark, parse_rfc3339, cases | dict.fromkeys(rejected))


def test_day_boundaries_use_utc(spark):
    end_of_day = utc(1970, 1, 1, 23, 59, 59, 999_999)
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 999_999)
    cases = {
        end_of_day: date(1970, 1, 1),
        utc(1970, 1, 2): date(1970, 1, 2),
        before_epoch: date(1969, 12, 31),
    }
    assert_maps(spark, utc_day, cases | {None: None}, "timestamp")
    assert_maps(
        spark,
        next_midnight_number,
        {end_of_day: 1, utc(1970, 1, 2): 1, before_epoch: 0},
        "timestamp",
    )


def test_record_hash_distinguishes_nulls_field_boundaries_and_microseconds(spark):
    rows = [
        ("a", None, day(1)),
        (None, "a", day(1)),
        ("a", "", day(1)),
        ("ab", "c", day(1)),
        ("a", "bc", day(1)),
    ]
    rows.append(("a", None, day(1).replace(microsecond=1)))
    hashes_df = make_df(spark, "x string, y string, t timestamp", rows + rows).select(
        record_hash("x", "y", "t")
    )
    assert hashes_df.distinct().count() == len(rows)


def test_risk_class_lower_bounds_are_inclusive(spark):
    cases = {
        "-1": "LOW",
        "3.99": "LOW",
        "4": "MEDIUM",
        "7": "HIGH",
        "9": "CRITICAL",
        "99.9": "CRITICAL",
        None: None,
    }
    assert_maps(
        spark, lambda text: DEFAULT_POLICY.classify(text.cast("decimal(10,2)")), cases
    )


def test_blend_ignores_null_scores(spark):
    low = Decimal("1.00")
    high = Decimal("1.01")
    max_score = Decimal("99999999.99")
    cases = {
        (low, high): high,
        (-low, -high): -high,
        (low, None): low,
        (None, None): None,
        (max_score, max_score): max_score,
    }
    assert_maps(spark, DEFAULT_POLICY.blend, cases, "decimal(10,2)", "decimal(10,2)")
    weighted_cases = {
        (Decimal(8), Decimal(4)): Decimal(7),
        (None, Decimal(4)): Decimal(4),
    }
    assert_maps(
        spark,
        RiskPolicy(vulnerability_weight=3).blend,
        weighted_cases,
        "decimal(10,2)",
        "decimal(10,2)",
    )


def test_mean_score_rounds_down_just_below_midpoint(spark):
    cases = {
        (Decimal("1004999999.99"), 10**9): Decimal("1.00"),
        (Decimal("2.01"), 2): Decimal("1.01"),
        (None, 0): None,
    }
    assert_maps(spark, mean_score, cases, "decimal(20,2)", "bigint")
