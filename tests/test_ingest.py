import re
from hashlib import sha256

from govlake import __version__
from govlake.model.feeds import CARD_DELIVERIES
from govlake.model.support import FAILED_VALUES
from govlake.model.tables import INGESTION_LOG, RAW_CARDS
from govlake.plans import ingest
from govlake.plans.conformance import check_card_values
from govlake.sources.cards import validate_cards
from tests.building import make_card, day, make_delivery, make_df, settings
from tests.comparing import row_multiset


def test_validation_reports_first_applicable_error(spark):
    # The malformed payloads are synthetic.
    expected = {
        '{"agent_id": " a ", "card_version": 7}': (" a ", "7", True, None),
        '{"agent_id": "a", "card_version" : 1.10}': ("a", "1.10", True, None),
        '{"agent_id": 2.50, "card_version": 1e3}': ("2.50", "1e3", True, None),
        '{"agent_id": "say \\"version\\": 1.10, twice"}': (
            'say "version": 1.10, twice',
            None,
            True,
            None,
        ),
        '{"agent_id": "  ", "card_version": "2"}': (
            "  ",
            "2",
            True,
            "missing_agent_id",
        ),
        '{"Agent_Id": "a", "card": {"agent_id": "a"}}': (
            None,
            None,
            True,
            "missing_agent_id",
        ),
        '[{"agent_id": "a"}]': (None, None, True, "not_an_object"),
        "null": (None, None, True, "not_an_object"),
        '{"agent_id": "a", "card_version": 01.10}': (None, None, False, "invalid_json"),
        '{"agent_id": "a", "tools": [': (None, None, False, "invalid_json"),
        "": (None, None, False, "invalid_json"),
        None: (None, None, False, "invalid_json"),
    }
    validated_df = validate_cards(
        make_df(
            spark,
            CARD_DELIVERIES,
            [make_delivery("i", 1, payload) for payload in expected],
        )
    )
    columns = (
        "payload_json_text",
        "agent_id",
        "card_version",
        "is_valid_json",
        "load_error_message",
    )
    assert row_multiset(validated_df, *columns) == row_multiset(
        [(payload, *values) for payload, values in expected.items()]
    )


def test_deduplicates_replays_and_aggregates_run_log_across_batches(spark, lake):
    valid = make_card("1", 1)
    resent = make_card("2", 2)
    malformed = make_delivery("3", 3, "{")
    for batch in ([valid, valid], [valid, resent, malformed], [malformed]):
        deliveries_df = make_df(spark, CARD_DELIVERIES, batch)
        ingest.ingest_raw_cards(lake, deliveries_df)
        ingest.log_runs_from_raw(lake, deliveries_df, "nightly")
    ingested_rows = row_multiset(
        lake.read(RAW_CARDS), "source_file_name", "payload_json_text"
    )
    assert ingested_rows == row_multiset(
        [
            (f"{row['ingest_id']}.json", row["payload_json_text"])
            for row in (valid, resent, malformed)
        ]
    )
    assert row_multiset(lake.read(INGESTION_LOG)) == row_multiset(
        [
            (
                "run-1",
                "nightly",
                __version__,
                "north",
                3,
                3,
                2,
                1,
                day(1),
                day(3),
                "PARTIAL",
                "invalid_json",
                day(3),
            )
        ]
    )


def make_landing_folder(root, contents: dict) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_file_ingestion_preserves_bytes_and_is_idempotent(lake, tmp_path):
    indented_json = '{\r\n  "agent_id": "é"\r\n}\r\n'.encode()
    # The last two files are deliberately corrupted.
    contents = {
        "north/a b.json": indented_json,
        "north/team/twin.json": indented_json,
        "source_system=s%2F1/c.json": b"{",
    }
    contents["north/latin.json"] = '{"agent_id": "é"}'.encode("latin-1")
    folder = make_landing_folder(tmp_path / "drop zone", contents)
    ingest.land_card_files(lake, folder, "first")
    ingest.land_card_files(lake, folder, "second")
    hashes = [sha256(content).hexdigest() for content in contents.values()]
    assert row_multiset(
        lake.read(RAW_CARDS),
        "source_system",
        "source_file_name",
        "payload_hash",
        "load_status",
    ) == row_multiset(
        [
            ("north", "a b.json", hashes[0], "LOADED"),
            ("north", "twin.json", hashes[1], "LOADED"),
            ("s/1", "c.json", hashes[2], "FAILED"),
            ("north", "latin.json", hashes[3], "FAILED"),
        ]
    )


def test_each_non_blank_line_is_ingested_exactly_once(lake, tmp_path):
    # The second line is deliberately truncated.
    lines = b'{"agent_id": "a"}\n{"agent_id": \n\n  \n{"agent_id": "a"}\r\n[1]'
    folder = make_landing_folder(
        tmp_path / "drop zone", {"süd+west 1%/cards.txt": lines}
    )
    ingest.land_card_lines(lake, folder, "first")
    ingest.land_card_lines(lake, folder, "second")
    assert row_multiset(
        lake.read(RAW_CARDS), "source_system", "ingestion_run_id", "load_error_message"
    ) == row_multiset(
        [
            ("süd+west 1%", "first", error)
            for error in (None, None, "invalid_json", "not_an_object")
        ]
    )


def test_nonconforming_values_are_counted_and_stored(spark, lake):
    score_column = "residual_risk_classification_score"
    bad_card = make_card(
        "1",
        1,
        supports_auth_ext_card="true",
        configuration="none",
        tools=[{"delegation_possible": flag} for flag in (True, 1, None, "")] + [None],
        ai_use_cases=[
            {score_column: value} for value in (2.675, "3.5", 99_999_999.995)
        ],
        mcp_servers=[{"last_updated_ts": "2025-02-30T00:00:00Z"}],
    )
    deliveries_df = make_df(
        spark,
        CARD_DELIVERIES,
        [bad_card, bad_card, make_card("2", 1, supports_auth_ext_card=False)],
    )
    check_card_values(lake, deliveries_df)
    assert row_multiset(
        check_card_values(lake, deliveries_df).drop("source_system")
    ) == row_multiset(
        [
            ("supports_auth_ext_card", 2, 1, 1),
            ("tools.delegation_possible", 3, 2, 1),
            (f"ai_use_cases.{score_column}", 3, 2, 1),
            ("mcp_servers.last_updated_ts", 1, 1, 1),
        ]
    )
    failed_df = lake.read(FAILED_VALUES).filter("field_path LIKE 'tools%'")
    assert row_multiset(
        failed_df, "ingest_id", "item_position", "value"
    ) == row_multiset([("1", 2, "1"), ("1", 4, "")])


def test_removes_duplicates_and_replays_with_single_payload_shuffle(
    spark, lake, monkeypatch, capsys
):
    ingest.ingest_raw_cards(lake, make_df(spark, CARD_DELIVERIES, [make_card("1", 1)]))
    monkeypatch.setattr(lake, "append", lambda table, df: df.explain("formatted"))
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        ingest.ingest_raw_cards(
            lake,
            make_df(
                spark,
                CARD_DELIVERIES,
                [make_card("1", 1), make_card("2", 1), make_card("2", 1)],
            ),
        )
    plan = capsys.readouterr().out
    shuffle_column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert (
        "LeftAnti" in plan
        and sum(
            int(count) >= len(CARD_DELIVERIES.columns)
            for count in shuffle_column_counts
        )
        == 1
    )
