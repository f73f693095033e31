"""Edge cases for the card parser. All cards are synthetic and deliberately unusual."""

from decimal import Decimal

from pyspark.sql.functions import col, expr

from govlake.functions.json import parse_json
from govlake.model import sections, tables
from govlake.model.feeds import CARD_DELIVERIES
from govlake.reports import interfaces, posture
from govlake.sources.cards import (
    explode_section_items,
    parse_valid_cards,
    validate_cards,
)
from tests.building import make_card, make_delivery, make_df
from tests.comparing import row_multiset


def make_deliveries(spark, *payloads):
    return make_df(
        spark,
        CARD_DELIVERIES,
        [
            make_delivery(str(index), 1, payload)
            for index, payload in enumerate(payloads)
        ],
    )


def items(spark, section, payload):
    return row_multiset(
        explode_section_items(
            parse_valid_cards(make_deliveries(spark, payload), section), section
        ).drop("position")
    )


def test_preserves_agent_id_verbatim_and_rejects_trailing_content(spark):
    expected = {
        '{"agent_id":1.10}': ("1.10", None),
        '{"agent_id":1.10,"peer":{"agent_id":"b"}}': ("1.10", None),
        '{"agent_id": -0 }': ("-0", None),
        '{"agent_id":"x: 1.10, \\\\","n":1E+2}': ("x: 1.10, \\", None),
        '{"agent_id":"a"},"x":1': (None, "invalid_json"),
        '{"agent_id":"a"},"closed":true} <html>': (None, "invalid_json"),
        '404,"value":{"agent_id":"smuggled"}': (None, "invalid_json"),
        '{"agent_id":"a"},{"agent_id":"b"}': (None, "invalid_json"),
        '{"agent_id":"a"},{}],"x":[1': (None, "invalid_json"),
        '[{"agent_id":"a"}]': (None, "not_an_object"),
        '"{\\"agent_id\\":\\"a\\"}"': (None, "not_an_object"),
    }
    validated_rows = validate_cards(make_deliveries(spark, *expected)).collect()
    assert {
        row.payload_json_text: (row.agent_id, row.load_error_message)
        for row in validated_rows
    } == expected


def test_preserves_numeric_literals_in_string_fields(spark):
    payload = """{"agent_id": "a", "tools": [
        {"tool_id": 1.10, "tool_name": 12345678.5, "default_config_json_text": {"api_version": 2.5}},
        {"tool_id": 1.1, "tool_name": "1.50",
         "default_config_json_text": {"a" : [1e3, "2.0", {"": ""}], "b": true}}]}"""
    assert items(
        spark, sections.TOOLS.only("tool_name", "default_config_json_text"), payload
    ) == row_multiset(
        [
            ("1.10", "12345678.5", '{"api_version":2.5}'),
            ("1.1", "1.50", '{"a":[1e3,"2.0",{"":""}],"b":true}'),
        ]
    )


def test_scores_and_flags_keep_their_types_when_agent_id_is_numeric(spark):
    score_column = "inherent_risk_classification_score"
    payload = f"""{{"agent_id": 1.10,
        "ai_use_cases": [{{"identifier": "n", "{score_column}": 6.50}}, {{"identifier": "s", "{score_column}": "6.5"}}],
        "tools": [{{"tool_id": "b", "delegation_possible": true}},
                  {{"tool_id": "s", "delegation_possible": "true"}}]}}"""
    assert items(
        spark, sections.AI_USE_CASES.only(score_column), payload
    ) == row_multiset([("n", Decimal("6.5")), ("s", None)])
    assert items(
        spark, sections.TOOLS.only("delegation_possible"), payload
    ) == row_multiset([("b", True), ("s", None)])


def test_short_decimals_round_trip_through_single_pass_parsing(spark):
    literal_sql = "concat(id DIV 1000, '.', regexp_replace(lpad(id % 1000, 3, '0'), '(?<=.)0+$', '')) AS written"
    parsed = parse_json(
        expr("""concat('{"n":', written, '}')"""), tables.build_schema("n")
    )["n"]
    assert (
        spark.range(1_000_000)
        .selectExpr(literal_sql)
        .filter(~parsed.eqNullSafe(col("written")))
        .count()
        == 0
    )


def test_string_encoded_objects_are_not_parsed_as_items(spark):
    data_sources = [{"relationship_id": "f", "contains_pii": True}]
    prompts = [
        {
            "identifier": "p",
            "arguments": ['{"name":"fake"}', {"name": "real", "default": 0.5}],
        }
    ]
    card = make_card(
        "1",
        1,
        guardrails=['{"name":"fake"}'],
        data_sources=data_sources,
        prompt_templates=prompts,
    )
    cards_df = make_df(spark, CARD_DELIVERIES, [card])
    assert row_multiset(
        posture.unguarded_sensitive_agents(cards_df), "agent_id"
    ) == row_multiset([("a",)])
    arguments_df = interfaces.prompt_arguments(cards_df)
    assert row_multiset(
        arguments_df, "argument_no", "argument_name", "default_value"
    ) == row_multiset([(2, "real", "0.5")])
    assert items(
        spark,
        sections.TOOLS.only(),
        '{"agent_id":"a","tools":["{\\"tool_id\\":\\"t\\"}"]}',
    ) == row_multiset([])


def test_tool_parameters_ignore_non_object_definitions_and_non_string_required_entries(
    spark,
):
    schemas = [
        '{"properties": {"1": {"type": "int"}, "2": {}}, "required": [1, "2"]}',
        '{"properties": {"s": "{\\"type\\":\\"fake\\"}", "3": {"default": 1.50}}, "required": [3, "s"]}',
    ]
    tools = [
        {"agent_internal_id": "x", "tool_id": schema, "input_schema_json_text": schema}
        for schema in schemas
    ]
    parameters_df = interfaces.tool_parameters(make_df(spark, tables.TOOLS, tools))
    assert row_multiset(
        parameters_df,
        "parameter_name",
        "parameter_type",
        "is_required",
        "default_value",
    ) == row_multiset(
        [
            ("1", "int", False, None),
            ("2", None, True, None),
            ("s", None, True, None),
            ("3", None, False, "1.50"),
        ]
    )
