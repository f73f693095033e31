"""Parse agent cards from raw JSON payloads into typed rows.

A card is valid if it is a JSON object with a non-blank `agent_id`. Each card is a full snapshot of its agent, so
the latest valid card is the agent's current state. A value of the wrong type is parsed as null without affecting
the card's other fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    flatten,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from govlake.functions.hashing import text_hash
from govlake.functions.json import is_json, parse_json
from govlake.functions.text import is_filled
from govlake.functions.times import parse_rfc3339
from govlake.model.sections import HEADER, MCP_SERVERS, RESOURCES, Section
from govlake.model.tables import NATURAL_KEY, SCORE_TYPE
from govlake.operators.frames import not_null
from govlake.operators.latest import latest

DELIVERY_ORDER = ("ingested_at", "ingest_id")

# Maps each column type with no JSON equivalent to (type to parse it as, conversion function).
_JSON_CONVERSIONS = {
    SCORE_TYPE: (DoubleType(), lambda number: number.try_cast(SCORE_TYPE)),
    TimestampType(): (StringType(), parse_rfc3339),
}


def _json_type(column_type: DataType) -> DataType:
    """Return the type used to parse JSON values for a column of this type."""
    return (
        _JSON_CONVERSIONS[column_type][0]
        if column_type in _JSON_CONVERSIONS
        else column_type
    )


def cast_to_field_type(value: Column, field: StructField) -> Column:
    """Cast a parsed JSON value to the field's type, returning null if the cast fails."""
    return (
        _JSON_CONVERSIONS[field.dataType][1](value)
        if field.dataType in _JSON_CONVERSIONS
        else value
    )


def _struct_type(field_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _card_schema(sections: Sequence[Section]) -> StructType:
    """Build the schema for parsing the given sections of a card."""
    fields = {
        section.name: {
            field.name: _json_type(field.dataType) for field in section.item_type
        }
        for section in sections
    }
    card_fields = {"agent_id": StringType(), **fields.pop(HEADER.name, {})}
    if RESOURCES.name in fields:
        resources_type = ArrayType(_struct_type(fields.pop(RESOURCES.name)))
        fields.setdefault(MCP_SERVERS.name, {"identifier": StringType()})[
            RESOURCES.name
        ] = resources_type
    struct_sections = {section.name for section in sections if not section.key}
    for name, item_fields in fields.items():
        card_fields[name] = (
            _struct_type(item_fields)
            if name in struct_sections
            else ArrayType(_struct_type(item_fields))
        )
    return _struct_type(card_fields)


def with_parsed_card(deliveries: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Parse the given sections into a `card` struct column, which is null unless the payload is a JSON object."""
    payload = col("payload_json_text")
    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would re-parse the JSON.
    return deliveries.withColumn(
        "card", explode(array(parse_json(payload, _card_schema(sections))))
    )


def _cast_section(card: Column, section: Section) -> Column:
    def cast_item(item: Column) -> Column:
        converted = item.dropFields(RESOURCES.name)
        for field in fields_to_cast:
            converted = converted.withField(
                field.name, cast_to_field_type(item[field.name], field)
            )
        return converted

    def extract_resources(server: Column) -> Column:
        return transform(
            server[section.name],
            lambda item: item.withField("mcp_server_id", server["identifier"]),
        )

    if section.name == HEADER.name:
        return struct(*[card[name].alias(name) for name in section.fields])
    if section.name == RESOURCES.name:
        return flatten(
            array_compact(transform(card[MCP_SERVERS.name], extract_resources))
        )
    fields_to_cast = [
        field for field in section.item_type if field.dataType in _JSON_CONVERSIONS
    ]
    return (
        transform(card[section.name], cast_item)
        if fields_to_cast
        else card[section.name]
    )


def validate_cards(deliveries: DataFrame) -> DataFrame:
    """Add the raw-layer validation columns to every delivery: ids, payload hash, load status and error message."""
    card = col("card")
    failure_reason = (
        when(~col("is_valid_json"), "invalid_json")
        .when(card.isNull(), "not_an_object")
        .when(~is_filled(card["agent_id"]), "missing_agent_id")
    )
    return (
        with_parsed_card(deliveries, [HEADER.only("card_version")])
        .withColumn(
            "is_valid_json", card.isNotNull() | is_json(col("payload_json_text"))
        )
        .select(
            *deliveries.columns,
            "card.*",
            "is_valid_json",
            substring_index("source_file_path", "/", -1).alias("source_file_name"),
            text_hash("payload_json_text").alias("payload_hash"),
            when(failure_reason.isNull(), "LOADED")
            .otherwise("FAILED")
            .alias("load_status"),
            failure_reason.alias("load_error_message"),
        )
    )


def parse_valid_cards(deliveries: DataFrame, *sections: Section) -> DataFrame:
    """Return valid deliveries, including duplicates, with `agent_id`, `payload_hash` and a typed column per section."""
    card = col("card")
    return (
        with_parsed_card(deliveries, sections)
        .filter(is_filled(card["agent_id"]))
        .withColumns(
            {
                "agent_id": card["agent_id"],
                "payload_hash": text_hash("payload_json_text"),
                **{section.name: _cast_section(card, section) for section in sections},
            }
        )
        .drop("card")
    )


def select_latest(
    cards: DataFrame, *columns: str, per: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Select the given columns from each agent's latest parsed card."""
    return latest(cards, per, [*DELIVERY_ORDER, *columns])


def get_latest_cards(deliveries: DataFrame, *sections: Section) -> DataFrame:
    """Return the given sections of each agent's latest valid card."""
    return select_latest(
        parse_valid_cards(deliveries, *sections),
        *[section.name for section in sections],
    )


def explode_section_items(
    cards: DataFrame, section: Section, *card_columns: str
) -> DataFrame:
    """Explode a section into one row per item with its `position`, dropping null keys and keeping duplicate keys."""
    return (
        cards.select(
            *card_columns, posexplode_outer(section.name).alias("position", "item")
        )
        .select(*card_columns, "position", "item.*")
        .filter(not_null(section.key[0]))
    )


def deduplicate_items(section: Section) -> Column:
    """Deduplicate a section's array by key, keeping the last occurrence and dropping items with a null key.

    The result is sorted by key. Array functions operate within each row, so no shuffle is needed.
    """
    key_sql = ", ".join(f"item.{name}" for name in section.key)
    sorted_items_sql = f"""sort_array(transform(
        filter({section.name}, item -> item.{section.key[0]} IS NOT NULL),
        (item, position) -> named_struct('key', array({key_sql}), 'position', position, 'item', item)))"""
    return expr(
        f"""transform(array({sorted_items_sql}),
            entries -> filter(entries, (entry, i) -> NOT entry.key <=> get(entries, i + 1).key))[0].item"""
    )


def get_latest_resources(cards: DataFrame, section: Section = RESOURCES) -> DataFrame:
    """Return the latest record per server resource across all agents, with first-seen and last-seen timestamps."""
    resource_items = explode_section_items(cards, section, *DELIVERY_ORDER).filter(
        not_null(*section.key)
    )
    order_columns = [*DELIVERY_ORDER, "position", *section.values]
    resources = latest(
        resource_items, section.key, order_columns, created_ts=F.min("ingested_at")
    )
    return resources.withColumnRenamed("ingested_at", "updated_ts").drop("position")
