"""Parse JSON strings and comma-separated lists into rows and sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode_outer,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    trim,
)
from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, VariantType

from govlake.functions.json import parse_json
from govlake.functions.text import split_list
from govlake.model import sections
from govlake.model.tables import AGENT_KEY, NATURAL_KEY, build_schema
from govlake.operators.frames import not_null, union_all
from govlake.operators.history import filter_current
from govlake.operators.latest import latest
from govlake.sources.cards import (
    deduplicate_items,
    get_latest_cards,
    get_latest_resources,
    parse_valid_cards,
)

_TOOL_SCHEMA = build_schema(
    "properties required",
    properties=MapType(StringType(), build_schema("type default")),
    required=ArrayType(VariantType()),
)
# JSON allows duplicate keys and the parsed map retains them, so keep only the last occurrence of each.
_DEDUPLICATED_PROPERTIES_EXPR = """if(
    size(array_distinct(map_keys(schema.properties))) = size(schema.properties),
    map_entries(schema.properties),
    filter(
        reverse(map_entries(schema.properties)),
        (entry, i) -> array_position(reverse(map_keys(schema.properties)), entry.key) = i + 1))"""
_IS_REQUIRED_EXPR = "exists(schema.required, name -> schema_of_variant(name) = 'STRING' AND string(name) = parameter_name)"
_TOOL_DEFAULTS_SCHEMA = MapType(StringType(), StringType())
_PROMPT_ARGUMENTS_SCHEMA = ArrayType(
    build_schema("name type required default", required=BooleanType())
)


def tool_parameters(tools: DataFrame) -> DataFrame:
    """Return one row per top-level input or output parameter of each agent's tools.

    For inputs, the tool's default configuration overrides the schema's default. Malformed JSON is treated as empty.
    """
    json_columns = [
        "input_schema_json_text",
        "output_schema_json_text",
        "default_config_json_text",
    ]
    latest_tools = latest(
        tools.filter(not_null(AGENT_KEY, "tool_id")),
        [AGENT_KEY, "tool_id"],
        ["updated_ts", *json_columns],
    )
    schemas_by_direction = latest_tools.selectExpr(
        AGENT_KEY,
        "tool_id",
        """stack(2, 'input', input_schema_json_text, default_config_json_text,
            'output', output_schema_json_text, string(NULL)) AS (direction, schema_text, defaults_text)""",
    )
    parsed = struct(
        parse_json(col("schema_text"), _TOOL_SCHEMA).alias("schema"),
        parse_json(col("defaults_text"), _TOOL_DEFAULTS_SCHEMA).alias("defaults"),
    )
    return (
        schemas_by_direction.select("*", inline(array(parsed)))
        .selectExpr(
            "*",
            f"inline({_DEDUPLICATED_PROPERTIES_EXPR}) AS (parameter_name, parameter)",
        )
        .selectExpr(
            AGENT_KEY,
            "tool_id",
            "direction",
            "parameter_name",
            "parameter.type AS parameter_type",
            f"coalesce({_IS_REQUIRED_EXPR}, false) AS is_required",
            "coalesce(defaults[parameter_name], parameter.`default`) AS default_value",
        )
    )


def prompt_arguments(deliveries: DataFrame) -> DataFrame:
    """Return one row per named argument of the prompt templates on each agent's latest card."""
    section = sections.PROMPT_TEMPLATES.only("arguments")
    return explode_prompt_arguments(
        get_latest_cards(deliveries, section).select(
            *NATURAL_KEY, inline(deduplicate_items(section))
        )
    )


def explode_prompt_arguments(prompts: DataFrame) -> DataFrame:
    """Explode prompt templates into one row per named argument. `prompts` must include the agent's natural key."""
    arguments = parse_json(col("arguments"), _PROMPT_ARGUMENTS_SCHEMA)
    return (
        prompts.select("*", posexplode(arguments).alias("position", "argument"))
        .filter(not_null("argument.name"))
        .selectExpr(
            *NATURAL_KEY,
            "identifier AS prompt_id",
            "position + 1 AS argument_no",
            "argument.name AS argument_name",
            "argument.type AS argument_type",
            "coalesce(argument.required, false) AS is_required",
            "argument.`default` AS default_value",
        )
    )


def _normalize_tag_array(tags: Column) -> Column:
    trimmed = F.filter(transform(tags, lambda tag: trim(tag)), lambda tag: tag != "")
    return coalesce(sort_array(array_distinct(trimmed)), array())


def normalized_tags(identifications: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return trimmed, deduplicated and sorted tags for each agent and server resource, excluding blank tags."""
    agent_tags = (
        filter_current(identifications)
        .filter(not_null(AGENT_KEY))
        .select(
            col(AGENT_KEY).alias("subject_id"),
            explode_outer(_normalize_tag_array(col("tags"))).alias("tag"),
        )
        .groupBy("subject_id")
        .agg(
            lit("agent").alias("subject_kind"),
            sort_array(collect_set("tag")).alias("tags"),
        )
    )
    section = sections.RESOURCES.only("tags")
    resource_tags = get_latest_resources(
        parse_valid_cards(deliveries, section), section
    ).select(
        lit("resource").alias("subject_kind"),
        "mcp_server_id",
        col("identifier").alias("subject_id"),
        _normalize_tag_array(split_list(col("tags"))).alias("tags"),
    )
    return union_all([resource_tags, agent_tags])
