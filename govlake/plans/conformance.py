"""Detect card values that are loaded as null because they do not match their column's data type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    inline_outer,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    VariantType,
)

from govlake.functions.text import is_filled
from govlake.model import sections
from govlake.model.sections import Section
from govlake.model.support import FAILED_VALUES
from govlake.model.tables import SCORE_TYPE
from govlake.sources.cards import cast_to_field_type, with_parsed_card
from govlake.sources.lake import Lake
from govlake.sources.scratch import Scratch


def _get_checked_fields(section: Section) -> list[StructField]:
    """Return the boolean, score and timestamp fields. Only these can fail, since any JSON value casts to string."""
    return [
        field
        for field in section.item_type
        if not isinstance(field.dataType, (StringType, ArrayType))
    ]


_CHECKED_SECTIONS = [
    section.only(*[field.name for field in _get_checked_fields(section)])
    for section in sections.ALL
    if _get_checked_fields(section)
]


def _extract_field_values(section: Section, name: str) -> Column:
    """Return an array of the field's JSON values, one per section item. JSON null becomes SQL null."""
    path = f"card.{_field_path(section, name)}"
    values = col(path) if section.key else array(path)
    return transform(values, lambda value: when(~is_variant_null(value), value))


def _field_path(section: Section, name: str) -> str:
    return name if section.name == sections.HEADER.name else f"{section.name}.{name}"


def _matches_field_type(value: Column, field: StructField) -> Column:
    """Check a value against the field's type. Flags and scores must be JSON booleans and numbers, not strings."""
    if isinstance(field.dataType, BooleanType):
        return schema_of_variant(value) == "BOOLEAN"
    raw_value = (
        to_json(value).try_cast("double")
        if field.dataType == SCORE_TYPE
        else value.cast("string")
    )
    return cast_to_field_type(raw_value, field).isNotNull()


def _validate_field(section: Section, field: StructField) -> Column:
    """Build a struct with a card's value count for one field and the values that fail type conversion."""

    def build_failure(value: Column, index: Column) -> Column:
        details = struct(
            (index + 1).alias("item_position"), value.cast("string").alias("value")
        )
        return when(value.isNotNull() & ~_matches_field_type(value, field), details)

    values = _extract_field_values(section, field.name)
    return struct(
        lit(_field_path(section, field.name)).alias("field_path"),
        size(array_compact(values)).alias("value_count"),
        array_compact(transform(values, build_failure)).alias("failures"),
    )


def validate_field_types(deliveries: DataFrame) -> DataFrame:
    """Return `value_count` and `failures` for each populated, type-checked field of each valid card."""
    cards = with_parsed_card(
        deliveries, [section.read_as(VariantType()) for section in _CHECKED_SECTIONS]
    )
    checks = [
        _validate_field(section, field)
        for section in _CHECKED_SECTIONS
        for field in _get_checked_fields(section)
    ]
    return (
        cards.filter(is_filled("card.agent_id"))
        .select("ingest_id", "source_system", array(*checks).alias("checks"))
        .distinct()
        .select("ingest_id", "source_system", inline_outer("checks"))
        .filter("value_count > 0")
    )


def check_card_values(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Append failed values to `failed_card_values` and return counts by source system and field."""
    results_df = Scratch(lake.spark).keep(validate_field_types(deliveries))
    failures_df = results_df.select("*", inline("failures"))
    lake.append_new(
        FAILED_VALUES, failures_df, ["ingest_id", "field_path", "item_position"]
    )
    failure_count = size("failures")
    return results_df.groupBy("source_system", "field_path").agg(
        F.sum("value_count").alias("value_count"),
        F.sum(failure_count).alias("failed_count"),
        count_if(failure_count > 0).alias("failed_card_count"),
    )
