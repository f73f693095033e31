"""JSON parsing with strict syntax validation (RFC 8259) and lenient type handling.

On its own, `from_json` ignores content after the first value, cannot distinguish syntax errors from type mismatches,
misparses arrays of objects that contain a scalar, and reformats decimals that it reads as strings. This module works
around those limitations. Typical documents take a fast path and are parsed once. The rest fall back to
element-by-element parsing, with strings and numbers tagged to preserve their JSON type and original formatting.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Randomly generated to avoid collisions with document content. Never appears in the output.
_MARKER = f"m{secrets.token_hex(12)}"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_BODY_PATTERN}(?=\s*+:))*+)"({_STRING_BODY_PATTERN})'
)
_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN})*+)([0-9-][0-9.eE+-]*+)'
# Matches any number except integers and short decimals such as 7.25 or 3.0, which round-trip through a double.
_REFORMATTED_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|(?!-?[0-9]{1,3}\.(?:0|[0-9]{0,2}[1-9])[\s,\]}])-?[0-9]++[.eE][0-9.eE+-]*+)[\s,\]}]"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once regardless of how often `func` references it."""
    return transform(array(value), func)[0]


def _parse_with_sentinel(text: Column, element_type: DataType, sentinel: str) -> Column:
    """Parse the text as an array element followed by a sentinel; return null on a syntax error or type mismatch.

    Input with multiple values lengthens the array, and input that closes the array early drops the sentinel.
    """
    schema = StructType(
        [
            StructField(_MARKER, ArrayType(element_type)),
            StructField("rejected", StringType()),
        ]
    )
    wrapped_json = concat(
        lit(f'{{"{_MARKER}":['), try_validate_utf8(text), lit(f",{sentinel}]}}")
    )
    return _bind_once(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            parsed["rejected"].isNull() & (size(parsed[_MARKER]) == 2), parsed[_MARKER]
        ),
    )


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type. The result is never null."""
    return _parse_with_sentinel(text, StringType(), f'"{_MARKER}"')[1].eqNullSafe(
        _MARKER
    )


def _wrap_in_object(text: Column, data_type: DataType) -> tuple[Column, StructType]:
    return concat(lit('{"value":'), text, lit("}")), StructType(
        [StructField("value", data_type)]
    )


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse the text as `data_type`; return null unless it is strict JSON with a matching top-level type.

    A nested value of the wrong type becomes null without affecting sibling values. A string field that contains
    a non-string JSON value gets that value's compact JSON, with the original number formatting preserved.
    """
    if not isinstance(data_type, StructType):
        return when(
            is_json(text), parse_json(*_wrap_in_object(text, data_type))["value"]
        )

    strings_tagged = regexp_replace(text, _STRING_VALUE_PATTERN, f'$1"{_MARKER}=$2')
    tagged_json = regexp_replace(
        strings_tagged, _NUMBER_PATTERN, f'$1"{_MARKER}<$2>{_MARKER}"'
    )
    lenient_parsed = from_json(
        *_wrap_in_object(tagged_json, _build_lenient_schema(data_type)),
        _STRICT_JSON_OPTIONS,
    )["value"]
    fallback = when(is_json(text), _convert_to_schema(lenient_parsed, data_type))

    element_type = StructType([*data_type, StructField(_MARKER, BooleanType())])
    fast_path = when(
        ~text.rlike(_REFORMATTED_NUMBER_PATTERN),
        _parse_with_sentinel(text, element_type, f'{{"{_MARKER}":true}}'),
    )
    return _bind_once(
        fast_path,
        lambda pair: when(pair[1][_MARKER], pair[0].dropFields(_MARKER)).otherwise(
            fallback
        ),
    )


def _build_lenient_schema(data_type: DataType) -> DataType:
    """Build a schema that reads tagged scalars and collection elements as strings, so they accept any JSON value."""
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    if isinstance(data_type, MapType):
        return MapType(StringType(), StringType())
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _build_lenient_schema(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def _convert_to_schema(lenient_parsed: Column, data_type: DataType) -> Column:
    """Convert a tagged, leniently parsed value to `data_type`. Uses SQL, which is much faster to build than Columns."""
    return call_function(
        "transform",
        array(lenient_parsed),
        expr(f"outline -> {_build_conversion_sql('outline', data_type)}"),
    )[0]


def _build_conversion_sql(value: str, data_type: DataType) -> str:
    """Build SQL that converts a leniently parsed value to `data_type`, parsing each collection element separately."""

    def build_element_sql(element_type: DataType) -> str:
        lenient_schema = _build_lenient_schema(element_type)
        if lenient_schema == StringType():
            return _build_conversion_sql("element", element_type)
        return f"transform(array(from_json(element, '{lenient_schema.json()}')), part -> {_build_conversion_sql('part', element_type)})[0]"

    if isinstance(data_type, ArrayType):
        return (
            f"transform({value}, element -> {build_element_sql(data_type.elementType)})"
        )
    if isinstance(data_type, MapType):
        return f"transform_values({value}, (name, element) -> {build_element_sql(data_type.valueType)})"
    if isinstance(data_type, StructType):
        field_exprs = [
            f"'{field.name}', {_build_conversion_sql(f'{value}.`{field.name}`', field.dataType)}"
            for field in data_type
        ]
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
    if isinstance(data_type, BooleanType):
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    untagged = (
        f"""regexp_replace({value}, '{_MARKER}=|"?{_MARKER}<|>{_MARKER}"?', '')"""
    )
    if isinstance(data_type, StringType):
        return untagged
    if isinstance(data_type, VariantType):
        return f"IF(startswith({value}, '{_MARKER}='), CAST({untagged} AS variant), try_parse_json({untagged}))"
    return f"IF(startswith({value}, '{_MARKER}<'), try_cast({untagged} AS {data_type.simpleString()}), NULL)"


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array containing only strings and nulls; return null for any other input."""
    inferred_schema = schema_of_variant(try_parse_json(text))
    is_string_array = (
        text.contains("[")
        & inferred_schema.isin("ARRAY<STRING>", "ARRAY<VOID>")
        & is_json(text)
    )
    return when(is_string_array, from_json(text, ArrayType(StringType())))
