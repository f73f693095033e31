"""Parsing and normalization of free-text labels, string-encoded lists and network addresses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from govlake.functions.json import parse_string_array

_SCHEME_AND_AUTHORITY_PATTERN = r"\A(?:jdbc:)?+([a-z][a-z0-9+.-]*)://([^/?#;]*)"


def is_filled(text: Column | str) -> Column:
    """Return false for null, empty and space-only strings, and true otherwise."""
    return coalesce(trim(text) != "", lit(False))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a free-text label."""
    return lower(trim(text))


def words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens; return an empty array for null."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def split_list(text: Column) -> Column:
    """Parse the text as a JSON array of strings, falling back to splitting on commas."""
    return coalesce(parse_string_array(text), split(text, ","))


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def endpoint(address: Column) -> Column:
    """Parse an address into a struct of `scheme`, `host` and `has_credentials`, omitting the credentials themselves.

    Scheme and host are null for text that does not start like a URL, after an optional `jdbc:` prefix.
    """
    normalized_address = translate(trim(address), ascii_uppercase, ascii_lowercase)
    authority = regexp_extract(normalized_address, _SCHEME_AND_AUTHORITY_PATTERN, 2)
    return struct(
        _null_if_empty(
            regexp_extract(normalized_address, _SCHEME_AND_AUTHORITY_PATTERN, 1)
        ).alias("scheme"),
        _null_if_empty(
            regexp_replace(substring_index(authority, "@", -1), r":[0-9]+\z", "")
        ).alias("host"),
        authority.contains("@").alias("has_credentials"),
    )
