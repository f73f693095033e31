"""Hash functions for change detection and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json

_CANONICAL_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def text_hash(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the exact UTF-8 text."""
    return sha2(text, 256)


def record_hash(*columns: Column | str) -> Column:
    """Return the SHA-256 of named columns. The hash is field-sensitive and distinguishes null from empty strings."""
    return text_hash(to_json(struct(*columns), _CANONICAL_JSON_OPTIONS))
