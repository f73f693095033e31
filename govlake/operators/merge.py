"""Upsert logic for tables with `created_ts` and `updated_ts` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from govlake.operators.joins import null_safe_join, disable_broadcast


def add_stored_timestamps(
    changes: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `is_stored`, `stored_created_ts` (earliest) and `stored_updated_ts` (latest) for each change's key."""
    stored_timestamps = target.groupBy(*keys).agg(
        F.min("created_ts").alias("stored_created_ts"),
        F.max("updated_ts").alias("stored_updated_ts"),
        lit(True).alias("is_stored"),
    )
    return null_safe_join(
        changes, disable_broadcast(stored_timestamps), keys
    ).withColumn("is_stored", isnotnull("is_stored"))


def filter_newer_changes(
    changes: DataFrame, target: DataFrame, keys: Sequence[str], ties_apply: bool = False
) -> DataFrame:
    """Return changes newer than their key's latest `updated_ts` in `target`, with the stored timestamps added."""
    comparison_op = ">=" if ties_apply else ">"
    return add_stored_timestamps(changes, target, keys).filter(
        f"stored_updated_ts IS NULL OR updated_ts {comparison_op} stored_updated_ts"
    )


def compute_upserts(
    changes: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert, with `action` set to INSERTED or UPDATED. Expects one change per key.

    Updates preserve the key's `created_ts`. Stale changes are dropped.
    """
    return filter_newer_changes(changes, target, keys).select(
        *changes.columns,
        expr("if(is_stored, stored_created_ts, updated_ts) AS created_ts"),
        expr("if(is_stored, 'UPDATED', 'INSERTED') AS action"),
    )
