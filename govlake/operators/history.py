"""SCD Type 2 history. A version is valid over `[valid_from_ts, valid_to_ts)`; a null end means open-ended."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    unix_micros,
    when,
)

from govlake.functions.hashing import record_hash
from govlake.functions.times import timestamp_literal
from govlake.operators.latest import latest
from govlake.operators.sequences import (
    drop_consecutive_duplicates,
    max_preceding,
    add_window_columns,
    profile_keys,
)

_END_OF_TIME = 2**63 - 1


def filter_current(history: DataFrame) -> DataFrame:
    return history.filter("is_current")


def filter_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at `as_of`. On a boundary, the newer version applies."""
    as_of_ts = timestamp_literal(as_of)
    valid_to = col("valid_to_ts")
    return history.filter(
        (col("valid_from_ts") <= as_of_ts) & (valid_to.isNull() | (valid_to > as_of_ts))
    )


def build_scd2_history(
    observations: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions from observations with `ingested_at` and `ingest_id` columns.

    Only the highest `ingest_id` is kept per key and timestamp. A version starts whenever a tracked column differs
    from the previous observation, so A, A, B, A gives three versions. Untracked columns come from the version's
    first observation, and `last_seen` is the timestamp of its last.
    """
    dedup_keys = [*keys, "ingested_at"]
    value_cols = [column for column in observations.columns if column not in dedup_keys]
    deduplicate = partial(
        latest, keys=dedup_keys, ranked=["ingest_id", *tracked_cols, *value_cols]
    )
    return drop_consecutive_duplicates(
        observations,
        profile_keys(observations, *keys),
        ["ingested_at"],
        tracked_cols,
        deduplicate,
    ).select(
        *keys,
        *value_cols,
        "last_seen",
        record_hash(*tracked_cols).alias("record_hash"),
        expr("ingested_at AS valid_from_ts"),
        expr("next_start AS valid_to_ts"),
        expr("next_start IS NULL AS is_current"),
        expr("ingested_at AS created_ts"),
        expr("coalesce(next_start, ingested_at) AS updated_ts"),
    )


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with inconsistent history, counting current rows, duplicates, invalid intervals, gaps and overlaps.

    Exact duplicates count only towards `copy_count`. An interval is invalid if it has no start or does not end
    after its start. Each valid interval is compared with the latest end among the preceding ones.
    """
    order_cols = ["valid_from_ts", "valid_to_ts"]
    is_valid = expr(
        "valid_from_ts IS NOT NULL AND (valid_to_ts IS NULL OR valid_to_ts > valid_from_ts)"
    )
    intervals = (
        history.groupBy(*history.columns)
        .agg(expr("count(*) - 1 AS copies"))
        .groupBy(*keys, *order_cols)
        .agg(
            count("*").alias("versions"),
            F.sum("copies").alias("copies"),
            count_if("is_current").alias("flagged"),
        )
        .withColumn("sound", is_valid)
    )
    end_micros = when(
        col("sound"), coalesce(unix_micros("valid_to_ts"), lit(_END_OF_TIME))
    )
    return (
        add_window_columns(
            intervals,
            profile_keys(history, *keys),
            order_cols,
            covered_until=max_preceding(end_micros),
        )
        .groupBy(*keys)
        .agg(
            expr("sum(flagged) AS current_count"),
            expr("sum(copies) AS copy_count"),
            expr("sum(if(sound, 0, versions)) AS bad_interval_count"),
            expr(
                "count_if(sound AND unix_micros(valid_from_ts) > covered_until) AS gap_count"
            ),
            expr("""count_if(sound AND unix_micros(valid_from_ts) < covered_until)
                + sum(if(sound, versions - 1, 0)) AS overlap_count"""),
        )
        .filter(
            "current_count != 1 OR copy_count + bad_interval_count + gap_count + overlap_count > 0"
        )
    )
