"""Point-in-time joins that avoid a cross product of each key's rows and versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from govlake.operators.frames import not_null, union_all
from govlake.operators.joins import null_safe_join
from govlake.operators.sequences import (
    KeyProfile,
    count_preceding,
    last_preceding,
    add_window_columns,
    profile_keys,
)

# Decompose the position range [low, high) into aligned power-of-two segment tree cells, at most two per level.
_TILING_CELLS = """
    inline(flatten(transform(
        sequence(0, length(bin(high - low)) - 1),
        level -> transform(
            filter(
                array(shiftright(low - 1, level) + 1, shiftright(high, level) - 1),
                (cell, side) -> cell % 2 != side
                    AND shiftleft(cell, level) >= low AND shiftleft(cell + 1, level) <= high),
            cell -> named_struct('level', level, 'cell', cell)))))
"""

# The cell that contains a position at each level. Positions are 1-based, so higher levels are never used.
_ENCLOSING_CELLS = """
    inline(transform(
        sequence(0, length(bin(position)) - 1),
        level -> named_struct('level', level, 'cell', shiftright(position, level))))
"""


def build_timeline(
    versions: DataFrame, keys: Sequence[str], ranked: Sequence[str]
) -> DataFrame:
    """Flatten possibly overlapping versions into a timeline where `version` is effective from `since` (null in gaps).

    Where versions overlap, the one with the highest `ranked` values takes precedence. Each key's interval
    boundaries are numbered chronologically and a segment tree over those positions is built with joins, so
    n versions produce O(n log n) rows even if all of them overlap.
    """
    valid_versions = (
        versions.filter(not_null(*keys, "valid_from_ts"))
        .filter("valid_to_ts IS NULL OR valid_to_ts > valid_from_ts")
        .select(*keys, "valid_from_ts", "valid_to_ts", struct(*ranked).alias("version"))
        .distinct()
    )
    bounds = valid_versions.selectExpr(
        "*", "explode(array(valid_from_ts, valid_to_ts)) AS since"
    )
    bounds = bounds.withColumn("never", isnull("since"))
    version_cols = ["version", "valid_from_ts", "valid_to_ts"]
    numbered_bounds = add_window_columns(
        bounds,
        profile_keys(versions, *keys),
        ["never", "since", *version_cols],
        earlier=count_preceding(),
    )
    numbered_bounds = numbered_bounds.withColumn("position", col("earlier") + 1)
    cell_keys = [*keys, "level", "cell"]
    max_version_per_cell = (
        numbered_bounds.groupBy(*keys, *version_cols)
        .agg(F.min("position").alias("low"), F.max("position").alias("high"))
        .selectExpr(*keys, "version", _TILING_CELLS)
        .groupBy(*cell_keys)
        .agg(F.max("version").alias("version"))
    )
    boundary_cells = (
        numbered_bounds.filter("NOT never")
        .groupBy(*keys, "since")
        .agg(F.max("position").alias("position"))
        .selectExpr(*keys, "since", _ENCLOSING_CELLS)
    )
    return (
        null_safe_join(boundary_cells, max_version_per_cell, cell_keys)
        .groupBy(*keys, "since")
        .agg(F.max("version").alias("version"))
    )


def join_as_of(
    df: DataFrame, timeline: DataFrame, keys: KeyProfile, time_col: str, row_id_col: str
) -> DataFrame:
    """Add to each row the `version` from its key's latest timeline entry at or before `time_col`, or null.

    `row_id_col` lets rows with the same key and timestamp, including nulls, be distributed across tasks.
    """
    combined = union_all(
        [
            df.withColumn("_is_row", lit(True)),
            timeline.selectExpr(
                *keys.columns,
                f"since AS {time_col}",
                "struct(version) AS _step",
                "false AS _is_row",
            ),
        ]
    )
    return (
        add_window_columns(
            combined,
            keys,
            [time_col, "_is_row", row_id_col],
            _in_force=last_preceding("_step"),
        )
        .filter("_is_row")
        .select(*df.columns, "_in_force.version")
    )
