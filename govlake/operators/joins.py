"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from govlake.operators.frames import get_shuffle_partitions

TILE_ROWS = 512


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, in a form that allows AQE skew join optimization.

    Spark splits a skewed join partition only if both sides come straight from a shuffle and the next step does
    not rely on the join's partitioning. A plain join next to an aggregate on the same keys fails both
    conditions. Null-safe keys are partitioned differently from plain ones, so this join meets both.

    Keys may be skewed in `left`. Only an inner join supports skew in `right` instead.
    """
    renamed = right.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    condition = expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys))
    return left.join(renamed, condition, how).drop(*[f"_other_{key}" for key in keys])


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame that grows with the other side of the join.

    Every broadcast passes through the driver, and Spark evaluates each in isolation, however many a multi-table
    job creates.
    """
    return df.hint("merge")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match one of the distinct rows of `keys_df` on all of its columns."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match none of the distinct rows of `keys_df` on all of its columns."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def get_skewed_key_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """`(key, left_rows, right_rows)` for the keys that need more than one tile."""
    tagged_keys = left.selectExpr(key, "1 AS is_left").union(right.selectExpr(key, "0"))
    key_counts = tagged_keys.groupBy(key).agg(
        expr("sum(is_left) AS left_rows"), expr("sum(1 - is_left) AS right_rows")
    )
    return key_counts.filter(greatest("left_rows", "right_rows") > TILE_ROWS)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides, where the output far exceeds the input.

    The rows of each key in `key_counts` are hashed into buckets, and each pair of a left and a right bucket is a
    tile. Tiles are assigned to partitions round-robin. The counts may be estimates: they affect only performance.
    """

    def get_bucket_count(side: str) -> Column:
        return expr(f"greatest(ceil({side}_rows / {TILE_ROWS}), 1)")

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = null_safe_join(df, key_counts, [key]).select(
            "*",
            pmod(xxhash64(*df.columns), get_bucket_count(side)).alias(f"_{side}_band"),
            explode(sequence(lit(0), get_bucket_count(other_side) - 1)).alias(
                f"_{other_side}_band"
            ),
        )
        return salted.select(
            *df.columns, tile_id.alias("_tile"), partition_id.alias("_task")
        ).repartitionById(num_partitions, "_task")

    num_partitions = get_shuffle_partitions(left)
    tile_id = col("_left_band") * get_bucket_count("right") + col("_right_band")
    partition_id = pmod(F.hash(key) + tile_id, lit(num_partitions)).cast("int")
    joined = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left"), [key, "_tile", "_task"]
    )
    return joined.drop("_tile", "_task")
