"""Skew-aware window functions that never process a hot key in a single task.

Non-skewed keys use a regular window, which takes one shuffle. A key is *hot* if it has more rows than an average
shuffle partition. Its rows are range-partitioned by the key and sort columns into evenly sized *blocks*, and the
window is evaluated within each block. A second window then brings together only the few *boundary rows* of each
block to propagate values across blocks. Results do not depend on which keys are hot or where the boundaries fall.

`order_by` must uniquely order the rows of each key; nulls sort first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    first,
    greatest,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from govlake.operators.frames import get_shuffle_partitions

LEAST_HOT_ROWS = 1_000
_BLOCK_BOUNDARY = -1


@dataclass(frozen=True)
class KeyProfile:
    """Key columns and the hashes of their hot key values."""

    columns: tuple[str, ...]
    hot_hashes: tuple[int, ...]


def profile_keys(df: DataFrame, *columns: str) -> KeyProfile:
    """Detect hot keys. There are always fewer hot keys than shuffle partitions.

    Only the key columns are read, so it is cheapest to profile the data before deduplication.
    """
    num_partitions = get_shuffle_partitions(df)
    counts = df.select(xxhash64(*columns).alias("hash")).rollup("hash").count()
    top_counts = dict(
        counts.filter(col("count") >= LEAST_HOT_ROWS)
        .orderBy(desc("count"))
        .head(num_partitions + 1)
    )
    total_rows = top_counts.pop(None, 0)
    return KeyProfile(
        columns,
        tuple(
            key
            for key, count in top_counts.items()
            if count * num_partitions > total_rows
        ),
    )


def _apply_skew_aware_window(
    df: DataFrame,
    keys: KeyProfile,
    order_by: Sequence[str],
    compute_block: Callable[[DataFrame, WindowSpec], DataFrame],
    merge_blocks: Callable[[DataFrame, WindowSpec, WindowSpec], DataFrame],
    added_columns: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply `compute_block` to all rows, then `merge_blocks` to the rows of hot keys.

    `merge_blocks` also receives a window partitioned by `_lane`, a column it must populate. Boundary rows share one
    `_lane` value per key; all other rows use their block ID and just pass through.
    """
    key_window = Window.partitionBy(*keys.columns).orderBy(*order_by)
    block_window, boundary_window = (
        Window.partitionBy(*keys.columns, column).orderBy(*order_by)
        for column in ("_block", "_lane")
    )
    output_columns = [*df.columns, *added_columns]

    def apply_regular_window(subset_df: DataFrame) -> DataFrame:
        return compute_block(
            (
                deduplicate(subset_df.repartition(*keys.columns))
                if deduplicate
                else subset_df
            ),
            key_window,
        ).select(*output_columns)

    if not keys.hot_hashes:
        return apply_regular_window(df)
    is_hot = xxhash64(*keys.columns).isin(*keys.hot_hashes)
    hot_df = deduplicate(df.filter(is_hot)) if deduplicate else df.filter(is_hot)
    blocks_df = hot_df.repartitionByRange(*keys.columns, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    merged_df = merge_blocks(
        compute_block(blocks_df, block_window), block_window, boundary_window
    )
    return apply_regular_window(df.filter(~is_hot)).union(
        merged_df.select(*output_columns)
    )


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Lag:
    """The value `steps` rows before the current row, or null if there is no such row."""

    value: Column | str
    steps: int = 1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows. `merge` combines two partial aggregates, either of which may be null."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def max_preceding(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def last_preceding(value: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value before the current row."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda acc, x: coalesce(x, acc),
    )


def count_preceding() -> RunningAggregate:
    return RunningAggregate(
        lit(1), F.sum, lambda acc, x: zeroifnull(acc) + zeroifnull(x)
    )


def add_window_columns(
    df: DataFrame,
    keys: KeyProfile,
    order_by: Sequence[str],
    **specs: Lag | RunningAggregate,
) -> DataFrame:
    """Add lag and running aggregate columns, computed over the preceding rows of each key."""
    lags = {name: spec for name, spec in specs.items() if isinstance(spec, Lag)}
    aggregates = {
        name: spec for name, spec in specs.items() if isinstance(spec, RunningAggregate)
    }
    max_offset = max((lag.steps for lag in lags.values()), default=1)

    def compute_block(blocks_df: DataFrame, block_window: WindowSpec) -> DataFrame:
        columns = {
            name: F.lag(lag.value, lag.steps).over(block_window)
            for name, lag in lags.items()
        }
        for name, agg in aggregates.items():
            columns[name] = agg.merge(
                lit(None),
                agg.aggregate(agg.value).over(_preceding_window(block_window)),
            )
        return blocks_df.withColumns(columns)

    def merge_blocks(
        blocks_df: DataFrame, block_window: WindowSpec, boundary_window: WindowSpec
    ) -> DataFrame:
        is_head = F.lag("_block", max_offset).over(block_window).isNull()
        is_tail = lead("_block", max_offset).over(block_window).isNull()
        is_last = lead("_block").over(block_window).isNull()
        boundary_columns = {
            "_is_head": is_head,
            "_lane": when(is_head | is_tail, _BLOCK_BOUNDARY).otherwise(col("_block")),
        }
        propagated_columns, merged_columns = {}, {}
        for name, lag in lags.items():
            propagated_columns[name] = when(
                col("_is_head"), F.lag(lag.value, lag.steps).over(boundary_window)
            ).otherwise(col(name))
        for name, agg in aggregates.items():
            boundary_columns[f"_whole_{name}"] = when(
                is_last, agg.aggregate(agg.value).over(_cumulative_window(block_window))
            )
            propagated_columns[f"_carried_{name}"] = agg.aggregate(
                f"_whole_{name}"
            ).over(_preceding_window(boundary_window))
            merged_columns[name] = agg.merge(
                first(f"_carried_{name}").over(_cumulative_window(block_window)),
                col(name),
            )
        return (
            blocks_df.withColumns(boundary_columns)
            .withColumns(propagated_columns)
            .withColumns(merged_columns)
        )

    return _apply_skew_aware_window(
        df, keys, order_by, compute_block, merge_blocks, list(specs)
    )


def drop_consecutive_duplicates(
    df: DataFrame,
    keys: KeyProfile,
    order_by: Sequence[str],
    compare_columns: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal `compare_columns`, using null-safe equality.

    The first `order_by` column is the timestamp and must not be null. `last_seen` is the timestamp of the run's last
    row. `next_start` is the timestamp of the next run's first row, or null for a key's last run.

    `deduplicate` runs first to collapse rows with the same key and sort values into one. For non-skewed keys it
    reuses the window's shuffle.
    """
    time_column = order_by[0]
    values = struct(*compare_columns)

    def compute_block(blocks_df: DataFrame, block_window: WindowSpec) -> DataFrame:
        helper_columns = {
            "_repeats": F.lag(values).over(block_window).eqNullSafe(values),
            "_time_before": F.lag(time_column).over(block_window),
            "_block_end": F.max(time_column).over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
        run_end_columns = {
            "next_start": lead(time_column).over(block_window),
            "last_seen": coalesce(
                lead("_time_before").over(block_window), "_block_end"
            ),
        }
        return (
            blocks_df.withColumns(helper_columns)
            .filter("NOT _repeats")
            .withColumns(run_end_columns)
        )

    def merge_blocks(
        partial_runs: DataFrame, _: WindowSpec, boundary_window: WindowSpec
    ) -> DataFrame:
        """Merge runs that span blocks, keeping the first partial run with the end timestamps of the last."""
        is_continuation = col("_time_before").isNull() & F.lag(values).over(
            boundary_window
        ).eqNullSafe(values)
        run_end = struct(
            "last_seen",
            coalesce("next_start", lead(time_column).over(boundary_window)).alias(
                "next_start"
            ),
        )
        return (
            partial_runs.withColumn(
                "_lane",
                expr(
                    f"if(_time_before IS NULL OR next_start IS NULL, {_BLOCK_BOUNDARY}, _block)"
                ),
            )
            .withColumns({"_starts": ~is_continuation, "_ending": run_end})
            .withColumn(
                "_run", count_if("_starts").over(_cumulative_window(boundary_window))
            )
            .withColumn(
                "_ending",
                F.max("_ending").over(
                    Window.partitionBy(*keys.columns, "_lane", "_run")
                ),
            )
            .filter("_starts")
            .select(*df.columns, "_ending.*")
        )

    return _apply_skew_aware_window(
        df,
        keys,
        order_by,
        compute_block,
        merge_blocks,
        ["last_seen", "next_start"],
        deduplicate,
    )
