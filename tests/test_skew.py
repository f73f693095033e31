"""Data skew tests: a hot key with a third of all rows must not be processed by a single task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from govlake.operators.frames import number_duplicates
from govlake.operators.joins import get_skewed_key_counts, null_safe_join, tiled_join
from govlake.operators.latest import latest
from govlake.operators.sequences import (
    Lag,
    drop_consecutive_duplicates,
    count_preceding,
    add_window_columns,
    profile_keys,
)
from tests.building import settings
from tests.comparing import row_multiset

ROWS = 90_000


def skewed_df(spark):
    key_expr = "if(id % 3 = 0, 'hot', string(id % 5000)) AS key"
    return spark.range(0, ROWS, 1, 12).selectExpr(key_expr, "id", "id % 7 AS value")


def largest_partition_share(df) -> float:
    partition_sizes = row_multiset(
        df.withColumn("task", spark_partition_id()).toArrow(), "task"
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_window_operators_distribute_hot_key_across_partitions(spark):
    with settings(
        spark, {"adaptive.coalescePartitions.enabled": False, "shuffle.partitions": 48}
    ):
        df = skewed_df(spark)
        key_profile = profile_keys(df, "key")
        assert len(key_profile.hot_hashes) == 1
        assert (
            largest_partition_share(
                add_window_columns(df, key_profile, ["id"], before=Lag("value"))
            )
            < 0.06
        )
        assert (
            largest_partition_share(
                add_window_columns(df, key_profile, ["id"], earlier=count_preceding())
            )
            < 0.06
        )
        assert (
            largest_partition_share(
                drop_consecutive_duplicates(df, key_profile, ["id"], ["value"])
            )
            < 0.06
        )


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark, capsys):
    skew_conf = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_conf):
        df = skewed_df(spark)
        joined = null_safe_join(
            df, df.groupBy("key").agg(F.max("id").alias("newest")), ["key"]
        )
        assert "skew=true" in final_plan(
            joined.groupBy("key").agg(expr("sum(newest - id)")), capsys
        )


@pytest.mark.parametrize(
    "left_rows, right_rows", [(3000, 3000), (30_000, 1), (1, 30_000)]
)
@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_tiled_join_distributes_hot_key_output_across_partitions(
    spark, left_rows, right_rows, broadcast_limit
):
    left = spark.range(0, left_rows, 1, 1).selectExpr(
        "string(id < 0) AS key", "id AS one"
    )
    right = spark.range(0, right_rows, 1, 1).selectExpr(
        "string(id < 0) AS key", "id AS other"
    )
    joined = tiled_join(left, right, "key", get_skewed_key_counts(left, right, "key"))
    conf = {
        "autoBroadcastJoinThreshold": broadcast_limit,
        "adaptive.coalescePartitions.minPartitionSize": "1m",
    }
    with settings(spark, conf):
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == left_rows * right_rows
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_latest_uses_partial_aggregation_before_shuffle(spark, capsys):
    plan = final_plan(latest(skewed_df(spark), ["key"], ["id", "value"]), capsys)
    assert "partial_max" in plan and "Window" not in plan


def test_number_duplicates_distributes_hot_key_across_tasks(spark):
    numbered_df = number_duplicates(skewed_df(spark).select("key"), "copy").withColumn(
        "task", spark_partition_id()
    )
    hot_key_df = numbered_df.filter("key = 'hot'")
    *counts, task_count = hot_key_df.selectExpr(
        "count(*)", "count(DISTINCT copy)", "max(copy)", "count(DISTINCT task)"
    ).first()
    assert counts == [ROWS // 3] * 3 and task_count > 1
    assert numbered_df.count() == ROWS
