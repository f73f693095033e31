"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

_DUPLICATES_PER_TASK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`. Missing columns become null and extra columns are dropped."""
    source_types = {field.name: field.dataType.simpleString() for field in df.schema}

    def build_column_expr(name: str, target_type: str) -> str:
        value = f"`{name}`" if name in source_types else "NULL"
        return (
            value
            if source_types.get(name) == target_type
            else f"CAST({value} AS {target_type}) AS `{name}`"
        )

    return df.selectExpr(
        *[
            build_column_expr(field.name, field.dataType.simpleString())
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def create_literal_df(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals, such as report rows that must appear even when their count is zero."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in zip(column_names, row)])
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_hash(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step with high fan-out.

    Adaptive query execution (AQE) sizes tasks by their input and would otherwise run that step on too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *columns)


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number identical rows 1, 2, ... in `output_col`, regardless of input partitioning or duplicate count."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    group_size = col("_copies")
    small_groups = counts.filter(group_size <= _DUPLICATES_PER_TASK).withColumn(
        "_from", lit(1)
    )
    large_groups = counts.filter(group_size > _DUPLICATES_PER_TASK).withColumn(
        "_from", explode(sequence(lit(1), group_size, lit(_DUPLICATES_PER_TASK)))
    )
    row_numbers = sequence(
        "_from", least(col("_from") + (_DUPLICATES_PER_TASK - 1), group_size)
    )
    return small_groups.unionByName(
        repartition_by_hash(large_groups, "_from", *df.columns)
    ).select(*df.columns, explode(row_numbers).alias(output_col))
