"""Migrate an inventory to another catalog and validate the copy against its source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, sha2, unhex

from govlake.model.tables import Table
from govlake.operators.frames import conform_to_schema, union_all
from govlake.plans.catalog import Catalog
from govlake.session import run_concurrently
from govlake.sources.lake import find_differing_days


def migrate(sources: Mapping[Table, DataFrame], target: Catalog) -> None:
    """Install all tables in the target and copy the source rows unchanged, filling missing columns with nulls.

    Each table is then read back through the catalog and compared with its source. The migration is idempotent:
    a rerun completes an interrupted copy and otherwise writes nothing.
    """

    def copy_and_validate(table: Table, source_df: DataFrame) -> None:
        target.lake.replace(table, source_df)
        differing_days = find_differing_days(
            table,
            conform_to_schema(source_df, table.schema),
            target.lake.spark.table(target.name(table)),
        )
        if differing_days:
            raise RuntimeError(
                f"{target.name(table)} differs from its source on {', '.join(sorted(differing_days))}."
            )

    target.install()
    run_concurrently(
        target.lake.spark,
        [
            partial(copy_and_validate, table, source_df)
            for table, source_df in sources.items()
        ],
    )


def profile_columns(sources: Mapping[Table, DataFrame], target: Catalog) -> DataFrame:
    """Return row, null and distinct counts for each migrated column, flagging columns missing from the source."""

    def unpivot_table(table: Table, source_df: DataFrame) -> DataFrame:
        target_df = target.lake.spark.table(target.name(table)).withColumn(
            "weight", lit(1)
        )
        # Add a zero-weight placeholder row so the columns of an empty table still appear in the profile.
        target_df = union_all(
            [target_df, target.lake.spark.range(1).selectExpr("0 AS weight")]
        )
        json_options = (
            "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timeZone', 'UTC')"
        )
        stack_args = ", ".join(
            f"'{name}', {name not in source_df.columns}, IF(`{name}` IS NULL, NULL, to_json(array(`{name}`), {json_options}))"
            for name in table.columns
        )
        stack_expr = f"stack({len(table.columns)}, {stack_args}) AS (column_name, is_added, value)"
        return target_df.selectExpr(
            f"'{table.name}' AS table_name", stack_expr, "weight"
        )

    group_columns = ["table_name", "column_name", "is_added"]
    return (
        union_all(
            unpivot_table(table, source_df) for table, source_df in sources.items()
        )
        .groupBy(*group_columns, unhex(sha2("value", 256)).alias("digest"))
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*group_columns)
        .agg(
            F.sum("weight").alias("row_count"),
            expr("sum(IF(digest IS NULL, weight, 0)) AS null_count"),
            count("digest").alias("distinct_count"),
        )
    )
