"""Register the published tables in the Spark catalog so they can be queried by name."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from govlake.model.tables import LAYERS, PUBLISHED_TABLES, Table
from govlake.operators.frames import create_literal_df, union_all
from govlake.session import Result, run_concurrently
from govlake.sources.folders import Folder
from govlake.sources.lake import DAY, Lake

log = logging.getLogger(__name__)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Catalog:
    """Manages the `catalog_raw`, `catalog_core` and `catalog_curated` namespaces for one lake.

    Namespaces are created in the Spark catalog `catalog_name`, or in the current catalog if it is not set. Use
    `prefix` to share a catalog between lakes. Statements are retried because a metastore or object store may reject
    them while it is starting up.
    """

    lake: Lake
    prefix: str = ""
    attempts: int = 20
    pause_seconds: float = 5
    catalog_name: str | None = None

    def namespace(self, layer: str) -> str:
        unqualified_name = f"{self.prefix}catalog_{layer}"
        return (
            f"`{self.catalog_name}`.{unqualified_name}"
            if self.catalog_name
            else unqualified_name
        )

    def name(self, table: Table) -> str:
        return f"{self.namespace(table.layer)}.{table.name}"

    def install(self) -> None:
        """Create any missing namespaces and tables. Existing data is preserved and becomes queryable."""
        is_built_in = self.catalog_name in (None, "spark_catalog")
        if not (
            is_built_in
            or self.lake.spark.conf.get(f"spark.sql.catalog.{self.catalog_name}", None)
        ):
            raise ValueError(f"The session has no catalog named {self.catalog_name}.")
        for layer in LAYERS:
            location = _quote_sql_string(f"{self.lake.root.uri}/{layer}")
            self._execute(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} LOCATION {location}"
            )
        run_concurrently(
            self.lake.spark,
            [partial(self._install_table, table) for table in PUBLISHED_TABLES],
        )

    def installed_tables(self) -> DataFrame:
        """List the registered tables with their declared column count, partition source and row count."""
        spark = self.lake.spark
        metadata_rows, table_dfs = [], []
        for layer in LAYERS:
            namespace = self.namespace(layer)
            for table_info in spark.sql(f"SHOW TABLES IN {namespace}").collect():
                if table_info.isTemporary:
                    continue
                name = f"{namespace}.{table_info.tableName}"
                df = spark.table(name)
                column_count = sum(column != DAY for column in df.columns)
                partition_source = self._properties(name).get("partition_source")
                metadata_rows.append(
                    (
                        name,
                        f"catalog_{layer}",
                        table_info.tableName,
                        column_count,
                        partition_source,
                    )
                )
                table_dfs.append(df.select(lit(name).alias("name")))
        row_counts = (
            union_all(table_dfs).groupBy("name").agg(count("*").alias("row_count"))
        )
        metadata_df = create_literal_df(
            spark,
            ["name", "namespace", "table_name", "column_count", "partition_source"],
            metadata_rows,
        )
        return (
            metadata_df.join(row_counts, "name", "left")
            .fillna(0, ["row_count"])
            .drop("name")
        )

    def _install_table(self, table: Table) -> None:
        name = self.name(table)
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema
        )
        partition_clause = f"PARTITIONED BY ({DAY} date)" if table.day_of else ""
        properties = {"lake_root": self.lake.root.uri, "partition_source": table.day_of}
        properties_sql = ", ".join(
            f"{key} = {_quote_sql_string(value)}"
            for key, value in properties.items()
            if value
        )
        self._retry(Folder(self.lake.spark, self.lake.location(table)).create)
        self._execute(
            f"""CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS (compression = 'snappy')
            {partition_clause} LOCATION {_quote_sql_string(self.lake.location(table))} TBLPROPERTIES ({properties_sql})"""
        )
        root = self._properties(name).get("lake_root")
        if root != self.lake.root.uri:
            raise ValueError(
                f"{name} already exists and belongs to {root or 'something else'}; choose a prefix."
            )
        self._retry(partial(self.lake.publish_as, table, name))

    def _properties(self, name: str) -> dict[str, str]:
        return dict(self._execute(f"SHOW TBLPROPERTIES {name}").collect())

    def _execute(self, statement: str) -> DataFrame:
        return self._retry(partial(self.lake.spark.sql, statement))

    def _retry(self, operation: Callable[[], Result]) -> Result:
        for attempt in range(1, self.attempts):
            try:
                return operation()
            except (PySparkException, Py4JJavaError) as error:
                log.warning(
                    "Attempt %d of %d failed: %s", attempt, self.attempts, error
                )
                sleep(self.pause_seconds)
        return operation()
