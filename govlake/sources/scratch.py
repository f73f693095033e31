"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from govlake.sources.folders import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


class Scratch:
    """A private temporary directory for intermediate tables.

    It is deleted when its `with` block exits. Without a `with` block it is deleted when the application exits,
    which suits lazily evaluated DataFrames that are returned to the caller.
    """

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        self._folder.remove_at_exit()
        self.uri = self._folder.uri
        self._kept: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage and giving Spark accurate size statistics."""
        name = uuid4().hex
        df.write.parquet(f"{self.uri}/{name}")
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(
            f"{self.uri}/{name}"
        )
        self._kept[materialized_df] = name
        return materialized_df

    def discard(self, df: DataFrame) -> None:
        """Delete the files of a DataFrame returned by `keep` once it is no longer needed. Ignore other DataFrames."""
        if df in self._kept:
            self._folder.remove_entry(self._kept.pop(df))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()
