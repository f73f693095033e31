from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from govlake.model import tables
from govlake.plans.catalog import Catalog
from govlake.plans.migrate import migrate, profile_columns
from govlake.sources.lake import Lake
from tests.building import day, make_df


def test_published_table_schemas():
    assert Counter(table.layer for table in tables.PUBLISHED_TABLES) == {
        "raw": 2,
        "core": 21,
        "curated": 2,
    }
    assert [table.name for table in tables.PUBLISHED_TABLES if not table.day_of] == [
        "agent_resource"
    ]
    assert Counter(
        field.dataType.simpleString()
        for table in tables.PUBLISHED_TABLES
        for field in table.schema
    ) == {
        "string": 224,
        "timestamp": 57,
        "boolean": 16,
        "bigint": 11,
        "decimal(10,2)": 11,
        "int": 1,
        "array<string>": 1,
    }


def test_install_preserves_rows_and_catalog_reflects_later_writes(spark, lake):
    def make_tools_df(*timestamps):
        return make_df(
            spark,
            tables.TOOLS,
            [{"tool_id": str(ts), "created_ts": ts} for ts in timestamps],
        )

    lake.append(tables.TOOLS, make_tools_df(day(1), None))
    catalog = Catalog(lake, prefix="followed_")
    catalog.install()
    catalog.install()
    assert spark.table("followed_catalog_core.agent_tools").count() == 2

    lake.append(tables.TOOLS, make_tools_df(day(2), day(3)))
    lake.delete(tables.TOOLS, make_tools_df(day(1)).select("tool_id"))
    installed = {row.table_name: row for row in catalog.installed_tables().collect()}
    assert installed.pop("agent_tools") == (
        "catalog_core",
        "agent_tools",
        13,
        "created_ts",
        3,
    )
    assert installed["agent_resource"] == (
        "catalog_core",
        "agent_resource",
        11,
        None,
        0,
    )
    assert installed["agent_360"] == (
        "catalog_curated",
        "agent_360",
        22,
        "snapshot_ts",
        0,
    )
    assert [row.row_count for row in installed.values()] == [0] * 24
    for table in tables.PUBLISHED_TABLES:
        assert spark.table(catalog.name(table)).drop("p_day").schema == table.schema


def test_install_rejects_names_registered_to_another_lake(spark, lake, tmp_path):
    Catalog(lake, prefix="contested_").install()
    with pytest.raises(ValueError, match="already exists"):
        Catalog(Lake(spark, str(tmp_path / "other")), prefix="contested_").install()


@pytest.mark.parametrize("failures, succeeds", [(19, True), (20, False)])
def test_install_retries_every_five_seconds_up_to_twenty_attempts(
    spark, lake, monkeypatch, failures, succeeds
):
    delays = []
    errors = [AnalysisException("still starting")] * failures
    original_sql = spark.sql

    def flaky_sql(statement):
        if errors:
            raise errors.pop()
        return original_sql(statement)

    monkeypatch.setattr("govlake.plans.catalog.sleep", delays.append)
    monkeypatch.setattr(spark, "sql", flaky_sql)
    catalog = Catalog(lake, prefix=f"flaky_{failures}_")
    if succeeds:
        catalog.install()
    else:
        with pytest.raises(AnalysisException):
            catalog.install()
    assert delays == [5] * 19
    assert spark.catalog.tableExists(catalog.name(tables.AGENTS)) == succeeds


def test_migration_is_verified_profiled_and_idempotent(spark, lake, monkeypatch):
    table = tables.IDENTIFICATIONS
    target = Catalog(lake, prefix="moved_", catalog_name="spark_catalog")
    rows = [
        (["a", None], day(1)),
        (["a", None], day(1)),
        ([None, "a"], None),
        (None, day(2)),
    ]
    sources = {table: make_df(spark, "tags array<string>, created_ts timestamp", rows)}
    sources[tables.TOOLS] = make_df(spark, "tool_id string", [])
    with pytest.raises(ValueError, match="no catalog"):
        migrate(sources, Catalog(lake, catalog_name="nowhere"))
    assert not lake.root.exists()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differs"):
        patch.setattr(
            Lake, "replace", lambda self, table, df: self.append(table, df.distinct())
        )
        migrate(sources, target)
    migrate(sources, target)
    files_before = set(lake.read(table).inputFiles())
    migrate(sources, target)
    assert set(lake.read(table).inputFiles()) == files_before

    profile = {row[:2]: row[2:] for row in profile_columns(sources, target).collect()}
    assert (
        profile[table.name, "tags"]
        == profile[table.name, "created_ts"]
        == (False, 4, 1, 2)
    )
    assert profile[table.name, "owner"] == (True, 4, 4, 0) and profile[
        "agent_tools", "tool_id"
    ] == (False, 0, 0, 0)
