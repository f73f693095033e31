"""Internal id assignment. Registered agents keep their ids; a new agent's id is derived from its natural key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, substring, when

from govlake.functions.hashing import record_hash
from govlake.functions.text import is_filled
from govlake.model.tables import AGENT_KEY, NATURAL_KEY
from govlake.operators.frames import not_null, union_all
from govlake.operators.joins import null_safe_join

STORED_ID = "stored_internal_id"

_ID_HEX_LENGTH = 32


def derive_internal_id() -> Column:
    """Derive a deterministic 128-bit id from the source system and agent id; return null if either is null."""
    return when(
        not_null(*NATURAL_KEY), substring(record_hash(*NATURAL_KEY), 1, _ID_HEX_LENGTH)
    )


def build_id_registry(agents: DataFrame) -> DataFrame:
    """Return the minimum internal id per natural key in `agents`, as `stored_internal_id`."""
    return (
        agents.filter(not_null(*NATURAL_KEY, AGENT_KEY))
        .groupBy(*NATURAL_KEY)
        .agg(F.min(AGENT_KEY).alias(STORED_ID))
    )


def get_externally_issued_ids(agents: DataFrame) -> DataFrame:
    """The part of the registry that `with_internal_ids` needs: ids that were issued elsewhere. It is often empty."""
    return build_id_registry(agents).filter(col(STORED_ID) != derive_internal_id())


def with_stored_ids(df: DataFrame, id_registry: DataFrame) -> DataFrame:
    """Add `stored_internal_id` from the registry; it is null for unregistered agents."""
    return null_safe_join(df, id_registry, NATURAL_KEY)


def with_internal_ids(df: DataFrame, id_registry: DataFrame) -> DataFrame:
    """Resolve `agent_internal_id` from the natural key, overwriting any existing value."""
    return (
        with_stored_ids(df, id_registry)
        .withColumn(AGENT_KEY, coalesce(STORED_ID, derive_internal_id()))
        .drop(STORED_ID)
    )


def assign_internal_ids(
    agents: DataFrame, source_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Assign an id to every agent in `agents` or `source_dfs`, ignoring any internal ids in `source_dfs`."""
    agent_keys = union_all(
        [
            agents.select(*NATURAL_KEY, AGENT_KEY),
            *(df.select(*NATURAL_KEY) for df in source_dfs),
        ]
    )
    return (
        agent_keys.filter(is_filled("source_system") & is_filled("agent_id"))
        .groupBy(*NATURAL_KEY)
        .agg(F.min(AGENT_KEY).alias(STORED_ID))
        .select(
            "*",
            isnull(STORED_ID).alias("is_new"),
            coalesce(STORED_ID, derive_internal_id()).alias(AGENT_KEY),
        )
    )
