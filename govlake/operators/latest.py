"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(
    rows: DataFrame, keys: Sequence[str], ranked: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the `ranked` columns of each key's highest-ranking row, comparing those columns left to right.

    Nulls rank lowest. Every returned column takes part in the comparison, so ties cannot make the result
    depend on row order. Using an aggregate allows partial aggregation before the shuffle, which skewed keys
    require. `totals` are additional aggregates over all of the key's rows.
    """
    quoted_cols = ", ".join(f"`{name}`" for name in dict.fromkeys(ranked))
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"max(struct({quoted_cols})) AS _top"), *agg_exprs)
        .select(*keys, "_top.*", *totals)
    )
