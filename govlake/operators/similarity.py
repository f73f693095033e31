"""Exact Jaccard similarity join over sets stored as `(owner, item)` rows.

Identical sets are first deduplicated by a 128-bit digest. Candidate pairs are then generated by prefix filtering
(Xiao et al., 2008) with extended prefixes (Wang, Li and Feng, 2012): with items sorted by ascending frequency, two
similar sets must share k items in their prefixes. Joining on these k-subsets avoids a join explosion on frequent
items. No item or candidate is dropped, so every qualifying pair is found.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from govlake.operators.joins import get_skewed_key_counts, null_safe_join, tiled_join
from govlake.operators.sequences import (
    count_preceding,
    add_window_columns,
    profile_keys,
)
from govlake.sources.scratch import Scratch

_DIGEST_EXPR = "concat_ws(':', size, hex(high), hex(low))"
_MAX_ITEMS_PER_SIGNATURE = 3
# Longer prefixes produce too many k-subsets, so those sets are matched on single items instead.
_MAX_COMBINED_PREFIX_LENGTH = 12


def _compute_set_digests(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each set's `size` and two 64-bit XOR checksums, `high` and `low`, from which an item can be removed."""
    agg_exprs = (
        "count(*) AS size",
        "bit_xor(xxhash64(0, item)) AS high",
        "bit_xor(xxhash64(1, item)) AS low",
    )
    return members.groupBy(*keys).agg(*map(expr, agg_exprs))


def compute_leave_one_out_digests(
    memberships: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the `size` and `digest` of each key's full `item` set (`is_whole`) and of each leave-one-out subset.

    Two sets share a digest if and only if each has at most one item that the other lacks.
    """
    members = memberships.select(*keys, "item").distinct()
    full_sets = _compute_set_digests(members, keys)
    leave_one_out_sets = null_safe_join(members, full_sets, keys, "inner").selectExpr(
        *keys,
        "size - 1",
        "high ^ xxhash64(0, item)",
        "low ^ xxhash64(1, item)",
        "false",
    )
    variants = full_sets.withColumn("is_whole", lit(True)).union(leave_one_out_sets)
    return variants.selectExpr(*keys, "size", "is_whole", f"{_DIGEST_EXPR} AS digest")


def _ceil_fraction_of_size(fraction: Fraction) -> Column:
    """Compute `ceil(fraction * size)` using integer arithmetic."""
    return expr(
        f"(size * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )


def _build_prefix_signatures(
    ranked: DataFrame,
    max_unmatched: Column,
    k: int,
    use_subsets: Column,
    use_single_items: Column,
) -> DataFrame:
    """Hash the k-subsets or single items of each set's prefix, allowing for `max_unmatched` unmatched items."""
    subsets = (
        ranked.filter(use_subsets & (col("rank") < max_unmatched + k))
        .groupBy("set_id", "size")
        .agg(expr("sort_array(collect_list(item)) AS rest"), lit(0).alias("signature"))
    )
    for _ in range(k):
        subsets = subsets.selectExpr(
            "*", "posexplode(rest) AS (taken, item)"
        ).selectExpr(
            "set_id",
            "size",
            "xxhash64(signature, item) AS signature",
            "slice(rest, taken + 2, size(rest)) AS rest",
        )
    single_items = ranked.filter(use_single_items & (col("rank") <= max_unmatched))
    return subsets.drop("rest").unionByName(
        single_items.selectExpr("set_id", "size", "xxhash64(item) AS signature")
    )


def _find_similar_sets(
    items: DataFrame, threshold: float, min_size: int, scratch: Scratch
) -> DataFrame:
    """Return one `(set_a, set_b, shared, total)` row per pair of distinct sets with `shared / total >= threshold`."""
    # Minimum overlap between two similar sets, as a fraction of the larger and of the smaller set's size.
    min_overlap_larger = Fraction(threshold).limit_denominator(10_000)
    min_overlap_smaller = 2 * min_overlap_larger / (1 + min_overlap_larger)
    k = min(_MAX_ITEMS_PER_SIGNATURE, ceil(min_overlap_smaller * max(min_size, 1)))
    size_cutoff = ceil(
        (_MAX_COMBINED_PREFIX_LENGTH - k + 1)
        / max(1 - min_overlap_larger, Fraction(1, 10_000))
    )

    frequencies = items.groupBy("item").agg(count("*").alias("frequency"))
    items_with_frequency = null_safe_join(items, frequencies, ["item"], "inner")
    key_profile = profile_keys(items, "set_id")
    ranked = scratch.keep(
        add_window_columns(
            items_with_frequency,
            key_profile,
            ["frequency", "item"],
            rank=count_preceding(),
        )
    )

    size = col("size")
    has_short_prefix = size < size_cutoff
    larger_signatures = _build_prefix_signatures(
        ranked,
        size - _ceil_fraction_of_size(min_overlap_larger),
        k,
        has_short_prefix,
        ~has_short_prefix,
    )
    smaller_signatures = _build_prefix_signatures(
        ranked,
        size - _ceil_fraction_of_size(min_overlap_smaller),
        k,
        has_short_prefix,
        size >= ceil(min_overlap_larger * size_cutoff),
    )
    join_inputs = larger_signatures.toDF(
        "set_a", "size_a", "signature"
    ), smaller_signatures.toDF("set_b", "size_b", "signature")
    candidates = (
        tiled_join(
            *join_inputs, "signature", get_skewed_key_counts(*join_inputs, "signature")
        )
        .filter("size_a > size_b OR (size_a = size_b AND set_a > set_b)")
        .filter(
            col("size_b") * min_overlap_larger.denominator
            >= col("size_a") * min_overlap_larger.numerator
        )
        .drop("signature")
        .distinct()
    )
    items_b = null_safe_join(
        candidates, ranked.selectExpr("set_id AS set_b", "item"), ["set_b"], "inner"
    )
    return (
        null_safe_join(
            items_b,
            ranked.selectExpr("set_id AS set_a", "item"),
            ["set_a", "item"],
            "left_semi",
        )
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .selectExpr("set_a", "set_b", "shared", "size_a + size_b - shared AS total")
        .filter(
            col("shared") * min_overlap_larger.denominator
            >= col("total") * min_overlap_larger.numerator
        )
    )


def find_similar_owners(
    memberships: DataFrame, threshold: float, min_size: int, scratch: Scratch
) -> DataFrame:
    """Return `(owner_a, owner_b, shared, total)` for pairs with `shared / total >= threshold` and `owner_a < owner_b`.

    Only owners with at least `min_size` items are compared. Set pairs are expanded to owner pairs only in the last
    step, where every pair is an output row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    members = memberships.select("owner", "item").distinct()
    eligible_sets = _compute_set_digests(members, ["owner"]).filter(
        col("size") >= min_size
    )
    owners = scratch.keep(
        eligible_sets.selectExpr("owner", f"{_DIGEST_EXPR} AS set_id", "size")
    )
    distinct_sets = owners.groupBy("set_id", "size").agg(
        F.min("owner").alias("owner"), count("*").alias("copies")
    )
    items = scratch.keep(
        null_safe_join(members, distinct_sets, ["owner"], "inner").select(
            "set_id", "size", "item"
        )
    )

    exact_matches = distinct_sets.filter("copies > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size AS shared", "size AS total"
    )
    matches = _find_similar_sets(items, threshold, min_size, scratch).unionByName(
        exact_matches
    )
    left = scratch.keep(
        null_safe_join(
            owners.selectExpr("set_id AS set_a", "owner AS one"),
            matches,
            ["set_a"],
            "inner",
        )
    )
    right = owners.selectExpr("set_id AS set_b", "owner AS other")
    return (
        tiled_join(left, right, "set_b", get_skewed_key_counts(left, right, "set_b"))
        .filter("set_a != set_b OR one < other")
        .selectExpr(
            "least(one, other) AS owner_a",
            "greatest(one, other) AS owner_b",
            "shared",
            "total",
        )
    )
