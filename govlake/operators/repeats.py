"""Remove duplicate and replayed rows from a large batch without shuffling the unique new rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Maximum size of the Bloom filter in 64-bit words, regardless of batch size.
FILTER_WORDS = 2**19


def deduplicate_new_rows(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return one row per key not in `existing_keys`, whose columns define the key."""
    return df.dropDuplicates(existing_keys.columns).join(
        existing_keys, existing_keys.columns, "left_anti"
    )


def split_possible_duplicates(
    df: DataFrame, existing_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is guaranteed to be unique and new, and possible duplicates.

    Only key hashes are shuffled. Each repeated hash sets a bit in a single-hash Bloom filter, so a row whose bit is
    unset is unique. A false positive only moves a row to the second DataFrame, which the caller must compare exactly.
    """
    key_hash = xxhash64(
        *[col(field.name).cast(field.dataType) for field in existing_keys.schema]
    )
    all_hashes = df.select(key_hash.alias("hash"), lit(True).alias("arrived")).union(
        existing_keys.select(key_hash, lit(False))
    )
    duplicate_hashes = (
        all_hashes.groupBy("hash")
        .agg(expr("count(*) > 1 AND bool_or(arrived) AS repeats"))
        .filter("repeats")
    )
    bitmap = duplicate_hashes.groupBy(_word_index(col("hash")).alias("_word")).agg(
        bit_or(_bit_mask(col("hash"))).alias("_bits")
    )
    joined = df.join(broadcast(bitmap), _word_index(key_hash) == col("_word"), "left")
    is_unique = zeroifnull("_bits").bitwiseAND(_bit_mask(key_hash)) == 0
    return joined.filter(is_unique).drop(*bitmap.columns), joined.filter(
        ~is_unique
    ).drop(*bitmap.columns)


def _word_index(key_hash: Column) -> Column:
    return shiftright(key_hash, 6).bitwiseAND(FILTER_WORDS - 1)


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
