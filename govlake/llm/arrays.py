"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Requires a SparkSession, so call it outside the task function."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def binary_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Decode a binary column with `width` numbers per value into a matrix."""
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), dtype
    ).reshape(-1, width)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * _HASH_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram in order, or an empty array if there are fewer than `n` words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIERS[0]
            + word_hashes[offset : offset + num_ngrams]
        )
    return mix_hashes(ngram_hashes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_run_ends(is_run_start: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
        np.cumsum(is_run_start)
    ]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on short arrays."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. An oversized element gets its own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(weights):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_weights,
                    cumulative_weights[start] - weights[start] + max_weight,
                    "right",
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop
