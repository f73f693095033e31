"""Builders for small synthetic corpora."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa

from govlake.llm.arrays import ddl_to_arrow_schema, to_record_batch

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "text_key",
    "digest",
    "kept",
    "score",
    "copies",
    "count",
    "place",
    "spans",
    "n_dropped",
    "length",
)
SYLLABLES = {
    "en": "th er on an re ing he ed nd ha".split(),
    "de": "sch ung ein keit ü ber pf tz ge ach".split(),
    "fr": "eau é ment oi que aux elle ç ier ou".split(),
}


def table(spark, schema: str, rows, num_partitions: int = 3):
    arrow_table = pa.table(to_record_batch(list(rows), ddl_to_arrow_schema(schema)))
    return spark.createDataFrame(
        arrow_table if arrow_table.num_rows else [], schema
    ).repartition(num_partitions)


def make_documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows, adding columns that collide with the operators' internal names."""
    docs_df = table(spark, "doc_id long, text string", rows)
    return docs_df.selectExpr(
        "*", *[f"'own {name}' AS {name}" for name in CLASHING_COLUMNS]
    )


def assert_columns_intact(result_df, docs_df) -> None:
    assert result_df.dtypes == docs_df.dtypes
    assert {tuple(row) for row in result_df.select(*CLASHING_COLUMNS).collect()} <= {
        tuple(f"own {name}" for name in CLASHING_COLUMNS)
    }


def words(seed, count: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed, count: int, language: str = "en") -> str:
    return " ".join(words(seed, count, language))


def junk(seed: int, count: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    clean_words = words(seed, count)
    return [
        "### ".join(clean_words),
        "!! ".join(clean_words).upper(),
        " | ".join(clean_words),
        " ".join(clean_words[:2] * count),
    ][seed % 4]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
