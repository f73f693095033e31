"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input columns, including any extra
ones. See the operators in `govlake.llm` for how nulls, empty texts, ties and duplicate rows are handled; every stage
returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlake.llm.line_dedup import remove_frequent_lines
from govlake.llm.mixing import mix_documents
from govlake.llm.near_dedup import drop_near_duplicates
from govlake.llm.quality import drop_low_quality
from govlake.llm.queries import get_language_labels, build_packing_manifest, read_table
from govlake.sources.scratch import Scratch


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and blank texts, using a classifier trained on the `labels` table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five documents, keeping each in one document. Drop documents left blank."""
    return remove_frequent_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping one row with the smallest `doc_id` per group."""
    return drop_near_duplicates(docs)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger languages so token shares follow corpus shares raised to the power 0.7, without upsampling."""
    return mix_documents(
        docs, get_language_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its position in a sequence of at most 1024 tokens."""
    return build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_text),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("mixing", balance_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.discard(previous_docs)
    return docs
