"""Predefined corpus queries.

Each takes a SparkSession and a directory of `<table>.parquet` inputs, and reads its tables in full.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lower, sha2, to_json

from govlake.llm.embedding_dedup import mark_embedding_duplicates
from govlake.llm.exact_dedup import mark_exact_duplicates
from govlake.llm.license_templates import build_standard_templates
from govlake.llm.licenses import scan_licenses
from govlake.llm.line_dedup import trim_frequent_lines
from govlake.llm.mixing import compute_mixing_rates
from govlake.llm.near_dedup import NearDedupConfig, mark_near_duplicates
from govlake.llm.packing import tokenize_into_pieces, pack_pieces
from govlake.llm.pii import BASE_KINDS, SpanModel, find_personal_data
from govlake.llm.quality import score_quality

MAX_SEQUENCE_LENGTH = 1024
EOD_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_equivalent_sql(query_name: str) -> str:
    """Load the equivalent DuckDB SQL for a query. The SQL expects views named after the input tables."""
    return (Path(__file__).parent / "statements" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def get_language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(doc_id, domain)` for each labelled document, using its language as the domain."""
    return docs.selectExpr("doc_id", "lang AS domain").join(
        labels.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence assignment of each document piece, with its token ids replaced by a checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    pieces = tokenize_into_pieces(
        docs, str(tokenizer_path), MAX_SEQUENCE_LENGTH, EOD_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )


def build_personal_data_report(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document's PII span counts by base kind, a hash of its base spans, and a list of all its spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_spans = f"filter(spans, span -> span.kind IN {BASE_KINDS})"
    return find_personal_data(docs, model).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ],
        f"sha2({format_spans_sql(base_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    marked = mark_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find every license notice, header or text in the documents, with the matched spans as `start:end` pairs."""
    matches = scan_licenses(
        read_table(spark, sf_dir, "documents"), build_standard_templates()
    )
    return matches.withColumn(
        "spans",
        expr("array_join(transform(spans, span -> span[0] || ':' || span[1]), ',')"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding with its matches at cosine similarity >= 0.95 and its duplicate cluster."""
    return mark_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def frequent_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a hash of the remaining text."""
    trimmed = trim_frequent_lines(read_table(spark, sf_dir, "documents"))
    return trimmed.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its near-duplicate cluster, using an 80% Jaccard threshold on word bigrams."""
    return mark_near_duplicates(
        read_table(spark, sf_dir, "documents"), NearDedupConfig(shingle_words=2)
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens and return the manifest."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling rate for a language-balanced mix, with its domain memberships as JSON."""
    docs = read_table(spark, sf_dir, "documents")
    rates = compute_mixing_rates(
        docs, get_language_labels(docs, read_table(spark, sf_dir, "labels"))
    )
    return rates.withColumn("memberships", to_json("memberships"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, per feature set and combined."""
    return score_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
