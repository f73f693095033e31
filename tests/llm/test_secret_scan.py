"""All credentials in these tests are synthetic."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from govlake.llm.secret_scan import (
    find_candidate_secrets,
    scan_secrets,
    train_secret_model,
)
from govlake.llm.trees import ensemble_to_sql
from tests.comparing import row_multiset
from tests.llm.building import make_documents, prose, table

SCHEMA = "doc_id long, text string, path string"


def random_value(seed) -> str:
    return (
        "".join(random.Random(seed).choices(string.ascii_letters + string.digits, k=23))
        + "7"
    )


def make_snippets(doc_ids: range) -> list[tuple]:
    """Build documents where even IDs contain a secret. Odd IDs are negatives that differ in value, keyword or path."""
    rows = []
    for doc_id in doc_ids:
        value = random_value(doc_id)
        rng = random.Random(doc_id)
        prod_path = rng.choice(["config/app.env", None])
        negatives = [
            ("token=your_token_here", prod_path),
            (f"commit {value}", prod_path),
            (f"token={value}", "tests/data.py"),
        ]
        text, path = rng.choice(
            negatives
            if doc_id % 2
            else [(f"token={value}", prod_path), (f"bearer {value}", prod_path)]
        )
        rows.append((doc_id, f"{prose(doc_id, 9)} {text} {prose(-doc_id, 9)}", path))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    candidates_df = find_candidate_secrets(
        table(spark, SCHEMA, make_snippets(range(600)))
    )
    return train_secret_model(
        candidates_df.withColumn("is_secret", col("doc_id") % 2 == 0)
    )


def test_each_rule_extracts_only_the_secret_value(spark):
    value = "aB" * 9
    texts = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{value}-----END",
        "url_password": f"db://user:{value}@host",
        "assignment": f'é😀 "apiKey" : "{value}",',
        "known_token": f"see ghp_{value}.",
    }
    candidates = find_candidate_secrets(
        make_documents(spark, enumerate(texts.values()))
    ).collect()
    assert sorted(row.kind for row in candidates) == sorted(texts)
    assert all(
        row.value == texts[row.kind][row.start : row.end] and row.value.endswith(value)
        for row in candidates
    )


def test_false_positives_are_removed_from_held_out_documents(spark, model):
    findings = scan_secrets(
        table(spark, SCHEMA, make_snippets(range(1000, 1400))), model
    ).collect()
    assert len({row.doc_id for row in findings} ^ set(range(1000, 1400, 2))) <= 8
    assert len(findings) == len({row.doc_id for row in findings})


def test_scan_handles_null_empty_duplicate_and_long_documents(spark, model):
    value = random_value("odd")
    long_prefix = "a" * 500_000
    text = f"token={value}"
    digest = sha256(value.encode()).hexdigest()
    rows = [
        (1, None),
        (2, ""),
        (None, text),
        (3, text),
        (3, text),
        (4, f"{long_prefix} {text}"),
    ]
    assert row_multiset(
        scan_secrets(make_documents(spark, rows), model),
        "doc_id",
        "kind",
        "start",
        "value_sha256",
    ) == row_multiset(
        [
            *[(doc_id, "assignment", 6, digest) for doc_id in (None, 3, 3)],
            (4, "assignment", len(long_prefix) + 7, digest),
        ]
    )
    assert scan_secrets(make_documents(spark, []), model).collect() == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, capsys):
    scan_secrets(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"), model
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_ensemble_sql_matches_model_predictions(spark):
    df = spark.range(0, 300, 1, 1).selectExpr(
        "array(id % 7 / 3, id % 11 / 1e6) AS features", "id % 3 % 2 AS label"
    )
    df = df.withColumn("vector", array_to_vector("features"))
    gbt = GBTClassifier(featuresCol="vector", maxIter=2, maxDepth=3).fit(df)
    forest = RandomForestClassifier(featuresCol="vector", numTrees=3).fit(df)
    for vector, margin, votes in df.selectExpr(
        "vector", ensemble_to_sql(gbt), ensemble_to_sql(forest)
    ).take(30):
        assert margin == pytest.approx(gbt.predictRaw(vector)[1])
        assert votes == sum(tree.predict(vector) for tree in forest.trees)
