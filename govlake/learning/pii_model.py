"""PII classifier for undeclared data flows, trained on flows with a declared PII flag."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    transform,
)

from govlake.functions.text import normalize_label, words
from govlake.learning.splits import split_by_agent
from govlake.model.tables import AGENT_KEY
from govlake.operators.frames import not_null
from govlake.operators.latest import latest
from govlake.sources.scratch import Scratch

_FLOW_KEY = (AGENT_KEY, "relationship_id")
_NAME_COLUMNS = ("source_object_name", "target_object_name")
_CATEGORICAL_COLUMNS = (
    "source_object_domain",
    "source_object_type",
    "target_object_domain",
    "target_object_type",
    "access_level",
)
_NUM_HASHED_FEATURES = 2**14


def _build_feature_tokens() -> Column:
    """Build feature tokens from both object names and the categorical columns, each prefixed with its column name."""
    categorical_tokens = array(
        *[
            concat_ws("=", lit(column), normalize_label(column))
            for column in _CATEGORICAL_COLUMNS
        ]
    )

    def tokenize_with_prefix(column: str) -> Column:
        return transform(words(column), lambda word: concat(lit(f"{column}:"), word))

    return concat(categorical_tokens, *map(tokenize_with_prefix, _NAME_COLUMNS))


def suggest_pii(flows: DataFrame) -> DataFrame:
    """Fit a logistic regression and return each flow's `declared_pii`, `split` and `pii_probability`.

    If the training split does not contain both classes, every flow gets that split's smoothed positive rate.
    """
    latest_flows = latest(
        flows.filter(not_null(*_FLOW_KEY)),
        _FLOW_KEY,
        ["updated_ts", *_NAME_COLUMNS, *_CATEGORICAL_COLUMNS],
        declared_pii=bool_or("contains_pii"),
    )
    examples = Scratch(flows.sparkSession).keep(
        latest_flows.select(
            *_FLOW_KEY,
            "declared_pii",
            split_by_agent("declared_pii").alias("split"),
            _build_feature_tokens().alias("clues"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(examples)
    train_df = features_df.filter("split = 'train'").withColumn(
        "label", col("declared_pii").cast("double")
    )

    total_count, positive_count = train_df.agg(
        count("*"), count_if("declared_pii")
    ).first()
    if 0 < positive_count < total_count:
        scored_df = (
            LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)
            .fit(train_df)
            .transform(features_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        scored_df = features_df
        probability = lit((positive_count + 1) / (total_count + 2))
    return scored_df.select(
        *_FLOW_KEY, "declared_pii", "split", probability.alias("pii_probability")
    )
