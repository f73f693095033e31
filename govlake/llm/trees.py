"""Helpers for training MLlib tree ensembles on labelled candidates and compiling them to SQL.

A compiled model can score array elements in place, so candidates never need to be exploded into separate rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from govlake.llm.corpus import bounded_sample, uniform
from govlake.sources.scratch import Scratch

_TREE_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<bound>\S+)\)|Predict: (?P<value>\S+)"
)


def sample_training_data(
    candidates: DataFrame,
    fields: list[str],
    label_column: str,
    features_sql: str,
    limit: int,
    scratch: Scratch,
) -> DataFrame:
    """Sample and materialize at most `limit` `(kind, draw, features, label)` rows, then add an MLlib `vector` column.

    `features_sql` is evaluated over `candidate`, a struct of the string `fields` with nulls replaced by empty strings.
    `draw` is a uniformly distributed value for splitting the data. Rows with a null label are dropped, and the sample
    must contain both classes.
    """
    text_columns = [coalesce(name, lit("")).alias(name) for name in fields]
    labelled = candidates.select(
        struct(*text_columns).alias("candidate"),
        col(label_column).cast("double").alias("label"),
    ).dropna()
    sample = bounded_sample(scratch.keep(labelled), limit, "candidate")
    split_value = uniform(lit("split"), "candidate").alias("draw")
    training_data = scratch.keep(
        sample.select(
            "candidate.kind", split_value, expr(features_sql).alias("features"), "label"
        )
    )
    if tuple(training_data.selectExpr("min(label)", "max(label)").first()) != (0, 1):
        raise ValueError(
            f"Training needs candidates for which {label_column} is true and others for which it is false."
        )
    return training_data.withColumn("vector", array_to_vector("features"))


def _subtree_to_sql(nodes: Iterator[re.Match]) -> str:
    node = next(nodes)
    if node["value"]:
        return f"{node['value']}D"
    return f"IF(features[{node['feature']}] <= {node['bound']}D, {_subtree_to_sql(nodes)}, {_subtree_to_sql(nodes)})"


def ensemble_to_sql(
    model: GBTClassificationModel | RandomForestClassificationModel,
) -> str:
    """Compile a model to SQL over a `features` array, giving a GBT's margin or a forest's vote count for class 1."""
    nodes = _TREE_NODE_PATTERN.finditer(model.toDebugString)
    terms = ", ".join(
        f"{weight}D * {_subtree_to_sql(nodes)}" for weight in model.treeWeights
    )
    return f"aggregate(array({terms}), 0D, (total, term) -> total + term)"
