"""Train a risk model on assessed agents to help triage unassessed agents."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, log1p

from govlake import facts
from govlake.functions.text import normalize_label
from govlake.learning.splits import split_by_agent
from govlake.model.sections import CONFIGURATION
from govlake.model.tables import AGENT_KEY, SENSITIVITY_FLAGS
from govlake.sources.scratch import Scratch

_LOWEST, _HIGHEST = 0.0, 10.0
_NUM_HASHED_FEATURES = 512
_RIDGE_PENALTY = 0.02
_COUNT_COLUMNS = (
    "tool_count",
    "delegating_tool_count",
    "flow_count",
    "writing_flow_count",
)
_FEATURE_COLUMNS = (*CONFIGURATION.fields, *SENSITIVITY_FLAGS, *_COUNT_COLUMNS)


def build_agent_features(
    agents: DataFrame, configurations: DataFrame, tools: DataFrame, flows: DataFrame
) -> DataFrame:
    """Build features per current agent: categorical settings, sensitivity flags and log-scaled tool and flow counts."""
    asset_counts = facts.with_asset_counts(
        facts.get_current_agent_ids(agents),
        tool_count=(tools, "tool_id"),
        delegating_tool_count=(tools.filter("delegation_possible"), "tool_id"),
        flow_count=(flows, "relationship_id"),
        writing_flow_count=(
            flows.filter(
                normalize_label("access_level").isin("write", "read_write", "admin")
            ),
            "relationship_id",
        ),
    )
    return (
        asset_counts.join(
            facts.get_current_version(configurations, *CONFIGURATION.fields),
            AGENT_KEY,
            "left",
        )
        .join(facts.get_sensitivity_flags(flows), AGENT_KEY, "left")
        .fillna(False, list(SENSITIVITY_FLAGS))
        .withColumns(
            {
                **{
                    name: coalesce(normalize_label(col(name).cast("string")), lit(""))
                    for name in CONFIGURATION.fields
                },
                **{name: log1p(name) for name in _COUNT_COLUMNS},
            }
        )
    )


def predict_risk(features: DataFrame, agent_risk: DataFrame) -> DataFrame:
    """Return each agent's `known_score`, `split` and `predicted_score`, with predictions clamped to [0, 10].

    The model is a ridge regression, fitted in one pass on the training split. Out-of-range scores are treated as data
    entry errors and excluded from training. Without training data, every agent gets the midpoint of the scale.
    """
    labels = agent_risk.select(AGENT_KEY, col("risk_score").alias("known_score"))
    examples = features.join(labels, AGENT_KEY, "left").withColumn(
        "split", split_by_agent("known_score")
    )
    examples = Scratch(features.sparkSession).keep(examples)
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    encoded = hasher.transform(examples)
    training = encoded.filter(
        (col("split") == "train") & col("known_score").between(_LOWEST, _HIGHEST)
    )

    min_score, max_score = training.agg(
        F.min("known_score"), F.max("known_score")
    ).first()
    if min_score == max_score:
        constant = (_LOWEST + _HIGHEST) / 2 if min_score is None else float(min_score)
        predictions = encoded.withColumn("prediction", lit(constant))
    else:
        model = LinearRegression(
            labelCol="known_score", regParam=_RIDGE_PENALTY, solver="normal"
        ).fit(training)
        predictions = model.transform(encoded)
    clamped_score = greatest(lit(_LOWEST), least(lit(_HIGHEST), "prediction"))
    return predictions.select(
        AGENT_KEY, "known_score", "split", clamped_score.alias("predicted_score")
    )
