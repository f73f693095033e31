"""Per-agent facts, reduced to one row per `agent_internal_id`.

Reducing every input to this grain first keeps downstream joins one-to-one, which avoids fan-out and skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.model.tables import AGENT_KEY, SENSITIVITY_FLAGS
from govlake.operators.frames import not_null, union_all
from govlake.operators.history import filter_current, filter_as_of
from govlake.operators.latest import latest

# Maps each assessment risk score column to its risk class column.
SCORE_TO_CLASS_COLUMN = {
    "blended_risk_score": "blended_risk_class",
    "aivss_score": "aivss_class",
    "regulatory_risk_score": "regulatory_risk_class",
}


def get_top_row_per_agent(df: DataFrame, *ranked: str) -> DataFrame:
    """Return the `ranked` columns of each agent's top row, ordered by those columns descending."""
    return latest(df.filter(not_null(AGENT_KEY)), [AGENT_KEY], ranked)


def get_current_agent_ids(agents: DataFrame) -> DataFrame:
    return (
        filter_current(agents).filter(not_null(AGENT_KEY)).select(AGENT_KEY).distinct()
    )


def get_current_version(history: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` of each agent's version flagged as current, breaking ties by latest start time."""
    start_column = (
        "valid_from_ts" if "valid_from_ts" in history.columns else "created_ts"
    )
    return get_top_row_per_agent(filter_current(history), start_column, *columns).drop(
        start_column
    )


def get_version_as_of(
    history: DataFrame, as_of_ts: datetime, *columns: str
) -> DataFrame:
    """Return `valid_from_ts` and `columns` of the version valid at `as_of_ts`, breaking ties by latest start time."""
    return get_top_row_per_agent(
        filter_as_of(history, as_of_ts), "valid_from_ts", *columns
    )


def fill_missing_scores(
    assessments: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fill in missing blended scores, then derive each missing risk class from its corresponding score."""
    blended_score = policy.blend(col("aivss_score"), col("regulatory_risk_score"))
    return assessments.withColumn(
        "blended_risk_score", coalesce("blended_risk_score", blended_score)
    ).withColumns(
        {
            class_column: policy.class_or_default(class_column, score_column)
            for score_column, class_column in SCORE_TO_CLASS_COLUMN.items()
        }
    )


def score_revisions(feed: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Fill in the feed's missing scores and classes, and add the blended result as `risk_score` and `risk_class`."""
    return fill_missing_scores(feed, policy).selectExpr(
        "*", "blended_risk_score AS risk_score", "blended_risk_class AS risk_class"
    )


def get_latest_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` of each assessment's last ingested revision. A revision may reassign it to another agent."""
    return latest(
        revisions, ["risk_assessment_id"], ["ingested_at", "ingest_id", *columns]
    )


def latest_assessment(assessments: DataFrame, *columns: str) -> DataFrame:
    """Return each agent's latest assessment, even if it has no score, without falling back to older ones."""
    return get_top_row_per_agent(
        assessments, "assessment_ts", "risk_assessment_id", *columns
    )


def get_latest_risk(feed: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return the id, timestamp, state, `risk_score` and `risk_class` of each agent's latest assessment in the feed."""
    columns = ("state_name", "risk_score", "risk_class")
    return latest_assessment(
        get_latest_revisions(
            score_revisions(feed, policy), AGENT_KEY, "assessment_ts", *columns
        ),
        *columns,
    )


def latest_event_status(events: DataFrame) -> DataFrame:
    latest_events = get_top_row_per_agent(
        events, "event_ts", "governance_event_id", "status"
    )
    return latest_events.select(AGENT_KEY, col("status").alias("latest_event_status"))


def get_primary_model(ai_models: DataFrame) -> DataFrame:
    """Return each agent's most recently updated primary model."""
    latest_models = get_top_row_per_agent(
        ai_models.filter("is_primary_model"),
        "updated_ts",
        "ai_model_id",
        "model_name",
        "model_provider",
    )
    return latest_models.selectExpr(
        AGENT_KEY,
        "model_name AS primary_ai_model_name",
        "model_provider AS primary_ai_model_provider",
    )


def any_true(flag: str) -> Column:
    """Return an aggregate, aliased to `flag`, that is true if the flag is set in any row and false otherwise."""
    return expr(f"coalesce(bool_or({flag}), false) AS {flag}")


def get_sensitivity_flags(data_sources: DataFrame) -> DataFrame:
    """Return, per agent, whether any data flow is declared to contain personal, health or payment-card data."""
    return (
        data_sources.filter(not_null(AGENT_KEY))
        .groupBy(AGENT_KEY)
        .agg(*map(any_true, SENSITIVITY_FLAGS))
    )


def with_asset_counts(
    agents: DataFrame, **asset_tables: tuple[DataFrame, str]
) -> DataFrame:
    """Add a per-agent distinct count column for each `name=(table, key column)` argument, defaulting to 0.

    The tables are unioned and aggregated together, so additional tables do not add shuffles.
    """
    tagged_assets = union_all(
        df.filter(not_null(AGENT_KEY, key)).selectExpr(
            AGENT_KEY, f"{table_index} AS kind", f"{key} AS asset"
        )
        for table_index, (df, key) in enumerate(asset_tables.values())
    )
    count_exprs = [
        expr(f"count_if(kind = {table_index}) AS {name}")
        for table_index, name in enumerate(asset_tables)
    ]
    return agents.join(
        tagged_assets.distinct().groupBy(AGENT_KEY).agg(*count_exprs), AGENT_KEY, "left"
    ).fillna(0, list(asset_tables))
