"""Built-in queries that run the scoring and matching models on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlake import facts
from govlake.learning import matching, pii_model, risk_model, scorecard
from govlake.model.feeds import ASSESSMENT_FEED, CARD_DELIVERIES
from govlake.model.tables import (
    AGENTS,
    CONFIGURATIONS,
    DATA_SOURCES,
    IDENTIFICATIONS,
    TOOLS,
)
from govlake.sources.dataset import read_inputs


def predict_risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a risk score for every current agent, using a model trained on the assessed agents."""
    features = risk_model.build_agent_features(
        *read_inputs(spark, sf_dir, AGENTS, CONFIGURATIONS, TOOLS, DATA_SOURCES)
    )
    return risk_model.predict_risk(
        features, facts.get_latest_risk(*read_inputs(spark, sf_dir, ASSESSMENT_FEED))
    )


def suggest_pii_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each data flow contains PII, using a model trained on the declared flags."""
    return pii_model.suggest_pii(*read_inputs(spark, sf_dir, DATA_SOURCES))


def derive_risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute vulnerability and regulatory scores, with their reasons, from each agent's latest card."""
    return scorecard.score_cards(*read_inputs(spark, sf_dir, CARD_DELIVERIES))


def match_agents_across_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve every current agent to a real-world entity by matching registrations across source systems."""
    return matching.match_agents(
        *read_inputs(spark, sf_dir, AGENTS, IDENTIFICATIONS, TOOLS, DATA_SOURCES)
    )
