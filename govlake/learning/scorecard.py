"""Provisional risk scores computed from an agent's card, for use until an assessor supplies scores.

A score is a weighted sum of risk factors on the card, clamped to [0, 10]. The weights are a starting point for
triage, not a standard. Each score lists its contributing factors so that it can be reviewed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from govlake import facts
from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.functions.text import normalize_label
from govlake.model import sections
from govlake.model.sections import Section
from govlake.model.tables import NATURAL_KEY, SCORE_TYPE, SENSITIVITY_FLAGS
from govlake.sources.cards import deduplicate_items, get_latest_cards

# Points that each factor contributes at its maximum value. Safeguards have negative weights.
VULNERABILITY_POINTS = {
    "autonomy": 3.0,
    "no_human_oversight": 1.5,
    "wide_access": 1.0,
    "many_tools": 1.0,
    "can_delegate": 0.5,
    "writes_data": 0.5,
    "lasting_memory": 0.25,
    "controls_devices": 0.5,
    "unsafe_address": 0.5,
    "guardrails": -1.0,
}
REGULATORY_POINTS = {
    "personal_data": 1.75,
    "health_data": 2.0,
    "payment_data": 1.5,
    "sensitive_knowledge": 0.5,
    "binding_regulations": 1.0,
    "autonomy": 1.5,
    "no_human_oversight": 1.0,
    "in_production": 0.5,
    "controls": -1.0,
}
BASE_POINTS = 2.0

_AUTONOMY_WEIGHTS = {
    "assistive": 0.0,
    "supervised": 0.3,
    "delegated": 0.6,
    "autonomous": 1.0,
}
_ACCESS_WEIGHTS = {"team": 0.0, "department": 0.3, "enterprise": 0.8, "external": 1.0}
_UNDECLARED_WEIGHT = 0.5
_INSECURE_CONNECTION_PATTERN = r"(?i)\A *http://|://[^/?#;]*@|password="

_INPUT_SECTIONS = (
    sections.CONFIGURATION.only(
        "autonomy_level", "access_scope", "memory_type", "human_in_the_loop_flag"
    ),
    sections.IDENTIFICATION.only("environment"),
    sections.TOOLS.only("delegation_possible"),
    sections.DATA_SOURCES.only("access_level", *SENSITIVITY_FLAGS),
    sections.KNOWLEDGE_SOURCES.only("is_sensitive", "connection_string"),
    sections.MCP_SERVERS.only("url"),
    sections.REGULATIONS.only("type"),
    sections.PHYSICAL_AI.only(),
    sections.GUARDRAILS.only(),
    sections.CONTROLS.only(),
)


def _lookup_weight(setting: str, weights: Mapping[str, float]) -> Column:
    cases = [
        when(normalize_label(f"configuration.{setting}") == name, weight)
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(_UNDECLARED_WEIGHT))


def _to_indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def _scale_item_count(
    section: Section,
    predicate: Callable[[Column], Column] | None = None,
    full_at: int = 1,
) -> Column:
    """Scale the section's item count, optionally filtered by `predicate`, to [0, 1], saturating at `full_at` items."""
    items = (
        deduplicate_items(section)
        if predicate is None
        else F.filter(deduplicate_items(section), predicate)
    )
    return least(zeroifnull(array_size(items)) / full_at, lit(1.0))


def _compute_risk_factors() -> dict[str, Column]:
    """Return an expression for each risk factor on a card, with values in [0, 1]."""
    flows = sections.DATA_SOURCES
    stores = sections.KNOWLEDGE_SOURCES
    return {
        "autonomy": _lookup_weight("autonomy_level", _AUTONOMY_WEIGHTS),
        "wide_access": _lookup_weight("access_scope", _ACCESS_WEIGHTS),
        "no_human_oversight": 1
        - _to_indicator(col("configuration.human_in_the_loop_flag")),
        "lasting_memory": _to_indicator(
            normalize_label("configuration.memory_type").isin(
                "vector", "episodic", "shared"
            )
        ),
        "in_production": _to_indicator(
            normalize_label("identification.environment") == "prod"
        ),
        "many_tools": _scale_item_count(sections.TOOLS, full_at=10),
        "can_delegate": _scale_item_count(
            sections.TOOLS, lambda tool: tool["delegation_possible"]
        ),
        "writes_data": _scale_item_count(
            flows,
            lambda flow: normalize_label(flow["access_level"]).isin(
                "write", "read_write", "admin"
            ),
        ),
        "personal_data": _scale_item_count(flows, lambda flow: flow["contains_pii"]),
        "health_data": _scale_item_count(flows, lambda flow: flow["contains_phi"]),
        "payment_data": _scale_item_count(flows, lambda flow: flow["contains_pci"]),
        "sensitive_knowledge": _scale_item_count(
            stores, lambda store: store["is_sensitive"]
        ),
        "unsafe_address": greatest(
            _scale_item_count(
                sections.MCP_SERVERS,
                lambda server: server["url"].rlike(_INSECURE_CONNECTION_PATTERN),
            ),
            _scale_item_count(
                stores,
                lambda store: store["connection_string"].rlike(
                    _INSECURE_CONNECTION_PATTERN
                ),
            ),
        ),
        "binding_regulations": _scale_item_count(
            sections.REGULATIONS,
            lambda rule: normalize_label(rule["type"]) == "regulation",
            3,
        ),
        "controls_devices": _scale_item_count(sections.PHYSICAL_AI),
        "guardrails": _scale_item_count(sections.GUARDRAILS, full_at=3),
        "controls": _scale_item_count(sections.CONTROLS, full_at=3),
    }


def _compute_score(points: Mapping[str, float]) -> Column:
    weighted_sum = " + ".join(
        f"{weight}D * {factor}" for factor, weight in points.items()
    )
    return expr(f"greatest(0, least(10, {BASE_POINTS}D + {weighted_sum}))").cast(
        SCORE_TYPE
    )


def _rank_risk_factors(points: Mapping[str, float]) -> Column:
    """Return the names of the factors that raise the score, largest contribution first."""
    factor_structs = ", ".join(
        f"struct({-weight}D * {factor} AS rank, '{factor}' AS name)"
        for factor, weight in points.items()
    )
    return expr(
        f"filter(sort_array(array({factor_structs})), part -> part.rank < 0).name"
    )


def score_cards(
    deliveries: DataFrame,
    vulnerability_points: Mapping[str, float] = VULNERABILITY_POINTS,
    regulatory_points: Mapping[str, float] = REGULATORY_POINTS,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return risk scores, classes and factors for each agent's latest card, using the assessment column names."""
    factors = struct(
        *[factor.alias(name) for name, factor in _compute_risk_factors().items()]
    )
    scored = (
        get_latest_cards(deliveries, *_INPUT_SECTIONS)
        .select(
            *NATURAL_KEY,
            "ingest_id",
            col("ingested_at").alias("card_ts"),
            inline(array(factors)),
        )
        .withColumns(
            {
                "aivss_score": _compute_score(vulnerability_points),
                "regulatory_risk_score": _compute_score(regulatory_points),
                "blended_risk_score": lit(None).cast(SCORE_TYPE),
                **dict.fromkeys(
                    facts.SCORE_TO_CLASS_COLUMN.values(), lit(None).cast("string")
                ),
            }
        )
    )
    return facts.fill_missing_scores(scored, policy).select(
        *NATURAL_KEY,
        "ingest_id",
        "card_ts",
        *[column for pair in facts.SCORE_TO_CLASS_COLUMN.items() for column in pair],
        _rank_risk_factors(vulnerability_points).alias("vulnerability_factors"),
        _rank_risk_factors(regulatory_points).alias("regulatory_factors"),
    )
