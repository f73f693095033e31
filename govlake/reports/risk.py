"""Risk trends and rollups by use case, owner and business asset.

`agent_risk` has one row per agent with its `risk_score` and `risk_class`, as returned by `facts.get_latest_risk`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    percentile_approx,
    row_number,
    trunc,
    try_divide,
    when,
)

from govlake import facts
from govlake.functions.risk import DEFAULT_POLICY, RISK_CLASSES, RiskPolicy, mean_score
from govlake.functions.times import utc_day
from govlake.model.tables import AGENT_KEY
from govlake.operators.frames import not_null, union_all
from govlake.operators.joins import null_safe_join
from govlake.operators.latest import latest
from govlake.operators.sequences import (
    Lag,
    count_preceding,
    add_window_columns,
    profile_keys,
)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _unrounded_mean(score: Column | str) -> Column:
    """Compute the mean from a decimal sum, so the result does not depend on row order."""
    return try_divide(F.sum(score).cast("double"), count(score))


def risk_trend(feed: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Number each agent's assessments by time and add the change from the previous one and a 3-row moving average."""
    assessments = facts.get_latest_revisions(
        facts.score_revisions(feed, policy),
        AGENT_KEY,
        "assessment_ts",
        "risk_score",
        "risk_class",
    )
    windowed = add_window_columns(
        assessments.filter(not_null(AGENT_KEY)).drop("ingested_at", "ingest_id"),
        profile_keys(feed, AGENT_KEY),
        ["assessment_ts", "risk_assessment_id"],
        earlier=count_preceding(),
        last_class=Lag("risk_class"),
        last_score=Lag("risk_score"),
        score_before_last=Lag("risk_score", 2),
    )
    score_cols = ("risk_score", "last_score", "score_before_last")
    sum_expr = " + ".join(f"coalesce({score}, 0)" for score in score_cols)
    count_expr = " + ".join(f"int({score} IS NOT NULL)" for score in score_cols)
    return windowed.selectExpr(
        "risk_assessment_id",
        AGENT_KEY,
        "assessment_ts",
        "earlier + 1 AS sequence_no",
        "risk_score",
        "risk_class",
        "CAST(risk_score - last_score AS decimal(12,2)) AS score_change",
        "risk_class != last_class AS class_changed",
        f"try_divide(double({sum_expr}), {count_expr}) AS moving_mean",
    )


def use_case_risk(
    use_cases: DataFrame, agent_risk: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each use case's agent counts, maximum score (exposure), that score's class (tier) and mean score."""
    links = (
        use_cases.filter(not_null("identifier"))
        .select("identifier", AGENT_KEY)
        .distinct()
    )
    max_score = F.max("risk_score")
    return (
        null_safe_join(links, agent_risk.select(AGENT_KEY, "risk_score"), [AGENT_KEY])
        .groupBy("identifier")
        .agg(
            count(AGENT_KEY).cast("int").alias("no_of_associated_agents"),
            count("risk_score").cast("int").alias("scored_agents"),
            max_score.alias("agent_risk_exposure_are"),
            policy.classify(max_score).alias("agent_risk_tier_art"),
            mean_score(F.sum("risk_score"), count("risk_score")).alias(
                "blended_risk_score"
            ),
        )
    )


def risk_reduction(
    use_cases: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how much controls reduce use-case risk, as a cube over inherent and residual class.

    Agents may report conflicting values for a use case, so the most recently updated row is used.
    """
    class_cols = ["inherent_risk_classification", "residual_risk_classification"]
    score_cols = [f"{name}_score" for name in class_cols]
    inherent, residual = map(policy.class_or_default, class_cols, score_cols)
    latest_cases = latest(
        use_cases.filter(not_null("identifier")),
        ["identifier"],
        ["updated_ts", AGENT_KEY, *score_cols, *class_cols],
    )
    group_cols = ["inherent_class", "residual_class"]
    return (
        latest_cases.select(inherent, residual, col(score_cols[0]) - col(score_cols[1]))
        .toDF(*group_cols, "drop")
        .cube(*group_cols)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            count("*").alias("use_case_count"),
            count("drop").alias("scored_count"),
            _unrounded_mean("drop").alias("mean_score_drop"),
        )
        .select(
            "grouping_level",
            *group_cols,
            "use_case_count",
            "scored_count",
            "mean_score_drop",
        )
    )


def risk_by_ownership(
    agents: DataFrame,
    identifications: DataFrame,
    agent_risk: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Roll up the risk of assessed current agents by environment, cost centre and owner, with subtotals."""
    group_cols = ["environment", "cost_center", "owner"]
    measures = {
        "agent_count": count("*"),
        "scored_count": count("risk_score"),
        "high_risk_count": count_if(col("risk_score") >= policy.high_from),
        "mean_score": _unrounded_mean("risk_score"),
        "max_score": F.max("risk_score"),
    }
    return (
        facts.get_current_agent_ids(agents)
        .join(agent_risk, AGENT_KEY)
        .join(
            facts.get_current_version(identifications, *group_cols), AGENT_KEY, "left"
        )
        .rollup(*group_cols)
        .agg(
            bit_count(grouping_id()).alias("grouping_level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("grouping_level", *group_cols, *measures)
    )


def business_exposure(
    agents: DataFrame,
    applications: DataFrame,
    processes: DataFrame,
    agent_risk: DataFrame,
) -> DataFrame:
    """Count the current agents that each business application and process depends on, by risk class."""
    asset_keys = ["asset_kind", "asset_id"]
    asset_references = union_all(
        df.selectExpr(
            f"'{kind}' AS asset_kind",
            f"business_{kind}_id AS asset_id",
            f"{kind}_name AS name",
            "updated_ts",
            AGENT_KEY,
        )
        for kind, df in (("application", applications), ("process", processes))
    )
    links = latest(
        asset_references.filter(not_null("asset_id")),
        [*asset_keys, AGENT_KEY],
        ["updated_ts", "name"],
    )
    rating = when(col("risk_class").isin(*RISK_CLASSES), col("risk_class")).otherwise(
        "UNRATED"
    )
    agent_ratings = (
        facts.get_current_agent_ids(agents)
        .join(agent_risk, AGENT_KEY, "left")
        .select(AGENT_KEY, rating.alias("rating"))
    )
    return (
        null_safe_join(links, agent_ratings, [AGENT_KEY])
        .groupBy(*asset_keys)
        .agg(
            expr("max(struct(updated_ts, name)).name AS asset_name"),
            count("rating").alias("agent_count"),
            *[
                expr(f"count_if(rating = '{name}') AS {name.lower()}_count")
                for name in (*RISK_CLASSES, "UNRATED")
            ],
        )
    )


def top_risk_agents(agents: DataFrame, agent_risk: DataFrame, k: int = 20) -> DataFrame:
    """Return the top k current agents by risk score, overall and per source system.

    Spark applies the rank filter in every task before the shuffle, so no single task sorts all of a large system.
    """
    scored_agents = facts.get_current_version(
        agents, "source_system", "agent_name"
    ).join(
        agent_risk.select(AGENT_KEY, "risk_score").filter(not_null("risk_score")),
        AGENT_KEY,
    )
    scope = expr(
        "stack(2, 'overall', string(NULL), 'source_system', source_system) AS (scope, system)"
    )
    rank_window = Window.partitionBy("scope", "system").orderBy(
        desc("risk_score"), AGENT_KEY
    )
    return (
        scored_agents.select(scope, "*")
        .withColumn("risk_rank", row_number().over(rank_window))
        .filter(col("risk_rank") <= k)
        .drop("system")
    )


def score_quantiles(feed: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the min, max, p50, p90 and p99 of each supplied score by source system and month.

    Quantiles are approximated using mergeable sketches.
    """
    scores = (
        facts.get_latest_revisions(
            feed, "source_system", "assessment_ts", *facts.SCORE_TO_CLASS_COLUMN
        )
        .withColumn("assessment_month", trunc(utc_day("assessment_ts"), "month"))
        .unpivot(
            ["source_system", "assessment_month"],
            list(facts.SCORE_TO_CLASS_COLUMN),
            "score_name",
            "score",
        )
        .filter(not_null("score"))
    )
    quantiles = percentile_approx(
        "score", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return scores.groupBy("source_system", "assessment_month", "score_name").agg(
        count("*").alias("score_count"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
