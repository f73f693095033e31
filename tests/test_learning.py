import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, size, when

from govlake import facts
from govlake.learning import matching, pii_model, queries, risk_model, scorecard
from govlake.learning.splits import split_by_agent
from govlake.model import tables
from govlake.model.feeds import ASSESSMENT_FEED, CARD_DELIVERIES
from govlake.model.tables import AGENT_KEY, NATURAL_KEY
from govlake.sources.dataset import Dataset, read_inputs
from tests.building import make_card, make_df
from tests.comparing import row_multiset, data_folder

FEATURE_TABLES = (
    tables.AGENTS,
    tables.CONFIGURATIONS,
    tables.TOOLS,
    tables.DATA_SOURCES,
)


def test_risk_model_beats_mean_baseline_on_test_split(spark):
    predictions = (
        queries.predict_risk_score(spark, data_folder("sf0.1"))
        .toPandas()
        .astype({"known_score": float})
    )
    assert predictions.predicted_score.between(0, 10).all()
    labelled = predictions[predictions.split != "unlabelled"]
    assert 0.15 <= (labelled.split == "test").mean() <= 0.25
    test_set = labelled[
        (labelled.split == "test") & labelled.known_score.between(0, 10)
    ]
    baseline_mae = (
        (test_set.known_score - labelled[labelled.split == "train"].known_score.mean())
        .abs()
        .mean()
    )
    assert (
        test_set.known_score - test_set.predicted_score
    ).abs().mean() <= 0.8 * baseline_mae


def test_holdout_labels_do_not_leak_into_predictions(spark):
    dataset = Dataset(spark, data_folder("sf0.01"))
    features_df = risk_model.build_agent_features(*map(dataset.read, FEATURE_TABLES))
    risk_df = facts.get_latest_risk(dataset.read(ASSESSMENT_FEED))
    altered_score = when(split_by_agent("risk_score") == "test", Decimal(0)).otherwise(
        col("risk_score")
    )
    original_predictions, altered_predictions = (
        dict(
            risk_model.predict_risk(features_df, scores_df)
            .select(AGENT_KEY, "predicted_score")
            .collect()
        )
        for scores_df in (risk_df, risk_df.withColumn("risk_score", altered_score))
    )
    assert original_predictions == pytest.approx(altered_predictions)


@pytest.mark.parametrize("score, expected", [(None, 5.0), (3, 3.0), (99, 5.0)])
def test_risk_model_handles_null_constant_and_out_of_range_labels(
    spark, score, expected
):
    features_df = risk_model.build_agent_features(
        *read_inputs(spark, data_folder("sf0.001"), *FEATURE_TABLES)
    )
    risk_df = features_df.select(
        AGENT_KEY, lit(score).cast(tables.SCORE_TYPE).alias("risk_score")
    )
    assert set(
        row_multiset(risk_model.predict_risk(features_df, risk_df), "predicted_score")
    ) == {(expected,)}


def test_pii_model_meets_auc_threshold_on_test_split(spark):
    predictions = queries.suggest_pii_flags(spark, data_folder("sf0.1")).toPandas()
    assert predictions.pii_probability.between(0, 1).all()
    labelled = predictions[predictions.split != "unlabelled"]
    assert labelled.groupby(AGENT_KEY).split.nunique().max() == 1
    assert 0.15 <= (labelled.split == "test").mean() <= 0.25
    test_set = labelled[labelled.split == "test"]
    has_pii = test_set.declared_pii.astype(bool)
    roc_auc = (
        test_set.pii_probability.rank()[has_pii].mean() - (has_pii.sum() + 1) / 2
    ) / (~has_pii).sum()
    assert roc_auc >= 0.75


@pytest.mark.parametrize("flag", [None, True, False])
def test_pii_model_handles_null_and_single_class_labels(spark, flag):
    rows = [
        {AGENT_KEY: str(i), "relationship_id": "r", "contains_pii": flag}
        for i in range(20)
    ]
    ((probability,),) = row_multiset(
        pii_model.suggest_pii(make_df(spark, tables.DATA_SOURCES, rows)),
        "pii_probability",
    )
    assert probability == pytest.approx({None: 0.5, True: 1, False: 0}[flag], abs=0.1)


def test_scorecard_computes_scores_and_lists_risk_factors(spark):
    low_risk_config = {
        "autonomy_level": " Assistive",
        "access_scope": "team",
        "human_in_the_loop_flag": True,
    }
    high_risk_config = {"autonomy_level": "autonomous", "access_scope": "team"}
    flow = {"relationship_id": "r", "contains_phi": True, "access_level": "admin"}
    deliveries = [
        make_card(
            "1",
            1,
            "careful",
            configuration=low_risk_config,
            guardrails=[{"name": name} for name in "abcd"],
        ),
        make_card("2", 1, "bold", configuration=high_risk_config, data_sources=[flow]),
        make_card(
            "3", 1, "silent", configuration="none", tools="none", controls=[None, {}]
        ),
    ]
    scores_df = scorecard.score_cards(make_df(spark, CARD_DELIVERIES, deliveries))
    assert row_multiset(
        scores_df,
        "agent_id",
        "aivss_score",
        "regulatory_risk_score",
        "aivss_class",
        "regulatory_factors",
    ) == row_multiset(
        [
            ("careful", Decimal(1), Decimal(2), "LOW", []),
            (
                "bold",
                Decimal(7),
                Decimal("6.5"),
                "HIGH",
                ["health_data", "autonomy", "no_human_oversight"],
            ),
            (
                "silent",
                Decimal("5.5"),
                Decimal("3.75"),
                "MEDIUM",
                ["no_human_oversight", "autonomy"],
            ),
        ]
    )


def test_scorecard_correlates_with_assessed_scores(spark):
    dataset = Dataset(spark, data_folder("sf0.1"))
    revisions_df = facts.score_revisions(dataset.read(ASSESSMENT_FEED)).where(
        "risk_score BETWEEN 0 AND 10"
    )
    assessed_df = revisions_df.groupBy(*NATURAL_KEY).agg(
        avg("risk_score").alias("assessed")
    )
    joined_df = queries.derive_risk_scores(spark, dataset.folder).join(
        assessed_df, list(NATURAL_KEY)
    )
    assert joined_df.stat.corr("blended_risk_score", "assessed") > 0.6


def run_agent_matching(
    spark, registrations: dict, transform_text=lambda text: text, **options
):
    current_rows = [
        {AGENT_KEY: agent, "is_current": True, "source_system": row["system"]}
        | {
            "agent_name": transform_text(row["name"]),
            "owner": transform_text(row["owner"]),
        }
        for agent, row in registrations.items()
    ]
    tools = [
        {AGENT_KEY: agent, "tool_id": tool}
        for agent, row in registrations.items()
        for tool in row["tools"]
    ]
    flows = [
        {AGENT_KEY: agent, "target_object_id": object_id}
        for agent, row in registrations.items()
        for object_id in row["data"]
    ]
    return matching.match_agents(
        make_df(spark, tables.AGENTS, current_rows * 2),
        make_df(spark, tables.IDENTIFICATIONS, current_rows),
        make_df(spark, tables.TOOLS, tools + tools[::3]),
        make_df(spark, tables.DATA_SOURCES, flows),
        **options,
    )


def test_matching_agrees_with_brute_force_pairwise_comparison(spark):
    rng, registrations = random.Random(5), {}
    for entity_idx in range(80):
        assets = [f"{entity_idx % 20}-{i}" for i in range(5)]
        for duplicate_idx in range(rng.randint(1, 4)):
            registrations[f"{entity_idx:02}-{duplicate_idx}"] = {
                "system": rng.choice(["north", "south", "east", None]),
                "name": rng.choice(
                    [f"helper {entity_idx % 9}"] * 3
                    + [f"helper {entity_idx % 9} two", "renamed", None]
                ),
                "owner": rng.choice(
                    [f"team {entity_idx % 7}"] * 3 + [f"team {entity_idx}x", None]
                ),
                "tools": set(rng.sample(assets, rng.randint(0, 5))),
                "data": set(rng.sample(assets, rng.randint(0, 5))),
            }

    def are_similar(left, right):
        return (
            len(left - right) <= 1 and len(right - left) <= 1 and len(left & right) >= 2
        )

    def is_match(left, right):
        same_name, same_owner = (
            left[field] is not None and left[field] == right[field]
            for field in ("name", "owner")
        )
        similar_name = same_name or are_similar(
            *(set((row["name"] or "").split()) for row in (left, right))
        )
        similar_assets = are_similar(left["tools"], right["tools"]) or are_similar(
            left["data"], right["data"]
        )
        different_systems = len({left["system"], right["system"]} - {None}) == 2
        return different_systems and (
            (same_owner and (similar_name or similar_assets))
            or (same_name and similar_assets)
        )

    clusters = {agent: {agent} for agent in registrations}
    for left_id, right_id in combinations(registrations, 2):
        if is_match(registrations[left_id], registrations[right_id]):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    assert (
        10 < sum(len(cluster) > 1 for cluster in clusters.values()) < len(registrations)
    )

    def add_text_noise(text):
        return text and rng.choice(
            [text, text.upper(), f" {text} (pilot)", "_".join(reversed(text.split()))]
        )

    result_df = run_agent_matching(
        spark, registrations, add_text_noise, min_confidence=0
    )
    assert row_multiset(
        result_df.select(
            AGENT_KEY, "entity_id", "registration_count", size("matched_on") > 0
        )
    ) == row_multiset(
        [
            (agent, min(cluster), len(cluster), len(cluster) > 1)
            for agent, cluster in clusters.items()
        ]
    )


def test_true_duplicates_match_and_low_confidence_candidates_are_ambiguous(spark):
    common_fields = {"name": "helper", "owner": None, "data": []}
    hot_key_agents = {
        f"{n:05}": {**common_fields, "system": str(n % 2), "tools": [*"abc", str(n)]}
        for n in range(9000)
    }
    same_name_agents = {
        f"namesake {n}": {
            **common_fields,
            "system": str(n),
            "owner": str(n),
            "tools": ["x", "y"],
        }
        for n in range(2)
    }
    duplicate_fields = {
        "name": "tide gauge reader",
        "owner": "harbour team",
        "tools": ["p", "q"],
        "data": [],
    }
    duplicate_agents = {
        "twin 0": {**duplicate_fields, "system": "0"},
        "twin 1": {**duplicate_fields, "system": "1"},
    }
    result_df = run_agent_matching(
        spark,
        hot_key_agents
        | same_name_agents
        | duplicate_agents
        | {"loner": {**common_fields, "system": "0", "tools": []}},
    )
    assert row_multiset(
        result_df.select(
            AGENT_KEY, "entity_id", "match_status", F.round("confidence", 1)
        )
    ) == row_multiset(
        [
            *[(agent, agent, "AMBIGUOUS", 0.0) for agent in hot_key_agents],
            *[(agent, agent, "AMBIGUOUS", 0.1) for agent in same_name_agents],
            *[(agent, "twin 0", "MATCHED", 1.0) for agent in duplicate_agents],
            ("loner", "loner", "UNIQUE", 0.0),
        ]
    )
