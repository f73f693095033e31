"""Entity resolution for agents registered in multiple source systems under different ids.

No single attribute is sufficient: names are generic, one person owns many agents, and tool sets are copied from
templates. Two registrations in different systems are candidate matches if they have

* the same owner, and a similar name, tools or data objects; or
* the same name, and similar tools or data objects.

Names and owners are compared as sets of words, ignoring case and bracketed text. Two sets are similar if each has
at most one element that the other lacks and they share at least two; identical one-word names also count.

Every rule reduces to a shared match key, so registrations are joined on those keys without pairwise comparison. A
key's weight decreases with the number of registrations per system that share it and the frequency of its name or
owner. The weights of the rules an edge satisfies combine into its confidence, an uncalibrated score from 0 to 1. An
entity is a connected component of high-confidence edges; a registration with only low-confidence edges remains a
singleton and is reported as ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    regexp_replace,
    sort_array,
    unhex,
)

from govlake import facts
from govlake.functions.hashing import record_hash
from govlake.functions.text import words
from govlake.model.tables import AGENT_KEY, NATURAL_KEY
from govlake.operators.components import connected_components
from govlake.operators.frames import not_null, union_all
from govlake.operators.joins import null_safe_join
from govlake.operators.similarity import compute_leave_one_out_digests
from govlake.sources.scratch import Scratch

_MIN_SHARED_VALUES = 2
# Maximum confidence from a single rule, depending on which attribute must match exactly.
_CONFIDENCE_SQL = "CASE clue WHEN 'owner' THEN 0.9D ELSE 0.6D END"


def _to_word_set(column: str) -> Column:
    return sort_array(
        array_distinct(words(regexp_replace(column, r"\([^()]*\)|\[[^\[\]]*\]", " ")))
    )


def _build_match_keys(
    registrations: DataFrame, tools: DataFrame, flows: DataFrame
) -> DataFrame:
    """Build match keys per registration and `rule`. Two registrations satisfy a rule iff they share a key."""
    facet_items = union_all(
        [
            registrations.selectExpr(
                AGENT_KEY, "'name' AS facet", "explode(name_words) AS item"
            ),
            tools.selectExpr(AGENT_KEY, "'tools' AS facet", "tool_id AS item"),
            flows.selectExpr(
                AGENT_KEY,
                "'data' AS facet",
                "explode(array(source_object_id, target_object_id)) AS item",
            ),
        ]
    )
    digests = compute_leave_one_out_digests(
        facet_items.filter(not_null(AGENT_KEY, "item")), [AGENT_KEY, "facet"]
    )
    eligible_digests = digests.filter(
        f"size >= {_MIN_SHARED_VALUES} OR (facet = 'name' AND is_whole)"
    )
    exact_attributes = registrations.filter(not_null("source_system")).selectExpr(
        AGENT_KEY,
        "source_system",
        "stack(2, 'name', name_words, 'owner', owner_words) AS (clue, clue_words)",
    )
    exact_attributes = exact_attributes.filter("size(clue_words) > 0")
    attribute_counts = exact_attributes.groupBy("clue", "clue_words").agg(
        count("*").alias("bearers")
    )
    match_key = unhex(record_hash("rule", "clue_words", "digest")).alias("key")
    return (
        null_safe_join(
            eligible_digests,
            null_safe_join(exact_attributes, attribute_counts, ["clue", "clue_words"]),
            [AGENT_KEY],
            "inner",
        )
        .filter("clue != facet")
        .withColumn("rule", concat_ws("+", "clue", "facet"))
        .select(AGENT_KEY, "source_system", "rule", "clue", "bearers", match_key)
    )


def _build_match_edges(keys: DataFrame) -> DataFrame:
    """Build `(src, dst, rules, confidence)` edges from agents sharing a cross-system key to its minimum agent id."""
    key_stats = keys.groupBy("key").agg(
        F.min(AGENT_KEY).alias("dst"),
        count("*").alias("holders"),
        count_distinct("source_system").alias("systems"),
    )
    return (
        null_safe_join(keys, key_stats.filter("systems > 1"), ["key"], "inner")
        .filter(f"{AGENT_KEY} != dst")
        .groupBy(col(AGENT_KEY).alias("src"), "dst", "rule")
        .agg(
            expr(
                f"max({_CONFIDENCE_SQL} * sqrt(systems / holders) * pow(holders / bearers, 0.25)) AS weight"
            )
        )
        .groupBy("src", "dst")
        .agg(
            collect_list("rule").alias("rules"),
            expr("round(1 - exp(sum(ln(1 - weight))), 6) AS confidence"),
        )
    )


def match_agents(
    agents: DataFrame,
    identifications: DataFrame,
    tools: DataFrame,
    flows: DataFrame,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each current agent with its entity id (the minimum member id) and the rules it `matched_on`.

    `confidence` is the maximum over the agent's edges, or 0, and `match_status` is MATCHED, AMBIGUOUS or UNIQUE.
    """
    scratch = Scratch(agents.sparkSession)
    registrations = scratch.keep(
        facts.get_current_version(agents, *NATURAL_KEY, "agent_name")
        .join(facts.get_current_version(identifications, "owner"), AGENT_KEY, "left")
        .withColumns(
            {
                "name_words": _to_word_set("agent_name"),
                "owner_words": _to_word_set("owner"),
            }
        )
    )
    edges = scratch.keep(
        _build_match_edges(scratch.keep(_build_match_keys(registrations, tools, flows)))
    )
    edges = edges.withColumn("is_confident", col("confidence") >= min_confidence)
    edge_endpoints = edges.withColumn(
        AGENT_KEY, explode(array("src", "dst"))
    ).withColumn("rule", explode("rules"))
    match_summary = edge_endpoints.groupBy(AGENT_KEY).agg(
        expr("sort_array(collect_set(rule) FILTER (WHERE is_confident)) AS matched_on"),
        F.max("confidence").alias("confidence"),
        expr("IF(bool_or(is_confident), 'MATCHED', 'AMBIGUOUS') AS match_status"),
    )
    confident_edges = edges.filter("is_confident").select("src", "dst")
    components = connected_components(confident_edges, scratch).withColumnRenamed(
        "node", AGENT_KEY
    )
    members = registrations.join(components, AGENT_KEY, "left").withColumn(
        "component", coalesce("component", AGENT_KEY)
    )
    entities = members.groupBy("component").agg(
        F.min(AGENT_KEY).alias("entity_id"),
        count("*").alias("registration_count"),
        count_distinct("source_system").alias("source_system_count"),
    )
    return null_safe_join(
        members.join(match_summary, AGENT_KEY, "left"), entities, ["component"]
    ).select(
        AGENT_KEY,
        *NATURAL_KEY,
        "agent_name",
        "owner",
        *entities.drop("component").columns,
        coalesce("matched_on", array()).alias("matched_on"),
        coalesce("confidence", lit(0.0)).alias("confidence"),
        coalesce("match_status", lit("UNIQUE")).alias("match_status"),
    )
