"""Resample a corpus to target domain weights when a document may belong to several domains.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the domains. A sampled
document contributes an expected rate x tokens x posterior to each domain. Projected gradient descent finds the
non-negative per-document sampling rates that minimize the squared error between those totals and the targets.
Each step runs one aggregation over all documents. Only built-in Spark SQL is used, and tokens are words.

Null or blank text contributes to no domain and keeps the initial rate. Labels with a null id or domain are ignored;
if none remain, all documents form one domain. Rows with the same id and text are all counted and get the same sampling
decision. Ties for the most likely domain go to the first by name. An empty table returns an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    element_at,
    expr,
    floor,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_replace,
    split,
    when,
)

from govlake.llm.corpus import (
    ROW_KEY,
    bounded_sample,
    document_id,
    row_key_columns,
    uniform,
    text_or_empty,
    join_decisions,
)
from govlake.sources.scratch import Scratch

_DEFAULT_DOMAIN = "all"
_WORD_BUCKETS = 1 << 16
_MAX_DOMAINS = 128
_SMOOTHING = 0.1


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain mixture and solver settings.

    `weights` are the domains' relative token shares; omitted domains have a target of zero. By default, shares are
    proportional to each domain's token count raised to the power `flattening`. `total_tokens` defaults to the largest
    total that needs no rate above `max_rate`; rates above 1 oversample documents. Infeasible targets are approximated
    as closely as possible. The classifier is fitted on at most `max_labelled` labels.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.7
    total_tokens: float | None = None
    max_rate: float = 1.0
    max_labelled: int = 5000
    tolerance: float = 1e-3
    max_steps: int = 50


def _double_array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def _words(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode text into one row per word, with `columns`, the word's position (`place`) and its hash `bucket`.

    Every input row produces a row at position 0. Empty words have a null bucket.
    """
    normalized_text = regexp_replace(text_or_empty(), r"[\x09-\x0D]", " ")
    tokenized = docs.select(*columns, split(normalized_text, " ").alias("words"))
    words = tokenized.select(
        "*", posexplode_outer("words").alias("place", "word")
    ).drop("words")
    return words.withColumn(
        "bucket", expr(f"IF(word = '', NULL, xxhash64(word) & {_WORD_BUCKETS - 1})")
    )


def _fit_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int, scratch: Scratch
) -> tuple[dict[str, float], DataFrame]:
    """Fit naive Bayes and return the domain log priors and at most `_WORD_BUCKETS` rows of `(bucket, likelihoods)`."""
    valid_labels = scratch.keep(
        labels.select(document_id(), col("domain").cast("string")).dropna().distinct()
    )
    labelled = docs.select(document_id(), "text").join(
        broadcast(bounded_sample(valid_labels, max_labelled, "doc_id")), "doc_id"
    )
    counts = scratch.keep(
        _words(labelled, "domain")
        .filter("bucket IS NOT NULL")
        .groupBy("bucket", "domain")
        .count()
    )
    totals = dict(
        sorted(counts.groupBy("domain").sum("count").take(_MAX_DOMAINS + 1))
    ) or {_DEFAULT_DOMAIN: 1}
    if len(totals) > _MAX_DOMAINS:
        raise ValueError(f"The labels name more than {_MAX_DOMAINS} domains.")
    log_likelihoods = [
        F.log(
            F.sum(when(col("domain") == domain, col("count")).otherwise(0)) + _SMOOTHING
        )
        - log(total + _SMOOTHING * _WORD_BUCKETS)
        for domain, total in totals.items()
    ]
    log_priors = {
        domain: log(total / sum(totals.values())) for domain, total in totals.items()
    }
    return log_priors, counts.groupBy("bucket").agg(
        array(*log_likelihoods).alias("likelihoods")
    )


def _predict_memberships(
    docs: DataFrame, log_priors: Sequence[float], model: DataFrame
) -> DataFrame:
    """Predict domain posteriors, returning `(doc_id, text_key, n_rows, n_tokens, posterior)`.

    Words are far from independent, so the log-likelihood is divided by the square root of the word count. Otherwise
    every posterior would saturate at 0 or 1.
    """
    evidence_sql = ", ".join(
        f"coalesce(sum(likelihoods[{i}]), 0)" for i in range(len(log_priors))
    )
    agg_exprs = [
        "count_if(place = 0) AS n_rows",
        "count(bucket) AS words",
        f"array({evidence_sql}) AS evidence",
    ]
    logits_sql = f"zip_with(evidence, {_double_array_sql(log_priors)}, (x, prior) -> prior + x / sqrt(greatest(words * n_rows, 1)))"
    softmax_sql = "transform(logits, own -> 1 / aggregate(logits, 0D, (odds, other) -> odds + exp(other - own)))"
    return (
        _words(docs, *row_key_columns())
        .join(broadcast(model), "bucket", "left")
        .groupBy(*ROW_KEY)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *ROW_KEY,
            "n_rows",
            "words DIV n_rows AS n_tokens",
            f"{logits_sql} AS logits",
        )
        .selectExpr(*ROW_KEY, "n_rows", "n_tokens", f"{softmax_sql} AS posterior")
    )


def _compute_expected_tokens(
    memberships: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    agg_exprs = [
        f"coalesce(sum(taken * posterior[{i}]), 0)" for i in range(num_domains)
    ]
    return list(
        memberships.withColumn("taken", rate * expr("n_rows * n_tokens"))
        .selectExpr(*agg_exprs)
        .first()
    )


def _compute_token_targets(
    available: Mapping[str, float], config: MixtureConfig
) -> list[float]:
    weights = config.weights or {
        domain: tokens**config.flattening for domain, tokens in available.items()
    }
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    weights = {
        domain: weights[domain]
        for domain, tokens in available.items()
        if tokens and weights.get(domain)
    }
    shares = {
        domain: weight / sum(weights.values()) for domain, weight in weights.items()
    }
    total = config.total_tokens
    if total is None:
        total = min(
            (
                config.max_rate * available[domain] / share
                for domain, share in shares.items()
            ),
            default=0,
        )
    return [total * shares.get(domain, 0) for domain in available]


def fit_sampling_rates(
    memberships: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> Column:
    """Return the sampling rate as an expression over `posterior` that replays the projected gradient steps.

    Errors are weighted by domain size and rates by document size, which makes a step size of 1 safe. Each step
    collects only one value per domain to the driver, and no intermediate rates need to be materialized.
    """
    available = _compute_expected_tokens(memberships, lit(1.0), len(domains))
    targets = _compute_token_targets(dict(zip(domains, available)), config)
    initial_rate = min(
        sum(targets) / sum(available) if any(available) else 1, config.max_rate
    )
    rate, steps, prev_residuals = lit(float(initial_rate)), [], None
    for _ in range(config.max_steps):
        expected = _compute_expected_tokens(memberships, rate, len(domains))
        residuals = [
            (tokens - target) / size if size else 0
            for tokens, target, size in zip(expected, targets, available)
        ]
        max_change = (
            max(abs(curr - prev) for curr, prev in zip(residuals, prev_residuals))
            if prev_residuals
            else 1
        )
        if min(max(map(abs, residuals)), max_change) <= config.tolerance:
            break
        steps.append(_double_array_sql(prev_residuals := residuals))
        gradient_sql = "aggregate(zip_with(posterior, step, (p, residual) -> p * residual), 0D, (total, x) -> total + x)"
        projected_sql = (
            f"least(greatest(rate - {gradient_sql}, 0D), double('{config.max_rate}'))"
        )
        rate = expr(
            f"aggregate(array({', '.join(steps)}), {float(initial_rate)!r}D, (rate, step) -> {projected_sql})"
        )
    return rate


def _compute_sampling_decisions(
    docs: DataFrame, labels: DataFrame, config: MixtureConfig
) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        log_priors, model = _fit_classifier(docs, labels, config.max_labelled, scratch)
        memberships = scratch.keep(
            _predict_memberships(docs, list(log_priors.values()), model)
        )
        domain_names = lit(list(log_priors))
        decisions = memberships.select(
            *ROW_KEY,
            "n_rows",
            "n_tokens",
            element_at(
                domain_names,
                expr("int(array_position(posterior, array_max(posterior)))"),
            ).alias("domain"),
            map_from_arrays(domain_names, "posterior").alias("memberships"),
            fit_sampling_rates(memberships, list(log_priors), config).alias("rate"),
        )
        num_copies = floor(col("rate") + uniform(*ROW_KEY))
        return Scratch(docs.sparkSession).keep(
            decisions.withColumn("copies", num_copies)
        )


def compute_mixing_rates(
    docs: DataFrame, labels: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return `(doc_id, n_tokens, domain, memberships, rate, copies)` for every row, given `(doc_id, domain)` labels.

    `copies` is the rate stochastically rounded using a hash of the row, so its expected value equals the rate.
    """
    rows = _compute_sampling_decisions(docs, labels, config).withColumn(
        "copy", expr("explode(sequence(1, n_rows))")
    )
    return rows.drop("text_key", "n_rows", "copy")


def mix_documents(
    docs: DataFrame, labels: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each row `copies` times, as computed by `compute_mixing_rates`, preserving all columns."""
    copy_overrides = (
        _compute_sampling_decisions(docs, labels, config)
        .filter("copies != 1")
        .select(*ROW_KEY, "copies")
    )
    explode_copies = expr("explode(array_repeat(0, int(coalesce(copies, 1))))")
    return (
        join_decisions(docs, copy_overrides, "left")
        .withColumn("copy", explode_copies)
        .select("row.*")
    )
