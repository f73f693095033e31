"""Detect and redact PII in built-in Spark SQL, using boosted trees over high-recall candidate spans.

Four strict patterns produce base spans, which are always kept. Looser generators add candidates that may overlap the
base spans and each other. Gradient-boosted trees score the candidates on format and context, Platt scaling converts
the margin to a probability, and a per-kind threshold tuned on held-out labels selects the redactions. A selected
candidate fully contained in another span is dropped. All processing is per row, without a shuffle.

The full text is searched, and null is treated as empty. Every input row produces one result, regardless of its
`doc_id` or any duplicates. An empty table returns an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from govlake.llm.corpus import document_id, text_or_empty
from govlake.llm.logistic import LogisticModel, sigmoid
from govlake.llm.spans import (
    CandidateGenerator,
    bind_sql_values,
    mask_spans,
    contains_any_word,
    build_candidates_sql,
    prefix_scan_sql,
    sql_array,
)
from govlake.llm.trees import sample_training_data, ensemble_to_sql
from govlake.sources.scratch import Scratch

_DIGIT_PATTERN = "[0-9]"

# Lookbehinds and possessive quantifiers do not affect the matches. They keep the search linear and avoid deep recursion.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGIT_PATTERN
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _DIGIT_PATTERN),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _DIGIT_PATTERN),
)

_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at (?=[a-z0-9-]{1,63}+ ?[\[( ]dot[\]) ])| @ |@)"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
LOOSE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT_PATTERN}(?:[a-z0-9-]{{1,63}}+{_DOT_PATTERN}){{1,4}}[a-z]{{2,12}}+(?!\w)",
        r"(?i)@|[\[(]at[\])]|[\[( ]dot[\]) ]",
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[\x20./-]?[0-9]{2,4}){2,4}(?![0-9])",
        _DIGIT_PATTERN,
    ),
    CandidateGenerator(
        "account_number",
        r"(?<![0-9])[0-9]{4}(?:[\x20./_-]{0,3}[0-9]{3,6}){2,4}(?![0-9])",
        _DIGIT_PATTERN,
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9])[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![0-9])",
        _DIGIT_PATTERN,
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        _DIGIT_PATTERN,
    ),
    CandidateGenerator(
        "ipv6", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])", ":"
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}(?![0-9])",
        _DIGIT_PATTERN,
    ),
)
BASE_KINDS = tuple(generator.kind for generator in BASE_GENERATORS)
LOOSE_KINDS = tuple(generator.kind for generator in LOOSE_GENERATORS)

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
_PII_KEYWORDS = {
    "spelled_email": "email mail contact write reach kontakt schreiben courriel écrire correo contacto",
    "local_phone": "phone tel call mobile cell fax dial reach telefon handy téléphone appelez teléfono móvil llame",
    "account_number": "card account visa mastercard amex credit debit karte konto carte compte tarjeta cuenta",
    "national_id": "ssn social security taxpayer passport insurance ausweis steuer sécurité passeport dni pasaporte",
    "iban": "iban account bank transfer wire pay konto überweisung compte virement cuenta transferencia",
    "ipv6": "ip ipv6 address client host login connected adresse dirección",
    "birth_date": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
}
# Keywords that precede non-personal identifiers, and units that follow quantities.
_NON_PII_KEYWORDS = """order invoice isbn serial version build release released ticket tracking part model sku item
    reference ref total price page published updated due bestellung rechnung commande facture pedido factura"""
_UNITS = "kg km m ms mb gb bytes units items people views usd eur dollars euros"

_MAX_LABELLED_ROWS = 50_000
_HOLDOUT_FRACTION = 0.3
_THRESHOLD_GRID = np.arange(1, 20) / 20


def _passes_luhn(digits_sql: str) -> str:
    term_sql = (
        "IF(place % 2 = 0, int(digit), int(substring('0246813579', int(digit) + 1, 1)))"
    )
    terms_sql = f"transform(regexp_extract_all(reverse({digits_sql}), '[0-9]', 0), (digit, place) -> {term_sql})"
    return f"aggregate({terms_sql}, 0, (total, term) -> total + term) % 10 = 0"


def _passes_mod_97(iban_sql: str) -> str:
    symbols_sql = f"regexp_extract_all(concat(substring({iban_sql}, 5), left({iban_sql}, 4)), '[A-Z0-9]', 0)"
    remainder_sql = (
        "(rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97"
    )
    return f"aggregate({symbols_sql}, 0, (rest, symbol) -> {remainder_sql}) = 1"


_CANDIDATE_DIGITS_SQL = "regexp_replace(candidate.value, '[^0-9]+', '')"
_IS_VALID_BASE_SQL = rf"""CASE candidate.kind
    WHEN 'ip' THEN concat(candidate.value, '.') RLIKE r'^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){{4}}$'
    WHEN 'card' THEN length({_CANDIDATE_DIGITS_SQL}) BETWEEN 13 AND 19 AND {_passes_luhn("candidate.value")}
    WHEN 'phone' THEN length({_CANDIDATE_DIGITS_SQL}) BETWEEN 9 AND 15
    ELSE true END"""


def _build_features_sql() -> str:
    """Build SQL for the array of format and context features of a struct named `candidate`."""
    keyword_cases = " ".join(
        f"WHEN '{kind}' THEN {contains_any_word('candidate.before', words)}"
        for kind, words in _PII_KEYWORDS.items()
    )
    well_formed_sql = rf"""CASE candidate.kind
        WHEN 'spelled_email' THEN candidate.value RLIKE r'(?i)[\[(@]|(?:com|org|net|edu|de|fr|es|io)$'
        WHEN 'local_phone' THEN candidate.value RLIKE r'^(?:\(\d+\)|0\d+[ ./-]|\d{{3}}[.-]\d{{3}}[.-]\d{{4}}$)'
        WHEN 'account_number' THEN length({_CANDIDATE_DIGITS_SQL}) >= 13 AND {_passes_luhn("candidate.value")}
        WHEN 'national_id' THEN candidate.value RLIKE r'^\d{{3}}-\d{{2}}-\d{{4}}$'
        WHEN 'iban' THEN {_passes_mod_97("candidate.value")}
        WHEN 'ipv6' THEN candidate.value RLIKE '::|(?::[^:]+){{7}}'
        ELSE false END"""
    features = [
        *[f"candidate.kind = '{kind}'" for kind in LOOSE_KINDS],
        well_formed_sql,
        "length(candidate.value)",
        f"length({_CANDIDATE_DIGITS_SQL})",
        "regexp_count(candidate.value, '[A-Za-z0-9]+')",
        f"CASE candidate.kind {keyword_cases} ELSE false END",
        contains_any_word("candidate.before", _NON_PII_KEYWORDS),
        contains_any_word("left(candidate.after, 9)", _UNITS),
        r"candidate.before RLIKE r'(?:[\w#$€=/]|[0-9][ .,:-])\z'",
        r"candidate.after RLIKE r'^(?:[\w%/]|[ .,:-][0-9])'",
    ]
    return sql_array(f"double({feature})" for feature in features)


@dataclass(frozen=True)
class SpanModel:
    """A calibrated PII span classifier.

    `probability` is a SQL expression over a feature array. A span is selected if its probability meets the threshold
    for its kind.
    """

    probability: str
    thresholds: Mapping[str, float]


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, kind, start, end, value, before, after)` for each loose candidate, ready for labelling."""
    return docs.select(document_id(), text_or_empty()).selectExpr(
        "doc_id", f"inline({build_candidates_sql(LOOSE_GENERATORS)})"
    )


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest held-out cost.

    Ties go to the threshold closest to the optimum for a perfectly calibrated model.
    """
    predictions = probabilities >= _THRESHOLD_GRID[:, None]
    costs = miss_cost * (~predictions & labels).sum(axis=1) + (
        predictions & ~labels
    ).sum(axis=1)
    return float(
        min(
            _THRESHOLD_GRID[costs == costs.min()],
            key=lambda threshold: abs(threshold - 1 / (1 + miss_cost)),
        )
    )


def train_span_model(
    labelled: DataFrame, miss_cost: float = 2.0, max_labelled: int = _MAX_LABELLED_ROWS
) -> SpanModel:
    """Train on at most `max_labelled` rows from `find_candidate_spans`, labelled with a boolean `is_personal`.

    `miss_cost` is the cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
    """
    with Scratch(labelled.sparkSession) as scratch:
        fields = ["kind", "value", "before", "after"]
        samples = sample_training_data(
            labelled,
            fields,
            "is_personal",
            _build_features_sql(),
            max_labelled,
            scratch,
        )
        gbt = GBTClassifier(
            featuresCol="vector",
            maxIter=12,
            maxDepth=5,
            stepSize=0.3,
            minInstancesPerNode=3,
        )
        margin_sql = ensemble_to_sql(
            gbt.setSeed(0).fit(samples.filter(col("draw") >= _HOLDOUT_FRACTION))
        )
        scored = samples.filter(col("draw") < _HOLDOUT_FRACTION).selectExpr(
            "kind", f"{margin_sql} AS margin", "label = 1 AS label"
        )
        holdout_rows = scored.collect()

    kinds, margins, labels = (
        np.array([row[name] for row in holdout_rows]) for name in scored.columns
    )
    if len(set(labels)) < 2:
        raise ValueError(
            "There are too few labelled spans to hold some of both kinds out for calibration."
        )
    calibrator = LogisticModel.calibrate(margins[:, None], labels)
    probabilities = sigmoid(calibrator.logits(margins[:, None]))
    thresholds = {
        kind: _select_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in LOOSE_KINDS
    }
    return SpanModel(
        f"1 / (1 + exp(-({calibrator.weights[0]}D * {margin_sql} + {calibrator.bias}D)))",
        thresholds,
    )


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column of detected PII. The `text` column must be non-null."""
    kinds_sql = sql_array(f"'{kind}'" for kind in BASE_KINDS + LOOSE_KINDS)
    thresholds_sql = sql_array(
        f"{model.thresholds.get(kind, 1)}D" for kind in BASE_KINDS + LOOSE_KINDS
    )
    model_score_sql = bind_sql_values(model.probability, features=_build_features_sql())
    probability_sql = f"IF(candidate.kind IN {BASE_KINDS}, double({_IS_VALID_BASE_SQL}), {model_score_sql})"
    # Sorting by these fields puts each span after every span that contains it.
    scored_sql = f"""transform(spans, candidate -> struct(
        candidate.start, -candidate.end AS minus_end, -{probability_sql} AS minus_chance,
        int(array_position({kinds_sql}, candidate.kind)) - 1 AS kind))"""
    selected_sql = f"sort_array(filter(spans, span -> -span.minus_chance >= {thresholds_sql}[span.kind]))"
    drop_nested_sql = bind_sql_values(
        f"filter(chosen, (span, i) -> span.kind < {len(BASE_KINDS)} OR -span.minus_end > reached[i])",
        chosen="spans",
        reached=prefix_scan_sql(
            "transform(chosen, span -> -span.minus_end)", "greatest({}, {})"
        ),
    )
    sort_by_kind_sql = "sort_array(transform(spans, span -> struct(span.kind, span.start, span.minus_end, span.minus_chance)))"
    output_sql = f"""transform(spans, span -> struct(
        {kinds_sql}[span.kind] AS kind, span.start, -span.minus_end AS end, -span.minus_chance AS probability))"""
    for step_sql in (
        build_candidates_sql(BASE_GENERATORS + LOOSE_GENERATORS),
        scored_sql,
        selected_sql,
        drop_nested_sql,
        sort_by_kind_sql,
        output_sql,
    ):
        docs = docs.withColumn("spans", expr(step_sql))
    return docs


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `(doc_id, spans)` for every row. Spans are `(kind, start, end, probability)`, ordered by kind and start.

    Offsets are zero-based code point positions, with exclusive ends. Base spans come first and have probability 1.
    """
    return _with_spans(docs.select(document_id(), text_or_empty()), model).drop("text")


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`. Null text stays null."""
    docs_with_spans = _with_spans(
        docs.select(text_or_empty(), struct("*").alias("row")), model
    )
    redacted_row = col("row").withField("text", expr(mask_spans("row.text", "spans")))
    return docs_with_spans.select(redacted_row.alias("row")).select("row.*")
