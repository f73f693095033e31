"""Secret detection using built-in Spark SQL functions, with a random forest to filter out false positives.

Regex rules generate candidates: known token formats, values assigned to credential-like names, passwords in URLs,
and long random-looking strings. A random forest trained on labelled candidates scores each one by its length,
character class transitions, dictionary word coverage, document path and surrounding words. The scan requires no
shuffle, and its output never contains the plaintext secret.

Each text is scanned in full. Null or empty text produces no findings, and a null or missing path is treated as empty.
Duplicate rows produce duplicate findings, a null `doc_id` is preserved, and an empty input returns an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from govlake.llm.corpus import document_id, text_or_empty
from govlake.llm.spans import (
    CandidateGenerator,
    bind_sql_values,
    contains_any_word,
    build_candidates_sql,
    prefix_scan_sql,
    sql_array,
)
from govlake.llm.trees import sample_training_data, ensemble_to_sql
from govlake.sources.scratch import Scratch

# The published prefixes of widely used access tokens.
_TOKEN_PREFIXES = (
    "AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|npm_|eyJ"
)

# Listed in priority order: when two rules match the same span, the earlier one determines its kind.
RULES = (
    CandidateGenerator(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{16,}+)",
        "-----",
        1,
    ),
    CandidateGenerator(
        "known_token",
        rf"(?<![A-Za-z0-9])(?:{_TOKEN_PREFIXES})[\w-]{{12,}}+(?:\.[\w-]{{8,}}+)*+",
        "[IJ_-]",
    ),
    CandidateGenerator(
        "url_password", r"://[^\s/:@]{1,64}+:([^\s/@]{3,}+)(?=@)", "[:=]", 1
    ),
    CandidateGenerator(
        "assignment",
        r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth)[\x22\x27]?[ \t]{0,8}(?:=>|:=|[:=])"
        r"[ \t]{0,8}[\x22\x27]?([^\s\x22\x27,;]{6,}+)",
        "[:=]",
        1,
    ),
    CandidateGenerator(
        "random_word",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        "[0-9]",
    ),
)

# Words commonly found in placeholders and identifiers.
_DICTIONARY_WORDS = """access account admin api app auth bar build cache change client code config connection context data
    database default demo dummy enter env example fake false field file foo get handler here home index input insert
    item key library list local login main manager model module name new none null number object option pass password
    path placeholder private project public read redacted replace request required resource response result sample
    secret server service session set setting source string system test text the this todo token true type undefined
    update user util value variable version word your xxx"""
# Context keywords that suggest a credential, a non-secret identifier or a placeholder, respectively.
_SECRET_KEYWORDS = "password passwd pwd passphrase secret token key apikey credential credentials auth authorization bearer"
_NON_SECRET_KEYWORDS = "commit revision sha md checksum digest hash etag uuid guid id integrity trace public primary cache"
_PLACEHOLDER_KEYWORDS = "example sample placeholder dummy fake replace"
# Path keywords that suggest dummy or generated values (low risk) or live configuration (high risk).
_LOW_RISK_PATH_KEYWORDS = "test tests spec fixture fixtures mock example examples sample docs readme lock sum vendor"
_HIGH_RISK_PATH_KEYWORDS = (
    "env config conf settings secrets credentials deploy prod production"
)

_MAX_LABELLED_ROWS = 50_000


def _build_features_sql() -> str:
    """Build SQL that computes the classifier's feature array from a struct named `candidate`."""

    def match_ratio_sql(pattern: str) -> str:
        return f"1 - length(regexp_replace(candidate.value, r'{pattern}', '')) / greatest(length(candidate.value), 1)"

    words_longest_first = sorted(_DICTIONARY_WORDS.split(), key=len, reverse=True)
    left_context = (
        "regexp_replace(right(candidate.before, 24), '(?<=[a-z])(?=[A-Z])', ' ')"
    )
    features = [
        *[f"candidate.kind = '{rule.kind}'" for rule in RULES],
        "length(candidate.value)",
        match_ratio_sql(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio_sql(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio_sql(r"[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"),
        match_ratio_sql(r"(.)(?=\1)"),
        match_ratio_sql(r"[0-9]"),
        match_ratio_sql(f"(?i){'|'.join(words_longest_first)}"),
        r"candidate.value RLIKE r'^[$<%{]|[(\[]'",
        contains_any_word("candidate.path", _LOW_RISK_PATH_KEYWORDS),
        contains_any_word("candidate.path", _HIGH_RISK_PATH_KEYWORDS),
        contains_any_word(left_context, _SECRET_KEYWORDS),
        contains_any_word(left_context, _NON_SECRET_KEYWORDS),
        contains_any_word(
            "concat_ws(' ', candidate.before, candidate.after)", _PLACEHOLDER_KEYWORDS
        ),
    ]
    return sql_array(f"double({feature})" for feature in features)


@dataclass(frozen=True)
class SecretModel:
    """A random forest compiled to SQL. `votes` maps a feature array to the fraction of trees predicting a secret."""

    votes: str


def _select_text_and_path(docs: DataFrame, path_column: str) -> DataFrame:
    path = (
        docs[path_column].cast("string") if path_column in docs.columns else lit(None)
    )
    return docs.select(
        document_id(), text_or_empty(), coalesce(path, lit("")).alias("path")
    )


def find_candidate_secrets(docs: DataFrame, path_column: str = "path") -> DataFrame:
    """Return `(doc_id, path, kind, start, end, value, before, after)` for each candidate, ready for labelling."""
    return _select_text_and_path(docs, path_column).selectExpr(
        "doc_id", "path", f"inline({build_candidates_sql(RULES)})"
    )


def train_secret_model(
    candidates: DataFrame, max_labelled: int = _MAX_LABELLED_ROWS
) -> SecretModel:
    """Train on at most `max_labelled` rows from `find_candidate_secrets`, labelled with a boolean `is_secret`."""
    with Scratch(candidates.sparkSession) as scratch:
        fields = ["kind", "value", "before", "after", "path"]
        training_data = sample_training_data(
            candidates,
            fields,
            "is_secret",
            _build_features_sql(),
            max_labelled,
            scratch,
        )
        forest = RandomForestClassifier(
            featuresCol="vector", numTrees=25, maxDepth=8, minInstancesPerNode=3, seed=0
        )
        return SecretModel(
            f"{ensemble_to_sql(forest.fit(training_data))} / {forest.getNumTrees()}"
        )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Return `(doc_id, kind, start, end, score, value_sha256)` for each finding that scores at least `threshold`.

    Offsets are zero-based, in code points, with exclusive ends. Findings contained in another finding are dropped.
    """
    kinds = sql_array(f"'{rule.kind}'" for rule in RULES)
    candidate_sql = "struct(found.kind, found.value, found.before, found.after, path)"
    # The struct field order makes each finding sort after every finding that contains it.
    scored_findings_sql = f"""transform(findings, found -> struct(
        found.start, -found.end AS minus_end, int(array_position({kinds}, found.kind)) - 1 AS rule,
        {bind_sql_values(model.votes, features=bind_sql_values(_build_features_sql(), candidate=candidate_sql))} AS score,
        sha2(found.value, 256) AS value_sha256))"""
    outermost_findings_sql = bind_sql_values(
        "filter(accepted, (found, i) -> -found.minus_end > reached[i])",
        accepted=f"sort_array(filter(findings, found -> found.score >= {float(threshold)}D))",
        reached=prefix_scan_sql(
            "transform(accepted, found -> -found.minus_end)", "greatest({}, {})"
        ),
    )
    return (
        _select_text_and_path(docs, path_column)
        .withColumn("findings", expr(build_candidates_sql(RULES)))
        .withColumn("findings", expr(scored_findings_sql))
        .selectExpr("doc_id", f"inline({outermost_findings_sql})")
        .selectExpr(
            "doc_id",
            f"{kinds}[rule] AS kind",
            "start",
            "-minus_end AS end",
            "score",
            "value_sha256",
        )
    )
