"""A document quality classifier trained by co-training (Blum and Mitchell, 1998).

One classifier uses text content features and another uses page metadata and layout. In each round, both score every
unlabelled document, and each one's most confident predictions become pseudo-labels for the other. Each view is then
calibrated on out-of-fold predictions, and the two calibrated views are combined.

Null, empty or blank text scores 0 and is rejected. Null metadata is treated as a regular value. Labels that are null,
have no `doc_id` or conflict are ignored. If either class has too few labels, no model is trained and all non-blank
text scores 1. Every row is scored, including duplicates, and an empty table returns an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, xxhash64

from govlake.llm.arrays import ddl_to_arrow_schema, to_record_batch, binary_to_matrix
from govlake.llm.corpus import (
    ROW_KEY,
    bounded_sample,
    document_id,
    row_key_columns,
    text_bytes,
    join_decisions,
)
from govlake.llm.logistic import LogisticModel, sigmoid
from govlake.llm.quality_features import (
    CONTENT_DIM,
    PAGE_DIM,
    extract_content_features,
    extract_page_features,
)
from govlake.operators.latest import latest
from govlake.sources.scratch import Scratch

_VIEW_DIMS = {"content": CONTENT_DIM, "page": PAGE_DIM}
_TEACHER_VIEW = {"content": "page", "page": "content"}
_FEATURES_SCHEMA = (
    "doc_id long, text_key long, blank boolean, content binary, page binary"
)
_SCORES_SCHEMA = (
    "doc_id long, text_key long, content_score double, page_score double, score double"
)
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training and quality filtering settings.

    Each view's model is fitted on at most `max_labelled` labelled rows and about `rounds * per_round` pseudo-labels.
    A pseudo-label requires a probability of at least `confidence`. Any `metadata` columns present in the input become
    features of the page view. Documents that score at least `threshold` are kept.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    per_round: int = 1000
    confidence: float = 0.95
    ridge: float = 0.3
    metadata: tuple[str, ...] = ("source", "lang", "host", "content_type")
    threshold: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers, calibrators and pseudo-label counts, plus the model that combines the views."""

    views: Mapping[str, LogisticModel]
    calibrations: Mapping[str, LogisticModel]
    combination: LogisticModel
    pseudo_labels: Mapping[str, int]

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a probability matrix with one column per view, followed by the combined score."""
        raw_logits = {
            view: model.logits(_get_view_matrix(batch, view))[:, None]
            for view, model in self.views.items()
        }
        calibrated = np.column_stack(
            [self.calibrations[view].logits(raw_logits[view]) for view in _VIEW_DIMS]
        )
        return sigmoid(
            np.column_stack([calibrated, self.combination.logits(calibrated)])
        )


def _get_view_matrix(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    return binary_to_matrix(rows[view], np.float16, _VIEW_DIMS[view]).astype(np.float32)


def extract_feature_views(docs: DataFrame, config: CoTrainingConfig) -> DataFrame:
    """Return `(doc_id, text_key, blank, content, page)`, with each view serialized as a float16 feature vector."""
    schema = ddl_to_arrow_schema(_FEATURES_SCHEMA)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            rows = []
            for cells in zip(*batch.columns):
                doc_id, text_key, text, tags = (cell.as_py() for cell in cells)
                views = extract_content_features(text), extract_page_features(
                    text, tags, compressor
                )
                serialized = [view.astype(np.float16).tobytes() for view in views]
                rows.append((doc_id, text_key, not text.strip(), *serialized))
            yield to_record_batch(rows, schema)

    tags = [
        xxhash64(lit(name), docs[name].cast("string"))
        for name in config.metadata
        if name in docs.columns
    ]
    inputs = docs.select(
        *row_key_columns(),
        text_bytes(docs),
        array(*tags).cast("array<long>").alias("tags"),
    )
    return inputs.mapInArrow(extract_features, _FEATURES_SCHEMA)


def _select_pseudo_labels(
    pool: DataFrame,
    models: Mapping[str, LogisticModel],
    used_keys: np.ndarray,
    quotas: tuple[int, int],
    min_confidence: float,
) -> pa.Table:
    """Select each view's most confident unused documents: at most `quotas[0]` negatives and `quotas[1]` positives.

    Texts are hashed into as many buckets as the quota, and the most confident prediction in each bucket is kept. This
    avoids a global sort and prevents duplicates of one text from filling more than one bucket.
    """

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(~np.isin(batch["text_key"].to_numpy(), used_keys))
            for view, model in models.items():
                logits = model.logits(_get_view_matrix(batch, view))
                for label, quota in enumerate(quotas):
                    margins = logits if label else -logits
                    buckets = batch["text_key"].to_numpy() % quota
                    order = np.argsort(-margins, kind="stable")
                    top_indices = order[np.unique(buckets[order], return_index=True)[1]]
                    top_indices = top_indices[
                        sigmoid(margins[top_indices]) >= min_confidence
                    ]
                    label_columns = pa.repeat(view, len(top_indices)), pa.repeat(
                        bool(label), len(top_indices)
                    )
                    columns = [
                        *label_columns,
                        buckets[top_indices],
                        margins[top_indices],
                        *batch.take(top_indices).columns,
                    ]
                    yield pa.record_batch(columns, column_names)

    group_keys = ["teacher", "good", "slot"]
    features = pool.select("text_key", *_VIEW_DIMS)
    column_names = [*group_keys, "margin", *features.columns]
    schema = f"teacher string, good boolean, slot long, margin double, {features.schema.toDDL()}"
    return (
        latest(
            features.mapInArrow(select_candidates, schema),
            group_keys,
            column_names[len(group_keys) :],
        )
        .toArrow()
        .sort_by("text_key")
    )


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel | None:
    """Train on materialized `extract_feature_views` output and `(doc_id, quality)` labels.

    Return None if either class has too few labels.
    """
    consistent_labels = (
        labels.select(document_id(), (col("quality").cast("double") > 0).alias("good"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"), F.max("good").alias("ever_good"))
        .filter("good = ever_good")
    )
    sampled_labels = broadcast(
        bounded_sample(
            consistent_labels.join(features, "doc_id", "left_semi"),
            config.max_labelled,
            "doc_id",
        )
    )
    pool = features.filter("NOT blank")
    labelled = (
        pool.join(sampled_labels, "doc_id")
        .orderBy(*ROW_KEY)
        .limit(config.max_labelled)
        .toArrow()
    )
    is_good = labelled["good"].to_numpy()
    if min(is_good.sum(), (~is_good).sum()) < _NUM_FOLDS:
        return None

    labelled_features = {view: _get_view_matrix(labelled, view) for view in _VIEW_DIMS}
    pseudo_labels = {view: [] for view in _VIEW_DIMS}

    def fit_view(view: str, rows: np.ndarray | slice = slice(None)) -> LogisticModel:
        examples = np.vstack(
            [
                labelled_features[view][rows],
                *[_get_view_matrix(table, view) for table in pseudo_labels[view]],
            ]
        )
        targets = np.concatenate(
            [
                is_good[rows],
                *[table["good"].to_numpy() for table in pseudo_labels[view]],
            ]
        )
        return LogisticModel.fit(examples, targets, config.ridge)

    # Pseudo-label quotas preserve the class balance of the labelled data.
    quotas = ceil(config.per_round * (~is_good).mean()), ceil(
        config.per_round * is_good.mean()
    )
    models = {view: fit_view(view) for view in _VIEW_DIMS}
    used_keys = labelled["text_key"].to_numpy()
    for _ in range(config.rounds):
        new_labels = _select_pseudo_labels(
            pool, models, used_keys, quotas, config.confidence
        )
        if not new_labels.num_rows:
            break
        used_keys = np.concatenate([used_keys, new_labels["text_key"].to_numpy()])
        for view, teacher in _TEACHER_VIEW.items():
            pseudo_labels[view].append(
                new_labels.filter(new_labels["teacher"].to_numpy() == teacher)
            )
        models = {view: fit_view(view) for view in _VIEW_DIMS}

    folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % _NUM_FOLDS
    calibrations, calibrated = {}, []
    for view in _VIEW_DIMS:
        oof_logits = np.empty((len(is_good), 1))
        for fold in range(_NUM_FOLDS):
            oof_logits[folds == fold, 0] = fit_view(view, folds != fold).logits(
                labelled_features[view][folds == fold]
            )
        calibrations[view] = LogisticModel.calibrate(oof_logits, is_good)
        calibrated.append(calibrations[view].logits(oof_logits))
    counts = {view: sum(map(len, pseudo_labels[view])) for view in _VIEW_DIMS}
    return QualityModel(
        models,
        calibrations,
        LogisticModel.calibrate(np.column_stack(calibrated), is_good),
        counts,
    )


def _train_and_score(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    schema = ddl_to_arrow_schema(_SCORES_SCHEMA)
    with Scratch(docs.sparkSession) as scratch:
        features = scratch.keep(extract_feature_views(docs, config))
        model = co_train(features, labels, config)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = (
                    model.scores(batch)
                    if model
                    else np.ones((len(batch), len(_VIEW_DIMS) + 1))
                )
                scores[batch["blank"].to_numpy(zero_copy_only=False)] = 0
                yield pa.record_batch(
                    [batch["doc_id"], batch["text_key"], *scores.T], schema=schema
                )

        scored = features.mapInArrow(score_batches, _SCORES_SCHEMA).withColumn(
            "kept", col("score") >= config.threshold
        )
        return Scratch(docs.sparkSession).keep(scored)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return `(doc_id, content_score, page_score, score, kept)` per row. Scores are probabilities of good quality."""
    return _train_and_score(docs, labels, config).drop("text_key")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Drop rows that score below the quality threshold, preserving all columns.

    Rows with the same id and text are kept or dropped together.
    """
    rejected_keys = (
        _train_and_score(docs, labels, config)
        .filter("NOT kept")
        .select(*ROW_KEY)
        .distinct()
    )
    return join_decisions(docs, rejected_keys, "left_anti").select("row.*")
