import numpy as np
import pytest

from govlake.llm.logistic import LogisticModel, sigmoid
from govlake.llm.quality import (
    CoTrainingConfig,
    co_train,
    drop_low_quality,
    extract_feature_views,
    score_quality,
)
from govlake.llm.queries import read_table
from govlake.sources.scratch import Scratch
from tests.comparing import row_multiset, data_folder
from tests.llm.building import assert_columns_intact, make_documents, junk, prose, table

LABEL_SCHEMA = "doc_id long, quality int"
ROWS = [
    (doc_id, (prose if doc_id % 5 else junk)(doc_id, 30 + doc_id % 90))
    for doc_id in range(600)
]
KNOWN_LABELS = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(80)]


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    model = LogisticModel.calibrate(
        scores, rng.random(20_000) < sigmoid(2 * scores[:, 0] - 1)
    )
    assert (model.weights[0], model.bias) == pytest.approx((2, -1), abs=0.1)


def test_co_training_adds_pseudo_labels_to_both_views_each_round(spark):
    config = CoTrainingConfig(rounds=2, per_round=50, confidence=0.8)
    features_df = Scratch(spark).keep(
        extract_feature_views(make_documents(spark, ROWS), config)
    )
    model = co_train(features_df, table(spark, LABEL_SCHEMA, KNOWN_LABELS), config)
    assert model.pseudo_labels == {"content": 100, "page": 100}


def test_held_out_accuracy_on_sample_corpus(spark):
    docs_df, labels_df = (
        read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores_df = score_quality(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    is_high_quality = held_out.quality == 1
    assert (
        held_out.kept[is_high_quality].mean() >= 0.99
        and held_out.kept[~is_high_quality].mean() <= 0.05
    )
    for score_col in ("content_score", "page_score", "score"):
        assert ((held_out[score_col] - is_high_quality) ** 2).mean() < 0.02


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_rows = [
        (700, None),
        (701, " \n"),
        (None, prose(1, 60)),
        (None, junk(1, 60)),
        *[(702, prose(2, 60))] * 2,
    ]
    docs_df = make_documents(
        spark, [*ROWS, *edge_case_rows, (703, junk(0, 200_000))]
    ).selectExpr("*", "string(NULL) AS source")
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [
            *KNOWN_LABELS,
            *KNOWN_LABELS,
            (None, 1),
            (100, None),
            (101, 0),
            (101, 1),
            (9999, 0),
            (700, 1),
        ],
    )
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert row_multiset(filtered_df, "doc_id") == row_multiset(
        [(doc_id,) for doc_id in [*filter(lambda n: n % 5, range(600)), None, 702, 702]]
    )
    assert_columns_intact(filtered_df, docs_df)


def test_rejects_only_blank_texts_when_labels_have_one_class(spark):
    scores_df = score_quality(
        make_documents(spark, [(1, junk(0, 9)), (2, "")]),
        table(spark, LABEL_SCHEMA, [(1, 0)]),
    )
    assert row_multiset(scores_df, "doc_id", "score", "kept") == row_multiset(
        [(1, 1.0, True), (2, 0.0, False)]
    )


def test_handles_empty_input(spark):
    assert (
        score_quality(
            make_documents(spark, []), table(spark, LABEL_SCHEMA, KNOWN_LABELS)
        ).collect()
        == []
    )
