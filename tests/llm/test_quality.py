"""Test the quality model on held-out data and against the closed-form Gaussian posterior."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from halfstar.llm import quality, queries
from halfstar.llm.documents import is_held_out
from tests.helpers import load, rows, sample_data_dir
from tests.llm.corpus import DOCUMENTS_SCHEMA

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = queries.read_corpus_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    scored = queries.quality_scores(spark, str(tmp_path)).toPandas()
    assert sorted(scored.doc_id) == sorted(load(data_dir, "documents").doc_id)
    assert (scored.predicted == (scored.score >= 0.5)).all()
    test_set = scored[scored.held_out].merge(load(data_dir, "labels"))
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() >= 0.9


def test_features_match_hand_computed_values(table):
    texts = ["Né 42 $ words,\nNé 42 $ Né", None, ""]
    actual = rows(
        quality.with_quality_features(
            table(DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(1)
        )
    )
    ratios = [3 / 25, 4 / 25, 1 / 25, 2 / 25, 7 / 25, 7 / 8, 4 / 8, 3 / 8, 1 / 8]
    assert actual[0][2] == pytest.approx(
        [*np.log1p([8, 18 / 8, 4]), *np.arcsin(np.sqrt(ratios))]
    )
    assert actual[1][2] == actual[2][2] == [0] * quality.N_FEATURES


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(table):
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.7).astype(int)
    features = (
        rng.normal(size=(300, quality.N_FEATURES)) * (1.3 - 0.3 * labels[:, None])
        + 0.2 * labels[:, None]
    )
    features[:, 1], features[:, 2] = features[:, 0], 0
    examples = table(
        "quality int, statistics array<double>",
        zip(labels.tolist(), features.tolist(), strict=True),
    )

    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(labels))
    densities = []
    for label in (0, 1):
        covariance = 0.8 * (0.7 * class_covs[label] + 0.3 * pooled_cov) + np.diag(
            0.2 * pooled_cov.diagonal() + 1e-6
        )
        centered = features - features[labels == label].mean(axis=0)
        likelihood = np.exp(
            -np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1) / 2
        ) / np.sqrt(np.linalg.det(covariance))
        densities.append(likelihood * (np.sum(labels == label) + 1))
    scored = (
        quality.fit_quality_model(examples, shrinkage=0.2, pooling=0.3)
        .score(examples)
        .toPandas()
    )
    np.testing.assert_allclose(scored.score, densities[1] / sum(densities), rtol=1e-8)


def test_edge_case_documents_and_labels(docs, table):
    labels = [(n, 1) for n in range(30)] + [
        (41, 0),
        (64, 0),
        (64, 0),
        (66, 0),
        (5, 0),
        (6, None),
        (None, 0),
        (999, 1),
    ]
    scored = quality.score_quality(docs, table(LABELS_SCHEMA, labels)).collect()
    assert len(scored) == docs.count()
    assert all(0 <= row.score <= 1 for row in scored)
    rows_by_id = {row.doc_id: row for row in scored}
    assert [rows_by_id[blank_id][1:] for blank_id in (60, 61, 62)] == [(0, 0)] * 3
    assert (rows_by_id[40].predicted, rows_by_id[41].predicted) == (1, 0)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(table, labels, score):
    scored = quality.score_quality(
        table(DOCUMENTS_SCHEMA, [(1, "ka lo"), (2, "?"), (3, None)]),
        table(LABELS_SCHEMA, labels),
    )
    assert [row.score for row in scored.collect()] == pytest.approx([score, score, 0])


def test_empty_input(no_docs, table):
    assert rows(quality.score_quality(no_docs, table(LABELS_SCHEMA, [(1, 1)]))) == []
