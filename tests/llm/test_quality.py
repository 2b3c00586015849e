"""Tests for the quality classifier: text statistics, numerical correctness and held-out accuracy."""

import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    assert_keeps_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from touchledger.frames import create_local_df
from touchledger.llm.corpus import read_table
from touchledger.llm.quality import (
    STATISTICS,
    Gaussian,
    fit_quality,
    compute_text_statistics,
    with_statistics,
)
from touchledger.llm.queries import quality_scores

LABELS_DDL = "doc_id long, quality int"


def test_text_statistics_are_independent_of_batching():
    texts = ["so so so so", "so", "", "so so", generate_text(0, 50)]
    batch_stats = compute_text_statistics(texts)
    assert np.allclose(
        batch_stats, np.vstack([compute_text_statistics([text]) for text in texts])
    )
    scaled_ratios = dict(zip(STATISTICS, np.sin(batch_stats[0]) ** 2 * 12))
    assert [scaled_ratios[name] for name in STATISTICS[-3:]] == pytest.approx([3, 3, 1])


def test_gaussian_log_density_matches_direct_formula():
    points = np.random.default_rng(0).normal(size=(40, 4)) @ np.tri(4)
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    distances = np.einsum(
        "ni,ij,nj->n", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -(np.linalg.slogdet(covariance)[1] + distances) / 2
    assert np.allclose(Gaussian.of(mean, covariance).log_density(points), expected)


def test_model_fits_all_labelled_rows_and_scores_edge_cases(spark):
    good_texts = [generate_text(seed, 80) for seed in range(30)]
    bad_texts = [generate_text(seed, 80).upper() + "!!!" * seed for seed in range(3)]
    docs = documents(spark, [*enumerate(good_texts + bad_texts), *edge_case_rows()])
    labels = [
        *((doc_id, int(doc_id < 30)) for doc_id in range(33)),
        (0, 0),
        (None, 0),
        (1000, None),
        (1001, 7),
    ]
    features_df = with_statistics(docs)
    model = fit_quality(features_df, create_local_df(spark, labels, LABELS_DDL))
    assert np.allclose(
        model.good.mean, compute_text_statistics(good_texts).mean(axis=0)
    )

    scored_df = model.score(features_df)
    assert_keeps_columns(scored_df, docs, "statistics", "score")
    rows = scored_df.select("doc_id", "score").collect()
    scores = dict(rows)
    assert len(rows) == docs.count() and all(0 <= score <= 1 for _, score in rows)
    assert [scores[doc_id] > 0.5 for doc_id in range(33)] == [True] * 30 + [False] * 3
    assert scores[1000] == pytest.approx(scores[1001])


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    features_df = with_statistics(documents(spark, [(1, "one"), (2, None)]))
    model = fit_quality(features_df, create_local_df(spark, labels, LABELS_DDL))
    assert [row.score for row in model.score(features_df).collect()] == pytest.approx(
        [score] * 2
    )


def test_held_out_recall_meets_threshold_for_both_classes(spark, medium_dir):
    rows = (
        quality_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )
