import numpy as np
import pytest

from courtcast.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_by_key, make_df

# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: " ".join(text.split()[:3] * 40),
]


def text_of(doc_id):
    text = prose(doc_id, 20 + doc_id % 150)
    return CORRUPTIONS[doc_id % 3](text) if doc_id % 4 == 0 else text


def labels(spark, rows):
    return make_df(spark, {"doc_id": "bigint", "quality": "int"}, rows)


@pytest.fixture(scope="module")
def docs(spark):
    return add_conflicting_columns(
        make_documents_df(spark, [(i, text_of(i)) for i in range(400)])
    )


@pytest.fixture(scope="module")
def first_half(spark):
    label_rows = [(i, int(i % 4 > 0)) for i in range(200)]
    return labels(
        spark,
        [*label_rows, *label_rows[:50], (201, None), (202, 7), (None, 0), (999, 0)],
    )


def test_classifies_held_out_documents(docs, first_half):
    model = quality.fit_quality_model(quality.compute_document_stats(docs), first_half)
    filtered_rows = quality.filter_by_quality(docs, model).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [
        i for i in range(400) if i % 4
    ]
    assert preserves_conflicting_columns(filtered_rows)


def test_log_densities_match_gaussian_formula(docs, first_half):
    stats_df = quality.compute_document_stats(docs)
    model = quality.fit_quality_model(stats_df, first_half, pooling=0.3, shrinkage=0.2)
    features = np.array(
        [row.statistics for row in stats_df.orderBy("doc_id").take(200)]
    )
    classes = [features[::4], np.delete(features, np.s_[::4], axis=0)]
    class_covs = [np.cov(samples.T, bias=True) for samples in classes]
    for samples, covariance, fitted in zip(
        classes, class_covs, model.classes, strict=True
    ):
        blended_cov = 0.7 * covariance + 0.3 * (
            0.25 * class_covs[0] + 0.75 * class_covs[1]
        )
        shrunk_cov = 0.8 * blended_cov + np.diag(0.2 * features.var(axis=0) + 1e-4)
        deviations = features - samples.mean(axis=0)
        sq_distances = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(axis=1)
        expected = -(sq_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        assert fitted.log_density(features) == pytest.approx(expected, rel=1e-5)


def test_scores_match_two_class_posterior(docs, first_half):
    stats_rows = quality.compute_document_stats(docs).orderBy("doc_id").collect()
    features = np.array([row.statistics for row in stats_rows])
    classes = [features[:200:4], np.delete(features[:200], np.s_[::4], axis=0)]
    priors = [51, 151]
    class_covs = [np.cov(samples.T, bias=True) for samples in classes]
    ridge = np.diag(0.01 * features[:200].var(axis=0) + 1e-4)
    log_odds = 0
    for sign, samples, covariance, prior in zip(
        (-1, 1), classes, class_covs, priors, strict=True
    ):
        shrunk_cov = (
            0.99 * (covariance + 0.25 * class_covs[0] + 0.75 * class_covs[1]) / 2
            + ridge
        )
        deviations = features - samples.mean(axis=0)
        sq_distances = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(axis=1)
        log_odds += sign * (
            np.log(prior) - (sq_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    scores = [
        row.score for row in sorted(quality.score_quality(docs, first_half).collect())
    ]
    assert scores == pytest.approx(
        np.exp(-np.logaddexp(0, -log_odds)), rel=1e-4, abs=1e-300
    )


def test_scores_edge_case_and_duplicate_texts(spark, first_half):
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "one"), (2000, "one")]
    rows = [*((i, text_of(i)) for i in range(200)), *edge_cases]
    scores = collect_by_key(
        quality.score_quality(make_documents_df(spark, rows), first_half), "doc_id"
    )
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert scores[1000].score == pytest.approx(scores[1001].score)
    assert scores[None].score == pytest.approx(scores[2000].score)


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs_with_duplicates = make_documents_df(spark, [(1, "a"), (2, "b"), (2, "b")])
    for label_rows, expected in [([], 1 / 2), ([(1, 1)], 2 / 3)]:
        scores = quality.score_quality(
            docs_with_duplicates, labels(spark, label_rows)
        ).collect()
        assert [row.score for row in scores] == pytest.approx([expected] * 3)
    assert (
        quality.score_quality(
            make_documents_df(spark, []), labels(spark, [(1, 1)])
        ).count()
        == 0
    )
