import numpy as np
import pytest

from courtcast.learning.clusters import cluster_team_styles
from courtcast.operators import similarity
from courtcast.schemas import AVERAGE_COLUMNS
from tests.support import assert_same_rows, collect_by_key, make_df


def make_styles_df(spark, points: np.ndarray):
    rows = [(f"{i:05}", point) for i, point in enumerate(points.tolist())]
    return make_df(spark, {"team": "string", "style": "array<double>"}, rows)


def compute_distances(points: np.ndarray, team: int) -> np.ndarray:
    distances = np.linalg.norm(points - points[team], axis=1)
    distances[team] = np.inf
    return distances


def reference_nearest_neighbours(points: np.ndarray) -> list[tuple]:
    rows = []
    for team in range(len(points)):
        distances = compute_distances(points, team)
        nearest = np.argsort(distances.round(9), kind="stable")[
            : min(5, len(points) - 1)
        ]
        for rank, neighbour in enumerate(nearest, 1):
            rows.append(
                (f"{team:05}", rank, f"{neighbour:05}", float(distances[neighbour]))
            )
    return rows


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return enough style vectors to span several tiles and cells; a quarter are identical."""
    vectors = np.random.default_rng(5).normal(size=(3200, len(AVERAGE_COLUMNS)))
    vectors[::4] = vectors[0]
    return vectors


def test_roster_search_is_exact_across_multiple_tiles(spark, points):
    styles = make_styles_df(spark, points)
    actual = similarity.exact_roster_neighbours(
        styles, styles.selectExpr("1L AS roster_id", "team")
    )
    assert_same_rows(
        actual.drop("roster_id").collect(), reference_nearest_neighbours(points)
    )


@pytest.mark.parametrize("size", [3, 1200])
def test_approx_search_is_exact_when_probing_all_cells(spark, points, size):
    actual = similarity.approx_nearest_neighbours(
        make_styles_df(spark, points[:size]), reach=1.0
    )
    assert_same_rows(actual.collect(), reference_nearest_neighbours(points[:size]))


def test_approx_search_has_high_recall_by_default(spark):
    points = np.random.default_rng(6).normal(size=(4000, len(AVERAGE_COLUMNS)))
    actual = collect_by_key(
        similarity.approx_nearest_neighbours(make_styles_df(spark, points)),
        "team",
        "similar_team",
    )
    expected = {
        (team, neighbour)
        for team, _, neighbour, _ in reference_nearest_neighbours(points)
    }
    assert len(actual) == len(expected)
    assert len(expected & actual.keys()) >= 0.95 * len(expected)
    for (team, neighbour), row in actual.items():
        assert row.distance == pytest.approx(
            np.linalg.norm(points[int(team)] - points[int(neighbour)])
        )


def test_style_vectors_drop_incomplete_teams_and_zero_constant_features(spark):
    constant_stats = dict.fromkeys(AVERAGE_COLUMNS, 0.1)
    rows = [
        {"team": t, **constant_stats, "avg_fga_2": v}
        for t, v in (("a", 1.0), ("b", 3.0), ("c", None))
    ]
    averages = make_df(
        spark, {"team": "string", **dict.fromkeys(AVERAGE_COLUMNS, "double")}, rows
    )
    styles = dict(similarity.team_style_vectors(averages).collect())
    assert styles == {"a": [-1.0, *[0.0] * 12], "b": [1.0, *[0.0] * 12]}


def test_clustering_recovers_eight_synthetic_clusters(spark):
    rng = np.random.default_rng(8)
    true_labels = np.arange(320) % 8
    points = 4 * rng.normal(size=(8, 13))[true_labels] + rng.normal(size=(320, 13))
    rows = sorted(cluster_team_styles(make_styles_df(spark, points)).collect())
    labels = np.array([row.style_group for row in rows])
    assert len(set(zip(true_labels, labels, strict=True))) == len(set(labels)) == 8

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    expected = np.linalg.norm(points - centroids[labels], axis=1)
    assert [row.distance for row in rows] == pytest.approx(expected)


def test_clustering_handles_fewer_distinct_styles_than_clusters(spark):
    rows = cluster_team_styles(
        make_styles_df(spark, np.eye(13)[[0, 0, 1]]), starts=1
    ).collect()
    assert len({row.style_group for row in rows}) == 2
    assert [row.distance for row in rows] == [0.0] * 3
