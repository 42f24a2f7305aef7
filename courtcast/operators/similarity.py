"""Nearest-neighbour search for similar teams over standardised box-score averages."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.kernels import (
    bisector_distances,
    find_nearest_neighbors,
    squared_distances,
)
from courtcast.functions.numbers import has_multiple_values
from courtcast.operators.joins import TILE_KEYS, prefix_columns, skew_join, assign_tiles
from courtcast.operators.ordering import top_n_per_group
from courtcast.schemas import AVERAGE_COLUMNS, SEED
from courtcast.sources.scratch import materialize

NUM_NEIGHBOURS = 5

_TIE_DECIMALS = 9
_BLOCK_SIZE = 2048
_MIN_CELL_SIZE = 256
_MAX_CELLS = 65_536
_DISTANCES_PER_BATCH = 4_000_000


def team_style_vectors(averages: DataFrame) -> DataFrame:
    """Build `style` vectors of z-scores, using only teams that have all 13 averages."""
    complete_rows = materialize(averages.select("team", *AVERAGE_COLUMNS).dropna())
    column_stats = complete_rows.select(
        *(
            F.array(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in AVERAGE_COLUMNS
        )
    ).first()
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(AVERAGE_COLUMNS, column_stats, strict=True)
    )
    return complete_rows.select("team", F.array(*z_scores).alias("style"))


def exact_roster_neighbours(
    styles: DataFrame, rosters: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each team's exact `k` nearest neighbours within its roster, breaking ties by name."""
    roster_teams = rosters.select("roster_id", "team").distinct()
    members = materialize(skew_join(roster_teams, styles, ["team"], "inner"))
    candidates = _find_candidates(members, members, "roster_id", k)
    return _top_k_neighbours(candidates, ["roster_id", "team"], k)


def approx_nearest_neighbours(
    styles: DataFrame, k: int = NUM_NEIGHBOURS, reach: float = 0.5
) -> DataFrame:
    """Find each team's approximate `k` nearest neighbours among all teams, with exact distances.

    Teams are partitioned into Voronoi cells around pivot teams. Each team searches its own cell to
    get a search radius, then probes every cell whose boundary is within `reach` times that radius.
    A `reach` of 1 is exact. In 13 dimensions few neighbours lie directly across a boundary, so 0.5
    still gives about 98% recall while probing a fraction of the cells.
    """
    pivots = styles.sparkSession.sparkContext.broadcast(_select_pivots(styles))
    chunk_size = _DISTANCES_PER_BATCH // max(len(pivots.value), 1)

    def iter_chunks(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.iloc[start : start + chunk_size]
                yield chunk, np.stack(chunk["style"].to_numpy())

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, points in iter_chunks(batches):
            yield chunk.assign(
                cell=squared_distances(points, pivots.value).argmin(axis=1)
            )

    def assign_probe_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, points in iter_chunks(batches):
            own_cells = chunk["cell"].to_numpy()
            probe_radii = reach * chunk["radius"].to_numpy(na_value=np.inf)
            row_idx, cell_idx = np.nonzero(
                bisector_distances(points, pivots.value, own_cells)
                <= probe_radii[:, None]
            )
            yield chunk[["team", "style"]].iloc[row_idx].assign(cell=cell_idx)[
                cell_idx != own_cells[row_idx]
            ]

    schema = "team string, style array<double>, cell bigint"
    members = materialize(styles.mapInPandas(assign_cells, schema))
    cell_neighbours = materialize(
        _top_k_neighbours(_find_candidates(members, members, "cell", k), ["team"], k)
    )
    radii = cell_neighbours.where(F.col("similar_rank") == k).selectExpr(
        "team", "distance AS radius"
    )
    probes = materialize(
        members.join(radii, "team", "left").mapInPandas(assign_probe_cells, schema)
    )
    probe_candidates = _find_candidates(probes, members, "cell", k).drop("cell")
    return _top_k_neighbours(
        cell_neighbours.drop("similar_rank").unionByName(probe_candidates), ["team"], k
    )


def _select_pivots(styles: DataFrame) -> np.ndarray:
    """Sample enough distinct pivots to balance assignment and search cost, up to `_MAX_CELLS`."""
    num_teams = styles.count()
    num_cells = min(
        math.ceil(num_teams / _MIN_CELL_SIZE), 4 * math.isqrt(num_teams), _MAX_CELLS
    )
    sampled = (
        styles.select("style")
        .distinct()
        .orderBy(F.xxhash64(F.lit(SEED), "style"))
        .limit(num_cells)
    )
    return np.array([row.style for row in sampled.collect()])


def _find_candidates(
    queries: DataFrame, members: DataFrame, group_col: str, k: int
) -> DataFrame:
    """Return a candidate set per query that includes its `k` nearest neighbours in its group.

    Large groups are searched tile by tile, and each tile returns only its top matches per query.
    """
    # Among teams with identical vectors, only the first k + 1 by name can be nearest neighbours.
    candidates = top_n_per_group(
        members, [group_col, "style"], ["team"], k + 1, "twin"
    ).drop("twin")

    def search_tile(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        points = (
            np.stack(vectors.to_numpy())
            for vectors in (query_pdf["style"], candidate_pdf["similar_style"])
        )
        query_idx, candidate_idx, distances = find_nearest_neighbors(*points, k + 1)
        names = candidate_pdf["similar_team"].to_numpy()[candidate_idx]
        return (
            query_pdf[[group_col, "team"]]
            .iloc[query_idx]
            .assign(similar_team=names, distance=distances)
        )

    left, right = assign_tiles(queries, candidates, [group_col], "team", _BLOCK_SIZE)
    schema = f"{group_col} bigint, team string, similar_team string, distance double"
    grouped_candidates = prefix_columns(right, "similar").groupBy(
        *(f"similar_{key}" for key in (group_col, *TILE_KEYS))
    )
    tiles = left.groupBy(group_col, *TILE_KEYS).cogroup(grouped_candidates)
    return tiles.applyInPandas(search_tile, schema).where("team <> similar_team")


def _top_k_neighbours(
    candidates: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    order_by = [F.round("distance", _TIE_DECIMALS), "similar_team"]
    ranked = top_n_per_group(candidates, group_cols, order_by, k, "similar_rank")
    return ranked.select(*group_cols, "similar_rank", "similar_team", "distance")
