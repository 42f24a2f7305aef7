"""Fit multiple tree ensembles using shared passes over all games.

Splits and leaf values are computed from aggregates over all of a fit's training games. Each pass
adds a level to every growing tree (`levels`), and deep forests are finished branch by branch
(`branches`). Random draws are hashes of the game, tree and node, so they are unaffected by
partitioning and task retries.

All trees in a forest start in the first pass. Boosted trees are pipelined: new trees start while
earlier ones are still growing, and each level is fitted against the current state of those earlier
trees. This takes at most one pass per tree, whereas sequential boosting takes one per level.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.records import serialize_batches
from courtcast.learning.binning import FitSpec, bin_games, quantile_cuts
from courtcast.learning.branches import attach_branches, grow_branches
from courtcast.learning.lanes import partition_into_lanes
from courtcast.learning.learners import Learner
from courtcast.learning.levels import (
    Ensemble,
    add_to_totals,
    choose_splits,
    split_into_broadcast_batches,
    compute_partial_histograms,
)
from courtcast.learning.snapshots import SnapshotConfig, Snapshot, SnapshotStore
from courtcast.learning.training_data import build_training_views
from courtcast.learning.tree_model import TreeModel, score_games
from courtcast.learning.trees import finalize_tree, init_tree, apply_splits
from courtcast.operators.features import FeatureSet
from courtcast.schemas import PROB, SEED
from courtcast.sources.scratch import checkpoint, limit_whole_stage_codegen

# Multiple boosted trees can start in one pass if their learning rates sum to at most this value.
_RATE_PER_PASS = 0.2
_PASSES_BETWEEN_CHECKPOINTS = 10
_DEEPEST_WITHOUT_BRANCHES = 8
_GAMES_WORTH_A_TASK = 1800


@dataclass(frozen=True)
class GrowthLimits:
    """Limits on memory use and boosted tree concurrency. Only `open_trees` affects the model.

    A task aggregates about `task_rows` games, or grows a branch from at most `branch_rows` games.
    Branches are collected to the driver if their total size across all fits is at most
    `driver_bytes`, and otherwise stay in a DataFrame. Up to `open_trees` boosted trees per fit
    grow concurrently; 1 gives standard sequential boosting.
    """

    task_rows: int = 250_000
    branch_rows: int = 250_000
    driver_bytes: int = 256 << 20
    open_trees: int = 64


def fit_models(
    train: DataFrame,
    fits: Sequence[FitSpec],
    seed: int = SEED,
    limits: GrowthLimits = GrowthLimits(),
    progress: SnapshotConfig | None = None,
    ordered: DataFrame | None = None,
) -> list[TreeModel]:
    """Train one model per fit on the games from `build_training_set` that match its condition.

    If `progress` is set, training resumes from the latest snapshot for the same fits and games.
    Alternatively, pass the two outputs of `build_training_views` as `train` and `ordered`.
    """
    num_games = train.count()
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    min_tasks = max(2, math.ceil(num_games / limits.task_rows))
    num_tasks = max(min_tasks, min(num_cores, num_games // _GAMES_WORTH_A_TASK))

    def bin_training_data(cuts: np.ndarray) -> DataFrame:
        return bin_games(train, cuts, fits, seed)

    branch_rows = min(limits.branch_rows, math.ceil(num_games / 4))
    settings = [*fits, seed, branch_rows, limits.open_trees]
    snapshot_store = progress and SnapshotStore(train.sparkSession, progress, settings)
    if not (state := snapshot_store and snapshot_store.latest(bin_training_data)):
        with limit_whole_stage_codegen(train.sparkSession):
            cuts = quantile_cuts(train if ordered is None else ordered)
        state = Snapshot(cuts, bin_training_data(cuts))

    cuts, games = state.cuts, state.games
    ensembles = {
        fit_no: Ensemble(
            learner, learner.rules(len(cuts)), branch_rows * _has_branches(learner)
        )
        for fit_no, (learner, _) in enumerate(fits)
    }
    if (
        partitioned := partition_into_lanes(games, fits, min_tasks, num_tasks)
    ) is games:
        partitioned = games.repartition(num_tasks, "key")
    with limit_whole_stage_codegen(train.sparkSession):
        initial_state = replace(state, games=checkpoint(serialize_batches(partitioned)))
    for state in _grow_in_passes(
        initial_state, num_tasks, ensembles, seed, limits.open_trees
    ):
        if snapshot_store:
            snapshot_store.offer(replace(state, games=games))
    models = [
        TreeModel(learner, [finalize_tree(tree, cuts) for tree in state.trees[fit_no]])
        for fit_no, (learner, _) in enumerate(fits)
    ]

    if deep_forests := {
        fit_no: ensemble
        for fit_no, ensemble in ensembles.items()
        if ensemble.branch_rows
    }:
        branches = grow_branches(initial_state.games, deep_forests, cuts)
        branch_bytes = branches.select(F.sum(F.octet_length("nodes"))).first()[0] or 0
        for fit_no in deep_forests:
            learner, trunks = models[fit_no].learner, models[fit_no].trees
            fit_branches = branches.filter(F.col("fit_no") == fit_no).drop("fit_no")
            if branch_bytes <= limits.driver_bytes:
                models[fit_no] = TreeModel(
                    learner, attach_branches(trunks, fit_branches)
                )
            else:
                models[fit_no] = TreeModel(learner, trunks, fit_branches)
    return models


def fit_model(
    train: DataFrame,
    learner: Learner,
    seed: int = SEED,
    limits: GrowthLimits = GrowthLimits(),
    progress: SnapshotConfig | None = None,
) -> TreeModel:
    """Fit one learner on the full output of `build_training_set`."""
    return fit_models(train, [FitSpec(learner)], seed, limits, progress)[0]


def fit_and_score(
    sampled_games: DataFrame,
    learner: Learner,
    features: FeatureSet = FeatureSet(),
    seed: int = SEED,
    limits: GrowthLimits = GrowthLimits(),
) -> DataFrame:
    """Fit one learner on the training split of `build_sampled_games`, then score all splits."""
    train, ordered = build_training_views(sampled_games, features)
    (model,) = fit_models(train, [FitSpec(learner)], seed, limits, ordered=ordered)
    return score_games(sampled_games, features, {PROB: model})


def schedule_root_passes(learner: Learner, open_trees: int) -> list[int]:
    """Return the pass number in which each tree's root is split."""
    if not learner.builds_on_earlier_trees:
        return [0] * learner.trees
    trees_per_pass = max(1, math.floor(_RATE_PER_PASS / learner.learning_rate))
    concurrent_trees = min(trees_per_pass * learner.max_depth, open_trees)
    return [
        tree_no * learner.max_depth // concurrent_trees
        for tree_no in range(learner.trees)
    ]


def _has_branches(learner: Learner) -> bool:
    is_deep = (learner.max_depth or math.inf) > _DEEPEST_WITHOUT_BRANCHES
    return is_deep and not learner.builds_on_earlier_trees


def _grow_in_passes(
    initial_state: Snapshot,
    num_tasks: int,
    ensembles: dict[int, Ensemble],
    seed: int,
    open_trees: int,
) -> Iterator[Snapshot]:
    """Initialize and grow all trees until no nodes are pending, yielding a snapshot per pass."""
    root_passes = {
        fit_no: schedule_root_passes(ensemble.learner, open_trees)
        for fit_no, ensemble in ensembles.items()
    }
    games = initial_state.games
    finished_trees = {fit_no: [] for fit_no in ensembles}
    for fit_no, trees in initial_state.trees.items():
        ensembles[fit_no].trees = dict(enumerate(trees))
    for pass_no in itertools.count(initial_state.pass_no):
        for fit_no, ensemble in ensembles.items():
            scheduled = (
                tree_no
                for tree_no, root_pass in enumerate(root_passes[fit_no])
                if root_pass == pass_no
            )
            ensemble.trees |= {
                tree_no: init_tree(tree_no, seed) for tree_no in scheduled
            }
        active_ensembles = {
            fit_no: ensemble
            for fit_no, ensemble in ensembles.items()
            if any(ensemble.waiting(tree).any() for tree in ensemble.trees.values())
        }
        if active_ensembles:
            if (pass_no - initial_state.pass_no) % _PASSES_BETWEEN_CHECKPOINTS == 0:
                games = _accumulate_finished_trees(
                    games, active_ensembles, finished_trees
                )
            _add_level(games, num_tasks, active_ensembles)
            trees_by_fit = {
                fit_no: [*finished_trees[fit_no], *ensemble.trees.values()]
                for fit_no, ensemble in ensembles.items()
            }
            yield replace(initial_state, pass_no=pass_no + 1, trees=trees_by_fit)
        elif all(pass_no >= schedule[-1] for schedule in root_passes.values()):
            return


def _add_level(
    games: DataFrame, num_tasks: int, ensembles: dict[int, Ensemble]
) -> None:
    params_by_fit = {fit_no: ensemble.rules for fit_no, ensemble in ensembles.items()}
    splits = {}
    for batch in split_into_broadcast_batches(
        {fit_no: ensemble.for_next_pass() for fit_no, ensemble in ensembles.items()}
    ):
        splits |= choose_splits(
            compute_partial_histograms(games, batch), num_tasks, params_by_fit
        )
    for fit_no, ensemble in ensembles.items():
        for tree_no, tree in ensemble.trees.items():
            # Nodes with no games get no split result and remain leaves.
            tree["is_open"][ensemble.waiting(tree)] = False
            if (fit_no, tree_no) in splits:
                ensemble.trees[tree_no] = apply_splits(
                    tree, splits[fit_no, tree_no], ensemble.rules
                )


def _accumulate_finished_trees(
    games: DataFrame,
    ensembles: dict[int, Ensemble],
    finished_trees: dict[int, list[np.ndarray]],
) -> DataFrame:
    """Checkpoint per-game predictions of finished boosted trees to avoid recomputing them."""
    newly_finished = {}
    for fit_no, ensemble in ensembles.items():
        for tree_no, tree in list(ensemble.trees.items()):
            if tree["is_open"].any() or not ensemble.learner.builds_on_earlier_trees:
                break
            newly_finished.setdefault(fit_no, []).append(tree)
            finished_trees[fit_no].append(ensemble.trees.pop(tree_no))
    return checkpoint(add_to_totals(games, newly_finished)) if newly_finished else games
