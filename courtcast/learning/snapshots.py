"""Snapshots of partially grown trees, so an interrupted fit can resume without repeating passes.

Spark recovers from lost executors, but a large fit takes hours and the application itself may fail.
The trees hold all training state: sampling is hash-based, and the games' totals can be recomputed
from the trees. A saved snapshot therefore contains no games, and a resumed fit produces the same
result as an uninterrupted one.
"""

import hashlib
import logging
import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courtcast.learning.trees import GROWING_NODE_DTYPE
from courtcast.sources.inputs import compute_fingerprint
from courtcast.sources.versions import get_current_version, publishing

logger = logging.getLogger(__name__)

SNAPSHOT_SECONDS = 600.0


@dataclass(frozen=True)
class SnapshotConfig:
    """The snapshot directory, which any number of fits may share, and the interval in seconds."""

    path: str
    seconds: float = SNAPSHOT_SECONDS


@dataclass(frozen=True)
class Snapshot:
    """Training state before pass `pass_no`: the games binned at `cuts`, and each fit's trees."""

    cuts: np.ndarray
    games: DataFrame
    pass_no: int = 0
    trees: Mapping[int, Sequence[np.ndarray]] = field(default_factory=dict)


class SnapshotStore:
    """Saves and loads snapshots for fits with the given `settings`."""

    def __init__(self, spark: SparkSession, progress: SnapshotConfig, settings: object):
        settings_hash = hashlib.sha256(
            repr([settings, GROWING_NODE_DTYPE.descr]).encode()
        ).hexdigest()[:16]
        self._spark = spark
        self._root = f"{progress.path}/{settings_hash}"
        self._seconds = progress.seconds
        self._due = time.monotonic() + self._seconds

    def latest(self, bin_games: Callable[[np.ndarray], DataFrame]) -> Snapshot | None:
        """Load the latest complete snapshot, if any, unless its binned games have changed."""
        if (version := get_current_version(self._spark, self._root)) is None:
            return None
        cuts = np.array(version.notes["cuts"], np.float32)
        if compute_fingerprint(games := bin_games(cuts)) != version.notes["games"]:
            logger.info(
                "The games have changed since %s, so the fit starts anew", version.path
            )
            return None
        table = self._spark.read.parquet(f"{version.path}/trees").toArrow()
        trees = defaultdict(list)
        for fit_no, _, nodes in sorted(zip(*table.to_pydict().values(), strict=True)):
            trees[fit_no].append(np.frombuffer(nodes, GROWING_NODE_DTYPE).copy())
        logger.info(
            "Continuing after %d passes from %s", version.notes["passes"], version.path
        )
        return Snapshot(cuts, games, version.notes["passes"], trees)

    def offer(self, snapshot: Snapshot) -> None:
        """Save a snapshot if one is due. An interrupted write leaves the previous one in use."""
        if time.monotonic() < self._due:
            return
        rows = [
            {"fit_no": fit_no, "tree_no": tree_no, "nodes": tree.tobytes()}
            for fit_no, fit_trees in snapshot.trees.items()
            for tree_no, tree in enumerate(fit_trees)
        ]
        metadata = {
            "games": compute_fingerprint(snapshot.games),
            "cuts": snapshot.cuts.tolist(),
        }
        with publishing(
            self._spark, self._root, passes=snapshot.pass_no, **metadata
        ) as folder:
            self._spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(
                f"{folder}/trees"
            )
        self._due = time.monotonic() + self._seconds
