"""A Merkle manifest of a corpus: one root hash, and an inclusion proof (*witness*) per document.

Each language's documents, ordered by id, are the leaves of a tree in which every `fan_out`
consecutive nodes are hashed into one parent; the last group may be smaller. The per-language roots
(*subroots*) are the leaves of a top-level tree. Digests are hex-encoded SHA-256, and parents hash
the hex strings of their children.

Each task appends one aligned block of leaves to a `MerkleFrontier`. The block roots then become the
leaves of the next tier, so a language of any size is distributed across the cluster. Only one
witness per block is propagated back down; document witnesses are never shuffled or stored.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from courtcast.operators.joins import skew_join
from courtcast.operators.ordering import SlicedWindow
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize
from courtcast.sources.versions import get_current_version, publishing

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A witness has one step per level: the concatenated digests of a node's left and right siblings.
ProofStep = tuple[str, str]
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_WITNESS_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<byte length>:<text>`, or as `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def compute_root_from_witness(leaf: Column, witness: Column) -> Column:
    """Recompute the root from a leaf and its witness. Only the correct leaf yields a match."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step.before, node, step.after), 256)

    return F.aggregate(witness, leaf, hash_parent)


class MerkleFrontier:
    """The incomplete sibling groups of an append-only Merkle tree, one per level.

    Each subtree in a group tracks the partial witnesses of its leaves. When the group is complete,
    each witness is extended with the sibling digests, and the group is merged into one subtree on
    the next level.
    """

    def __init__(self, fan_out: int, num_levels: int):
        self._fan_out = fan_out
        self._runs: list[list[tuple[str, list[list[ProofStep]]]]] = [
            [] for _ in range(num_levels + 1)
        ]

    def append(self, digest: str) -> list[ProofStep]:
        """Add a leaf and return its witness, which grows in place as sibling groups complete."""
        witness = []
        self._add(0, digest, [witness])
        return witness

    def close(self) -> str:
        """Finalise any incomplete sibling groups, completing all witnesses, and return the root."""
        for level, siblings in enumerate(self._runs[:-1]):
            if siblings:
                self._complete(level)
        ((root, _),) = self._runs[-1]
        return root

    def _add(self, level: int, digest: str, witnesses: list[list[ProofStep]]) -> None:
        self._runs[level].append((digest, witnesses))
        if len(self._runs[level]) == self._fan_out:
            self._complete(level)

    def _complete(self, level: int) -> None:
        digests, witnesses_by_child = zip(*self._runs[level], strict=True)
        self._runs[level].clear()
        for i, witnesses in enumerate(witnesses_by_child):
            step = "".join(digests[:i]), "".join(digests[i + 1 :])
            for witness in witnesses:
                witness.append(step)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(
            level + 1,
            parent,
            [
                witness
                for child_witnesses in witnesses_by_child
                for witness in child_witnesses
            ],
        )


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and of levels per block. Only `fan_out` affects digests."""

    fan_out: int = 8
    block_levels: int = 4

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError("A run needs two nodes at least, and a block one level")

    @property
    def block_size(self) -> int:
        """The number of leaves in a full block."""
        return self.fan_out**self.block_levels

    def append_block(self, block: pa.Table) -> tuple[str, list[list[ProofStep]]]:
        """Return the root and the witnesses of a block's nodes, which must be sorted by `position`.

        A partial first block is the only block in its tier, so it uses only the levels it needs.
        """
        last_position = block["position"][-1].as_py()
        num_levels = sum(
            self.fan_out**level <= last_position for level in range(self.block_levels)
        )
        frontier = MerkleFrontier(self.fan_out, num_levels)
        witnesses = list(map(frontier.append, block["digest"].to_pylist()))
        return frontier.close(), witnesses


@dataclass(frozen=True)
class Manifest:
    """The `leaves` of a corpus and the roots of their `blocks`, stored without the document text.

    Both are *tiers*: rows with a `tree`, a zero-based `position` and a `digest`. Leaves are
    immutable, so saved ones stay in their `folders` and only the `unsaved` ones need to be written.
    `tail` holds a copy of the leaves in each tree's last block, the only ones an append reads.
    """

    unsaved: DataFrame
    blocks: DataFrame
    tail: DataFrame
    shape: TreeShape
    folders: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, docs: DataFrame, keep: Sequence[str] = (), shape: TreeShape = TreeShape()
    ) -> "Manifest":
        """Build a manifest from rows with the `LEAF_FIELDS`, storing `keep` columns on each leaf.

        Every row becomes a leaf, including long and duplicate rows, and null differs from empty.
        Null ids and languages sort first, and rows with the same id are ordered by digest.
        """
        leaves = materialize(_build_leaves(docs, keep))
        blocks = materialize(_compute_block_roots(leaves, shape))
        return cls(leaves, blocks, _get_last_block_leaves(leaves, blocks, shape), shape)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the latest manifest saved at `path`."""
        if (version := get_current_version(spark, path)) is None:
            raise FileNotFoundError(f"No manifest has been saved at {path}")
        blocks, tail = (
            spark.read.parquet(f"{version.path}/{name}") for name in ("blocks", "tail")
        )
        folders = (
            *(f"{path}/{name}" for name in version.notes["builds_on"]),
            version.path,
        )
        return cls(
            tail.limit(0), blocks, tail, TreeShape(**version.notes["shape"]), folders
        )

    @property
    def leaves(self) -> DataFrame:
        """All saved and unsaved leaves, one row per document."""
        if not self.folders:
            return self.unsaved
        paths = (f"{folder}/leaves" for folder in self.folders)
        return self.unsaved.sparkSession.read.parquet(*paths).unionByName(self.unsaved)

    def save(self, path: str) -> None:
        """Publish the manifest at `path`. An interrupted save leaves the previous version current.

        If the manifest was loaded from `path`, the new version reuses the leaves already there.
        """
        path_parts = (folder.rpartition("/") for folder in self.folders)
        base_versions = [name for parent, _, name in path_parts if parent == path]
        metadata = {
            "shape": asdict(self.shape),
            "corpus_root": self.root(),
            "builds_on": base_versions,
        }
        leaves = self.unsaved if base_versions else self.leaves
        with publishing(leaves.sparkSession, path, **metadata) as folder:
            for name, table in {
                "leaves": leaves,
                "blocks": self.blocks,
                "tail": self.tail,
            }.items():
                table.write.parquet(f"{folder}/{name}")

    def append(self, docs: DataFrame) -> "Manifest":
        """Return a new manifest with `docs` appended.

        New ids must exceed all existing ids for the same language. Of the existing leaves, only the
        `tail` is read. All other blocks keep their roots.
        """
        tail = materialize(self.tail)
        extra_cols = tail.select("kept.*").columns[1:]
        tree_stats = tail.groupBy("tree").agg(
            (F.max("position") + 1).alias("earlier"),
            F.max("kept.doc_id").alias("last_id"),
        )
        incoming = materialize(
            skew_join(_build_leaves(docs, extra_cols), tree_stats, ["tree"], "left")
        )
        out_of_order = incoming.filter(
            "earlier > 0 AND (kept.doc_id IS NULL OR kept.doc_id <= last_id)"
        )
        if not out_of_order.isEmpty():
            raise ValueError(
                "Appended documents need greater ids than their language has so far"
            )

        shifted = incoming.withColumn(
            "position", F.col("position") + F.zeroifnull("earlier")
        )
        new_leaves = shifted.select(tail.columns)
        extended_tail = tail.unionByName(new_leaves)
        unchanged_blocks = skew_join(
            self.blocks, _get_last_positions(self.blocks), ["tree", "position"], "anti"
        )
        blocks = materialize(
            unchanged_blocks.unionByName(
                _compute_block_roots(extended_tail, self.shape)
            )
        )
        unsaved = self.unsaved.unionByName(new_leaves)
        return replace(
            self,
            unsaved=unsaved,
            blocks=blocks,
            tail=_get_last_block_leaves(extended_tail, blocks, self.shape),
        )

    def root(self) -> str | None:
        """Return the Merkle root of the corpus, or None if it is empty."""
        return self._tiers()[1][-1].select(F.max("digest")).first()[0]

    def differences(self, docs: DataFrame) -> DataFrame:
        """Count `missing` and `unlisted` rows per `doc_id` where `docs` differs from the manifest.

        A modified row counts as one of each. Duplicate rows are counted, and null ids are included.
        """
        expected = self.leaves.selectExpr("kept.doc_id", "digest", "-1 AS surplus")
        combined = expected.union(docs.select("doc_id", leaf_digest(), F.lit(1)))
        net_counts = combined.groupBy("doc_id", "digest").agg(
            F.sum("surplus").alias("surplus")
        )
        missing, unlisted = (
            F.sum(F.expr(f"greatest({sign}surplus, 0)")) for sign in "-+"
        )
        mismatches = net_counts.filter("surplus <> 0").groupBy("doc_id")
        return mismatches.agg(missing.alias("missing"), unlisted.alias("unlisted"))

    def witnesses(self) -> DataFrame:
        """Return each document's `doc_id`, kept columns, `leaf`, `subroot`, `root` and `witness`."""
        return self._witnesses_in(self.leaves)

    def witnesses_of(self, docs: DataFrame) -> DataFrame:
        """Return `witnesses` for the given `doc_id` values, rehashing only their blocks of leaves.

        Null and unknown ids produce no rows.
        """
        ids = docs.select("doc_id").distinct()
        block_keys = ["tree", "block"]
        leaves = _with_block(self.leaves, self.shape)
        matched_blocks = skew_join(
            leaves.select("kept.doc_id", *block_keys), ids, ["doc_id"], "semi"
        )
        block_leaves = skew_join(
            leaves, matched_blocks.select(block_keys).distinct(), block_keys, "semi"
        )
        return skew_join(self._witnesses_in(block_leaves), ids, ["doc_id"], "semi")

    def _witnesses_in(self, whole_blocks: DataFrame) -> DataFrame:
        language_tiers, corpus_tiers = self._tiers()
        root = corpus_tiers[-1].select(F.max("digest")).first()[0]
        root_tier = corpus_tiers[-1].withColumn(
            "witness", F.array().cast(_WITNESS_TYPE)
        )
        language_witnesses = _propagate_witnesses(
            corpus_tiers[:-1], root_tier.withColumn("subroot", F.lit("")), self.shape
        )
        subroots = language_witnesses.selectExpr(
            "kept AS tree", "0L AS position", "witness", "digest AS subroot"
        )
        return _propagate_witnesses(
            [whole_blocks, *language_tiers[1:-1]], subroots, self.shape
        ).select(
            "kept.*",
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(root).cast("string").alias("root"),
            "witness",
        )

    def _tiers(self) -> tuple[list[DataFrame], list[DataFrame]]:
        """Return the tiers from the leaves to the subroots, and from the subroots to the root."""
        language_tiers = [self.leaves, *_build_tiers(self.blocks, self.shape)]
        subroots = language_tiers[-1].selectExpr("0 AS tree", "tree AS kept", "digest")
        return language_tiers, _build_tiers(
            materialize(_with_position(subroots, ["kept"])), self.shape
        )


def _build_leaves(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Wrap the language in an array to make the join key null-safe.
    leaves = docs.select(
        F.array(F.col("lang").cast("string")).alias("tree"),
        F.struct("doc_id", *keep).alias("kept"),
        leaf_digest().alias("digest"),
    )
    return _with_position(materialize(leaves), ["kept.doc_id", "digest"])


def _with_position(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `position` in its tree."""
    numbered = SlicedWindow(["tree"], order_by).number(nodes, "place")
    return numbered.selectExpr(*nodes.columns, "place - 1 AS position")


def _get_last_positions(tier: DataFrame) -> DataFrame:
    return tier.groupBy("tree").agg(F.max("position").alias("position"))


def _get_last_block_leaves(
    leaves: DataFrame, blocks: DataFrame, shape: TreeShape
) -> DataFrame:
    last_blocks = _get_last_positions(blocks).withColumnRenamed("position", "block")
    return skew_join(
        _with_block(leaves, shape), last_blocks, ["tree", "block"], "semi"
    ).drop("block")


def _with_block(tier: DataFrame, shape: TreeShape) -> DataFrame:
    return tier.withColumn("block", F.expr(f"position DIV {shape.block_size}"))


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by tree and block with a fixed partition count.

    Witnesses are much larger than their leaves, so partitions should not be sized by input bytes.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, "tree", "block").groupBy("tree", "block")


def _compute_block_roots(tier: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute the next tier up, with one root node per block."""

    def hash_block(block: pa.Table) -> pa.Table:
        root, _ = shape.append_block(block.sort_by("position"))
        return (
            block.select(["tree", "block"])
            .slice(0, 1)
            .append_column("digest", [[root]])
        )

    nodes = _with_block(tier, shape).select("tree", "block", "digest", "position")
    roots = nodes.groupBy("tree", "block").applyInArrow(
        hash_block, nodes.drop("position").schema
    )
    return roots.withColumnRenamed("block", "position")


def _build_tiers(tier: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Return `tier` and all tiers above it, stopping when every tree has a single node."""
    if tier.filter("position > 0").isEmpty():
        return [tier]
    return [tier, *_build_tiers(materialize(_compute_block_roots(tier, shape)), shape)]


def _propagate_witnesses(
    tiers: Sequence[DataFrame], parent_tier: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate `witness` and `subroot` from `parent_tier` down to the lowest of `tiers`."""

    def extend_witnesses(block: pa.Table, root: pa.Table) -> pa.Table:
        block, partial_witnesses = block.sort_by("position"), []
        if len(block):
            _, partial_witnesses = shape.append_block(block)
        parent_steps = [tuple(step.values()) for step in root["witness"][0].as_py()]
        witnesses = pa.array(
            [steps + parent_steps for steps in partial_witnesses],
            pa.list_(_PROOF_STEP_TYPE),
        )
        subroots = pa.repeat(root["subroot"][0], len(block))
        return block.append_column("witness", witnesses).append_column(
            "subroot", subroots
        )

    for tier in reversed(tiers):
        nodes = _with_block(tier, shape)
        roots = parent_tier.selectExpr(
            "tree", "position AS block", "witness", "subroot"
        )
        placeholder_cols = (
            f"CAST(NULL AS {_WITNESS_TYPE}) AS witness",
            "string(NULL) AS subroot",
        )
        schema = nodes.selectExpr("*", *placeholder_cols).schema
        parent_tier = (
            _group_by_block(nodes)
            .cogroup(_group_by_block(roots))
            .applyInArrow(extend_witnesses, schema)
        )
    return parent_tier
