"""Incremental, reversible line-level deduplication across documents.

A line's key is the first 128 bits of its SHA-256 after trimming ASCII whitespace and lower-casing
A-Z. A key is *shared* once it occurs in enough documents. Its lines are then kept only in its
*owner*, the document with the smallest id. The index never modifies texts, so deleting the owner
transfers ownership to the next document, as if the owner had never been inserted.
"""

import hashlib
import math
from collections import defaultdict
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.columns import or_empty, unique_column_name, to_utf8_bytes
from courtcast.llm.cuckoo import CuckooFilter
from courtcast.operators.joins import skew_join
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize
from courtcast.sources.versions import get_current_version, publishing

LINES_PER_SHARD = 500_000

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id bigint",
    "counts": "key binary, documents bigint, owner bigint",
    "filters": "shard int, slots binary",
}
_FILTER_SCHEMA = pa.schema({"shard": pa.int32(), "slots": pa.binary()})
_KEYED_LINES_TYPE = pa.list_(
    pa.struct({"key": pa.binary(), "positions": pa.list_(pa.int32())})
)


@dataclass(frozen=True)
class LineDedupConfig:
    """Deduplicate lines of at least `min_length` code points found in `min_documents` or more."""

    min_length: int = 10
    min_documents: int = 2


@dataclass(frozen=True)
class LineIndex:
    """Immutable index from line keys to documents. Every update returns a new index.

    `references` has one row per key and document, and `counts` has each key's exact document count
    and owner. `filters` has one cuckoo filter of shared keys per shard. The filters let most lines
    skip the join with `counts`; the counts determine when a key is added to or removed from its
    filter, and eliminate the filters' false positives.
    """

    rule: LineDedupConfig
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        expected_lines: int,
        config: LineDedupConfig = LineDedupConfig(),
    ) -> "LineIndex":
        """Create an empty index with enough shards for `expected_lines`."""
        num_shards = max(
            4 * get_shuffle_partitions(spark),
            math.ceil(expected_lines / LINES_PER_SHARD),
        )
        tables = {
            name: spark.createDataFrame([], ddl).limit(0)
            for name, ddl in _TABLE_SCHEMAS.items()
        }
        return cls(config, num_shards, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load the latest version of the index saved at `path`."""
        version = get_current_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"No line index has been saved at {path}")
        tables = {
            name: spark.read.parquet(f"{version.path}/{name}")
            for name in _TABLE_SCHEMAS
        }
        return cls(
            LineDedupConfig(**version.notes["rule"]), version.notes["shards"], **tables
        )

    def save(self, path: str) -> None:
        """Publish the index at `path`. If interrupted, the previous version remains current."""
        spark = self.counts.sparkSession
        with publishing(
            spark, path, rule=asdict(self.rule), shards=self.shards
        ) as version_dir:
            for name in _TABLE_SCHEMAS:
                getattr(self, name).write.parquet(f"{version_dir}/{name}")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of `docs` to the index. Inserts are idempotent."""
        return self._insert(_extract_line_keys(docs, self.rule))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by `doc_id`. Unknown ids are ignored."""
        doc_ids = docs.select("doc_id").distinct()
        affected_keys = (
            self.references.join(doc_ids, "doc_id", "semi").select("key").distinct()
        )
        remaining_refs = materialize(self.references.join(doc_ids, "doc_id", "anti"))
        affected_refs = skew_join(remaining_refs, affected_keys, ["key"], "semi")
        # Union in the keys with a null doc_id so that keys with no references left get a count of 0.
        updated_counts = _count_references(
            affected_refs.unionByName(affected_keys, allowMissingColumns=True)
        )
        return self._revised(remaining_refs, updated_counts)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Deduplicate lines as in `dedup_lines`, but against the indexed documents."""
        return self._apply(docs, materialize(_extract_line_keys(docs, self.rule)))

    def _insert(self, lines: DataFrame) -> "LineIndex":
        join_keys = ["key", "doc_id"]
        new_refs = materialize(
            lines.select(join_keys).distinct().join(self.references, join_keys, "anti")
        )
        existing_counts = self.counts.toDF("key", "earlier_documents", "earlier_owner")
        joined_counts = _count_references(new_refs).join(existing_counts, "key", "left")
        return self._revised(
            self.references.unionByName(new_refs),
            joined_counts.selectExpr(
                "key",
                "documents + coalesce(earlier_documents, 0) AS documents",
                "least(owner, earlier_owner) AS owner",
            ),
        )

    def _revised(self, references: DataFrame, updated_counts: DataFrame) -> "LineIndex":
        """Return a new index with `updated_counts` upserted and the filters updated to match."""
        updated_counts = materialize(updated_counts)
        unchanged_counts = self.counts.join(updated_counts, "key", "anti")
        counts = materialize(
            unchanged_counts.unionByName(updated_counts.filter("documents > 0"))
        )
        previously_shared = self.counts.filter(self._is_shared).select("key")
        to_insert = updated_counts.filter(self._is_shared).join(
            previously_shared, "key", "anti"
        )
        to_delete = updated_counts.filter(~self._is_shared).join(
            previously_shared, "key", "semi"
        )
        filters = self._changed_filters(self.filters, to_insert.unionByName(to_delete))

        full_shards = filters.filter("slots IS NULL").select("shard")
        if not full_shards.isEmpty():
            to_reinsert = counts.filter(self._is_shared).join(
                full_shards, self._shard == full_shards.shard, "semi"
            )
            filters = self._changed_filters(
                filters.filter("slots IS NOT NULL"), to_reinsert
            )
        return replace(self, references=references, counts=counts, filters=filters)

    def _changed_filters(self, filters: DataFrame, counts: DataFrame) -> DataFrame:
        changes = counts.select(
            self._shard, _key_hash(), self._is_shared.alias("enters")
        )
        by_shard = changes.groupBy("shard").cogroup(filters.groupBy("shard"))
        return materialize(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )

    def _apply(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        shared_keys = self.counts.filter(self._is_shared).select("key", "owner")
        row_key_col = unique_column_name(docs, "row")
        positions_col = unique_column_name(docs, "positions")
        duplicate_positions = (
            skew_join(self._screened(lines), shared_keys, ["key"], "inner")
            .filter("doc_id <> owner")
            .select("doc_id", "text_hash", F.explode("positions").alias("position"))
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set("position").alias(positions_col))
            .select(F.struct("doc_id", "text_hash").alias(row_key_col), positions_col)
        )
        annotated_docs = skew_join(
            docs.withColumn(row_key_col, F.struct(*_row_key_columns())),
            duplicate_positions,
            [row_key_col],
            "left",
        )
        return _drop_lines(annotated_docs.drop(row_key_col), positions_col)

    def _screened(self, lines: DataFrame) -> DataFrame:
        """Return the lines whose key may be shared according to their shard's cuckoo filter.

        A very common line can skew its shard, so oversized shards are salted into blocks and the
        shard's filter is replicated to each block.
        """
        block_size = min(LINES_PER_SHARD, 2 * lines.count() // self.shards + 1)
        lines = lines.select("*", self._shard, _key_hash())
        block_counts = lines.groupBy("shard").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
        block_counts = materialize(block_counts.hint("rebalance"))

        def group_by_block(df: DataFrame, salt: Column) -> GroupedData:
            salted = skew_join(df, block_counts, ["shard"], "inner").withColumn(
                "block", salt
            )
            return salted.drop("blocks").groupBy("shard", "block")

        grouped_lines = group_by_block(
            lines, F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
        )
        grouped_filters = group_by_block(
            self.filters, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        output_schema = lines.drop("shard", "code").schema
        output_cols = output_schema.names

        def probe_filter(block: pa.Table, filter_table: pa.Table) -> pa.Table:
            if not (block.num_rows and filter_table.num_rows):
                return block.select(output_cols).slice(0, 0)
            cuckoo_filter = CuckooFilter(filter_table["slots"][0].as_py())
            return block.select(output_cols).filter(
                cuckoo_filter.contains(block["code"].to_numpy())
            )

        return grouped_lines.cogroup(grouped_filters).applyInArrow(
            probe_filter, output_schema
        )

    @property
    def _is_shared(self) -> Column:
        return F.col("documents") >= self.rule.min_documents

    @property
    def _shard(self) -> Column:
        return F.pmod(F.hash("key"), F.lit(self.shards)).alias("shard")


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove shared lines owned by another document from each `text`.

    Every row is returned, with the original line count `n_lines` and `n_dropped`. A null or empty
    text counts as one empty line, and a text with all lines removed becomes empty. Rows with the
    same `doc_id` count as one document; rows with a null id are not counted and keep their lines.
    Duplicates of a line within its owner are all kept. Long texts and lines are not truncated.
    """
    lines = materialize(_extract_line_keys(docs, config))
    index = LineIndex.empty(docs.sparkSession, lines.count(), config)
    return index._insert(lines)._apply(docs, lines)


def _key_hash() -> Column:
    return F.xxhash64("key").alias("code")


def _row_key_columns() -> list[Column]:
    """Return the composite row key, which distinguishes different texts with the same id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _extract_line_keys(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return one row per text and line `key`, with the `positions` of the matching lines."""

    def hash_lines(text: bytes) -> list[tuple[bytes, list[int]]]:
        positions_by_key = defaultdict(list)
        for position, line in enumerate(text.lower().split(b"\n")):
            stripped = line.strip()
            if len(stripped.decode()) >= config.min_length:
                positions_by_key[hashlib.sha256(stripped).digest()[:16]].append(
                    position
                )
        return list(positions_by_key.items())

    @F.arrow_udf("array<struct<key: binary, positions: array<int>>>")
    def hash_lines_udf(texts: pa.Array) -> pa.Array:
        return pa.array([hash_lines(text.as_py()) for text in texts], _KEYED_LINES_TYPE)

    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        *_row_key_columns(), F.inline(hash_lines_udf(to_utf8_bytes("text")))
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        F.count("doc_id").alias("documents"), F.min("doc_id").alias("owner")
    )


def _update_filter(
    shard: tuple[pa.Scalar, ...], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply `changes` to one shard's filter. The returned `slots` is null if the filter overflows."""
    key_hashes = changes["code"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    if stored.num_rows:
        cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
        cuckoo_filter.delete(key_hashes[~is_insert])
        slots = (
            cuckoo_filter.to_bytes()
            if cuckoo_filter.insert(key_hashes[is_insert])
            else None
        )
    else:
        slots = CuckooFilter.of(key_hashes).to_bytes()
    return pa.table({"shard": [shard[0].as_py()], "slots": [slots]}, _FILTER_SCHEMA)


def _drop_lines(docs: DataFrame, positions_col: str) -> DataFrame:
    """Remove the lines listed in `positions_col` and add the `n_lines` and `n_dropped` counts."""
    lines_col = unique_column_name(docs, "split")
    drop_positions = F.coalesce(positions_col, F.array().cast("array<int>"))
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), drop_positions
    )
    output_cols = {
        "text": F.array_join(
            F.transform(keep_positions, lambda position: F.col(lines_col)[position]),
            "\n",
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(drop_positions).cast("long"),
    }
    docs_with_lines = docs.withColumn(lines_col, F.split(or_empty("text"), "\n"))
    return docs_with_lines.withColumns(output_cols).drop(lines_col, positions_col)
