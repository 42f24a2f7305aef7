"""Parquet tables that can be replaced, appended to and upserted safely across failures and reruns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.operators.joins import skew_join, union_all
from courtcast.sources.filesystem import get_size_in_bytes
from courtcast.sources.versions import (
    Version,
    get_current_version,
    iter_versions,
    publishing,
)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table: a base snapshot followed by delta layers of appends or upserts.

    A change writes only its own rows, so its cost is independent of table size. To keep reads
    cheap, once there are `max_changes` deltas the next change compacts the latest layers into its
    own. Compaction includes an older layer only when the newer ones together are at least as
    large, so large layers are rarely rewritten.

    Writes accept arbitrary commit metadata as `notes`. A write whose `batch` value is no greater
    than that of the last commit is skipped, which makes micro-batch replays idempotent.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    max_changes: int = 32

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return get_current_version(self.spark, self.path) is not None

    def note(self, name: str) -> Any:
        """Return a metadata value from the latest commit, or None if it is absent."""
        version = get_current_version(self.spark, self.path)
        return version.notes.get(name) if version else None

    def read(self, writes_ago: int = 0) -> DataFrame:
        """Read the current version, or the version from `writes_ago` commits earlier."""
        version = next(
            islice(iter_versions(self.spark, self.path), writes_ago, None), None
        )
        if version is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return _merge_layers(*self._scan(version, _get_layer_dirs(version)))

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table's contents with `df`."""
        self._commit(df, None, [], notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows to the table. Appends cannot be mixed with upserts."""
        self._change(df, None, notes)

    def upsert(self, df: DataFrame, keys: DataFrame, **notes: Any) -> None:
        """Replace all stored rows whose key is in `keys` with the rows of `df`.

        The columns of `keys` form the table's key and must be non-null. `keys` must include every
        key in `df`; any key without a matching row in `df` is deleted.
        """
        self._change(df, keys, notes)

    def _change(
        self, df: DataFrame, keys: DataFrame | None, notes: dict[str, Any]
    ) -> None:
        version = get_current_version(self.spark, self.path)
        layers = _get_layer_dirs(version) if version else []
        if len(layers) > 1 and version.notes["key"] != _get_key_columns(keys):
            raise ValueError(
                f"Earlier changes to {self.path} had the key {version.notes['key']}"
            )
        if len(layers) > self.max_changes:
            num_retained = self._layers_to_keep(layers)
            old_row_dfs, old_key_dfs = self._scan(
                version, layers[num_retained:], on_top=num_retained > 0
            )
            key_dfs = [] if keys is None else [*old_key_dfs, keys]
            df = _merge_layers([*old_row_dfs, df], key_dfs)
            keys = union_all(key_dfs).distinct() if key_dfs else None
            layers = layers[:num_retained]
        self._commit(df, keys if layers else None, layers, notes)

    def _layers_to_keep(self, layers: Sequence[str]) -> int:
        sizes = [
            get_size_in_bytes(self.spark, f"{self.path}/{layer}") for layer in layers
        ]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(compactable_indices, len(layers) - 1)

    def _scan(
        self, version: Version, layers: Sequence[str], on_top: bool = False
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Read each layer's rows and each delta's keys. `on_top` marks the first layer as a delta."""

        def read_parquet(schema: StructType, subdir: str) -> DataFrame:
            return (
                self.spark.read.schema(schema)
                .parquet(f"{self.path}/{subdir}")
                .to(schema)
            )

        schema = StructType.fromJson(version.notes["schema"])
        key_schema = StructType([schema[name] for name in version.notes["key"] or ()])
        upsert_layers = layers[0 if on_top else 1 :] if key_schema.names else ()
        row_dfs = [read_parquet(schema, f"{layer}/rows") for layer in layers]
        return row_dfs, [
            read_parquet(key_schema, f"{layer}/keys") for layer in upsert_layers
        ]

    def _commit(
        self,
        df: DataFrame,
        keys: DataFrame | None,
        parent_layers: list[str],
        notes: dict[str, Any],
    ) -> None:
        if (
            "batch" in notes
            and (last_batch_id := self.note("batch")) is not None
            and notes["batch"] <= last_batch_id
        ):
            return
        table_metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "key": _get_key_columns(keys),
        }
        with publishing(
            self.spark, self.path, builds_on=parent_layers, **table_metadata, **notes
        ) as version_dir:
            df.write.parquet(f"{version_dir}/rows", partitionBy=list(self.partition_by))
            if keys is not None:
                # Spark cannot partition a table by all its columns.
                key_partition_by = (
                    self.partition_by
                    if set(self.partition_by) < set(keys.columns)
                    else ()
                )
                keys.write.parquet(
                    f"{version_dir}/keys", partitionBy=list(key_partition_by)
                )


def _get_layer_dirs(version: Version) -> list[str]:
    """Return the layer directories that make up a version, oldest first."""
    return [*version.notes["builds_on"], version.path.rpartition("/")[2]]


def _get_key_columns(keys: DataFrame | None) -> list[str] | None:
    return None if keys is None else keys.columns


def _merge_layers(
    row_dfs: Sequence[DataFrame], key_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Union the layers, dropping superseded rows. `key_dfs` aligns with the end of `row_dfs`."""
    if not key_dfs:
        return union_all(row_dfs)

    def union_with_layer_index(dfs: Sequence[DataFrame]) -> DataFrame:
        indexed_dfs = enumerate(dfs, len(row_dfs) - len(dfs))
        return union_all(
            df.withColumn("_write", F.lit(index)) for index, df in indexed_dfs
        )

    key_columns = key_dfs[0].columns
    latest_writes = (
        union_with_layer_index(key_dfs)
        .groupBy(*key_columns)
        .agg(F.max("_write").alias("_replaced_by"))
    )
    return (
        skew_join(union_with_layer_index(row_dfs), latest_writes, key_columns, "left")
        .filter(F.col("_write") >= F.coalesce("_replaced_by", F.lit(0)))
        .drop("_write", "_replaced_by")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the contents of the table at `path` with `df`, and return the stored rows."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
