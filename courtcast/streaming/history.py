"""Streaming state tables, bucketed so that each micro-batch reads only the partitions it needs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators.joins import skew_join
from courtcast.sources.tables import VersionedTable


@dataclass(frozen=True)
class History:
    """A state table that is hash-partitioned by one column and sorted by it within each file.

    Lookups scan only the buckets containing the requested keys. Within those, Parquet min/max
    statistics skip data outside the key range, such as earlier seasons when IDs increase over time.
    """

    table: VersionedTable
    column: str
    buckets: int

    @classmethod
    def at(cls, spark: SparkSession, path: str, column: str, buckets: int) -> "History":
        """Open the state table at `path`. If it exists, its bucket count must match `buckets`."""
        table = VersionedTable(spark, path, ["bucket"])
        if (stored_bucket_count := table.note("buckets")) not in (None, buckets):
            raise ValueError(f"{path} was begun with {stored_bucket_count} buckets")
        return cls(table, column, buckets)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys`, using a semi join on all of its columns."""
        key = F.col(self.column)
        bucket_ids, *key_range = keys.select(
            F.collect_set(self._bucket()), F.min(key), F.max(key)
        ).first()
        pruned_df = self.table.read().filter(
            F.col("bucket").isin(bucket_ids) & key.between(*key_range)
        )
        return skew_join(
            pruned_df.drop("bucket"), keys.distinct(), keys.columns, "semi"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        self.table.append(self._as_stored(df), batch=batch_id, buckets=self.buckets)

    def upsert(self, df: DataFrame, keys: DataFrame, batch_id: int) -> None:
        """Upsert the rows for `keys`, unless the batch is already committed."""
        bucketed_dfs = map(self._as_stored, (df, keys))
        self.table.upsert(*bucketed_dfs, batch=batch_id, buckets=self.buckets)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        return bucketed_df.sortWithinPartitions("bucket", self.column)
