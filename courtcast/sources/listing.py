"""A snapshot of the files under a path, against which every read of that path is validated."""

from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtcast.sources.filesystem import (
    list_input_files,
    escape_glob_path,
    get_path_depth,
    require_path,
)


@dataclass(frozen=True)
class Listing:
    """A recursive listing of data files, excluding names that start with "_" or ".".

    By default, Spark skips subdirectories unless they are partitions such as `season=2025`.
    Partition discovery is therefore used only if all files share the same partition columns.
    Otherwise, the files are read with `recursiveFileLookup`.
    """

    spark: SparkSession
    path: str
    files: frozenset[str]
    is_partitioned: bool

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Listing":
        """List a file or directory. Raise `FileNotFoundError` if the path does not exist."""
        require_path(spark, path)
        files = list_input_files(
            spark.read.text(escape_glob_path(path), recursiveFileLookup=True)
        )
        depth = get_path_depth(spark, path)
        subdirs_per_file = (
            urlsplit(uri).path.split("/")[1 + depth : -1] for uri in files
        )
        layouts = {
            tuple(subdir.partition("=")[:2] for subdir in subdirs)
            for subdirs in subdirs_per_file
        }
        return cls(
            spark,
            path,
            files,
            len(layouts) == 1 and all(sep for _, sep in layouts.pop()),
        )

    def without_partitions(self) -> "Listing":
        """Return a copy of this listing with partition discovery disabled."""
        return replace(self, is_partitioned=False)

    def is_parquet(self) -> bool:
        """Return whether the file names end in ".parquet". Raise `ValueError` if only some do."""
        sample_by_is_parquet = {name.endswith(".parquet"): name for name in self.files}
        if len(sample_by_is_parquet) > 1:
            raise ValueError(
                f"{self.path} holds Parquet and other files, such as {sample_by_is_parquet[False]}"
            )
        return True in sample_by_is_parquet

    def read(
        self, kind: str, schema: StructType | None = None, **options: Any
    ) -> DataFrame:
        """Read the listed files in format `kind`. Raise if the listing is empty or stale."""
        if not self.files:
            raise FileNotFoundError(f"There are no data files under {self.path}")
        reader = self.spark.read.options(
            recursiveFileLookup=not self.is_partitioned, **options
        )
        df = reader.load(escape_glob_path(self.path), kind, schema)
        if mismatched_files := self.files ^ list_input_files(df):
            raise ValueError(
                f"{min(mismatched_files)} came or went while {self.path} was being read"
            )
        return df
