"""Intermediate tables in the cluster's shared checkpoint directory.

They truncate lineage, survive executor loss and give the planner accurate sizes for later joins.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources.filesystem import create_temp_dir, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"

_CODEGEN_MAX_FIELDS = 20

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_conf_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _app_scratch_dirs:
        _app_scratch_dirs[key] = create_temp_dir(spark, checkpoint_dir)
    return _app_scratch_dirs[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared storage path, scoped to the application or active `scratch_scope`."""
    return f"{_scoped_scratch_dir.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so streams do not accumulate them."""
    with temporary_folder(spark, _get_app_scratch_dir(spark)) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files as soon as it is written.

    Use this in jobs with many large shuffles, whose files otherwise remain until the driver runs
    garbage collection.
    """
    with _override_conf(df.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(df)


def limit_whole_stage_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that disables whole-stage codegen for operators with wide schemas.

    Fusing them generates one huge method. The JVM takes seconds to JIT-compile it, and deoptimises
    it whenever a column has its first null or a different encoding. Tasks run several times slower
    until it is recompiled.
    """
    return _override_conf(spark, CODEGEN_MAX_FIELDS_KEY, str(_CODEGEN_MAX_FIELDS))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value, restoring it when the last context overriding it exits."""
    key = spark, name
    with _conf_lock:
        _original_conf_values.setdefault(key, spark.conf.get(name))
        _conf_ref_counts[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[key] -= 1
            if not _conf_ref_counts[key]:
                del _conf_ref_counts[key]
                spark.conf.set(name, _original_conf_values.pop(key))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `materialize`, this preserves partitions and their row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_app_scratch_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it when the context exits.

    Lineage is preserved, so partitions are recomputed after executor loss.
    """
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()
