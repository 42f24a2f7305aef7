"""Helpers shared by several queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators.profiles import team_profiles
from courtcast.plans.train import train
from courtcast.sources.datasets import read_dataset
from courtcast.sources.inputs import cast_string_columns, read_source
from courtcast.sources.scratch import materialize, new_scratch_path


def materialize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the team profiles so that queries can reuse them without recomputation."""
    return materialize(team_profiles(read_dataset(spark, data_dir, "team_games")))


def train_untuned_model(spark: SparkSession, data_dir: str) -> str:
    """Train a model without tuning, save it in a scratch directory and return its path."""
    path = new_scratch_path(spark, "model")
    train(spark, read_dataset(spark, data_dir, "team_games"), path, search=False)
    return path


def read_published_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a job's CSV output at `path` and cast its columns to `column_types`."""
    return cast_string_columns(read_source(spark, path), column_types)
