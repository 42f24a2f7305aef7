"""Versioned output directories, so that an interrupted job never corrupts an earlier result.

Every write goes to a new directory `v000001`, `v000002`, ... and becomes visible only once its
commit file exists. Readers use the latest committed version. Nothing is overwritten or deleted, and
no directory is renamed, which suits object stores. Only one job may write to a location at a time.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from courtcast.sources.filesystem import create_text, entry_names, exists, read_text

_VERSION_NAME = re.compile(r"v([0-9]{6,})")
_COMMIT_FILE = "_commit.json"

_latest_version_cache: dict[str, int] = {}


@dataclass(frozen=True)
class Version:
    """A committed version directory and its commit metadata (`notes`)."""

    path: str
    notes: dict[str, Any]


def iter_versions(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield the committed versions under `root`, newest first."""
    for number in range(_get_latest_version_number(spark, root), 0, -1):
        path = _get_version_dir(root, number)
        commit_json = read_text(spark, f"{path}/{_COMMIT_FILE}")
        if commit_json is not None:
            yield Version(path, json.loads(commit_json))


def get_current_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version, or None if there are no commits."""
    return next(iter_versions(spark, root), None)


@contextmanager
def publishing(spark: SparkSession, root: str, **notes: Any) -> Iterator[str]:
    """Yield the directory of a new version, and commit it if the block succeeds."""
    path = _get_next_version_dir(spark, root)
    yield path
    _commit(spark, path, notes)


def commit_metadata(spark: SparkSession, root: str, **notes: Any) -> None:
    """Commit a metadata-only version."""
    _commit(spark, _get_next_version_dir(spark, root), notes)


def _get_latest_version_number(spark: SparkSession, root: str) -> int:
    """Return the highest version number, committed or not, or 0 if there is none.

    The result is cached, so later calls probe for newer versions instead of listing `root` again.
    """
    number = _latest_version_cache.get(root)
    if not (number and exists(spark, _get_version_dir(root, number))):
        matches = map(_VERSION_NAME.fullmatch, entry_names(spark, root))
        number = max((int(match.group(1)) for match in matches if match), default=0)
    while exists(spark, _get_version_dir(root, number + 1)):
        number += 1
    _latest_version_cache[root] = number
    return number


def _get_version_dir(root: str, number: int) -> str:
    return f"{root}/v{number:06d}"


def _get_next_version_dir(spark: SparkSession, root: str) -> str:
    return _get_version_dir(root, _get_latest_version_number(spark, root) + 1)


def _commit(spark: SparkSession, path: str, notes: dict[str, Any]) -> None:
    create_text(spark, f"{path}/{_COMMIT_FILE}", json.dumps(notes, indent=2))
