"""Versioned outputs that are replaced atomically, without deleting data or exposing partial writes.

Each run writes a new subfolder (``v000001``, ``v000002``, ...) and commits it by writing a marker file last.
Readers use the latest committed version. An output folder supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from cohortlake.sources import files

log = logging.getLogger(__name__)


class Version(NamedTuple):
    folder: str
    number: int
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        return f"v{self.number:06d}"

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def marker(self) -> str:
        return f"{self.path}/_FINISHED.json"


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions, committed or not, oldest first and without loading their metadata."""
    names = (
        name
        for name in files.list_child_names(spark, folder)
        if re.fullmatch(r"v\d{6,}", name)
    )
    return [
        Version(folder, number, {})
        for number in sorted(int(name[1:]) for name in names)
    ]


def get_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version with its metadata (``notes``), or None if there is none."""
    for version in reversed(list_versions(spark, folder)):
        if files.exists(spark, version.marker):
            return version._replace(
                notes=json.loads(files.read_text(spark, version.marker))
            )
    return None


@contextmanager
def new_version(
    spark: SparkSession, folder: str, based_on: Version | None = None
) -> Iterator[Version]:
    """Yield an unused version to write, and commit it with its metadata if the block exits without error.

    If ``based_on`` is given and a later version has since been committed, raise ``FileExistsError``.
    """
    previous_versions = [based_on] if based_on else list_versions(spark, folder)
    version = Version(
        folder, previous_versions[-1].number + 1 if previous_versions else 1, {}
    )
    while files.exists(spark, version.path):
        if files.exists(spark, version.marker):
            raise FileExistsError(f"Another run has written {version.path}")
        version = version._replace(number=version.number + 1)
    yield version
    files.write_text_atomically(spark, version.marker, json.dumps(version.notes))


def get_or_create_version(
    spark: SparkSession,
    folder: str,
    input_fingerprint: str,
    write_fn: Callable[..., object],
) -> Version:
    """Reuse the latest version if it matches ``input_fingerprint``; otherwise call ``write_fn(folder, notes=...)``."""
    latest = get_latest_version(spark, folder)
    if latest is not None and latest.notes.get("inputs") == input_fingerprint:
        log.info("Reusing %s", latest.path)
        return latest
    write_fn(folder, notes={"inputs": input_fingerprint})
    return get_latest_version(spark, folder)
