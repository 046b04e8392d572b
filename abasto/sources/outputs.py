"""Versioned job outputs with atomic commits.

A job writes to a new numbered directory and then creates an empty commit marker for it. Readers see
only committed directories, so a job that fails midway leaves the previous version current, and
nothing is ever renamed or deleted::

    output/_commits/00000001_run_5e0c91d2
    output/00000001_run_5e0c91d2/...

Each output has one writer at a time, and any number of readers.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from abasto.errors import ConcurrentWriteError, InputError
from abasto.session import run_concurrently
from abasto.sources import files

log = logging.getLogger(__name__)

REPORT_FILENAME = "report.json"

_LABEL_PATTERN = r"[A-Za-z0-9.-]+"
_VERSION_NAME_PATTERN = re.compile(rf"(\d+)_({_LABEL_PATTERN})_[0-9a-f]+")


@dataclass(frozen=True)
class OutputVersion:
    """A snapshot of an output. ``label`` identifies the run, load or batch that produced it."""

    number: int
    label: str
    path: str

    @property
    def progress(self) -> str:
        """The directory for intermediate results, shared by all attempts with this label."""
        return f"{self.path.rpartition('/')[0]}/_attempts/run-{self.label}"

    def part(self, name: str) -> str:
        """Return the path of a table or file in this version."""
        return f"{self.path}/{name}"

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables concurrently as Parquet parts of this version."""
        writes = [
            partial(df.write.parquet, self.part(name)) for name, df in tables.items()
        ]
        run_concurrently(next(iter(tables.values())).sparkSession, writes)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """Read the Parquet part ``name`` using the schema of ``like``."""
        return like.sparkSession.read.schema(like.schema).parquet(self.part(name))


class VersionedOutput:
    """The versions of one job's output under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[OutputVersion]:
        """Return the committed versions, oldest first."""
        names = files.list_names(self.spark, f"{self.path}/_commits")
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
        return [
            OutputVersion(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def find(self, label: str) -> OutputVersion | None:
        """Return the latest committed version with this label, if any."""
        return next((v for v in reversed(self.versions()) if v.label == label), None)

    def current(self) -> OutputVersion:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise InputError(f"No complete output at {self.path}")
        return versions[-1]

    @contextmanager
    def publish(
        self, label: str = "run", after: int | None = None
    ) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and commit it if the block exits without an error.

        The new version follows version number ``after``, which defaults to the current version.
        Raises ``ConcurrentWriteError`` if another writer commits the same version number first.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise InputError(
                f"A label holds only letters, digits, dots and hyphens: {label!r}"
            )
        if after is None:
            after = max((version.number for version in self.versions()), default=0)
        number = f"{after + 1:08d}"
        name = f"{number}_{label}_{uuid.uuid4().hex[:8]}"
        yield OutputVersion(after + 1, label, f"{self.path}/{name}")
        if files.prefix_exists(self.spark, f"{self.path}/_commits/{number}_"):
            raise ConcurrentWriteError(
                f"Another job has published to {self.path} meanwhile"
            )
        files.write_text(self.spark, f"{self.path}/_commits/{name}", "")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a version containing only this table, and return the stored table."""
        with self.publish() as version:
            version.write({name: df})
        return version.read(name, like=df)


def resolve_input_path(spark: SparkSession, path: str, part: str) -> str:
    """Return the current version's ``part`` path if ``path`` is a job output, else ``path``."""
    versions = VersionedOutput(spark, path).versions()
    return versions[-1].part(part) if versions else path


def write_report(
    spark: SparkSession, version: OutputVersion, report: Mapping[str, Any]
) -> None:
    """Log a job's metrics and save them alongside its output."""
    log.info("%s: %s", version.path, report)
    files.write_json(spark, version.part(REPORT_FILENAME), report)


def read_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the report for the current version of the output at ``path``."""
    return files.read_json(
        spark, VersionedOutput(spark, path).current().part(REPORT_FILENAME)
    )
