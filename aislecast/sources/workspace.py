"""Versioned storage for a job's tables, CSV exports and reports.

Every write creates a new numbered version, ``<root>/<kind>/<name>/v000001``, which becomes visible only once
Spark has marked it complete. Readers therefore never see partial writes, a table can be rebuilt from its
own previous version, and an interrupted job can be safely rerun. Nothing is overwritten or deleted; expiring
old versions is left to the storage retention policy. Concurrent writes to the same name are not supported.
"""

import json
import logging
import re
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from aislecast.sources import files

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v\d{6}")
_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Workspace:
    """A versioned output directory. ``root`` defaults to a scratch directory that is deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else files.create_scratch_dir(spark)

    def within(self, name: str) -> "Workspace":
        """Return a nested workspace, for example for a labelled run."""
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(
                f"{name!r} cannot name a folder: use letters, digits, '.', '-' and '_'"
            )
        return Workspace(self.spark, f"{self.root}/{name}")

    def store(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of a table and return a DataFrame that reads from it."""
        path = self.next_version("tables", name)
        frame.write.option(_SUCCESS_MARKER_CONF_KEY, "true").partitionBy(
            *partition_by
        ).parquet(path)
        return (
            self.spark.read.schema(frame.schema)
            .parquet(path)
            .selectExpr(*frame.columns)
        )

    def versions(self, name: str) -> list[str]:
        """Return the paths of a table's committed versions, oldest first."""
        return [
            path
            for path in self._all("tables", name)
            if files.exists(self.spark, f"{path}/_SUCCESS")
        ]

    def latest(self, name: str) -> str | None:
        """Return the path of a table's latest committed version, if any."""
        paths = reversed(self._all("tables", name))
        return next(
            (path for path in paths if files.exists(self.spark, f"{path}/_SUCCESS")),
            None,
        )

    def load(self, name: str, schema=None) -> DataFrame | None:
        """Read the latest committed version of a table, if any."""
        path = self.latest(name)
        return (
            self.spark.read.load(path, format="parquet", schema=schema)
            if path
            else None
        )

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Load a table, building and storing it first if it has no committed version."""
        existing_df = self.load(name)
        if existing_df is None:
            return self.store(name, build_fn())
        log.info("reusing %s from %s", name, self.root)
        return existing_df

    def export(self, name: str, frame: DataFrame, **options) -> str:
        """Write a new version of a CSV export and return its path. See ``files.write_csv`` for the options."""
        path = self.next_version("exports", name)
        files.write_csv(frame, path, **options)
        return path

    def export_and_read(self, name: str, frame: DataFrame, **options) -> DataFrame:
        """Export a DataFrame to CSV and read it back, so downstream steps use exactly the exported values."""
        return files.read_csv(
            self.spark, self.export(name, frame, **options), frame.schema
        ).selectExpr(*frame.columns)

    def report(self, name: str, payload) -> None:
        """Write ``payload`` as a JSON report and log it, truncating long log messages."""
        text = json.dumps(payload, default=str)
        log.info("%s: %.1000s", name, text)
        files.write_bytes(
            self.spark,
            f"{self.next_version('reports', name)}/report.json",
            f"{text}\n".encode(),
        )

    def last_report(self, name: str):
        """Read the latest version of a report, skipping any left incomplete by an interrupted job."""
        for version_dir in reversed(self._all("reports", name)):
            if files.exists(self.spark, f"{version_dir}/report.json"):
                with suppress(json.JSONDecodeError):
                    return json.loads(
                        files.read_bytes(self.spark, f"{version_dir}/report.json")
                    )
        return None

    def report_names(self) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/reports")

    def insist_on(self, name: str, value) -> None:
        """Record a setting that the staged tables depend on. Raises if an earlier run used a different value."""
        recorded = self.last_report(name)
        if recorded is None:
            self.report(name, value)
        elif recorded != json.loads(json.dumps(value, default=str)):
            raise ValueError(
                f"{self.root} holds a run with {name} {recorded}, not {value}; choose another label"
            )

    def next_version(self, kind: str, name: str) -> str:
        """Return the directory path for an artifact's next version, without creating it."""
        latest_version = max(
            (int(path[-6:]) for path in self._all(kind, name)), default=0
        )
        return f"{self.root}/{kind}/{name}/v{latest_version + 1:06d}"

    def relative(self, path: str) -> str:
        """Return ``path`` relative to the root. Reports store relative paths so that the workspace can be moved."""
        return path.removeprefix(self.root).lstrip("/")

    def _all(self, kind: str, name: str) -> list[str]:
        folder = f"{self.root}/{kind}/{name}"
        return [
            f"{folder}/{entry}"
            for entry in files.list_names(self.spark, folder)
            if _VERSION_PATTERN.fullmatch(entry)
        ]
