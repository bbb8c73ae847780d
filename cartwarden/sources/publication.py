"""CSV tables published at stable paths, for dashboards and other consumers that are not version-aware."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartwarden.session import run_concurrently
from cartwarden.sources import files, filesystem
from cartwarden.sources.filesystem import TemporaryFolder


class Publication:
    """Publishes tables to ``<folder>/<name>``, where each path contains exactly one complete copy.

    All tables are staged under ``<folder>/_work`` first, then swapped in by renaming. A failure between two
    renames leaves that path missing until the next run, but never partially written. Requires atomic folder
    renames, as on HDFS and local disks. Each folder supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._work = f"{self._folder}/_work"
        self._published_here: set[str] = set()

    def path(self, name: str) -> str:
        """Return the published path of a table."""
        return f"{self._folder}/{name}"

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Replace the given tables and return their paths by name.

        Data written by this instance is deleted as soon as it is superseded or its write fails. Any other data at
        a table's path is moved to ``_work`` instead, since it may belong to someone else.
        """
        staging = TemporaryFolder(self._spark, self._work, "unfinished")
        try:
            run_concurrently(
                self._spark,
                lambda name: files.write_csv(tables[name], f"{staging.path}/{name}"),
                tables,
            )
            for name in tables:
                self._swap_in(name, staging.path)
        finally:
            staging.remove()
        return {name: self.path(name) for name in tables}

    def leftovers(self) -> list[str]:
        """Return the superseded or incomplete copies from earlier runs that are eligible for cleanup."""
        return [
            f"{self._work}/{name}"
            for name in filesystem.list_child_names(self._spark, self._work)
        ]

    def _swap_in(self, name: str, staging_path: str) -> None:
        if filesystem.exists(self._spark, self.path(name)):
            parent = staging_path if name in self._published_here else self._work
            filesystem.move(
                self._spark,
                self.path(name),
                filesystem.unique_path(parent, f"superseded-{name}"),
            )
        filesystem.move(self._spark, f"{staging_path}/{name}", self.path(name))
        self._published_here.add(name)
