"""Versioned output tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new folder and becomes visible only once the next numbered file in ``_commits`` references it.
That file lists the few folders that make up the table, so readers see a consistent snapshot without listing the
history. Data is never renamed or deleted, which also suits object stores. Each path supports one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.operators.dedup import first_per_key
from cartwarden.operators.joins import pruned_semi_join
from cartwarden.sources import files, filesystem

_LABEL_PATTERN = re.compile(r"[\w.-]+")
_VERSION_NAME_PATTERN = re.compile(r"v\d{8}-[0-9a-f]{12}")
_MERGE_RATIO = 4


class Version(NamedTuple):
    """A committed write: its folder name, label and size in bytes."""

    name: str
    label: str | None
    size: int


class VersionedFolder:
    """A folder of versioned writes tracked by a commit log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def commit_count(self) -> int:
        """Return the latest commit number. Commit numbers are contiguous, so a binary search finds it."""
        upper = 1
        while self._is_committed(upper):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda number: not self._is_committed(number),
            )
            - 1
        )

    def current(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first, or an empty list if there are no commits."""
        return self._state(self.commit_count())

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first. This reads the entire commit log."""
        return list(
            filter(
                None,
                (
                    self._state(index + 1)[-1].label
                    for index in range(self.commit_count())
                ),
            )
        )

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled(label))

    def written(self, label: str) -> DataFrame:
        """Read the Parquet data written by the commit with this label."""
        return self._rows(self._labelled(label))

    def superseded(self) -> list[str]:
        """Return the superseded or uncommitted version folders that are eligible for cleanup."""
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.path),
        )
        active_names = {version.name for version in self.current()}
        return [f"{self.path}/{name}" for name in names if name not in active_names]

    def commit(
        self,
        write: Callable[[str], None],
        *,
        keep: Sequence[Version] = (),
        label: str | None = None,
    ) -> str:
        """Call ``write`` on a new folder, commit it with ``keep`` as the current snapshot, and return its path."""
        if label is not None and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label consists of letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        commit_no = self.commit_count() + 1
        name = f"v{commit_no:08d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{name}"
        write(folder)
        if label is not None:
            filesystem.create_marker(self.spark, f"{self._attempts(label)}/{name}")
        snapshot = [
            *keep,
            Version(name, label, filesystem.total_bytes(self.spark, folder)),
        ]
        filesystem.create_marker(
            self.spark, self._commit_file(commit_no), json.dumps(snapshot)
        )
        return folder

    def _commit_file(self, commit_no: int) -> str:
        return f"{self.path}/_commits/{commit_no:08d}.json"

    def _attempts(self, label: str) -> str:
        return f"{self.path}/_labels/{label}.attempts"

    def _is_committed(self, commit_no: int) -> bool:
        return filesystem.exists(self.spark, self._commit_file(commit_no))

    def _state(self, commit_no: int) -> list[Version]:
        if not self._is_committed(commit_no):
            return []
        return list(
            map(
                Version._make,
                json.loads(
                    filesystem.read_marker(self.spark, self._commit_file(commit_no))
                ),
            )
        )

    def _labelled(self, label: str) -> list[Version]:
        """Return this label's committed attempts: those listed last in the commit with the same number."""
        attempts = filter(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self._attempts(label)),
        )
        return [
            version
            for name in attempts
            for version in self._state(int(name[1:9]))[-1:]
            if version.name == name
        ]

    def _rows(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        return self.spark.read.parquet(
            *(f"{self.path}/{version.name}" for version in versions)
        )


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Replace the CSV table at ``path`` with ``df`` and return a DataFrame over the written files."""
    folder = VersionedFolder(df.sparkSession, path).commit(
        lambda folder: files.write_csv(df, folder)
    )
    return files.read_written_csv(df.sparkSession, folder, df.schema)


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return a DataFrame over the written files."""
    folder = VersionedFolder(df.sparkSession, path).commit(df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def published_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest version published at ``path``, or ``path`` itself if it is unversioned."""
    versions = VersionedFolder(spark, path).current()
    return f"{path}/{versions[-1].name}" if versions else path


class AppendTable(VersionedFolder):
    """A Parquet table with idempotent, labelled batch appends, stored sorted by ``keys``.

    A version is compacted with later ones once their combined size is several times its own. Both the folder
    count and the write amplification therefore grow only logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless a batch with this label has already been committed."""
        if self.has_applied(label):
            return
        df = df.sortWithinPartitions(*self.keys) if self.keys else df
        self.commit(df.write.parquet, keep=self.current(), label=label)
        self._merge_outgrown()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._combined(self.current())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on the leading key columns, using a pruned scan."""
        return self._combined(self.current(), keys_df)

    def _combined(
        self, versions: Sequence[Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._rows(versions)
            if keys_df is None
            else pruned_semi_join(self._rows(versions), keys_df)
        )

    def _merge_outgrown(self) -> None:
        versions = self.current()
        cumulative_sizes = list(accumulate(version.size for version in versions))
        for index, (version, cumulative_size) in enumerate(
            zip(versions, cumulative_sizes, strict=True)
        ):
            if cumulative_sizes[-1] - cumulative_size > _MERGE_RATIO * version.size:
                compacted_df = self._combined(versions[index:])
                compacted_df = (
                    compacted_df.orderBy(*self.keys) if self.keys else compacted_df
                )
                self.commit(compacted_df.write.parquet, keep=versions[:index])
                return


class KeyedTable(AppendTable):
    """An :class:`AppendTable` with upsert semantics: a row replaces earlier rows with the same non-null ``keys``."""

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have one row per key, unless this label has already been committed."""
        self.append(df, label)

    def _combined(
        self, versions: Sequence[Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if keys_df is not None:
            return self._latest(versions, keys_df)
        base_df = self._rows(versions[:1])
        if not versions[1:]:
            return base_df
        updates_df = self._latest(versions[1:])
        return (
            base_df.join(updates_df, self.keys, "left_anti")
            .unionByName(updates_df)
            .select(*base_df.columns)
        )

    def _latest(
        self, versions: Sequence[Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        # Version folder names sort in commit order.
        df = self._rows(versions).withColumn("_file", F.col("_metadata.file_path"))
        df = df if keys_df is None else pruned_semi_join(df, keys_df)
        return first_per_key(df, self.keys, [F.desc("_file")]).drop("_file")
