"""Scratch space on shared storage, for intermediate tables that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartwarden.session import is_local
from cartwarden.sources.filesystem import TemporaryFolder, unique_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

ROWS_PER_GROUP = 131_072
"""Parquet files split only at row group boundaries, so small row groups keep reads of large files parallel."""

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, root, "cartwarden")
    return _application_folders[key]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else as long as the application.
    """
    folder = _scope_folder.get() or _application_folder(spark)
    return unique_path(folder.path, purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit. Save or collect results before then."""
    folder = TemporaryFolder(spark, _scratch_root(spark), "cartwarden")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame,
    purpose: str = "table",
    spark: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using ``spark`` if given.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning downstream,
    and gives the optimizer accurate size statistics for join planning. ``compact`` uses slightly slower
    but stronger zstd compression, for large tables.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, purpose)
    writer = rows.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
    (writer.option("compression", "zstd") if compact else writer).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
