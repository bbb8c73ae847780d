"""Base class for streaming jobs: file input, checkpointing and historical replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import zip_longest
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwarden.session import run_concurrently, temporary_settings
from cartwarden.sources.batches import split_into_batches
from cartwarden.sources.outputs import VersionedFolder
from cartwarden.sources.schemas import ROW_NO, Table
from cartwarden.sources.scratch import ROWS_PER_GROUP, scratch_path, scratch_scope
from cartwarden.sources.shop import Shop

MAX_ROWS_PER_INPUT_FILE = 1_000_000

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
"""Default state store settings for a job's query. Values set on the session take precedence."""


class StreamJob(ABC):
    """A restartable streaming job over the Parquet files that arrive in ``<inbox>/<table name>``.

    Output tables and the checkpoint are stored under ``output_dir``, so a new job on the same folders resumes
    from the checkpoint. Static tables are read from ``shop``.
    """

    streamed: ClassVar[tuple[Table, ...]]

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        shop: Shop,
        max_files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.inbox = inbox
        self.output_dir = output_dir
        self.shop = shop
        self.max_files_per_batch = max_files_per_batch

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the streaming query, from the :meth:`_stream` source to the sink."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, polling for new files at the given trigger interval."""
        return self._start(self._writer().trigger(processingTime=every))

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self._start(self._writer().trigger(availableNow=True)).awaitTermination()

    def deliver(self, table: Table, df: DataFrame) -> None:
        """Append raw rows to the table's input folder as Parquet files of bounded size."""
        writer = df.write.mode("append").options(
            compression="zstd", maxRecordsPerFile=MAX_ROWS_PER_INPUT_FILE
        )
        writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(
            f"{self.inbox}/{table.name}"
        )

    def replay(self, num_batches: int = 3) -> DataFrame:
        """Replay the shop's full history through a new job, restarting it for each batch, and return the result."""

        def split_table(table: Table) -> list[tuple[Table, DataFrame]]:
            sort_key = ROW_NO if ROW_NO in table.columns else table.key[0]
            return [
                (table, df)
                for df in split_into_batches(
                    self.shop.table(table), sort_key, num_batches
                ).values()
            ]

        for table_batches in zip_longest(
            *run_concurrently(self.spark, split_table, self.streamed)
        ):
            run_concurrently(
                self.spark,
                lambda table_batch: self.deliver(*table_batch),
                filter(None, table_batches),
            )
            self.catch_up()
        return self.result()

    @classmethod
    def replay_parquet(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run :meth:`replay` over raw Parquet tables, with the input and output folders in scratch space."""
        shop = Shop.from_parquet(spark, data_dir)
        return cls(
            spark, scratch_path(spark, "inbox"), scratch_path(spark, "stream"), shop
        ).replay()

    def _stream(self, table: Table) -> DataFrame:
        """Stream a table's input folder with its declared schema, reading natively typed time columns as timestamps."""
        folder = f"{self.inbox}/{table.name}"
        reader = self.spark.readStream.schema(
            table.with_times_of(_infer_input_dtypes(self.spark, folder)).ddl
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(folder)

    def _each_batch(
        self,
        stream_df: DataFrame,
        sink: VersionedFolder,
        write_batch: Callable[[DataFrame, str], None],
    ) -> DataStreamWriter:
        """Call ``write_batch(df, label)`` on each micro-batch's new or updated rows. It must write to ``sink`` first.

        A batch that Spark retries after a restart has the same label, so already committed writes are skipped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch_{batch_id}"
            if sink.has_applied(label):
                # Force evaluation: the write will be skipped, but the state store only advances if the batch runs.
                batch_df.write.format("noop").mode("append").save()
            with scratch_scope(self.spark):
                write_batch(batch_df, label)

        return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_CONFIG.items()
        }
        # A query copies the session's settings when it starts.
        with temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.output_dir}/_checkpoint")


def _infer_input_dtypes(spark: SparkSession, folder: str) -> dict[str, str]:
    try:
        return dict(spark.read.parquet(folder).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}
