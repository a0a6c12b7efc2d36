"""Base classes for streaming jobs, covering startup, checkpoint recovery and backfill."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewell.functions.times import DAY, HOUR
from tidewell.operators.keyed import first_per_key
from tidewell.session import default_settings, is_local
from tidewell.sources import storage
from tidewell.sources.table import Batch, Table
from tidewell.streaming.live_table import LiveTable

# State retained for late data is large, so store it on disk instead of the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored under one ``folder`` on shared storage.

    A new job on the same folder resumes from the checkpoint. Tables track their committed
    batches, so writes are idempotent when Spark replays a batch.

    Tables are partitioned by ``period``. Small files are compacted after ``consolidate_every``
    batches, and unreferenced files are retained for ``reader_grace`` so that running queries can finish.

    Late rows are never dropped. The state store holds at most one row per series and bin; any per-reading state
    is kept in the job's tables.
    """

    spark: SparkSession
    folder: str
    period: timedelta = DAY
    consolidate_every: int = 32
    reader_grace: timedelta = HOUR

    output_mode = "update"

    def __post_init__(self):
        self.folder = storage.qualify_path(self.spark, str(self.folder))
        self._tables: list[Table | LiveTable] = []
        self.open_tables()

    def open_tables(self) -> None:
        """Open the job's tables. Subclasses override this and call ``table`` or ``live_table``."""

    def table(self, name: str, time_column: str | None = None) -> Table:
        """Open and register a table in the job's folder."""
        self._tables.append(
            Table(self.spark, f"{self.folder}/{name}", time_column, self.period)
        )
        return self._tables[-1]

    def live_table(
        self, name: str, keys: Sequence[str], time_column: str | None = None
    ) -> LiveTable:
        """Open and register a table in the job's folder that is upserted by key."""
        self._tables.append(
            LiveTable(
                self.spark, f"{self.folder}/{name}", keys, time_column, self.period
            )
        )
        return self._tables[-1]

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Each micro-batch of the output is passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the job's tables with one micro-batch of ``changes``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has committed so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on ``stream_df`` in the background. ``trigger`` is passed to Spark's stream writer."""
        checkpoint = f"{self.folder}/checkpoint"
        may_be_replay = storage.exists(self.spark, checkpoint)
        if not may_be_replay and any(table.exists for table in self._tables):
            raise FileNotFoundError(
                f"{checkpoint} is gone, so new batches would be mistaken for stored ones"
            )

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            nonlocal may_be_replay
            if may_be_replay:
                # Spark commits state only if the batch is evaluated, so force that even if the tables already have it.
                batch_df.write.format("noop").mode("append").save()
                may_be_replay = False
            self._process(batch_df, Batch("stream", batch_number))

        writer = (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = dict(_STATE_STORE_SETTINGS)
        if is_local(self.spark):
            # State partitions are never coalesced and each has its own files, so the default 200 is too many locally.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, settings):
            return writer.start(checkpointLocation=checkpoint)

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data in ``stream_df``, then stop and return the ``result``."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def backfill(self, path: str, schema: StructType, batches: int = 3) -> DataFrame:
        """Backfill a new job by streaming a Parquet table, unmodified, in about ``batches`` micro-batches.

        The table is read in place. A file cannot span batches, so a table with too few
        files is first copied into smaller files.
        """
        source_df = self.spark.read.schema(schema).parquet(path)
        if len(source_df.inputFiles()) < max(batches, 2):
            path = self._split_copy(
                source_df, batches * self.spark.sparkContext.defaultParallelism
            )
            source_df = self.spark.read.schema(schema).parquet(path)
        files_per_batch = math.ceil(len(source_df.inputFiles()) / batches)
        return self.drain(
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )

    def _process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Run table maintenance, then store the batch. Maintenance is skipped if any table has already committed it."""
        if not any(table.holds(batch) for table in self._tables):
            for table in self._tables:
                table.consolidate(self.consolidate_every)
                if batch.number % self.consolidate_every == 0:
                    table.reclaim(self.reader_grace)
        with storage.temporary_stages(self.spark):
            # AQE is disabled in a stateful stream's session. The union rebinds the batch to the job's session.
            self.store(
                storage.create_empty_df(self.spark, batch_df.schema).union(batch_df),
                batch,
            )

    def _split_copy(self, df: DataFrame, num_files: int) -> str:
        """Copy ``df`` into smaller files and return the path. A marker file lets restarts reuse a completed copy."""
        marker_path = f"{self.folder}/backfill.txt"
        if not storage.exists(self.spark, marker_path):
            copy_path = storage.new_run_folder(self.folder, "backfill")
            with default_settings(self.spark, storage.PARQUET_SETTINGS):
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / num_files)
                ).parquet(copy_path)
            storage.publish_text(self.spark, marker_path, copy_path)
        return storage.read_text(self.spark, marker_path)


class DeduplicatingStreamJob(StreamJob):
    """A streaming job that deduplicates readings, no matter how far apart the duplicates arrive.

    Rows are deduplicated within each task, then anti-joined against a table of previously seen IDs. Duplicates share
    a timestamp, so only the time slices that overlap the batch are read.
    """

    output_mode = "append"

    def open_tables(self) -> None:
        self.seen = self.table("seen", "time")

    @abstractmethod
    def store_new(self, batch_df: DataFrame, batch: Batch) -> None:
        """Like ``store``, but receives only rows not seen in an earlier batch."""

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.seen.holds(batch):
            return
        dedup_keys = ["reading_id", "time"]
        new_df = first_per_key(batch_df, dedup_keys, ["arrived_at"])
        if self.seen.exists:
            new_df = new_df.join(
                self.seen.read_around(batch_df), dedup_keys, "left_anti"
            ).select(*batch_df.columns)
        new_df = storage.materialize(new_df)
        self.store_new(new_df, batch)
        self.seen.append(new_df.select(*dedup_keys), batch)
