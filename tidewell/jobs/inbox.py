"""Incremental ingestion from a landing directory, processing each row exactly once across runs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.times import timestamp_lit
from tidewell.sources.table import Batch, Table

# Salt the ledger join across this many shards so a very large file does not end up in a single task.
_NUM_SHARDS = 64


@dataclass(frozen=True)
class IncrementalFileSource:
    """An incremental source of file-backed ``rows``, with a ``sent`` timestamp column and a progress ``ledger``.

    Files are identified by path, size and modification time, so an overwritten file counts as new input. Each run
    records the range of sent timestamps it will process per file, processes those rows as a numbered batch, and then
    marks the batch finished. On restart, an unfinished batch is replayed with the same rows. A null sent timestamp
    is treated as the epoch, so those rows are also processed once.
    """

    rows: DataFrame
    sent: str
    ledger: Table

    def drain(
        self,
        process_batch: Callable[[DataFrame, Batch], object],
        until: datetime | None = None,
    ) -> None:
        """Call ``process_batch`` on unprocessed rows, optionally limited to those sent at or before ``until``."""
        batch = Batch(self.ledger.path.rpartition("/")[2])
        batch = batch._replace(number=self.ledger.last_batch(batch.writer))
        if batch.number > self.ledger.properties.get("last_finished", -1):
            process_batch(self._rows_of(batch), batch)
        batch = batch._replace(number=batch.number + 1)
        # Process the first batch even if it is empty, so the tables get created.
        if (
            self.ledger.append(
                self._pending(until).withColumn("batch", F.lit(batch.number)), batch
            )
            or not batch.number
        ):
            process_batch(self._rows_of(batch), batch)
        self.ledger.set_properties({"last_finished": batch.number})

    def _sent_micros(self) -> Column:
        return F.zeroifnull(F.unix_micros(self.sent))

    def _located(self) -> DataFrame:
        modified_millis = F.unix_millis("_metadata.file_modification_time")
        file_key = F.concat_ws(
            " ", "_metadata.file_path", "_metadata.file_size", modified_millis
        )
        return self.rows.withColumn("_file", file_key)

    def _pending(self, until: datetime | None) -> DataFrame:
        """Return each pending file's unprocessed range of sent timestamps, ``first`` to ``last``, in microseconds."""
        df, sent = self._located(), self._sent_micros()
        if until is not None:
            df = df.filter(
                F.isnull(self.sent) | (F.col(self.sent) <= timestamp_lit(until))
            )
        ranges = df.groupBy(F.col("_file").alias("file")).agg(
            F.min(sent).alias("first"), F.max(sent).alias("last")
        )
        if not self.ledger.exists:
            return ranges
        watermarks = (
            self.ledger.read().groupBy("file").agg(F.max("last").alias("taken"))
        )
        pending = ranges.join(watermarks, "file", "left").withColumn(
            "first", F.greatest("first", F.col("taken") + 1)
        )
        return pending.filter(F.col("first") <= F.col("last")).drop("taken")

    def _rows_of(self, batch: Batch) -> DataFrame:
        ranges = self.ledger.read().filter(F.col("batch") == batch.number)
        min_sent_time = F.timestamp_micros(
            F.lit(ranges.agg(F.min("first")).first()[0]).cast("long")
        )
        ranges = ranges.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SHARDS - 1)))
        )
        df = self._located().filter(
            F.isnull(self.sent) | (F.col(self.sent) >= min_sent_time)
        )
        keys_match = (df["_file"] == ranges["file"]) & (
            F.pmod(F.hash(df[self.sent]), _NUM_SHARDS) == ranges["shard"]
        )
        in_range = self._sent_micros().between(ranges["first"], ranges["last"])
        return df.join(ranges, keys_match & in_range, "left_semi").drop("_file")
