"""A merge-on-read table for streaming upserts, whose write cost scales with batch size rather than table size.

Late rows affect old partitions in nearly every batch, so rewriting those each time would rewrite
the whole table. Instead, each batch appends to a change log. Reads resolve the latest row for each
key, and the change log is periodically compacted into the time-partitioned base table.
"""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.times import DAY, timestamp_lit
from tidewell.operators.keyed import first_per_key
from tidewell.sources.table import Batch, Table


class LiveTable:
    """Holds the most recently written row per ``keys`` and ``time_column``. Unlike ``Table``, it supports deletes by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time_column: str | None,
        period: timedelta = DAY,
    ):
        self._base = Table(spark, f"{path}/base", time_column, period)
        self._changes = Table(spark, f"{path}/changes")
        self._keys = [time_column, *keys] if time_column else keys

    @property
    def exists(self) -> bool:
        return self._changes.exists

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""
        return self._changes.holds(batch)

    def upsert(
        self, df: DataFrame, batch: Batch, replacing: DataFrame | None = None
    ) -> None:
        """Upsert a batch of rows. Keys in ``replacing`` are deleted unless they also appear in ``df``."""
        changes_df = df.withColumn("_removed", F.lit(False))
        if replacing is not None:
            changes_df = changes_df.unionByName(
                replacing.withColumn("_removed", F.lit(True))
            )
        self._changes.append(
            changes_df.withColumn("_batch", F.lit(batch.number).cast("long")), batch
        )

    def consolidate(self, max_writes: int) -> None:
        """Compact the change log into the base table once it contains ``max_writes`` batches.

        A failure between merging and truncating the log is safe, because the merge is idempotent.
        """
        if len(self._changes.folders) >= max_writes:
            changes_df = self._changes.read()
            self._base.merge(changes_df, self._current)
            self._changes.overwrite(changes_df.limit(0))

    def reclaim(self, grace: timedelta) -> None:
        """Delete unreferenced folders from the base table and change log. See ``Table.reclaim``."""
        self._base.reclaim(grace)
        self._changes.reclaim(grace)

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``periods``."""
        predicate = (
            F.lit(True)
            if periods is None
            else self._base.period_column().isin(*periods)
        )
        return self._resolve(
            self._base.read(periods) if self._base.exists else None, predicate
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current rows in the partitions that overlap ``df``."""
        return self.read(self._base.periods_of(df))

    def read_from(self, start_time: datetime) -> DataFrame:
        """Read the current rows with a timestamp at or after ``start_time``."""
        predicate = F.col(self._base.time_column) >= timestamp_lit(start_time)
        return self._resolve(
            self._base.read_from(start_time) if self._base.exists else None, predicate
        )

    def written_by(self, batch: Batch) -> DataFrame:
        """Return the rows upserted by ``batch``. They are only available until the next compaction."""
        upserted_df = self._changes.read().filter(
            (F.col("_batch") == batch.number) & ~F.col("_removed")
        )
        return upserted_df.drop("_batch", "_removed")

    def _resolve(self, base_df: DataFrame | None, predicate: Column) -> DataFrame:
        df = (
            self._changes.read()
            if base_df is None
            else base_df.unionByName(self._changes.read())
        )
        return self._current(df.filter(predicate)).drop("_batch", "_removed")

    def _current(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._keys, [F.desc("_batch"), "_removed"]).filter(
            ~F.col("_removed")
        )
