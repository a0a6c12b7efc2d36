"""Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and overwriting a folder in place loses rows if the job fails
midway. Each change is therefore written to a new folder and committed with a small JSON manifest
that lists the table's folders::

    <path>/data/write=<id>/period_start=<epoch seconds>/part-*.parquet
    <path>/versions/<number>.json

Upserts are merge-on-read: a *revision* stores only the upserted rows, and reads filter out rows whose key appears in
a later revision. As revisions accumulate, they are compacted with each other and into the base data.

A table supports one writer at a time. A ``Table`` sees the version it was opened at, plus its own changes.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime, timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.functions.times import DAY, SECOND, bin_time, epoch_micros, to_micros
from tidewell.operators.keyed import split_by_keys
from tidewell.session import default_settings
from tidewell.sources import storage

PERIOD_COLUMN = "period_start"
FOLDER_NO_COLUMN = "folder_no"
# Metadata columns stored in the files but not in the table schema: the version that wrote a row, and its time slice.
WRITTEN_COLUMN = "_written"
_SLICE_COLUMN = "_slice"
# Optional metadata column in revisions. True for inserts, i.e. rows whose key was not already in the table.
ADDED_COLUMN = "_added"

COMPACTION_REVISIONS = 8
_SLICES_PER_PERIOD = 96
_PLAIN = "rows"

_Folders = dict[str, int | None]


class Batch(NamedTuple):
    """Identifies a write so that retrying it is idempotent. Batch numbers increase per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _TableVersion:
    number: int
    time_column: str | None
    period_seconds: int
    schema: dict | None = None
    folders: _Folders = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    revisions: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)


class Table:
    """A versioned Parquet table, created on first write.

    With a ``time_column``, rows are partitioned by ``period``, which is the unit of partition
    pruning and retention. An existing table keeps the partitioning it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        period: timedelta = DAY,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, str(path))
        # When this instance first found each folder to be unreferenced.
        self._released_at: dict[str, datetime] = {}
        self._version = _TableVersion(0, time_column, period // SECOND)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, including commits from other writers."""
        if (number := self._count_versions()) != self.version:
            latest = _TableVersion(
                **json.loads(storage.read_text(self.spark, self._version_path(number)))
            )
            self._version = (
                latest
                if latest.schema
                else _TableVersion(number, self.time_column, self.period // SECOND)
            )

    @property
    def exists(self) -> bool:
        return self._version.schema is not None

    @property
    def version(self) -> int:
        return self._version.number

    @property
    def schema(self) -> StructType:
        return (
            StructType.fromJson(self._version.schema) if self.exists else StructType()
        )

    @property
    def time_column(self) -> str | None:
        return self._version.time_column

    @property
    def period(self) -> timedelta:
        return self._version.period_seconds * SECOND

    @property
    def properties(self) -> dict:
        return dict(self._version.properties)

    @property
    def folders(self) -> dict[str, int | None]:
        """The path of each data folder in the current version, mapped to its period."""
        return {
            f"{self.path}/data/{name}": period
            for name, period in self._version.folders.items()
        }

    @property
    def revisions(self) -> list[str]:
        """The subset of ``folders`` whose rows supersede earlier rows with the same ``keys``."""
        return [f"{self.path}/data/{name}" for name in self._version.revisions]

    @property
    def keys(self) -> list[str]:
        return list(self._version.keys)

    @property
    def periods(self) -> set[int]:
        """The periods that contain data."""
        return set(self._version.folders.values()) - {None}

    def last_batch(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self._version.batches.get(writer, -1)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self.last_batch(batch.writer)

    def period_at(self, timestamp: datetime) -> int:
        """Return the start of the period containing ``timestamp``, in epoch seconds."""
        seconds = epoch_micros(timestamp) // to_micros(SECOND)
        return seconds - seconds % self._version.period_seconds

    def period_column(self) -> Column:
        """Return an expression for the start of each row's period, in epoch seconds."""
        return F.unix_seconds(bin_time(self.time_column, self.period))

    def periods_of(self, df: DataFrame) -> set[int] | None:
        """Return the distinct periods in ``df``, or None (the whole table) if the table is unpartitioned.

        The size of the collected result depends on the time span, not the row count.
        """
        if self.time_column is None:
            return None
        return {row[0] for row in df.select(self.period_column()).distinct().collect()}

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``periods``. Later commits are not visible in it."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        folders = self._version.folders.items()
        return self._current(
            [name for name, period in folders if periods is None or period in periods]
        ).drop(WRITTEN_COLUMN)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the time slices that overlap ``df``. Parquet predicate pushdown skips the other slices."""
        slices = (
            df.select(self.period_column(), self._slice_column())
            .dropna()
            .distinct()
            .collect()
        )
        periods = {period for period, _ in slices}
        slices_sql = ", ".join(f"{start}L" for _, start in slices)
        names = [
            name for name, period in self._version.folders.items() if period in periods
        ]
        return self._current(
            names,
            f"{_SLICE_COLUMN} IS NULL OR {_SLICE_COLUMN} IN ({slices_sql or 'NULL'})",
        ).drop(WRITTEN_COLUMN)

    def read_from(self, start_time: datetime) -> DataFrame:
        """Read the table, pruning partitions that end at or before ``start_time``."""
        if self.time_column is None:
            return self.read()
        return self.read(
            {period for period in self.periods if period >= self.period_at(start_time)}
        )

    def create(self, schema: StructType, properties: Mapping | None = None) -> None:
        """Create an empty table, replacing any existing data and batch history."""
        self._commit(
            schema=schema.toNullable().jsonValue(),
            folders={},
            properties=dict(properties or {}),
            batches={},
        )

    def set_properties(self, properties: Mapping) -> None:
        """Add or update table properties."""
        self._commit(properties={**self.properties, **properties})

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append ``df`` and return the row count. New columns are added to the schema and are null in existing rows."""
        return self._write(
            df, _merge_schemas(self.schema, df.schema), self._version.folders, batch
        )

    def overwrite(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        batch: Batch | None = None,
    ) -> int:
        """Overwrite the whole table, or only the given periods, and return the number of rows written."""
        folders = self._version.folders.items()
        retained_folders = (
            {}
            if periods is None
            else {name: period for name, period in folders if period not in periods}
        )
        return self._write(
            df, _merge_schemas(self.schema, df.schema), retained_folders, batch
        )

    def revise(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> int:
        """Upsert ``df`` by ``keys`` and return the number of rows written.

        Only the upserted rows are written. Keys must include the time column and be unique; matching is null-safe.
        Callers can flag known inserts in ``ADDED_COLUMN`` so that reads skip the lookup for those keys.
        """
        self._fold_revisions()
        return self._write(
            df,
            _merge_schemas(self.schema, df.drop(ADDED_COLUMN).schema),
            self._version.folders,
            batch,
            keys=keys,
        )

    def replace(self, df: DataFrame) -> int:
        """Replace the table's data and schema with those of ``df`` and return the number of rows written."""
        return self._write(df, df.schema.toNullable(), {})

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> set[int] | None:
        """Rewrite the partitions affected by ``df``, applying ``combine`` to the union of new and existing rows.

        Returns the rewritten periods, or None if the whole table was written.
        """
        if not self.exists:
            self.overwrite(combine(df), batch=batch)
            return None
        with storage.cached(df):
            periods = self.periods_of(df)
            # Put the new rows first, because a union takes column metadata from its left side.
            self.overwrite(
                combine(df.unionByName(self.read(periods), allowMissingColumns=True)),
                periods,
                batch,
            )
        return periods

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists:
            self._commit(schema=None, folders={}, properties={}, batches={})
            self.reclaim()

    def consolidate(self, max_writes: int) -> None:
        """Compact small streaming writes once ``max_writes`` have accumulated. Each row is rewritten at most once."""
        uncompacted = {
            name for name in self._version.folders if name.startswith(f"write={_PLAIN}")
        }
        uncompacted -= set(self._version.revisions)
        if len({name.partition("/")[0] for name in uncompacted}) >= max_writes:
            retained_folders = {
                name: period
                for name, period in self._version.folders.items()
                if name not in uncompacted
            }
            self._write(
                self._scan(uncompacted),
                self.schema,
                retained_folders,
                kind="consolidated",
            )

    def reclaim(self, grace: timedelta = timedelta(0)) -> list[str]:
        """Delete this run's folders once they have been unreferenced for ``grace``. Return the unreferenced folders left.

        Queries still reading a deleted folder will fail, so ``grace`` should exceed the longest query duration.
        """
        now, remaining = datetime.now(UTC), []
        for folder in self.released_folders():
            if (
                storage.is_owned_by_run(folder)
                and self._released_at.setdefault(folder, now) <= now - grace
            ):
                parent, _, name = folder.rpartition("/")
                is_last_partition = name.startswith(
                    PERIOD_COLUMN
                ) and storage.list_names(self.spark, parent) == [name]
                storage.discard(self.spark, parent if is_last_partition else folder)
                del self._released_at[folder]
            else:
                remaining.append(folder)
        return remaining

    def released_folders(self) -> list[str]:
        """List folders in storage that the table does not reference, so that their owner can delete them.

        Folders for the next version are excluded because a job may still be writing them.
        """
        stored_folders = []
        for write_name in storage.list_names(self.spark, f"{self.path}/data"):
            if f"-{self.version + 1}-" in write_name:
                continue
            folder = f"{self.path}/data/{write_name}"
            names = storage.list_names(self.spark, folder)
            stored_folders += {
                f"{folder}/{name}" if name.startswith(PERIOD_COLUMN) else folder
                for name in names
            }
        return sorted(set(stored_folders) - self.folders.keys())

    def _scan(
        self, folder_names: Collection[str], predicate: str = "true"
    ) -> DataFrame:
        file_schema = (
            self.schema.add(WRITTEN_COLUMN, "long")
            .add(_SLICE_COLUMN, "long")
            .add(ADDED_COLUMN, "boolean")
        )
        paths = [f"{self.path}/data/{name}" for name in folder_names]
        df = (
            self.spark.read.schema(file_schema).parquet(*paths)
            if paths
            else storage.create_empty_df(self.spark, file_schema)
        )
        return (
            df.filter(predicate)
            .drop(_SLICE_COLUMN, ADDED_COLUMN)
            .fillna(0, [WRITTEN_COLUMN])
        )

    def _current(
        self, folder_names: Collection[str], predicate: str = "true"
    ) -> DataFrame:
        """Read folders, dropping rows superseded by a revision among them. Partitions without revisions skip the join."""
        folders = self._version.folders
        revisions = set(self._version.revisions).intersection(folder_names)
        revised_periods = {folders[name] for name in revisions}
        unrevised_df = self._scan(
            [name for name in folder_names if folders[name] not in revised_periods],
            predicate,
        )
        if not revisions:
            return unrevised_df
        # Also join on the time column separately, since Spark sorts by a plain column much faster than by a struct.
        sort_key = F.col(self.time_column or self.keys[0])
        join_key = F.struct(*self.keys)
        updates_df = self._scan(
            revisions, f"({predicate}) AND {ADDED_COLUMN} IS NOT TRUE"
        )
        update_keys_df = updates_df.select(sort_key, join_key, WRITTEN_COLUMN).toDF(
            "_lead", "_key", "_later"
        )
        is_superseded = (
            sort_key.eqNullSafe(F.col("_lead"))
            & (join_key == F.col("_key"))
            & (F.col(WRITTEN_COLUMN) < F.col("_later"))
        )
        revised_df = self._scan(
            [name for name in folder_names if folders[name] in revised_periods],
            predicate,
        )
        candidates_df, unmatched_df = split_by_keys(revised_df, updates_df, self.keys)
        return unrevised_df.union(unmatched_df).union(
            candidates_df.join(update_keys_df, is_superseded, "left_anti")
        )

    def _fold_revisions(self) -> None:
        """Compact partitions with many revisions, merging the newest with older layers that are not much larger.

        With this size-tiered strategy, the number of rewrites per row is logarithmic in the partition size.
        """
        folders, revisions_by_period, to_compact = (
            self._version.folders,
            defaultdict(list),
            [],
        )
        for name in self._version.revisions:
            revisions_by_period[folders[name]].append(name)
        for period, revisions in revisions_by_period.items():
            if len(revisions) >= COMPACTION_REVISIONS:
                period_folders = [name for name in folders if folders[name] == period]
                sizes = {
                    name: storage.get_folder_size(
                        self.spark, f"{self.path}/data/{name}"
                    )
                    for name in period_folders
                }
                layers = [
                    [name for name in period_folders if name not in revisions],
                    *([name] for name in revisions),
                ]
                selected = layers.pop() + layers.pop()
                while layers and sum(map(sizes.get, layers[-1])) <= 2 * sum(
                    map(sizes.get, selected)
                ):
                    selected += layers.pop()
                to_compact += selected
        if to_compact:
            retained_folders = {
                name: period
                for name, period in folders.items()
                if name not in to_compact
            }
            self._write(
                self._current(to_compact),
                self.schema,
                retained_folders,
                kind="consolidated",
                keys=self.keys,
            )

    def _slice_column(self) -> Column:
        return F.unix_micros(
            bin_time(self.time_column, self.period / _SLICES_PER_PERIOD)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Cluster rows by time slice to reduce the file count and improve data skipping on time filters.

        Rebalancing splits skewed slices across tasks and coalesces small ones.
        """
        period = F.coalesce(
            self.period_column(),
            F.raise_error(f"a stored row needs a {self.time_column}"),
        )
        return df.withColumns(
            {PERIOD_COLUMN: period, _SLICE_COLUMN: self._slice_column()}
        ).hint("rebalance", _SLICE_COLUMN)

    def _write(
        self,
        df: DataFrame,
        schema: StructType,
        retained_folders: _Folders,
        batch: Batch | None = None,
        kind: str = _PLAIN,
        keys: Sequence[str] = (),
    ) -> int:
        """Write ``df`` to new folders and commit them with ``retained_folders``. With ``keys``, the write is an upsert."""
        if self.holds(batch):
            return 0
        folder = storage.new_run_folder(
            f"{self.path}/data", f"write={kind}-{self.version + 1}"
        )
        write_name = folder.rpartition("/")[2]
        if kind == _PLAIN:
            df = df.withColumn(WRITTEN_COLUMN, F.lit(self.version + 1).cast("long"))
        if self.time_column:
            df = self._arranged(df)
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        with default_settings(df.sparkSession, storage.PARQUET_SETTINGS):
            writer.parquet(
                folder, partitionBy=PERIOD_COLUMN if self.time_column else None
            )
        new_folders = {write_name: None}
        if self.time_column:
            new_folders = {
                f"{write_name}/{name}": int(name.partition("=")[2])
                for name in storage.list_names(self.spark, folder)
            }
        existing_periods = set(retained_folders.values()) if keys else set()
        self._commit(
            schema=schema.jsonValue(),
            folders=retained_folders | new_folders,
            batches=self._version.batches
            | ({batch.writer: batch.number} if batch else {}),
            revisions=[
                *self._version.revisions,
                *(
                    name
                    for name, period in new_folders.items()
                    if period in existing_periods
                ),
            ],
            keys=list(keys or self.keys),
        )
        return observation.get["rows"]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:012}.json"

    def _count_versions(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no costly listing is needed."""

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._version_path(number))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _commit(self, **changes) -> None:
        version = replace(self._version, number=self.version + 1, **changes)
        version = replace(
            version,
            revisions=[name for name in version.revisions if name in version.folders],
        )
        storage.publish_text(
            self.spark, self._version_path(version.number), json.dumps(asdict(version))
        )
        self._version = version


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column's type would change."""
    existing_types = {
        column.name: column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if existing_types.get(column.name, incoming_type) != incoming_type:
            raise TypeError(
                f"column {column.name} is stored as {existing_types[column.name]}, not {incoming_type}"
            )
    return StructType(
        [
            *existing,
            *(
                column
                for column in incoming.toNullable()
                if column.name not in existing_types
            ),
        ]
    )
