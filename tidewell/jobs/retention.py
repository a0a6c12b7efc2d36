"""Table retention: storage tiers, expiry, hourly rollups and archiving."""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.names import column
from tidewell.functions.numbers import finite_or_null
from tidewell.functions.times import DAY, HOUR, bin_time, timestamp_lit, parse_moment
from tidewell.jobs.inbox import IncrementalFileSource
from tidewell.jobs.upsert import (
    EXPIRED_BEFORE_PROPERTY,
    apply_corrections,
    expired_before,
)
from tidewell.operators.keyed import first_per_key
from tidewell.sources import storage
from tidewell.sources.exports import Export, export
from tidewell.sources.table import Batch, Table

log = logging.getLogger(__name__)

_ARCHIVE_WRITER_ID = "archive"
_SUMMARISED_BEFORE_PROPERTY = "summarised_before"


@dataclass(frozen=True)
class Retention:
    """How long a row stays hot and how long it is retained, from its event time. Both limits are inclusive."""

    hot_hours: int = 24
    cold_days: int = 7

    def __post_init__(self):
        if not 0 < self.hot_hours <= 24 * self.cold_days:
            raise ValueError(
                "the hot period must be positive and no longer than the cold one"
            )

    @classmethod
    def of(cls, table: Table, default: "Retention | None" = None) -> "Retention":
        """Load the policy from the table properties, falling back to ``default``. Raise if neither is set."""
        if "retention" in table.properties:
            return cls(**table.properties["retention"])
        if default is None:
            raise ValueError(f"the table at {table.path} has no retention periods")
        return default

    def as_properties(self) -> dict:
        """Return the retention policy as table properties."""
        return {"retention": asdict(self)}

    def hot_from(self, now: datetime) -> datetime:
        """Return the earliest timestamp in the hot tier."""
        return now - self.hot_hours * HOUR

    def kept_from(self, now: datetime) -> datetime:
        """Return the earliest timestamp that has not expired."""
        return now - self.cold_days * DAY

    def tier(self, now: datetime, time_col: str = "time") -> Column:
        """Classify each row as 'hot', 'cold' or 'expired'. Future timestamps are hot."""
        return (
            F.when(F.col(time_col) >= timestamp_lit(self.hot_from(now)), "hot")
            .when(F.col(time_col) >= timestamp_lit(self.kept_from(now)), "cold")
            .otherwise("expired")
        )


@dataclass(frozen=True)
class ExpiryReport:
    """Row counts per tier at the start of a retention job, and the folders it could not delete.

    The table no longer references those folders, but an earlier run wrote them, so their owner must delete them.
    """

    hot: int = 0
    cold: int = 0
    expired: int = 0
    not_freed: tuple[str, ...] = ()


def expire(table: Table, now: datetime) -> ExpiryReport:
    """Delete rows older than the table's retention period. Later writes to the expired time range are rejected."""
    retention = Retention.of(table)
    report = ExpiryReport(
        **dict(table.read().groupBy(retention.tier(now)).count().collect())
    )
    _advance_expiry_cutoff(table, retention.kept_from(now))
    if report.expired:
        _delete_before(table, retention.kept_from(now))
    report = replace(report, not_freed=tuple(table.reclaim()))
    log.info("retention of %s: %s", table.path, report)
    return report


def _advance_expiry_cutoff(table: Table, cutoff: datetime) -> None:
    current_cutoff = expired_before(table)
    if current_cutoff is None or current_cutoff < cutoff:
        table.set_properties({EXPIRED_BEFORE_PROPERTY: cutoff.isoformat()})


def _partitions_up_to(table: Table, cutoff: datetime) -> set[int]:
    if table.time_column != "time":
        raise ValueError(f"the table at {table.path} is not partitioned by time")
    return {
        partition for partition in table.periods if partition <= table.period_at(cutoff)
    }


def _delete_before(table: Table, cutoff: datetime, batch: Batch | None = None) -> None:
    """Rewrite the partition containing the cutoff and drop older partitions without reading them."""
    retained_df = table.read({table.period_at(cutoff)}).filter(
        F.col("time") >= timestamp_lit(cutoff)
    )
    table.overwrite(retained_df, _partitions_up_to(table, cutoff), batch)


def compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute the row count and the count, mean, min and max of finite values per hour, factory and measure."""
    value = finite_or_null("measure_double")
    return readings.groupBy(
        bin_time("time", HOUR).alias("hour_start"), "factory", "measure_name"
    ).agg(
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def roll_up(
    readings: DataFrame,
    history: Table,
    now: datetime,
    retention: Retention,
    expiry_cutoff: datetime | None = None,
) -> DataFrame:
    """Merge hourly aggregates of rows that are no longer hot into ``history``, and return it with a tier column.

    New aggregates overwrite stored ones for the same hour. Hours starting before ``expiry_cutoff`` may have lost
    readings to expiry, so for those hours a stored aggregate is kept if it covers more rows.
    """

    def merge_hourly_stats(df: DataFrame) -> DataFrame:
        is_new = F.col("is_new").eqNullSafe(True)
        is_complete = (
            F.col("hour_start") >= timestamp_lit(expiry_cutoff)
            if expiry_cutoff
            else F.lit(True)
        )
        replaced_hours = df.filter(is_new & is_complete).select("hour_start").distinct()
        candidates = df.filter(is_new).unionByName(
            df.filter(~is_new).join(replaced_hours, "hour_start", "left_anti")
        )
        keys = ["hour_start", "factory", "measure_name"]
        return first_per_key(
            candidates, keys, [F.desc("row_count"), F.desc("is_new")]
        ).drop("is_new")

    hot_cutoff = retention.hot_from(now)
    hourly_stats = compute_hourly_stats(
        readings.filter(F.col("time") < timestamp_lit(hot_cutoff))
    )
    history.merge(hourly_stats.withColumn("is_new", F.lit(True)), merge_hourly_stats)
    history.set_properties({_SUMMARISED_BEFORE_PROPERTY: hot_cutoff.isoformat()})
    return history.read().withColumn("tier", retention.tier(now, "hour_start"))


def summarised_before(history: Table) -> datetime:
    """Return the exclusive cutoff timestamp of the last ``roll_up``."""
    return parse_moment(history.properties[_SUMMARISED_BEFORE_PROPERTY])


def archive_expired(table: Table, archive_path: str, now: datetime) -> int:
    """Export expired rows to ``archive_path``, verify the export, then delete them from the table.

    Returns the number of rows archived. The delete commits the export's batch number to the table. If the job fails
    before that, the retry reuses the batch number and supersedes the first export, so no rows are duplicated.
    """
    cutoff = Retention.of(table).kept_from(now)
    expired_df = table.read(_partitions_up_to(table, cutoff)).filter(
        F.col("time") < timestamp_lit(cutoff)
    )
    expected = _fingerprint(expired_df)
    if not expected["row_count"]:
        return 0
    batch = Batch(_ARCHIVE_WRITER_ID, table.last_batch(_ARCHIVE_WRITER_ID) + 1)
    exported = export(expired_df, _archive_prefix(archive_path, batch.number))
    if _fingerprint(exported.read()) != expected:
        raise OSError(
            f"the archive in {exported.folder} does not read back complete; nothing was removed"
        )
    _advance_expiry_cutoff(table, cutoff)
    _delete_before(table, cutoff, batch)
    table.reclaim()
    log.info(
        "archived %d rows of %s in %s", exported.row_count, table.path, exported.folder
    )
    return exported.row_count


def read_archive(table: Table, archive_path: str) -> DataFrame:
    """Read all rows that ``archive_expired`` has moved out of the table."""
    batch_numbers = range(table.last_batch(_ARCHIVE_WRITER_ID) + 1)
    parts = (
        Export.latest(table.spark, _archive_prefix(archive_path, number)).read()
        for number in batch_numbers
    )
    empty_df = storage.create_empty_df(table.spark, table.schema)
    return reduce(
        lambda acc, part: acc.unionByName(part, allowMissingColumns=True),
        parts,
        empty_df,
    )


def run_nightly_maintenance(
    corrections: DataFrame,
    table: Table,
    rejects: Table,
    checkpoint: Table,
    archive_path: str,
    now: datetime,
) -> int:
    """Merge corrections not yet recorded in ``checkpoint``, then archive and delete expired rows.

    The corrections must be read directly from files. Returns the number of rows archived.
    """
    IncrementalFileSource(corrections, "sent_at", checkpoint).drain(
        lambda df, batch: apply_corrections(df, table, rejects, batch)
    )
    return archive_expired(table, archive_path, now)


def _archive_prefix(archive_path: str, batch_number: int) -> str:
    return f"{archive_path}/part-{batch_number:06}"


def _fingerprint(df: DataFrame) -> dict:
    """Return the row count and an order-independent checksum."""
    checksum = F.sum(F.xxhash64(*map(column, df.columns)).cast("decimal(38,0)"))
    return (
        df.agg(F.count("*").alias("row_count"), checksum.alias("checksum"))
        .first()
        .asDict()
    )
