"""Nightly table maintenance, with hourly rollups that are retained after the raw records expire."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.times import EPOCH, HOUR, timestamp_lit
from tidewell.jobs import retention, upsert
from tidewell.jobs.inbox import IncrementalFileSource
from tidewell.jobs.retention import ExpiryReport, Retention
from tidewell.sources import storage
from tidewell.sources.catalog import Database
from tidewell.sources.table import Table


@dataclass(frozen=True)
class ManagedTable:
    """The table ``name`` and its companion tables. ``now`` is floored to the hour so cutoffs never split an hour."""

    database: Database
    name: str

    def run(
        self,
        readings: DataFrame,
        corrections: DataFrame,
        now: datetime,
        sent_until: datetime | None = None,
    ) -> ExpiryReport:
        """Upsert pending readings and then corrections, roll up data past the hot tier, and expire old records.

        Both inputs must be read directly from files. Rows sent after ``sent_until`` are deferred to a later run.
        Every step is idempotent, so an interrupted run can simply be retried.
        """
        table, rejects, now = (
            self._table(),
            self._companion("rejects"),
            _floor_to_hour(now),
        )
        with storage.temporary_stages(table.spark):
            IncrementalFileSource(
                readings, "arrived_at", self._companion("readings_ledger")
            ).drain(
                lambda batch_df, batch_id: upsert.apply_readings(
                    batch_df, table, rejects, batch_id
                ),
                sent_until,
            )
            IncrementalFileSource(
                corrections, "sent_at", self._companion("corrections_ledger")
            ).drain(
                lambda batch_df, batch_id: upsert.apply_corrections(
                    batch_df, table, rejects, batch_id
                ),
                sent_until,
            )
        policy = Retention.of(table, default=Retention())
        table.set_properties(policy.as_properties())
        cold_df = table.read(
            {
                period
                for period in table.periods
                if period <= table.period_at(policy.hot_from(now))
            }
        )
        retention.roll_up(
            cold_df, self._summaries(), now, policy, upsert.expired_before(table)
        )
        return retention.expire(table, now)

    def hourly(self, now: datetime) -> DataFrame:
        """Return hourly statistics with their ``tier``, using raw records for hot hours and rollups for the rest.

        Hours that have become cold since the last run are not rolled up yet, so they also use raw records.
        """
        table = self._table()
        rollups = self._summaries()
        now = _floor_to_hour(now)
        policy = Retention.of(table)
        cutoff = min(policy.hot_from(now), retention.summarised_before(rollups))
        recent_df = retention.compute_hourly_stats(
            table.read_from(cutoff).filter(F.col("time") >= timestamp_lit(cutoff))
        )
        hourly_df = recent_df.unionByName(
            rollups.read().filter(F.col("hour_start") < timestamp_lit(cutoff))
        )
        return hourly_df.withColumn("tier", policy.tier(now, "hour_start"))

    def _table(self) -> Table:
        return self.database.table(self.name, time_column="time")

    def _summaries(self) -> Table:
        return self.database.table(f"{self.name}_history", time_column="hour_start")

    def _companion(self, suffix: str) -> Table:
        return self.database.table(f"{self.name}_{suffix}")


def _floor_to_hour(dt: datetime) -> datetime:
    return dt - (dt - EPOCH) % HOUR
