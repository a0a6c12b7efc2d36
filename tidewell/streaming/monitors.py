"""Streaming jobs that maintain analyses of the readings incrementally. Late rows update stored results."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell import analyses
from tidewell.analyses import FACTORY, LOCATION
from tidewell.functions.numbers import round_half_away
from tidewell.functions.times import EPOCH, HOUR, MINUTE, bin_time, to_micros, shift
from tidewell.operators import binning, fleet, selection, timelines
from tidewell.operators.interpolate import carry_forward
from tidewell.operators.keyed import split_by_keys
from tidewell.session import run_concurrently
from tidewell.sources import storage
from tidewell.sources.table import ADDED_COLUMN, Batch
from tidewell.streaming.job import DeduplicatingStreamJob, StreamJob

_TOTAL_COLUMNS = ("total", "value_count")


def _select_points(readings_df: DataFrame, measure: str, *columns: str) -> DataFrame:
    return selection.points(
        readings_df.filter(F.col("factory").isNotNull()), columns or FACTORY, measure
    )


def _get_min_timestamp(df: DataFrame, time_column: str) -> datetime | None:
    min_micros = df.agg(F.unix_micros(F.min(time_column))).first()[0]
    return None if min_micros is None else EPOCH + timedelta(microseconds=min_micros)


@dataclass
class BinnedAverages(DeduplicatingStreamJob):
    """Maintains each factory's mean per bin. Readings are deduplicated, and late ones go to a separate table.

    A row is late if it arrives more than ``max_delay`` after its event time, so lateness does not depend
    on micro-batch boundaries.
    """

    measure: str = analyses.MEASURE
    width: timedelta = analyses.MEAN_BIN
    max_delay: timedelta = 10 * MINUTE

    def open_tables(self) -> None:
        super().open_tables()
        self.bins = self.table("bins", "binned_timestamp")
        self.late = self.table("late")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _select_points(
            stream_df, self.measure, "factory", "reading_id", "arrived_at"
        )

    def store_new(self, batch_df: DataFrame, batch: Batch) -> None:
        is_late = F.col("arrived_at") > shift("time", self.max_delay)
        run_concurrently(
            self.spark,
            lambda: self.late.append(batch_df.filter(is_late), batch),
            lambda: self._add_to_bins(
                binning.with_bin(batch_df.filter(~is_late), self.width), batch
            ),
        )

    def result(self) -> DataFrame:
        mean = round_half_away(fleet.source_mean()).alias(f"avg_{self.measure}")
        return self.bins.read().select(
            "factory", "binned_timestamp", "value_count", mean
        )

    def _add_to_bins(self, points_df: DataFrame, batch: Batch) -> None:
        keys = ["binned_timestamp", "factory"]
        totals_df = fleet.totals(points_df, keys)
        if self.bins.exists:
            existing_df = self.bins.read_around(points_df).select(
                *keys, F.struct(*_TOTAL_COLUMNS).alias("held")
            )
            sums = {
                name: F.col(name) + F.zeroifnull(F.col("held")[name])
                for name in _TOTAL_COLUMNS
            }
            totals_df = (
                totals_df.join(existing_df, keys, "left").withColumns(sums).drop("held")
            )
        self.bins.revise(totals_df, keys, batch)


@dataclass
class BinnedPercentiles(StreamJob):
    """Maintains each factory's mean and percentiles per bin. The state is one mergeable sketch per bin."""

    measure: str = analyses.MEASURE
    width: timedelta = analyses.PERCENTILE_BIN

    def open_tables(self) -> None:
        self.bins = self.live_table("bins", LOCATION, "binned_timestamp")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        points_df = binning.with_bin(
            _select_points(stream_df, self.measure, *LOCATION), self.width
        )
        stats_df = binning.value_stats(points_df, ["binned_timestamp", *LOCATION])
        return stats_df.select(
            *LOCATION,
            "binned_timestamp",
            *analyses.rounded_stats(self.measure),
            "value_count",
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.bins.upsert(batch_df, batch)

    def result(self) -> DataFrame:
        return self.bins.read()


@dataclass
class AboveFleet(StreamJob):
    """Tracks the factories whose mean exceeds ``ratio`` times the fleet mean in each sliding window.

    Any new row changes the fleet mean, so each affected partition is recomputed.
    """

    measure: str = analyses.MEASURE
    length: timedelta = analyses.LOOKBACK
    slide: timedelta = HOUR / 2
    ratio: float = analyses.FLEET_RATIO

    def open_tables(self) -> None:
        self.totals = self.live_table("totals", FACTORY, "window_start")
        self.above = self.table("above", "window_start")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        window = F.window(
            "time",
            f"{to_micros(self.length)} microseconds",
            f"{to_micros(self.slide)} microseconds",
        )
        totals_df = fleet.totals(
            _select_points(stream_df, self.measure), [window, "factory"]
        )
        return totals_df.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.totals.upsert(batch_df, batch)
        periods = self.above.periods_of(self.totals.written_by(batch))
        comparison_df = fleet.compare_with_fleet(
            self.totals.read(periods), self.ratio, within=["window_start"]
        )
        renames = {
            "avg": f"avg_{self.measure}",
            "fleet_avg": f"fleet_avg_{self.measure}",
        }
        above_df = (
            comparison_df.filter("above")
            .select("window_start", "factory", *renames)
            .withColumnsRenamed(renames)
        )
        self.above.overwrite(above_df, periods, batch)

    def result(self) -> DataFrame:
        return self.above.read()


@dataclass
class RegularFeed(StreamJob):
    """Forward-fills each factory's latest value onto a regular time grid, for up to ``max_age``.

    Each batch yields its latest observation per grid time. This replaces an older stored observation, or is aggregated
    with it if their timestamps match. The feed table stores a sum and a count, so no other state is needed.
    """

    output_mode = "append"

    measure: str = analyses.MEASURE
    step: timedelta = analyses.GAPFILL_STEP
    max_age: timedelta = 2 * MINUTE

    def open_tables(self) -> None:
        self.feed = self.table("feed", "time")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _select_points(stream_df, self.measure)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        keys = ["time", "factory"]
        observations_df = fleet.totals(batch_df, keys).select(
            *keys, F.struct(*_TOTAL_COLUMNS).alias("value")
        )
        updates_df = carry_forward(
            observations_df, FACTORY, self.step, self.max_age
        ).select(*keys, "observed_at", "value.*")
        if self.feed.exists:
            updates_df = self._against_feed(storage.materialize(updates_df), keys)
        self.feed.revise(updates_df, keys, batch)

    def result(self) -> DataFrame:
        return self.feed.read().select(
            "factory", "time", fleet.source_mean().alias(self.measure), "observed_at"
        )

    def _against_feed(self, updates_df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the updates that change the feed. Only (time bucket, factory) pairs that may be on both sides are joined."""
        time_bucket = bin_time("time", max(self.max_age, self.step)).alias("stretch")
        bucket_keys = ["stretch", "factory"]
        existing_df = self.feed.read_around(updates_df).select(
            *keys, F.struct("observed_at", *_TOTAL_COLUMNS).alias("held"), time_bucket
        )
        updates_df = updates_df.select("*", time_bucket)
        existing_df = storage.materialize(
            split_by_keys(existing_df, updates_df, bucket_keys)[0]
        )
        candidates_df, unmatched_df = split_by_keys(
            updates_df, existing_df, bucket_keys
        )
        joined_df = candidates_df.join(
            existing_df.drop("stretch"), keys, "left"
        ).unionByName(unmatched_df, allowMissingColumns=True)

        incoming_ts = F.col("observed_at")
        existing_ts = F.col("held.observed_at")
        sums = {
            name: F.col(name)
            + F.when(incoming_ts == existing_ts, F.col("held")[name]).otherwise(0)
            for name in _TOTAL_COLUMNS
        }
        latest_df = joined_df.filter(
            existing_ts.isNull() | (incoming_ts >= existing_ts)
        )
        return latest_df.withColumns({**sums, ADDED_COLUMN: existing_ts.isNull()}).drop(
            "held", "stretch"
        )


@dataclass
class ThresholdAlerts(StreamJob):
    """Raises an alert when a factory's bin mean exceeds ``threshold``, and clears it when the mean recovers.

    An alert depends on a bin and its predecessor, so a late row can add or retract two alerts. Each batch recomputes
    only the hours in which a factory's bins changed, plus the next bin after each. The bins adjacent to those hours
    are looked up in a small table of each hour's first and last bin.
    """

    measure: str = analyses.MEASURE
    width: timedelta = analyses.MEAN_BIN
    threshold: float = analyses.HIGH_THRESHOLD

    def open_tables(self) -> None:
        self.bins = self.live_table("bins", FACTORY, "time")
        self.ends = self.live_table("ends", FACTORY, "slab")
        self.alerts = self.live_table("alerts", FACTORY, "time")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        points_df = binning.with_bin(
            _select_points(stream_df, self.measure), self.width, "time"
        )
        means_df = binning.mean_per_timestamp(points_df, FACTORY)
        return means_df.withColumn("value", round_half_away("value"))

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.bins.upsert(batch_df, batch)
        series_df = storage.materialize(self._changed_slabs(batch))
        is_recomputed = F.col("time") >= F.col("slab")
        alerts_df = (
            timelines.find_threshold_crossings(
                series_df, ["factory", "slab"], self.threshold
            )
            .filter(is_recomputed)
            .drop("slab")
        )
        stale_df = None
        if self.alerts.exists:
            stale_df = self.alerts.read_around(series_df).join(
                series_df.filter(is_recomputed), ["factory", "time"], "left_semi"
            )
        self.alerts.upsert(alerts_df, batch, replacing=stale_df)

    def result(self) -> DataFrame:
        mean = F.col("value").alias(f"avg_{self.measure}")
        return self.alerts.read().select(
            "factory", F.col("time").alias("binned_timestamp"), "alert", mean
        )

    def _changed_slabs(self, batch: Batch) -> DataFrame:
        """Return the bins of each factory and time bucket (``slab``) the batch changed, plus the previous and next bin."""
        bucket_width = timedelta(
            microseconds=math.gcd(to_micros(HOUR), to_micros(self.period))
        )
        time_bucket = bin_time("time", bucket_width).alias("slab")
        bucket_keys = ["factory", "slab"]
        point = F.struct("time", "value")
        changed_bins_df = self.bins.written_by(batch)
        changed_buckets_df = changed_bins_df.select("factory", time_bucket).distinct()
        bins_df = storage.materialize(
            self.bins.read_around(changed_bins_df)
            .select("*", time_bucket)
            .join(changed_buckets_df, bucket_keys, "left_semi")
        )
        self.ends.upsert(
            bins_df.groupBy(*bucket_keys).agg(
                F.min(point).alias("first"), F.max(point).alias("last")
            ),
            batch,
        )

        window = Window.partitionBy("factory").orderBy("slab")
        adjacent_bins = F.array(
            F.lag("last").over(window), F.lead("first").over(window)
        ).alias("beside")
        adjacent_df = (
            self.ends.read()
            .select(*bucket_keys, adjacent_bins)
            .join(changed_buckets_df, bucket_keys, "left_semi")
        )
        return bins_df.unionByName(
            adjacent_df.select(*bucket_keys, F.inline(F.array_compact("beside")))
        )


@dataclass
class ReportingSessions(StreamJob):
    """Sessionizes each factory's readings, starting a new session after any gap longer than ``silence``.

    Each batch is reduced to partial sessions and merged with the stored sessions it could affect, so a
    late row can extend a session or merge two.
    """

    output_mode = "append"

    silence: timedelta = 5 * MINUTE

    def open_tables(self) -> None:
        self.sessions = self.live_table("sessions", FACTORY, "session_end")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("factory").isNotNull()).select("factory", "time")

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        partial_sessions_df = timelines.build_partial_sessions(
            batch_df, FACTORY, self.silence
        )
        if not self.sessions.exists:
            self.sessions.upsert(
                timelines.merge_sessions(partial_sessions_df, FACTORY, self.silence),
                batch,
            )
        elif min_time := _get_min_timestamp(batch_df, "time"):
            cutoffs_df = batch_df.groupBy("factory").agg(
                shift(F.min("time"), -self.silence).alias("since")
            )
            existing_df = self.sessions.read_from(min_time - self.silence).join(
                cutoffs_df, "factory"
            )
            affected_df = existing_df.filter(
                F.col("session_end") >= F.col("since")
            ).drop("since")
            merged_df = timelines.merge_sessions(
                affected_df.unionByName(partial_sessions_df), FACTORY, self.silence
            )
            self.sessions.upsert(merged_df, batch, replacing=affected_df)

    def result(self) -> DataFrame:
        return self.sessions.read()
