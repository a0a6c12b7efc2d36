"""Summary statistics for readings, computed with simple aggregations and column expressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analyses import (
    FACTORY,
    HIGH_THRESHOLD,
    LOCATION,
    LOW_THRESHOLD,
    MEASURE,
    PERCENTILE_BIN,
    WARMUP,
)
from tidewell.functions.numbers import round_half_away
from tidewell.functions.times import HOUR, MINUTE, bin_time, seconds_between, shift
from tidewell.functions.values import parse_double
from tidewell.operators import binning, fleet, selection
from tidewell.operators.interpolate import explode_ticks
from tidewell.plans.common import (
    factory_readings,
    last_two_hours,
    readings,
    recent_still_water,
    still_water,
)
from tidewell.sources.export_store import ExportStore


def _get_recent_time_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    points = recent_still_water(spark, sf_dir)
    return points.groupBy("factory").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


def location_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of each numeric measure per province, region and factory."""
    group_keys = [*LOCATION, "measure_name"]
    return (
        selection.points(readings(spark, sf_dir), group_keys)
        .groupBy(*group_keys)
        .agg(F.avg("value").alias("avg_value"))
    )


def fleet_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single row with the fleet-wide mean still-water output over the last two hours."""
    points = last_two_hours(spark).fleet_points(readings(spark, sf_dir))
    return points.agg(
        F.count("*").alias("value_count"), F.avg("value").alias("fleet_avg_still_water")
    )


def below_fleet_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return factories whose all-time mean still-water output is more than 10% below the fleet mean."""
    comparison = fleet.compare_with_fleet(
        fleet.totals(still_water(spark, sf_dir), FACTORY), ratio=1
    )
    return comparison.filter(F.col("avg") < F.col("fleet_avg") * 0.9).select(
        "factory",
        F.col("avg").alias("avg_still_water"),
        F.col("fleet_avg").alias("fleet_avg_still_water"),
    )


def regional_peak_capacity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each region's peak capacity as the sum of its factories' highest hourly still-water means."""
    group_keys = ["region", "factory"]
    hourly_means = binning.binned_means(
        still_water(spark, sf_dir, "region"), group_keys, HOUR
    )
    factory_peaks = hourly_means.groupBy(*group_keys).agg(F.max("value").alias("best"))
    return factory_peaks.groupBy("region").agg(
        F.count("*").alias("factory_count"), F.sum("best").alias("peak_capacity")
    )


def sources_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact distinct counts of the provinces and factories reporting from each region."""
    locations = readings(spark, sf_dir).select(*LOCATION).distinct()
    return locations.groupBy("region").agg(
        F.count_distinct("province").alias("province_count"),
        F.count_distinct("factory").alias("factory_count"),
    )


def factory_time_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each factory's time grid bounds: its first and last still-water timestamps in the last two hours."""
    return _get_recent_time_bounds(spark, sf_dir)


def warmup_ends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the end of each factory's one-minute warm-up and whether it has reported since."""
    warmup_end = shift("first_time", WARMUP)
    return _get_recent_time_bounds(spark, sf_dir).select(
        "factory",
        warmup_end.alias("warmup_end"),
        (F.col("last_time") > warmup_end).alias("warmed_up"),
    )


def expected_poll_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a one-minute time grid within each factory's time bounds, starting at its first reading."""
    grid = explode_ticks(
        _get_recent_time_bounds(spark, sf_dir),
        F.col("first_time"),
        F.col("last_time"),
        MINUTE,
        "time",
    )
    return grid.select("factory", "time")


def delay_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate p90, p95 and p99 ingestion delay per factory, in seconds."""
    delays = readings(spark, sf_dir).select(
        "factory", seconds_between("time", "arrived_at").alias("value")
    )
    return delays.groupBy("factory").agg(
        F.count("*").alias("value_count"), *binning.percentile_columns()
    )


def exported_row_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single row with the number of stored exports and their total file and row counts."""
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("file_count", "row_count")
    ]
    return (
        ExportStore.open(spark, sf_dir)
        .row_counts()
        .agg(F.count("*").alias("export_count"), *totals)
    )


def reading_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count readings across the fleet in each non-empty 15-second bin."""
    bins = readings(spark, sf_dir).groupBy(
        bin_time("time", PERCENTILE_BIN).alias("binned_timestamp")
    )
    return bins.agg(F.count("*").alias("row_count"))


def display_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round each finite reading to two decimal places for reports and four for calibration sheets."""
    return selection.points(readings(spark, sf_dir), ["reading_id"]).select(
        "reading_id",
        round_half_away("value", 2).alias("two_places"),
        round_half_away("value", 4).alias("four_places"),
    )


def water_per_kilowatt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total water output per kilowatt, the still-water percentage and an idle flag by factory and hour.

    A measure with no readings in the hour is null rather than zero, and the null propagates to derived values.
    """
    measures = (MEASURE, "sparkling_water", "power_kw")
    still, sparkling, power = (
        F.avg(F.when(F.col("measure_name") == measure, F.col("value")))
        for measure in measures
    )
    return (
        selection.points(
            factory_readings(spark, sf_dir), ["factory", "measure_name"], *measures
        )
        .groupBy("factory", bin_time("time", HOUR).alias("hour_start"))
        .agg(
            F.try_divide(still + sparkling, power).alias("water_per_kw"),
            F.try_divide(still * 100, still + sparkling).alias("still_percent"),
            ((power > 0) & (still + sparkling < 1)).alias("idling"),
        )
    )


def output_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count still-water readings below, within and above the 70-75 band per factory, with the mean excess over 75."""
    value = F.col("value")
    band = (
        F.when(value < HIGH_THRESHOLD, "under")
        .when(value > LOW_THRESHOLD, "over")
        .otherwise("inside")
    )
    excess = F.when(value > LOW_THRESHOLD, value - LOW_THRESHOLD)
    return (
        still_water(spark, sf_dir)
        .groupBy("factory", band.alias("band"))
        .agg(F.count("*").alias("value_count"), F.avg(excess).alias("avg_excess"))
    )


def numeric_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast each reading to double regardless of its source type. Non-numeric values become null."""
    double_columns = [
        F.col(name).cast("double")
        for name in ("measure_double", "measure_bigint", "measure_boolean")
    ]
    value = F.coalesce(*double_columns, parse_double(F.col("measure_varchar")))
    return readings(spark, sf_dir).select(
        "reading_id", "measure_name", value.alias("value")
    )


def high_reading_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each factory's high (above 70) and total still-water reading counts as a struct, plus their ratio."""
    counts = F.struct(F.count_if(F.col("value") > HIGH_THRESHOLD), F.count("*"))
    return (
        still_water(spark, sf_dir)
        .groupBy("factory")
        .agg(counts.cast("struct<high:bigint,total:bigint>").alias("counts"))
        .withColumn("high_fraction", F.col("counts.high") / F.col("counts.total"))
    )
