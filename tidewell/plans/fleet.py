"""Fleet-wide reports: summaries, rankings and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analyses import FACTORY, FLEET_RATIO, LOOKBACK
from tidewell.functions.numbers import finite_or_null
from tidewell.functions.times import HOUR, MINUTE, ago, bin_time
from tidewell.functions.values import MEASURE_COLUMNS
from tidewell.operators import binning, fleet, interpolate, selection
from tidewell.plans.common import now, readings, still_water


def fleet_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row count, distinct factory count, counts by value type and fleet mean for each measure."""
    return (
        readings(spark, sf_dir)
        .groupBy("measure_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("factory").alias("factory_count"),
            *[
                F.count(name).alias(f"{value_type.lower()}_count")
                for value_type, name in MEASURE_COLUMNS.items()
            ],
            F.avg(finite_or_null("measure_double")).alias("fleet_avg"),
        )
    )


def series_time_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' first and last timestamps, and flag series with no data in the last two hours."""
    return (
        readings(spark, sf_dir)
        .groupBy("factory", "measure_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .withColumn("silent", F.col("last_time") <= ago(LOOKBACK, now(spark)))
    )


def fleet_total_on_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum output per region on a one-minute grid, forward-filling each factory's value for up to 5 minutes."""
    keys = ["region", "factory"]
    points = binning.mean_per_timestamp(still_water(spark, sf_dir, "region"), keys)
    return (
        interpolate.carry_forward(points, keys, MINUTE, max_age=5 * MINUTE)
        .groupBy("region", "time")
        .agg(
            F.count("*").alias("factory_count"),
            F.sum("value").alias("total_still_water"),
        )
    )


def above_fleet_per_bin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each factory's 5-minute bins over 10% above the fleet mean, to distinguish sustained output from spikes."""
    return fleet.streaks_above_fleet(
        still_water(spark, sf_dir), FACTORY, 5 * MINUTE, FLEET_RATIO
    )


def top_factories_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three factories by mean still water for each region and hour."""
    points = still_water(spark, sf_dir, "region").withColumn(
        "hour_start", bin_time("time", HOUR)
    )
    top_factories = fleet.top_sources_by_mean(
        points, ["region", "hour_start"], "factory", 3
    )
    return top_factories.withColumnsRenamed(
        {"avg": "avg_still_water", "fleet_avg": "region_avg_still_water"}
    )


def geography_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly statistics for every numeric measure at the fleet, region, province and factory levels."""
    hierarchy = ["region", "province", "factory"]
    points = selection.points(readings(spark, sf_dir), ["measure_name", *hierarchy])
    hourly = points.withColumn("hour_start", bin_time("time", HOUR))
    return fleet.hierarchy_rollup(hourly, ["measure_name", "hour_start"], hierarchy)
