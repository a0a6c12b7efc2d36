"""Outlier detection against a rolling baseline for each series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewell.functions.times import bin_time, shift
from tidewell.operators.keyed import null_safe_join
from tidewell.sources import storage


def moving_window_outliers(
    points: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    min_count: int,
    min_distance: float,
    deviations: float,
) -> DataFrame:
    """Return points more than both ``min_distance`` and ``deviations`` standard deviations from their baseline mean.

    The baseline is the series' values in ``[time - lookback, time)`` and must contain at least
    ``min_count`` values. Adds ``baseline_count`` and ``baseline_avg``. Identical rows are treated
    as redeliveries and deduplicated, so the input should include an ID column.
    """

    def is_outlier(value_col: str) -> Column:
        threshold = F.greatest(
            F.lit(min_distance), F.col("baseline_stddev") * deviations
        )
        return F.abs(F.col(value_col) - F.col("baseline_avg")) > threshold

    deduplicated_df = points.distinct()
    stats_df = deduplicated_df.groupBy(*keys, "time").agg(
        F.count("*").alias("size"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    # Materialize the small candidate set so Spark knows its size and can use a broadcast join where possible.
    candidates_df = storage.materialize(
        _with_baseline(stats_df, keys, lookback)
        .filter(
            (F.col("baseline_count") >= min_count)
            & (is_outlier("least") | is_outlier("greatest"))
        )
        .select(*keys, "time", "baseline_count", "baseline_avg", "baseline_stddev")
    )
    return (
        null_safe_join(points, candidates_df, ["time", *keys])
        .filter(is_outlier("value"))
        .drop("baseline_stddev")
        .distinct()
    )


def _with_baseline(
    stats_df: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Add baseline statistics using two running sums, since a sliding frame is quadratic in a series' event rate.

    Rows are bucketed into slabs of width ``lookback``, and each row has a copy (``echo``) shifted one
    slab later. A row's baseline combines the earlier rows in its slab with the copies in that slab at
    or after its timestamp.
    """
    window = Window.partitionBy("slab", *keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    df = (
        stats_df.withColumn("echo", F.explode(F.lit([False, True])))
        .withColumn(
            "time",
            F.when(F.col("echo"), shift("time", lookback)).otherwise(F.col("time")),
        )
        .withColumn("slab", bin_time("time", lookback))
    )
    df = _with_running_moments(
        df, "older", F.col("echo"), window.orderBy(F.desc("time"), F.desc("echo"))
    )
    df = _with_running_moments(
        df.filter(~F.col("echo")), "newer", F.lit(True), window.orderBy("time")
    )
    older, newer = F.col("older"), F.col("newer")
    count = older["size"] + newer["size"]
    older_weight = F.try_divide(older["size"], count)
    mean_diff = older["mean"] - newer["mean"]
    sum_squares = (
        older["squares"]
        + newer["squares"]
        + older_weight * newer["size"] * mean_diff * mean_diff
    )
    return df.withColumns(
        {
            "baseline_count": count,
            "baseline_avg": newer["mean"] + mean_diff * older_weight,
            "baseline_stddev": F.sqrt(F.try_divide(sum_squares, count)),
        }
    )


def _with_running_moments(
    df: DataFrame, output_col: str, condition: Column, window: WindowSpec
) -> DataFrame:
    """Add the count, mean and sum of squared deviations over the preceding rows that satisfy ``condition``.

    Sums are centred on the first matching row's mean, for numerical stability at any magnitude.
    """
    centre = F.coalesce(
        F.first(F.when(condition, F.col("mean")), ignorenulls=True).over(window), "mean"
    )
    offset = F.col("mean") - F.col("centre")
    count, total, sum_squares = (
        F.sum(F.when(condition, F.col("size") * term)).over(window)
        for term in (F.lit(1), offset, F.col("variance") + offset * offset)
    )
    moments = F.struct(
        F.zeroifnull("_size").alias("size"),
        F.zeroifnull(F.col("centre") + F.col("_total") / F.col("_size")).alias("mean"),
        F.greatest(
            F.lit(0.0),
            F.col("_squares") - F.col("_total") * F.col("_total") / F.col("_size"),
        ).alias("squares"),
    )
    return (
        df.withColumn("centre", centre)
        .withColumns({"_size": count, "_total": total, "_squares": sum_squares})
        .select(*df.columns, moments.alias(output_col))
    )
