"""Compare each source with its fleet.

Readings are pre-aggregated to a sum and a count per source. Fleet statistics are derived from those,
so they are means over all readings, not means of means, and the table is scanned once.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numbers import round_half_away
from tidewell.functions.times import bin_time
from tidewell.operators.keyed import null_safe_join, top_per_key
from tidewell.operators.timelines import run_id


def totals(points: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Compute the ``total`` and ``value_count`` of each group."""
    return points.groupBy(*keys).agg(
        F.sum("value").alias("total"), F.count("*").alias("value_count")
    )


def source_mean() -> Column:
    """Return the mean for a single row of ``totals``."""
    return F.col("total") / F.col("value_count")


def pooled_mean() -> Column:
    """Aggregate rows of ``totals`` into the mean of all underlying values."""
    return F.sum("total") / F.sum("value_count")


def compare_with_fleet(
    totals_df: DataFrame, ratio: float, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``avg``, ``fleet_avg`` and an ``above`` flag that is true when ``avg > fleet_avg * ratio``.

    The fleet average is computed over all rows of ``totals_df``, or per group of the ``within`` columns if given.
    """
    if within:
        fleet_avg_df = totals_df.groupBy(*within).agg(pooled_mean().alias("fleet_avg"))
        comparison_df = null_safe_join(totals_df, fleet_avg_df, within)
    else:
        comparison_df = totals_df.withColumn(
            "fleet_avg", totals_df.agg(pooled_mean()).scalar()
        )
    return comparison_df.withColumns(
        {"avg": source_mean(), "above": source_mean() > F.col("fleet_avg") * ratio}
    )


def streaks_above_fleet(
    points: DataFrame, keys: Sequence[str], bin_width: timedelta, ratio: float
) -> DataFrame:
    """Compute each source's ``bins_reported``, ``bins_above`` the per-bin fleet threshold and their ``longest_run``."""
    binned_df = totals(points, [*keys, bin_time("time", bin_width).alias("time")])
    above_run_length = F.when(F.col("above"), F.col("length")).otherwise(0)
    return (
        compare_with_fleet(binned_df, ratio, within=["time"])
        .repartition(*keys)
        .withColumn("run", run_id([*keys, "above"], bin_width))
        .groupBy(*keys, "above", "run")
        .agg(F.count("*").alias("length"))
        .groupBy(*keys)
        .agg(
            F.sum("length").alias("bins_reported"),
            F.sum(above_run_length).alias("bins_above"),
            F.max(above_run_length).alias("longest_run"),
        )
    )


def top_sources_by_mean(
    points: DataFrame, within: Sequence[str], source_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` sources with the highest ``avg`` per group, with their rank (``place``) and ``fleet_avg``.

    Means are compared at six decimal places, so ties are broken by ascending name rather than floating-point error.
    """
    totals_df = totals(points, [*within, source_col])
    top_df = top_per_key(
        totals_df,
        within,
        [round_half_away(source_mean(), 6).desc(), source_col],
        top_n,
        "place",
    )
    fleet_avg_df = totals_df.groupBy(*within).agg(pooled_mean().alias("fleet_avg"))
    return null_safe_join(top_df, fleet_avg_df, within).select(
        *within, "place", source_col, source_mean().alias("avg"), "fleet_avg"
    )


def level_name(levels: Mapping[str, Sequence[str]]) -> Column:
    """Return each row's level name in a ``groupingSets`` aggregation over progressively longer dimension lists."""
    all_dimensions = max(levels.values(), key=len)
    depth = len(all_dimensions) - sum(F.grouping(name) for name in all_dimensions)
    return F.coalesce(
        *[
            F.when(depth == len(dimensions), level)
            for level, dimensions in levels.items()
        ]
    )


def hierarchy_rollup(
    points: DataFrame, keys: Sequence[str], hierarchy: Sequence[str]
) -> DataFrame:
    """Roll up statistics per key at ``level`` 'fleet' and each level of ``hierarchy``, which ends with the source."""
    source_col = hierarchy[-1]
    levels = {
        "fleet": [],
        **{name: hierarchy[: depth + 1] for depth, name in enumerate(hierarchy)},
    }
    source_stats_df = points.groupBy(*keys, *hierarchy).agg(
        F.sum("value").alias("total"),
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    statistics = {
        "value_count": F.sum("value_count"),
        f"{source_col}_count": F.count_distinct("_source"),
        "avg_value": pooled_mean(),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
    }
    return (
        source_stats_df.withColumn("_source", F.col(source_col))
        .groupingSets(
            [[*keys, *dimensions] for dimensions in levels.values()], *keys, *hierarchy
        )
        .agg(
            level_name(levels).alias("level"),
            *[value.alias(name) for name, value in statistics.items()],
        )
        .select(*keys, "level", *hierarchy, *statistics)
    )
