"""Approximate percentiles and distinct counts using bounded-size sketches.

Sketches are built map-side, so only sketches are shuffled, regardless of group count or skew.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.times import bin_time
from tidewell.operators.binning import PERCENTILES, percentile_columns
from tidewell.operators.fleet import level_name


def percentiles_by_level(
    points: DataFrame, keys: Sequence[str], levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``value_count`` and percentiles per key at multiple aggregation levels in one scan.

    ``levels`` maps level names to progressively longer dimension lists. Rank error is within about 0.01%.
    """
    finest_dims = max(levels.values(), key=len)
    return points.groupingSets(
        [[*keys, *dimensions] for dimensions in levels.values()], *keys, *finest_dims
    ).agg(
        level_name(levels).alias("level"),
        F.count("*").alias("value_count"),
        *percentile_columns(),
    )


def build_quantile_summaries(
    points: DataFrame, keys: Sequence[Column | str], sketch_size: int = 800
) -> DataFrame:
    """Build a mergeable summary per group with the exact count, min and max, and a KLL sketch of the values.

    The default ``sketch_size`` uses about 20 kB and keeps rank error within about 0.35%.
    """
    return points.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
    )


def percentiles_from_summaries(
    summaries: DataFrame,
    keys: Sequence[Column | str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Merge the output of ``build_quantile_summaries`` into coarser groups and estimate their percentiles."""
    merged_sketch = F.kll_merge_agg_double("sketch")
    return summaries.groupBy(*keys).agg(
        F.sum("value_count").alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *[
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(pct / 100)).alias(
                f"p{pct}"
            )
            for pct in percentiles
        ],
    )


def estimate_active_sources(
    df: DataFrame, keys: Sequence[str], source_col: str, grains: Mapping[str, timedelta]
) -> DataFrame:
    """Compute ``row_count`` and the approximate number of ``active`` sources per key, ``grain`` and ``period_start``.

    HyperLogLog sketches are built at the finest grain and merged for coarser grains, which must be
    multiples of it. The standard error is under 1%.
    """
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), bin_time("time", width).alias("period_start")
        )
        for grain, width in grains.items()
    ]
    # Hash the source name first so that empty strings are counted too.
    sketch = F.hll_sketch_agg(F.xxhash64(source_col), 14)
    return (
        df.filter(F.col(source_col).isNotNull())
        .groupBy(bin_time("time", min(grains.values())).alias("time"), *keys)
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*keys, "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active"),
        )
    )
