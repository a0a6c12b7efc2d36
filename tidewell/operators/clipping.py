"""Sigma clipping: compute a robust mean by iteratively removing outliers.

A naive implementation rescans all values on every pass. Here they are pre-aggregated into narrow
histogram cells with exact moments, and all passes run on the cells. Only cells that straddle a clipping
threshold are ambiguous; further scans subdivide those until none remain. The result is exact and
typically takes two to four scans, regardless of the number of passes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.functions.numbers import TOLERANCE
from tidewell.operators.keyed import null_safe_join
from tidewell.session import register_pickle_by_value
from tidewell.sources import storage

register_pickle_by_value(__name__)

_BANDS_PER_DOUBLING = 256
_SPLIT_FACTOR = 4096
_CLIP_RESULT_SCHEMA = "in_doubt boolean, kept boolean, passes int, clipped_avg double, clipped_stddev double"


def clipped_means(
    points: DataFrame, keys: Sequence[str], n_sigma: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Compute the mean and standard deviation per key, iteratively dropping values with a z-score beyond ``n_sigma``.

    ``passes`` counts the passes that dropped at least one value, up to ``max_passes``.
    """
    if n_sigma < 1:
        raise ValueError(
            "clipping at under one standard deviation could drop every value"
        )
    # The number of logarithmic bands is bounded by the range of a double.
    magnitude = F.floor(F.log2(F.abs("value")) * _BANDS_PER_DOUBLING)
    values_df = points.select(
        *keys, "value", (magnitude * 2 + (F.col("value") < 0).cast("int")).alias("band")
    )
    cells_df = _aggregate_band_moments(values_df, keys)
    schema = StructType(
        [*cells_df.schema.toNullable(), *StructType.fromDDL(_CLIP_RESULT_SCHEMA)]
    )

    def clip_group(group: pa.Table) -> pa.Table:
        return _sigma_clip_cells(group, n_sigma, max_passes)

    while True:
        classified_df = storage.materialize(
            cells_df.groupBy(*keys).applyInArrow(clip_group, schema)
        )
        ambiguous_df = classified_df.filter("in_doubt").select(
            *keys, "band", F.struct("low", "high").alias("cell")
        )
        if ambiguous_df.isEmpty():
            break
        low, high = F.col("cell.low"), F.col("cell.high")
        matched_df = null_safe_join(values_df, ambiguous_df, [*keys, "band"]).filter(
            F.col("value").between(low, high)
        )
        refined_df = _aggregate_band_moments(
            matched_df,
            keys,
            F.col("cell"),
            F.floor((F.col("value") - low) / (high - low) * _SPLIT_FACTOR),
        )
        cells_df = (
            classified_df.filter(~F.col("in_doubt"))
            .select(*refined_df.columns)
            .unionByName(refined_df)
        )

    def count_values(is_kept: bool) -> Column:
        return F.sum(F.when(F.col("kept") == is_kept, F.col("size")).otherwise(0))

    return classified_df.groupBy(*keys).agg(
        F.max("passes").alias("passes"),
        count_values(True).alias("kept_count"),
        count_values(False).alias("dropped_count"),
        F.max("clipped_avg").alias("clipped_avg"),
        F.max("clipped_stddev").alias("clipped_stddev"),
    )


def _aggregate_band_moments(
    values_df: DataFrame, keys: Sequence[str], *extra_keys: Column
) -> DataFrame:
    aggregates = {
        "low": F.min,
        "high": F.max,
        "size": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
    }
    return (
        values_df.groupBy(*keys, "band", *extra_keys)
        .agg(*[agg_func("value").alias(name) for name, agg_func in aggregates.items()])
        .select(*keys, "band", *aggregates)
    )


def _sigma_clip_cells(cells: pa.Table, n_sigma: float, max_passes: int) -> pa.Table:
    """Sigma-clip one key's cells. A cell that straddles a threshold is provisionally classified by its mean."""
    low, high, size, mean, variance = (
        cells[name].to_numpy() for name in ("low", "high", "size", "mean", "variance")
    )
    mean = np.clip(mean, low, high)
    is_kept = np.full(len(cells), True)
    is_ambiguous = np.full(len(cells), False)
    for passes in range(max_passes + 1):
        centre = np.clip(
            np.average(mean[is_kept], weights=size[is_kept]),
            low[is_kept].min(),
            high[is_kept].max(),
        )
        stddev = np.sqrt(
            np.average(
                variance[is_kept] + (mean[is_kept] - centre) ** 2, weights=size[is_kept]
            )
        )
        if passes == max_passes:
            break
        distances = np.abs(
            np.stack([low, high, np.clip(centre, low, high), mean]) - centre
        )
        low_is_outlier, high_is_outlier, all_outliers, mean_is_outlier = (
            distances - n_sigma * stddev > TOLERANCE
        )
        is_ambiguous |= is_kept & (low_is_outlier | high_is_outlier) & ~all_outliers
        if not (is_kept & mean_is_outlier).any():
            break
        is_kept &= ~mean_is_outlier
    result_cols = {
        "in_doubt": is_ambiguous,
        "kept": is_kept,
        "passes": np.full(len(cells), passes, np.int32),
        "clipped_avg": np.full(len(cells), centre),
        "clipped_stddev": np.full(len(cells), stddev),
    }
    return pa.table({**dict(zip(cells.column_names, cells.columns)), **result_cols})
