"""Order-dependent lookups that avoid sending a whole series to one task.

One source may hold a third of all rows, so a window partitioned only by series would be heavily
skewed. These operators split each series into time buckets (*slabs*) and sort each independently.
Context from the rest of the series comes from a summary with one row per slab or, when only
nearby rows are needed, from replicating those rows into the adjacent slab.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.names import quoted
from tidewell.functions.times import MINUTE, bin_time, shift
from tidewell.operators.keyed import split_by_keys

SLAB = 5 * MINUTE

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_neighbours(
    points: DataFrame, keys: Sequence[str], slab: timedelta | None = SLAB
) -> DataFrame:
    """Add lag, lead and position columns to each point. Timestamps must be unique within a series.

    Adds ``previous_<c>`` and ``next_<c>`` for each non-key column ``c``, the series' ``first_time``
    and ``last_time``, and the point's 0-based ``position``. Spark prunes any that are unused.
    ``slab`` is the time bucket width. Pass ``slab=None`` for series whose length does not grow with
    the number of readings, such as bins or the points of a single stored row.
    """
    value_cols = [name for name in points.columns if name not in keys]
    if slab is None:
        return _with_lag_lead(points, keys, value_cols)

    # The window, aggregation and join all reuse one partitioning on this struct, which also handles null keys.
    bucketed_df = points.select(
        F.struct(bin_time("time", slab).alias("_start"), *keys).alias("_slab"),
        *value_cols,
    )
    bucketed_df = bucketed_df.repartition("_slab")
    series_keys = [f"_slab.{quoted(key)}" for key in keys]
    series_window = f"PARTITION BY {', '.join(series_keys)} ORDER BY _slab._start"
    boundaries_df = (
        bucketed_df.groupBy("_slab")
        .agg(
            F.expr("count(*) AS size"),
            *[F.expr(f"min_by({name}, time) AS head_{name}") for name in value_cols],
            *[F.expr(f"max_by({name}, time) AS tail_{name}") for name in value_cols],
        )
        .selectExpr(
            "_slab",
            *[
                f"lag(tail_{name}) OVER ({series_window}) AS _before_{name}"
                for name in value_cols
            ],
            *[
                f"lead(head_{name}) OVER ({series_window}) AS _after_{name}"
                for name in value_cols
            ],
            f"min(head_time) OVER ({series_window} {_UNBOUNDED_FRAME}) AS _series_start",
            f"max(tail_time) OVER ({series_window} {_UNBOUNDED_FRAME}) AS _series_end",
            f"sum(size) OVER ({series_window}) - size AS _offset",
        )
    )
    return (
        _with_lag_lead(bucketed_df, ["_slab"], value_cols)
        .join(boundaries_df, "_slab", "left")
        .selectExpr(
            *series_keys,
            *value_cols,
            *[
                f"nvl2(previous_time, previous_{name}, _before_{name}) AS previous_{name}"
                for name in value_cols
            ],
            *[
                f"nvl2(next_time, next_{name}, _after_{name}) AS next_{name}"
                for name in value_cols
            ],
            "_series_start AS first_time",
            "_series_end AS last_time",
            "_offset + position AS position",
        )
    )


def _with_lag_lead(
    points: DataFrame, partition_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    window = f"PARTITION BY {', '.join(map(quoted, partition_cols))} ORDER BY time"
    return points.selectExpr(
        "*",
        *[f"lag({name}) OVER ({window}) AS previous_{name}" for name in value_cols],
        *[f"lead({name}) OVER ({window}) AS next_{name}" for name in value_cols],
        f"min(time) OVER ({window} {_UNBOUNDED_FRAME}) AS first_time",
        f"max(time) OVER ({window} {_UNBOUNDED_FRAME}) AS last_time",
        f"row_number() OVER ({window}) - 1L AS position",
    )


def with_preceding_min(
    df: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    task_rows: int = 20_000,
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` over the key's seed values and preceding rows.

    ``order_by`` must start with a timestamp and an ID, both non-null. Keys with up to ``task_rows`` rows are sorted
    in a single shuffle. Hot keys are bucketed by minute, then by timestamp and ranges of ``task_rows`` IDs (or
    individual IDs if they are strings). Each bucket is seeded with the minimum of everything before it.
    """

    def with_running_min(
        df: DataFrame,
        seeds: DataFrame,
        partition_cols: Sequence[str],
        order_by: Sequence[str],
        name: str,
    ) -> DataFrame:
        # Seed rows have null ordering columns, so they sort first.
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeded_df = df.unionByName(
            seeds.select(*partition_cols, value_col).filter(
                F.col(value_col).isNotNull()
            ),
            allowMissingColumns=True,
        )
        return seeded_df.withColumn(name, F.min(value_col).over(window)).filter(
            F.col(order_by[0]).isNotNull()
        )

    time_col, id_col = order_by[:2]
    is_string_id = df.schema[id_col].dataType.simpleString() == "string"
    id_bucket = F.col(id_col) if is_string_id else F.floor(F.col(id_col) / task_rows)
    bucket_exprs = {
        "_minute": bin_time(time_col, MINUTE),
        "_burst": F.struct(time_col, id_bucket),
    }
    (hot_df, cold_df), (hot_seeds, cold_seeds) = _split_hot_keys(
        df, seeds, keys, task_rows
    )
    partition_cols = list(keys)
    for name, bucket_expr in bucket_exprs.items():
        hot_df = hot_df.withColumn(name, bucket_expr)
        bucket_min_df = hot_df.groupBy(*partition_cols, name).agg(
            F.min(value_col).alias(value_col)
        )
        hot_seeds = with_running_min(
            bucket_min_df, hot_seeds, partition_cols, [name], value_col
        )
        partition_cols = [*partition_cols, name]
    hot_result_df = with_running_min(
        hot_df, hot_seeds, partition_cols, order_by, output_col
    ).drop(*bucket_exprs)
    return with_running_min(
        cold_df, cold_seeds, keys, order_by, output_col
    ).unionByName(hot_result_df)


def _split_hot_keys(
    df: DataFrame, seeds: DataFrame, keys: Sequence[str], max_rows: int
) -> list[list[DataFrame]]:
    """Split both ``df`` and ``seeds`` into keys that may have more than ``max_rows`` rows in ``df``, and the rest."""
    # Cast to a common type, since equal values of different types hash differently.
    key_schema = df.select(*keys).union(seeds.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(key).cast(field.dataType) for key, field in zip(keys, key_schema))
    ).alias("_key_hash")
    hot_keys_df = df.groupBy(key_hash).count().filter(F.col("count") > max_rows)
    splits = (
        split_by_keys(input_df.select("*", key_hash), hot_keys_df, ["_key_hash"])
        for input_df in (df, seeds)
    )
    return [[part.drop("_key_hash") for part in parts] for parts in splits]


def _explode_slabs(offset: timedelta) -> Column:
    """Emit one row for the slab containing ``time``, and another if ``time + offset`` falls in a different slab."""
    slab_width = max(abs(offset), SLAB)
    return F.explode(
        F.array_distinct(
            F.array(
                bin_time("time", slab_width),
                bin_time(shift("time", offset), slab_width),
            )
        )
    )


def with_end_time(
    df: DataFrame, keys: Sequence[str], max_duration: timedelta
) -> DataFrame:
    """Add ``end_time``, the earlier of the key's next timestamp and ``time + max_duration``."""
    next_time = F.lead("time").over(Window.partitionBy("_slab", *keys).orderBy("time"))
    return (
        df.withColumn("_slab", _explode_slabs(-max_duration))
        .withColumn("end_time", F.least(next_time, shift("time", max_duration)))
        .filter(F.col("_slab") == bin_time("time", max(max_duration, SLAB)))
        .drop("_slab")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its ``time``.

    The joined columns are null if the match is older than ``tolerance``. Timestamps in ``right``
    must be unique per key.
    """
    value_cols = [name for name in right.columns if name not in (*keys, "time")]
    right_struct = F.struct("time", *value_cols).alias("_report")
    candidates_df = right.select(
        *keys, "time", right_struct, _explode_slabs(tolerance).alias("_slab")
    )
    window = (
        Window.partitionBy("_slab", *keys)
        .orderBy("time", "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = shift("_report.time", tolerance) >= F.col("time")
    return (
        left.withColumns(
            {"_slab": bin_time("time", max(tolerance, SLAB)), "_is_row": F.lit(True)}
        )
        .unionByName(candidates_df, allowMissingColumns=True)
        .withColumn("_report", F.last("_report", ignorenulls=True).over(window))
        .filter("_is_row")
        .select(
            *left.columns,
            *[
                F.when(within_tolerance, F.col("_report")[name]).alias(name)
                for name in value_cols
            ],
        )
    )
