"""Consecutive row numbering without moving a whole file or table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.sources import storage


def with_row_number_across_splits(
    df: DataFrame, group_cols: Sequence[str], split_col: str, output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, consecutive across splits in ``split_col`` order.

    A split is a contiguous range of rows that one task reads in order, such as a file split. Each
    task numbers its own rows, and a running total of split sizes provides the offsets. The local
    IDs are materialized first so that task retries cannot change them.
    """
    numbered_df = storage.materialize(
        df.withColumn("_serial", F.monotonically_increasing_id())
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(split_col)
    ) - F.col("size")
    offsets_df = (
        numbered_df.groupBy(*group_cols, split_col)
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .select(
            *group_cols,
            split_col,
            (rows_before - F.col("first_serial")).alias("_offset")
        )
    )
    return (
        numbered_df.join(offsets_df, [*group_cols, split_col])
        .withColumn(output_col, F.col("_serial") + F.col("_offset"))
        .drop(split_col, "_serial", "_offset")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number in the given sort order."""
    return with_row_number_across_splits(
        df.orderBy(*order_by).withColumn("_range", F.spark_partition_id()),
        [],
        "_range",
        output_col,
    )
