"""Run multiple analyses as a single job."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.analyses import ANALYSES, Scope
from tidewell.session import run_concurrently
from tidewell.sources import storage
from tidewell.sources.table import Table

log = logging.getLogger(__name__)


def run_analyses(
    readings: DataFrame,
    scope: Scope,
    output_path: str,
    names: Sequence[str] = tuple(ANALYSES),
    parallelism: int = 6,
) -> DataFrame:
    """Write each named analysis to the table ``<output_path>/<name>`` and return one status row per analysis.

    Each row holds the result's ``row_count``, or the ``error`` if the analysis failed. A failure does
    not stop the other analyses. The rows in scope are materialized once, so all analyses see the
    same snapshot of the table and none rescans it.
    """
    if not names or not set(names) <= ANALYSES.keys():
        raise ValueError(f"choose analyses from {list(ANALYSES)}, not {list(names)}")
    spark = readings.sparkSession
    scoped_df = storage.materialize(scope.fleet_points(readings))
    scoped_df = scoped_df.withColumnRenamed("value", "measure_double").withColumn(
        "measure_name", F.lit(scope.measure)
    )

    def run(name: str) -> DataFrame:
        try:
            result_table = Table(spark, f"{output_path}/{name}")
            result_table.replace(ANALYSES[name](scoped_df, scope))
            status_df = result_table.read().select(
                F.count("*"), F.lit(None).cast("string")
            )
        except Exception as error:
            log.exception("the analysis %s failed", name)
            status_df = spark.range(1).select(
                F.lit(None).cast("long"), F.lit(str(error))
            )
        query_no = list(ANALYSES).index(name) + 1
        return status_df.select(F.lit(query_no), F.lit(name), "*").toDF(
            "query_no", "analysis", "row_count", "error"
        )

    status_dfs = run_concurrently(
        spark,
        *[partial(run, name) for name in dict.fromkeys(names)],
        at_once=parallelism,
    )
    return reduce(DataFrame.unionByName, status_dfs)
