"""Parse write requests, each a list of text-encoded ``records`` and the ``common`` attributes they share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.values import (
    VALUE_COLUMNS,
    parse_epoch_millis,
    reject_reason,
    parse_measure_columns,
)
from tidewell.operators.keyed import first_per_key
from tidewell.operators.versions import DEFAULT_VERSION
from tidewell.sources.records import Parsed, with_columns_evaluated_once

SEND_ORDER = ("sent_at", "request_id", "record_index")


def _coalesce_to_empty_array(column: Column | str) -> Column:
    return F.coalesce(column, F.array())


def explode_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and explode them to one row per record, using the common attributes as defaults.

    Record-level values take precedence. Common dimensions are appended unless the record has one of the same name.
    """

    def resolve_attribute(attribute: str) -> Column:
        return F.coalesce(f"record.{attribute}", f"common.{attribute}")

    def is_overridden(dimension: Column) -> Column:
        return F.array_contains("record.dimensions.name", dimension["name"]).eqNullSafe(
            True
        )

    inherited = F.filter(
        "common.dimensions", lambda dimension: ~is_overridden(dimension)
    )
    return (
        first_per_key(requests_df, ["request_id"], ["sent_at"])
        .select(
            "request_id",
            "sent_at",
            "common",
            F.posexplode("records").alias("record_index", "record"),
        )
        .select(
            "request_id",
            "record_index",
            F.concat(
                _coalesce_to_empty_array("record.dimensions"),
                _coalesce_to_empty_array(inherited),
            ).alias("dimensions"),
            "record.measure_name",
            "record.measure_value",
            resolve_attribute("measure_type").alias("measure_type"),
            resolve_attribute("time").alias("time_text"),
            F.coalesce(resolve_attribute("version"), F.lit(DEFAULT_VERSION)).alias(
                "version"
            ),
            "sent_at",
        )
    )


def parse(requests_df: DataFrame) -> Parsed:
    """Validate each record independently, so that an invalid record does not fail the rest of its request.

    A record is rejected as ``malformed_row`` if it lacks a measure name, a time, or complete and uniquely named
    dimensions. Otherwise it may be rejected as ``unknown_type``, or as ``bad_value`` if its value does not fit its type.
    """
    records_df = explode_requests(requests_df)
    dimensions_complete = F.forall(
        "dimensions",
        lambda dimension: (dimension["name"] != "") & (dimension["value"] != ""),
    )
    dimensions_unique = F.size(F.array_distinct("dimensions.name")) == F.size(
        "dimensions"
    )
    validated_df = with_columns_evaluated_once(
        records_df,
        time=parse_epoch_millis(F.col("time_text")),
        identified=(F.col("measure_name") != "")
        & (F.size("dimensions") > 0)
        & dimensions_complete
        & dimensions_unique,
        **parse_measure_columns(F.col("measure_value"), F.col("measure_type")),
    ).withColumn(
        "reason",
        reject_reason(
            F.col("identified") & F.col("time").isNotNull(), F.col("measure_type")
        ),
    )
    record_columns = [
        *SEND_ORDER,
        "dimensions",
        "measure_name",
        "time",
        "version",
        *VALUE_COLUMNS,
    ]
    return Parsed(validated_df, record_columns, records_df.columns)


def build_dimension_catalog(requests_df: DataFrame) -> DataFrame:
    """Return distinct request and value counts, and first and last seen times, for each dimension name."""
    record_dimensions = F.flatten(F.array_compact("records.dimensions"))
    all_dimensions = F.concat(
        _coalesce_to_empty_array("common.dimensions"),
        _coalesce_to_empty_array(record_dimensions),
    )
    return (
        requests_df.select(
            "request_id", "sent_at", F.explode(all_dimensions).alias("pair")
        )
        .filter(F.col("pair.name") != "")
        .groupBy(F.col("pair.name").alias("dimension_name"))
        .agg(
            F.count_distinct("request_id").alias("request_count"),
            F.count_distinct("pair.value").alias("value_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )
