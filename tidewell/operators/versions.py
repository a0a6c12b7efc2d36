"""Versioned upserts: resolve the current record for each key and the outcome of each write.

A write is accepted if its key is new or its version is higher than the existing one. The same
version with the same value is an idempotent retry. All other writes are rejected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.names import column
from tidewell.functions.values import VALUE_COLUMNS
from tidewell.operators.keyed import (
    first_per_key,
    filter_by_keys,
    aggregate_small_groups,
)
from tidewell.operators.ordering import with_preceding_min

DEFAULT_VERSION = 1

# Time comes first because it decides most comparisons on its own, which keeps sorts cheap.
READING_KEY = ("time", "factory", "measure_name", "province", "region")


@dataclass(frozen=True)
class WriteRules:
    """The key, value and ordering columns for versioned writes. The first ordering column is the send time."""

    identity: Sequence[str]
    values: Sequence[str]
    order: Sequence[str]


CORRECTION_RULES = WriteRules(
    READING_KEY, ("measure_double",), ("sent_at", "correction_id")
)


def with_default_version(rows: DataFrame) -> DataFrame:
    """Replace a null ``version`` with the default."""
    return rows.withColumn("version", F.coalesce("version", F.lit(DEFAULT_VERSION)))


def _highest_version_first() -> Column:
    return F.bitwise_not("version").alias("_inverted_version")


def reading_precedence(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a struct that sorts by precedence: highest version first, then earliest arrival."""
    return F.struct(_highest_version_first(), "arrived_at", "reading_id", *columns)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate raw readings by key, keeping the highest version and breaking ties by earliest arrival."""
    precedence = [F.desc("version"), "arrived_at", "reading_id"]
    return first_per_key(with_default_version(readings), READING_KEY, precedence)


def compact(readings: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_readings``, adding each key's row count as ``copies``.

    ``conflicted`` is true if the highest version was also sent with a different value.
    """
    content = F.struct(*VALUE_COLUMNS).alias("content")
    min_content = F.min(F.struct(_highest_version_first(), content))["content"]
    max_content = F.max(F.struct("version", content))["content"]
    return (
        with_default_version(readings)
        .groupBy(*READING_KEY)
        .agg(
            F.min(reading_precedence("version", *VALUE_COLUMNS)).alias("winner"),
            F.count("*").alias("copies"),
            (min_content != max_content).alias("conflicted"),
        )
        .select("*", "winner.*")
        .select(*readings.drop("copies", "conflicted").columns, "copies", "conflicted")
    )


def to_multi_measure(
    readings: DataFrame, dimensions: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Pivot to one wide row per source and timestamp. ``measures`` maps each measure to its value column."""

    def current_value(measure: str, source: str) -> Column:
        return F.min(
            F.when(F.col("measure_name") == measure, reading_precedence(source))
        )[source].alias(measure)

    filtered = with_default_version(readings).filter(
        F.col("measure_name").isin(*measures)
    )
    aggregations = [
        current_value(measure, source) for measure, source in measures.items()
    ]
    wide = aggregate_small_groups(filtered, ["time", *dimensions], aggregations)
    return wide.select(*dimensions, "time", *map(column, measures))


def filter_by_write_keys(
    rows: DataFrame, writes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key appears in ``writes``. Only these need to be shuffled to resolve the writes."""
    return filter_by_keys(rows, writes, keys)


def resolve_write_outcomes(
    stored: DataFrame, writes: DataFrame, rules: WriteRules
) -> DataFrame:
    """Resolve the outcome of each write as if the writes were applied sequentially to ``stored``.

    Adds ``outcome`` ('inserted', 'updated', 'unchanged', 'stale_version' or 'version_conflict')
    and ``held``, the existing record at the time of the write. That record is a running minimum over
    earlier writes, so no loop is needed and a hot key caused by a retry storm is split across partitions.
    """
    candidate = F.struct(
        _highest_version_first(),
        *rules.order,
        "version",
        F.struct(*rules.values).alias("content")
    )
    null_order_columns = {
        name: F.lit(None).cast(writes.schema[name].dataType) for name in rules.order
    }
    initial_state = (
        with_default_version(stored)
        .withColumns(null_order_columns)
        .withColumn("_claim", candidate)
    )
    outcome = (
        F.when(F.col("held").isNull(), "inserted")
        .when(F.col("version") > F.col("held.version"), "updated")
        .when(F.col("version") < F.col("held.version"), "stale_version")
        .when(F.col("_claim.content") == F.col("held.content"), "unchanged")
        .otherwise("version_conflict")
    )
    candidates = writes.withColumn("_claim", candidate)
    resolved_writes = with_preceding_min(
        candidates, initial_state, rules.identity, rules.order, "_claim", "held"
    )
    return resolved_writes.withColumn("outcome", outcome).drop("_claim")


def taken(resolved_writes: DataFrame) -> DataFrame:
    """Return the accepted writes, which inserted or updated a record."""
    return resolved_writes.filter(F.col("outcome").isin("inserted", "updated"))


def refused(resolved_writes: DataFrame) -> DataFrame:
    """Return the rejected writes with ``reason`` and ``existing_version``. Idempotent retries are excluded."""
    return (
        resolved_writes.filter(
            ~F.col("outcome").isin("inserted", "updated", "unchanged")
        )
        .withColumns(
            {"reason": F.col("outcome"), "existing_version": F.col("held.version")}
        )
        .drop("outcome", "held")
    )


def get_last_accepted_writes(
    resolved_writes: DataFrame, rules: WriteRules
) -> DataFrame:
    """Return the last accepted write for each changed key."""
    return first_per_key(
        taken(resolved_writes).drop("outcome", "held"),
        rules.identity,
        [F.desc("version")],
    )


def build_version_history(resolved_writes: DataFrame, rules: WriteRules) -> DataFrame:
    """Build the SCD Type 2 history of each changed key: one row per version, with ``valid_from`` and ``valid_to``."""
    sent_at = F.col(rules.order[0])
    existing = F.col("held")

    def build_interval(
        version: Column, content: Column, start: Column, end: Column
    ) -> Column:
        fields = {
            "version": version,
            "content": content,
            "valid_from": start,
            "valid_to": end,
        }
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    # Each accepted write closes the existing record's validity interval and opens a new one.
    closed = build_interval(
        existing["version"], existing["content"], existing[rules.order[0]], sent_at
    )
    opened = build_interval(
        F.col("version"), F.struct(*rules.values), sent_at, F.lit(None)
    )
    return (
        taken(resolved_writes)
        .select(*rules.identity, F.inline(F.array(closed, opened)))
        .filter(F.col("version").isNotNull())
        .groupBy(*rules.identity, "version", "content", "valid_from")
        .agg(F.max("valid_to").alias("valid_to"))
        .select(*rules.identity, "version", "content.*", "valid_from", "valid_to")
    )
