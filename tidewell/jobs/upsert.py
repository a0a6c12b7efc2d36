"""Upsert versioned writes into a table that holds one record per merge key.

The merge key consists of the time, the measure name and every dimension in either the table or the writes. Missing
dimensions are treated as null. A merge writes only the records that it changes.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numbers import finite_or_null
from tidewell.functions.times import timestamp_lit, parse_moment
from tidewell.functions.values import VALUE_COLUMNS
from tidewell.operators import selection, versions
from tidewell.operators.binning import with_bin
from tidewell.operators.columns import dimension_columns, pivot_pairs
from tidewell.operators.keyed import (
    first_per_key,
    filter_by_keys,
    split_by_keys,
    split_duplicate_candidates,
)
from tidewell.operators.versions import CORRECTION_RULES, WriteRules
from tidewell.sources import single_measure_csv, storage, write_requests
from tidewell.sources.records import Parsed
from tidewell.sources.table import ADDED_COLUMN, Batch, Table

RECORD_COLUMNS = (
    "province",
    "region",
    "factory",
    "measure_name",
    "time",
    "version",
    *VALUE_COLUMNS,
)
BIN_KEYS = ("binned_timestamp", "factory", "measure_name")
EXPIRED_BEFORE_PROPERTY = "expired_before"


def expired_before(table: Table) -> datetime | None:
    """Return the table's expiry cutoff, or None if retention has never set one."""
    cutoff = table.properties.get(EXPIRED_BEFORE_PROPERTY)
    return parse_moment(cutoff) if cutoff else None


def _is_expired(table: Table) -> Column:
    cutoff = expired_before(table)
    return F.col("time") < timestamp_lit(cutoff) if cutoff else F.lit(False)


def align_merge_keys(writes: DataFrame, table: Table) -> tuple[DataFrame, list[str]]:
    """Return the writes with missing table dimensions added as nulls, along with the merge key columns."""
    missing_fields = [
        table.schema[name]
        for name in dimension_columns(table.schema)
        if name not in writes.columns
    ]
    null_cols = (
        F.lit(None).cast("string").alias(field.name, metadata=field.metadata)
        for field in missing_fields
    )
    writes = writes.select("*", *null_cols)
    return writes, ["time", "measure_name", *dimension_columns(writes.schema)]


def _read_candidate_records(table: Table, writes: DataFrame) -> DataFrame:
    existing = storage.create_empty_df(table.spark, writes.schema)
    if table.exists:
        existing = existing.unionByName(
            table.read_around(writes), allowMissingColumns=True
        ).select(*writes.columns)
    return existing


def read_matching_records(
    table: Table, writes: DataFrame, merge_keys: Sequence[str]
) -> DataFrame:
    """Read the existing records that match the writes on ``merge_keys``, projected to the writes' columns."""
    return versions.filter_by_write_keys(
        _read_candidate_records(table, writes), writes, merge_keys
    )


def _split_by_conflict(
    table: Table, writes: DataFrame, merge_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the matching existing records, the potentially conflicting writes and the conflict-free inserts."""
    candidates = _read_candidate_records(table, writes)
    conflicts, inserts = split_duplicate_candidates(
        writes, merge_keys, split_by_keys(candidates, writes, merge_keys)[0]
    )
    conflicts = storage.materialize(conflicts)
    return (
        versions.filter_by_write_keys(candidates, conflicts, merge_keys),
        conflicts,
        inserts,
    )


def _union_inserts(accepted: DataFrame, inserts: DataFrame) -> DataFrame:
    return accepted.unionByName(
        inserts.withColumn(ADDED_COLUMN, F.lit(True)), allowMissingColumns=True
    )


def upsert_by_version(
    writes: DataFrame,
    table: Table,
    order_by: Sequence[str] = (),
    batch: Batch | None = None,
) -> int:
    """Upsert the winning write per merge key and return the number written. Other writes are silently dropped.

    The highest version wins. Ties are broken by ``order_by``, then in favour of the existing record, so the result
    does not depend on how the writes are batched.
    """
    writes, merge_keys = align_merge_keys(writes, table)
    with storage.temporary_stages(table.spark):
        existing, conflicts, inserts = map(
            versions.with_default_version, _split_by_conflict(table, writes, merge_keys)
        )
        candidates = conflicts.withColumn("_new", F.lit(True)).unionByName(
            existing.withColumn("_new", F.lit(False))
        )
        latest = first_per_key(
            candidates, merge_keys, [F.desc("version"), *order_by, "_new"]
        )
        return table.revise(
            _union_inserts(latest.filter("_new").drop("_new"), inserts),
            merge_keys,
            batch,
        )


def upsert_records(
    readings: DataFrame, table: Table, batch: Batch | None = None
) -> int:
    """Upsert the latest record per key from a landing log into ``table`` and return the number written.

    Expired readings are skipped. Otherwise a log that still contains them would reinsert them, to be archived twice.
    """
    unexpired = readings.filter(~_is_expired(table).eqNullSafe(True))
    with storage.temporary_stages(table.spark):
        possible_duplicates, unique = split_duplicate_candidates(
            unexpired, versions.READING_KEY
        )
        records = (
            versions.deduplicate_readings(possible_duplicates)
            .union(versions.with_default_version(unique))
            .select(*RECORD_COLUMNS)
        )
        if table.folders:
            return upsert_by_version(storage.materialize(records), table, batch=batch)
        return table.append(records, batch)


def split_corrections(corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split corrections into valid rows with a finite value and invalid rows with the outcome 'bad_value'."""
    versioned = versions.with_default_version(corrections)
    is_invalid = finite_or_null("measure_double").isNull()
    return versioned.filter(~is_invalid), versioned.filter(is_invalid).withColumn(
        "outcome", F.lit("bad_value")
    )


def resolve_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Run ``resolve_write_outcomes`` on corrections. Those without a finite value get the outcome 'bad_value'."""
    valid, invalid = split_corrections(corrections)
    return versions.resolve_write_outcomes(
        records, valid, CORRECTION_RULES
    ).unionByName(invalid, allowMissingColumns=True)


def apply_corrections(
    corrections: DataFrame, table: Table, rejects: Table, batch: Batch | None = None
) -> DataFrame:
    """Merge corrections into ``table``, append rejected ones to ``rejects``, and return all with their outcomes."""
    valid, invalid = split_corrections(corrections)
    return _apply_writes(
        valid,
        CORRECTION_RULES.values,
        CORRECTION_RULES.order,
        table,
        rejects,
        batch,
        invalid,
    )


def apply_readings(
    readings: DataFrame, table: Table, rejects: Table, batch: Batch | None = None
) -> DataFrame:
    """Merge landing log rows in arrival order, reporting rejects and outcomes like ``apply_corrections``."""
    writes = versions.with_default_version(readings)
    return _apply_writes(
        writes, VALUE_COLUMNS, ("arrived_at", "reading_id"), table, rejects, batch
    )


def apply_requests(
    requests: DataFrame,
    table: Table,
    quarantine: Table,
    rejects: Table,
    batch: Batch | None = None,
) -> DataFrame:
    """Merge write requests into ``table`` and return the valid records with their outcomes.

    Invalid records go to ``quarantine``, and records rejected for a version conflict go to ``rejects``.
    """
    parsed = write_requests.parse(requests)
    return _apply_parsed(
        parsed, write_requests.SEND_ORDER, table, quarantine, rejects, batch
    )


def apply_lines(
    lines: DataFrame,
    table: Table,
    quarantine: Table,
    rejects: Table,
    batch: Batch | None = None,
) -> DataFrame:
    """Like ``apply_requests``, for single-measure CSV. Uses the default version and file load time as ``sent_at``."""
    parsed = single_measure_csv.parse(lines)
    metadata_cols = [
        F.col("loaded_at").alias("sent_at"),
        F.lit(versions.DEFAULT_VERSION).cast("long").alias("version"),
    ]
    parsed = replace(parsed, record_columns=[*parsed.record_columns, *metadata_cols])
    return _apply_parsed(
        parsed, ("sent_at", "file_id", "line_no"), table, quarantine, rejects, batch
    )


def _apply_parsed(
    parsed: Parsed,
    order_by: Sequence[str],
    table: Table,
    quarantine: Table,
    rejects: Table,
    batch: Batch | None,
) -> DataFrame:
    parsed = parsed.staged()
    quarantine.append(parsed.rejects, batch)
    return _apply_writes(
        pivot_pairs(parsed.records, table.schema),
        VALUE_COLUMNS,
        order_by,
        table,
        rejects,
        batch,
    )


def _apply_writes(
    writes: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    table: Table,
    rejects: Table,
    batch: Batch | None,
    *already_rejected: DataFrame,
) -> DataFrame:
    """Resolve writes in order, persist the results, and return the writes with outcomes plus ``already_rejected``.

    Writes to an expired time are rejected because the version to compare against has been deleted. Writes without an
    event time or send time are rejected because they cannot be partitioned or ordered. Rejects are written first:
    after a failure, they can only be recomputed while the table is still unchanged.
    """
    writes, merge_keys = align_merge_keys(writes, table)
    is_missing_time = F.col("time").isNull() | F.col(order_by[0]).isNull()
    is_rejected = is_missing_time | _is_expired(table)
    reason = F.when(is_missing_time, "missing_time").otherwise("expired")
    rules = WriteRules(merge_keys, value_cols, order_by)
    with storage.temporary_stages(table.spark) as persist:
        writes = storage.materialize(writes)
        existing, conflicts, inserts = _split_by_conflict(
            table, writes.filter(~is_rejected), merge_keys
        )
        resolved = versions.resolve_write_outcomes(existing, conflicts, rules)
        for rejected_df in (
            *already_rejected,
            writes.filter(is_rejected).withColumn("outcome", reason),
        ):
            resolved = resolved.unionByName(rejected_df, allowMissingColumns=True)
        resolved, inserts = persist(resolved), persist(inserts)
    rejects.append(versions.refused(resolved).hint("rebalance"), batch)
    table.revise(
        _union_inserts(versions.get_last_accepted_writes(resolved, rules), inserts),
        merge_keys,
        batch,
    )
    return resolved.unionByName(
        inserts.withColumn("outcome", F.lit("inserted")), allowMissingColumns=True
    )


def _bin_means(
    records: DataFrame, bin_width: timedelta, only: DataFrame | None = None
) -> DataFrame:
    points = with_bin(selection.points(records, ["factory", "measure_name"]), bin_width)
    if only is not None:
        points = filter_by_keys(points, only, BIN_KEYS)
    return points.groupBy("factory", "measure_name", "binned_timestamp").agg(
        F.count("*").alias("value_count"),
        F.avg("value").alias("avg_value"),
        F.lit(only is not None).alias("refreshed"),
    )


def write_bins(records: DataFrame, bins: Table, bin_width: timedelta) -> int:
    """Overwrite ``bins`` with the mean value per factory, measure and time bin."""
    return bins.overwrite(_bin_means(records, bin_width))


def refresh_bins(
    corrections: DataFrame, table: Table, bins: Table, bin_width: timedelta
) -> int:
    """Recompute the bins affected by ``corrections`` already applied to ``table``, and return the number updated.

    Each record stores the id of the correction that set it, so the refresh is idempotent and safe to retry.
    """
    if table.period % bin_width:
        raise ValueError(
            f"bins of {bin_width} would straddle the table's periods of {table.period}"
        )
    records = table.read(table.periods_of(corrections))
    corrected = records.join(
        corrections.select("correction_id"), "correction_id", "left_semi"
    )
    with storage.temporary_stages(table.spark):
        affected_bins = storage.materialize(
            with_bin(corrected, bin_width).select(*BIN_KEYS).distinct()
        )
        return bins.revise(_bin_means(records, bin_width, only=affected_bins), BIN_KEYS)
