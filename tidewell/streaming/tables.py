"""Streaming jobs that load, merge and export records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.times import utc_date
from tidewell.functions.values import VALUE_COLUMNS
from tidewell.jobs.load import load
from tidewell.jobs.upsert import upsert_by_version, split_corrections
from tidewell.operators import versions
from tidewell.operators.columns import pivot_pairs
from tidewell.operators.versions import CORRECTION_RULES
from tidewell.sources import single_measure_csv, write_requests
from tidewell.sources.exports import Export, export_part
from tidewell.sources.lines import number_lines
from tidewell.sources.table import Batch
from tidewell.streaming.job import DeduplicatingStreamJob, StreamJob


class _RecordJob(StreamJob):
    """Base class for stateless streaming jobs that write to a records table and a quarantine table."""

    output_mode = "append"

    def open_tables(self) -> None:
        self.records = self.table("records", "time")
        self.quarantine = self.table("quarantine")

    def result(self) -> DataFrame:
        return self.records.read()


class CsvLoad(_RecordJob):
    """Incrementally loads single-measure CSV from numbered lines or ``add_file_metadata`` output for text files."""

    def store(self, batch_df: DataFrame, batch_id: Batch) -> None:
        lines_df = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        load(
            single_measure_csv.parse(lines_df), self.records, self.quarantine, batch_id
        )


class CorrectionUpsert(_RecordJob):
    """Upserts corrections into a table.

    Keeps the highest version, breaking ties by earliest send order, regardless of arrival order.
    """

    def store(self, batch_df: DataFrame, batch_id: Batch) -> None:
        valid_df, invalid_df = split_corrections(batch_df)
        self.quarantine.append(
            invalid_df.withColumnRenamed("outcome", "reason"), batch_id
        )
        upsert_by_version(valid_df, self.records, CORRECTION_RULES.order, batch_id)


class RequestUpsert(_RecordJob):
    """Validates raw write requests and upserts their records.

    Resolves conflicts the same way as ``CorrectionUpsert``. New dimensions add columns to the table schema.
    """

    def store(self, batch_df: DataFrame, batch_id: Batch) -> None:
        parsed = write_requests.parse(batch_df).staged()
        self.quarantine.append(parsed.rejects, batch_id)
        records_df = pivot_pairs(parsed.records, self.records.schema)
        upsert_by_version(records_df, self.records, write_requests.SEND_ORDER, batch_id)


class DailyExport(DeduplicatingStreamJob):
    """Exports deduplicated readings as gzipped CSV partitioned by ``event_date``, with a manifest per batch."""

    def store_new(self, batch_df: DataFrame, batch_id: Batch) -> None:
        dated_df = batch_df.withColumn("event_date", utc_date("time"))
        export_part(dated_df, f"{self.folder}/export", batch_id.number, ["event_date"])

    def result(self) -> DataFrame:
        return Export.open(self.spark, f"{self.folder}/export").read()


class LatestReadings(StreamJob):
    """Maintains the latest reading by event time for each factory and measure.

    A late-arriving older reading never overwrites a newer one.
    """

    _KEYS = ("factory", "measure_name")

    def open_tables(self) -> None:
        self.latest = self.live_table("latest", self._KEYS)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        newest_first = F.struct(-F.unix_micros("time"), versions.reading_precedence())
        latest = F.min_by(
            F.struct("reading_id", "time", *VALUE_COLUMNS), newest_first
        ).alias("latest")
        return (
            versions.with_default_version(stream_df)
            .groupBy(*self._KEYS)
            .agg(latest)
            .select(*self._KEYS, "latest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: Batch) -> None:
        self.latest.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()
