"""Load validated input into a table and write rejected rows to a quarantine table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.columns import pivot_pairs
from tidewell.session import run_concurrently
from tidewell.sources import storage
from tidewell.sources.lines import line_shard
from tidewell.sources.records import Parsed
from tidewell.sources.table import Batch, Table

log = logging.getLogger(__name__)

_LOADER_WRITER_ID = "file_loader"


@dataclass(frozen=True)
class LoadReport:
    """Counts of the rows a load wrote to the target and quarantine tables."""

    written: int = 0
    rejected: int = 0

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(self.written + other.written, self.rejected + other.rejected)


def load(
    parsed: Parsed, table: Table, quarantine: Table, batch: Batch | None = None
) -> LoadReport:
    """Append valid records to ``table``, pivoted to one column per name, and rejects to ``quarantine``.

    Passing ``batch`` makes the load idempotent: a retry writes only what earlier attempts did not.
    """
    with storage.temporary_stages(table.spark):
        parsed = parsed.staged()
        written_count, rejected_count = run_concurrently(
            table.spark,
            lambda: table.append(pivot_pairs(parsed.records, table.schema), batch),
            lambda: quarantine.append(parsed.rejects, batch),
        )
    log.info(
        "wrote %d records to %s and quarantined %d",
        written_count,
        table.path,
        rejected_count,
    )
    return LoadReport(written_count, rejected_count)


@dataclass(frozen=True)
class FileLoader:
    """Loads each file exactly once, even if it is resubmitted or the job is interrupted.

    Each load records its files in the ``ledger`` under a batch number, writes that batch, and then
    marks it finished. On restart, an unfinished batch is replayed with the same files, and any
    table that has already committed the batch skips it.
    """

    parse: Callable[[DataFrame], Parsed]
    table: Table
    quarantine: Table
    ledger: Table

    def run(self, lines: DataFrame, max_files: int | None = None) -> LoadReport:
        """Resume any interrupted load, then load the new files in ``lines``, up to ``max_files`` if set."""
        report = LoadReport()
        last_batch = Batch(_LOADER_WRITER_ID, self.ledger.last_batch(_LOADER_WRITER_ID))
        if last_batch.number > self._last_finished():
            if (
                not self._files_of(last_batch)
                .join(
                    _summarize_input_files(lines),
                    ["file_id", "line_count"],
                    "left_anti",
                )
                .isEmpty()
            ):
                raise FileNotFoundError(
                    f"load {last_batch.number} is unfinished, and some of its files have gone or changed"
                )
            report += self._complete(lines, last_batch)

        batch, file_count = self.claim(lines, max_files)
        if file_count or not self.table.exists:
            return report + self._complete(lines, batch)
        self.ledger.set_properties({"last_finished": batch.number})
        return report

    def claim(
        self, lines: DataFrame, max_files: int | None = None
    ) -> tuple[Batch, int]:
        """Start a load by recording new files in the ledger. Returns the batch ID and file count."""
        files_df = _summarize_input_files(lines)
        if self.ledger.exists:
            files_df = files_df.join(self.ledger.read(), "file_id", "left_anti")
        if max_files is not None:
            files_df = files_df.orderBy("file_id").limit(max_files)
        batch = Batch(_LOADER_WRITER_ID, self.ledger.last_batch(_LOADER_WRITER_ID) + 1)
        return batch, self.ledger.append(
            files_df.withColumn("load_no", F.lit(batch.number)), batch
        )

    def lines_of(self, batch: Batch, lines: DataFrame) -> DataFrame:
        """Filter ``lines`` to the files claimed by ``batch``."""
        shards_df = self._files_of(batch).select(
            "file_id", F.explode("shards").alias("shard")
        )
        return (
            lines.withColumn("shard", line_shard())
            .join(shards_df, ["file_id", "shard"], "left_semi")
            .drop("shard")
        )

    def finished_files(self) -> DataFrame:
        """Return the ``file_id`` and ``line_count`` of every fully loaded file."""
        return (
            self.ledger.read()
            .filter(F.col("load_no") <= self._last_finished())
            .select("file_id", "line_count")
        )

    def pending_paths(self, path: str) -> list[str]:
        """List the files at ``path`` that are not fully loaded, so callers can avoid rereading the rest."""
        listing_df = self.ledger.spark.read.format("binaryFile").load(path)
        files_df = listing_df.select(F.col("_metadata.file_path").alias("file_id"))
        if self.ledger.exists:
            files_df = files_df.join(self.finished_files(), "file_id", "left_anti")
        return sorted(
            storage.literal_path(row["file_id"]) for row in files_df.collect()
        )

    def stored_per_file(self) -> DataFrame:
        """Return each fully loaded file's line count, actual loaded and quarantined row counts, and time range."""
        time_range_aggs = [
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        ]
        loaded_df = (
            self.table.read()
            .groupBy("file_id")
            .agg(F.count("*").alias("loaded_count"), *time_range_aggs)
        )
        rejected_df = (
            self.quarantine.read()
            .groupBy("file_id")
            .agg(F.count("*").alias("rejected_count"))
        )
        return (
            self.finished_files()
            .join(loaded_df, "file_id", "left")
            .join(rejected_df, "file_id", "left")
            .fillna(0, ["loaded_count", "rejected_count"])
            .select(
                "file_id",
                "line_count",
                "loaded_count",
                "rejected_count",
                "first_time",
                "last_time",
            )
        )

    def _last_finished(self) -> int:
        return self.ledger.properties.get("last_finished", -1)

    def _files_of(self, batch: Batch) -> DataFrame:
        return self.ledger.read().filter(F.col("load_no") == batch.number)

    def _complete(self, lines: DataFrame, batch: Batch) -> LoadReport:
        report = load(
            self.parse(self.lines_of(batch, lines)), self.table, self.quarantine, batch
        )
        self.ledger.set_properties({"last_finished": batch.number})
        return report


def _summarize_input_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.collect_set(line_shard()).alias("shards")
    )
