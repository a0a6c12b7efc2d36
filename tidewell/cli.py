"""The command line: ``python -m tidewell --root <warehouse> <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell import analyses, plans
from tidewell.functions.render import render_row
from tidewell.functions.times import DAY, HOUR, MINUTE, parse_moment
from tidewell.jobs import modes, restore, retention, upsert
from tidewell.jobs.analyze import run_analyses
from tidewell.jobs.history import ManagedTable
from tidewell.jobs.load import FileLoader, LoadReport, load
from tidewell.jobs.retention import ExpiryReport, Retention
from tidewell.jobs.statements import run_sql
from tidewell.plans.common import CLOCK_CONFIG_KEY
from tidewell.session import build_session, default_settings
from tidewell.sources import (
    multi_measure_csv,
    single_measure_csv,
    storage,
    write_requests,
)
from tidewell.sources.catalog import Database
from tidewell.sources.dataset import SCHEMAS, table_path
from tidewell.sources.export_store import ExportStore
from tidewell.sources.exports import FORMATS, Export
from tidewell.sources.lines import add_file_metadata, read_lines
from tidewell.sources.table import Batch, Table
from tidewell.streaming import monitors, tables

LAYOUTS = {"single": single_measure_csv.parse, "multi": multi_measure_csv.parse}

# Each streaming job, and the raw table whose schema its Parquet input has. None means text files.
STREAMS = {
    "load": (tables.CsvLoad, None),
    "correct": (tables.CorrectionUpsert, "corrections"),
    "write": (tables.RequestUpsert, "write_requests"),
    "export": (tables.DailyExport, "readings"),
    "latest": (tables.LatestReadings, "readings"),
    "averages": (monitors.BinnedAverages, "readings"),
    "percentiles": (monitors.BinnedPercentiles, "readings"),
    "above-fleet": (monitors.AboveFleet, "readings"),
    "feed": (monitors.RegularFeed, "readings"),
    "alerts": (monitors.ThresholdAlerts, "readings"),
    "sessions": (monitors.ReportingSessions, "readings"),
}


@dataclass(frozen=True)
class Commands:
    """One method per command. A method may return an exit status."""

    spark: SparkSession
    database: Database
    args: argparse.Namespace

    def list(self) -> None:
        """List the databases and describe their tables."""
        for database in Database.all(self.spark, self.args.root):
            print(database.name)
            for name in database.table_names():
                table = database.table(name)
                print(
                    f"  {name}: version {table.version}, {table.properties}, {table.schema.simpleString()}"
                )

    def create(self) -> None:
        """Replace the table by an empty one, load single-measure CSV if given, and report binned percentiles."""
        periods = self._chosen_retention(Retention())
        self._show(
            modes.create(
                self.database,
                self.args.table,
                self._scope(),
                self._csv_lines(),
                periods,
            )
        )

    def load(self) -> None:
        """Load the CSV files that are not in the table yet. A stopped load is completed first."""
        args = self.args
        quarantine = self._companion("quarantine")
        ledger = self._companion("ledger")
        loader = FileLoader(LAYOUTS[args.layout], self._table(), quarantine, ledger)
        paths = loader.pending_paths(args.path)
        print(
            loader.run(read_lines(self.spark, paths, args.now), args.max_files)
            if paths
            else LoadReport()
        )

    def write(self) -> None:
        """Append the records of write requests to the table, or merge them into it by version."""
        requests = self._input("write_requests")
        quarantine = self._companion("quarantine")
        if self.args.upsert:
            rejects = self._companion("rejects")
            self._show_outcomes(
                upsert.apply_requests(
                    requests, self._table(), quarantine, rejects, self._batch()
                )
            )
        else:
            print(
                load(
                    write_requests.parse(requests),
                    self._table(),
                    quarantine,
                    self._batch(),
                )
            )

    def compact(self) -> None:
        """Merge the current record of every identity in a landing log of readings into the table."""
        print(
            f"{upsert.upsert_records(self._input('readings'), self._table(), self._batch())} records stored"
        )

    def correct(self) -> None:
        """Merge versioned corrections into the table."""
        corrections = self._input("corrections")
        rejects = self._companion("rejects")
        self._show_outcomes(
            upsert.apply_corrections(corrections, self._table(), rejects, self._batch())
        )

    def expire(self) -> None:
        """Remove the rows that are past the table's retention periods, after changing those if asked to."""
        self._show_expiry(retention.expire(self._table_with_retention(), self.args.now))

    def nightly(self) -> None:
        """Merge the corrections that are new, move the expired rows to an archive, and remove them from the table."""
        args = self.args
        table = self._table_with_retention()
        companions = self._companion("rejects"), self._companion("corrections_ledger")
        archived = retention.run_nightly_maintenance(
            self._input("corrections"), table, *companions, args.archive, args.now
        )
        print(f"{archived} rows archived")
        _print_undeleted_folders(table.released_folders())

    def upkeep(self) -> None:
        """Merge the readings and corrections that are new, summarise the hours that are no longer hot, and expire."""
        args = self.args
        inputs = self._input("readings", args.readings), self._input(
            "corrections", args.corrections
        )
        self._show_expiry(
            ManagedTable(self.database, args.table).run(
                *inputs, args.now, sent_until=args.now
            )
        )

    def history(self) -> None:
        """Show the hourly figures of all that upkeep ever took in, expired records included."""
        hours = ManagedTable(self.database, self.args.table).hourly(self.args.now)
        self._deliver(hours.orderBy("hour_start", "factory", "measure_name"))

    def restore(self) -> None:
        """Merge exported records into the table, which keeps its other records, and show what cannot be read."""
        source = self.args.source
        table = self._table()
        problems = self._companion("problems")
        if self.args.metadata:
            export = Export.described_by(self.spark, [source], self.args.metadata)
            restored = restore.restore_export(export, table, problems)
        elif storage.exists(self.spark, table_path(source, "export_runs")):
            holdings = self._companion(
                "holdings", time_column="time", period=table.period
            )
            restored = restore.restore(
                ExportStore.open(self.spark, source), table, holdings, problems
            )
        else:
            restored = restore.restore_export(
                Export.latest(self.spark, source), table, problems
            )
        print(f"{restored} records restored")
        self._show(problems.read())

    def analyze(self) -> int:
        """Run standard analyses on the table and save each result. Fails if any of them does."""
        scope = self._scope()
        summary = run_analyses(
            modes.read_scoped_readings(self._table(), scope),
            scope,
            self.args.output,
            self.args.only,
        )
        self._show(summary.orderBy("query_no"))
        return 0 if summary.filter(F.col("error").isNotNull()).isEmpty() else 1

    def query(self) -> None:
        """Run Spark SQL on the database's tables, and show the result or write all of it as text."""
        self._deliver(run_sql(self.database, self.args.sql, self.args.now))

    def report(self) -> None:
        """Run a ready-made query on a folder of raw tables, or list those queries."""
        if self.args.name is None:
            for name, query in plans.all_queries().items():
                print(f"{name}: {query.__doc__.splitlines()[0]}")
        else:
            with default_settings(
                self.spark, {CLOCK_CONFIG_KEY: self.args.now.isoformat()}
            ):
                self._deliver(
                    plans.all_queries()[self.args.name](self.spark, self.args.tables)
                )

    def unload(self) -> None:
        """Load multi-measure CSV if given, export the table's last days or a query, and preview the files."""
        args = self.args
        prefix = f"{args.target}/{args.prefix or args.table}"
        layout = {
            "file_format": args.format,
            "compression": args.compression,
            "partition_by": args.partition_by,
        }
        if args.sql:
            print(modes.unload_sql(self.database, args.sql, args.now, prefix, **layout))
        else:
            lines, span = self._csv_lines(), args.days * DAY
            print(
                modes.unload(
                    self.database, args.table, prefix, args.now, lines, span, **layout
                )
            )

    def stream(self) -> None:
        """Run a streaming job on the files that land in a folder. It resumes where it was stopped."""
        job_type, schema = STREAMS[self.args.job]
        job = job_type(self.spark, self.args.folder, self.args.period)
        reader = self.spark.readStream.option("maxFilesPerTrigger", self.args.max_files)
        if schema:
            rows = reader.schema(SCHEMAS[schema]).parquet(self.args.source)
        else:
            rows = add_file_metadata(reader.text(self.args.source))
        if self.args.once:
            self._show(job.drain(rows))
        else:
            job.start(rows, processingTime=self.args.every).awaitTermination()

    def cleanup(self) -> None:
        """Drop the table, and the database if it is then empty. Succeeds if they are absent."""
        _print_undeleted_folders(modes.cleanup(self.database, self.args.table))

    def released(self) -> None:
        """List the folders of earlier runs that no table of the database uses any more."""
        for folder in self.database.released_folders():
            print(folder)

    def _table(self) -> Table:
        return self.database.table(
            self.args.table, time_column="time", period=self.args.period
        )

    def _companion(self, suffix: str, **layout) -> Table:
        return self.database.table(f"{self.args.table}_{suffix}", **layout)

    def _chosen_retention(self, current: Retention) -> Retention:
        chosen = {"hot_hours": self.args.hot_hours, "cold_days": self.args.cold_days}
        return replace(
            current,
            **{name: value for name, value in chosen.items() if value is not None},
        )

    def _table_with_retention(self) -> Table:
        table = self._table()
        if self.args.hot_hours is not None or self.args.cold_days is not None:
            table.set_properties(
                self._chosen_retention(
                    Retention.of(table, default=Retention())
                ).as_properties()
            )
        return table

    def _scope(self) -> analyses.Scope:
        return analyses.Scope(
            self.args.measure, self.args.now, self.args.hours * HOUR, self.args.factory
        )

    def _batch(self) -> Batch | None:
        return Batch(self.args.batch) if self.args.batch else None

    def _csv_lines(self) -> DataFrame | None:
        return (
            read_lines(self.spark, self.args.csv, self.args.now)
            if self.args.csv
            else None
        )

    def _input(self, schema: str, path: str | None = None) -> DataFrame:
        return self.spark.read.load(
            path or self.args.path,
            self.args.input_format,
            SCHEMAS[schema],
            mode="FAILFAST",
        )

    def _deliver(self, rows: DataFrame) -> None:
        if self.args.output:
            rows.select(render_row(rows.schema)).write.text(self.args.output)
        else:
            self._show(rows)

    def _show(self, rows: DataFrame) -> None:
        for (line,) in (
            rows.limit(self.args.show).select(render_row(rows.schema)).collect()
        ):
            print(line)

    def _show_outcomes(self, decided: DataFrame) -> None:
        self._show(decided.groupBy("outcome").count().orderBy("outcome"))

    def _show_expiry(self, report: ExpiryReport) -> None:
        print(f"{report.hot} hot, {report.cold} cold, {report.expired} expired")
        _print_undeleted_folders(report.not_freed)


def _print_undeleted_folders(folders: Sequence[str]) -> None:
    for folder in folders:
        print(f"not freed, as an earlier run wrote it: {folder}")


def _minutes(text: str) -> timedelta:
    return int(text) * MINUTE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tidewell", description="Load, analyse and export time series with Spark."
    )
    parser.add_argument(
        "--root", default="warehouse", help="the folder that holds the databases"
    )
    parser.add_argument("--database", default="telemetry")
    parser.add_argument("--table", default="factory_data")
    parser.add_argument(
        "--now",
        type=parse_moment,
        default=datetime.now(UTC),
        help="the job's clock, in ISO form",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    parser.add_argument(
        "--period-minutes",
        dest="period",
        type=_minutes,
        default=DAY,
        help="the time span of a new table's folders",
    )
    parser.set_defaults(run=Commands.list)
    commands = parser.add_subparsers(title="commands")

    scope, periods, typed, text = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    scope.add_argument("--measure", default=analyses.MEASURE)
    scope.add_argument("--factory", help="one factory instead of all")
    scope.add_argument(
        "--hours",
        type=float,
        default=analyses.LOOKBACK / HOUR,
        help="how far to look back",
    )
    periods.add_argument("--hot-hours", type=int, help="how long rows are hot")
    periods.add_argument("--cold-days", type=int, help="how long rows are kept")
    typed.add_argument("--input-format", choices=("parquet", "json"), default="parquet")
    rows = argparse.ArgumentParser(add_help=False, parents=[typed])
    rows.add_argument("path", help="a file, folder or pattern")
    rows.add_argument(
        "--batch", help="a name for this input, so that a rerun stores nothing twice"
    )
    text.add_argument("--output", help="a new folder for the whole result as text")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, parents=shared, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        return options

    command(Commands.list)
    command(Commands.create, scope, periods).add_argument("--csv", metavar="PATH")
    options = command(Commands.load)
    options.add_argument("path", help="a file, folder or pattern")
    options.add_argument("--layout", choices=LAYOUTS, default="single")
    options.add_argument(
        "--max-files", type=int, help="leave any further files to the next run"
    )
    command(Commands.write, rows).add_argument("--upsert", action="store_true")
    command(Commands.compact, rows)
    command(Commands.correct, rows)
    command(Commands.expire, periods)
    options = command(Commands.nightly, typed, periods)
    options.add_argument("path", help="a file, folder or pattern of corrections")
    options.add_argument("archive", help="the folder of the table's archive")
    options = command(Commands.upkeep, typed)
    options.add_argument("readings", help="a file, folder or pattern")
    options.add_argument("corrections", help="a file, folder or pattern")
    command(Commands.history, text)
    options = command(Commands.restore)
    options.add_argument(
        "source",
        help="an unload's folder, a part of an archive, a folder with export_runs.parquet, or a manifest",
    )
    options.add_argument(
        "--metadata", metavar="PATH", help="the metadata file that goes with a manifest"
    )
    options = command(Commands.analyze, scope)
    options.add_argument("output", help="the folder for the results")
    options.add_argument(
        "--only", nargs="+", choices=analyses.ANALYSES, default=tuple(analyses.ANALYSES)
    )
    command(Commands.query, text).add_argument("sql")
    options = command(Commands.report, text)
    options.add_argument("name", nargs="?", choices=plans.all_queries(), metavar="name")
    options.add_argument("--tables", default=".", help="the folder of the raw tables")
    options = command(Commands.unload)
    options.add_argument("target", help="the folder for exports")
    options.add_argument(
        "--prefix",
        help="the export's folder in the target, by default the table's name",
    )
    source = options.add_mutually_exclusive_group()
    source.add_argument("--csv", metavar="PATH")
    source.add_argument("--sql", help="export this query instead of the table")
    options.add_argument("--days", type=float, default=modes.EXPORT_SPAN / DAY)
    options.add_argument("--format", choices=FORMATS, default="csv")
    options.add_argument("--compression", default="gzip")
    options.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")
    options = command(Commands.stream)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("source", help="the folder in which files land")
    options.add_argument(
        "folder", help="the folder for the job's checkpoint and tables"
    )
    options.add_argument("--every", default="1 minute", help="the time between batches")
    options.add_argument(
        "--max-files",
        type=int,
        default=1000,
        help="leave any further files to the next batch",
    )
    options.add_argument(
        "--once", action="store_true", help="stop when all that has landed is processed"
    )
    command(Commands.cleanup)
    command(Commands.released)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidewell").setLevel(logging.INFO)
    spark = spark or build_session()
    with storage.temporary_stages(spark):
        return (
            args.run(
                Commands(
                    spark, Database(spark, args.root, args.database, args.period), args
                )
            )
            or 0
        )
