"""Table lifecycle operations: create, unload and clean up."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.analyses import LOCATION, Scope, binned_percentiles
from tidewell.functions.render import render_row
from tidewell.functions.times import DAY
from tidewell.jobs.load import load
from tidewell.jobs.retention import Retention
from tidewell.jobs.statements import run_sql
from tidewell.operators import selection
from tidewell.operators.columns import dimension_value
from tidewell.sources import multi_measure_csv, single_measure_csv
from tidewell.sources.catalog import Database
from tidewell.sources.exports import Export, export
from tidewell.sources.table import Table

log = logging.getLogger(__name__)

EXPORT_SPAN = 2 * DAY

# The companion tables of a table ``t`` are named ``t_<suffix>``.
COMPANION_SUFFIXES = (
    *("quarantine", "rejects", "holdings", "problems", "history"),
    *("ledger", "readings_ledger", "corrections_ledger"),
)


def create(
    database: Database,
    name: str,
    scope: Scope,
    lines: DataFrame | None = None,
    retention: Retention = Retention(),
) -> DataFrame:
    """Drop and recreate the table, load single-measure CSV ``lines`` if given, and return binned percentiles."""
    database.create()
    _drop_with_companions(database, name)
    table = database.table(name, time_column="time")
    table.create(
        StructType.fromDDL("measure_name string, time timestamp"),
        retention.as_properties(),
    )
    if lines is not None:
        load(
            single_measure_csv.parse(lines), table, database.table(f"{name}_quarantine")
        )
    database.register(name)
    return binned_percentiles(read_scoped_readings(table, scope), scope)


def read_scoped_readings(table: Table, scope: Scope) -> DataFrame:
    """Read the data needed to analyze ``scope``. Columns missing from the table are filled with null."""
    df = table.read_from(scope.now - scope.lookback)
    value = (
        F.col("measure_double")
        if "measure_double" in df.columns
        else F.lit(None).cast("double")
    )
    dimensions = [dimension_value(df.schema, name).alias(name) for name in LOCATION]
    return df.select(*dimensions, "measure_name", "time", value.alias("measure_double"))


@dataclass(frozen=True)
class UnloadReport:
    """An export and a preview of the rows read back from its files."""

    export: Export
    preview: list[str]

    def __str__(self) -> str:
        summary = f"{self.export.row_count} rows in {len(self.export.urls)} files under {self.export.folder}"
        columns = f"columns in the files: {', '.join(self.export.layout.file_columns)}"
        return "\n".join([summary, columns, *self.preview])


def unload_rows(
    df: DataFrame, prefix: str, **layout: str | Sequence[str]
) -> UnloadReport:
    """Export a DataFrame under ``prefix`` and preview the written files. ``layout`` is passed to ``export``."""
    exported = export(df, prefix, **layout)
    preview_df = exported.preview().select(render_row(exported.layout.schema))
    log.info(
        "exported %d rows in %d files to %s",
        exported.row_count,
        len(exported.urls),
        exported.folder,
    )
    return UnloadReport(exported, [row[0] for row in preview_df.collect()])


def unload_sql(
    database: Database,
    statement: str,
    now: datetime,
    prefix: str,
    **layout: str | Sequence[str],
) -> UnloadReport:
    """Run a SQL query against the database's tables and export the full result."""
    return unload_rows(run_sql(database, statement, now), prefix, **layout)


def unload_recent(
    df: DataFrame,
    prefix: str,
    now: datetime,
    lookback: timedelta = EXPORT_SPAN,
    **layout: str | Sequence[str],
) -> UnloadReport:
    """Export the rows between ``now - lookback`` and ``now``, inclusive."""
    return unload_rows(selection.between(df, now - lookback, now), prefix, **layout)


def unload(
    database: Database,
    name: str,
    prefix: str,
    now: datetime,
    lines: DataFrame | None = None,
    lookback: timedelta = EXPORT_SPAN,
    **layout: str | Sequence[str],
) -> UnloadReport:
    """Load multi-measure CSV ``lines`` into the table if given, then export all columns for the lookback window."""
    table = database.table(name, time_column="time")
    if lines is not None:
        load(
            multi_measure_csv.parse(lines), table, database.table(f"{name}_quarantine")
        )
    return unload_recent(
        table.read_from(now - lookback), prefix, now, lookback, **layout
    )


def cleanup(database: Database, name: str) -> list[str]:
    """Drop the table, then drop the database if it is empty. A missing table or database is ignored.

    Returns the database's unused directories that remain in storage because earlier runs wrote them.
    """
    _drop_with_companions(database, name)
    database.drop_if_empty()
    return database.released_folders()


def _drop_with_companions(database: Database, name: str) -> None:
    companions = {
        f"{name.lower()}_{suffix}" for suffix in COMPANION_SUFFIXES
    }.intersection(database.table_names())
    for table_name in (*sorted(companions), name):
        database.drop_table(table_name)
