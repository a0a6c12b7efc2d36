"""Reference time and inputs shared by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analyses import MEASURE, Scope
from tidewell.functions.times import parse_moment
from tidewell.operators import selection
from tidewell.sources import storage
from tidewell.sources.catalog import Database
from tidewell.sources.dataset import read_table
from tidewell.sources.table import Table

DATABASE = "telemetry"

# Session config key for the reference time (an ISO string), and its default, which matches the sample tables.
CLOCK_CONFIG_KEY = "spark.tidewell.now"
NOW = datetime(2025, 3, 10, 1, tzinfo=UTC)


def now(spark: SparkSession) -> datetime:
    """Return the timestamp that queries treat as the current time."""
    return parse_moment(spark.conf.get(CLOCK_CONFIG_KEY, NOW.isoformat()))


def last_two_hours(spark: SparkSession) -> Scope:
    """Return the scope used by the standard analyses."""
    return Scope(now=now(spark))


def readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw readings table."""
    return read_table(spark, sf_dir, "readings")


def factory_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings with a non-null ``factory``."""
    return readings(spark, sf_dir).filter(F.col("factory").isNotNull())


def still_water(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Return the full history of still water points, with ``factory`` and any additional ``columns``."""
    return selection.points(
        factory_readings(spark, sf_dir), ["factory", *columns], MEASURE
    )


def recent_still_water(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last two hours of still water points with a non-null ``factory``."""
    return last_two_hours(spark).points(readings(spark, sf_dir))


def new_database(spark: SparkSession) -> Database:
    """Return an empty database in a new working directory."""
    return Database(spark, storage.work_folder(spark, "warehouse"), DATABASE)


def new_table(spark: SparkSession, name: str, time_column: str | None = None) -> Table:
    """Return a handle to an unwritten table in a new working directory."""
    return Table(spark, storage.work_folder(spark, name), time_column)


def write_and_read_back(
    df: DataFrame, name: str, time_column: str | None = None
) -> DataFrame:
    """Write ``df`` to a new table and read it back."""
    table = new_table(df.sparkSession, name, time_column)
    table.replace(df)
    return table.read()
