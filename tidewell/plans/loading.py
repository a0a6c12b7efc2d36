"""Queries that load CSV files and write requests into tables and report rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.numbers import round_half_away
from tidewell.functions.times import MINUTE, bin_time
from tidewell.functions.values import VALUE_COLUMNS
from tidewell.jobs import modes
from tidewell.jobs.load import FileLoader, load
from tidewell.operators.columns import unpivot_pairs, pivot_pairs
from tidewell.plans.common import (
    last_two_hours,
    new_database,
    new_table,
    write_and_read_back,
)
from tidewell.sources import (
    multi_measure_csv,
    single_measure_csv,
    storage,
    write_requests,
)
from tidewell.sources.dataset import read_table
from tidewell.sources.lines import line_time
from tidewell.sources.records import Parsed
from tidewell.sources.table import Table

REQUEST_COLUMNS = (
    "request_id",
    "record_index",
    "dimensions",
    "measure_name",
    "time",
    "version",
    *VALUE_COLUMNS,
)


def _load_and_read_back(
    spark: SparkSession, parsed: Parsed, pairs_column: str = "dimensions"
) -> DataFrame:
    """Load the parsed records into a new table, then read them back and unpivot into ``pairs_column``."""
    table = new_table(spark, "records", "time")
    load(parsed, table, new_table(spark, "quarantine"))
    return unpivot_pairs(table.read(), pairs_column)


def _parse_measure_lines(spark: SparkSession, sf_dir: str) -> Parsed:
    return single_measure_csv.parse(
        read_table(spark, sf_dir, "measure_lines", fan_out=True)
    )


def _parse_shopping_lines(spark: SparkSession, sf_dir: str) -> Parsed:
    return multi_measure_csv.parse(
        read_table(spark, sf_dir, "shopping_lines", fan_out=True)
    )


def create_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a table, load the single-measure files, and report binned percentiles from the stored data."""
    lines = read_table(spark, sf_dir, "measure_lines", fan_out=True)
    return modes.create(
        new_database(spark), "factory_data", last_two_hours(spark), lines
    )


def assign_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each data line in both CSV layouts an event time 50 ms earlier than the previous line's."""
    single = read_table(spark, sf_dir, "measure_lines").withColumn(
        "layout", F.lit("single")
    )
    multi = read_table(spark, sf_dir, "shopping_lines").withColumn(
        "layout", F.lit("multi")
    )
    data_lines = single.unionByName(multi.filter(F.col("line_no") != 0))
    return data_lines.select("layout", "file_id", "line_no", line_time().alias("time"))


def ingest_csv_single(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the single-measure files into a typed table, and return its records."""
    return _load_and_read_back(spark, _parse_measure_lines(spark, sf_dir)).select(
        "file_id", "line_no", "dimensions", "measure_name", "time", *VALUE_COLUMNS
    )


def ingest_csv_single_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine rejected single-measure lines for repair, and return them with the rejection reason."""
    return write_and_read_back(
        _parse_measure_lines(spark, sf_dir).rejects, "quarantine"
    )


def ingest_csv_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate an interrupted single-measure load followed by two restarts, and report what is stored per file."""
    lines = read_table(spark, sf_dir, "measure_lines", fan_out=True)
    work_dir = storage.work_folder(spark, "resumable")

    def create_loader() -> FileLoader:
        records = Table(spark, f"{work_dir}/records", "time")
        quarantine = Table(spark, f"{work_dir}/quarantine")
        ledger = Table(spark, f"{work_dir}/ledger")
        return FileLoader(single_measure_csv.parse, records, quarantine, ledger)

    # The first run stops after quarantining the rejects of two files, before writing any valid records.
    failed_loader = create_loader()
    batch, _ = failed_loader.claim(lines, max_files=2)
    failed_loader.quarantine.append(
        failed_loader.parse(failed_loader.lines_of(batch, lines)).rejects, batch
    )
    create_loader().run(lines)
    create_loader().run(lines)
    return create_loader().stored_per_file()


def ingest_csv_multi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the shopping files into a wide table using each file's own header, and return the records."""
    return _load_and_read_back(
        spark, _parse_shopping_lines(spark, sf_dir), "texts"
    ).select(
        "file_id",
        "line_no",
        "measure_name",
        "time",
        multi_measure_csv.dimensions().alias("dimensions"),
        multi_measure_csv.text_measures().alias("text_measures"),
        "number_name",
        multi_measure_csv.number_value().alias("number_value"),
    )


def ingest_csv_multi_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine rejected shopping lines for repair, and return them with the rejection reason."""
    return write_and_read_back(
        _parse_shopping_lines(spark, sf_dir).rejects, "quarantine"
    )


def multi_to_single_measure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the shopping records as narrow rows, one per measure, for the single-measure analyses."""
    table = new_table(spark, "narrow", "time")
    narrow = multi_measure_csv.to_single_measure(
        _parse_shopping_lines(spark, sf_dir).staged().records
    )
    table.append(pivot_pairs(narrow, table.schema))
    columns = [
        "file_id",
        "line_no",
        "field_no",
        "time",
        "measure_name",
        "measure_varchar",
        "measure_double",
    ]
    return table.read().select(*columns)


def shopping_binned_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate record counts, distinct visits and amounts per shop and minute."""
    shop = multi_measure_csv.get_dimension_value("shop")
    visit = multi_measure_csv.get_dimension_value("visit")
    amount = multi_measure_csv.number_value()
    return (
        _parse_shopping_lines(spark, sf_dir)
        .records.groupBy(
            shop.alias("shop"), bin_time("time", MINUTE).alias("binned_timestamp")
        )
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(visit).alias("visit_count"),
            F.count(amount).alias("amount_count"),
            round_half_away(F.sum(amount)).alias("amount_total"),
        )
    )


def write_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append valid records from the write requests to a table, inferring its dimension columns from the data."""
    return _load_and_read_back(
        spark, write_requests.parse(read_table(spark, sf_dir, "write_requests"))
    ).select(*REQUEST_COLUMNS)


def write_common_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the write requests into records, filling in each request's common attributes."""
    return write_requests.explode_requests(
        read_table(spark, sf_dir, "write_requests")
    ).drop("sent_at")


def write_records_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invalid record's request ID, index and reason. The quarantine table also stores its raw fields."""
    rejects = write_requests.parse(read_table(spark, sf_dir, "write_requests")).rejects
    return write_and_read_back(rejects, "quarantine").select(
        "request_id", "record_index", "reason"
    )


def dimension_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the dimension names in the write requests, with their first-seen time and cardinality."""
    return write_requests.build_dimension_catalog(
        read_table(spark, sf_dir, "write_requests")
    )
