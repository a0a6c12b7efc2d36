"""Helpers for building small test inputs and comparing results."""

import math
import re
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.sources import storage
from tidewell.sources.dataset import SCHEMAS, table_path

START = datetime(2024, 1, 1, tzinfo=UTC)
POINTS_SCHEMA = "factory string, time timestamp, value double"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a raw table name. Omitted values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def read_raw_rows(folder: str, table_name: str) -> list[dict]:
    """Read a raw table without Spark."""
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL on the raw tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(value, include_floats: bool):
    if isinstance(value, float):
        return (
            (2, 0)
            if include_floats and math.isnan(value)
            else (1, value if include_floats else 0)
        )
    if isinstance(value, (tuple, list, dict)):
        return (1, [_sort_key(item, include_floats) for item in _nested_values(value)])
    return (0, 0) if value is None else (1, value)


def _nested_values(value: tuple | list | dict):
    return value.values() if isinstance(value, dict) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, (tuple, list, dict)) and isinstance(
        expected, (tuple, list, dict)
    ):
        pairs = zip(_nested_values(actual), _nested_values(expected))
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    return False


def _timestamps_to_int64(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_struct(data_type):
        return pa.struct(
            {field.name: _timestamps_to_int64(field.type) for field in data_type}
        )
    if pa.types.is_list(data_type):
        return pa.list_(_timestamps_to_int64(data_type.value_type))
    return pa.int64() if pa.types.is_timestamp(data_type) else data_type


def _columns_match(actual: pa.Table, expected: pa.Table, tolerance: float) -> bool:
    """Compare by column as a fast path for large results. On a mismatch, the caller falls back to comparing rows."""

    def get_sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
        table = table.cast(pa.schema(_timestamps_to_int64(pa.struct(table.schema))))
        sort_fields = [
            field for field in table.schema if not pa.types.is_nested(field.type)
        ]
        sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
        return (
            table.sort_by(
                [(pc.field(field.name), "ascending") for field in sort_fields]
            )
            if sort_fields
            else table
        ).columns

    return actual.shape == expected.shape and all(
        left.equals(right) or _is_close(left.to_pylist(), right.to_pylist(), tolerance)
        for left, right in zip(get_sorted_columns(actual), get_sorted_columns(expected))
    )


def assert_rows(
    actual, expected, tolerance: float = 1e-9, ordered: bool = False
) -> None:
    """Assert that two results have the same rows, including duplicates, with doubles equal within a tolerance."""
    results = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    if (
        not ordered
        and all(isinstance(result, pa.Table) for result in results)
        and _columns_match(*results, tolerance)
    ):
        return
    actual_rows, expected_rows = (
        collect_tuples(result) if isinstance(result, pa.Table) else list(result)
        for result in results
    )
    if not ordered:
        for result in (actual_rows, expected_rows):
            result.sort(key=lambda row: (_sort_key(row, False), _sort_key(row, True)))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffled row count, accurate to three significant digits per shuffle."""
    df._jdf.queryExecution().toRdd().count()
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+).*\n.*- Exchange",
        get_physical_plan(df),
    )
    return int(sum(map(float, counts)))


@contextmanager
def shuffles_of_writes():
    """Yield a list that records ``count_shuffled_rows`` for each Parquet write in the block."""
    original_write = DataFrameWriter.parquet
    counts = []

    def count_and_write(writer, *args, **options):
        counts.append(count_shuffled_rows(writer._df.select("*")))
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", count_and_write):
        yield counts


def simulate_new_process():
    """Return a context manager in which earlier writes are treated as belonging to a previous run."""
    return mock.patch.object(storage, "_made_in_this_run", set())


def count_parquet_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including files no table references anymore."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(
    path_part: str, after: int = 0, raises: type[Exception] = SimulatedCrash
):
    """Let ``after`` files matching ``path_part`` be published, then simulate a crash just before the next one."""
    original_publish = storage.publish_text
    published_paths = []

    def publish_or_crash(spark, path, text):
        if path_part in path:
            if len(published_paths) == after:
                raise SimulatedCrash(path)
            published_paths.append(path)
        original_publish(spark, path, text)

    with mock.patch.object(storage, "publish_text", publish_or_crash), pytest.raises(
        raises
    ):
        yield
