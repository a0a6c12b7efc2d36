"""Round-trip tests for writing and reading exports."""

import csv
import gzip
import json
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.helpers import (
    assert_rows,
    at,
    collect_dicts,
    make_df,
    run_sql,
    stop_before_publishing,
)
from tidewell.plans import exporting
from tidewell.plans.common_sql import FINITE_FILTER, IS_DUE_FOR_EXPORT
from tidewell.sources.exports import Export, export, export_part


def local(url: str) -> Path:
    return Path(unquote(urlparse(url).path))


@pytest.mark.parametrize("columns", [1, 2, 3])
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, columns):
    # Generate random strings from the characters that CSV treats specially.
    rng = random.Random(columns)
    random_strings = [
        "".join(rng.choices('",\\\n\r\t \0#Né😀\ufeff\ufffe\u2028', k=rng.randrange(6)))
        for _ in range(3000)
    ]
    texts = (
        [None] * 100 + EDGE_CASE_STRINGS * 20 + random_strings + ['"long",\n' * 40_000]
    )
    rows = [("\ufeffstart",) * columns] + [
        (text, *rng.choices(texts, k=columns - 1)) for text in texts
    ]
    schema = ", ".join(f"c{i} string" for i in range(columns))
    assert_rows(export(make_df(spark, schema, rows), str(tmp_path)).read(), rows)


@pytest.mark.parametrize(
    ("file_format", "compression"),
    [("csv", "gzip"), ("CSV", "none"), ("parquet", "gzip")],
)
def test_round_trip_preserves_all_data_types(spark, tmp_path, file_format, compression):
    schema = """`a.b` double, n bigint, ok boolean, time timestamp, day date, price decimal(20, 3), raw binary,
                series array<struct<time:timestamp,value:double>>, origin struct<name:string>,
                tags map<string,string>"""
    times = [
        at(0.000001),
        datetime(1500, 2, 3, tzinfo=UTC),
        datetime(2024, 11, 3, 4, 0, tzinfo=UTC),
    ]
    doubles = [
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
    ]
    day, price = date(1969, 1, 2), Decimal("1.500")
    rows = [
        (
            value,
            -(2**63),
            False,
            time,
            day,
            price,
            b"\0\xff",
            [(time, value), None],
            ("",),
            [("k", None)],
        )
        for value, time in zip(doubles, times * 2)
    ]
    rows += [(None,) * 10, (*(None,) * 6, b"", [], (None,), [])]
    source_df = make_df(spark, schema, rows)
    export(source_df, str(tmp_path), file_format, compression)
    result_df = Export.latest(spark, str(tmp_path)).read()
    assert result_df.schema.simpleString() == source_df.schema.simpleString()
    assert_rows(result_df, source_df, tolerance=0)


def test_export_writes_gzipped_csv_with_manifest_and_metadata(spark, tmp_path):
    df = make_df(
        spark, "region string, note string, time timestamp", [("007", 'a,"b"', at(1.5))]
    )
    export_dir = local(export(df, str(tmp_path), partition_by=["region"]).folder)
    [entry] = json.loads(next(export_dir.glob("manifest-*.json")).read_text())[
        "result_files"
    ]
    assert local(entry["url"]).parent == export_dir / "results" / "region=007"
    with gzip.open(local(entry["url"]), "rt", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [['a,"b"', "2024-01-01 00:00:01.500000"]]
    columns = json.loads((export_dir / "metadata.json").read_text())["ColumnInfo"]
    column_types = [
        (column["Name"], column["Type"]["ScalarType"]) for column in columns
    ]
    assert column_types == [
        ("region", "VARCHAR"),
        ("note", "VARCHAR"),
        ("time", "TIMESTAMP"),
    ]


def test_partition_values_round_trip_as_strings(spark, tmp_path):
    partition_values = ["007", "7", "1e3", "A", "a", "a ", " ", "öst", "NULL", None]
    partition_values += [
        "a/b=c",
        "%41+",
        "*",
        "{x,y}",
        "[z]",
        "..",
        "_x",
        "a:b",
        "x\\y",
        "line\nbreak",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [(a, b, 1) for a, b in zip(partition_values, reversed(partition_values))]
    source_df = make_df(spark, "a string, b string, n int", [*rows, ("", "", 2)])
    exported = export(source_df, str(tmp_path), partition_by=["b", "a"])
    assert_rows(exported.read(), [*rows, (None, None, 2)])


@pytest.mark.parametrize("partition_by", [(), ("a",)])
def test_empty_dataframe_produces_valid_export(spark, tmp_path, partition_by):
    exported = export(
        make_df(spark, "a string, b int", []), str(tmp_path), partition_by=partition_by
    )
    assert (exported.row_count, exported.read().columns, exported.read().count()) == (
        0,
        ["a", "b"],
        0,
    )


def test_interrupted_export_has_no_manifest_and_reruns_add_no_duplicates(
    spark, tmp_path
):
    prefix = str(tmp_path)
    with stop_before_publishing("/manifest-"):
        export(spark.range(9), prefix)
    with pytest.raises(FileNotFoundError):
        Export.latest(spark, prefix)
    export(spark.range(9), prefix)
    export(spark.range(5), prefix)
    with stop_before_publishing("/manifest-"):
        export(spark.range(7), prefix)
    assert_rows(Export.latest(spark, prefix).read(), spark.range(5))
    assert Export.latest(spark, prefix).preview(limit=9, offset=1).count() == 4


def test_incremental_export_lists_only_committed_parts(spark, tmp_path):
    df = spark.range(4).withColumn("side", F.col("id") > 1)
    export_dir = str(tmp_path)
    export_part(df, export_dir, 0, ["side"])
    with stop_before_publishing("/manifest-"):
        export_part(df, export_dir, 1, ["side"])
    assert_rows(Export.open(spark, export_dir).read(), df)
    for part_number in (1, 1, 0):
        export_part(df, export_dir, part_number, ["side"])
    assert_rows(Export.open(spark, export_dir).read(), df.union(df))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_partitioned_export_contains_last_two_days(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    summary_df = exporting.export_partitioned(spark, data_dir)
    expected_sql = f"""
        SELECT nullif(region, ''), nullif(measure_name, ''), count(*), count(DISTINCT factory), min(time), max(time),
               avg(measure_double) {FINITE_FILTER}
        FROM readings WHERE {IS_DUE_FOR_EXPORT} GROUP BY 1, 2"""
    assert_rows(
        summary_df.drop("file_columns", "file_count"), run_sql(expected_sql, data_dir)
    )
    for row in collect_dicts(summary_df):
        assert (
            row["file_count"] >= 1
            and len(row["file_columns"]) == 10
            and "region" not in row["file_columns"]
        )
