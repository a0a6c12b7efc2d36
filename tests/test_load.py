"""Tests for file loading. All CSV lines, including the malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    at,
    collect_dicts,
    make_df,
    get_physical_plan,
    stop_before_publishing,
)
from tidewell.jobs.load import FileLoader, LoadReport, load
from tidewell.operators.columns import (
    to_column_name,
    dimension_value,
    unpivot_pairs,
    pivot_pairs,
)
from tidewell.session import default_settings
from tidewell.sources import multi_measure_csv, single_measure_csv
from tidewell.sources.lines import read_lines
from tidewell.sources.table import Table

SINGLE_MEASURE_LINES = [
    "province,p1,region,r1,factory,A,still_water,60.0,DOUBLE",
    "factory,B,province,p1,region,r1,still_water,20.5,DOUBLE",
    "province,p1,region,r1,line,L2,status,running,VARCHAR",
    "province,p1,region,r1,factory,A,still_water,abc,DOUBLE",
    "province,p1,region,r1,factory,A,still_water,1,BLOB",
    "province,p1,region",
]
MULTI = [
    "shop,country,device,visit,customer,action,file_time,search,item,category,amount",
    "s1,NL,phone,v1,c1,search,ignored,water,,,",
    "s1,NL,phone,v1,,buy,ignored,,i9,drinks,2.5",
    "s1,NL,phone,v1,c1,leave,ignored,,,,",
]


def lines_of(spark, *files):
    rows = [
        (file_id, line_no, at(0), line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines)
    ]
    return make_df(spark, "measure_lines", rows)


def make_loader(spark, base_dir):
    quarantine = Table(spark, base_dir / "quarantine")
    ledger = Table(spark, base_dir / "ledger")
    return FileLoader(
        single_measure_csv.parse,
        Table(spark, base_dir / "records", "time"),
        quarantine,
        ledger,
    )


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    lines = ["" if number % 7 == 0 else f"line {number} é" for number in range(3000)]
    (tmp_path / "plain.csv").write_bytes("\n".join(lines).encode() + b"\n")
    (tmp_path / "windows file.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, str(tmp_path), at(0))
    assert_rows(lines_df.select("line_no", "line"), [*enumerate(lines)] * 3)
    assert lines_df.select("file_id", "line_no").distinct().count() == 9000


def test_single_measure_csv_loads_typed_rows_with_one_column_per_dimension(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "records", "time")
    quarantine = Table(spark, tmp_path / "quarantine")
    assert load(
        single_measure_csv.parse(lines_of(spark, SINGLE_MEASURE_LINES[:1])),
        table,
        quarantine,
    ) == LoadReport(1, 0)
    assert "line" not in table.schema.names
    assert load(
        single_measure_csv.parse(lines_of(spark, SINGLE_MEASURE_LINES)),
        table,
        quarantine,
    ) == LoadReport(3, 3)
    first_row = ("A", None, at(0), 60.0, None)
    assert_rows(
        table.read().select(
            "factory", "line", "time", "measure_double", "measure_varchar"
        ),
        [
            first_row,
            first_row,
            ("B", None, at(-0.05), 20.5, None),
            (None, "L2", at(-0.1), None, "running"),
        ],
    )
    expected_reasons = [(3, "bad_value"), (4, "unknown_type"), (5, "malformed_row")]
    assert_rows(quarantine.read().select("line_no", "reason"), expected_reasons)


def test_multi_measure_csv_loads_wide_rows_using_per_file_header(spark, tmp_path):
    table = Table(spark, tmp_path / "records", "time")
    quarantine = Table(spark, tmp_path / "quarantine")
    assert load(
        multi_measure_csv.parse(lines_of(spark, MULTI)), table, quarantine
    ) == LoadReport(2, 1)
    renamed_lines = [MULTI[0].replace("amount", "price"), MULTI[2]]
    assert load(
        multi_measure_csv.parse(lines_of(spark, renamed_lines)), table, quarantine
    ) == LoadReport(1, 0)
    assert_rows(
        table.read().select("time", "customer", "search", "amount", "price"),
        [
            (at(-0.05), "c1", "water", None, None),
            (at(-0.1), "", None, 2.5, None),
            (at(-0.05), "", None, None, 2.5),
        ],
    )


def test_header_is_applied_to_every_shard_of_large_file(spark):
    sparse_lines_df = lines_of(spark, MULTI).withColumn(
        "line_no", F.col("line_no") * 3_000_000_007
    )
    assert multi_measure_csv.parse(sparse_lines_df).records.count() == 2


def test_pivot_maps_each_name_to_unique_column_regardless_of_existing_schema(
    spark, tmp_path
):
    edge_cases = [
        "Factory",
        "a.b",
        "a b",
        "",
        "`",
        "time",
        "version",
        "_slice",
        "ü",
        "x" * 70 + "a",
        "x" * 70 + "b",
        "tags",
    ]
    first_names = [*edge_cases, *(f"n{number}" for number in range(300))]
    second_names = ["factory", to_column_name("a.b"), *edge_cases]
    table = Table(spark, tmp_path, "time")
    schema = "time timestamp, tags array<struct<name:string,value:string>>"
    for names in (first_names, second_names):
        df = make_df(spark, schema, [(at(0), [(name, f"v{name}")]) for name in names])
        table.append(pivot_pairs(df, table.schema))
    assert len(table.schema) == 1 + len({*first_names, *second_names})
    stored_df = table.read()
    assert_rows(
        unpivot_pairs(stored_df, "tags").select("tags"),
        [([(name, f"v{name}")],) for name in first_names + second_names],
    )
    dimension_cols = [
        dimension_value(stored_df.schema, name) for name in ("Factory", "never")
    ]
    actual_df = stored_df.agg(*map(F.max, ["factory", "n299", *dimension_cols]))
    assert_rows(actual_df, [("vfactory", "vn299", "vFactory", None)])


def test_type_conflicts_across_files_create_type_suffixed_columns(spark, tmp_path):
    table = Table(spark, tmp_path / "records", "time")
    quarantine = Table(spark, tmp_path / "quarantine")
    conflicting_lines = [
        MULTI[0].replace("amount", "factory").replace("shop", "amount"),
        MULTI[2],
    ]
    for lines in ([MULTI[0], MULTI[2]], conflicting_lines):
        load(multi_measure_csv.parse(lines_of(spark, lines)), table, quarantine)
    stored_df = table.read().select("amount", "amount__string", "factory__double")
    assert_rows(stored_df, [(2.5, None, None), (None, "s1", 2.5)])


def test_load_reads_each_line_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    lines_df = lines_of(spark, SINGLE_MEASURE_LINES)
    parsed = single_measure_csv.parse(lines_df.mapInArrow(count_reads, lines_df.schema))
    load(
        parsed,
        Table(spark, tmp_path / "records", "time"),
        Table(spark, tmp_path / "quarantine"),
    )
    assert read_count.value == len(SINGLE_MEASURE_LINES)


def test_ledger_join_spreads_large_file_across_partitions(spark, tmp_path):
    lines_df = lines_of(spark, SINGLE_MEASURE_LINES).withColumn(
        "line_no", F.col("line_no") * 70_001
    )
    loader = make_loader(spark, tmp_path)
    batch, _ = loader.claim(lines_df)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        claimed_df = loader.lines_of(batch, lines_df)
        assert "Broadcast" not in get_physical_plan(claimed_df)
        task_rows = collect_dicts(
            claimed_df.select(F.spark_partition_id().alias("task"))
        )
    assert (
        len(task_rows) == len(SINGLE_MEASURE_LINES)
        and len({row["task"] for row in task_rows}) > 2
    )


@pytest.mark.parametrize(
    ("table", "after"),
    [("ledger", 0), ("records", 0), ("quarantine", 0), ("ledger", 1)],
)
def test_load_interrupted_at_any_step_resumes_without_duplicates(
    spark, tmp_path, table, after
):
    with stop_before_publishing(f"{table}/versions", after):
        make_loader(spark, tmp_path).run(
            lines_of(spark, SINGLE_MEASURE_LINES, SINGLE_MEASURE_LINES)
        )
    loader = make_loader(spark, tmp_path)
    assert not loader.ledger.exists or loader.finished_files().isEmpty()

    all_lines_df = lines_of(
        spark, SINGLE_MEASURE_LINES, SINGLE_MEASURE_LINES, SINGLE_MEASURE_LINES[3:]
    )
    make_loader(spark, tmp_path).run(all_lines_df)
    assert make_loader(spark, tmp_path).run(all_lines_df) == LoadReport(0, 0)
    full_file_stats = (6, 3, 3, at(-0.1), at(0))
    assert_rows(
        make_loader(spark, tmp_path).stored_per_file(),
        [(0, *full_file_stats), (1, *full_file_stats), (2, 3, 0, 3, None, None)],
    )


def test_landing_files_stay_pending_after_interrupted_load(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("a [1].csv", "b 100%.csv", "c{x}.csv"):
        (landing_dir / name).write_text(SINGLE_MEASURE_LINES[0])
    (landing_dir / "0 empty.csv").touch()

    def load_pending_files():
        loader = make_loader(spark, tmp_path)
        return loader.run(
            read_lines(spark, loader.pending_paths(str(landing_dir)), at(0)),
            max_files=1,
        )

    with stop_before_publishing("records/versions"):
        load_pending_files()
    assert [load_pending_files().written, load_pending_files().written] == [2, 1]
    assert make_loader(spark, tmp_path).pending_paths(str(landing_dir)) == []


def test_resumed_load_fails_when_claimed_files_are_missing(spark, tmp_path):
    with stop_before_publishing("records/versions"):
        make_loader(spark, tmp_path).run(
            lines_of(spark, SINGLE_MEASURE_LINES, SINGLE_MEASURE_LINES)
        )
    with pytest.raises(FileNotFoundError):
        make_loader(spark, tmp_path).run(lines_of(spark, SINGLE_MEASURE_LINES))
    assert collect_dicts(make_loader(spark, tmp_path).finished_files()) == []
