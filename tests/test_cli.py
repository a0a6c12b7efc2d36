"""Tests for the CLI. Each command reopens the warehouse to simulate a separate process."""

import gzip
import json

import pytest

from tests.helpers import simulate_new_process
from tests.test_load import MULTI, SINGLE_MEASURE_LINES
from tidewell.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args) -> list[str]:
        common_args = [
            "--root",
            tmp_path / "warehouse",
            "--database",
            "plant",
            "--now",
            "2024-01-01T00:00:10",
        ]
        with simulate_new_process():
            assert main([str(arg) for arg in (*common_args, *args)], spark) == 0
        return capsys.readouterr().out.splitlines()

    yield run_cli
    spark.sql("DROP DATABASE IF EXISTS plant CASCADE")


@pytest.fixture
def land(tmp_path):
    def write_input_file(name: str, lines: list[str]):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
        return path

    return write_input_file


def count(run, table="factory_data") -> list[str]:
    return run("query", f"SELECT count(*) AS n FROM plant.{table}")


def test_create_prints_report_and_cleanup_drops_table(spark, run, land):
    assert run("cleanup") == run("create") == []
    aggregates = "avg_still_water=60.0, p90_still_water=60.0, p95_still_water=60.0, p99_still_water=60.0"
    for _ in range(2):
        assert run(
            "create", "--csv", land("a.csv", SINGLE_MEASURE_LINES), "--factory", "A"
        ) == [
            f"{{province=p1, region=r1, factory=A, binned_timestamp=2024-01-01 00:00:00.000000, {aggregates}}}"
        ]
        assert count(run) == count(run, "factory_data_quarantine") == ["{n=3}"]
    database, table, _ = run()
    assert database == "plant" and "'hot_hours': 24, 'cold_days': 7" in table

    cleanup_output = run("cleanup")
    assert run("cleanup") == cleanup_output and run("list") == []
    assert not spark.catalog.databaseExists("plant")
    assert len(cleanup_output) == 4 and [
        line.split()[-1] for line in cleanup_output
    ] == run("released")


def test_load_ingests_each_file_once(run, land, tmp_path):
    land("in/first file.csv", SINGLE_MEASURE_LINES)
    land("in/second.csv", SINGLE_MEASURE_LINES[:1])
    assert run("load", tmp_path / "in", "--max-files", 1) == [
        "LoadReport(written=3, rejected=3)"
    ]
    assert run("load", tmp_path / "in") == ["LoadReport(written=1, rejected=0)"]
    assert run("load", tmp_path / "in") == ["LoadReport(written=0, rejected=0)"]
    assert run("analyze", tmp_path / "results", "--only", "resampled_count") == [
        "{query_no=11, analysis=resampled_count, row_count=2, error=NULL}"
    ]
    tier_counts, *remaining_lines = run(
        "--now", "2024-01-03", "expire", "--cold-days", 1
    )
    assert (
        tier_counts == "0 hot, 0 cold, 4 expired"
        and [line[:9] for line in remaining_lines] == ["not freed"] * 2
    )


def test_unload_loads_exports_and_previews(run, land, tmp_path):
    report = run(
        "unload",
        tmp_path / "out",
        "--csv",
        land("shop.csv", MULTI),
        "--partition-by",
        "action",
    )
    assert (
        report[0].startswith("2 rows in 2 files")
        and "action" not in report[1]
        and len(report) == 4
    )
    statement = "SELECT shop, sum(amount) AS total FROM plant.factory_data WHERE time > ago(INTERVAL 1 HOUR) GROUP BY 1"
    report = run(
        "unload",
        tmp_path / "out",
        "--prefix",
        "totals",
        "--format",
        "parquet",
        "--sql",
        statement,
    )
    assert report[2:] == ["{shop=s1, total=2.5}"]


def test_write_requests_and_corrections_apply_to_table_loaded_from_csv(
    run, land, tmp_path
):
    run("create", "--csv", land("a.csv", SINGLE_MEASURE_LINES[:1]))
    source = {"province": "p1", "region": "r1", "factory": "A"}
    metadata = {
        "sent_at": "2024-01-01T00:01:00Z",
        "measure_name": "still_water",
        "version": 2,
    }
    correction = {
        **source,
        **metadata,
        "correction_id": 1,
        "time": "2024-01-01T00:00:10Z",
        "measure_double": 61.0,
    }
    corrections_path = land("c.json", [json.dumps(correction)])
    assert run("correct", corrections_path, "--input-format", "json") == [
        "{outcome=updated, count=1}"
    ]

    dimensions = [{"name": name, "value": value} for name, value in source.items()]
    record = {
        **metadata,
        "dimensions": dimensions,
        "time": "1704067210000",
        "measure_type": "DOUBLE",
        "measure_value": "9",
    }
    requests_path = land(
        "r.json", [json.dumps({**metadata, "request_id": 1, "records": [record]})]
    )
    assert run("write", requests_path, "--input-format", "json", "--upsert") == [
        "{outcome=version_conflict, count=1}"
    ]
    assert run("write", requests_path, "--input-format", "json") == [
        "LoadReport(written=1, rejected=0)"
    ]
    nightly_args = [
        "--now",
        "2024-02-01",
        "nightly",
        corrections_path,
        tmp_path / "archive",
        "--input-format",
        "json",
    ]
    assert (
        run(*nightly_args)[0] == "2 rows archived"
        and run(*nightly_args)[0] == "0 rows archived"
    )


def test_nightly_applies_new_corrections_from_same_path_on_same_day(
    run, land, tmp_path
):
    run("create", "--csv", land("a.csv", SINGLE_MEASURE_LINES[:1]))
    series_key = {
        "province": "p1",
        "region": "r1",
        "factory": "A",
        "measure_name": "still_water",
    }
    for version in (2, 3):
        timestamps = {"sent_at": "2024-01-01T00:01:00Z", "time": "2024-01-01T00:00:10Z"}
        correction = {
            **series_key,
            **timestamps,
            "correction_id": version,
            "version": version,
            "measure_double": version,
        }
        run(
            "nightly",
            land("c.json", [json.dumps(correction)]),
            tmp_path / "archive",
            "--input-format",
            "json",
        )
    assert run("query", "SELECT version FROM plant.factory_data") == ["{version=3}"]


def test_compact_load_and_restore_preserve_existing_records(
    run, land, awkward_dir, tmp_path
):
    reading = {
        "reading_id": 1,
        "province": "p",
        "region": "r",
        "measure_name": "still_water",
        "measure_double": 1,
    }
    timestamps = {"time": "2024-01-01T00:00:00Z", "arrived_at": "2024-01-01T00:00:00Z"}

    def compact(factory):
        log_path = land(
            f"{factory}.json",
            [json.dumps({**reading, **timestamps, "factory": factory})],
        )
        return run("compact", log_path, "--input-format", "json")

    assert compact("X") == ["1 records stored"]
    run("load", land("in/a.csv", SINGLE_MEASURE_LINES[:1]))
    assert compact("Y") == ["1 records stored"] and compact("X") == ["0 records stored"]
    assert any("missing_file" in line for line in run("restore", awkward_dir))
    assert count(run, "factory_data WHERE export_id IS NULL") == ["{n=3}"]
    for factory in "XA":
        [line] = run(
            "analyze",
            tmp_path / "results",
            "--only",
            "binned_average",
            "--factory",
            factory,
        )
        assert "row_count=0" not in line


def test_unload_restore_round_trip_preserves_all_dimensions(run, land, tmp_path):
    run("create", "--csv", land("a.csv", SINGLE_MEASURE_LINES))
    run("unload", tmp_path / "out", "--partition-by", "region")
    restore_args = ["--table", "copy", "restore", tmp_path / "out" / "factory_data"]
    assert run(*restore_args) == ["3 records restored"] and run(*restore_args) == [
        "0 records restored"
    ]
    statement = "SELECT region, factory, line, time, measure_double, measure_varchar FROM plant.{} ORDER BY time"
    assert run("query", statement.format("copy")) == run(
        "query", statement.format("factory_data")
    )


def test_restore_from_standalone_manifest_reports_corrupt_and_missing_files(
    run, land, tmp_path
):
    partition_dir = tmp_path / "foreign" / "region=a%2Fb"
    partition_dir.mkdir(parents=True)
    compressed = gzip.compress(
        b"h1,m,2024-01-01 00:00:01.500000000,2.5\nh2,m,2024-01-01 00:00:01.500000000,3.5\n"
    )
    (partition_dir / "whole.gz").write_bytes(compressed)
    # Truncate this file to simulate corruption.
    (partition_dir / "cut.gz").write_bytes(compressed[:-5])
    urls = [
        {"url": str(partition_dir / name)} for name in ("whole.gz", "cut.gz", "gone.gz")
    ]
    column_types = {
        "region": "VARCHAR",
        "host": "VARCHAR",
        "measure_name": "VARCHAR",
        "time": "TIMESTAMP",
    }
    column_types["measure_value::double"] = "DOUBLE"
    columns = [
        {"Name": name, "Type": {"ScalarType": scalar_type}}
        for name, scalar_type in column_types.items()
    ]
    manifest_path = land("manifest.json", [json.dumps({"result_files": urls})])
    metadata_path = land("metadata.json", [json.dumps({"ColumnInfo": columns})])
    summary, *problems = run("restore", manifest_path, "--metadata", metadata_path)
    assert summary == "2 records restored"
    problem_suffixes = sorted(line.rpartition("/")[2] for line in problems)
    assert problem_suffixes == [
        "cut.gz, problem=broken_file}",
        "gone.gz, problem=missing_file}",
    ]
    assert run(
        "query",
        "SELECT region, time, measure_double FROM plant.factory_data WHERE host = 'h2'",
    ) == ["{region=a/b, time=2024-01-01 00:00:01.500000, measure_double=3.5}"]


def test_upkeep_retains_history_and_rejects_corrections_after_expiry(run, land):
    record = {
        "factory": "A",
        "measure_name": "m",
        "time": "2023-01-01T00:00:00Z",
        "measure_double": 1,
    }
    readings_path = land(
        "r.json",
        [json.dumps({**record, "reading_id": 1, "arrived_at": record["time"]})],
    )
    late_correction = {
        **record,
        "correction_id": 1,
        "sent_at": "2024-01-01T12:00:00Z",
        "version": 2,
        "measure_double": 2,
    }
    upkeep_args = [
        "upkeep",
        readings_path,
        land("c.json", [json.dumps(late_correction)]),
        "--input-format",
        "json",
    ]
    assert run(*upkeep_args) == ["0 hot, 0 cold, 1 expired"]
    assert run("--now", "2024-01-02", *upkeep_args) == ["0 hot, 0 cold, 0 expired"]
    [hourly_rollup] = run("history")
    assert "max_value=1.0, tier=expired" in hourly_rollup
    assert run("query", "SELECT reason FROM plant.factory_data_rejects") == [
        "{reason=expired}"
    ]


def test_report_lists_builtin_queries_and_respects_now_option(
    run, awkward_dir, tmp_path
):
    assert any(
        line.startswith("gapfill_spline: 30-second means") for line in run("report")
    )
    report_args = ["report", "fleet_mean", "--tables", awkward_dir]
    assert run("--now", "2030-01-01", *report_args) == [
        "{value_count=0, fleet_avg_still_water=NULL}"
    ]
    run("--now", "2025-03-10", *report_args, "--output", tmp_path / "text")
    assert "NULL" not in next((tmp_path / "text").glob("part-*")).read_text()


def test_streaming_load_ingests_each_file_once(run, land, tmp_path):
    for file_count, name in enumerate(["a.csv", "b.csv"], start=1):
        land(f"in/{name}", SINGLE_MEASURE_LINES)
        records = run("stream", "load", tmp_path / "in", tmp_path / "job", "--once")
        assert (
            len(records) == 3 * file_count
            and sum("line_no=2" in record for record in records) == file_count
        )
