"""Test reads of stored exports against a sequential, pure-Python reference reader."""

import csv
import gzip
import io
import json
import re
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, make_df, get_physical_plan, read_raw_rows
from tidewell.jobs.restore import restore
from tidewell.plans import exporting, lookups, summaries
from tidewell.session import default_settings
from tidewell.sources.export_store import RECORD_COLUMNS, ExportStore
from tidewell.sources.table import Table


def parse_json_list(document, list_name, attribute):
    with suppress(TypeError, ValueError, KeyError):
        if isinstance(entries := json.loads(document)[list_name], list):
            return [(entry or {}).get(attribute) for entry in entries]


def parse_gzip_csv(body):
    with suppress(EOFError, OSError, zlib.error):
        return (
            list(csv.reader(io.StringIO(gzip.decompress(body).decode(), newline="")))
            if body
            else None
        )


def try_convert(convert, text):
    with suppress(TypeError, ValueError):
        return convert(text)


class ReferenceExportStore:
    def __init__(self, folder):
        self.folder = folder
        self.bodies = {
            row["url"]: row["body"] for row in read_raw_rows(folder, "export_objects")
        }
        self.runs = read_raw_rows(folder, "export_runs")
        for run in self.runs:
            run["urls"] = parse_json_list(run["manifest"], "result_files", "url")
            run["names"] = parse_json_list(run["metadata"], "ColumnInfo", "Name")
            run["files"] = [
                parse_gzip_csv(self.bodies.get(url)) for url in run["urls"] or []
            ]

    def records(self):
        for run in (run for run in self.runs if run["names"] is not None):
            data_columns = [
                name for name in run["names"] if name not in (run["partition_by"] or [])
            ]
            for file_no, file_rows in enumerate(run["files"]):
                for row_no, fields in enumerate(file_rows or []):
                    partition_values = [
                        map(unquote, part.split("="))
                        for part in run["urls"][file_no].split("/")
                        if "=" in part
                    ]
                    get_value = {
                        name: text or None
                        for name, text in [
                            *zip(data_columns, fields),
                            *partition_values,
                        ]
                    }.get
                    yield (
                        *(run["export_id"], file_no, row_no),
                        *map(
                            get_value, ("province", "region", "factory", "measure_name")
                        ),
                        try_convert(
                            lambda text: datetime.fromisoformat(text + "Z"),
                            get_value("time"),
                        ),
                        try_convert(float, get_value("measure_value::double")),
                        get_value("measure_value::varchar"),
                    )

    def row_counts(self):
        for run in self.runs:
            counts = (
                len(run["files"]),
                run["files"].count(None),
                sum(len(file_rows or []) for file_rows in run["files"]),
            )
            yield run["export_id"], *((None,) * 3 if run["urls"] is None else counts)

    def restored(self):
        exported_at = {run["export_id"]: run["exported_at"] for run in self.runs}
        records_by_key = defaultdict(list)
        for record in self.records():
            if None not in record[6:8]:
                records_by_key[record[3:8]].append(record)
        for group in records_by_key.values():
            latest = max(
                group,
                key=lambda record: (
                    exported_at[record[0]],
                    record[0],
                    -record[1],
                    -record[2],
                ),
            )
            yield *latest[3:], latest[0], len({record[0] for record in group})


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def by_hand(request):
    return ReferenceExportStore(request.getfixturevalue(request.param))


def test_records(spark, by_hand):
    assert_rows(
        exporting.export_read_back(spark, by_hand.folder),
        by_hand.records(),
        tolerance=0,
    )


def test_row_counts(spark, by_hand):
    counts = list(by_hand.row_counts())
    assert_rows(exporting.export_row_counts(spark, by_hand.folder), counts)
    totals = (
        len(counts),
        sum(row[1] or 0 for row in counts),
        sum(row[3] or 0 for row in counts),
    )
    assert_rows(summaries.exported_row_total(spark, by_hand.folder), [totals])


def test_preview(spark, by_hand):
    expected = [
        (run["export_id"], row_no, fields)
        for run in by_hand.runs
        for row_no, fields in list(
            enumerate(
                record for file_rows in run["files"] for record in file_rows or []
            )
        )[1:10]
    ]
    assert_rows(exporting.export_preview(spark, by_hand.folder), expected)


def test_preview_does_not_shuffle_body_column(spark, awkward_dir):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchange_inputs = re.findall(
            r"\) Exchange\nInput.*",
            get_physical_plan(exporting.export_preview(spark, awkward_dir)),
        )
    assert exchange_inputs and not any("body" in columns for columns in exchange_inputs)


def test_audit(spark, by_hand):
    url_counts = Counter(
        url for run in by_hand.runs for url in run["urls"] or [] if url is not None
    )
    expected = [
        (url, count, None, "missing")
        for url, count in url_counts.items()
        if url not in by_hand.bodies
    ]
    for url, body in by_hand.bodies.items():
        status = "broken" if parse_gzip_csv(body) is None else "ok"
        expected.append(
            (url, url_counts[url], len(body), status if url_counts[url] else "unlisted")
        )
    assert_rows(exporting.export_audit(spark, by_hand.folder), expected)


def test_exports_with_unreadable_data_are_reported(spark, by_hand):
    invalid_runs = [
        run
        for run in by_hand.runs
        if None in (run["urls"], run["names"], *run["files"])
    ]
    reported_df = (
        ExportStore.open(spark, by_hand.folder)
        .problems()
        .select("export_id")
        .distinct()
    )
    assert_rows(reported_df, [(run["export_id"],) for run in invalid_runs])


def test_history_preserves_duplicates(spark, by_hand):
    live_rows = [
        ("live", *(row[name] for name in RECORD_COLUMNS))
        for row in read_raw_rows(by_hand.folder, "readings")
    ]
    exported_rows = [("export", *record[3:]) for record in by_hand.records()]
    assert_rows(
        lookups.live_and_exported_history(spark, by_hand.folder),
        live_rows + exported_rows,
    )


def test_restore(spark, by_hand):
    assert_rows(
        exporting.restore_from_exports(spark, by_hand.folder), by_hand.restored()
    )


def test_overlapping_restores_count_each_export_once(spark, awkward_dir, tmp_path):
    store = ExportStore.open(spark, awkward_dir)
    table = Table(spark, tmp_path / "table", "time")
    lineage_table = Table(spark, tmp_path / "holdings", "time")
    problems_table = Table(spark, tmp_path / "problems")
    for export_filter in (F.col("export_id") > 4, F.col("export_id") < 9, F.lit(True)):
        restore(
            ExportStore(store.runs.filter(export_filter), store.objects),
            table,
            lineage_table,
            problems_table,
        )
    assert_rows(table.read(), ReferenceExportStore(awkward_dir).restored())


def test_restore_is_idempotent_and_preserves_live_records(spark, awkward_dir, tmp_path):
    (*key, _, _, _, _), *remaining_rows = ReferenceExportStore(awkward_dir).restored()
    live_rows = [
        (*key, -1.0, None, None, None),
        ("elsewhere", *key[1:], -2.0, None, None, None),
    ]
    store = ExportStore.open(spark, awkward_dir)
    table = Table(spark, tmp_path / "table", "time")
    table.append(
        make_df(spark, "readings", [(0, *row[:6]) for row in live_rows]).select(
            *RECORD_COLUMNS
        )
    )
    auxiliary_tables = Table(spark, tmp_path / "holdings", "time"), Table(
        spark, tmp_path / "problems"
    )
    assert [restore(store, table, *auxiliary_tables) for _ in range(2)] == [
        len(remaining_rows),
        0,
    ]
    assert_rows(table.read(), live_rows + remaining_rows)
