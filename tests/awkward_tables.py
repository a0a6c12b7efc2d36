"""Generators for small raw tables of edge-case rows.

All data is synthetic, including the deliberately corrupted lines, JSON and gzip files.
"""

import csv
import gzip
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table
from tidewell.functions.times import DAY, HOUR, MINUTE, SECOND
from tidewell.plans.common import NOW

ONE_MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "\\N",
    "null",
    'a "b", c',
    "\\",
    'x\\"',
    "one\ntwo",
    "cr\r",
    "a\r\nb",
    "#x",
    " é😀\t",
    '""',
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
VERSIONS = [None, None, 1, 2, 3, 0, -(2**63), 2**63 - 1]
SOURCES = [
    ("p1", "007", "plant-central"),
    ("p2", "007", "plant-central"),
    ("p1", "7", "Plant-Central"),
    (None, None, "b"),
    ("", "", ""),
    ("p3", "a/b=c %41*{x}", "ü"),
    ("p3", "öst ", None),
]
CUTOFFS = [NOW - age for age in (0 * HOUR, HOUR, 2 * HOUR, DAY, 2 * DAY, 7 * DAY)]
BOUNDARY_TIMES = [
    *(cutoff + offset * ONE_MICROSECOND for cutoff in CUTOFFS for offset in (-1, 0, 1)),
    NOW + 3 * MINUTE,
    NOW - 9 * DAY,
    datetime(1969, 12, 31, 23, 59, 52, 500_000, tzinfo=UTC),
]
NUMERIC_STRINGS = [
    "1",
    "-0",
    "+.5",
    "5.",
    "1e3",
    "1E-400",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    " 1",
    "1\n",
    ".",
    "٣",
]
EPOCH_STRINGS = ["1741568400000"] * 9 + [
    None,
    None,
    "0",
    "007",
    "7",
    "",
    "-1",
    "1" * 14,
    "9" * 13,
    "1\n",
]
VALUE_STRINGS_BY_TYPE = {
    "DOUBLE": NUMERIC_STRINGS,
    "BIGINT": [
        "7",
        "+7",
        "-007",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(2**53 + 1),
        "1.0",
        "1e3",
        "7 ",
    ],
    "BOOLEAN": ["true", "FALSE", "tRuE", "t", "1", "yes", "falſe", "true\n"],
    "VARCHAR": ["ok", " ", '"quoted"', "NULL", ""],
    "double": ["1"],
    "MULTI": ["1"],
    "": ["1"],
}
CONFLICTING_NAMES = [
    "Region",
    "time",
    "a.b",
    "`",
    " x",
    "other_dimensions",
    "period_start",
    "held",
]
DIMENSION_NAMES = ["province", "region", "factory", *CONFLICTING_NAMES]


def readings(rng: random.Random) -> list[dict]:
    rows = []

    def add_reading(source, measure, time, **values):
        delay = rng.choice([-1, 0, 2, 2, 2, 600, 600.000001, 86400, 90000]) * SECOND
        dimensions = dict(zip(("province", "region", "factory"), source))
        ingest_metadata = {
            "reading_id": len(rows),
            "version": rng.choice(VERSIONS),
            "arrived_at": time + delay,
        }
        rows.append(
            {
                **dimensions,
                "measure_name": measure,
                "time": time,
                **values,
                **ingest_metadata,
            }
        )

    for source in SOURCES:
        poll_times = [NOW - rng.randrange(1440) * 5 * SECOND for _ in range(60)]
        burst_times = [
            NOW - HOUR - rng.randrange(200_000) * SECOND / 1000 for _ in range(25)
        ]
        for time in poll_times + burst_times + rng.sample(BOUNDARY_TIMES, 12) * 2:
            typical_values = [rng.randrange(55 * 64, 85 * 64) / 64] * 12
            for measure in (
                "still_water",
                rng.choice(["power_kw", "power_kw", "sparkling_water", "Still_Water"]),
            ):
                add_reading(
                    source,
                    measure,
                    time,
                    measure_double=rng.choice(
                        [*typical_values, 0.0, -0.0, 70.0, 75.0, *NON_FINITE_VALUES]
                    ),
                )
            add_reading(
                source,
                "bottles_total",
                time,
                measure_bigint=rng.choice([None, -1, 0, 5, 90, 2**53 + 1]),
            )
            add_reading(
                source,
                rng.choice(["line_status", "operator_note"]),
                time,
                measure_varchar=rng.choice([None, *EDGE_CASE_STRINGS]),
            )
        add_reading(
            source,
            "still_water",
            max(burst_times) + SECOND,
            measure_double=-900.0,
            measure_bigint=3,
        )
        add_reading(source, "valve_open", poll_times[0], measure_boolean=False)
    add_reading(("p4", "7", "single"), "still_water", NOW, measure_double=60.015)
    for time, value in [(NOW - MINUTE, 60.01), (NOW - MINUTE / 2, 60.02)]:
        add_reading(("p4", "7", "pair"), "still_water", time, measure_double=value)
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def corrections(rng: random.Random, reading_rows: list[dict]) -> list[dict]:
    targets = rng.sample(reading_rows, 60) + [
        {**reading_rows[0], "measure_name": "new"},
        {**reading_rows[1], "time": NOW - 30 * DAY},
    ]
    sampled_targets = (
        rng.choices(targets, k=200) + [targets[0]] * 60 + targets[-2:] * 20
    )
    return [
        {
            **target,
            "correction_id": correction_id,
            "sent_at": NOW + rng.randrange(12) * 25 * SECOND,
            "measure_double": rng.choice(
                [
                    target.get("measure_double"),
                    1.0,
                    1.0,
                    0.0,
                    -0.0,
                    rng.choice(NON_FINITE_VALUES),
                ]
            ),
            "version": rng.choice([target["version"], None, 2, 3, 4, 5, 6, -1]),
        }
        for correction_id, target in zip(
            rng.sample(range(1000), len(sampled_targets)), sampled_targets
        )
    ]


def _to_line_rows(files: list[list[str | None]]) -> list[tuple]:
    load_times = [NOW, NOW - 2 * HOUR + SECOND, NOW - 2 * DAY + SECOND, NOW + SECOND]
    return [
        (file_id, line_no, load_times[file_id % len(load_times)], line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines)
        if line is not None
    ]


def measure_lines(rng: random.Random) -> list[tuple]:
    def make_line(value: str, measure_type: str, dimension_names: list[str]) -> str:
        dimension_fields = [
            part
            for name in dimension_names
            for part in (name, rng.choice(["a", "b", " a"]))
        ]
        return ",".join([*dimension_fields, "still_water", value, measure_type])

    type_cases = [
        make_line(value, measure_type, DIMENSION_NAMES[:3])
        for measure_type, values in VALUE_STRINGS_BY_TYPE.items()
        for value in values
    ]
    dimension_cases = [
        make_line(
            str(rng.randrange(90)),
            "DOUBLE",
            ["factory", *rng.choices(DIMENSION_NAMES, k=2)],
        )
        for _ in range(60)
    ]
    malformed_cases = [
        "",
        ",,,,,,,,",
        "a;b;c",
        type_cases[0] + ",extra,,",
        type_cases[0].replace(",a,", ',"a,b",'),
        type_cases[0][:-7],
    ]
    return _to_line_rows(
        [type_cases * 2, dimension_cases, dimension_cases, malformed_cases, [""]]
    )


def shopping_lines(rng: random.Random) -> list[tuple]:
    def make_data_lines() -> list[str]:
        amounts = ["", "", "2.5", "-0.75", "0.125", *NUMERIC_STRINGS[2:9]]
        rows = (
            [
                *rng.choices(["s", "t", ""], k=7),
                *rng.choices(["", "", 'q"', "\\N"], k=3),
            ]
            for _ in range(30)
        )
        return [",".join([*row, rng.choice(amounts)]) for row in rows] + [
            "",
            "a,b",
            "s,c,d,v,c,a,t,x,y,z,1,extra",
        ]

    standard_header = "shop,country,device,visit,customer,action,file_time,search,item,category,amount"
    headers = [
        standard_header,
        standard_header + ",coupon",
        "visit,shop,shop,Shop,,,t,visit,item,item,shop",
        "a,b,c,d,time,line_no,shop,shop,amount,texts,",
        "shop,country,device",
        None,
    ]
    return _to_line_rows(
        [[header, *make_data_lines(), standard_header] for header in headers]
        + [[standard_header]]
    )


def write_requests(rng: random.Random) -> list[dict]:
    def make_dimensions(*names: str | None) -> list[dict]:
        return [
            {"name": name, "value": rng.choice(["v"] * 14 + ["V", "", None])}
            for name in names
        ]

    def make_attributes() -> dict:
        dimensions = [
            make_dimensions("az", "host"),
            make_dimensions("host", "az"),
            make_dimensions("az"),
            make_dimensions(rng.choice(DIMENSION_NAMES)),
        ] * 4
        return {
            "dimensions": rng.choice(
                [
                    *dimensions,
                    None,
                    [],
                    [None],
                    make_dimensions("az", "az"),
                    make_dimensions(None),
                    make_dimensions(""),
                ]
            ),
            "time": rng.choice(EPOCH_STRINGS),
            "version": rng.choice(VERSIONS),
        }

    def make_record() -> dict:
        measure_type = rng.choice(
            [*VALUE_STRINGS_BY_TYPE, "DOUBLE", "VARCHAR", "BIGINT"]
        )
        value = rng.choice(
            [
                *VALUE_STRINGS_BY_TYPE[measure_type],
                *VALUE_STRINGS_BY_TYPE[measure_type][:2] * 5,
                None,
            ]
        )
        name = rng.choice(["cpu"] * 12 + ["CPU", "", None])
        declared_type = rng.choice([measure_type, measure_type, None])
        return {
            **make_attributes(),
            "measure_name": name,
            "measure_value": value,
            "measure_type": declared_type,
        }

    requests = [
        {
            "request_id": request_id,
            "sent_at": NOW - rng.randrange(6) * 20 * MINUTE,
            "common": rng.choice(
                [
                    None,
                    {
                        **make_attributes(),
                        "measure_type": rng.choice(["DOUBLE", "VARCHAR", None]),
                    },
                ]
            ),
            "records": rng.choice(
                [[make_record() for _ in range(8)]] * 8
                + [None, [], [None, make_record()]]
            ),
        }
        for request_id in range(80)
    ]
    return requests + rng.choices(requests, k=10)


def series_blocks(rng: random.Random) -> list[dict]:
    def make_point() -> dict | None:
        time = (
            NOW
            + rng.choice([rng.randrange(40) * 7.5, rng.randrange(300_000) / 1000])
            * SECOND
        )
        valid_point = {
            "time": time,
            "value": rng.choice([0.0, 70.0, 75.0, rng.randrange(-900, 9000) / 100]),
        }
        return rng.choice(
            [valid_point] * 10
            + [None, {**valid_point, "time": None}, {**valid_point, "value": None}]
        )

    before_epoch = [
        {"time": BOUNDARY_TIMES[-1], "value": 1.0},
        {"time": BOUNDARY_TIMES[-1] + MINUTE, "value": 2.0},
    ]
    all_series = [None, [], [None], before_epoch]
    all_series += [
        [make_point() for _ in range(size)] for size in (1, 2, 3, 4, 9, 30, 200)
    ]
    return [
        {
            "block_id": block_id,
            "factory": rng.choice([None, *EDGE_CASE_STRINGS]),
            "measure_name": "still_water",
            "origin": [None, {}, {"province": "p", "region": "007"}][block_id % 3],
            "tags": [None, [], [None], ["", None, "a, b"]][block_id % 4],
            "points": points,
        }
        for block_id, points in enumerate(all_series)
    ]


def generate_exports(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    values_by_column = {
        "province": ["p", ""],
        "region": ["007", "a+b c", "ö/=%", ""],
        "factory": ["f", " f"],
        "measure_name": ["still_water", "still_water", "note", ""],
        "time": [
            "2025-02-24 09:53:06.299000",
            "2025-02-25 00:00:00.000001",
            "2025-02-30 00:00:00.000000",
            "",
            "soon",
        ],
        "measure_value::double": ["1.5", "-2e3", "", "n/a"],
        "measure_value::varchar": EDGE_CASE_STRINGS,
    }
    runs, objects = [], {}
    for export_id in range(14):
        columns = rng.sample(list(values_by_column), rng.choice([7, 7, 6]))
        partition_columns = [None, [], ["region"], ["region", "measure_name"]][
            export_id % 4
        ]
        urls = []
        for file_no in range(4):
            path = "".join(
                f"{name}={quote(rng.choice(values_by_column[name]), safe='+')}/"
                for name in partition_columns or []
            )
            urls.append(f"store://made-up/run-{export_id}/{path}part-{file_no}.csv.gz")
            text = io.StringIO()
            data_columns = [
                name for name in columns if name not in (partition_columns or [])
            ]
            records = (
                [rng.choice(values_by_column[name]) for name in data_columns]
                for _ in range(rng.choice([0, 1, 4, 12]))
            )
            csv.writer(text, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
                records
            )
            body = gzip.compress(text.getvalue().encode())
            objects[urls[-1]] = rng.choice(
                [body] * 9 + [body + body, body[:-3], body + b"junk", b"", b"plain"]
            )
        entries = [
            {"url": url} for url in [*urls[1:], urls[1], "store://made-up/gone"]
        ] + [{}, None]
        manifest = json.dumps(
            {"result_files": entries, "other": {"url": "x"}},
            indent=rng.choice([None, 2]),
        )
        metadata = json.dumps(
            {
                "ColumnInfo": [
                    {"Name": name, "Type": {"ScalarType": "VARCHAR"}}
                    for name in columns
                ]
            }
        )
        runs.append(
            (
                export_id,
                NOW - rng.randrange(3) * DAY,
                partition_columns,
                manifest,
                metadata,
            )
        )
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"result_files": []}',
        '{"result_files": 3, "ColumnInfo": "x"}',
    ]
    for text in [
        *invalid_payloads,
        manifest[:-1],
        manifest[:90],
        manifest + "}",
        f"[{manifest}]",
    ]:
        runs.append((len(runs), NOW, partition_columns, text, metadata))
    for text in [*invalid_payloads, metadata[:-1]]:
        runs.append((len(runs), NOW, partition_columns, manifest, text))
    return runs, list(objects.items())


def write(folder: Path, seed: int = 7) -> None:
    """Write all eight tables to ``folder`` as Parquet."""
    rng = random.Random(seed)
    reading_rows = readings(rng)
    runs, objects = generate_exports(rng)
    tables = {
        "readings": reading_rows,
        "corrections": corrections(rng, reading_rows),
        "measure_lines": measure_lines(rng),
        "shopping_lines": shopping_lines(rng),
        "write_requests": write_requests(rng),
        "series_blocks": series_blocks(rng),
        "export_runs": runs,
        "export_objects": objects,
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
