"""Parse gzipped CSV from a binary ``body`` column using UDFs, since Spark has no built-in gunzip function.

Decompression is streamed and records are emitted in batches, so memory use does not depend on file size.
"""

import csv
import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_RECORDS = 10_000


def _is_valid_gzip_bytes(body: bytes | None) -> bool:
    if not body:
        return False
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(body)) as stream:
            stream.seek(0, io.SEEK_END)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return False
    return True


def _iter_csv_records(body: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    with gzip.open(
        io.BytesIO(body), "rt", encoding="utf-8", errors="replace", newline=""
    ) as stream:
        for fields in csv.reader(stream):
            yield fields or [""]


def is_valid_gzip(body: Column | str) -> Column:
    """Check whether ``body`` is a complete, valid gzip stream."""

    def validate_gzip(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_is_valid_gzip_bytes(scalar.as_py()) for scalar in bodies], pa.bool_()
        )

    return F.arrow_udf(validate_gzip, "boolean")(body)


def record_count(body: Column | str) -> Column:
    """Count the CSV records in ``body``, or return null if it is not a complete, valid gzip stream."""

    def count_records(bodies: pa.Array) -> pa.Array:
        payloads = (scalar.as_py() for scalar in bodies)
        counts = [
            (
                sum(1 for _ in _iter_csv_records(data))
                if _is_valid_gzip_bytes(data)
                else None
            )
            for data in payloads
        ]
        return pa.array(counts, pa.int64())

    return F.arrow_udf(count_records, "bigint")(body)


def explode_records(files_df: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode ``body`` into one row per record, with a zero-based ``row_no`` and the raw ``fields``.

    Each file first emits a status row where both are null and ``complete`` flags a complete, valid gzip stream.
    A corrupt body yields no records. ``limit`` caps the number of records per file, for previews.
    """

    def iter_file_rows(file_idx: int, body: bytes | None) -> Iterator[tuple]:
        is_valid = _is_valid_gzip_bytes(body)
        yield file_idx, is_valid, None, None
        if is_valid:
            yield from (
                (file_idx, True, *record)
                for record in enumerate(islice(_iter_csv_records(body), limit))
            )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for file_idx, body in enumerate(batch["body"])
                for row in iter_file_rows(file_idx, body.as_py())
            )
            while chunk := list(islice(rows, _BATCH_RECORDS)):
                file_indices, valid_flags, row_nos, fields = zip(*chunk)
                output = (
                    batch.drop_columns("body")
                    .take(pa.array(file_indices))
                    .append_column("complete", pa.array(valid_flags))
                )
                output = output.append_column("row_no", pa.array(row_nos, pa.int64()))
                yield output.append_column(
                    "fields", pa.array(fields, pa.list_(pa.string()))
                )

    record_schema = StructType.fromDDL(
        "complete boolean, row_no bigint, fields array<string>"
    )
    return files_df.mapInArrow(
        explode_batches, StructType([*files_df.drop("body").schema, *record_schema])
    )
