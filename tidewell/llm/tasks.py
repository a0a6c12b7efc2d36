"""Run Python functions on executors over Arrow batches, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_ROWS = 8192


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and cached across tasks.

    The arguments must be plain Python or NumPy values of bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def map_texts(
    text: Column, batch_fn: Callable[[list[bytes]], Iterable[tuple]], schema: str
) -> Column:
    """Map a text column to a struct column. ``batch_fn`` takes a list of texts and returns one tuple per text."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for chunk in _slice_by_bytes(column):
                yield _batch(
                    list(batch_fn(_values(chunk))), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter that reads one of its fields.
    return F.arrow_udf(run, struct_type).asNondeterministic()(text)


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``work`` as tuples. Null arrays are passed as empty lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_read, results = 0, []

        def iter_rows() -> Iterator[tuple]:
            nonlocal bytes_read
            for batch in batches:
                for chunk in _slice_by_bytes(batch):
                    yield from zip(*map(_values, chunk.columns))
                    bytes_read += chunk.nbytes

        for result in work(iter_rows()):
            results.append(result)
            if len(results) >= BATCH_ROWS or bytes_read >= SLICE_BYTES:
                yield _batch(results, arrow_schema)
                bytes_read, results = 0, []
        if results:
            yield _batch(results, arrow_schema)

    return rows.mapInArrow(run, schema)


def map_arrow_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    max_bytes: int,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``work``, which yields columns to avoid per-row objects."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(
            chunk for batch in batches for chunk in _slice_by_bytes(batch, max_bytes)
        ):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches(
                BATCH_ROWS
            )
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group rows by ``keys`` and apply ``work`` to each group. Suits high-cardinality keys with bounded group sizes."""
    key_indices = [rows.columns.index(key) for key in keys]

    def run(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(
            sorted_rows, lambda row: [row[index] for index in key_indices]
        ):
            yield from work(list(group))

    return map_rows(rows.repartition(*keys).sortWithinPartitions(*keys), run, schema)


def chunk_by_weight(
    items: Iterable, weight_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Split items into chunks, yielding each as soon as its total weight reaches ``limit``."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def _slice_by_bytes(
    values: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator:
    if len(values) > 1 and values.nbytes > max_bytes:
        half = len(values) // 2
        yield from _slice_by_bytes(values.slice(0, half), max_bytes)
        yield from _slice_by_bytes(values.slice(half), max_bytes)
    elif len(values):
        yield values


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Converting via NumPy is much faster but does not support null integers."""
    if pa.types.is_list(column.type):
        items = _values(column.flatten())
        ends = column.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        return [items[start:end] for start, end in pairwise([0, *ends])]
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type)
        for values, field in zip(zip(*rows), schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
