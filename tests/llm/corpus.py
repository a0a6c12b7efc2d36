"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df
from tidewell.sources.dataset import table_path

# Output and intermediate column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = [
    "kept",
    "score",
    "count",
    "size",
    "key",
    "row_hash",
    "row_key",
    "document",
    "shard",
    "length",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Éé ß \U0001f600\x00 x\x1cy\x85z",
    "a b c d",
    "a  b\nc d",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of doc_id, text and optional source, plus passthrough columns with conflicting names."""
    docs = make_df(spark, "doc_id long, text string, source string", rows).repartition(
        partitions
    )
    return docs.withColumns({name: F.lit("carried") for name in CONFLICTING_COLUMNS})


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random lowercase words."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [
        "".join("taeinorsdl"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_replacements`` randomly chosen words replaced."""
    indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        f"new{rng.randrange(10**9)}" if index in indices else word
        for index, word in enumerate(words)
    ]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def read_sample_rows(
    folder: str,
    table_name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    arrow_table = pq.read_table(table_path(folder, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
