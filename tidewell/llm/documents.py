"""Shared document column expressions and helpers for joining operator results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def row_hash() -> Column:
    """Hash the id and text. Combined with the id, this distinguishes rows with duplicate or null ids."""
    return F.xxhash64(doc_id(), text_bytes()).alias("row_hash")


def select_unique_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``doc_id`` and ``row_hash`` in ``keys_df``. The join is null-safe."""
    keyed = docs.select(
        F.struct(doc_id(), row_hash()).alias("key"), F.struct("*").alias("document")
    )
    matched = keyed.join(
        keys_df.select(F.struct("doc_id", "row_hash").alias("key")).hint("merge"),
        "key",
        "left_semi",
    )
    return matched.dropDuplicates(["key"]).select("document.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a deterministic random sample of up to ``max_docs`` labelled ids.

    Non-zero labels are true and null labels are skipped. An id with conflicting labels is treated as true, and an id
    with multiple texts uses the lexicographically largest.
    """
    valid_labels = labels.select(
        doc_id(), (F.col(label_col).cast("int") != 0).alias("label")
    ).dropna()
    shuffled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    sampled_docs = docs.select(doc_id(), text_bytes()).join(
        F.broadcast(shuffled_labels.limit(max_docs)), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
