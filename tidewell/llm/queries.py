"""Predefined corpus reports. Each takes a SparkSession and the folder containing ``documents`` and ``labels``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import (
    exact_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    pii,
    quality,
    substring_dedup,
    suffix_array_dedup,
    tokens,
    toxicity,
)
from tidewell.llm.bottom_k import SimilarityConfig
from tidewell.llm.lattice import read_pieces
from tidewell.llm.pii_examples import generate_synthetic_examples
from tidewell.llm.pii_patterns import PATTERNS
from tidewell.sources.dataset import table_path
from tidewell.sources.storage import temporary_stages

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: doc_id, text, source and any additional columns."""
    return spark.read.parquet(table_path(folder, "documents"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    return spark.read.parquet(table_path(folder, "labels"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(threshold=0.85)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in an earlier document, and hash the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_documents(spark, folder), words=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: pattern match counts by kind, a hash of those matches, and all spans as a string."""
    detected = pii.detect_pii(
        read_documents(spark, folder),
        pii.train_tagger(generate_synthetic_examples(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detected.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    groups = exact_dedup.find_exact_duplicates(read_documents(spark, folder))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("text", 256).alias("text_sha256"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 200-byte substrings that occur more than once, and hash the remaining bytes."""
    cleaned = suffix_array_dedup.remove_repeated_bytes(
        read_documents(spark, folder), length=200
    )
    span_count = F.size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document chunk in packed training sequences of 4,096 tokens."""
    return packing_layout(read_documents(spark, folder))


def token_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split the token ids into chunks that fit in a training sequence."""
    tokenized = tokens.tokenize(
        docs, tokens.get_vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.split_into_chunks(tokenized, SEQUENCE_TOKENS)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack document chunks into sequences, replacing their token ids with a checksum."""
    chunks = token_chunks(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score and evidence. Labels in one of five folds are held out of training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(0, 5)
    scored = toxicity.fit_toxicity(
        docs, read_labels(spark, folder).filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "neighbours"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words each document contributes to a corpus-sized mix. Source weights cycle through 1, 2 and 3."""
    return mixing.mix_sources(read_documents(spark, folder), SOURCE_WEIGHTS).report()


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under word and subword models, holding out one of seven folds."""
    pieces = read_pieces(tokens.get_vocabulary_path(SCORING_VOCABULARY))
    return lm_scoring.score_documents(
        read_documents(spark, folder), pieces, held_out=in_fold(2, 7)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, content ratio and quality filter decision."""
    docs = read_documents(spark, folder)
    with temporary_stages(spark):
        model = quality.train_line_model(
            quality.build_line_examples(docs, read_labels(spark, folder))
        )
    return quality.evaluate_quality(docs, model).drop("content")
