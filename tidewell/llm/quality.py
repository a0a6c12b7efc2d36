"""Quality filtering using heuristics and a conditional random field (CRF) that labels lines as content or boilerplate.

The CRF models a document as a sequence of non-blank lines, so an ambiguous line tends to get its neighbours' label.
A document is kept if it passes the heuristic rules and its share of content is high enough.
"""

import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import compress, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm import crf
from tidewell.llm.documents import doc_id, sample_labelled_documents, text_bytes
from tidewell.llm.tasks import WorkerSingleton, map_rows, map_texts
from tidewell.sources.storage import materialize

SYMBOLS = b"#*$%&|<>"
# Phrases typical of legal notices and site boilerplate. They only flag a line if it is short.
NOTICE_PHRASES = (
    b"rights reserved",
    b"copyright",
    b"license",
    b"licence",
    b"privacy policy",
    b"terms of use",
    b"cookie",
)
MAX_NOTICE_WORDS = 30
STRETCH_LINES = 2

_CHARACTER_CLASSES = (
    SYMBOLS,
    b"!?",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
)
_RATIO_BIN_EDGES = (0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LEVELS, _TRAITS = 16, len(_CHARACTER_CLASSES) + 7

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    content_share double, content binary"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept."""

    least_words: int = 50
    most_repeat_percent: int = 50
    least_content_share: float = 0.5


def build_line_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000
) -> DataFrame:
    """Build examples for ``train_line_model`` from a sample of the documents that have a ``quality`` label.

    Every line of a low-quality document is labelled boilerplate. In a high-quality one, only notices and duplicate
    lines are. Training on these alone would teach the model that label transitions are very rare, so half of the
    documents are split into short segments, which are randomly regrouped into new examples.
    """

    def annotate_lines(texts: list[bytes]) -> Iterator[tuple]:
        for lines in map(_non_blank_lines, texts):
            yield (
                list(
                    zip(
                        count(),
                        lines,
                        _flag_duplicate_lines(lines),
                        (_is_notice(line, len(line.split())) for line in lines),
                    )
                ),
            )

    sample = materialize(
        sample_labelled_documents(docs, labels, "quality", max_examples)
    )
    annotated = map_texts(
        F.col("text"),
        annotate_lines,
        "lines array<struct<place:int,line:binary,repeat:boolean,notice:boolean>>",
    )
    lines = sample.select("doc_id", "label", annotated.alias("marked")).select(
        "doc_id", "label", F.inline("marked.lines")
    )
    keep_intact = F.xxhash64("doc_id") % 2 == 0
    segment_id = F.xxhash64(
        "doc_id", F.when(~keep_intact, F.floor(F.col("place") / STRETCH_LINES))
    ).alias("stretch")
    example_id = F.when(keep_intact, segment_id).otherwise(
        F.pmod(segment_id, F.lit(sample.count() // 2 + 1))
    )
    is_boilerplate = (~F.col("label") | F.col("repeat") | F.col("notice")).alias(
        "boilerplate"
    )
    return (
        lines.filter(keep_intact | ~F.col("repeat"))
        .groupBy(example_id)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(segment_id, "place", "line", is_boilerplate))
            ).alias("lines")
        )
        .select(
            F.array_join(F.col("lines.line").cast("array<string>"), "\n").alias("text"),
            "lines.boilerplate",
        )
    )


def train_line_model(
    examples: DataFrame,
    max_examples: int = 5000,
    penalty: float = 1.0,
    example_lines: int = 256,
) -> crf.Crf:
    """Train the CRF on a table of ``text`` and ``boilerplate``, an array with one boolean per non-blank line.

    Texts longer than ``example_lines`` lines are split into several examples, and the result is downsampled to
    ``max_examples``. These two limits bound training memory and time. With no examples, every line is content.
    """

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, line_labels in rows:
            features = _line_features([_non_blank_lines(text)])
            for start in range(0, max(len(features), len(line_labels)), example_lines):
                yield features[start : start + example_lines].tobytes(), line_labels[
                    start : start + example_lines
                ]

    labelled = examples.select(text_bytes(), "boilerplate").dropna()
    featurized = map_rows(
        labelled, extract_features, "features binary, boilerplate array<boolean>"
    )
    sample = (
        featurized.orderBy(F.xxhash64("features", "boilerplate"))
        .limit(max_examples)
        .collect()
    )
    if any(
        len(feature_bytes) != _TRAITS * len(line_labels)
        for feature_bytes, line_labels in sample
    ):
        raise ValueError("an example needs one label for each of its lines with a word")
    features = np.frombuffer(
        b"".join(feature_bytes for feature_bytes, _ in sample), np.uint8
    ).reshape(-1, _TRAITS)
    labels = np.array(
        [bool(label) for _, line_labels in sample for label in line_labels], np.int64
    )
    lengths = np.array([len(line_labels) for _, line_labels in sample], np.int64)
    return crf.fit(features, labels, lengths, _LEVELS * _TRAITS, 2, penalty)


def evaluate_quality(
    docs: DataFrame, model: crf.Crf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for every row, regardless of id or length, without a shuffle. Return ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters from ``SYMBOLS``);
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by a repeated trigram;
    - ``base_failed``, true if there are too few words or too many repeated ones, and ``kept``;
    - ``content_share``, the fraction of line bytes labelled as content, and those lines as ``content``.

    A text without words gets zero for every metric and fails. Ties between content and boilerplate resolve to
    content, and a document exactly at a threshold passes.
    """
    worker_model = WorkerSingleton(docs.sparkSession, crf.Crf, *astuple(model))
    metrics = map_texts(
        text_bytes(),
        lambda texts: _compute_metrics(worker_model.get(), texts),
        _METRICS_SCHEMA,
    )
    doc_metrics = docs.select(doc_id(), metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    n_words = F.col("n_words")
    fails_rules = (n_words < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    return doc_metrics.select(
        *doc_metrics.drop("content_share", "content").columns,
        fails_rules.alias("base_failed"),
        (~fails_rules & (F.col("content_share") >= rules.least_content_share)).alias(
            "kept"
        ),
        "content_share",
        F.col("content").cast("string"),
    )


def _compute_metrics(model: crf.Crf, texts: list[bytes]) -> Iterator[tuple]:
    documents = [_non_blank_lines(text) for text in texts]
    lengths = np.array([len(lines) for lines in documents])
    labels = np.split(
        model.decode(_line_features(documents), lengths), lengths.cumsum()
    )
    for text, lines, line_labels in zip(texts, documents, labels):
        words = text.split()
        content = list(compress(lines, line_labels == 0))
        yield (
            len(words),
            len(text.translate(None, string.whitespace.encode() + _CONTINUATION_BYTES)),
            _count(text, SYMBOLS),
            len(lines) - len(set(lines)),
            _count_repeated_trigram_words(words),
            sum(map(len, content)) / max(sum(map(len, lines)), 1),
            b"\n".join(content),
        )


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def _flag_duplicate_lines(lines: list[bytes]) -> list[bool]:
    first_seen: dict[bytes, int] = {}
    return [
        first_seen.setdefault(line, index) < index for index, line in enumerate(lines)
    ]


def _is_notice(line: bytes, n_words: int) -> bool:
    return n_words <= MAX_NOTICE_WORDS and any(
        map(line.lower().__contains__, NOTICE_PHRASES)
    )


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _line_features(documents: list[list[bytes]]) -> np.ndarray:
    """Return the binned features of each line, offset so that every feature has its own index range."""
    rows = []
    for lines in documents:
        for index, (line, is_duplicate) in enumerate(
            zip(lines, _flag_duplicate_lines(lines))
        ):
            words = line.split()
            position_code = (index == 0) + 2 * (index == len(lines) - 1)
            flags = (
                is_duplicate,
                _is_notice(line, len(words)),
                words[-1].endswith(b"."),
                position_code,
            )
            rows.append(
                (
                    *flags,
                    len(line),
                    len(words),
                    len(set(words)),
                    *(_count(line, chars) for chars in _CHARACTER_CLASSES),
                )
            )
    columns = np.array(rows, np.int64).reshape(-1, _TRAITS).T
    flags, (n_bytes, n_words, n_distinct, *class_counts) = columns[:4], columns[4:]
    ratio_bins = np.searchsorted(
        _RATIO_BIN_EDGES,
        [n_distinct / n_words, *(counts / n_bytes for counts in class_counts)],
    )
    bins = np.minimum(
        [*flags, np.log2(n_words).astype(np.int64), n_bytes // n_words, *ratio_bins],
        _LEVELS - 1,
    )
    return (bins.T + _LEVELS * np.arange(_TRAITS)).astype(np.uint8)


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(words) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids * len(words) + word_ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] > 1, [1, 1, 1])))
