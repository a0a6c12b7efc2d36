"""PII detection using regex patterns and a conditional random field (CRF) over word shapes.

The patterns match PII with a fixed format. The CRF labels the tokens of each line and adds what they miss: local
phone numbers, obfuscated email addresses, ID numbers, secrets, and names that follow a title.
"""

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import astuple
from itertools import count, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm import crf
from tidewell.llm.documents import doc_id, text_bytes
from tidewell.llm.pii_patterns import (
    PATTERNS,
    PREFILTER_BYTES,
    is_valid,
    find_pattern_spans,
)
from tidewell.llm.tasks import WorkerSingleton, map_texts

PII_TYPES = (*PATTERNS, "id_number", "secret", "name")
FEATURE_SLOTS = 1 << 16

# Cue words that often appear near PII, grouped by meaning.
_CUE_GROUPS = [
    b"password passwd pwd secret token key api_key apikey",
    b"phone tel tel. fax mobile call",
    b"ssn iban passport",
    b"mr mr. mrs mrs. ms ms. mx mx. dr dr. prof prof.",
    b"[at] (at)",
    b"[dot] (dot)",
    b"email e-mail",
    b"card",
]
_CUES = {
    word: group_id
    for group_id, group in enumerate(_CUE_GROUPS, 1)
    for word in group.split()
}

# Tokens are split on whitespace and these characters. Word shapes map lowercase letters and non-ASCII bytes to x.
_SEPARATORS = string.whitespace.encode() + b"=:;,\"'<>"
_TRAILING_PUNCTUATION = b".!?#*%&$"
_SMALL = string.ascii_lowercase.encode()
_CAPITALS = string.ascii_uppercase.encode()
_LOWERCASE_TABLE = bytes.maketrans(
    _SEPARATORS + _CAPITALS, b" " * len(_SEPARATORS) + _SMALL
)
_WORD_SHAPE_TABLE = bytes.maketrans(
    _SEPARATORS + _CAPITALS + string.digits.encode() + _SMALL + bytes(range(128, 256)),
    b" " * len(_SEPARATORS) + b"X" * 26 + b"9" * 10 + b"x" * (26 + 128),
)
_REPEATED_BYTE_PATTERN = re.compile(rb"(.)\1++", re.DOTALL)

_RESULT_SCHEMA = "spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>, redacted binary"


def train_tagger(
    examples: DataFrame, max_examples: int = 20_000, penalty: float = 0.3
) -> crf.Crf:
    """Train the CRF on a small table of ``text`` and ``spans``, each with a kind from ``PII_TYPES``, start and end.

    Larger tables are downsampled to ``max_examples`` rows. With no examples, the tagger detects nothing.
    """
    sample = (
        examples.select(text_bytes(), "spans")
        .orderBy(F.xxhash64("text"), "text")
        .limit(max_examples)
        .collect()
    )
    tokens = _Tokens([bytes(text) for text, _ in sample])
    labels = np.zeros(len(tokens.starts), np.int64)
    for (text, spans), text_offset in zip(sample, tokens.origins):
        for span in spans or ():
            start, end = (
                text_offset + len(_encoded(_decoded(text)[: span[bound]]))
                for bound in ("start", "end")
            )
            token_slice = slice(
                tokens.ends.searchsorted(start, "right"),
                tokens.starts.searchsorted(end),
            )
            labels[token_slice] = PII_TYPES.index(span["kind"]) + 1
    return crf.fit(
        tokens.features(),
        labels,
        tokens.line_lengths,
        FEATURE_SLOTS,
        len(PII_TYPES) + 1,
        penalty,
    )


def detect_pii(docs: DataFrame, tagger: crf.Crf) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``redacted`` text, with placeholders such as ``[email]``.

    A span has a kind, a start and an exclusive end in code points, and a ``by_pattern`` flag for regex matches.
    Spans are sorted by start and then in ``PII_TYPES`` order. Spans from different patterns may overlap, but CRF
    spans never overlap any other. An empty text has no spans. Rows are processed independently and without a
    shuffle, regardless of id or length.
    """
    worker_tagger = WorkerSingleton(docs.sparkSession, crf.Crf, *astuple(tagger))
    detections = map_texts(
        text_bytes(),
        lambda texts: _detect_and_redact(worker_tagger.get(), texts),
        _RESULT_SCHEMA,
    ).alias("found")
    redacted = F.col("found.redacted").cast("string").alias("redacted")
    return docs.select(doc_id(), detections).select("doc_id", "found.spans", redacted)


class _Tokens:
    """The tokens of a batch of texts, with byte offsets into a single newline-joined buffer."""

    def __init__(self, texts: list[bytes]):
        self._joined = b"\n".join([b"", *texts, b""])
        self._shaped = self._joined.translate(_WORD_SHAPE_TABLE)
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_token = np.frombuffer(self._shaped, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        line_starts = self.starts.searchsorted(
            np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord("\n"))
        )
        self.line_lengths = np.diff(line_starts)
        self._opens_line = np.zeros(len(self.starts) + 1, bool)
        self._opens_line[line_starts] = True

    def features(self) -> np.ndarray:
        """Return hashed features for each token's shape, its neighbours' shapes and the surrounding cue words."""
        first_seen: dict[bytes, int] = {b"": 0}
        first_positions = np.fromiter(
            map(first_seen.setdefault, self._shaped.split(), count(1)),
            np.int64,
            len(self.starts),
        )
        shape_ids = np.searchsorted(list(first_seen.values()), first_positions)
        shape_tables = np.array(
            [_hash_features("shape", _shape_features(shape)) for shape in first_seen],
            np.uint16,
        ).T
        cue_ids = np.fromiter(
            map(_CUES.get, self._joined.translate(_LOWERCASE_TABLE).split(), repeat(0)),
            np.int64,
            len(shape_ids),
        )
        cue_tables = np.array(
            [_hash_features("cue", [cue] * 4) for cue in range(len(_CUE_GROUPS) + 1)],
            np.uint16,
        ).T

        shape_context = [
            self._previous(shape_ids),
            self._next(shape_ids),
            *[shape_ids] * (len(shape_tables) - 2),
        ]
        cue_context = [
            self._previous(self._previous(cue_ids)),
            self._previous(cue_ids),
            cue_ids,
            self._next(cue_ids),
        ]
        return np.array(
            [
                table[keys]
                for table, keys in zip(
                    [*shape_tables, *cue_tables], shape_context + cue_context
                )
            ]
        ).T

    def runs(self, labels: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, label, start, end) for each run of the same nonzero label within a line.

        Start and end are byte offsets into that text.
        """
        first_tokens = np.flatnonzero((labels > 0) & (labels != self._previous(labels)))
        last_tokens = np.flatnonzero((labels > 0) & (labels != self._next(labels)))
        text_indices = self.origins.searchsorted(self.starts[first_tokens], "right") - 1
        starts = self.starts[first_tokens] - self.origins[text_indices]
        ends = self.ends[last_tokens] - self.origins[text_indices]
        return zip(
            text_indices.tolist(),
            labels[first_tokens].tolist(),
            starts.tolist(),
            ends.tolist(),
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~self._opens_line[:-1]

    def _next(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, -1) * ~self._opens_line[1:]


def _shape_features(shape: bytes) -> list:
    """Return a shape's context features for the next and previous tokens, in that order, then its own features."""
    stripped = shape.rstrip(_TRAILING_PUNCTUATION)
    short_shape = _REPEATED_BYTE_PATTERN.sub(rb"\1", stripped)
    classes = bytes(sorted(set(stripped)))
    length_bin = (len(stripped) ** 2).bit_length()
    n_digits = min(stripped.count(b"9"), 20)
    shape_key = stripped if n_digits and b"x" not in stripped.lower() else short_shape
    return [
        (shape_key, stripped != shape),
        shape_key,
        "any",
        shape_key,
        short_shape,
        classes,
        (classes, length_bin),
        (classes, n_digits),
        length_bin,
    ]


def _hash_features(namespace: str, features: list) -> list[int]:
    return [
        zlib.crc32(repr((namespace, index, feature)).encode()) % FEATURE_SLOTS
        for index, feature in enumerate(features)
    ]


def _detect_and_redact(tagger: crf.Crf, texts: list[bytes]) -> Iterator[tuple]:
    tokens = _Tokens(texts)
    crf_spans: list[list] = [[] for _ in texts]
    for text_index, label, start, end in tokens.runs(
        tagger.decode(tokens.features(), tokens.line_lengths)
    ):
        crf_spans[text_index].append((PII_TYPES[label - 1], start, end))
    for raw, byte_spans in zip(texts, crf_spans):
        if not byte_spans and len(raw.translate(None, PREFILTER_BYTES)) == len(raw):
            yield [], raw
            continue
        text = _decoded(raw)
        spans = [(*span, True) for span in find_pattern_spans(text)]
        pattern_mask = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            pattern_mask[start:end] = True
        for pii_type, start, end in _to_code_point_spans(raw, byte_spans):
            if (
                start < end
                and not pattern_mask[start:end].any()
                and is_valid(pii_type, text[start:end])
            ):
                spans.append((pii_type, start, end, False))
        spans.sort(key=lambda span: (span[1], PII_TYPES.index(span[0])))
        yield spans, _encoded(_redact(text, spans))


def _to_code_point_spans(
    raw: bytes, byte_spans: list[tuple[str, int, int]]
) -> Iterator[tuple[str, int, int]]:
    """Convert sorted byte spans to code point spans, stripping trailing punctuation."""
    byte_offset = char_offset = 0
    for pii_type, start, end in byte_spans:
        byte_offset, char_offset = start, char_offset + len(
            _decoded(raw[byte_offset:start])
        )
        yield pii_type, char_offset, char_offset + len(
            _decoded(raw[start:end].rstrip(_TRAILING_PUNCTUATION))
        )


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{pii_type}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _decoded(raw: bytes) -> str:
    return raw.decode(errors="surrogateescape")


def _encoded(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
