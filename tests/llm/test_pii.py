"""All addresses, numbers, names and credentials in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows, collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows
from tidewell.llm import queries
from tidewell.llm.pii import detect_pii, train_tagger
from tidewell.llm.pii_examples import generate_synthetic_examples
from tidewell.llm.pii_patterns import find_pattern_spans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
    return (
        14 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + doubled_sum) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_PATTERNS[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


TEXT_FRAGMENTS = [
    *"@.+- ()aé0",
    "255",
    "256",
    "1.2.3",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1 555",
    "12345",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == reference_spans(text)


def test_crf_detects_pii_missed_by_patterns_and_preserves_other_text(spark, tagger):
    cases = {
        "Écris à \U0001f600 jo.9@mail.example.com, or 10.0.0.255.": "Écris à \U0001f600 [email], or [ip].",
        "pay with 4111 1111 1111 1111 or ring +1 (212) 555-0187 now": "pay with [card] or ring [phone] now",
        "é é my desk is (212) 555-0187. Or 212-555-0199 later": "é é my desk is [phone]. Or [phone] later",
        "write to maria [at] example [dot] org today": "write to [email] today",
        "use 000-12-3456 here\nask Dr. Quill about it": "use [id_number] here\nask Dr. [name] about it",
        "set password=9f2c71d04be6a85c33 there": "set password=[secret] there",
        'and token = "Zk81mQp0Lw7Rt5Xc2Vb9"': 'and token = "[secret]"',
        "1.2.3.4@example.com": "[email]",
    }
    non_pii_texts = [
        "On 2024-03-09 at 10:30 we shipped version 3.2.1 to 1,250,000 users, up 12%.",
        "Neither 4111 1111 1111 1112 nor 300.1.2.3 passes its check. Reset your password today.",
        *(
            "7" * 200_000 + " @",
            "a" * 200_000 + "@",
            "word " * 30_000,
            *filter(None, EDGE_CASE_TEXTS),
            "",
        ),
    ]
    cases |= {text: text for text in non_pii_texts}
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    result_df = detect_pii(documents(spark, rows), tagger)
    assert_rows(
        result_df.select("doc_id", "redacted"),
        [(doc_id, cases[text or ""]) for doc_id, text in rows],
    )


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = collect_dicts(generate_synthetic_examples(spark, 500, seed=1))
    docs = documents(
        spark, [(doc_id, example["text"]) for doc_id, example in enumerate(examples)]
    )
    spans = {
        row["doc_id"]: row["spans"] for row in collect_dicts(detect_pii(docs, tagger))
    }

    def to_span_set(doc_spans):
        """Flatten spans into a set, excluding IP addresses and cards because random digits rarely pass their validation."""
        rows = (
            (doc_id, span)
            for doc_id, span_list in doc_spans
            for span in span_list
            if span["kind"] not in ("ip", "card")
        )
        return {
            (doc_id, span["kind"], span["start"], span["end"]) for doc_id, span in rows
        }

    actual = to_span_set(spans.items())
    expected = to_span_set(enumerate(example["spans"] for example in examples))
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_sample_corpus(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.pii_report(spark, sample_dir))
    }
    secret_count = 0
    for doc_id, text in read_sample_rows(sample_dir):
        spans, row = sorted(
            reference_spans(text), key=lambda span: span[1]
        ), rows_by_id.pop(doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        extra_spans = set(filter(None, row["spans"].split(","))) ^ set(serialized_spans)
        secret_matches = re.finditer(
            r'(?<=password=)\w+|(?<=token = ")\w+|AKIA\w+', text
        )
        assert extra_spans <= {
            f"secret:{match.start()}:{match.end()}" for match in secret_matches
        }
        secret_count += len(extra_spans)
    assert secret_count and not rows_by_id


def test_no_documents(spark, tagger):
    assert collect_tuples(detect_pii(documents(spark, []), tagger)) == []
