"""Regex patterns for fixed-format PII: email addresses, IP addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator

# Group 1 captures the candidate. The first two patterns also consume non-matching runs to keep the scan linear.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# A text can only match if it contains at least one of these characters.
PREFILTER_BYTES = b"@0123456789"

_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (PII type, start, end) for each valid match. Matches of the same type are leftmost and non-overlapping."""
    for pii_type, pattern in PATTERNS.items():
        if pii_type != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match[1] and is_valid(pii_type, match[1]):
                    yield pii_type, *match.span()


def is_valid(pii_type: str, value: str) -> bool:
    """Check whether a value's digits are valid for its PII type. Types without a validation rule always pass."""
    groups = _NON_DIGIT_PATTERN.split(value)
    digits = "".join(groups)
    if pii_type == "ip":
        octets = [group.lstrip("0") or "0" for group in groups]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet) <= 255 for octet in octets
        )
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    return pii_type != "phone" or 10 <= len(digits) <= 15


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
