"""A small synthetic training set for the PII tagger, for use when no annotated data is available.

Each value is generated from a template and surrounded by random words. The tagger only uses word shapes and a few
cue words, so the text does not need to be meaningful.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# In a template, <9:4> expands to four characters of class 9, and <a:3-8> to between three and eight of class a.
_CHARACTER_CLASSES = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "U": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
# Each entry is (PII type, cue words that may precede the value, value templates).
_PII_TEMPLATES = [
    (
        "email",
        ["", "", "email:"],
        ["<a:2-9>@<a:3-9>.<a:2-3>", "<a:2-9>.<9:1-3>@<a:4><9:1>.<a:3-9>.<a:3>"],
    ),
    (
        "email",
        ["", "email:"],
        ["<a:3-9> [at] <a:3-9> [dot] <a:2-3>", "<a:3-9> (at) <a:3-9>.<a:2-3>"],
    ),
    ("ip", ["", "", "ip"], ["<9:1-3>.<9:1-3>.<9:1-3>.<9:1-3>"]),
    (
        "card",
        ["", "card"],
        [
            "<9:16>",
            "<9:4> <9:4> <9:4> <9:4>",
            "<9:4>-<9:4>-<9:4>-<9:4>",
            "<9:4>.<9:4>.<9:4>.<9:4>",
        ],
    ),
    (
        "phone",
        ["", "call"],
        ["+<9:1> (<9:3>) <9:3>-<9:4>", "+<9:2> <9:2-3> <9:4> <9:4>", "+<9:11>"],
    ),
    (
        "phone",
        ["", "", "call"],
        ["(<9:3>) <9:3>-<9:4>", "<9:3>-<9:3>-<9:4>", "<9:3>.<9:3>.<9:4>"],
    ),
    ("phone", ["phone:", "tel.", "fax"], ["0<9:3> <9:3> <9:4>", "<9:10>"]),
    ("id_number", ["", "SSN"], ["<9:3>-<9:2>-<9:4>"]),
    ("id_number", ["IBAN", "passport"], ["<A:2><9:20>", "<A:1><9:8>"]),
    (
        "secret",
        ["password=", "password:", "secret=", "api_key=", 'token = "'],
        ["<h:16-24>", "<h:32-40>", "<m:9-40>"],
    ),
    ("secret", ["", "", "key"], ["<A:4><U:16>", "<a:3>_<m:36>", "<a:2>-<m:32-48>"]),
    (
        "name",
        ["Mr.", "Mrs.", "Ms.", "Mx.", "Dr.", "Prof."],
        ["<A:1><a:2-9>", "<A:1><a:2-8> <A:1><a:2-10>"],
    ),
]
_NON_PII_TEMPLATES = [
    *(
        "<9:1-6>",
        "<9:4>",
        "(<9:4>)",
        "<9:1-2>%",
        "$<9:1-4>.<9:2>",
        "<9:1>.<9:1-6>",
        "<9:1-3>,<9:3>,<9:3>",
        "<9:7-13>",
    ),
    *(
        "<9:4>-<9:2>-<9:2>",
        "<9:2>.<9:2>.<9:4>",
        "<9:2>/<9:2>/<9:4>",
        "<9:2>:<9:2>",
        "<9:4>-<9:4>",
        "<9:1-3>-<9:1-3>",
    ),
    *(
        "v<9:1>.<9:1-2>.<9:1-2>",
        "<9:1-2>.<9:1-2>.<9:1-2>",
        "<A:2> <A:2>-<A:2> <9:1>.<9:1>",
        "<9:1-4> <9:1-4> <9:1-4>",
    ),
    *(
        "<h:7-64>",
        "<a:1-8><9:1-6>",
        "<A:1-4><9:1-4>",
        "https://<a:3-9>.<a:3>/<a:2-9>",
        "<a:3-9>.<a:2-3>",
        "@<a:3-9>",
    ),
    *(
        "password <a:2-9>",
        "token <a:2-9>",
        "key <a:2-9>",
        "secret <A:1><a:2-9>",
        "call <a:2-9>",
        "card <a:2-9>",
        "|",
    ),
]
_WORD_TEMPLATES = [
    *["<a:1-9>"] * 10,
    *["<A:1><a:0-9>"] * 3,
    "<a:10-45>",
    "<A:1><a:10-45>",
    "<A:1-9>",
    "<A:10-30>",
]
_ENDINGS = [*[""] * 14, ".", ".", ",", "!!", "?", "###", "***", "%%%", "&&&", "$$$"]

_PLACEHOLDER_PATTERN = re.compile(r"<(\w):(\d+)(?:-(\d+))?>")


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` lines of ``text`` with their PII ``spans``, in the format ``train_tagger`` expects."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(n_examples)])
    )


def _generate_example(rng: random.Random) -> dict:
    def fill_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _CHARACTER_CLASSES[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    def generate_filler() -> list[str]:
        templates = (
            rng.choice(_NON_PII_TEMPLATES if rng.random() < 0.25 else _WORD_TEMPLATES)
            for _ in range(rng.randrange(6))
        )
        return [
            _PLACEHOLDER_PATTERN.sub(fill_placeholder, template) + rng.choice(_ENDINGS)
            for template in templates
        ]

    pii_type, cues, templates = rng.choice(_PII_TEMPLATES)
    prefix = " ".join([*generate_filler(), rng.choice(cues), ""])
    value = _PLACEHOLDER_PATTERN.sub(fill_placeholder, rng.choice(templates))
    text = " ".join([prefix + value + rng.choice(_ENDINGS), *generate_filler()])
    return {
        "text": text,
        "spans": [
            {"kind": pii_type, "start": len(prefix), "end": len(prefix) + len(value)}
        ],
    }
