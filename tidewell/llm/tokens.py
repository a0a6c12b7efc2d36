"""Convert documents to token ids using a pretrained tokenizer."""

import os
import string
from collections.abc import Iterator
from itertools import accumulate, chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewell.llm.documents import doc_id, text_bytes
from tidewell.llm.tasks import WorkerSingleton, map_texts

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_BYTES = 1 << 26
WORDS_PER_CALL = 4096

# If whole-text and lowercased per-word encoding agree on this text, they are assumed to agree on any text.
_PROBE_TEXT = "It's 42 Words,\tand\n\nMORE.  Déjà! vu., a.b,'s x_y...\r\n\x0b\x0cend. "
# UTF-8 lead byte of the combining accents (U+0300 onwards) that compose with the letters A to Z.
_COMBINING_MARK = b"\xcc"
# The code points of the Latin, Greek and Cyrillic alphabets.
_ALPHABET_CODE_POINTS = range(0x0530)
_IS_PUNCTUATION = bytes(chr(code) in string.punctuation for code in range(256))


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_file: str, eos_token_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row: the token ids plus ``eos_token_id``, packed as little-endian uint32.

    ``tokenizer_file`` uses the JSON format of the ``tokenizers`` library. It only needs to be readable on the driver.
    """
    encoder = WorkerSingleton(
        docs.sparkSession,
        CachingTokenizer,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def encode_batch(texts: list[bytes]) -> list[tuple[bytes]]:
        return [(ids + eos_bytes,) for ids in encoder.get().encode(texts)]

    encoded_df = docs.select(
        doc_id(), map_texts(text_bytes(), encode_batch, "ids binary").alias("tokens")
    )
    return encoded_df.select("doc_id", F.col("tokens.ids"))


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word when the tokenizer ignores case and whitespace.

    Most words in a corpus are repeats, so this is several times faster than encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        # Added tokens are matched and accents composed before lowercasing, so texts with either are encoded whole.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._case_matters = [
            _COMBINING_MARK,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self._spellings = dict(self._plain_letters())
        self._letters = set(map(chr, self._spellings))
        probe = [_PROBE_TEXT.encode()]
        self.by_word = self._encode_by_word(probe) == list(self._encode_whole(probe))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text, without adding special tokens."""
        return (
            self._encode_by_word(texts)
            if self.by_word
            else list(self._encode_whole(texts))
        )

    def _plain_letters(self) -> Iterator[tuple[int, str]]:
        """Yield the code point and normalized form of each letter that the pre-tokenizer does not split on."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        for letter in (
            filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS))
            if normalizer and splitter
            else ()
        ):
            (first_piece, _), *other_pieces = splitter.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            if not other_pieces:
                yield ord(letter), first_piece[1:-1]

    def _encode_whole(self, texts: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + WORDS_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            yield from _pack_token_ids([encoding.ids for encoding in encodings])

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        """Encode per word. Arrow deduplicates words and concatenates ids, so Python handles each word once per call."""
        lower_texts = [text.lower() for text in texts]
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(lower_texts))
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        word_ids = pa.array(self._look_up(distinct_words), pa.binary()).take(
            words.indices
        )
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_ids), b""
        ).to_pylist()
        return [
            (
                next(self._encode_whole([text]))
                if any(map(lower_text.__contains__, self._case_matters))
                else ids
            )
            for text, lower_text, ids in zip(texts, lower_texts, encoded_texts)
        ]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_WORDS or self._known_bytes > MAX_CACHED_BYTES:
            self._known, self._known_bytes = {}, 0
        cached_ids = list(map(self._known.get, words))
        misses = {
            word: word.decode(errors="replace")
            for word, ids in zip(words, cached_ids)
            if ids is None
        }
        normalized = {
            word: text.translate(self._spellings)
            for word, text in misses.items()
            if self._letters.issuperset(text)
        }
        tokenize = self._tokenizer.model.tokenize
        new_entries = dict(
            zip(
                normalized,
                _pack_token_ids(
                    [
                        [token.id for token in tokenize(word)]
                        for word in normalized.values()
                    ]
                ),
            )
        )
        fallback_words = list(filterfalse(normalized.__contains__, misses))
        new_entries.update(zip(fallback_words, self._encode_whole(fallback_words)))
        self._known.update(new_entries)
        self._known_bytes += sum(map(len, chain(new_entries, new_entries.values())))
        return [
            new_entries[word] if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]


def _pack_token_ids(id_lists: list[list[int]]) -> list[bytes]:
    packed = np.fromiter(chain.from_iterable(id_lists), ID_TYPE).tobytes()
    offsets = accumulate((ID_TYPE.itemsize * len(ids) for ids in id_lists), initial=0)
    return [packed[start:end] for start, end in pairwise(offsets)]


def _separate_punctuation(texts: list[bytes]) -> pa.Array:
    """Insert a space between a Latin letter and trailing punctuation, to avoid caching each variant of a word."""
    joined = b"".join(texts)
    codes, is_punctuation = (
        np.frombuffer(data, np.uint8)
        for data in (joined, joined.translate(_IS_PUNCTUATION))
    )
    indices = np.flatnonzero(is_punctuation[2:]) + 2
    prev = codes[indices - 1]
    # Two-byte UTF-8 sequences starting with 0xC3 are letters, except for the multiplication and division signs.
    indices = indices[
        ((prev >= ord("a")) & (prev <= ord("z")))
        | ((codes[indices - 2] == 0xC3) & (prev | 0x20 != 0xB7))
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    buffers = (offsets + indices.searchsorted(offsets)).astype(np.int32), np.insert(
        codes, indices, ord(" ")
    )
    return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
