import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import collect_dicts, make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, read_sample_rows
from tidewell.llm import queries
from tidewell.llm.packing import assemble, split_into_chunks, pack_chunks, plan_packing
from tidewell.llm.tokens import ID_TYPE, CachingTokenizer, tokenize, get_vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingTokenizer(tokenizer.to_str())


def encode_document(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = Counter()
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_packs_sample_corpus_losslessly_with_minimal_padding(
    spark, sample_dir, tokenizer
):
    chunks = collect_dicts(queries.packed_sequences(spark, sample_dir))
    expected = {
        doc_id: np.array(encode_document(tokenizer, text), ID_TYPE)
        for doc_id, text in read_sample_rows(sample_dir)
    }
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids = expected[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            token_counts[chunk["doc_id"]],
            len(ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["start"] :][: chunk["length"]]
        )
        token_counts[chunk["doc_id"]] += chunk["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(3)
    texts = (
        [" ".join(random_words(rng, length)) for length in [*range(40), 5000]]
        + ["same length"] * 400
        + EDGE_CASE_TEXTS
    )
    rows = [*enumerate(texts), (3, texts[3]), (None, "No id <|endoftext|>")]
    packed_df = pack_chunks(
        split_into_chunks(
            tokenize(documents(spark, rows), get_vocabulary_path(name), 2), 48
        ),
        48,
    )
    sequences = {
        seq_id: np.frombuffer(ids, ID_TYPE).tolist()
        for seq_id, _, ids in collect_tuples(assemble(packed_df, 48, 9))
    }
    chunks = collect_dicts(packed_df)
    actual = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        actual[chunk["doc_id"]] += sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ]
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += encode_document(reference_tokenizer, text)
    assert actual == expected
    for seq_id, length in enumerate(sequence_lengths(chunks)):
        assert sequences[seq_id][length:] == (
            [] if length.bit_count() == 1 else [9] * (48 - length)
        )


def test_chunks_multimillion_token_document_losslessly(spark):
    ids = np.arange(4_000_001, dtype=ID_TYPE)
    chunks_df = split_into_chunks(
        make_df(spark, "doc_id long, ids binary", [(1, ids.tobytes())]).repartition(1),
        256,
    )
    expected = [
        (start, zlib.crc32(ids[start : start + 256]))
        for start in range(0, len(ids), 256)
    ]
    assert collect_tuples(chunks_df.select("start", F.crc32("ids"))) == expected


def test_no_documents(spark):
    assert collect_tuples(queries.packing_layout(documents(spark, []))) == []


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 30)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if bin_loads and min(bin_loads) + length <= 32:
            bin_loads[bin_loads.index(min(bin_loads))] += length
        else:
            bin_loads.append(length)
    chunks = [
        {
            "sequence_id": first_seq_id + seq_index,
            "offset": offset + repeat_index * length,
            "length": length,
        }
        for length, placements in plan_packing(histogram, 32).items()
        for first_seq_id, count, offset, repeats in placements
        for seq_index in range(count)
        for repeat_index in range(repeats)
    ]
    assert Counter(chunk["length"] for chunk in chunks) == histogram
    assert sorted(sequence_lengths(chunks)) == sorted(bin_loads)


def test_packing_plan_stays_small_for_a_trillion_chunks():
    plan = plan_packing(
        {length: 10**12 // length**2 + 1 for length in range(1, 4097)}, 4096
    )
    assert sum(map(len, plan.values())) < 50_000


EDGE_CASE_CHARACTERS = "aB'.,_sΣİéß×÷1 \n\x0b\x1c\u00a0\u0301\u030a\u02b0"
FRAGMENTS = [
    *EDGE_CASE_CHARACTERS,
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "J\u030c",
    "W",
]


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    assert encoder.by_word
    assert (
        np.frombuffer(encoder.encode([text.encode()])[0], ID_TYPE).tolist()
        == encode_document(tokenizer, text)[:-1]
    )
