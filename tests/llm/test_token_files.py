"""Tests for the range coder and token ID files."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries, range_coder
from starmart.llm.range_coder import BLOCK_IDS, MAX_ALPHABET_SIZE, CorruptBlockError
from starmart.llm.token_files import (
    deserialize,
    read_token_files,
    serialize,
    write_token_files,
)
from tests.llm.corpora import to_dataframe, row_multiset, random_text, read_texts

RNG = np.random.default_rng(0)
STREAMS = {
    "nothing": np.zeros(0, int),
    "one id": np.array([5]),
    "zeros": np.zeros(BLOCK_IDS + 1, int),
    "the largest id": np.full(BLOCK_IDS, MAX_ALPHABET_SIZE - 1),
    "noise": RNG.integers(MAX_ALPHABET_SIZE, size=40 * BLOCK_IDS + 33),
    "few ids": RNG.integers(3, size=9000),
    "skewed": RNG.zipf(1.3, 50_000) % 50_000,
}


@pytest.fixture(scope="module")
def tokenizer():
    reference_tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(queries.TOKENIZER_FILE)
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        0,
    ]


def bits_per_id(ids):
    return (
        8
        * sum(len(block.payload) for block in range_coder.encode(ids, 50_000))
        / len(ids)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_encode_decode_round_trip(name):
    ids = STREAMS[name]
    alphabet_size = int(ids.max(initial=0)) + 1
    assert np.array_equal(
        range_coder.decode(range_coder.encode(ids, alphabet_size), alphabet_size), ids
    )


def test_each_context_order_improves_compression():
    symbols = RNG.choice(50_000, 16)
    assert bits_per_id(RNG.choice(symbols, 4 * BLOCK_IDS)) < 4.6
    assert bits_per_id(np.tile(symbols, BLOCK_IDS)) < 0.2
    # Each ID has two possible successors, so predicting the next one needs order-2 context.
    assert bits_per_id(np.tile(symbols[[0, 0, 1, 1]], BLOCK_IDS)) < 0.1


def test_block_decodes_independently():
    blocks = range_coder.encode(STREAMS["skewed"], 50_000)
    decoded = range_coder.decode(blocks[3:4], 50_000)
    assert np.array_equal(decoded, STREAMS["skewed"][3 * BLOCK_IDS : 4 * BLOCK_IDS])


@pytest.mark.parametrize("place", [0, 9, 20, 400, 30_000])
def test_deserialize_detects_corrupt_byte(place):
    content = bytearray(serialize(pa.array([1]), np.array([50_000]), STREAMS["skewed"]))
    content[place] ^= 0x10
    with pytest.raises(CorruptBlockError):
        deserialize(bytes(content))


def test_encode_rejects_out_of_range_ids():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([7]), 7)


def test_checksums_match_reference_tokenizer(spark, corpus, tokenizer):
    expected, start = Counter(), 0
    texts = read_texts(corpus)
    for doc_id, text in sorted(
        texts, key=lambda r: (r[0] is not None, r[0], r[1].encode())
    ):
        ids = tokenizer(text)
        expected[doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))] += 1
        start += len(ids)
    assert row_multiset(queries.token_file_checksums(spark, corpus)) == expected


def test_large_slice_is_split_across_files(spark, tmp_path, tokenizer):
    text = random_text(1, 5000)
    output_dir = f"file://{tmp_path}/tokens"
    docs_df = to_dataframe(spark, [(1, text)] * 200)
    tokenizer_file = queries.tokenizer_path(queries.TOKENIZER_FILE)
    assert (
        write_token_files(
            docs_df, output_dir, tokenizer_file, end_id=0, file_ids=1
        ).count()
        > 1
    )
    ids = np.array(tokenizer(text), "<u4")
    rows = sorted(read_token_files(spark, output_dir).select("start", "ids").collect())
    assert [tuple(row) for row in rows] == [
        (n * len(ids), ids.tobytes()) for n in range(200)
    ]
