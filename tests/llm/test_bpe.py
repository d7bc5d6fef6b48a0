"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
from base64 import b64encode
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import lit

from starmart.llm import bpe, queries
from tests.llm.corpora import to_dataframe, row_multiset, read_texts


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(queries.tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def encode(ranks):
    settings = {
        "pat_str": bpe.SPLIT_PATTERN.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(spark, corpus, encode):
    expected = Counter()
    for doc_id, text in read_texts(corpus):
        ids = encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected[(doc_id, len(ids), *digests)] += 1
    assert row_multiset(queries.bpe_round_trips(spark, corpus)) == expected


@pytest.mark.parametrize("shared_words", [0, 40])
def test_token_ids_are_independent_of_shared_words(spark, ranks, encode, shared_words):
    rng = random.Random(1)
    symbols = [*"aaeb  \n\t'.1é  　日\U0001f600\x1c\x85あ", "'s", "'ll", "the"]
    texts = ["".join(rng.choices(symbols, k=n % 60)) for n in range(600)]
    texts += [
        "".join(rng.choices("abet", k=size)) for size in (59, 60, 61, 62, 257, 20_000)
    ]
    encoded = bpe.encode_documents(
        to_dataframe(spark, list(enumerate(texts))), ranks, shared_words
    )
    assert [ids for _, ids in sorted(encoded.collect())] == list(map(encode, texts))


def test_load_ranks_rejects_invalid_merge_order(tmp_path):
    tokens = [*(bytes([value]) for value in range(256)), b"abc", b"ab"]
    lines = (b"%s %d\n" % (b64encode(token), rank) for rank, token in enumerate(tokens))
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match="before one of its parts"):
        bpe.load_ranks(str(tmp_path / "ranks"))


def test_partial_utf8_sequence_decodes_to_raw_bytes(spark, ranks):
    ids = lit([ranks[b"\xe6"], ranks[b"\x97"]])
    assert spark.range(1).select(bpe.decode_ids(ids, ranks)).first()[0] == b"\xe6\x97"


def test_decode_rejects_unknown_token_id(spark, ranks):
    with pytest.raises(Exception, match="an id has no token"):
        spark.range(1).select(bpe.decode_ids(lit([len(ranks)]), ranks)).collect()
