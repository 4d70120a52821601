import os
import random

import pytest
import tiktoken

from callguard.llm.byte_pairs import (
    SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts, parse_ranks, read_bytes, round_trip_digests,
)


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_bytes(None, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_merging_on_random_texts(ranks):
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "ß", "1", "23", "'s", "'re", "the", "ing", "\x1c", "\xa0", "漢字", "😀",
             "!!", "\r\n", "_", "tion", "\x85", "A", "ZZ", "​", "́"]
    codec, expected = BytePairCodec(ranks), plain(ranks)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        ids = codec.encode(text)
        assert ids == expected.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    for text in ("ab" * 3000, "".join(rng.choices("abcdeinorst", k=20_000))):
        assert codec.encode(text) == expected.encode_ordinary(text)


def test_round_trip_of_odd_rows(spark, ranks):
    texts = ["Hello there, ünïcode!", None, "", "Hello there, ünïcode!", "x " * 50_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    rows = decode_ids(encode_texts(df, ranks), ranks).collect()
    assert [r.token_ids for r in rows] == [plain(ranks).encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]
    digests = round_trip_digests(df, ranks).collect()
    assert [r.n_tokens for r in digests] == [len(r.token_ids) for r in rows]
    assert round_trip_digests(df.limit(0), ranks).count() == 0
