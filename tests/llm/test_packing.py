import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from callguard.llm import packing
from callguard.llm.packing import Index, fill_windows, pack


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_every_id_once_and_fill_sequences(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 6000)
    rng = random.Random(1)
    words = ["apple", "Bär", "\n", "12", "don't", "  ", "漢字", "<|endoftext|>", "zebra", "of", "the"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 300, 900]))) for _ in range(60)]
    texts += ["the " * 4095, None, "", "x" * 30_000]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}

    rows = pack(df, tokenizer).collect()
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        documents[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = ids
    assert {d: [i for s in sorted(p) for i in p[s]] for d, p in documents.items()} == expected
    assert all(start == sum(len(p[s]) for s in p if s < start) for p in documents.values() for start in p)
    sizes = []
    for parts in sequences.values():
        assert all(offset == sum(len(parts[o]) for o in parts if o < offset) for offset in parts)
        sizes.append(sum(map(len, parts.values())))
    shards = {s >> packing.NUMBER_BITS for s in sequences if s < packing.ALONE}
    assert max(sizes) == 2048 and sum(s < 2048 for s in sizes) <= len(shards)
    assert pack(df.limit(0), tokenizer).count() == 0


def test_scores_equal_plain_bm25():
    rng = np.random.default_rng(2)
    pieces = [rng.integers(0, 12, n) for n in (5, 9, 3, 14)]
    weights = rng.random(12)
    mean = sum(map(len, pieces)) / 4

    def weight(term, piece):
        count = int((piece == term).sum())
        return weights[term] * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(piece) / mean))

    expected = [sum(weight(t, p) for t in set(pieces[1].tolist())) for p in pieces]
    assert np.allclose(Index(pieces, weights).scores(1), expected)


def test_neighbours_share_a_window():
    # Made-up documents on two subjects, in turn: ids 0 to 9 and 10 to 19.
    rng = np.random.default_rng(3)
    pieces = [rng.integers(10 * (i % 2), 10 * (i % 2) + 10, 25) for i in range(16)]
    windows = defaultdict(set)
    for piece, _, _, number, _ in fill_windows(pieces, np.ones(20), 100):
        windows[number].add(piece % 2)
    assert len(windows) == 4 and all(len(subjects) == 1 for subjects in windows.values())


def test_neighbours_meet_in_one_of_many_shards(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 12_000)
    # Made-up documents on 20 subjects, each with words of its own, and one text that fills shards alone.
    rng = random.Random(5)
    words = [["".join(rng.choices("abcdefghijklmnoprstuvwz", k=6)) for _ in range(15)] for _ in range(20)]
    texts = [" ".join(rng.choices(words[i % 20], k=60)) for i in range(200)] + [" ".join(words[0] * 4)] * 200
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer).collect()
    tokens, shards = defaultdict(int), defaultdict(set)
    for r in rows:
        tokens[r.sequence_id >> packing.NUMBER_BITS] += r.length
        shards[r.doc_id].add(r.sequence_id >> packing.NUMBER_BITS)
    pairs = [(a, b) for a in range(200) for b in range(a + 20, 200, 20) if a % 20]
    assert len(tokens) >= 5 and max(tokens.values()) < 3 * 12_000
    assert sum(shards[a] == shards[b] for a, b in pairs) >= 0.7 * len(pairs)


def test_windows_equal_a_search_of_all_pieces():
    rng = np.random.default_rng(7)
    distinct = [rng.choice(60, rng.integers(1, 30), p=np.arange(60, 0, -1) / 1830) for _ in range(150)]
    weights, window = rng.random(60) + 0.1, 64
    lengths = np.array([len(p) for p in distinct])

    def weight(term, piece):
        count = int((piece == term).sum())
        return weights[term] * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(piece) / lengths.mean()))

    unused, scores, room, expected = set(range(150)), None, window, []
    while unused:
        best = max(unused, key=lambda p: (scores[p], -p)) if scores else min(unused)
        if scores and scores[best] <= 0:
            best = min(unused)
        unused.remove(best)
        expected.append(best)
        left = lengths[best]
        while left:
            if room == window:
                scores = [sum(weight(t, p) for t in set(distinct[best].tolist())) for p in distinct]
            length = min(left, room)
            left, room = left - length, room - length
            if not room:
                room, scores = window, None
    placed = [row for row, start, *_ in fill_windows(distinct, weights, window) if start == 0]
    assert placed == expected


def test_copies_follow_each_other_and_shards_are_cut():
    # One text in 3,000 rows among five others.
    texts = np.where(np.arange(3005) < 3000, 0, np.arange(3005) - 2999)
    pieces = [np.array([1, 2, 3])] + [np.array([1, 10 + i]) for i in range(5)]
    parts = fill_windows(pieces, np.ones(20), 100, texts)
    assert sorted({row for row, *_ in parts}) == list(range(3005))
    assert sum(length for _, _, length, _, _ in parts) == 9010
    batch = pa.RecordBatch.from_pydict({"length": [10] * 2000})
    tables = [table.num_rows for table in packing.shards_of([batch, batch], 9000)]
    assert sum(tables) == 4000 and len(tables) > 3 and max(tables) * 10 < 9000 + 10 * packing.SLICE_ROWS
