import random

import numpy as np
import pytest
import xxhash

from callguard.llm import near_copies
from callguard.llm.components import components
from callguard.llm.near_copies import GolayCode, fingerprint, fingerprint_links, fuzzy_keys, group_near_copies


def reachable(ids, links):
    """Smallest id that each id reaches."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The cat  SAT on\tthe cat sat on É"
    words = ["the", "cat", "sat", "on", "the", "cat", "sat", "on", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(7)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 7)
    assert fingerprint(text) == expected
    assert fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(" \n") == fingerprint("") == 0


def test_words_two_bits_apart_share_a_nearby_codeword():
    code, rng = GolayCode(), random.Random(3)
    for width in (21, 22, 23):
        for _ in range(200):
            word = rng.getrandbits(width)
            other = word ^ 1 << rng.randrange(width) ^ 1 << rng.randrange(width)
            near = code.nearby(np.array([word, other]), width)
            assert set(near[0]) & set(near[1])
            assert len(set(near[0])) <= 6


def test_fingerprints_two_bits_apart_share_a_key():
    code, rng = GolayCode(), random.Random(4)
    for _ in range(300):
        one = rng.getrandbits(64)
        other = one ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        at, keys = fuzzy_keys(np.array([one, other], dtype=np.uint64), code)
        assert set(keys[at == 0]) & set(keys[at == 1])


@pytest.mark.parametrize("paired", [1, 4, 16])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, paired):
    monkeypatch.setattr(near_copies, "PAIRED_FINGERPRINTS", paired)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(160):
        one = rng.choice(sorted(prints))
        for _ in range(rng.choice([1, 2, 3])):
            one ^= 1 << rng.randrange(64)
        prints.add(one)
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(sorted(prints))]
    found = fingerprint_links(spark.createDataFrame(rows, "fingerprint long, first long")).collect()
    by_id = {i: p for p, i in rows}
    apart = lambda a, b: bin((by_id[a] ^ by_id[b]) & (1 << 64) - 1).count("1")
    assert all(apart(r.a, r.b) <= 2 for r in found)
    near = [(a, b) for a in by_id for b in by_id if a < b and apart(a, b) <= 2]
    assert reachable(by_id, near) == reachable(by_id, [(r.a, r.b) for r in found])


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(6)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(7, i) for i in range(200, 240)], (5, 5), (3, 2), (2, 3), (None, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    real = [p for p in links if None not in p and p[0] != p[1]]
    assert got == reachable({i for p in real for i in p}, real)
    assert components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_groups_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(9, long, "a"), (4, long, "b"), (5, long + " end", "c"), (1, None, "d"), (2, "", "e"), (3, "one", "f"),
            (3, "one", "g"), (None, long, "h")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or 0, r.component_id) for r in group_near_copies(df).collect())
    near = bin(fingerprint(long) ^ fingerprint(long + " end")).count("1") <= 2
    assert got == [(0, None), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4), (5, 4 if near else 5), (9, 4)]
    assert group_near_copies(df.limit(0)).count() == 0
