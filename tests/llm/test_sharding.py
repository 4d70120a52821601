from collections import Counter

import pytest

from callguard.llm.sharding import interleave


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_and_hold_the_mixture(spark, shards):
    sources = ["hot"] * 500 + ["b"] * 240 + [None] * 160 + [f"rare{i}" for i in range(47)]
    rows = [(i, s, "x") for i, s in enumerate(sources)] + [(None, "b", "x")] * 30 + [(5, "hot", "x")] * 30
    df = spark.createDataFrame(rows, "doc_id int, source string, slot string")
    got = interleave(df, shards).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((i, s) for i, s, _ in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    mixture = Counter((r.shard, r.source) for r in got)
    # The 47 sources of one row may fall unevenly and shift each cut by some rows.
    for source, n in {"hot": 530, "b": 270, None: 160}.items():
        assert all(abs(mixture[s, source] - n / shards) <= 6 for s in range(shards))
    assert interleave(df.limit(0), shards).count() == 0
    assert {r[:4] for r in interleave(df.where("doc_id > 5"), shards).collect()} == {
        r[:4] for r in interleave(df.where("doc_id > 5").repartition(7), shards).collect()}
