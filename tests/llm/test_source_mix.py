import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from callguard.llm.source_mix import mix_sources, rates, targets, word_count


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing the excess on until no source is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, left = dict.fromkeys(order, 0.0), set(), sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        for s in open_:
            target[s] = left * weight[s] / sum(weight[o] for o in open_)
        above = [s for s in open_ if target[s] > most * sizes[s]]
        if not above:
            return target
        for s in above:
            target[s] = most * sizes[s]
            full.add(s)
            left -= target[s]


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 500, "c": 3, None: 90, "Z": 0, "é": 40}, {"a": 1000, "b": 1, "c": 1}, {"only": 7},
    {"a": 1, "b": 1, "c": 98}, {None: 0, "x": 0},
])
def test_targets_equal_those_of_repeated_sharing(spark, sizes):
    got = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = plain_targets(sizes) if any(sizes.values()) else dict.fromkeys(sizes, 0.0)
    assert {r.source: pytest.approx(r.target) for r in got} == want


def test_rates_solve_the_balance(spark):
    groups = [(1, s, 3) for s in (1, 40, 200, 9000)] + [(2, s, 5) for s in (7, 300)] + [(3, 50, 2)]
    size = {n: sum(s * d for m, s, d in groups if m == n) for n in (1, 2, 3)}
    sources = [(1, size[1], 0.4 * size[1]), (2, size[2], 2.7 * size[2]), (3, size[3], 3.0 * size[3])]
    got = rates(spark.createDataFrame(groups, "number int, size long, docs long"),
                spark.createDataFrame(sources, "number int, source_size long, target double")).collect()
    for number, _, target in sources:
        mine = [r for r in got if r.number == number]
        assert sum(r.rate * r.docs * r["size"] for r in mine) == pytest.approx(target, rel=1e-5)
        # Below the bound, rates have the form exp(dual * length ** tilt).
        duals = [math.log(r.rate) / r["size"] ** 0.25 for r in mine if r.rate < 3 - 1e-9]
        assert max(duals, default=0) == pytest.approx(min(duals, default=0))


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), int(rng.paretovariate(0.9) * 20) % 5000) for i in range(3000)]
    rows += [(5000 + i, "a", 120) for i in range(2000)] + [(None, "b", 30), (7, "b", 30), (7, "b", 30), (9000, "empty", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n long").withColumn("copies", F.lit("clash"))
    got = mix_sources(df, F.col("n")).collect()
    assert sorted(repr((r.doc_id, r.source, r["size"])) for r in got) == sorted(map(repr, rows))
    held, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 3
        held[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert all(r.source_size == held[r.source] for r in got)
    assert target == pytest.approx(plain_targets(held))
    assert all(abs(taken[s] - target[s]) <= 25 for s in held), (taken, target)
    again = mix_sources(df.repartition(7, "n"), F.col("n")).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mix_sources(df.limit(0), F.col("n")).count() == 0


def test_words_are_split_at_ascii_white_space(spark):
    df = spark.createDataFrame([("one two  three\n\tfour ",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(word_count()).collect()] == [3, 0, 0]
