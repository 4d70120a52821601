import random

import numpy as np

from callguard.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words, least_words=6, least_repeats=4):
    """All runs by trying every start and period."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        equal = [a == b for a, b in zip(words, words[period:])]
        at = 0
        while at < len(equal):
            end = at
            while end < len(equal) and equal[end]:
                end += 1
            length = end - at + period
            if end > at and length >= max(least_words, least_repeats * period):
                stretch = words[at : at + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_all_starts_and_periods():
    rng = random.Random(1)
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(1, 90):
            root = rng.choices(range(rng.choice([1, 2, 3, 9])), k=rng.randrange(1, 12))
            words += (root * rng.randrange(1, 8))[: rng.randrange(1, 60)]
        for repeats in (4, 5):
            got = find_runs(np.array(words), len(words), least_repeats=repeats)
            assert list(map(tuple, got.tolist())) == plain_runs(words, least_repeats=repeats), words


def test_texts_of_one_block_stay_apart(spark):
    rows = [
        (1, "ha ha ha", "x"), (2, "ha ha ha", "x"), (3, None, "y"), (4, " \n", None), (5, "ha\tha ha  ha\nha ha!", "z"),
        (6, "so: a b a b a b a b a end", "z"), (6, "so: a b a b a b a b a end", "z"),
        (None, "no\u00a0break " * 3000 + "é " * 7, "w"),
    ]
    df = spark.createDataFrame(rows, "doc_id int, text string, Runs string")
    got = sorted(((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(df).collect()))
    assert got == [
        (0, [(0, 3000, 1), (3000, 7, 1)], "no\u00a0break é"),
        (1, [], "ha ha ha"), (2, [], "ha ha ha"), (3, [], ""), (4, [], ""), (5, [], "ha ha ha ha ha ha!"),
        (6, [(1, 9, 2)], "so: a b end"), (6, [(1, 9, 2)], "so: a b end"),
    ]
    assert collapse_runs(df.limit(0)).count() == 0
