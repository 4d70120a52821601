import random

from callguard.llm.quality import MEASURES, POLICIES, ablations, ledger, mask, measure, passes


def plain_repeated_words(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_measures():
    rng = random.Random(1)
    for _ in range(300):
        words = rng.choices("abc", k=rng.randrange(40))
        assert dict(zip(MEASURES, measure(" ".join(words))))["n_repeat_words"] == plain_repeated_words(words)
    got = dict(zip(MEASURES, measure("É# one\u00a0x\tone one\n\n b\nb\n b\n b!")))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"]) == (8, 18, 1, 1)
    assert set(measure("")) == {0}


def test_policies_and_ablations_come_from_the_ledger(spark):
    plain = " ".join(f"word{chr(97 + i)}" for i in range(20))
    texts = [plain, plain, "too short", None, "", plain + " # # #", "# " * 4, "one two three four five six " * 5]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    rows = ledger(df)
    assert {r.doc_id for r in rows.where(passes()).collect()} == {0, 1}
    assert {r.doc_id for r in rows.where(passes(POLICIES["2026-01"])).collect()} == {0, 1, 5}
    found = {r.rule: (r.failing, r.failing_alone) for r in ablations(rows).collect()}
    bits = [r.failed_rules for r in rows.collect()]
    assert found == {
        rule: (sum(b & mask((rule,)) > 0 for b in bits), sum(b == mask((rule,)) for b in bits))
        for rule in POLICIES["2026-02"]
    }
    assert ledger(df.limit(0)).count() == 0
