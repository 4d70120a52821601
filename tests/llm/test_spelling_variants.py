import random

import pytest

from callguard.llm.spelling_variants import count_words, group_variants


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(n):
    """(form, root, n, n_near, form_n) of each word by comparing all words."""
    near = {w: [x for x in n if x != w and one_letter_apart(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abcdé", 6), ("xyz", 40)])
def test_groups_equal_those_of_comparing_all_words(spark, letters, longest):
    rng = random.Random(longest)
    words = {""} if longest == 9 else set()
    while len(words) < 150:
        word = "".join(rng.choices(letters, k=rng.randrange(1, longest)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + word[at + 1 :] or "a", word[:at] + rng.choice(letters) + word[at:]}
    n = {w: int(rng.paretovariate(0.5)) for w in sorted(words)}
    got = group_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in got} == plain_groups(n)
    assert len(got) == len(n)


def test_words_and_their_counts(spark):
    texts = ["Straße STRASSE straße. straSSe straße\nÉtudes études", None, "", "Études" * 2 + " Études three Three threE 12three"] * 2
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: r.n for r in count_words(df).collect()}
    assert got == {"straße": 6, "strasse": 4, "Études": 4, "three": 8}
    assert group_variants(count_words(df.limit(0))).count() == 0


def test_odd_counts(spark):
    long = "ab" * 700
    rows = [("colour", 5), ("colour", 4), ("color", 3), (None, 9), (long, 8), (long[:-1], 2), ("lonely", 1)]
    got = {r.word: (r.form, r.root, r.n, r.n_near) for r in
           group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {"colour": (None, "colour", 9, 1), "color": ("colour", "colour", 3, 1), "lonely": (None, "lonely", 1, 0),
                   long: (None, long, 8, 1), long[:-1]: (long, long, 2, 1)}
