import random

from callguard.llm.toxicity import LISTED_WEIGHT, UNFITTED, Grammar, fit, score

# The insults and sentences in these tests are made up or kept mild.


def weight(text, stems=None):
    return Grammar(stems or {}).evidence(text)[0]


def test_clauses_weigh_more_or_less_than_the_bare_word():
    bare = weight("What an idiot.")
    assert bare == LISTED_WEIGHT
    assert weight("You idiot.") > bare
    assert weight("You are not an idiot.") < bare
    assert weight("She said that idiot left.") < bare
    assert weight("I will hurt you.") >= LISTED_WEIGHT
    assert weight("Knives hurt. You know.") == weight("The sun shines.") == weight("") == 0
    assert weight("He said so. What an idiot.") == bare
    assert weight("What an idiot. " * 9) == bare
    assert weight("Zorbly!", {"zorb": 2.5}) == 2.5


def test_learns_insults_from_labels_and_finds_their_other_forms(spark):
    rng = random.Random(2)
    filler = ["".join(rng.choices("abcdeimnorstu", k=rng.randrange(2, 8))) for _ in range(400)]

    def text(toxic):
        words = rng.choices(filler, k=rng.randrange(30, 80))
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "zorb" + rng.choice(["ly", "en", "ik", "az", "os"]))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0), "x") for i in range(600)]
    rows += [(600, None, 1, "x"), (601, "", 0, "x"), (602, "no label", None, "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int, toxicity string")
    model = fit(df.where("doc_id % 3 > 0 or doc_id >= 600"))
    assert any(stem.startswith("zor") for stem in model.stems)
    held_out = score(df.where("doc_id % 3 = 0 and doc_id < 600"), model).collect()
    right = sum((r.toxicity >= 0.7) == (r.toxic == 1) for r in held_out)
    assert right >= 0.97 * len(held_out)
    odd = score(df.where("doc_id >= 600"), model).collect()
    assert len(odd) == 3 and all(0 <= r.toxicity < 0.7 for r in odd)
    assert fit(df.limit(0)) == UNFITTED and score(df.limit(0), model).count() == 0
