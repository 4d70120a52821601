import random
import re

from callguard.llm.personal_data import BASE_KINDS, find_spans, mask, span_list

# All addresses and numbers here are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def confirmed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text) if confirmed(kind, m.group())
    ]
    return ",".join(span for *_, span in sorted(found))


def test_spans_equal_plain_patterns_on_random_texts(spark):
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "x@y.org", "10", "255", "256", "1.2.3.4", "4111 1111 1111 1111", "4111111111111111",
             "+1 (555) 010-9999", "+", "-", " ", " ", "(", ")", "é", "😀", "_", "%", "\n", "\x01", "0", "000", "7"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += ["1" * 60_000, "a" * 60_000 + "@b.c", "1.2.3.4 " * 300, "x " * 40_000 + "x@y.org", "+1" + "." * 50_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    rows = find_spans(df).selectExpr("n", f"{span_list(BASE_KINDS)} AS found").collect()
    assert {r.n: r.found for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_account_numbers_and_context_add_to_the_score(spark):
    rows = [("Bank account: GB82 WEST 1234 5698 7654 32.",), ("GB82 WEST 1234 5698 7654 33",), ("Phone +1 555 010 9999",),
            ("+1 555 010 9999",)]
    found = [r.spans for r in find_spans(spark.createDataFrame(rows, "text string")).collect()]
    assert [(s.kind, s.start, s.end) for s in found[0]] == [("iban", 14, 41)]
    assert not found[1]
    assert found[2][0].score > found[3][0].score


def test_context_decides_where_no_check_can_confirm(spark):
    # Numbers and passwords are made up.
    rows = [
        ("Her SSN is 123-45-6789.", "Her SSN is [SOCIAL_SECURITY]."), ("Part 123-45-6789.", None), ("Her SSN is 000-45-6789.", None),
        ("Call (555) 010-9999 or 555-010-9998", "Call [LOCAL_PHONE] or [LOCAL_PHONE]"), ("Lot 555-010-9999", None),
        ("Call +1 (555) 010-9999", "Call [PHONE]"), ("password: hunter2hunter2", "password: [SECRET]"),
        ("version hunter2hunter2", None), ("the secret " + "garden " * 9 + "a1b2c3d4e5", None), ("password: unguessable", None),
    ]
    df = spark.createDataFrame(rows, "text string, masked string")
    assert [r.text for r in mask(df).collect()] == [masked or text for text, masked in rows]
    weak = {s.kind: s.score for r in find_spans(df, least_score=0).collect() for s in r.spans if r.text.startswith(("Part", "Lot"))}
    assert weak == {"social_security": 0.5, "local_phone": 0.5}


def test_account_numbers_end_where_their_country_says(spark):
    german, british, angolan = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "AO06 0044 0000 6729 5030 1010 2"
    rows = [(f"{german} Deutsche Bank",), (f"{german} COBADEFFXXX",), (f"{german} 2024 {british} 17",),
            (f"{british} {german} BIC",), (f"{angolan} Banco",), (f"{german}7",)]
    got = [r.text for r in mask(spark.createDataFrame(rows, "text string")).collect()]
    assert got == ["[IBAN] Deutsche Bank", "[IBAN] COBADEFFXXX", "[IBAN] 2024 [IBAN] 17", "[IBAN] [IBAN] BIC", "[IBAN] Banco",
                   f"{german}7"]


def test_mask_keeps_the_rest_and_odd_rows(spark):
    rows = [(1, "Write to é@a.b or x@y.org, +1 555 010 9999!", "s"), (2, None, "s"), (3, "", "s"), (3, "plain", None)]
    df = spark.createDataFrame(rows, "id int, text string, spans string")
    got = mask(df).collect()
    assert got[0].text == "Write to é@a.b or [EMAIL], [PHONE]!"
    assert [tuple(r) for r in got[1:]] == rows[1:]
    assert mask(df.limit(0)).count() == 0
