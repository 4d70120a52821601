"""Quality rules as a ledger: each rule is evaluated once per document and leaves one bit.

The ledger keeps a document's measurements and the bits of the rules it fails. A policy is a
set of rules; applying one, or asking what a rule costs on top of the others, only combines
bits, so new policies need no further pass over the texts.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callguard.llm.batches import with_text_columns

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capital_words", "n_marks", "n_echoes")

# Each rule's bit is its place here, so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capital_words > n_words",
    "exclamations": "4 * n_marks > n_words",
    "echoes": "5 * n_echoes > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_passages")
# Versioned policies; a published version is never changed.
POLICIES = {
    "2026-01": BASE_RULES,
    "2026-02": tuple(RULES),
}
CURRENT_POLICY = "2026-02"


def measure(text: str) -> tuple[int, ...]:
    """The measurements of ``MEASURES`` for one whole text.

    Words are runs of characters other than ASCII white space. A repeated line has a word and
    equals an earlier line. Repeated words lie in a window of five words that occurs at least
    twice in the text, its first occurrence included. Echoes equal the word just before them.
    """
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), repeated_words(words),
        sum(map(bytes.isupper, words)), text.count("!") + text.count("?"),
        sum(map(eq, words, words[1:])),
    )


def repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[at:] for at in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + WINDOW_WORDS - max(at, end)
            end = at + WINDOW_WORDS
    return covered


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, one bit for each rule that a row fails.

    Whole texts are measured, a null text as an empty one. Other columns pass through; those
    named like a measurement or ``failed_rules`` are replaced.
    """

    def start():
        return lambda texts: [pa.array(column, pa.int64()) for column in zip(*map(measure, texts))]

    fields = [T.StructField(name, T.LongType()) for name in MEASURES]
    measured = with_text_columns(df, text, fields, start)
    bits = [F.when(F.expr(rule), F.lit(1 << at)).otherwise(F.lit(0)) for at, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << at for at, name in enumerate(RULES) if name in rules)


def passes(rules: tuple[str, ...] = POLICIES[CURRENT_POLICY]) -> Column:
    """Whether a ledger row fails none of the rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(rules))) == 0


def ablations(rows: DataFrame, rules: tuple[str, ...] = POLICIES[CURRENT_POLICY]) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that fail no other rule.

    The second count is what leaving the rule out would bring back. Rows are first counted
    by their bits, so there is one row for each combination however long the ledger is.
    """
    counted = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(rules))).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in rules]))
    hit = F.col("bits").bitwiseAND(F.col("each.bit")) != 0
    return counted.select("bits", "n", each.alias("each")).groupBy("each.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("each.bit"), F.col("n"))), F.lit(0)).alias("failing_alone"),
    )
