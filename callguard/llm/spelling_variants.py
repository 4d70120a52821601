"""Grouping spelling variants: words that differ by one letter, and the form they belong to.

All words form a trie, held as a table of edges. A search state is (word, position, node,
edits): the node that the word's letters up to the position lead to, after at most one edit.
A word reaches each node on its own path without an edit; an edit there leaves out its next
letter, or takes any other letter for it. From then on its letters must match, so states are
joined with the edges level by level, and those that reach a word's end are neighbours.
Letters that a word has too many are letters that its neighbour lacks, so insertions need no
states of their own.

An edge of level k spans 2**k letters, and the longest edge comes first. So a state meets its most
selective step at once, few states live on, and a word of n letters takes log2(n) joins.
Nodes are hashes of the letters from the root; the words found are compared at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callguard.llm.batches import saved

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LETTERS, LEAST_COUNT = 5, 3
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 2


def count_words(df: DataFrame, text: str = "text", pattern: str = WORD, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, with A to Z in lower case."""
    lowered = F.translate(text, CAPITALS, CAPITALS.lower())
    words = df.select(F.explode(F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _letters(start: Column, count: Column) -> Column:
    """A hash of ``count`` letters of ``word`` from ``start``, counted from 0."""
    return F.xxhash64(F.col("word").substr(start + 1, count))


def _node(depth: Column) -> Column:
    return _letters(F.lit(0), depth)


def _edges(words: DataFrame, span: int) -> DataFrame:
    """Edges of the trie that span ``span`` letters; those with ``skip`` take any one letter first."""
    ends = words.where(F.length("word") >= span).select(
        "word", F.explode(F.sequence(F.lit(span), F.length("word"))).alias("end"))
    both = ends.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("skip")).where(F.col("end") >= span + F.col("skip"))
    start = F.col("end") - span
    return both.select("skip", _node(start - F.col("skip")).alias("node"), _letters(start, F.lit(span)).alias("letters"),
                       _node(F.col("end")).alias("to")).distinct()


def _edited(words: DataFrame, span: int) -> DataFrame:
    """States just after an edit whose longest next step is ``span`` letters; 0 for edits of the last letter."""
    least, most = (span, 2 * span - 1) if span else (0, 0)
    length = F.length("word")
    places = words.where(length > least).select(
        "word", F.explode(F.sequence(F.greatest(length - most - 1, F.lit(0)), length - least - 1)).alias("edit"))
    states = places.select("word", (F.col("edit") + 1).alias("at"), _node(F.col("edit")).alias("node"),
                           F.explode(F.array(F.lit(0), F.lit(1))).alias("skip"))
    # Leaving out any one of several equal letters in a row gives the same word.
    doubled = F.col("word").substr(F.col("at"), F.lit(1)) == F.col("word").substr(F.col("at") + 1, F.lit(1))
    return states.where((F.col("skip") == 1) | ~doubled)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct words in the column ``word``.
    """
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    frontier = None
    for level in reversed(range(longest.bit_length())):
        span = 1 << level
        states, later = _edited(words, span), None
        if frontier is not None:
            due = (F.length("word") - F.col("at")).bitwiseAND(F.lit(span)) != 0
            states, later = states.unionByName(frontier.where(due)), frontier.where(~due)
        steps = states.withColumn("letters", _letters(F.col("at"), F.lit(span))).join(
            _edges(words, span), ["skip", "node", "letters"])
        after = F.col("at") + span
        # A replaced letter must be another one, so the word's own path is left.
        moved = steps.where((F.col("skip") == 0) | (F.col("to") != _node(after))).select(
            "word", after.alias("at"), F.col("to").alias("node"), F.lit(0).alias("skip"))
        frontier = saved(moved if later is None else moved.unionByName(later), "trie_frontier")
    last = _edited(words, 0)
    ended = last.where("skip = 0") if frontier is None else frontier.unionByName(last.where("skip = 0"))
    named = words.select(F.col("word").alias("near"), F.xxhash64("word").alias("node"))
    siblings = words.select(F.col("word").alias("near"), F.xxhash64(F.expr("left(word, length(word) - 1)")).alias("node"))
    pairs = ended.join(named, "node").select("word", "near").unionByName(
        last.where("skip = 1").join(siblings, "node").select("word", "near"))
    checked = pairs.where(F.levenshtein("word", "near") == 1)
    return checked.unionByName(checked.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each step doubles the length followed."""
    roots = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left")
        if longer.where("next is not null").isEmpty():
            return roots
        roots = saved(longer.select("word", F.coalesce("next", "root").alias("root")), "word_roots")


def group_variants(counts: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Find the form of each word of a table ``word``, ``n``, such as :func:`count_words` returns.

    ``form`` is the most frequent word one letter away (of equally frequent ones the first in
    code-point order) if it is at least ``ratio`` times as frequent, else null; ``form_n`` is its
    count and ``n_near`` the number of words one letter away. ``root`` is where following the forms
    ends, the word itself if it has none. Forms grow in frequency, so chains are short and end.

    A repeated word counts once, with the sum of its counts; null words are left out, an empty word is a
    word without letters, and other columns are not used. No rows give no rows.
    """
    if ratio < 2:
        raise ValueError("forms of equal frequency could point at each other")
    words = saved(counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    forms = saved(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")), "word_forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
