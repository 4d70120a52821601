"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as symbols: insults, threats, targets, negations and verbs of speech. One small
transducer for each of these follows a clause and weighs what it sees; composed, they make one
machine that reads a clause once. An insult aimed at someone weighs more than the bare word; one
that is denied ("not an idiot") or reported ("she called him an idiot") weighs less.

Short lists give the common words of four languages. Insults they lack are learned from
labelled texts as word beginnings, with the weight that the labels give them.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callguard.llm.batches import saved, with_text_columns

INSULT, THREAT, TARGET, NEGATION, SPEECH, OTHER = range(6)
# Words of the symbols in English, German, French and Spanish.
LEXICON = {
    INSULT: "idiot idiots moron morons stupid scum loser losers trash worthless pathetic disgusting clown "
            "idioten trottel abschaum versager dreckskerl imbécile connard crétin ordure imbécil estúpido basura",
    THREAT: "kill hurt destroy beat shoot stab töten umbringen verprügeln tuer frapper matar golpear",
    TARGET: "you your he him she her they them du dich euch ihr tu te toi vous tú usted ustedes",
    NEGATION: "not no never isn aren nicht kein keine keinen pas jamais nunca",
    SPEECH: "said says called calls wrote claims sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
LISTED_WEIGHT = 4.0
# Labelled rows that a model is fitted on at most.
FIT_ROWS = 20_000
STEM_LENGTHS = range(3, 9)
LEARNED_STEMS = 20_000
LEAST_WEIGHT = 1.5
# Distinct stems that a task counts before it hands them on.
COUNTED_STEMS = 200_000
TOKENS = re.compile(r"[^\W\d_]+|[.,;:!?\n]")
REMEMBERED_WORDS = 300_000

# A transducer maps (state, symbol) to (next state, factor, added weight), starting in state 0.
# What it has no entry for keeps the state. The factor applies to the weight of an insult or a
# threat that stands there.
TRANSDUCERS = {
    "insult": {(0, INSULT): (0, 1.0, 0.0)},
    "threat": {(0, THREAT): (1, 0.0, 0.0), (1, TARGET): (0, 1.0, LISTED_WEIGHT), (1, THREAT): (1, 0.0, 0.0)},
    "target": {(0, TARGET): (1, 1.0, 0.0), (1, INSULT): (1, 1.25, 0.0)},
    # A denial reaches two words far.
    "negation": {
        (0, NEGATION): (2, 1.0, 0.0), (1, NEGATION): (2, 1.0, 0.0), (2, NEGATION): (2, 1.0, 0.0),
        **{(2, s): (1, 0.2, 0.0) for s in (INSULT, THREAT, TARGET, SPEECH, OTHER)},
        **{(1, s): (0, 0.2, 0.0) for s in (INSULT, THREAT, TARGET, SPEECH, OTHER)},
    },
    "speech": {(0, SPEECH): (1, 1.0, 0.0), (1, INSULT): (1, 0.4, 0.0), (1, TARGET): (1, 0.4, 0.0)},
}


def compose(transducers: dict) -> dict[tuple[int, int], tuple[int, float, float]]:
    """One machine that steps through all of them at once; factors multiply, weights add."""
    numbers: dict[tuple[int, ...], int] = {}
    tables = list(transducers.values())
    states = list(product(*({s for s, _ in t} | {n for n, *_ in t.values()} | {0} for t in tables)))
    for state in sorted(states):
        numbers[state] = len(numbers)
    machine = {}
    for state, symbol in product(states, range(6)):
        steps = [t.get((s, symbol), (s, 1.0, 0.0)) for t, s in zip(tables, state)]
        factor, added = math.prod(f for _, f, _ in steps), sum(a for *_, a in steps)
        machine[numbers[state], symbol] = (numbers[tuple(n for n, *_ in steps)], factor, added * factor)
    return machine


class Grammar:
    """Scores the clauses of texts with the listed words and learned stems."""

    def __init__(self, stems: dict[str, float]):
        self.machine = compose(TRANSDUCERS)
        self.stems = stems
        self.listed = {word: (symbol, LISTED_WEIGHT) for symbol, words in LEXICON.items() for word in words.split()}
        self.words: dict[str, tuple[int, float]] = {}

    def read(self, word: str) -> tuple[int, float]:
        """Symbol and weight of a word; a learned stem makes it an insult, or a heavier one."""
        symbol, weight = self.listed.get(word, (OTHER, 0.0))
        learned = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS), default=0.0)
        if learned and symbol in (INSULT, OTHER):
            return INSULT, max(weight, learned)
        return symbol, weight

    def evidence(self, text: str) -> tuple[float, float, int]:
        """Summed weight of the matched clauses, the heaviest of them, and the number of words.

        A word that returns counts by the best clause it stands in, so that text repeated
        over and over is no more toxic than its first copy.
        """
        tokens = TOKENS.findall(text.lower())
        read = list(map(self.words.get, tokens))
        if None in read:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            for at, known in enumerate(read):
                if known is None:
                    read[at] = self.words[tokens[at]] = self.read(tokens[at])
        marks = sum(map(tokens.count, ".,;:!?\n"))
        if all(symbol > THREAT for symbol, _ in set(read)):
            return 0.0, 0.0, len(tokens) - marks
        best: dict[str, float] = {}
        state = 0
        for token, (symbol, weight) in zip(tokens, read):
            if token in ".,;:!?\n":
                state = 0
                continue
            state, factor, added = self.machine[state, symbol]
            scored = weight * factor + added if symbol == INSULT else added
            if scored > best.get(token, 0.0):
                best[token] = scored
        return sum(best.values()), max(best.values(), default=0.0), len(tokens) - marks


def stem_counts(texts: Iterable[tuple[str, int]]) -> Iterator[dict[str, list[int]]]:
    """For each word beginning: toxic and clean texts that hold it, and its uses in each.

    Counts come in parts that add up, so that none grows too large.
    """
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for text, toxic in texts:
        if len(counts) > COUNTED_STEMS:
            yield counts
            counts.clear()
        stems = Counter()
        for word, n in Counter(TOKENS.findall(text.lower())).items():
            for length in STEM_LENGTHS:
                if length <= len(word):
                    stems[word[:length]] += n
        for stem, n in stems.items():
            own = counts[stem]
            own[1 - toxic] += 1
            own[3 - toxic] += n
    yield counts


def features(evidence: list[tuple[float, float, int]]) -> np.ndarray:
    total, heaviest, words = np.array(evidence, dtype=float).reshape(-1, 3).T
    return np.column_stack([np.ones(len(total)), np.log1p(total), heaviest, np.log1p(words)])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


@dataclass(frozen=True)
class Model:
    """Weights of learned stems, and how evidence turns into a score."""

    stems: dict[str, float]
    coefficients: tuple[float, ...]


# Used where the labels don't hold both kinds of texts.
UNFITTED = Model({}, (-2.0, 2.0, 0.5, -1.2))


def first_copy(text: str) -> int:
    """A hash that texts with nearly the same wording share: the least of their 5-word shingles."""
    words = text.lower().split()
    return min(xxhash.xxh64_intdigest(" ".join(words[at : at + 5])) >> 1 for at in range(max(1, len(words) - 4)))


def fit(df: DataFrame, text: str = "text", label: str = "toxic", rows: int = FIT_ROWS) -> Model:
    """Learn insults, and how much evidence makes a text toxic, from rows labelled 0 or 1.

    At most ``rows`` of them are used, the same ones each time; rows without a text or label
    are not. Near copies count once, else their common words would look like insults. A word
    beginning is learned when it stands in toxic texts more often than chance among so many
    beginnings explains. Without toxic and clean texts the listed words alone are used.
    """
    known = df.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).where(
        "text is not null and toxic in (0, 1)"
    )
    sample = known.orderBy(F.xxhash64("text"), "toxic").limit(rows)
    hashed = with_text_columns(sample, "text", [T.StructField("copy", T.LongType())],
                               lambda: lambda texts: [pa.array(map(first_copy, texts), pa.int64())])
    once = saved(hashed.groupBy("copy").agg(F.min(F.struct("text", "toxic")).alias("row")).select("row.*"), "labelled")
    totals = once.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars")).collect()
    if len(totals) < 2:
        return UNFITTED
    size = {row.toxic: (row.n, row.chars) for row in totals}

    def count(batches):
        texts = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for counts in stem_counts(texts):
            columns = [pa.array(c, pa.int64()) for c in zip(*counts.values())] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), *columns], ["stem", "t", "c", "tn", "cn"])

    counted = once.select("text", "toxic").repartition(F.xxhash64("text")).mapInArrow(
        count, "stem string, t bigint, c bigint, tn bigint, cn bigint"
    )
    stems = saved(counted.groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("t", "c", "tn", "cn")]), "stems")
    (toxic, toxic_chars), (clean, clean_chars) = size[1], size[0]
    share = toxic / (toxic + clean)
    surprise = f"2 * (t * ln(t / (t + c) / {share}) + if(c = 0, 0, c * ln(c / (t + c) / {1 - share})))"
    weight = f"ln(tn / {toxic_chars} * {clean_chars} / (cn + 1))"
    telling = stems.where(f"t > {share} * (t + c)").selectExpr("stem", f"{surprise} AS surprise", f"{weight} AS weight")
    learned = telling.where(f"surprise > {2 * math.log(max(2, stems.count()))} AND weight >= {LEAST_WEIGHT}")
    found = {r.stem: r.weight for r in learned.orderBy(F.desc("surprise"), "stem").limit(LEARNED_STEMS).collect()}

    seen = _with_evidence(once, "text", found).select("total", "heaviest", "words", "toxic").collect()
    coefficients = fit_logistic(features([row[:3] for row in seen]), np.array([row.toxic for row in seen]))
    return Model(found, tuple(map(float, coefficients)))


def _with_evidence(df: DataFrame, text: str, stems: dict[str, float]) -> DataFrame:
    """Add what ``Grammar.evidence`` finds in each text."""

    def start():
        grammar = Grammar(stems)

        def compute(texts):
            total, heaviest, words = zip(*map(grammar.evidence, texts))
            return [pa.array(total, pa.float64()), pa.array(heaviest, pa.float64()), pa.array(words, pa.int64())]

        return compute

    kinds = {"total": T.DoubleType(), "heaviest": T.DoubleType(), "words": T.LongType()}
    return with_text_columns(df, text, [T.StructField(name, kind) for name, kind in kinds.items()], start)


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``clause_weight``, what the matched clauses add up to.

    Whole texts are read. A null or empty text scores low, by the same rule. Other columns
    pass through; those with the new names are replaced.
    """

    def start():
        grammar, coefficients = Grammar(model.stems), np.array(model.coefficients)

        def compute(texts):
            evidence = [grammar.evidence(t) for t in texts]
            logit = np.clip(features(evidence) @ coefficients, -30, 30)
            return [pa.array(1 / (1 + np.exp(-logit))), pa.array([e[0] for e in evidence], pa.float64())]

        return compute

    fields = [T.StructField("toxicity", T.DoubleType()), T.StructField("clause_weight", T.DoubleType())]
    return with_text_columns(df, text, fields, start)
