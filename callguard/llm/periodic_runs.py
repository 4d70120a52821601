"""Finding stretches of a text that repeat the same few words over and over.

A run is a stretch of words that keeps a period: words one period apart are equal. Runs are
found through a dictionary of basic factors, which names every stretch of 1, 2, 4, ... words
so that equal stretches share a name. Where a stretch comes back after a step no longer than
itself, and again after the same step, its places form an arithmetic progression within twice
its length, and the step is the period of a run. Neighbouring progressions with one step belong
to one run, which reaches from the first of them to the end of the last stretch.

Each period is looked for at one length only, the shortest that holds it, so no run is found
twice. Stretches that occur once can't be part of a longer repeated stretch and are left out of
the next length, which keeps the work close to that of sorting the words once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callguard.llm.batches import with_text_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS, LEAST_REPEATS = 6, 4
# Words handled at once; a longer text is handled alone.
BLOCK_WORDS = 300_000
RUN_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FIELDS = [T.StructField("runs", T.ArrayType(RUN_TYPE, False)), T.StructField("collapsed", T.StringType())]


def find_runs(words: np.ndarray, longest: int, least_words: int = LEAST_WORDS,
              least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start and period.

    Several texts can follow each other if they share no number; ``longest`` is the length
    of the longest one. ``least_repeats`` is at least 4, so that every run holds a progression.
    """
    size = len(words)
    found = [np.zeros((0, 3), dtype=np.int64)]
    places, names, length = np.arange(size), words.astype(np.int64), 1
    while len(places) and length * least_repeats < 2 * longest:
        order = np.argsort(names, kind="stable")
        sorted_places, sorted_names = places[order], names[order]
        again = sorted_names[1:] == sorted_names[:-1]
        step = np.zeros(size, dtype=np.int64)
        step[sorted_places[:-1][again]] = np.diff(sorted_places)[again]

        first = np.flatnonzero((step > length // 2) & (step <= length))
        first = first[step[first + step[first]] == step[first]]
        if len(first):
            period = step[first]
            cut = np.flatnonzero((np.diff(first) != 1) | (np.diff(period) != 0))
            start, last = np.append(0, cut + 1), np.append(cut, len(first) - 1)
            reach = first[last] - first[start] + 2 * period[start] + length
            found.append(np.stack([first[start], reach, period[start]], axis=1))

        # Names of stretches twice as long, from those of their halves that occur again.
        repeated = np.append(again, False) | np.append(False, again)
        name_at = np.full(size, -1)
        name_at[sorted_places[repeated]] = np.cumsum(np.append(True, ~again))[repeated]
        places = np.flatnonzero(name_at[: size - length] >= 0) if length < size else places[:0]
        places = places[name_at[places + length] >= 0]
        names = name_at[places] * (size + 1) + name_at[places + length]
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(texts: list[str]):
    """The words of successive texts, about ``BLOCK_WORDS`` at a time."""
    block, held = [], 0
    for text in texts:
        block.append(WORD.findall(text))
        held += len(block[-1])
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def runs_and_rest(texts: list[str], least_words: int, least_repeats: int) -> tuple[list, list[str]]:
    """The runs of each text, and its words without the repeats, joined by single spaces."""
    runs_of, rest_of = [], []
    for block in _blocks(texts):
        sizes = np.array([len(words) for words in block])
        ends = np.cumsum(sizes)
        every = pa.array([word for words in block for word in words], pa.string())
        numbers = every.dictionary_encode().indices.to_numpy().astype(np.int64)
        # A word gets another number in each text, so that no run reaches into the next one.
        numbers += np.repeat(np.arange(len(block)), sizes) * (len(numbers) + 1)
        runs = find_runs(numbers, int(sizes.max()), least_words, least_repeats)
        owner = np.searchsorted(ends, runs[:, 0], side="right")
        bounds = np.searchsorted(owner, np.arange(len(block) + 1))
        for at, words in enumerate(block):
            own = runs[bounds[at] : bounds[at + 1]] - [ends[at] - sizes[at], 0, 0]
            if len(own):
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, own[:, 0] + own[:, 2], 1)
                np.add.at(depth, own[:, 0] + own[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            runs_of.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
            rest_of.append(" ".join(words))
    return runs_of, rest_of


def collapse_runs(df: DataFrame, text: str = "text", least_words: int = LEAST_WORDS,
                  least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each row.

    ``runs`` lists start, length and smallest period, in words counted from 0, of every
    stretch of at least ``least_words`` words and ``least_repeats`` (4 or more) periods that
    can't be made longer. ``collapsed`` has the words that stay when every run is cut down to
    its first period, joined by single spaces.

    A null or empty text has no runs and an empty rest. Repeated rows are handled like others,
    further columns pass through, and columns named ``runs`` or ``collapsed`` are replaced.
    Each text is handled whole in one task, in memory of about 200 bytes for each of its words.
    """
    if least_repeats < 4:
        raise ValueError("runs of fewer than 4 periods are not found reliably")

    def start():
        def columns(texts):
            runs, rest = runs_and_rest(texts, least_words, least_repeats)
            kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN_TYPE]))
            return [pa.array(runs, kind), pa.array(rest, pa.string())]

        return columns

    return with_text_columns(df, text, FIELDS, start)
