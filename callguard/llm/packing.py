"""Packing documents into training sequences so that lexical neighbours share a window.

Documents longer than a window are cut, and their full windows stand alone. What is left of
each document gets a place by its content: its weighted terms are projected to a short vector, and a
tree that halves a sample of these along their widest spread leads to the place, so that lexical
neighbours lie side by side however many documents there are. The pieces are sorted by place and cut
into shards. A shard holds an inverted BM25 index over token ids:
each window starts from a document not used yet, and its best unused neighbours fill it. A
neighbour that doesn't fit is cut, and its rest starts the next window, so only the last
window of a shard has room left.
"""

from __future__ import annotations

import json
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callguard.llm.batches import SLICE_ROWS, saved
from callguard.llm.byte_pairs import SPLIT_PATTERN, read_bytes

WINDOW = 2048
# Tokens of an index shard. More of them let a seed choose among more neighbours.
SHARD_TOKENS = 4_000_000
# Length of the vectors that lead to a place, leaves of the tree, and how many vectors are sampled for each leaf.
SKETCH, LEAVES, SAMPLED = 64, 128, 60
# Halvings below a leaf, each along a direction of its own.
DEEPER = 16
# Random part of a place in the tree, so that equal texts too many for one shard are split.
JITTER = 1e-6
# Terms that at least one in so many pieces holds have a full row of weights instead of postings.
COMMON = 16
# The usual saturation of term counts and weight of document lengths in BM25.
K1, B = 1.2, 0.75
# A sequence's id: its shard in the task, the task, and its number in the shard. Ids of windows cut from one
# document lie above those.
NUMBER_BITS, TASK_BITS = 24, 24
ALONE = 1 << 62


def vocabulary(tokenizer: bytes) -> dict[bytes, int]:
    """Tokens as bytes and their ids, from the JSON file of a byte-level BPE tokenizer.

    Such files write each byte as a visible character: itself where it is one in Latin-1,
    else the next free character from 256 on. Special tokens are left out, so that their
    names in a text are ordinary text.
    """
    described = json.loads(tokenizer)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + at): b for at, b in enumerate(hidden)}
    special = {token["content"] for token in described["added_tokens"]}
    vocab = described["model"]["vocab"].items()
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocab if token not in special}


# The coder that a Python worker built last; its tasks share it.
_coders: dict[str, tiktoken.Encoding] = {}


def token_pieces(df: DataFrame, ranks: dict[bytes, int], doc_id: str, text: str, end_id: int, window: int) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into full windows and a rest."""
    shared, key = df.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"

    def run(batches):
        if key not in _coders:
            _coders.clear()
            _coders[key] = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        coder = _coders[key]
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                ids, texts = (column.to_pylist() for column in batch.slice(first, SLICE_ROWS).columns)
                rows = []
                for doc, content in zip(ids, texts):
                    tokens = np.frombuffer(array("I", [*coder.encode_ordinary(content or ""), end_id]), np.uint32).astype("<u4", copy=False)
                    for start in range(0, len(tokens), window):
                        part = tokens[start : start + window]
                        rows.append((doc, start, len(part), len(tokens), part.tobytes()))
                types = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return df.select(F.col(doc_id).cast("long"), text).mapInArrow(run, schema)


def term_counts(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a piece, which is never empty, and how often each occurs."""
    ordered = np.sort(piece)
    ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]), len(ordered) - 1)
    return ordered[ends], np.diff(ends, prepend=-1).astype(np.float32)


def term_weights(pieces: DataFrame, size: int) -> np.ndarray:
    """Inverse document frequency of each token id over all pieces.

    Each task counts into one array over the vocabulary; only those counts are shuffled, and
    the result has one number for each token.
    """

    def run(batches):
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                counts[term_counts(np.frombuffer(ids, "<u4"))[0]] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counted = pieces.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    held = np.zeros(size)
    for row in counted.toLocalIterator():
        held[row.id] = row.n
    return np.log1p((pieces.count() - held + 0.5) / (held + 0.5))


@lru_cache(maxsize=1)
def term_directions(size: int) -> np.ndarray:
    """The random direction of each term, the same in every task."""
    return np.random.default_rng(0).standard_normal((size, SKETCH), dtype=np.float32)


def sketches(pieces: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Random projections of the weighted terms of pieces; alike pieces have alike ones."""
    directions, weights = term_directions(len(weights)), weights.astype(np.float32)
    out = np.zeros((len(pieces), SKETCH))
    for at, piece in enumerate(pieces):
        terms, count = term_counts(piece)
        out[at] = (weights[terms] * count * (K1 + 1) / (count + K1)) @ directions[terms]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def place_tree(places: np.ndarray, ties: np.ndarray, leaves: int = LEAVES, first: int = 0):
    """Nested (direction, bound, lower part, upper part) down to (leaf numbers, directions, bounds)."""
    if leaves == 1 or len(places) < 2:
        spread = np.linalg.eigh(np.cov(places.T))[1][:, : -DEEPER - 1 : -1] if len(places) > 1 else np.eye(SKETCH, DEEPER)
        return range(first, first + leaves), spread, np.median(places @ spread, axis=0) if len(places) else np.zeros(DEEPER)
    direction = np.linalg.eigh(np.cov(places.T))[1][:, -1]
    along = places @ direction + JITTER * ties
    half = leaves // 2
    bound = np.partition(along, len(along) // 2)[len(along) // 2]
    low = along < bound
    return (direction, bound, place_tree(places[low], ties[low], half, first),
            place_tree(places[~low], ties[~low], leaves - half, first + half))


def positions(tree, places: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Where each place lies in the order of the tree's leaves, and of the halvings below them."""
    if len(tree) == 3:
        leaves, spread, bounds = tree
        path = (places @ spread >= bounds) @ 0.5 ** np.arange(1, DEEPER + 1)
        return leaves.start + (ties * len(leaves)).astype(int) + path + ties * 0.5**DEEPER
    direction, bound, lower, upper = tree
    low = places @ direction + JITTER * ties < bound
    out = np.zeros(len(places))
    out[low], out[~low] = positions(lower, places[low], ties[low]), positions(upper, places[~low], ties[~low])
    return out


def by_content(rests: DataFrame, weights, shards: int, rows: int) -> DataFrame:
    """``rests`` with the ``place`` of each, and the ``shard`` that holds the places around it.

    Shards hold equal shares of the tokens, as a sample tells. The sample and the tree have the same size for any number of rows.
    """
    # Pieces are told apart by their place in the written table, which no repeated id can upset.
    row = F.monotonically_increasing_id()
    tied = rests.withColumn("tie", F.pmod(F.xxhash64(row), F.lit(1 << 30)) / (1 << 30)).withColumn(
        "drawn", F.pmod(F.xxhash64(row, F.lit(1)), F.lit(1 << 30)) / (1 << 30))

    def sketched(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS * 8):
                part = batch.slice(first, SLICE_ROWS * 8)
                yield part, sketches([np.frombuffer(i, "<u4") for i in part.column("ids").to_pylist()], weights.value)

    def sketch(batches):
        for part, places in sketched(batches):
            vectors = [place.tobytes() for place in places.astype("f4")]
            yield pa.RecordBatch.from_arrays([pa.array(vectors, pa.binary()), part.column("tie"), part.column("length")],
                                                 ["vector", "tie", "length"])

    drawn = tied.where(F.col("drawn") <= LEAVES * SAMPLED / max(rows, 1)).select("ids", "tie", "length")
    sample = drawn.mapInArrow(sketch, "vector binary, tie double, length bigint").toArrow()
    vectors = np.frombuffer(b"".join(sample.column("vector").to_pylist()), "f4").reshape(-1, SKETCH).astype(float)
    ties = sample.column("tie").to_numpy()
    tree = place_tree(vectors, ties)
    along = positions(tree, vectors, ties)
    before = np.cumsum(sample.column("length").to_numpy()[np.argsort(along)])
    shared = rests.sparkSession.sparkContext.broadcast((tree, np.sort(along), before / before.max(initial=1)))
    columns = rests.columns

    def route(batches):
        tree, along, before = shared.value
        for part, places in sketched(batches):
            place = positions(tree, places, part.column("tie").to_numpy())
            shard = np.minimum(np.interp(place, along, before) * shards, shards - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*part.select(columns).columns, pa.array(place), pa.array(shard)],
                                             [*columns, "place", "shard"])

    schema = T.StructType([*rests.schema.fields, T.StructField("place", T.DoubleType()), T.StructField("shard", T.IntegerType())])
    return tied.drop("drawn").mapInArrow(route, schema)


class Index:
    """An inverted index of the pieces of one shard: for each term, the pieces that hold it and their BM25 weights.

    The few terms that most pieces hold have a full row of weights, which is added faster than postings.
    """

    def __init__(self, pieces: list[np.ndarray], weights: np.ndarray):
        lengths = np.array([len(p) for p in pieces])
        key = np.concatenate(pieces).astype(np.int64) * len(pieces) + np.repeat(np.arange(len(pieces)), lengths)
        key, count = np.unique(key, return_counts=True)
        term, piece = np.divmod(key, len(pieces))
        long = 1 - B + B * lengths[piece] / lengths.mean()
        by_piece = np.argsort(piece, kind="stable")
        self.terms = np.split(term[by_piece], np.cumsum(np.bincount(piece, minlength=len(pieces)))[:-1])
        self.rows = np.arange(len(pieces))
        self.keep(term, piece, weights[term] * count * (K1 + 1) / (count + K1 * long), len(weights))

    def keep(self, term: np.ndarray, place: np.ndarray, weight: np.ndarray, size: int) -> None:
        """Store postings, sorted by term; ``place`` is where a piece stands in ``rows``."""
        self.term, self.place, self.weight, self.size = term, place, weight, size
        self.bounds = np.searchsorted(term, np.arange(size + 1)).tolist()
        common = np.flatnonzero(np.bincount(term, minlength=size) * COMMON >= max(len(self.rows), 1))
        self.full = {}
        for t in common.tolist():
            own = slice(self.bounds[t], self.bounds[t + 1])
            self.full[t] = np.zeros(len(self.rows), np.float32)
            self.full[t][place[own]] = weight[own]

    def scores(self, piece: int) -> np.ndarray:
        """How well each piece of ``rows`` matches the terms of one."""
        scores, places, weights = np.zeros(len(self.rows), np.float32), [], []
        for term in self.terms[piece].tolist():
            if term in self.full:
                scores += self.full[term]
            else:
                own = slice(self.bounds[term], self.bounds[term + 1])
                places.append(self.place[own])
                weights.append(self.weight[own])
        if places:
            scores += np.bincount(np.concatenate(places), np.concatenate(weights), len(scores))
        return scores

    def search_only(self, unused: np.ndarray) -> None:
        """Leave out used pieces, once they are a quarter of those searched."""
        kept = unused[self.rows]
        if 4 * kept.sum() < 3 * len(kept):
            held = kept[self.place]
            self.rows = self.rows[kept]
            self.keep(self.term[held], (np.cumsum(kept) - 1)[self.place[held]], self.weight[held], self.size)


def best_first(scores: np.ndarray, tokens: np.ndarray, room: int) -> np.ndarray:
    """Places of the highest positive scores, best first, that together have ``room`` tokens if there are so many."""
    wanted = 16
    while True:
        least = np.partition(scores, -wanted)[-wanted] if wanted < len(scores) else 0
        above = np.flatnonzero(scores > max(least, 0))
        above = above[np.argsort(-scores[above], kind="stable")]
        found = np.append(above, np.flatnonzero(scores == least)) if least > 0 else above
        if least <= 0 or tokens[found].sum() >= room:
            return found
        wanted *= 4


def fill_windows(pieces: list[np.ndarray], weights: np.ndarray, window: int,
                 texts: np.ndarray | None = None) -> list[tuple[int, int, int, int, int]]:
    """(row, start in it, length, window, offset there) for all parts of all rows.

    ``texts`` tells which of ``pieces`` each row holds; without it, each piece is one row. Rows with
    equal pieces are indexed once and follow each other.
    """
    texts = np.arange(len(pieces)) if texts is None else texts
    index = Index(pieces, weights)
    copies = np.bincount(texts, minlength=len(pieces))
    rows = np.argsort(texts, kind="stable").tolist()
    ends = np.cumsum(copies).tolist()
    lengths = np.array([len(p) for p in pieces])
    unused = copies > 0
    parts, number, room, following = [], 0, window, 0
    neighbours: list[int] = []
    for _ in rows:
        if not neighbours:
            # A first seed, or nothing left that shares a term with this one.
            while not unused[following]:
                following += 1
            neighbours = [following]
        best = neighbours[-1]
        row = rows[ends[best] - copies[best]]
        copies[best] -= 1
        if not copies[best]:
            unused[best] = False
            neighbours.pop()
        start, left = 0, int(lengths[best])
        while left:
            if room == window:
                index.search_only(unused)
                scores = index.scores(best) * unused[index.rows]
                tokens = (lengths * copies)[index.rows]
                neighbours = index.rows[best_first(scores, tokens, window)][::-1].tolist()
            length = min(left, room)
            parts.append((row, start, length, number, window - room))
            start, left, room = start + length, left - length, room - length
            if not room:
                number, room, neighbours = number + 1, window, []
    return parts


def shards_of(batches: Iterable[pa.RecordBatch], tokens: int) -> Iterator[pa.Table]:
    """Sorted pieces in tables of about ``tokens`` tokens at most, whatever a task receives."""
    held, size = [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            held.append(part)
            size += pc.sum(part.column("length")).as_py()
            if size >= tokens:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def pack(df: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1,
         window: int = WINDOW) -> DataFrame:
    """Every document's tokens, cut into pieces that fill sequences of ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file. Returns one row for
    each piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``doc_tokens`` (with the end id), ``ids`` (little-endian, 4 bytes each), ``sequence_id``
    and ``offset`` there. A sequence's pieces follow each other without a gap, and all but
    the last one of each shard are full.

    An empty or null text is its end id alone. Repeated rows are packed like others, and
    those with equal or null ids can only be told apart by their sequence. Other columns of
    ``df`` are not used. No rows give no rows.
    """
    spark = df.sparkSession
    ranks = vocabulary(read_bytes(spark, tokenizer))
    size = max(*ranks.values(), end_id) + 1
    pieces = saved(token_pieces(df, ranks, doc_id, text, end_id, window), "token_pieces", compression="zstd")
    whole, rests = pieces.where(F.col("length") == window), pieces.where(F.col("length") < window)
    weights = spark.sparkContext.broadcast(term_weights(rests, size))
    tokens, rows = rests.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
    order = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]

    def fill(batches):
        for shard, table in enumerate(shards_of(batches, 2 * SHARD_TOKENS)):
            ids = table.column("ids").combine_chunks().dictionary_encode()
            distinct = [np.frombuffer(i, "<u4") for i in ids.dictionary.to_pylist()]
            parts = np.array(fill_windows(distinct, weights.value, window, ids.indices.to_numpy()))
            # In the order of their rows, the parts' ids follow each other as they did before.
            row, start, length, number, offset = parts[np.lexsort((parts[:, 1], parts[:, 0]))].T
            own = table.select(["doc_id", "doc_tokens", "start"]).take(pa.array(row))
            ends = np.append(0, np.cumsum(4 * length)).astype(np.int32)
            joined = b"".join(table.column("ids").to_pylist())
            sequence = (shard << TASK_BITS | TaskContext.get().partitionId()) << NUMBER_BITS
            yield from pa.table({
                "doc_id": own.column("doc_id"), "start": own.column("start").to_numpy() + start, "length": length,
                "doc_tokens": own.column("doc_tokens"),
                "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(joined)]),
                "sequence_id": sequence + number, "offset": offset,
            }).to_batches(SLICE_ROWS * 8)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    shards = max(1, -(-tokens // SHARD_TOKENS))
    placed = by_content(rests, weights, shards, rows).repartitionById(shards, F.col("shard"))
    filled = placed.sortWithinPartitions("place").mapInArrow(fill, schema).select(order)
    alone = whole.select("*", (F.monotonically_increasing_id() + ALONE).alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))
    return filled.unionByName(alone.select(order))
