"""Byte-level BPE encoding and decoding without running the merges one by one.

A text is cut by the vocabulary's split pattern. Each piece is read as Latin-1, one
character per byte, so that a string automaton can find the longest token starting at any
byte. Taking longest tokens greedily is not always what the merges would give; a sequence of
tokens is exactly the merges' result when each two neighbours, encoded on their own, come out
as themselves. So the encoder goes on with the longest token that fits its neighbour, and
steps back to a shorter one where none fits. Whether two tokens fit is remembered, and byte
positions found hopeless aren't tried again, which keeps the time linear in the piece.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Callable
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callguard.llm.batches import with_text_columns

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Remembered words and token pairs per Python worker; a full memory is emptied.
MEMORY_ENTRIES = 400_000
ID_FIELD = T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the lines ``<base64 token> <rank>`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file from any store that Spark reads, or from the local disk."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


class BytePairCodec:
    """Encodes texts to the ids that merging by rank gives, and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.longest = ahocorasick.Automaton()
        for token in self.ids:
            self.longest.add_word(token, token)
        self.longest.make_automaton()
        self.steps: dict[tuple[str | None, str], str | None] = {}
        self.shorter: dict[str, str | None] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.described: dict[str, tuple[int, str, bytes]] = {}

    def merge(self, piece: str) -> list[str]:
        """Plain merging, lowest rank and then leftmost pair first; for short strings."""
        parts = list(piece)
        while len(parts) > 1:
            ranked = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == len(self.ids):
                break
            at = ranked.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fitting(self, left: str | None, token: str | None) -> str | None:
        """``token``, or its longest prefix token that can stand after ``left``.

        Two tokens can stand side by side when merging their bytes gives just these two.
        """
        while token is not None and left is not None and self.merge(left + token) != [left, token]:
            token = self.next_shorter(token)
        return token

    def next_shorter(self, token: str) -> str | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            ends = range(len(token) - 1, 0, -1)
            self.shorter[token] = next((token[:end] for end in ends if token[:end] in self.ids), None)
        return self.shorter[token]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        text = piece.encode().decode("latin-1")
        if text in self.ids:
            return (self.ids[text],)
        longest, steps, end = self.longest.iter_long, self.steps, len(text)
        chosen: list[str] = []
        hopeless: set[int] = set()
        at, left = 0, None
        token = next(longest(text))[1]
        while True:
            pair = (left, token)
            if pair in steps:
                token = steps[pair]
            else:
                if len(steps) >= MEMORY_ENTRIES:
                    steps.clear()
                token = steps[pair] = self.fitting(left, token) if token else None
            if token is None:
                # No token goes on from here, so the one before must be shorter.
                hopeless.add(at)
                last = chosen.pop()
                at -= len(last)
                left = chosen[-1] if chosen else None
                token = self.next_shorter(last)
                continue
            if hopeless and at + len(token) in hopeless:
                token = self.next_shorter(token)
                continue
            chosen.append(token)
            at += len(token)
            if at == end:
                return tuple(self.ids[t] for t in chosen)
            left = token
            token = next(longest(text, at))[1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text. Short pieces seen before are looked up."""
        pieces = self.pieces.findall(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            if len(self.known) >= MEMORY_ENTRIES:
                self.known.clear()
            for at, ids in enumerate(found):
                if ids is None:
                    piece = pieces[at]
                    found[at] = ids = self.known.get(piece) or self.encode_piece(piece)
                    if len(piece) < 64:
                        self.known[piece] = ids
        return list(chain.from_iterable(found))

    def describe_piece(self, piece: str) -> tuple[int, str, bytes]:
        """The number of ids of one match of the split pattern, the ids as text, and what they decode to."""
        ids = self.encode_piece(piece)
        described = len(ids), ",".join(map(str, ids)), self.decode(ids)
        if len(piece) < 64:
            if len(self.described) >= MEMORY_ENTRIES:
                self.described.clear()
            self.described[piece] = described
        return described

    def describe(self, text: str) -> tuple[int, str, bytes]:
        """The number of ids of a text, the ids joined by commas, and the bytes that they decode to."""
        pieces = self.pieces.findall(text)
        found = list(map(self.described.get, pieces))
        if None in found:
            found = [known or self.described.get(piece) or self.describe_piece(piece) for known, piece in zip(found, pieces)]
        counts, ids, decoded = zip(*found) if found else ((), (), ())
        return sum(counts), ",".join(ids), b"".join(decoded)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids``, the BPE ids of each whole text; a null text has none.

    The vocabulary, whose size is fixed, is broadcast. Repeated rows and rows without text
    are kept, other columns pass through, and a column named ``token_ids`` is replaced.
    """
    worker_codec = shared_codec(df, ranks, pattern)

    def start():
        codec = worker_codec()
        return lambda texts: [pa.array([codec.encode(t) for t in texts], pa.list_(pa.int32()))]

    return with_text_columns(df, text, [ID_FIELD], start)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for; null ids give none."""
    shared = df.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    kept = df.drop("decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches):
        tokens = shared.value
        for batch in batches:
            rows = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            decoded = [b"".join(map(tokens.__getitem__, row or ())) for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], schema.names)

    return kept.mapInArrow(run, schema)


def round_trip_digests(df: DataFrame, ranks: dict[bytes, int], text: str = "text",
                       pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode each whole text, decode the ids again, and keep only digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids, comma-joined) and
    ``decoded_sha256``. The ids, several times the size of the texts, never leave the task.
    """
    worker_codec = shared_codec(df, ranks, pattern)
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]

    def start():
        codec = worker_codec()

        def digests(texts):
            counts, ids_digests, text_digests = [], [], []
            for text in texts:
                count, ids, decoded = codec.describe(text)
                counts.append(count)
                ids_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                text_digests.append(hashlib.sha256(decoded).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]

        return digests

    return with_text_columns(df, text, fields, start)


def shared_codec(df: DataFrame, ranks: dict[bytes, int], pattern: str) -> Callable[[], BytePairCodec]:
    """A function that gives a task its worker's codec, built once per worker from a broadcast."""
    shared, key = df.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def codec() -> BytePairCodec:
        if key not in _codecs:
            _codecs.clear()
            _codecs[key] = BytePairCodec(shared.value, pattern)
        return _codecs[key]

    return codec


_codecs: dict[str, BytePairCodec] = {}
