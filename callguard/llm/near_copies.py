"""Near-duplicate texts by SimHash fingerprints and a fuzzy hash made of Golay codes.

A fingerprint holds one bit for each bit position that is set in most shingle hashes, so
texts that share most of their wording differ in few bits. To find fingerprints at most two
bits apart without comparing all, each is cut into three segments. Two such fingerprints
agree fully in one segment at least. In the segment after it they may differ by two bits;
the perfect Golay code of 23 bits covers that: every word lies near one codeword, and two
words at most two bits apart have a word between them, whose codeword both count among their
one to six nearby ones. A key joins an exact segment with one nearby codeword of the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callguard.llm.batches import saved, with_text_columns
from callguard.llm.components import components

MAX_BITS_APART = 2
# Lowest bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Keys shared by more fingerprints than this are compared by the words between them.
PAIRED_FINGERPRINTS = 16
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator of the binary Golay code.
GOLAY_GENERATOR = 0b110001110101


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, A-Z in lower case; 0 for a text without words.

    Repeated shingles count each time. A text with fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[at:] for at in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the signed 64-bit form of each whole text's SimHash."""

    def start():
        def compute(texts):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            return [pa.array(prints.view(np.int64))]

        return compute

    return with_text_columns(df, text, [T.StructField("fingerprint", T.LongType())], start)


class GolayCode:
    """Nearby codewords of words of up to 23 bits."""

    def __init__(self):
        self.rest = np.array([[self._remainder(byte << shift) for byte in range(256)] for shift in (0, 8, 16)])
        # The code is perfect: each remainder belongs to one pattern of at most three flips.
        flips = [1 << at for at in range(23)]
        self.pattern = np.zeros(2048, dtype=np.int64)
        for i, a in enumerate(flips):
            self.pattern[self._remainder(a)] = a
            for j, b in enumerate(flips[:i]):
                self.pattern[self._remainder(a | b)] = a | b
                for c in flips[:j]:
                    self.pattern[self._remainder(a | b | c)] = a | b | c

    @staticmethod
    def _remainder(word: int) -> int:
        for at in range(word.bit_length() - 1, 10, -1):
            if word >> at & 1:
                word ^= GOLAY_GENERATOR << (at - 11)
        return word

    def index(self, words: np.ndarray) -> np.ndarray:
        """The 12 leading bits, which tell codewords apart, of the codeword nearest to each word."""
        rest = self.rest[0][words & 255] ^ self.rest[1][words >> 8 & 255] ^ self.rest[2][words >> 16]
        return (words ^ self.pattern[rest]) >> 11

    def nearby(self, words: np.ndarray, width: int) -> np.ndarray:
        """Indices of the codewords nearest to each word and to the words one bit away, in rows."""
        around = np.array([0, *[1 << at for at in range(width)]], dtype=np.int64)
        return np.sort(self.index(words[:, None] ^ around), axis=1)


def fuzzy_keys(prints: np.ndarray, code: GolayCode) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and keys, such that prints at most two bits apart share a key."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    positions, keys = [], []
    for k in range(3):
        exact, fuzzy, width = parts[k], parts[(k + 1) % 3], SEGMENTS[(k + 1) % 3][1]
        near = code.nearby(fuzzy, width)
        first = np.ones(near.shape, dtype=bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(first)
        positions.append(row)
        keys.append(k << 40 | exact[row] << 12 | near[row, column])
    return np.concatenate(positions), np.concatenate(keys)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the rows of distinct ``fingerprint`` with an id ``first``.

    All fingerprints at most two bits apart end up connected, and none is linked beyond
    that. Keys held by few fingerprints give pairs, which are checked. Where many share a
    key, comparing pairs would grow with the square of their number; there each gives the 65
    words at most one bit away instead, and those that meet in such a word are within two
    bits, so that linking them to one of them is exact and stays in proportion.
    """
    schema = "key bigint, fingerprint bigint, first bigint"

    def run(batches):
        code = GolayCode()
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            ids = batch.column(1).to_numpy(zero_copy_only=False)
            at, keys = fuzzy_keys(own, code)
            for lo in range(0, len(at), 50_000):
                part = at[lo : lo + 50_000]
                arrays = [pa.array(x) for x in (keys[lo : lo + 50_000], own[part], ids[part])]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "fingerprint", "first"])

    keyed = saved(prints.select("fingerprint", "first").mapInArrow(run, schema), "fingerprint_keys")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = saved(keyed.join(saved(shared, "shared_keys"), "key"), "shared_fingerprints")

    few = held.where(F.col("holders") <= PAIRED_FINGERPRINTS)
    members = F.array_sort(F.collect_list(F.struct("fingerprint", "first")))
    pairs = (
        few.groupBy("key").agg(members.alias("members"))
        .select("members", F.posexplode("members").alias("at", "one"))
        .select("one", F.explode(F.expr("slice(members, at + 2, size(members))")).alias("other"))
        .where(F.bit_count(F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint"))) <= MAX_BITS_APART)
        .select(F.col("one.first").alias("a"), F.col("other.first").alias("b"))
    )
    many = held.where(F.col("holders") > PAIRED_FINGERPRINTS).select("fingerprint", "first").distinct()
    flips = F.expr("concat(array(0L), transform(sequence(0, 63), i -> shiftleft(1L, i)))")
    between = many.select(F.explode(flips).alias("flip"), "fingerprint", "first").select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word"), "first"
    )
    # At most 65 fingerprints are one bit from a word.
    met = between.groupBy("word").agg(F.collect_set("first").alias("ids")).where(F.size("ids") > 1)
    stars = met.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).where("a < b")
    return pairs.unionByName(stars)


def group_near_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest ``doc_id`` that a row reaches over fingerprints at most
    two bits apart. Equal texts share a fingerprint and are compared once, whatever their
    number. Texts without words all have fingerprint 0 and are linked like any other.
    Rows keep their number, repeated ids included; a null id takes part in no group.
    """
    columns = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = saved(add_fingerprints(columns, "text", shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    firsts = saved(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "firsts"
    )
    reached = components(fingerprint_links(firsts), "a", "b")
    groups = firsts.join(reached, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    joined = prints.join(saved(groups, "fingerprint_groups"), "fingerprint", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return joined.select("doc_id", "fingerprint", component.alias("component_id"))
