"""SimHash near-duplicate detection with pigeonring filtering.

A text's fingerprint takes each bit from the majority of its shingles' hashes. Two fingerprints
that differ in at most 3 of 64 bits are linked, and linked texts form groups.

To find links without comparing all pairs, a fingerprint is seen as a ring of four segments of 16
bits. If two rings differ in d bits in all, then from some segment on, every chain of k segments
differs in at most k * d / 4 bits: nothing in the first segment, at most one bit in the first two,
two in the first three. The first two conditions make an equality join: a fingerprint looks for
others under its first two segments, with none or one bit of the second one flipped, from each of
the four starts. The third condition prunes candidates before all 64 bits are compared.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.buffers import LOWER, slices, utf8
from jobtide.llm.components import components
from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
#: Shingles hashed at a time.
SHINGLES_PER_BLOCK = 1 << 16

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# The constants of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def hash_spans(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """XXH64 with SEED of text[start:stop] for every span; text must run on for 8 bytes after the last."""
    sizes = stops - starts
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    out = np.uint64(SEED) + _P5 + sizes.astype(np.uint64)
    for k in range(3):
        at = np.flatnonzero(sizes >= 8 * k + 8)
        out[at] = _turn(out[at] ^ _turn(words[starts[at] + 8 * k] * _P2, 31) * _P1, 27) * _P1 + _P4
    at = np.flatnonzero(sizes & 4)
    out[at] = _turn(out[at] ^ (words[starts[at] + (sizes[at] & ~7)] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
    for k in range(3):
        at = np.flatnonzero(sizes & 3 > k)
        out[at] = _turn(out[at] ^ text[starts[at] + (sizes[at] & ~3) + k] * _P5, 11) * _P1
    out = (out ^ out >> np.uint64(33)) * _P2
    out = (out ^ out >> np.uint64(29)) * _P3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(sizes >= 32).tolist():  # long ones take another path in XXH64
        out[i] = xxhash.xxh64_intdigest(text[starts[i] : stops[i]].tobytes(), SEED)
    return out


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The unsigned 64-bit fingerprint of each text."""
    data, offsets = utf8(texts)
    n = len(texts)
    data = np.insert(data, offsets[1:], 0x20)  # so that every word is followed by a space
    row_ends = offsets[1:] + np.arange(1, n + 1)
    space = _SPACE[data]
    stop = space.copy()
    stop[1:] &= ~space[:-1]
    stop[:1] = False
    per_row = np.diff(np.searchsorted(np.flatnonzero(stop), np.concatenate([[0], row_ends])))
    text = np.where(space, np.uint8(0x20), LOWER[data])[~space | stop]  # words, one space after each
    stops = np.flatnonzero(text == 0x20)
    starts = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
    text = np.concatenate([text, np.zeros(8, np.uint8)])

    shingles = np.where(per_row > 0, np.maximum(1, per_row - shingle_words + 1), 0)
    rows = np.repeat(np.arange(n), shingles)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    first = (np.cumsum(per_row) - per_row)[rows] + nth
    last = first + np.minimum(shingle_words, per_row[rows]) - 1
    ones = np.zeros((n, 64), np.int64)
    for at in range(0, len(rows), SHINGLES_PER_BLOCK):
        part = slice(at, at + SHINGLES_PER_BLOCK)
        _count_ones(hash_spans(text, starts[first[part]], stops[last[part]]), rows[part], ones)
    bits = 2 * ones > shingles[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0] if n else np.zeros(0, np.uint64)


def _count_ones(hashes: np.ndarray, rows: np.ndarray, ones: np.ndarray) -> None:
    """Adds each hash's bits to its row of `ones`. rows is sorted.

    Every eighth bit is masked out and summed as eight byte counters in one integer, over runs of
    at most 255 hashes of one row so that no counter overflows.
    """
    change = np.flatnonzero(np.diff(rows, prepend=-1))
    within = np.arange(len(rows)) - np.repeat(change, np.diff(np.append(change, len(rows))))
    runs = np.flatnonzero(within % 255 == 0)
    mask = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & mask, runs)
        np.add.at(ones, (rows[runs][:, None], np.arange(bit, 64, 8)), sums.astype("<u8").view(np.uint8).reshape(-1, 8))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer; 0 for a text that is null or has no words."""
    ship_by_value()

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(part, shingle_words) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return of(text)


def near_fingerprints(prints: DataFrame, column: str = "fingerprint", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in at most `max_distance` bits (up to 3)."""
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    x, bits = F.col(column), SEGMENT_BITS
    budget = [k * max_distance // SEGMENTS for k in range(SEGMENTS + 1)]
    starts = [F.struct(F.lit(i).alias("start"), (F.shiftleft(x, bits * i).bitwiseOR(F.shiftrightunsigned(x, 64 - bits * i)) if i else x).alias("ring"))
              for i in range(SEGMENTS)]
    rings = prints.select(column).distinct().select(F.explode(F.array(*starts)).alias("r")).select("r.*")
    two = F.shiftrightunsigned("ring", 64 - 2 * bits)
    flips = [0, *(1 << b for b in range(bits) if budget[2])]
    known = rings.select("start", two.alias("two"), F.col("ring").alias("b"))
    sought = rings.select("start", F.col("ring").alias("a"), two.alias("own")).select(
        "start", "a", F.explode(F.transform(F.array(*[F.lit(f).cast("bigint") for f in flips]), lambda f: F.col("own").bitwiseXOR(f))).alias("two"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    found = sought.join(known, ["start", "two"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.shiftrightunsigned(differ, bits)) <= budget[3]) & (F.bit_count(differ) <= max_distance))
    back = lambda c: F.coalesce(*[F.when(F.col("start") == i, F.shiftrightunsigned(c, bits * i).bitwiseOR(F.shiftleft(c, 64 - bits * i)) if i else F.col(c))
                                  for i in range(SEGMENTS)])
    return found.select(back("a").alias("x"), back("b").alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups near-duplicate texts: key, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest key that can be reached over links, the row's own included. Texts
    without words, null ones too, share fingerprint 0 and so one group.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "simhash")
    docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("fingerprint")).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    linked = components(spark, near_fingerprints(nodes)).withColumnRenamed("node", "fingerprint")
    firsts = linked.join(nodes, "fingerprint").groupBy("root").agg(F.min("first").alias("component"))
    # Written before the join with all rows, which can then split a fingerprint that very many rows share.
    (nodes.join(linked.join(firsts, "root"), "fingerprint", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents by near-duplicate text: doc_id, fingerprint, component_id."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near-duplicates.

    Rows that share a doc_id stay or go together; they stay if one of them leads its group.
    """
    path = f"{new_workspace(spark, 'simhash')}/dropped"
    follows = F.col("component_id") != F.col("doc_id")
    near_duplicates(docs).groupBy("doc_id").agg(F.every(follows).alias("drop")).where("drop").select("doc_id").write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)
