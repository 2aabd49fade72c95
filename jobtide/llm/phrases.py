"""Phrases whose words stand together far more often than chance would have it, per language.

Each word begins a suffix of its text. The suffixes go to tasks by their leading words, so a task has all
that begin alike, and sorts pointers to them by multikey quicksort: a pivot splits a partition into
suffixes whose next word comes before, is equal to or comes after the pivot's. The size of an equal partition is the number of
times that its phrase occurs; it is split further by the word after that. Partitions too small to hold
a frequent phrase are abandoned at once. All partitions of a task are split together, by array operations.

Equal suffixes are counted before they are sent. Pairs of words that begin very many suffixes are spread by their third word.
Words are compared by 64-bit hashes; their texts travel once for each task and word.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.buffers import LOWER, slices, utf8
from jobtide.llm.words import span_hashes
from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

MAX_WORDS = 3
MIN_COUNT = 10
#: A shorter phrase goes if a longer one around it has at least this percentage of its occurrences.
PART_PERCENT = 50
TOP = 2000
#: Bytes of text whose suffixes are counted before they are sent, and whose suffixes one task sorts at a time.
SLICE_BYTES, BYTES_PER_BUCKET = 1 << 22, 1 << 23
#: A pair that begins this share of the suffixes of a sample is spread. The sample, a share of all texts, changes no result.
HOT_SHARE, SAMPLE_SHARE = 0.001, 0.01
WORDS_PER_BLOCK = 1 << 17
#: Before sorting, suffixes are split into 2**SPLIT_BITS partitions by a hash, most of which can be abandoned.
SPLIT_BITS = 22

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SPACE, _BREAK = (np.isin(np.arange(256), list(chars)) for chars in (b" \t", b".,;:!?\n\x0b\x0c\r"))
_BLOCK = "bucket int, lang string, kind int, keys binary, counts binary, words binary"
_FOUND = "lang string, size int, w1 bigint, w2 bigint, w3 bigint, n bigint, word string"
#: What a block holds: words; suffixes with all that begin with the same pair; suffixes spread by their third word.
_WORDS, _WHOLE, _SPREAD = range(3)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ b * _MIX) * _MIX
    return out ^ out >> np.uint64(29)


class Words:
    """The words of a text column: bytes, hashes (never 0), rows, and whether each has the next one in its piece."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        self.data = LOWER[data]
        inside = np.concatenate([[False], ~(_SPACE | _BREAK)[data], [False]])
        before, after = inside[:-1].copy(), inside[1:].copy()
        starts, stops = after & ~before, before & ~after
        edges = np.unique(offsets)  # a word ends with its row
        both = before[edges] & after[edges]
        starts[edges[both]] = stops[edges[both]] = True
        self.starts, self.stops = np.flatnonzero(starts), np.flatnonzero(stops)
        self.rows = np.searchsorted(offsets, self.starts, side="right") - 1
        breaks = np.cumsum(_BREAK[data], dtype=np.int32)[self.starts]
        self.goes_on = np.append((self.rows[1:] == self.rows[:-1]) & (breaks[1:] == breaks[:-1]), False)[: len(self.starts)]
        parts = [np.zeros(0, np.uint64)]
        for first in range(0, len(self.starts), WORDS_PER_BLOCK):
            own = slice(first, first + WORDS_PER_BLOCK)
            low, high = self.starts[first], self.stops[own][-1]
            parts.append(span_hashes(self.data[low:high].astype(np.uint64) + np.uint64(1), self.starts[own] - low, self.stops[own] - low, 0x9E3779B97F4A7C15))
        hashes = np.concatenate(parts)
        self.hashes = np.maximum(_mixed(hashes, hashes >> np.uint64(32)), np.uint64(1))

    def suffixes(self) -> np.ndarray:
        """The next MAX_WORDS words from each word on, as a row of hashes for each place; 0 after the end of a piece."""
        out, goes_on = np.zeros((MAX_WORDS, len(self.hashes)), np.uint64), np.ones(len(self.hashes), bool)
        for place in range(MAX_WORDS):
            n = len(self.hashes) - place
            if n > 0:
                out[place, :n] = np.where(goes_on[:n], self.hashes[place:], 0)
                goes_on[:n] &= np.append(self.goes_on[place:], False)[:n]
        return out

    def texts(self, at: np.ndarray) -> bytes:
        """The words at these places, joined by spaces."""
        sizes = self.stops[at] - self.starts[at] + 1
        ends = np.cumsum(sizes)
        out = self.data[np.minimum(np.arange(sizes.sum()) + np.repeat(self.starts[at] - (ends - sizes), sizes), len(self.data) - 1)]
        out[ends - 1] = 0x20
        return out.tobytes()


def frequent_prefixes(keys: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... leading keys: one row of each group that agrees on them, and the group's count if it is `least` or more.

    keys[d, i] is the key of row i at depth d; 0 ends a row.
    """
    found = [([np.zeros(0, np.int64)], [np.zeros(0)]) for _ in keys]
    flat, n = keys.ravel(), keys.shape[1]
    rows, weights = np.arange(n, dtype=np.int32), counts.astype(np.float64)
    part, depth = np.zeros(n, np.int32), np.zeros(1, np.int64)  # each row's partition, and each partition's depth
    while len(rows):
        own = flat[(depth * n)[part] + rows]
        ends = np.cumsum(np.bincount(part, minlength=len(depth)))
        starts = np.concatenate([[0], ends[:-1]])
        pivots = np.sort([own[starts], own[(starts + ends) // 2], own[ends - 1]], axis=0)[1]
        pivot = pivots[part]
        parts, depths = [], []
        for is_equal, side in ((False, own < pivot), (False, own > pivot), (True, own == pivot)):
            at = np.flatnonzero(side)
            of, weight = part[at], weights[at]
            total = np.bincount(of, weight, minlength=len(depth))
            keep = total >= least
            if is_equal:
                keep &= pivots != 0
                one = np.zeros(len(depth), np.int64)
                one[of] = rows[at]
                for d in np.unique(depth[keep]).tolist():
                    found[d][0].append(one[keep & (depth == d)])
                    found[d][1].append(total[keep & (depth == d)])
                keep &= depth + 1 < len(keys)
            stays = keep[of]
            number = (np.cumsum(keep) - 1 + sum(map(len, depths))).astype(np.int32)
            parts.append((rows[at[stays]], weight[stays], number[of[stays]]))
            depths.append(depth[keep] + is_equal)
        rows, weights, part = (np.concatenate(column) for column in zip(*parts, strict=True))
        depth = np.concatenate(depths)
    return [(np.concatenate(a), np.concatenate(b).astype(np.int64)) for a, b in found]


def _may_be_frequent(keys: np.ndarray, counts: np.ndarray, least: int, depth: int) -> np.ndarray:
    """The rows whose partition may reach `least`: one quick split by a short hash of their first `depth` keys."""
    hashes = keys[0]
    for key in keys[1:depth]:
        hashes = _mixed(hashes, key)
    slots = (hashes >> np.uint64(64 - SPLIT_BITS)).astype(np.int32)
    return np.flatnonzero((np.bincount(slots, counts, minlength=1 << SPLIT_BITS) >= least)[slots])


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of every distinct hash, and how often it occurs."""
    order = np.argsort(hashes)
    edges = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]], [True]])) if len(order) else np.zeros(1, np.int64)
    return order[edges[:-1]], np.diff(edges)


def _blocks(batches: Iterator[pa.RecordBatch], n_buckets: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counted words and suffixes, in a block for each bucket, language and kind."""
    for batch in batches:
        langs, first = batch.column(1), 0
        for texts in slices(batch.column(0), SLICE_BYTES):
            words = Words(texts)
            coded = langs[first : first + len(texts)].dictionary_encode()
            first += len(texts)
            by_lang = coded.indices.to_numpy(zero_copy_only=False).astype(np.uint64)[words.rows]
            rows = []

            def send(kind: int, at: np.ndarray, keys: np.ndarray, counts: np.ndarray, route: np.ndarray) -> None:
                groups, group = np.unique(route % np.uint64(n_buckets) * np.uint64(len(coded.dictionary)) + by_lang[at], return_inverse=True)
                # Within a group, equal first words come together, which makes blocks easy to compress.
                order = np.lexsort((keys[0], group)) if len(groups) >> 16 else np.argsort(group.astype(np.uint64) << np.uint64(48) | keys[0] >> np.uint64(16))
                ends = [0, *np.cumsum(np.bincount(group, minlength=len(groups))).tolist()]
                for number, a, b in zip(groups.tolist(), ends[:-1], ends[1:], strict=True):
                    own, (bucket, code) = order[a:b], divmod(number, len(coded.dictionary))
                    rows.append((bucket, coded.dictionary[code].as_py(), kind, keys[:, own].tobytes(),
                                 counts[own].astype(np.uint32).tobytes(), words.texts(at[own]) if kind == _WORDS else None))

            at, counts = _distinct(_mixed(words.hashes, by_lang))
            send(_WORDS, at, words.hashes[None, at], counts, words.hashes[at])
            keys = words.suffixes()
            pairs = _mixed(keys[0], keys[1])
            at, counts = _distinct(_mixed(_mixed(pairs, keys[2]), by_lang))
            at, counts = at[keys[1, at] != 0], counts[keys[1, at] != 0]
            spread = np.isin(pairs[at], hot)
            send(_WHOLE, at[~spread], keys[:, at[~spread]], counts[~spread], pairs[at[~spread]])
            if spread.any():
                own, n = at[spread], counts[spread]
                send(_SPREAD, own, keys[:, own], n, _mixed(pairs[own], keys[2, own]))
                _, one, which = np.unique(_mixed(pairs[own], by_lang[own]), return_index=True, return_inverse=True)
                whole = keys[:, own[one]]
                whole[2:] = 0
                send(_WHOLE, own[one], whole, np.bincount(which, n), pairs[own[one]])
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _BLOCK_TYPES, strict=True)], _BLOCK_NAMES)


_BLOCK_NAMES = [c.split()[0] for c in _BLOCK.split(", ")]
_BLOCK_TYPES = [pa.int32(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _count(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Frequent words and phrases of blocks in order of bucket, language and kind; size 0 gives the number of all words."""
    blocks = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for (_, lang, kind), group in groupby(blocks, lambda row: tuple(x.as_py() for x in row[:3])):
        own = list(group)
        keys = np.concatenate([np.frombuffer(row[3].as_buffer(), np.uint64).reshape(1 if kind == _WORDS else MAX_WORDS, -1) for row in own], axis=1)
        counts = np.concatenate([np.frombuffer(row[4].as_buffer(), np.uint32) for row in own]).astype(np.float64)
        texts = b"".join(row[5].as_py() for row in own).split(b" ") if kind == _WORDS else []
        all_words = int(counts.sum()) if kind == _WORDS else 0
        del own
        kept = _may_be_frequent(keys, counts, least, {_WORDS: 1, _WHOLE: 2, _SPREAD: 3}[kind])
        keys, counts, texts = keys[:, kept], counts[kept], [texts[i] for i in kept.tolist()] if texts else []
        for size, (at, n) in enumerate(frequent_prefixes(keys, counts, least), 1):
            if kind == _WORDS or size == MAX_WORDS or size > 1 and kind == _WHOLE:
                columns = [pa.array(keys[d, at].view(np.int64)) if d < size else pa.nulls(len(at), pa.int64()) for d in range(MAX_WORDS)]
                word = pa.array([texts[i] for i in at.tolist()], pa.binary()).cast(pa.string()) if texts else pa.nulls(len(at), pa.string())
                yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(np.full(len(at), size, np.int32)), *columns, pa.array(n), word], _FOUND_NAMES)
        if kind == _WORDS:
            none = pa.nulls(1, pa.int64())
            yield pa.record_batch([pa.array([lang]), pa.array([0], pa.int32()), none, none, none, pa.array([all_words]), pa.nulls(1, pa.string())], _FOUND_NAMES)


_FOUND_NAMES = [c.split()[0] for c in _FOUND.split(", ")]


def _sample_pairs(texts: DataFrame) -> tuple[int, np.ndarray]:
    """About how many bytes all texts have, and the pairs that begin a large share of the suffixes, both by a sample."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                words = Words(part)
                keys = words.suffixes()
                hashes = _mixed(keys[0], keys[1])[keys[1] != 0]
                at, n = _distinct(hashes)
                yield pa.record_batch([hashes[at].view(np.int64), n, np.zeros(len(n), np.int64)], ["pair", "n", "bytes"])
                yield pa.record_batch([pa.nulls(1, pa.int64()), np.array([len(hashes)]), np.array([len(words.data)])], ["pair", "n", "bytes"])

    counted = texts.sample(SAMPLE_SHARE, 1).mapInArrow(pairs, "pair bigint, n bigint, bytes bigint").groupBy("pair").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    # The row without a pair has the totals, so it comes first.
    total, *most = counted.orderBy(F.desc("n"), "pair").limit(1 + math.ceil(1 / HOT_SHARE)).collect() or [None]
    hot = [r.pair for r in most if r.n >= HOT_SHARE * total.n]
    return int(total.bytes / SAMPLE_SHARE) if total else 0, np.array(hot, np.int64).view(np.uint64)


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """Words and phrases of up to MAX_WORDS words that occur `min_count` times or more in a language: lang, size, the words' hashes w1, w2, w3, n, and a single word's text.

    Rows of size 0 add up to the number of all words of their language.
    """
    ship_by_value()
    folder = new_workspace(docs.sparkSession, "phrases")
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    n_bytes, hot = _sample_pairs(texts)
    n_buckets = 1 + n_bytes // BYTES_PER_BUCKET
    (texts.mapInArrow(lambda batches: _blocks(batches, n_buckets, hot), _BLOCK)
     .repartitionById(n_buckets, "bucket").sortWithinPartitions("bucket", "lang", "kind")
     .mapInArrow(lambda batches: _count(batches, min_count), _FOUND).write.parquet(f"{folder}/found"))
    return docs.sparkSession.read.parquet(f"{folder}/found")


def _score(a: str, left: Column, right: Column) -> Column:
    """floor(10^6 * a^2 / (left * right)), exactly."""
    whole = lambda c: c.cast("decimal(18,0)")
    millions = whole(F.col(a)) * whole(F.col(a)) * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", millions, whole(left) * whole(right))


def collocations(docs: DataFrame, top: int = TOP, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """The `top` phrases of 2 to MAX_WORDS words of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs a times is cut in two where that scores least; l and r are the counts of the parts, n the number of all words. Phrases
    lie within a piece of text between punctuation marks or line ends, A-Z count as a-z, and a null language counts as 'und'. A phrase that
    mostly occurs within one longer phrase is left out. Null and empty texts have no words.
    """
    found = count_phrases(docs, text, lang, min_count)
    words = found.where("size = 1").select("lang", "w1", "n", "word")
    pairs, triples = found.where("size = 2").select("lang", "w1", "w2", "n"), found.where("size = 3").select("lang", "w1", "w2", "w3", "n")
    totals = found.where("size = 0").groupBy("lang").agg(F.sum("n").alias("all"))

    def word(place: int) -> DataFrame:
        return words.select("lang", F.col("w1").alias(f"w{place}"), F.col("n").alias(f"n{place}"), F.col("word").alias(f"word{place}"))

    around = (triples.select("lang", "w1", "w2", "n").unionAll(triples.select("lang", "w2", "w3", "n"))
              .groupBy("lang", "w1", "w2").agg(F.max("n").alias("longer")))
    own = pairs.join(around, ["lang", "w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < PART_PERCENT * F.col("n"), F.lit(True)))
    two = own.join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"), F.struct(_score("n", F.col("n1"), F.col("n2")).alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("n2").alias("r")).alias("cut"))
    three = (triples.join(pairs.withColumnRenamed("n", "n12"), ["lang", "w1", "w2"])
             .join(pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23")), ["lang", "w2", "w3"]))
    for place in (1, 2, 3):
        three = three.join(word(place), ["lang", f"w{place}"])
    cuts = [F.struct(_score("n", F.col(a), F.col(b)).alias("score"), F.lit(k).alias("k"), F.col(a).alias("l"), F.col(b).alias("r")) for k, a, b in ((1, "n1", "n23"), (2, "n12", "n3"))]
    three = three.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("n").alias("a"), F.least(*cuts).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = two.unionAll(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The TOP collocations of every language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
