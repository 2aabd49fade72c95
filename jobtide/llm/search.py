"""Exact top-k search by BM25 over an inverted index with block-max pruning.

Documents are searched in shards, whose documents lie in blocks. A shard's inverted index keeps, for each word and
block, the most that the word can add to a score there. Words that many documents have would make the sum of
these maxima much too high; for them, a matrix product gives each document's own sum, for many queries at once. Both together bound
the scores in a block, and only blocks and documents that can still enter the results are scored exactly. Word weights come from statistics of all
documents, which makes scores comparable between shards and the merged top k exact.

A document's blocks hold neighbours of similar vocabulary and length, which keeps the bounds close.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.buffers import slices
from jobtide.llm.words import WORDS_PER_BLOCK, WordColumn
from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

K = 10
K1, B = 1.2, 0.75
SHARD_DOCUMENTS, BLOCK_DOCUMENTS = 16384, 32
#: Words in a shard, each counted once per document. They bound its memory, however long the documents are.
SHARD_WORDS = 1 << 20
#: A word is common if this share of a shard's documents has it; only the most common ones count as such.
COMMON, COMMON_WORDS = 1 / 16, 512
#: Queries whose common words are looked up together.
QUERIES_AT_ONCE = 128
#: Sums in single precision are off by less than this share.
ROUNDING = 1e-3
#: Queries that are searched for in one pass over the documents.
QUERIES_PER_PASS = 10_000
#: Tasks that search, at most, for each core.
TASKS_PER_CORE = 2

_RESULT = pa.schema([("query_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.float64())])


def _hashes(column: WordColumn) -> np.ndarray:
    n = len(column.starts)
    parts = [column.hashes(at, min(n, at + WORDS_PER_BLOCK)) for at in range(0, n, WORDS_PER_BLOCK)]
    return np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)


def distinct_words(text: Column) -> Column:
    """Hashes of the different words of a text."""
    ship_by_value()

    @F.arrow_udf("array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        column = WordColumn(texts)
        words = _hashes(column)
        return pa.array([np.unique(words[a:b]) for a, b in zip(column.rows[:-1], column.rows[1:], strict=True)], pa.list_(pa.int64()))

    return of(text)


def counted_words(text: Column, vocabulary: np.ndarray) -> Column:
    """The number of words of a text, and which words of a sorted vocabulary it has, how often."""
    ship_by_value()

    def counted(texts: pa.Array) -> pa.Array:
        column = WordColumn(texts)
        hashes, lengths = _hashes(column), np.diff(column.rows)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[at] == hashes)
        rows = np.repeat(np.arange(len(texts)), lengths)[known]
        keys, counts = np.unique(rows * len(vocabulary) + at[known], return_counts=True)
        places = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
        lists = [pa.ListArray.from_arrays(places, pa.array(x, pa.int32())) for x in (keys % len(vocabulary), counts)]
        return pa.StructArray.from_arrays([pa.array(lengths), *lists], ["length", "words", "counts"])

    @F.arrow_udf("struct<length: bigint, words: array<int>, counts: array<int>>")
    def of(texts: pa.Array) -> pa.Array:
        # Words take many times the memory of their text, so few texts are cut at a time.
        return pa.concat_arrays([counted(part) for part in slices(texts)] or [counted(texts)])

    return of(text)


class Shard:
    """The index of some documents, in blocks of neighbours.

    Of each common word, it has what the word adds to the score of every document. Of the others, it has the blocks that hold
    the word, with the most that it adds there. Each document's own words give exact scores.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, mean_length: float):
        rows = np.repeat(np.arange(len(ids)), sizes)
        # Neighbours share their most frequent word, which tells languages apart, and are of similar length.
        top = np.full(len(ids), -1)
        if len(words):
            first = (np.cumsum(sizes) - sizes)[sizes > 0]
            top[sizes > 0] = np.maximum.reduceat(counts.astype(np.int64) * len(weights) + words, first) % len(weights)
        order = np.lexsort((ids, lengths, top))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        self.n_blocks = -(-len(ids) // BLOCK_DOCUMENTS)
        impact = weights[words] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[rows] / mean_length))

        # The words of a document, in order, and what they add.
        by_place = _ranges((np.cumsum(sizes) - sizes)[order], sizes[order])
        self.words, self.impacts, self.sizes = words[by_place], impact[by_place], sizes[order]
        self.starts = np.cumsum(self.sizes) - self.sizes

        holding = np.bincount(words, minlength=len(weights))
        common = np.flatnonzero(holding >= max(1, COMMON * len(ids)))
        common = common[np.argsort(-holding[common], kind="stable")[:COMMON_WORDS]]
        self.column = np.full(len(weights), -1, np.int32)
        self.column[common] = np.arange(len(common))
        column = self.column[words]
        self.common = np.zeros((len(common), self.n_blocks * BLOCK_DOCUMENTS), np.float32)
        self.common[column[column >= 0], place[rows[column >= 0]]] = impact[column >= 0]

        # The other words' postings. One entry per word and block says where they start, and their greatest impact.
        rare = np.flatnonzero(column < 0)
        keys = words[rare].astype(np.int64) * len(place) + place[rows[rare]]
        by_word = np.argsort(keys)
        words, self.places, self.added = keys[by_word] // len(place), (keys[by_word] % len(place)).astype(np.int32), impact[rare][by_word].astype(np.float32)
        blocks = self.places // BLOCK_DOCUMENTS
        self.entry_starts = np.flatnonzero(np.diff(words, prepend=-1) | np.diff(blocks, prepend=-1))
        self.entry_sizes = np.diff(np.append(self.entry_starts, len(words)))
        self.blocks = blocks[self.entry_starts]
        self.most = np.maximum.reduceat(self.added, self.entry_starts) if len(words) else self.added
        self.entries = np.searchsorted(words[self.entry_starts], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, sizes: np.ndarray, k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the ids and scores of the k best documents; of equal scores, the smallest ids. Scores are above 0.

        `terms` has the words of all queries, `sizes` their numbers. Documents that score below a query's `least` may be left out.
        """
        asked = np.zeros(len(self.column), bool)
        ends = np.cumsum(sizes)
        for first in range(0, len(sizes), QUERIES_AT_ONCE):
            own = slice(first, first + QUERIES_AT_ONCE)
            n = len(sizes[own])
            column = self.column[terms[ends[first] - sizes[first]:ends[own][-1]]]
            holds = np.zeros((n, len(self.common)), np.float32)
            holds[np.repeat(np.arange(n), sizes[own])[column >= 0], column[column >= 0]] = 1
            sums = (holds @ self.common).reshape(n, self.n_blocks, BLOCK_DOCUMENTS)
            for known, most, a, b, at_least in zip(sums, sums.max(2), ends[own] - sizes[own], ends[own], least[own], strict=True):
                words = terms[a:b]
                asked[words] = True
                yield self._search(words, asked, known, most, k, at_least)
                asked[words] = False

    def _search(self, words: np.ndarray, asked: np.ndarray, known: np.ndarray, most: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for a query's words, given what common words add to each document and at most to each block."""
        entries = _ranges(self.entries[words], self.entries[words + 1] - self.entries[words])
        blocks = self.blocks[entries]
        bounds = (most + np.bincount(blocks, self.most[entries], self.n_blocks)) * (1 + ROUNDING)
        # k blocks hold a document with at least this score.
        if self.n_blocks >= k:
            least = max(least, np.partition(most, -k)[-k] * (1 - ROUNDING))
        entries = entries[(bounds >= least)[blocks]]
        postings = _ranges(self.entry_starts[entries], self.entry_sizes[entries])
        sums = np.bincount(self.places[postings], self.added[postings], known.size) + known.ravel()
        places = np.flatnonzero((sums > 0) & (sums >= least * (1 - ROUNDING)))
        if len(places) > k:
            places = places[sums[places] >= np.partition(sums[places], -k)[-k] * (1 - 2 * ROUNDING)]
        return self._scored(places, asked, k)

    def _scored(self, places: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best of the documents at `places`, by their exact scores."""
        postings = _ranges(self.starts[places], self.sizes[places])
        rows = np.repeat(np.arange(len(places)), self.sizes[places])
        found = asked[self.words[postings]]
        scores = np.bincount(rows[found], self.impacts[postings[found]], len(places))
        best = np.lexsort((self.ids[places], -scores))[:k]
        return self.ids[places[best]], scores[best]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All documents in parts of at most SHARD_DOCUMENTS with at most SHARD_WORDS words; a document with more makes a part of its own."""
    held, documents, words = [], 0, 0
    for batch in batches:
        ends = np.append(0, np.cumsum(batch["words"].value_lengths().to_numpy(zero_copy_only=False)))
        first = 0
        while first < len(batch):
            last = min(first + SHARD_DOCUMENTS - documents, int(np.searchsorted(ends, ends[first] + SHARD_WORDS - words, side="right")) - 1)
            last = max(last, first if held else first + 1)
            if last > first:
                held.append(batch.slice(first, last - first))
                documents, words = documents + last - first, words + ends[last] - ends[first]
            first = last
            if first < len(batch):
                yield pa.Table.from_batches(held)
                held, documents, words = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _search_pass(docs: DataFrame, queries: pa.Table, folder: str, k: int) -> DataFrame:
    """For each query (query_id, words), the k best documents of every task."""
    words = queries["words"].combine_chunks()
    sizes = words.value_lengths().to_numpy(zero_copy_only=False)
    vocabulary, terms = np.unique(words.flatten().to_numpy(), return_inverse=True)
    ids = queries["query_id"].to_numpy()
    (docs.withColumn("_w", counted_words(F.col("text"), vocabulary)).select("doc_id", "_w.*").write.parquet(f"{folder}/words"))
    counted = docs.sparkSession.read.parquet(f"{folder}/words")
    n, mean_length = counted.agg(F.count("*"), F.avg("length")).first()
    holding = counted.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    frequency = np.zeros(len(vocabulary))
    frequency[holding["word"].to_numpy()] = holding["count"].to_numpy()
    weights = np.log(1 + (n - frequency + 0.5) / (frequency + 0.5))
    ship_by_value()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best documents so far, in descending order; a score of 0 stands for none.
        best, scores = np.zeros((len(ids), k), np.int64), np.zeros((len(ids), k))
        for table in shards(batches):
            own = [table[c].combine_chunks() for c in ("words", "counts")]
            shard = Shard(table["doc_id"].to_numpy(), table["length"].to_numpy(), own[0].value_lengths().to_numpy(),
                          *(x.flatten().to_numpy() for x in own), weights, mean_length)
            del table, own
            for i, (found, added) in enumerate(shard.search(terms, sizes, k, scores[:, -1].copy())):
                if len(found):
                    found, added = np.append(best[i], found), np.append(scores[i], added)
                    first = np.lexsort((found, -added))[:k]
                    best[i], scores[i] = found[first], added[first]
            del shard  # before the next one is built
        rows, places = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays([ids[rows], best[rows, places], scores[rows, places]], schema=_RESULT)

    # Each task gives k documents for every query, so their number follows from the cores, not from the documents.
    return counted.coalesce(TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(search, "query_id bigint, doc_id bigint, score double")


def search(docs: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k best documents for each query text: query_id, rank, doc_id, score.

    `docs` has doc_id and text, `queries` query_id and text. Each different word of a query counts
    once. Equal scores rank by doc_id. A query without words, or whose words no document has, has
    no rows; queries beyond QUERIES_PER_PASS take further passes over the documents.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "search")
    queries.select("query_id", distinct_words(F.col("text")).alias("words")).where(F.size("words") > 0).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    passes = -(-asked.count() // QUERIES_PER_PASS)
    for i in range(passes):
        own = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i).toArrow()
        if len(own):
            _search_pass(docs, own, f"{folder}/{i}", k).write.mode("append").parquet(f"{folder}/found")
    found = (spark.read.schema("query_id bigint, doc_id bigint, score double").parquet(f"{folder}/found") if passes
             else spark.createDataFrame([], "query_id bigint, doc_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches among all documents for the whole text of every document whose id is divisible by 100."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return search(docs, docs.where(F.col("doc_id") % 100 == 0).withColumnRenamed("doc_id", "query_id"))
