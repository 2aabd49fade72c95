"""Benchmark decontamination: find passages of benchmark items inside training documents.

Words are runs of digits, letters a-z (A-Z count as a-z) and non-ASCII characters. Every 13
consecutive words of an item are a window; an item with fewer words is one window. The windows'
hashes go to every task, documents are scanned for them with array operations over whole columns,
and each hash hit is verified word by word. A document counts as contaminated when at least one
word in twenty lies in such a passage.

The broadcast set is bounded: items are dealt into groups of at most WINDOWS_PER_SCAN windows, and
a benchmark that needs several groups is scanned for in several passes whose hits are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.buffers import slices
from jobtide.llm.words import WORD, WordColumn
from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

WINDOW_WORDS = 13
#: Benchmark windows that one pass sends to each task, about 300 bytes each.
WINDOWS_PER_SCAN = 500_000
#: A document is contaminated when hit words times this number reach its words.
MIN_HIT_SHARE = 20
_HITS = "n_words: bigint, n_hit: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<string>"


class Windows:
    """The windows of some benchmark items: sorted hashes by length in words, and the items that hold each window."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items: dict[bytes, set[str]] = {}
        lengths: dict[int, set[bytes]] = {}
        for item, text in items:
            words = WORD.findall((text or "").encode().lower())
            size = min(len(words), WINDOW_WORDS)
            for i in range(len(words) - size + 1 if size else 0):
                window = b" ".join(words[i : i + size])
                self.items.setdefault(window, set()).update([] if item is None else [item])
                lengths.setdefault(size, set()).add(window)
        self.hashes = {}
        for size, windows in lengths.items():
            column = WordColumn(pa.array([w.decode() for w in windows]))
            self.hashes[size] = np.unique(np.concatenate([h[(np.arange(first, first + len(h)) % size) == 0] for first, h in column.blocks(size)]))
        self.seen = {}  # by length: the hashes' first 20 bits, which rule out nearly all words at once
        for size, hashes in self.hashes.items():
            self.seen[size] = np.zeros(1 << 20, bool)
            self.seen[size][hashes >> np.uint64(44)] = True

    def find(self, column: WordColumn) -> list[tuple[int, int, set[str]]]:
        """First word, number of words and items of each verified occurrence."""
        found = []
        for size, hashes in self.hashes.items():
            for first, values in column.blocks(size):
                at = np.flatnonzero(self.seen[size][values >> np.uint64(44)])
                at = at[np.isin(values[at], hashes)] + first
                row = np.searchsorted(column.rows, at, side="right") - 1
                for i in at[at + size <= column.rows[row + 1]].tolist():
                    if (items := self.items.get(column.words(i, i + size))) is not None:
                        found.append((i, size, items))
        return found


def _scan(texts: pa.Array, windows: Windows) -> pa.Array:
    column = WordColumn(texts)
    n_words, found = np.diff(column.rows), windows.find(column)
    change = np.zeros(len(column.starts) + 1, np.int64)
    for first, size, _ in found:
        change[first] += 1
        change[first + size] -= 1
    hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    items: dict[int, set[str]] = {}
    spans: dict[int, list[tuple[int, int]]] = {}
    for first, size, own in sorted(found, key=lambda x: x[:2]):
        row = int(np.searchsorted(column.rows, first, side="right")) - 1
        items.setdefault(row, set()).update(own)
        start, stop = first - int(column.rows[row]), first - int(column.rows[row]) + size
        merged = spans.setdefault(row, [])
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    n = range(len(texts))
    return pa.StructArray.from_arrays([
        pa.array(n_words, pa.int64()), pa.array(np.diff(hit[column.rows]), pa.int64()),
        pa.array([[{"start": a, "stop": b} for a, b in spans.get(i, ())] for i in n], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        pa.array([sorted(items.get(i, ())) for i in n], pa.list_(pa.string())),
    ], ["n_words", "n_hit", "spans", "items"])


def scanner(items: list[tuple[str, str]], text: Column) -> Column:
    """A struct of n_words, n_hit, spans (ranges of hit words) and items for each text."""
    ship_by_value()
    windows = []

    @F.arrow_udf(f"struct<{_HITS}>")
    def scan(texts: pa.Array) -> pa.Array:
        if not windows:
            windows.append(Windows(items))
        return pa.concat_arrays([_scan(part, windows[0]) for part in slices(texts)] or [_scan(texts, windows[0])])

    return scan(text)


def _item_groups(benchmark: DataFrame, item: str, text: str, limit: int) -> list[DataFrame]:
    """The benchmark's distinct items and texts, dealt into tables of about `limit` characters."""
    sized = benchmark.where(F.col(text).isNotNull()).select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).distinct()
    n = -(-(sized.agg(F.sum(F.length("text"))).first()[0] or 0) // limit)
    return [sized] if n < 2 else [sized.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k) for k in range(n)]


def _texts(group: DataFrame) -> list[tuple[str, str]]:
    return [(r["item"], r["text"]) for r in group.toLocalIterator()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item: str = "item_id", item_text: str = "text", characters_per_scan: int = 6 * WINDOWS_PER_SCAN) -> DataFrame:
    """Adds n_words, n_hit, spans, items and contaminated.

    spans are ranges of word numbers, from 0, that lie in benchmark passages; items are the sorted
    ids, as strings, of the items those come from. A null text has no words. An empty benchmark hits
    nothing; an item without an id hits without being named.
    """
    groups = _item_groups(benchmark, item, item_text, characters_per_scan)
    found = docs.withColumn("_hits", scanner(_texts(groups[0]), F.col(text))) if len(groups) == 1 else _scan_in_passes(docs, groups, text)
    found = found.withColumns({k: F.col(f"_hits.{k}") for k in ("n_words", "n_hit", "spans", "items")}).drop("_hits")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * MIN_HIT_SHARE >= F.col("n_words")))


def _scan_in_passes(docs: DataFrame, groups: list[DataFrame], text: str) -> DataFrame:
    """Adds _hits, scanning for one group after the other, so that the driver holds the texts of one at a time.

    Rows are written with a number of their own first, as their keys may repeat or be missing.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "passages")
    docs.withColumn("_place", F.monotonically_increasing_id()).write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    for k, group in enumerate(groups):
        hits = docs.select("_place", scanner(_texts(group), F.col(text)).alias("_hits"))
        # The first pass gives the number of words of every row.
        (hits.where("_hits.n_hit > 0") if k else hits).select("_place", "_hits.*").write.mode("append").parquet(f"{folder}/hits")
    merged = spark.read.parquet(f"{folder}/hits").groupBy("_place").agg(
        F.max("n_words").alias("n_words"), _joined(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return docs.join(merged.select("_place", F.struct("n_words", n_hit.alias("n_hit"), "spans", "items").alias("_hits")), "_place").drop("_place")


def _joined(spans: Column) -> Column:
    """Sorted spans, with those that touch or overlap made one."""
    def add(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], s["stop"]).alias("stop"))
        return F.when((F.size(done) > 0) & (s["start"] <= last["stop"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, F.array().cast("array<struct<start: bigint, stop: bigint>>"), add)


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the words of each span and the signs right before them."""
    # Word number i ends the i-th piece when the text is split after each word.
    pieces = F.regexp_extract_all(text, F.lit(r"([^\x30-\x39A-Za-z\x80-\x{10FFFF}]*[\x30-\x39A-Za-z\x80-\x{10FFFF}]+|[^\x30-\x39A-Za-z\x80-\x{10FFFF}]+$)"), F.lit(1))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["stop"])))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Says for every document how much of it lies in benchmark passages.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (over the sorted item ids, joined by
    commas) and contaminated.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops contaminated documents; others keep their text."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    return find_contamination(whole, spark.read.parquet(f"{folder}/benchmark.parquet")).where(~F.col("contaminated")).select("_row.*")
