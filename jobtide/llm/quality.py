"""Document quality by co-training a text classifier and a page classifier.

The two see different things: one the words and the shape of the text, the other what is recorded
about the page (source, language, size). Both learn from labelled documents. In each round they
then judge a part of all documents, each of which has its round, and what one is sure of becomes a pseudo-label for the
other, which learns from a bounded sample of those. At the end each is calibrated on labelled documents that it didn't learn from, and a document's score combines
the evidence of both.

The classifiers are logistic regressions over hashed features, trained in numpy on bounded samples.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.buffers import slices, utf8
from jobtide.llm.words import WORDS_PER_BLOCK, WordColumn
from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

FEATURE_BITS = 18
#: Bytes of the word beginnings that are features beside whole words.
BEGINNING = 5
#: Labelled documents to learn from, on average at most, and pseudo-labelled ones that are added in a round.
LABELLED, PSEUDO_LABELLED = 16_000, 4000
ROUNDS = 3
#: A pseudo-label is given from this probability on.
CONFIDENT = 0.97
SURE = float(np.log(CONFIDENT / (1 - CONFIDENT)))
#: Every so many labelled documents, one serves for calibration only.
CALIBRATION_SHARE = 5


@dataclass
class Rows:
    """Sparse rows: the features of row i are features[offsets[i]:offsets[i + 1]]."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Rows":
        sizes = np.diff(self.offsets)[rows]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.offsets[rows] - (ends - sizes), sizes)
        return Rows(self.features[at], np.concatenate([[0], ends]))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        totals = np.concatenate([[0.0], np.cumsum(weights[self.features], dtype=np.float64)])
        return totals[self.offsets[1:]] - totals[self.offsets[:-1]]


def text_rows(texts: pa.Array) -> Rows:
    """The features of each whole text, found for some MB of texts at a time."""
    parts = [_text_rows(part) for part in slices(texts)] or [_text_rows(texts)]
    sizes = np.concatenate([np.diff(p.offsets) for p in parts])
    return Rows(np.concatenate([p.features for p in parts]), np.concatenate([[0], np.cumsum(sizes)]))


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order. Sorting is faster here than the hash table of np.unique."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def _text_rows(texts: pa.Array) -> Rows:
    """The distinct words and word beginnings of each text, and its shares of capitals, signs and distinct words, in steps."""
    data, offsets = utf8(texts)
    column = WordColumn(texts)
    n_words, n = np.diff(column.rows), len(column.starts)
    rows = np.repeat(np.arange(len(texts)), n_words).astype(np.uint64) << np.uint64(FEATURE_BITS)
    shift = np.uint64(64 - FEATURE_BITS)
    keys = [_distinct(np.concatenate([rows[at : at + WORDS_PER_BLOCK] | column.hashes(at, min(n, at + WORDS_PER_BLOCK), size) >> shift
                                      for at in range(0, n, WORDS_PER_BLOCK)] or [rows])) for size in (None, BEGINNING)]
    distinct = np.bincount((keys[0] >> np.uint64(FEATURE_BITS)).astype(np.int64), minlength=len(texts))

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets))

    letter = (data | 0x20) - 0x61 < 26
    sign = (data > 0x20) & (data < 0x80) & ~letter & ((data < 0x30) | (data > 0x39))
    shapes = [share(letter & (data < 0x60)), share(sign), distinct / np.maximum(1, n_words), np.minimum(1, np.log2(n_words + 1) / 24)]
    for k, values in enumerate(shapes):
        steps = np.minimum(31, (np.sqrt(values) * 32).astype(np.uint64)) + np.uint64(32 * k)
        keys.append(np.arange(len(texts), dtype=np.uint64) << np.uint64(FEATURE_BITS) | steps)
    keys = _distinct(np.concatenate(keys))
    owner = (keys >> np.uint64(FEATURE_BITS)).astype(np.int64)
    return Rows((keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(owner, np.arange(len(texts) + 1)))


def page_features(source: str = "source", lang: str = "lang", size: str = "n_chars") -> Column:
    """What is recorded about a document, as an array of hashed features; a missing value is a feature too."""
    parts = [F.coalesce(F.col(source).cast("string"), F.lit("?")), F.coalesce(F.col(lang).cast("string"), F.lit("?")),
             F.coalesce(F.floor(2 * F.log2(F.greatest(F.col(size), F.lit(0)) + 1)).cast("string"), F.lit("?"))]
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), p), F.lit(1 << FEATURE_BITS)) for i, p in enumerate(parts)])


def listed(arrays: pa.Array) -> Rows:
    sizes = arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return Rows(arrays.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class View:
    """One classifier: log-odds are scale * (bias + weights of the row's features) + shift."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def log_odds(self, rows: Rows) -> np.ndarray:
        return self.scale * (self.bias + rows.sums(self.weights)) + self.shift


def learn(rows: Rows, good: np.ndarray, passes: int = 5, batch: int = 32, rate: float = 1.0, seed: int = 3) -> View:
    """Logistic regression by follow-the-regularized-leader steps.

    A feature keeps weight zero until its summed errors stand out from chance, which grows with the
    root of the number of rows. So a few telling words aren't outvoted by many ordinary ones.
    """
    sparsity = np.sqrt(len(good)) / 10
    rng = np.random.default_rng(seed)
    size = 1 << FEATURE_BITS
    pull, squares, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    share = (good.sum() + 1) / (len(good) + 2)
    bias = float(np.log(share / (1 - share)))
    for _ in range(passes):
        order = rng.permutation(len(good))
        for at in range(0, len(order), batch):
            own = rows.take(order[at : at + batch])
            error = sigmoid(bias + own.sums(weights)) - good[order[at : at + batch]]
            touched, which = np.unique(own.features, return_inverse=True)
            slope = np.bincount(which, np.repeat(error, np.diff(own.offsets)), len(touched))
            before, squares[touched] = squares[touched], squares[touched] + slope**2
            pull[touched] += slope - (np.sqrt(squares[touched]) - np.sqrt(before)) / rate * weights[touched]
            z = pull[touched]
            weights[touched] = -np.sign(z) * np.maximum(0, np.abs(z) - sparsity) / ((1 + np.sqrt(squares[touched])) / rate + 0.01)
            bias -= 0.01 * error.mean()
    return View(weights, bias)


def calibrate(view: View, rows: Rows, good: np.ndarray) -> View:
    """Fits scale and shift so that the log-odds hold on rows the view didn't learn from."""
    raw, scale, shift = view.bias + rows.sums(view.weights), 1.0, 0.0
    for _ in range(30):  # Newton steps with a weak pull towards scale 1 and shift 0
        p = sigmoid(scale * raw + shift)
        x = np.stack([raw, np.ones_like(raw)])
        slope = x @ (p - good) + [scale - 1, shift]
        scale, shift = [scale, shift] - np.linalg.solve((x * (p * (1 - p))) @ x.T + np.eye(2), slope)
    return View(view.weights, view.bias, float(scale), float(shift))


#: Judges documents by two trained views: the rows of both views, and each view's log-odds, of some that either is sure of.
Judge = Callable[[list[View], int], tuple[list[Rows], list[np.ndarray]]]


def co_train(views: list[Rows], good: np.ndarray, judge: Judge, rounds: int = ROUNDS) -> tuple[list[View], float]:
    """Two calibrated classifiers, one per view of the same rows, and the log-odds of a good document."""
    share = (good.sum() + 1) / (len(good) + 2)
    prior = float(np.log(share / (1 - share)))
    last = np.arange(len(good)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    train, test = np.flatnonzero(~last), np.flatnonzero(last)

    def trained(k: int, more: Rows, labels: np.ndarray) -> View:
        own = views[k].take(train)
        both = Rows(np.concatenate([own.features, more.features]), np.concatenate([own.offsets, own.offsets[-1] + more.offsets[1:]]))
        return calibrate(learn(both, np.concatenate([good[train], labels])), views[k].take(test), good[test])

    none = Rows(np.zeros(0, np.int64), np.zeros(1, np.int64))
    found = [trained(k, none, np.zeros(0)) for k in range(2)]
    for turn in range(rounds if len(good) else 0):
        rows, odds = judge(found, turn)
        sure = [np.flatnonzero(np.abs(o) >= SURE) for o in odds]
        found = [trained(k, rows[k].take(sure[1 - k]), (odds[1 - k][sure[1 - k]] > 0).astype(float)) for k in range(2)]
    return found, prior


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[list[View], float]:
    """Learns from labels (key, good: boolean) of some documents. A null label counts as none.

    Where nothing is labelled, a document is as likely good as not.
    """
    folder = new_workspace(docs.sparkSession, "quality")
    known = labels.where(F.col("good").isNotNull()).groupBy(key).agg(F.min("good").alias("good"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("quality"), F.col(key)), 11) / F.lit(float(1 << 53))
    chosen = known.where(draw < LABELLED / max(1, known.count()))
    rows_of = lambda t: [text_rows(t["text"].combine_chunks()), listed(t["page"].combine_chunks())]
    labelled = docs.join(chosen, key).orderBy(F.xxhash64(key)).select(F.col(text).alias("text"), page_features().alias("page"), "good").toArrow()

    def judge(views: list[View], turn: int) -> tuple[list[Rows], list[np.ndarray]]:
        """Scores the documents of a round and draws from those that a view is sure of; labelled ones then go."""
        own = docs.where(F.pmod(F.xxhash64(F.lit("round"), F.col(key)), F.lit(ROUNDS)) == turn)
        judged = with_odds(own, views, text).where((F.abs("_text") >= SURE) | (F.abs("_page") >= SURE))
        # Only keys and odds compete for a place; the texts of those drawn are read anew.
        (judged.select(F.col(key).alias("_key"), "_text", "_page").orderBy(F.xxhash64(F.lit(turn), "_key")).limit(PSEUDO_LABELLED)
         .write.parquet(f"{folder}/{turn}"))
        drawn = docs.sparkSession.read.parquet(f"{folder}/{turn}").join(known.select(F.col(key).alias("_key")), "_key", "left_anti")
        rows = docs.join(F.broadcast(drawn), F.col(key) == F.col("_key")).select(F.col(text).alias("text"), page_features().alias("page"), "_text", "_page").toArrow()
        return rows_of(rows), [rows[c].to_numpy() for c in ("_text", "_page")]

    return co_train(rows_of(labelled), labelled["good"].to_numpy().astype(float), judge)


def with_odds(docs: DataFrame, views: list[View], text: str = "text") -> DataFrame:
    """Adds _text and _page, each view's log-odds of a good document."""
    ship_by_value()

    @F.arrow_udf("double")
    def by_text(texts: pa.Array) -> pa.Array:
        return pa.array(views[0].log_odds(text_rows(texts)))

    @F.arrow_udf("double")
    def by_page(features: pa.Array) -> pa.Array:
        return pa.array(views[1].log_odds(listed(features)))

    # Else a filter on the odds would have Spark compute them twice.
    return docs.withColumns({"_text": by_text.asNondeterministic()(F.col(text)), "_page": by_page.asNondeterministic()(page_features())})


def score_documents(docs: DataFrame, views: list[View], prior: float, text: str = "text") -> DataFrame:
    """Adds text_score, page_score and their combination score, each the probability of a good document."""
    probability = lambda x: 1 / (1 + F.exp(-x))
    return with_odds(docs, views, text).withColumns({
        "text_score": probability(F.col("_text")), "page_score": probability(F.col("_page")),
        # Both odds hold the prior, which must count once.
        "score": probability(F.col("_text") + F.col("_page") - prior)}).drop("_text", "_page")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents: doc_id, text_score, page_score, score, keep.

    A good document is labelled as of quality and not toxic; `keep` says that this is the likelier case.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang", "n_chars")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return score_documents(docs, *fit(docs, labels)).select("doc_id", "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("keep"))
