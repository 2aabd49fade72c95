"""Language identification by a small convolutional network over bytes.

Text is cut into windows of a fixed number of bytes. Filters of several widths slide over each
window, each filter keeps its greatest response (max pooling), and a softmax over these responses
gives the window's language. A text's score is the mean over all of its windows, weighted by their
bytes. The network is trained in numpy on a bounded, hashed sample of labelled windows.

As its input is one of 256 bytes, a filter of width w is a sum of w table rows. Prediction folds
neighbouring tables into one indexed by byte pairs, which halves the lookups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.buffers import LOWER, utf8
from jobtide.udf import ship_by_value

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Training windows of each language, at most on average.
WINDOWS_PER_LANGUAGE = 1500
#: What `language` says where there is no letter to judge by.
UNKNOWN = "und"


@dataclass
class Network:
    """tables[i][j] holds, for offset j of the i-th width, a row of filter weights per byte."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each width, the (window, position, filter) responses."""
        out = []
        for table in self.tables:
            w, n = len(table), windows.shape[1]
            out.append(sum(table[j][windows[:, j : n - w + 1 + j]] for j in range(w)))
        return out

    def folded(self) -> "Folded":
        return Folded(self)


class Folded:
    """The network as used for prediction."""

    def __init__(self, net: Network):
        self.net = net
        self.tables = []
        for table in net.tables:
            pairs = [(table[j][:, None] + table[j + 1][None]).reshape(65536, -1) for j in range(0, len(table) - 1, 2)]
            self.tables.append((pairs, table[-1] if len(table) % 2 else None))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.int64) << 8 | windows[:, 1:]
        pooled = []
        for by_pair, by_last in self.tables:
            w = 2 * len(by_pair) + (by_last is not None)
            n = windows.shape[1] - w + 1
            x = np.take(by_pair[0], pairs[:, :n], axis=0)
            for j, table in enumerate(by_pair[1:], 1):
                x += np.take(table, pairs[:, 2 * j : 2 * j + n], axis=0)
            if by_last is not None:
                x += np.take(by_last, windows[:, w - 1 : w - 1 + n], axis=0)
            while x.shape[1] > 1:  # halves are compared whole, which is faster than one position at a time
                half = (x.shape[1] + 1) // 2
                x = np.maximum(x[:, :half], x[:, -half:])
            pooled.append(x[:, 0])
        return softmax((np.concatenate(pooled, axis=1) + self.net.bias) @ self.net.dense + self.net.dense_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and row of every window; together they cover every byte of every row."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[rows] + nth * WINDOW
    return starts, np.minimum(WINDOW, offsets[rows + 1] - starts), rows


def fill_windows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The windows' bytes in lower case, padded with zeros."""
    within = np.arange(WINDOW)
    padded = np.minimum(starts[:, None] + within, len(data) - 1)
    return np.where(within < lengths[:, None], LOWER[data[padded]], 0).astype(np.uint8)


def train(texts: list[str], labels: list[str], passes: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fits the network to labelled texts by Adam; each text gives one window."""
    languages = sorted(set(labels))
    if not languages:
        return Network([], [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    data, offsets = utf8(pa.array(texts, pa.string()))
    sizes = np.diff(offsets)
    # Some windows are cut short, so that short texts are known too.
    lengths = np.where(rng.random(len(sizes)) < 0.3, (rng.random(len(sizes)) * sizes).astype(np.int64) + 1, sizes)
    lengths = np.minimum(np.minimum(lengths, sizes), WINDOW)
    windows = fill_windows(data, offsets[:-1], lengths) if len(data) else np.zeros((len(sizes), WINDOW), np.uint8)
    wanted = np.array([languages.index(x) for x in labels])
    n = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [np.zeros(n, np.float32), rng.normal(0, 0.1, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x, step = windows[rows], step + 1
            net = Network(languages, params[: len(WIDTHS)], *params[len(WIDTHS) :])
            best, pooled = [], []
            for r in net.responses(x):
                best.append(r.argmax(axis=1))
                pooled.append(np.take_along_axis(r, best[-1][:, None], axis=1)[:, 0])
            hidden = np.concatenate(pooled, axis=1) + net.bias
            error = softmax(hidden @ net.dense + net.dense_bias)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            back = error @ net.dense.T
            grads = []
            for i, w in enumerate(WIDTHS):  # only the winning position of a filter learns
                grad = np.zeros_like(params[i])
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(w):
                    np.add.at(grad[j], (np.take_along_axis(x, best[i] + j, axis=1), np.arange(FILTERS)[None]), own)
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, params[: len(WIDTHS)], *params[len(WIDTHS) :])


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> Network:
    """Trains on a sample of the rows that have a text and a label.

    Each language gives WINDOWS_PER_LANGUAGE windows on average, or all it has; a hash of the key
    picks the rows and where in its text each window lies. No rows give a network that knows no language.
    """
    known = labelled.where(F.col(label).isNotNull() & (F.length(text) > 0))
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    if not counts:
        return train([], [])
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, WINDOWS_PER_LANGUAGE / n))])
    draw = lambda name: F.shiftrightunsigned(F.xxhash64(F.lit(name), F.col(key)), 11) / F.lit(float(1 << 53))
    start = F.floor(draw("start") * F.greatest(F.length(text) - WINDOW // 2, F.lit(1))).cast("int") + 1
    sample = (known.where(draw("sample") < shares[F.col(label)])
              .select(F.col(label).alias("label"), F.substring(F.col(text), start, F.lit(WINDOW)).alias("window")).toPandas()
              .sort_values(["label", "window"]))
    return train(sample["window"].tolist(), sample["label"].tolist())


def predict(net: Network, text: Column) -> Column:
    """A struct of `language` and `score` (its mean probability) for each whole text.

    A text that is null or has no letter is UNKNOWN with score 0.
    """
    ship_by_value()
    folded = []

    @F.arrow_udf("struct<language: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        if not folded:
            folded.append(net.folded())
        data, offsets = utf8(texts)
        starts, lengths, rows = cut_windows(data, offsets)
        total = np.zeros((len(texts), max(1, len(net.languages))))
        if net.languages:
            for at in range(0, len(starts), 256):
                part = slice(at, at + 256)
                p = folded[0].probabilities(fill_windows(data, starts[part], lengths[part]))
                np.add.at(total, rows[part], p * lengths[part][:, None])
        score = total.max(axis=1) / np.maximum(1, np.diff(offsets))
        names = np.array([*net.languages, UNKNOWN], dtype=object)[np.where(score > 0, total.argmax(axis=1), -1)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))], ["language", "score"])

    return of(F.when(text.rlike(r"\p{L}"), text))


def identify_language(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """Adds `lang_pred` and `lang_score`."""
    found = docs.withColumn("_language", predict(net, F.col(text)))
    return found.withColumns({"lang_pred": F.col("_language.language"), "lang_score": F.col("_language.score")}).drop("_language")


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of the documents that training never sees."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language from its whole text: doc_id, held_out, lang_pred, score.

    Learns from the text and non-null lang of documents that are not held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    net = fit(docs.where(~held_out()))
    return identify_language(docs.drop("lang"), net).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any recognisable language: no text, or no letter in it.

    Where no document gives a language to learn from, those two are all that is dropped as well.
    """
    net = fit(docs.where(~held_out()))
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predict(net, F.col("text"))["language"] != UNKNOWN)
