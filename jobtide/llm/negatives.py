"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Every task builds trees over the vectors that it reads. A node holds a few split points; a row belongs to the
child whose split point is closest to it. Each split point also keeps the least and the greatest
distance from it to the rows of every child. A search looks for scores within a window, which is a ring of distances
around the anchor. From the anchor's distance to one split point and the ranges kept there, the triangle inequality tells
which children can't reach into that ring. What is left ends in leaves, where scores are exact.

The anchors are searched in blocks of bounded size, each against all rows: first for the positives, which
set the windows, then for the negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

#: Anchors that are searched at a time, about; all tasks get them.
ANCHORS_PER_BLOCK = 20_000
#: Split points of a node, rows up to which one is a leaf, and levels after which it is one in any case.
FAN_OUT, LEAF_ROWS, MAX_DEPTH = 12, 512, 6
ROWS_PER_TREE = 1 << 15
#: Windows, and rows of a large leaf, that are compared at a time.
WINDOWS_AT_A_TIME, ROWS_AT_A_TIME = 1024, 1024


def read_vectors(column: pa.Array, scale: float, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of all components, and whether each row has a vector of finite ones. Missing places up to `size` are zero."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = int(lengths.max(initial=0)) if size is None else size
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    good = column.is_valid().to_numpy(zero_copy_only=False)
    good[row[~np.isfinite(values)]] = False
    inside = (place < size) & good[row]
    out = np.zeros((len(lengths), size))
    out[row[inside], place[inside]] = np.floor(scale * values[inside])
    return out, good


@dataclass
class Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, at) -> "Rows":
        return Rows(self.ids[at], self.labels[at], self.vectors[at])

    def __len__(self) -> int:
        return len(self.ids)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class Node:
    """Split points with their children and, for each pair, the least and greatest distance; without children, a leaf."""

    def __init__(self, rows: Rows, depth: int = 0):
        self.rows, self.children = rows, []
        if len(rows) <= LEAF_ROWS or depth == MAX_DEPTH:
            return
        points = self._far_apart(rows.vectors[:: max(1, len(rows) // (8 * FAN_OUT))])
        distances = _distances(rows.vectors, points)
        closest = distances.argmin(axis=1)
        own = [np.flatnonzero(closest == i) for i in range(len(points))]
        self.own_point = np.flatnonzero([len(at) for at in own])  # of each child
        own = [own[i] for i in self.own_point]
        if len(own) < 2:  # equal vectors
            return
        self.points = points
        self.near = np.array([distances[at].min(axis=0) for at in own])
        self.far = np.array([distances[at].max(axis=0) for at in own])
        squares = (rows.vectors**2).sum(axis=1)
        self.norms = np.array([[squares[at].min(), squares[at].max()] for at in own])
        self.rows, self.children = None, [Node(rows[at], depth + 1) for at in own]

    @staticmethod
    def _far_apart(sample: np.ndarray) -> np.ndarray:
        """FAN_OUT rows of the sample, each the farthest from those before it."""
        chosen, nearest = [0], _distances(sample, sample[:1])[:, 0]
        while len(chosen) < FAN_OUT and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
        return sample[chosen]

    def reaches(self, i: int, to_points: np.ndarray, squares: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether child i may hold a row with a score in each window, by its anchor's squared length and distances to the split points."""
        least = np.maximum(to_points - self.far[i], self.near[i] - to_points).max(axis=1)
        most = (to_points + self.far[i]).min(axis=1)
        # |a - b|^2 = |a|^2 + |b|^2 - 2ab. Scores are whole numbers, so half of one covers rounding.
        inner, outer = squares + self.norms[i, 0] - 2 * (high + 0.5), squares + self.norms[i, 1] - 2 * (low - 0.5)
        return (np.maximum(least, 0) ** 2 <= outer) & (most**2 >= inner)


@dataclass
class Search:
    """Windows of scores around anchors, and the `k` best rows found in each so far: highest score first, then least id."""

    anchors: Rows
    of: np.ndarray  # each window's anchor
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def __post_init__(self):
        self.scores = np.full((len(self.of), self.k), -np.inf)
        self.ids = np.zeros((len(self.of), self.k), np.int64)

    def visit(self, node: Node, windows: np.ndarray) -> None:
        if not node.children:
            for at in range(0, len(node.rows), ROWS_AT_A_TIME):
                self._compare(node.rows[at : at + ROWS_AT_A_TIME], windows)
            return
        vectors = self.anchors.vectors[self.of[windows]]
        to_points, squares = _distances(vectors, node.points), (vectors**2).sum(axis=1)
        first = to_points[:, node.own_point].argmin(axis=1)
        for is_first in (True, False):  # what the closest child holds narrows the windows for the others
            for i, child in enumerate(node.children):
                mine = np.flatnonzero((first == i) == is_first)
                mine = mine[node.reaches(i, to_points[mine], squares[mine], self._least(windows[mine]), self.high[windows[mine]])]
                if len(mine):
                    self.visit(child, windows[mine])

    def _least(self, windows: np.ndarray) -> np.ndarray:
        """The least score that can still change the k best."""
        return np.maximum(self.low[windows], self.scores[windows, -1])

    def _compare(self, rows: Rows, windows: np.ndarray) -> None:
        anchors, which = np.unique(self.of[windows], return_inverse=True)
        scores = (self.anchors.vectors[anchors] @ rows.vectors.T)[which]
        hit = (scores >= self._least(windows)[:, None]) & (scores <= self.high[windows][:, None])
        window, row = np.nonzero(hit)
        own = self.of[windows[window]]
        wanted = ((self.anchors.labels[own] == rows.labels[row]) == self.same_label) & (self.anchors.ids[own] != rows.ids[row])
        window, row = window[wanted], row[wanted]
        if not len(window):
            return
        changed = np.unique(windows[window])
        of = np.concatenate([np.repeat(changed, self.k), windows[window]])
        found = np.concatenate([self.scores[changed].ravel(), scores[window, row]])
        ids = np.concatenate([self.ids[changed].ravel(), rows.ids[row]])
        order = np.lexsort((ids, -found, of))
        best = order[np.arange(len(of)) - np.searchsorted(of[order], of[order]) < self.k]
        self.scores[changed], self.ids[changed] = found[best].reshape(-1, self.k), ids[best].reshape(-1, self.k)


def _rows_of(batches: Iterator[pa.RecordBatch], scale: float, size: int | None = None) -> Rows:
    """The rows that have an id, a label and a finite vector."""
    table = pa.Table.from_batches(batches)
    vectors, good = read_vectors(table.column(2).combine_chunks(), scale, size)
    good &= table.column(0).is_valid().to_numpy() & table.column(1).is_valid().to_numpy()
    ids, labels = (table.column(i).fill_null(0).to_numpy().astype(np.int64)[good] for i in (0, 1))
    return Rows(ids, labels, vectors[good])


def _trees(batches: Iterator[pa.RecordBatch], scale: float, size: int) -> Iterator[Node]:
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_PER_TREE:
            yield Node(_rows_of(held, scale, size))
            held = []
    if held:
        yield Node(_rows_of(held, scale, size))


def best_in_windows(rows: DataFrame, search: Search, scale: float) -> DataFrame:
    """The k best rows of each window: window, id, score and rank, from 1. `rows` has id, label and vector."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search.__post_init__()
        for tree in _trees(batches, scale, search.anchors.vectors.shape[1]):
            for at in range(0, len(search.of), WINDOWS_AT_A_TIME):
                search.visit(tree, np.arange(at, min(at + WINDOWS_AT_A_TIME, len(search.of))))
        window, place = np.nonzero(search.scores > -np.inf)
        yield pa.record_batch([window, search.ids[window, place], search.scores[window, place].astype(np.int64)], ["window", "id", "score"])

    best = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(run, "window bigint, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                        scale: float = 256.0, n_positives: int = 5, n_negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """The hard negatives of every anchor and positive.

    Each component x of a vector counts as floor(scale * x), and the score of two rows is their inner product, exact below
    2**53. An anchor's positives are its best `n_positives` other rows of the same label. Its negatives are the best rows of other
    labels whose score is `percent` of the positive's. Of equal scores, the least key comes first. Rows without a key, a label
    or a vector of finite numbers take no part; of vectors of different lengths, the shorter counts as ending in zeros.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    folder = new_workspace(rows.sparkSession, "negatives")
    plain = rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor"))
    anchors, plain = plain.where("anchor").drop("anchor"), plain.drop("anchor")
    n_blocks = -(-anchors.count() // ANCHORS_PER_BLOCK)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    for block in range(n_blocks):
        own = _rows_of(anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow().to_batches(), scale)
        every = np.arange(len(own))
        positives = best_in_windows(plain, Search(own, every, np.full(len(own), -np.inf), np.full(len(own), np.inf), True, n_positives), scale).toArrow()
        of, ids, scores = (positives.column(c).to_numpy() for c in ("window", "id", "score"))
        low, high = -(-percent[0] * scores // 100), percent[1] * scores // 100
        found = best_in_windows(plain, Search(own, of, low.astype(float), high.astype(float), False, n_negatives), scale)
        windows = rows.sparkSession.createDataFrame(pa.table({"window": np.arange(len(of)), "anchor_id": own.ids[of], "positive_id": ids, "positive_score": scores}))
        (found.join(windows, "window").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{folder}/block={block}"))
    if not n_blocks:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.sparkSession.read.schema(schema).parquet(*(f"{folder}/block={block}" for block in range(n_blocks)))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mines hard negatives for every fiftieth embedding.

    Every seventh embedding counts with the next label, so that the classes hold some wrongly labelled rows.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)
