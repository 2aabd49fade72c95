"""Packing of documents into training sequences of one length, with hardly any padding.

Every task keeps a few sequences open. A document goes, whole, into the open sequence that it fills
best. Where none has room for it, the fullest is closed: a gap of a few tokens is left to padding, a
larger one takes the start of the document, whose rest is placed anew. What is still open when a
task ends is merged with that of other tasks, some tasks at a time, until one sequence is left
that isn't full. So memory and the work of every task are bounded, however many documents there are.
"""

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
#: Sequences that a task keeps open, and the gap in tokens up to which one is closed without filling it.
OPEN_SEQUENCES, MAX_GAP = 16, 16
#: Tasks whose open sequences are merged by one task.
TASKS_PER_MERGE = 16
ROWS_PER_BATCH = 10_000

#: How byte-level tokenizer files split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file, by default TOKENIZER_FILE in the folder that TOKENIZER_DIR names.

    It gives the ids of the tokenizers library several times faster. Special tokens in a text are ordinary text.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    # The file writes bytes that can't be printed as the characters from 256 on.
    printed = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@dataclass(slots=True)
class Piece:
    """Consecutive ids of a document that has `total` of them, from the id at `start` on."""

    key: object
    start: int
    total: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        return (Piece(self.key, self.start, self.total, self.ids[:size]),
                Piece(self.key, self.start + size, self.total, self.ids[size:]))


class Packer:
    """The open sequences of one task. Sequences are numbered from `first` on."""

    def __init__(self, length: int, first: int, n_open: int = OPEN_SEQUENCES, max_gap: int = MAX_GAP):
        self.length, self.next, self.n_open, self.max_gap = length, first, n_open, max_gap
        self.room: list[tuple[int, int]] = []  # free tokens and number of every open sequence, the fullest first
        self.pieces: dict[int, list[Piece]] = {}

    def _number(self) -> int:
        self.next += 1
        return self.next - 1

    def add(self, piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        """Places a piece; gives the sequences that are closed by it."""
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            yield self._number(), [full]
        size = len(piece.ids)
        if not size:
            return
        at = bisect_left(self.room, (size, -1))
        if at == len(self.room) == self.n_open:
            gap, fullest = self.room.pop(0)
            if gap > self.max_gap:
                start, piece = piece.cut(gap)
                self.pieces[fullest].append(start)
            yield fullest, self.pieces.pop(fullest)
            yield from self.add(piece)
            return
        gap, number = self.room.pop(at) if at < len(self.room) else (self.length, self._number())
        self.pieces.setdefault(number, []).append(piece)
        if gap > size:
            insort(self.room, (gap - size, number))
        else:
            yield number, self.pieces.pop(number)


def _packed(schema: pa.Schema, pieces: Iterator[Piece], packer: Packer, keep_open: bool) -> Iterator[pa.RecordBatch]:
    """The rows of all pieces. With `keep_open`, those of sequences still open at the end keep their ids and name the task."""
    task = TaskContext.get().partitionId()
    rows: list[tuple] = []

    def add(number: int, own: list[Piece], is_open: bool) -> None:
        offset = 0
        for p in own:
            data = p.ids.astype("<u4").tobytes()
            rows.append((p.key, p.start, len(p.ids), zlib.crc32(data), p.total, number, offset, *((task, data) if is_open else (None, None))))
            offset += len(p.ids)

    def batch() -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for piece in pieces:
        for number, own in packer.add(piece):
            add(number, own, False)
        if len(rows) >= ROWS_PER_BATCH:
            yield batch()
    for number, own in packer.pieces.items():
        add(number, own, keep_open)
    if rows:
        yield batch()


def pack(docs: DataFrame, encoding: tiktoken.Encoding, length: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all documents, each followed by END_ID, into sequences of `length` tokens.

    Returns a row per piece of a document: its key, start (the document's ids before it), length,
    ids_crc32, doc_tokens, sequence_id and offset, its place there. A null text counts as an empty
    one; rows that share a key are documents of their own. Sequences are full but for MAX_GAP tokens
    at most, and for one sequence of the whole table.
    """
    ship_by_value()
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "packing")
    longs = [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "_task")]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *longs, T.StructField("_ids", T.BinaryType())])
    # The types in which Spark hands over the same columns, whatever type the key has.
    arrow = lambda batch: pa.schema([pa.field(key, batch.schema.field(0).type), *(pa.field(f.name, pa.int64()) for f in longs), pa.field("_ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch], pieces_of, level: int, **limits) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            pieces = (p for batch in [[first], batches] for b in batch for p in pieces_of(b))
            packer = Packer(length, (level << 56) + (TaskContext.get().partitionId() << 32), **limits)
            yield from _packed(arrow(first), pieces, packer, not limits)

    def documents(batch: pa.RecordBatch) -> Iterator[Piece]:
        for own, value in zip(batch.column(0), batch.column(1), strict=True):
            ids = np.array([*encoding.encode_ordinary(value.as_py() or ""), END_ID], np.uint32)
            yield Piece(own.as_py(), 0, len(ids), ids)

    def leftovers(batch: pa.RecordBatch) -> Iterator[Piece]:
        for own, start, total, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield Piece(own, start, total, np.frombuffer(data, "<u4"))

    docs.select(key, text).mapInArrow(lambda batches: run(batches, documents, 0), schema).write.parquet(f"{folder}/0")
    level, closed = 0, []
    while True:
        packed = spark.read.schema(schema).parquet(f"{folder}/{level}")
        closed.append(packed.where("_task is null"))
        left = packed.where("_task is not null")
        n_merges = -(-left.select("_task").distinct().count() // TASKS_PER_MERGE)
        if not n_merges:
            break
        level += 1
        # The last merge cuts its pieces to fill every sequence but one.
        limits = {"n_open": 1, "max_gap": 0} if n_merges == 1 else {}
        (left.select(key, "start", "doc_tokens", "_ids", "_task").repartition(n_merges, F.col("_task") % n_merges)
         .sortWithinPartitions("_task").drop("_task")
         .mapInArrow(lambda batches, level=level, limits=limits: run(batches, leftovers, level, **limits), schema)
         .write.parquet(f"{folder}/{level}"))
    out = closed[0]
    for more in closed[1:]:
        out = out.unionAll(more)
    return out.drop("_task", "_ids")


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Packs all documents into sequences of SEQUENCE_TOKENS tokens; see pack for the columns."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), load_encoding(tokenizer_path))
