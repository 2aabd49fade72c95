"""SentencePiece encoding and decoding by a batched Viterbi search.

A column's texts are cut into words, and each distinct word is segmented once for as long as a
task remembers it. Words of
equal length advance together: at every length, hashes of all their substrings are looked up among
the sorted hashes of the vocabulary's pieces, and for every position the best-scoring way to reach
it is kept with a pointer back. Characters without a piece are spelt in byte pieces, so decoding
gives back the text exactly; each batch is decoded and compared before it is returned.

For a unigram model the ids are those of the best path. A BPE model defines its ids by merging
instead. There the same search runs under a constraint: a piece may follow another only if merging
would leave the two apart. Exactly one path obeys it, the one that merging builds.
"""

import contextlib
import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as models

from jobtide.llm.buffers import slices, utf8
from jobtide.llm.words import powers
from jobtide.udf import ship_by_value

MODEL_FILE = "piece_bpe_32k.model"
#: Multipliers of the substring hash; the second serves if two different words should ever collide.
HASH_STEPS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: What an unknown character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words longer than this are padded to a multiple of it, so that they too advance in groups.
PAD = 16
#: Bytes of words that advance together at most.
GROUP_BYTES = 1 << 20
#: Bytes of text whose words are looked up at a time, and the different words that a task remembers.
SLICE_BYTES, KNOWN_WORDS = 1 << 21, 300_000
#: Ids that are turned into text at a time.
SLICE_IDS = 1 << 20


@dataclass
class Vocabulary:
    """pieces[i] is the text of id i, with a plain space for the space mark; None if it never stands for text."""

    pieces: list[bytes | None]
    scores: np.ndarray
    byte_ids: np.ndarray
    dummy_prefix: bool
    merged: bool

    @classmethod
    def load(cls, model: bytes) -> "Vocabulary":
        proto = models.ModelProto()
        proto.ParseFromString(model)
        kinds = models.ModelProto.SentencePiece
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep texts as they are can be decoded exactly")
        pieces, byte_ids = [], np.full(256, -1, np.int32)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                byte_ids[int(p.piece[1:-1], 16)] = i
            pieces.append(p.piece.replace("▁", " ").encode() if p.type in (kinds.NORMAL, kinds.USER_DEFINED) else None)
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces, so some texts can't be encoded")
        scores = np.array([p.score for p in proto.pieces], np.float32)
        merged = proto.trainer_spec.model_type == models.TrainerSpec.BPE
        return cls(pieces, scores, byte_ids, proto.normalizer_spec.add_dummy_prefix, merged)


class Merges:
    """What a BPE model merges: the neighbours with the highest-scoring joint piece first, the leftmost of equals."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = {p.decode(): i for i, p in enumerate(vocabulary.pieces) if p}
        self.scores, self.byte_ids = vocabulary.scores, vocabulary.byte_ids
        ranks = np.unique(-self.scores, return_inverse=True)[1]
        n = len(self.scores)
        self.time = np.full(n, -1)  # when a piece is made; -1 for characters, which are there from the start
        self.halves = np.full((2, n), -1)
        self.unmade, joints = set(), {}
        for text, i in self.ids.items():
            if len(text) > 1:
                self.time[i] = ranks[i]
                made, last = self.merge(text)
                if made != [text]:
                    self.unmade.add(i)
                else:
                    self.halves[:, i] = [self.ids.get(t, 0) for t in last]
                for k in range(1, len(text)):
                    if text[:k] in self.ids and text[k:] in self.ids:
                        joints[self.ids[text[:k]] * n + self.ids[text[k:]]] = ranks[i]
        self.joints = np.array(sorted(joints), np.int64)
        self.joint_times = np.array([joints[k] for k in self.joints.tolist()])

    def merge(self, text: str) -> tuple[list[str], tuple[str, ...]]:
        """The pieces and unknown characters that merging makes of a text, and the last two pieces merged.

        A heap holds the joint pieces of all neighbours. Those of a part that has been merged since are skipped.
        """
        ends, starts = list(range(1, len(text) + 1)), list(range(len(text)))  # of the part that starts, or ends, at a character
        last: tuple[str, ...] = ()
        heap: list[tuple[float, int, int, int]] = []

        def offer(start: int, middle: int) -> None:
            if start >= 0 and middle < len(text) and (i := self.ids.get(text[start : ends[middle]])) is not None:
                heapq.heappush(heap, (-self.scores[i], start, middle, ends[middle]))

        for at in range(1, len(text)):
            offer(at - 1, at)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            last = text[start:middle], text[middle:end]
            ends[start], ends[middle], starts[end - 1] = end, 0, start
            offer(start, end)
            if start:
                offer(starts[start - 1], start)
        parts, at = [], 0
        while at < len(text):
            parts.append(text[at : ends[at]])
            at = ends[at]
        return parts, last

    def ids_of(self, text: str) -> list[int]:
        parts = self.merge(text)[0]
        return [i for p in parts for i in ([self.ids[p]] if p in self.ids else self.byte_ids[list(p.encode())].tolist())]

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of pieces apart.

        Merges are undone from the latest back. While two parts touch at the border, they would be
        joined if their joint piece comes before the merge that next changed either of them.
        """
        out, at = np.ones(len(left), bool), np.arange(len(left))
        until = np.full(len(left), np.iinfo(np.int64).max)
        while len(at):
            keys = left * len(self.scores) + right
            place = np.minimum(np.searchsorted(self.joints, keys), len(self.joints) - 1)
            joined = (self.joints[place] == keys) & (self.joint_times[place] < until)
            out[at[joined]] = False
            a, b = self.time[left], self.time[right]
            on = ~joined & ((a >= 0) | (b >= 0))
            at, left, right, a, b = at[on], left[on], right[on], a[on], b[on]
            undo = a > b  # of equal merges, the left one came first
            until = np.where(undo, a, b + 1)
            left, right = np.where(undo, self.halves[1][left], left), np.where(undo, right, self.halves[0][right])
        return out


class Collision(Exception):
    """Two different words had the same hash."""


class Known:
    """Segmented words by their sorted keys: the ids of word i are the counts[i] from begins[i] on."""

    def __init__(self, step: int = HASH_STEPS[0]):
        self.step = step
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        begins = np.cumsum(counts) - counts + len(self.ids)
        self.keys, self.ids = np.concatenate([self.keys, keys]), np.concatenate([self.ids, ids])
        order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[order]
        self.begins, self.counts = np.concatenate([self.begins, begins])[order], np.concatenate([self.counts, counts])[order]


class Codec:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = v = vocabulary
        by_byte = {int(i): bytes([b]) for b, i in enumerate(v.byte_ids)}
        texts = [by_byte.get(i, p or b"") for i, p in enumerate(v.pieces)]
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.merges = Merges(v) if v.merged else None
        known = [i for i, p in enumerate(v.pieces) if p and not (v.merged and i in self.merges.unmade)]
        self.scores = np.zeros(len(v.pieces), np.float32) if v.merged else v.scores
        # A byte that only ever stands alone ends a word, as a space begins one.
        inner = np.unique(np.frombuffer(b"".join(p for p in v.pieces if p and len(p) > 1), np.uint8))
        self.alone = ~np.isin(np.arange(256), inner) & (np.arange(256) < 128)
        if any(b" " in p.lstrip(b" ") for p in v.pieces if p):
            raise ValueError("pieces that run on after a space aren't supported")
        unknown = min((self.scores[i] for i in known), default=0) - UNKNOWN_PENALTY
        # Spelling a character costs its first byte only; no piece starts within a character.
        self.byte_scores = np.where(np.arange(256) & 0xC0 == 0x80, 0, unknown).astype(np.float32)
        self.tables = {}
        for step in HASH_STEPS:
            for size in sorted({len(v.pieces[i]) for i in known}):
                ids = np.array([i for i in known if len(v.pieces[i]) == size], np.int32)
                keys = _hash(np.array([list(v.pieces[i]) for i in ids], np.uint8), size, step)[:, 0]
                order = np.argsort(keys)
                first = np.zeros(1 << 16, bool)
                first[keys >> np.uint64(48)] = True
                self.tables[step, size] = keys[order], ids[order], first
        self.lengths = sorted({size for _, size in self.tables})
        self.known = Known()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the n + 1 offsets of the texts' ids."""
        parts = [self._encode_part(part) for part in slices(texts)]
        sizes = np.concatenate([[0], *(np.diff(places) for _, places in parts)])
        return np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)]), np.cumsum(sizes)

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(texts)
        if self.vocabulary.dummy_prefix:
            filled = np.flatnonzero(np.diff(offsets))
            data = np.insert(data, offsets[filled], 0x20)
            offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        for step in HASH_STEPS:
            if step != self.known.step:  # its words are known by other keys
                self.known = Known(step)
            with contextlib.suppress(Collision):
                return self._encode(data, offsets, step)
        raise RuntimeError("encoding this batch doesn't give back its texts")

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.text[_ranges(self.starts[ids], self.sizes[ids])]

    def _encode(self, data: np.ndarray, offsets: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        space, alone = data == 0x20, self.alone[data]
        begins = space | alone
        begins[1:] &= ~space[:-1] | alone[1:]
        begins[1:] |= alone[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.append(np.flatnonzero(begins), len(data))
        n, first, parts, counts = len(starts) - 1, 0, [], np.zeros(len(starts), np.int64)
        while first < n:
            last = min(n, max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES))))
            ids, counts[first + 1 : last + 1] = self._look_up(data[starts[first] : starts[last]], starts[first : last + 1] - starts[first], step)
            parts.append(ids)
            first = last
        return np.concatenate(parts), np.cumsum(counts)[np.searchsorted(starts, offsets)]

    def _look_up(self, data: np.ndarray, places: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words between `places`, and how many each word has."""
        starts, sizes = places[:-1], np.diff(places)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(step, len(data)), out=sums[1:])
        keys = (sums[places[1:]] - sums[starts]) * powers(pow(step, -1, 1 << 64), len(data))[starts]
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        new = np.flatnonzero(~self.known.holds(keys))
        if len(new):
            self.known.add(keys[new], *self._segment(data, starts[first[new]], sizes[first[new]], step))
        at = np.searchsorted(self.known.keys, keys)[which]
        counts = self.known.counts[at]
        ids = self.known.ids[_ranges(self.known.begins[at], counts)]
        if not np.array_equal(self.bytes_of(ids), data):
            raise Collision
        if len(self.known.keys) > KNOWN_WORDS:
            self.known = Known(step)
        return ids, counts

    def _segment(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word, one after the other, and their numbers."""
        padded = np.where(sizes <= PAD, sizes, -(-sizes // PAD) * PAD)
        # Runs of spaces have pieces of equal score, whose order the times of merging don't tell.
        spaces = (sizes > 1) & (data[starts] == 0x20) & (data[np.minimum(starts + 1, len(data) - 1)] == 0x20) & (self.merges is not None)
        order, runs = np.argsort(padded, kind="stable"), np.flatnonzero(spaces)
        order = order[~spaces[order]]
        lengths = padded[order]
        counts, parts, at = np.zeros(len(sizes), np.int64), [np.zeros(0, np.int32)], 0
        while at < len(order):
            length = int(lengths[at])
            end = min(int(np.searchsorted(lengths, length, side="right")), at + max(1, GROUP_BYTES // length))
            own = order[at:end]
            within = np.arange(length)
            words = data[np.minimum(starts[own][:, None] + within, len(data) - 1)]
            words[within >= sizes[own][:, None]] = 0
            ids, counts[own] = self._advance(words, sizes[own], step)
            parts.append(ids)
            at = end
        for i in runs.tolist():
            parts.append(np.array(self.merges.ids_of(data[starts[i] : starts[i] + sizes[i]].tobytes().decode(errors="replace")), np.int32))
            counts[i] = len(parts[-1])
        order = np.concatenate([order, runs])
        ids, own_counts = np.concatenate(parts), counts[order]
        begin = np.empty(len(sizes), np.int64)
        begin[order] = np.cumsum(own_counts) - own_counts
        return ids[_ranges(begin, counts)], counts

    def _advance(self, words: np.ndarray, sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        n, length = words.shape
        found = {}
        for size in self.lengths:
            if size > length:
                break
            keys, ids, first = self.tables[step, size]
            hashes = _hash(words, size, step)
            word, start = np.nonzero(first[hashes >> np.uint64(48)])
            hashes = hashes[word, start]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[at] == hashes
            if hit.any():
                piece = np.full((length - size + 1, n), -1, np.int32)
                piece[start[hit], word[hit]] = ids[at[hit]]
                found[size] = piece
        best = np.zeros((length + 1, n), np.float32)
        back = np.zeros((length + 1, n), np.int32)
        for end in range(1, length + 1):
            if self.merges:
                back[end] = self._only_piece(words, found, back, end)
                continue
            byte = words[:, end - 1]
            score, piece = best[end - 1] + self.byte_scores[byte], self.vocabulary.byte_ids[byte]
            for size, pieces in found.items():  # of equal scores, the longest last piece wins
                if size <= end:
                    own = pieces[end - size]
                    reached = np.where(own >= 0, best[end - size] + self.scores[own], -np.inf).astype(np.float32)
                    better = reached >= score
                    score, piece = np.where(better, reached, score), np.where(better, own, piece)
            best[end], back[end] = score, piece
        path, at, rows = [], sizes.copy(), np.arange(n)
        while (at > 0).any():
            ids = np.where(at > 0, back[at, rows], -1)
            path.append(ids)
            at = at - np.where(at > 0, self.sizes[ids], 0)
        path = np.array(path[::-1], np.int32).reshape(-1, n).T
        return path[path >= 0], (path >= 0).sum(axis=1)

    def _only_piece(self, words: np.ndarray, found: dict[int, np.ndarray], back: np.ndarray, end: int) -> np.ndarray:
        """The one piece per word that ends at `end` and stays apart from the piece before it."""
        chosen, open_ = self.vocabulary.byte_ids[words[:, end - 1]], np.ones(len(words), bool)
        for size in reversed(found):  # mostly the longest, so few are left to try after it
            if size <= end:
                own = found[size][end - size]
                at = np.flatnonzero((own >= 0) & open_)
                if size < end and len(at):
                    at = at[self.merges.apart(back[end - size][at], own[at])]
                chosen[at], open_[at] = own[at], False
        return chosen

    def decode(self, ids: np.ndarray, places: np.ndarray) -> list[str]:
        """The texts of ids[places[i]:places[i + 1]]."""
        parts = [self.bytes_of(ids[at : at + SLICE_IDS]).tobytes() for at in range(0, len(ids), SLICE_IDS)]
        data, ends = b"".join(parts), np.concatenate([[0], np.cumsum(self.sizes[ids])])[places]
        texts = [data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return [t.removeprefix(" ") for t in texts] if self.vocabulary.dummy_prefix else texts


def _hash(words: np.ndarray, size: int, step: int) -> np.ndarray:
    """A hash of every substring of `size` bytes of each row."""
    n = words.shape[1] - size + 1
    out = np.zeros((len(words), n), np.uint64)
    for k in range(size):
        out = out * np.uint64(step) + words[:, k : k + n] + np.uint64(1)
    return out * np.uint64(0xBF58476D1CE4E5B9) ^ out >> np.uint64(31)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, by default the MODEL_FILE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def load_codec(path: str | None = None) -> Codec:
    return Codec(Vocabulary.load(read_model(path)))


def encode(text: Column, codec: Codec) -> Column:
    """The ids of each whole text; null for null, no ids for an empty text."""
    ship_by_value()

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        ids, places = codec.encode(texts)
        return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids, pa.int32()), mask=texts.is_null())

    return of(text)


def decode(ids: Column, codec: Codec) -> Column:
    """The text of each array of ids; null for null."""
    ship_by_value()

    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        sizes = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        texts = codec.decode(rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]))
        return pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False))

    return of(ids)


def round_trip(text: Column, codec: Codec) -> Column:
    """A struct of each text's ids and `exact`, whether decoding them gives the text back."""
    ship_by_value()

    @F.arrow_udf("struct<ids: array<int>, exact: boolean>")
    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            ids, places = codec.encode(part)
            exact = [a == (b or "") for a, b in zip(codec.decode(ids, places), part.to_pylist(), strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids, pa.int32()), mask=part.is_null())
            parts.append(pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("exact", pa.bool_())]))

    return of(text)


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again: doc_id, ids, n_ids, and whether the text came back."""
    codec = load_codec(model_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", round_trip(F.col("text"), codec).alias("trip"))
    return docs.select("doc_id", "trip.ids", F.size("trip.ids").alias("n_ids"), "trip.exact")


def add_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's ids."""
    return docs.withColumn("ids", encode(F.col("text"), load_codec()))
