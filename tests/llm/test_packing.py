"""Packing, on documents made up for the test: every id comes back exactly once, next to no padding."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobtide.llm import packing

LENGTH = 64
SCHEMA = "doc_id bigint, text string, start string"


@pytest.fixture(scope="module")
def encoding():
    return packing.load_encoding()


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    found.encode_special_tokens = True  # their strings in a text are ordinary text
    return found


def test_ids_are_those_of_the_library(encoding, library):
    rng = random.Random(3)
    letters = "ab 1's\n\t\xa0\xad\x85.é漢字😀_-<|endoftext|>"
    for text in ["", " " * 3000, "x" * 3000, "<|endoftext|>", *("".join(rng.choice(letters) for _ in range(60)) for _ in range(2000))]:
        assert encoding.encode_ordinary(text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("tasks_per_merge", [2, 16])
def test_every_id_lies_in_one_piece(spark, encoding, library, monkeypatch, tasks_per_merge):
    monkeypatch.setattr(packing, "TASKS_PER_MERGE", tasks_per_merge)
    rng = random.Random(4)
    texts = [None, "", "a", "same", "same", "long " * 2000, *(" ".join(rng.choice(["river", "stone", "é漢", "."]) for _ in range(rng.randrange(90))) for _ in range(300))]
    rows = [(i if i != 4 else 3, t, "x") for i, t in enumerate(texts)]  # two rows share a key
    got = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(7), encoding, LENGTH).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for i, t, _ in rows}
    for i, own in ids.items():
        copies = 2 if i == 3 else 1
        assert all(r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes()) for r in pieces[i])
        covered = sorted(at for r in pieces[i] for at in range(r.start, r.start + r.length))
        assert covered == sorted(list(range(len(own))) * copies)
    gaps = []
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        gaps.append(LENGTH - sum(r.length for r in own))
    assert min(gaps) >= 0 and sorted(gaps)[-2] <= packing.MAX_GAP


def test_documents_go_where_they_fit_best():
    packer = packing.Packer(100, 0, n_open=2, max_gap=5)
    add = lambda size: [[len(p.ids) for p in own] for _, own in packer.add(packing.Piece(size, 0, size, np.zeros(size, np.uint32)))]
    assert [add(size) for size in (60, 70, 40, 28, 50, 45, 6)] == [[], [], [[60, 40]], [], [], [], [[70, 28]]]
    assert add(97) == [[50, 45]]  # a gap of five tokens stays
    assert [add(size) for size in (90, 4, 80)] == [[], [[6, 90, 4]], []]
    assert add(30) == [[97]] and add(75) == [[80, 20]]  # a gap of twenty takes the start of the document


def test_tables_without_documents(spark, encoding):
    assert packing.pack(spark.createDataFrame([], SCHEMA), encoding).isEmpty()
