"""Collocations against a plain count of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from jobtide.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, word string"


def plain_collocations(rows, top):
    by_lang = {}
    for _, text, lang, _ in rows:
        by_lang.setdefault(lang or "und", []).append(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    for lang, texts in by_lang.items():
        counts = Counter()
        for text in texts:
            for piece in re.split("[.,;:!?\x0a-\x0d]", text):
                words = re.findall("[^ \t]+", piece)
                counts.update(tuple(words[i : i + k]) for i in range(len(words)) for k in (1, 2, 3) if i + k <= len(words))
        n = sum(v for k, v in counts.items() if len(k) == 1)
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in found.items():
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in found.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        yield from ((lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = "Sun moon RIVER stone é É 漢字 (a) it's 42 the of a".split()
    texts = []
    for _ in range(400):
        text = [rng.choice(words) + rng.choice(["", "", "", "", ",", ".", "\n", "\x0b"]) for _ in range(rng.randrange(60))]
        texts.append(rng.choice([" ", "  ", " \t"]).join(text) + rng.choice(["", " New York City", " red  herring", " herring"]))
    texts += [None, "", " ", "...", "the of " * 4000, "x" * 50_000, "\xa0nbsp\x85 same", *["copied passage of text"] * 30]
    return [(i, t, ["en", "en", "de", None][i % 4], "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("bucket_bytes, slice_bytes, hot_share, top", [(1 << 24, 1 << 24, 0.001, 2000), (5000, 3000, 1.1, 7), (20_000, 1 << 24, 0.05, 2000)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, rows, bucket_bytes, slice_bytes, hot_share, top):
    monkeypatch.setattr(phrases, "BYTES_PER_BUCKET", bucket_bytes)
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(phrases, "HOT_SHARE", hot_share)
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", 0.5)
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, top))


def test_partitions_are_counted_and_abandoned():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 5, (3, 3000)).astype(np.uint64)
    keys[1][keys[0] == 0] = 0
    keys[2][keys[1] == 0] = 0
    counts = rng.integers(1, 4, 3000).astype(float)
    for least in (1, 60):
        for depth, (rows, found) in enumerate(phrases.frequent_prefixes(keys, counts, least), 1):
            expected = Counter()
            for row, n in zip(keys[:depth].T.tolist(), counts, strict=True):
                expected[tuple(row)] += n
            assert {tuple(k): n for k, n in zip(keys[:depth, rows].T.tolist(), found, strict=True)} == {k: n for k, n in expected.items() if n >= least and 0 not in k}


def test_scores_pass_64_bits(spark):
    row = spark.sql("select 3000000000000 a, 3000000000001 l, 3000000000007 r")
    assert row.select(phrases._score("a", row.l, row.r)).first()[0] == 10**6 * 3000000000000**2 // (3000000000001 * 3000000000007)


def test_tables_without_phrases(spark):
    for given in ([], [(1, None, None, None)]):
        assert phrases.collocations(spark.createDataFrame(given, SCHEMA)).isEmpty()
