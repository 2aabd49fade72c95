"""Operators on documents, each against a plain Python version on documents made up for the test."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from jobtide.llm import components, decontaminate, language, lines, pieces, search, sharding, simhash
from jobtide.llm.words import WordColumn

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "sun moon river stone cloud green blue walk talk über niño 漢字 a it 42".split()
ODD_TEXTS = [None, "", " \n\t ", "!?", "word", "Word word WORD", "x" * 70, "é" * 40, "a  b\r\n\nc ", "long " * 30_000, "same text", "same text"]


def random_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en", f"site{i % 12}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).coalesce(2)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [*ODD_TEXTS, *(random_text(rng, rng.randrange(1, 60)) for _ in range(60))]


def write(frame, folder, name):
    frame.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


# Contamination

def plain_contamination(texts, items):
    words = lambda t: re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower())
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    for text in texts:
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        yield len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_contamination_equals_plain_search(spark, texts):
    rng = random.Random(6)
    passage = random_text(rng, 30)
    items = [(1, passage), (2, passage), (3, "river Über stone!"), (4, None), (5, "..."), (6, random_text(rng, 13))]
    texts = [t for t in texts if len(t or "") < 10_000] + [passage.upper(), f"so {passage[20:]} end", "(river) Über: STONE", random_text(rng, 900) + " river Über stone", passage]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = list(plain_contamination(texts, items))
    assert sum(w[3] for w in want) >= 3 and any(w[1] and not w[3] for w in want)
    for size in (10**6, 40):  # one pass, then many
        found = decontaminate.find_contamination(documents(spark, texts), benchmark, characters_per_scan=size).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in found] == want
    none = decontaminate.find_contamination(documents(spark, texts), benchmark.limit(0))
    assert none.where("contaminated or n_hit > 0").isEmpty()


def test_rows_with_equal_or_no_keys_keep_their_own_hits(spark):
    docs = documents(spark, ["river stone", "moon cloud", "clean", "river stone moon cloud"]).selectExpr("if(doc_id < 2, 7, null) as doc_id", "text")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(["river stone", "moon cloud", "blue walk", "green talk"])], "item_id bigint, text string")
    for size in (10**6, 5):  # one pass, then many
        found = decontaminate.find_contamination(docs, benchmark, characters_per_scan=size).collect()
        assert sorted((r.text, r.n_hit, r["items"]) for r in found) == [
            ("clean", 0, []), ("moon cloud", 2, ["1"]), ("river stone", 2, ["0"]), ("river stone moon cloud", 4, ["0", "1"])]


def test_spans_are_cut_out(spark):
    docs = documents(spark, ["One, two (river über stone) three. ", "nothing here"])
    found = decontaminate.find_contamination(docs, spark.createDataFrame([(1, "river über stone")], "item_id bigint, text string"))
    cut = found.select(decontaminate.remove_spans(found.text, found.spans).alias("t"), "spans").collect()
    assert [r.t for r in cut] == ["One, two) three. ", "nothing here"]
    assert cut[0].spans[0].asDict() == {"start": 2, "stop": 5}


def test_contamination_query_and_stage(spark, scratch):
    write(documents(spark, ["river über stone", None, "clean"]), scratch, "documents")
    write(spark.createDataFrame([(7, "river über stone"), (10, "über")], "item_id bigint, text string"), scratch, "benchmark")
    rows = {r.doc_id: r for r in decontaminate.contaminated_documents(spark, scratch).collect()}
    assert (rows[0].n_items, rows[0].items_sha256) == (2, hashlib.sha256(b"10,7").hexdigest())
    assert (rows[1].n_words, rows[1].items_sha256) == (0, hashlib.sha256(b"").hexdigest())
    docs = spark.read.parquet(f"{scratch}/documents.parquet").selectExpr("*", "'mine' as n_hit")
    kept = decontaminate.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted((r.doc_id, r.n_hit) for r in kept.collect()) == [(1, "mine"), (2, "mine")]


# Near-duplicates

def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    links = {i: [j for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 3] for i in range(len(prints))}
    first = {}
    for i in range(len(prints)):
        stack = [i] if i not in first else []
        while stack:
            j = stack.pop()
            if j not in first:
                first[j] = i
                stack.extend(links[j])
    return [first[i] for i in range(len(prints))]


def test_fingerprints_equal_plain_ones(texts):
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]
    assert simhash.fingerprints(pa.array([], pa.string())).tolist() == []


def test_groups_equal_plain_links(spark, texts):
    rng = random.Random(8)
    base = random_text(rng, 300).split()
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base)) for k in range(0, 300, 12)]
    texts = texts + near
    got = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == plain_components(prints)
    kept = simhash.keep_one_of_each(spark, documents(spark, texts), "").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(plain_components(prints)))


def test_near_fingerprints_finds_every_pair(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 12, dtype=np.int64)
    flips = [sum(1 << int(b) for b in rng.choice(64, d, replace=False)) for d in (0, 1, 2, 3, 4, 5) for _ in range(40)]
    values = sorted({int(np.uint64(int(base[i % 12]) ^ f).astype(np.int64)) for i, f in enumerate(flips)})
    want = sorted((a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    assert sorted(map(tuple, simhash.near_fingerprints(frame).collect())) == want and want
    with pytest.raises(ValueError):
        simhash.near_fingerprints(frame, max_distance=4)


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(60), 60)
    links = spark.createDataFrame([*zip(order[:-1], order[1:], strict=True), (100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in components.components(spark, links).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}
    assert components.components(spark, links.limit(0)).isEmpty()


# Boilerplate lines

def test_boilerplate_stays_in_one_document(spark):
    menu, near = "Home | About", "Nine sites"
    texts = [f"own {i}\n {menu}\n\n{near if i < 9 else 'x'}" for i in range(12)] + [menu, None, ""]
    docs = documents(spark, texts).selectExpr("*", "'mine' as n_removed", "1 as key")
    got = {r.doc_id: (r.text, r.n_chars, r.n_removed, r.key) for r in lines.drop_boilerplate(spark, docs, "").collect()}
    assert got[0][0] == texts[0]
    assert all(got[i][0] == texts[i].replace(f" {menu}\n", "") for i in range(1, 12))
    assert [got[i][:2] for i in (12, 13, 14)] == [("", 0), (None, 0), ("", 0)]
    assert all(n == len(t or "") and kept == ("mine", 1) for t, n, *kept in ((*v[:2], *[v[2:]]) for v in got.values()) for kept in kept)
    assert lines.remove_boilerplate(docs.limit(0)).isEmpty()


def test_long_lines_need_few_sites(spark):
    passage, short = " ".join(f"word{i}" for i in range(51)), " ".join(f"word{i}" for i in range(50))
    # Most copies of the passage stand on one site.
    sites = ["hot"] * 7 + ["other"]
    rows = [(i, f"own {i}\n{passage}\n{short}\nalone {passage if site == 'hot' else ''}", "en", site, 1) for i, site in enumerate(sites)]
    got = {r.doc_id: r.text for r in lines.remove_boilerplate(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got == {i: text if i == 0 else text.replace(f"\n{passage}\n", "\n") for i, text, *_ in rows}


def plain_boilerplate(rows, min_sites, min_sites_long):
    sites, first = {}, {}
    for i, text, _, site, _ in rows:
        for line in {x.strip() for x in (text or "").split("\n")} - {""}:
            sites.setdefault(line, set()).add(site)
            first[line] = min(i, first.get(line, i))
    for i, text, *_ in rows:
        keep = lambda line: line == "" or i == first[line] or len(sites[line] - {None}) < (min_sites_long if len(line.split()) > 50 else min_sites)
        yield i, None if text is None else "\n".join(x for x in text.split("\n") if keep(x.strip()))


def test_boilerplate_of_random_lines(spark):
    rng = random.Random(11)
    known = [random_text(rng, rng.choice([1, 3, 60])) for _ in range(40)] + ["", "  "]
    rows = [(i, "\n".join(rng.choice(known) + rng.choice(["", " ", "\t"]) for _ in range(rng.randrange(9))), "en", rng.choice([None, *"abcdefgh"]), 1) for i in range(150)]
    rows += [(7, "own line\n" + known[0], "en", "z", 1), (8, None, "en", "a", 0)]  # two rows share a key
    got = lines.remove_boilerplate(spark.createDataFrame(rows, DOCUMENT), min_sites=6, min_sites_long=2)
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == sorted((i, t or "") for i, t in plain_boilerplate(rows, 6, 2))


# Language

def test_language_of_held_out_texts(spark, scratch):
    words = {"en": "the of and river that with stone for light", "es": "el de y río que con piedra para luz", "de": "der von und fluss dass mit stein für licht"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(words[lang].split()) for _ in range(rng.randrange(3, 400))), lang, "s", 1) for i, lang in enumerate(rng.choices(list(words), k=700))]
    rows += [(1000, None, "en", "s", 0), (1001, "", None, "s", 0), (1002, "123 !", "en", "s", 0), (1003, "the river", None, "s", 0)]
    write(spark.createDataFrame(rows, DOCUMENT), scratch, "documents")
    got = {r.doc_id: r for r in language.document_languages(spark, scratch).collect()}
    held = [r for r in rows[:700] if got[r[0]].held_out]
    assert 100 < len(held) < 250 and np.mean([got[r[0]].lang_pred == r[2] for r in held]) > 0.97
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and got[1003].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())
    docs = spark.read.parquet(f"{scratch}/documents.parquet").selectExpr("*", "'mine' as lang_pred")
    kept = language.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and kept.where("doc_id >= 1000").count() == 1 and kept.count() == 701


def test_language_without_labels(spark):
    docs = documents(spark, ["some text", None])
    net = language.fit(docs.where("false"))
    assert [r.lang_pred for r in language.identify_language(docs, net).collect()] == ["und", "und"]


def test_documents_stay_where_no_language_is_known(spark):
    docs = documents(spark, ["some text", None, "", "123 !", "漢字", *["more text"] * 9]).withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, *range(4, 14)]


# Token ids

@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def check_ids(model, texts):
    codec = pieces.Codec(pieces.Vocabulary.load(model))
    ids, places = codec.encode(pa.array(texts))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert codec.decode(ids, places) == texts
    return codec, library, [ids[a:b].tolist() for a, b in zip(places[:-1], places[1:], strict=True)]


def test_bpe_ids_equal_the_library(model, texts):
    texts = [t for t in texts if t is not None] + ["  two  spaces" + " " * 37, "aaaaaaa ....... 1000000", "\x00\x7f 😀👍🏽", "def f(x):\n\treturn x"]
    _, library, ids = check_ids(model, texts)
    assert ids == library.encode(texts)


def test_long_runs_of_spaces_are_merged_quickly(model):
    texts = [" " * 100_000, " " * 50_001 + "end", "a" + " " * 17 + "b"]
    began = time.process_time()
    codec, library, ids = check_ids(model, texts)
    assert ids == library.encode(texts)
    assert time.process_time() - began < 20  # most of it to load the model; trying every pair anew takes hours


def test_unigram_paths_are_as_good_as_the_library(model, texts):
    proto = pieces.models.ModelProto()
    proto.ParseFromString(model)
    proto.trainer_spec.model_type = pieces.models.TrainerSpec.UNIGRAM
    for i, piece in enumerate(proto.pieces):
        piece.score = -float(np.log(i + 2))
    texts = [t for t in texts if t is not None and len(t) < 1000]
    _, library, ids = check_ids(proto.SerializeToString(), texts)
    total = lambda own: sum(library.get_score(i) for i in own)
    for mine, theirs in zip(ids, library.encode(texts), strict=True):  # ties may fall either way
        assert total(mine) == pytest.approx(total(theirs), rel=1e-5)


def test_encoding_query(spark, scratch, texts):
    write(documents(spark, texts), scratch, "documents")
    got = {r.doc_id: r for r in pieces.encoded_documents(spark, scratch, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)).collect()}
    assert all(r.exact for r in got.values())
    assert got[0].ids is None and got[1].ids == []


# Sharding

def test_sizes_and_checksums_are_those_of_the_bytes(spark, scratch, texts):
    write(documents(spark, texts), scratch, "documents")
    got = {r.doc_id: (r.size, r.text_crc32) for r in sharding.shard_documents(spark, scratch).collect()}
    assert got == {i: (len(data) + 1, zlib.crc32(data)) for i, t in enumerate(texts) for data in [(t or "").encode()]}


def test_a_new_shard_takes_rows_only_into_itself(spark, scratch, texts, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 500)
    write(documents(spark, texts).crossJoin(spark.range(40).withColumnRenamed("id", "n")).selectExpr("doc_id * 40 + n as doc_id", "text"), scratch, "documents")
    rows = sharding.shard_documents(spark, scratch).collect()
    assert {r.grown_shard for r in rows if r.shard != r.grown_shard} == {16}
    assert 0.03 < np.mean([r.shard != r.grown_shard for r in rows]) < 0.1
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 0.6 < len(slots) * 16 / len(rows) < 1.4
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id < 80} == {(1, 0)}


def test_weights_share_out_the_keys(spark):
    rows = spark.range(20_000).select(sharding.shard_of("id", [1, 0, 3]).alias("shard")).groupBy("shard").count().collect()
    counts = {r.shard: r["count"] for r in rows}
    assert set(counts) == {0, 2} and 2.7 < counts[2] / counts[0] < 3.3


def test_the_folded_network_equals_the_plain_one():
    rng = np.random.default_rng(5)
    n = language.FILTERS * len(language.WIDTHS)
    filters = [rng.normal(size=(w, 256, language.FILTERS)).astype(np.float32) for w in language.WIDTHS]
    net = language.Network(["a", "b", "c"], filters, *(rng.normal(size=shape).astype(np.float32) for shape in (n, (n, 3), 3)))
    windows = rng.integers(0, 256, (9, language.WINDOW)).astype(np.uint8)
    windows[3:6, 20:] = 0
    pooled = []
    for own in filters:  # the greatest response of every filter, place by place
        places = range(language.WINDOW - len(own) + 1)
        pooled.append(np.max([sum(own[j][windows[:, at + j]] for j in range(len(own))) for at in places], axis=0))
    x = (np.concatenate(pooled, axis=1) + net.bias) @ net.dense + net.dense_bias
    expected = np.exp(x) / np.exp(x).sum(axis=1, keepdims=True)
    assert language.Folded(net).probabilities(windows) == pytest.approx(expected, abs=1e-3)


# Search

def test_search_equals_plain_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 30)
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 4)
    docs = documents(spark, texts).select("doc_id", "text")
    queries = docs.where("doc_id % 5 = 0").withColumnRenamed("doc_id", "query_id")
    own = []
    for t in texts:
        column = WordColumn(pa.array([t], pa.string()))
        own.append([column.words(i, i + 1) for i in range(len(column.starts))])
    mean, n = np.mean([len(w) for w in own]), len(own)
    weight = {w: np.log(1 + (n - f + 0.5) / (f + 0.5)) for w in {w for d in own for w in d} for f in [sum(w in d for d in own)]}
    for passes in (10_000, 5):
        monkeypatch.setattr(search, "QUERIES_PER_PASS", passes)
        got = {}
        for r in search.search(docs, queries, k=7).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.doc_id, r.score))
        for q in range(0, n, 5):
            scores = [(sum(weight[w] * d.count(w) * 2.2 / (d.count(w) + 1.2 * (0.25 + 0.75 * len(d) / mean)) for w in set(own[q]) if w in d), i) for i, d in enumerate(own)]
            want = sorted((-round(s, 9), i) for s, i in scores if s > 0)[:7]
            assert [(i, round(s, 9)) for i, s in got.get(q, [])] == [(i, -s) for s, i in want]
    assert search.search(docs, queries.limit(0)).isEmpty()


def test_search_tasks_give_only_their_best(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 5)
    monkeypatch.setattr(search, "TASKS_PER_CORE", 1)
    docs = spark.range(400).selectExpr("id as doc_id", "concat('river stone ', id % 7) as text")
    asked = docs.where("doc_id < 3").select(F.col("doc_id").alias("query_id"), search.distinct_words(F.col("text")).alias("words")).toArrow()
    cores = spark.sparkContext.defaultParallelism
    rows = search._search_pass(docs.repartition(4 * cores), asked, scratch, 2).collect()
    assert len(rows) <= 3 * 2 * cores
    best = {q: sorted((-r.score, r.doc_id) for r in rows if r.query_id == q)[:2] for q in range(3)}
    assert {q: [i for _, i in found] for q, found in best.items()} == {q: [q, q + 7] for q in range(3)}


def test_search_bounds_the_words_of_a_shard(monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 6)
    monkeypatch.setattr(search, "SHARD_WORDS", 10)
    sizes = [3, 3, 4, 25, 0, 1, 1, 1, 1, 1, 1, 9, 2, 10, 0]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(sizes)), "words": [list(range(n)) for n in sizes]})
    for step in (1, 4, 15):
        parts = [t["doc_id"].to_pylist() for t in search.shards(batch.slice(i, step) for i in range(0, len(batch), step))]
        assert parts == [[0, 1, 2], [3], [4, 5, 6, 7, 8, 9], [10, 11], [12], [13, 14]]


def test_search_scores_few_documents_exactly(monkeypatch):
    rng = np.random.default_rng(3)
    n, vocabulary = 2000, 300
    held = rng.random((n, vocabulary)) < 1 / (2 + np.arange(vocabulary))
    rows, words = np.nonzero(held)
    weights = np.log(1 + (n - held.sum(0) + 0.5) / (held.sum(0) + 0.5))
    shard = search.Shard(np.arange(n), held.sum(1), held.sum(1), words, np.ones(len(words), int), weights, held.sum(1).mean())
    scored, plain = [], search.Shard._scored
    monkeypatch.setattr(search.Shard, "_scored", lambda self, places, *rest: scored.append(len(places)) or plain(self, places, *rest))
    asked = [np.flatnonzero(held[i]) for i in range(0, n, 40) if held[i].any()]
    found = list(shard.search(np.concatenate(asked), np.array([len(a) for a in asked]), 5, np.zeros(len(asked))))
    norm = 2.2 / (1 + 1.2 * (0.25 + 0.75 * held.sum(1) / held.sum(1).mean()))
    for own, (ids, scores) in zip(asked, found, strict=True):
        all_scores = (held[:, own] * weights[own]).sum(1) * norm
        assert np.allclose(scores, np.sort(all_scores)[::-1][:5][:len(scores)]) and np.allclose(scores, all_scores[ids])
    assert np.median(scored) < n / 20
