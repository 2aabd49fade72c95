"""Web page operators, the quality classifier and the whole pipeline, on rows made up for the test."""

import base64
import gzip
import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import FileSystem
from pyspark.sql import functions as F

import corpus_pipeline
from jobtide.llm import html_text, quality, warc

PAGE = "page_id bigint, url string, html string"


def page(n, article, body_class="", notice=""):
    return (f'<!DOCTYPE html><html lang="en"><head><title>No {n}</title><style>p{{}}</style></head><body class="post-{n} {body_class}">'
            f'<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="x7">offer {n} now</div>'
            f'<div class="x9">{article}{notice}</div><div id="comments"><p>first!</p></div><footer>&copy; me</footer></body></html>')


# Main text

@pytest.mark.parametrize("markup, text", [
    ("<article><h2>A &amp; b</h2><p>one\n two<b>three</b>&nbsp;x<br>four<p>five</article><p>after", "A & b one twothree x four five"),
    ("<body><p>a < b &lt; c</p><script>if (a</p><p>) x</script><!-- <p>no</p> --><p>d", "a < b < c d"),
    ("<main><form><p>name</p></form><aside>see</aside><section class='cookie-notice'>ok</section>kept</main>", "kept"),
    ("<article><header>Title</header>text<p title='a > b'>more", "Title text more"),
    ("<div class='content has-sidebar'><h1>T</h1><p>text</div>", "T text"), ("<article class='post category-social comments-open'>text</article>", "text"),
    ("<div class='sidebar'><div class='ad'>buy</div><article>text</article></div>", "text"),
    ("<div class='banner'><h1>Site</h1></div><div class='content social'><h1>T</h1>a longer text</div>", "T a longer text"),
    ("<article><h1>T</h1>some text</article><div id='comments'><article>first!</article></div>", "T some text"),
    ("<form id='aspnetForm'><nav>menu</nav><h1>T</h1>text<div><form>name <input></form></div></form>", "T text"),
    ("<form id='aspnetForm'><div class='menu'>menu</div>a longer text without any heading</form><p>2020", "a longer text without any heading 2020"),
    ("<article>a<svg-icon></svg-icon><template-x>b</template-x><object-y></object-y>c</article>", "a b c"), ("a<svg>x<p>y</svg>b", "a b"),
    ("<p title=Bob's>Hello it's me<p data-x = \"a > b\" y='>'>you", "Hello it's me you"), ('<p title="a">1<p title="b>2', "1 2"),
    ("<article><h1>T</h1><p>short</p><div class='comments'>a much longer comment than the text is</div></article>", "T short"),
    ("<h1>T</h1><p>short</p><div class='newsletter'>a much longer newsletter than the text is</div>", "T short"),
    ("<article>short</article><div id='comments'><article>a much longer comment</article></div>", "short"),
    ("<nav><div class='x'>all in a menu</div></nav>", "all in a menu"),
    ("<font>" * 3000 + "deep" + "<div>" * 3000 + "deeper", "deep deeper"),
    ("no markup at all", "no markup at all"), ("<p", ""), ("", ""), ("</div></p>x", "x"),
])
def test_text_of_single_pages(markup, text):
    assert html_text.main_text(markup, None) == text


def test_template_finds_the_article_that_no_tag_names(spark):
    rng = random.Random(2)
    notice = '<div class="box">Read more on our site</div>'
    articles = [f"<h1>T{i}</h1>" + "".join(f"<p>{' '.join(rng.choice('abcdefgh') * 3 for _ in range(20))}</p>" for _ in range(1 + i % 3)) for i in range(12)]
    rows = [(i, f"https://user@Site.example:80/{i}", page(i, a, notice=notice)) for i, a in enumerate(articles)]
    rows += [(100, "https://other.example/", None), (101, None, "<p>loose</p>"), (102, "https://site.example/x", "<body>no such slot</body>"), (3, rows[3][1], rows[3][2])]
    pages = spark.createDataFrame(rows, PAGE).selectExpr("*", "'mine' as host", "1 as token")
    got = html_text.extract_main_text(pages).collect()
    # The page without the slot keeps the template from covering all pages of its host.
    assert {r.page_id: r.text for r in got if r.page_id >= 100} == {100: "", 101: "loose", 102: "no such slot"}
    alone = html_text.extract_main_text(pages.where("page_id < 100")).collect()
    plain = [" ".join(a.replace("</p>", " ").replace("<p>", "").replace("<h1>", "").replace("</h1>", " ").split()) for a in articles]
    assert sorted((r.page_id, r.text) for r in alone) == sorted([*enumerate(plain), (3, plain[3])])
    assert {(r.host, r.token) for r in alone} == {("mine", 1)}
    assert html_text.extract_main_text(pages.limit(0)).isEmpty()


def test_wrappers_named_after_a_sidebar_keep_their_article(spark):
    articles = [f"<h1>T{i}</h1><p>{f'word{i} ' * 20}</p>" for i in range(3)]
    rows = [(i, "https://site.example/", f"<body><div class='sidebar'>{a}</div><div class='ads'>buy</div></body>") for i, a in enumerate(articles)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert got == {i: f"T{i} {f'word{i} ' * 20}".strip() for i in range(3)}


def test_unchanging_blocks_go_on_small_hosts_too(spark):
    body = "<body><div class='x'><h1>{}</h1><div class='main'>{}</div><div class='box'>Read more</div></div></body>"
    rows = [(i, "https://two.example/", body.format(f"T{i}", f"word{i} " * 20)) for i in range(2)]
    rows += [(i, "https://shared.example/", body.format(f"T{i}", "same " * 20)) for i in (2, 3)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert got == {i: f"T{i} {(f'word{i} ' if i < 2 else 'same ') * 20}".strip() for i in range(4)}


@pytest.mark.parametrize("n_pages", [2, 3, 9, 10])
def test_articles_come_back_whatever_the_number_of_pages(spark, n_pages):
    """A made-up host with one heading and byline for all articles, and neutral blocks that never change around them."""
    rng = random.Random(n_pages)
    texts = [" ".join(rng.choice("river stone cloud green".split()) + str(rng.randrange(99)) for _ in range(60)) for _ in range(n_pages)]
    plain = "<body><div class='a1'>Our site</div><div class='a2'><h1>News</h1><div class='by'>By Ann</div><div class='t'>{}</div><div class='a3'>Read more</div></div><div class='a4'>Find us</div></body>"
    tagged = "<body><div class='a1'>Our site</div><article><h1>News</h1><div class='by'>By Ann</div>{}<div class='a3'>The end</div></article></body>"
    rows = [(i, "https://plain.example/", plain.format(t)) for i, t in enumerate(texts)] + [(100 + i, "https://tagged.example/", tagged.format(t)) for i, t in enumerate(texts)]
    if n_pages > 2:  # a notice that most pages have
        rows[1:n_pages] = [(i, u, h.replace("<div class='a3'>", "<div class='n1'><div>Closed on Monday</div></div><div class='a3'>")) for i, u, h in rows[1:n_pages]]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert got == {i: f"News By Ann {t}" for i, t in enumerate(texts)} | {100 + i: f"News By Ann {t} The end" for i, t in enumerate(texts)}


# Archives

def test_loser_tree_merges_like_sorting():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(9), i, j) for j in range(rng.randrange(6))) for i in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archives_come_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 10)
    htmls = [None, "", "é\r\n\r\nWARC/1.1\r\n", "same", "same", "same", "x" * 3_000_000, "\x00", *map(str, range(30))]
    rows = [(i * 3 - 5, ["http://b.example/p", "https://www.a.example/é \r\n?q=1#f", None, "http://[bad"][i % 4], h) for i, h in enumerate(htmls)]
    spark.createDataFrame(rows, PAGE).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    got = warc.archive_pages(spark, scratch).collect()
    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order)
    payloads = {i: (h or "").encode() for i, _, h in rows}
    kept = {p: max(i for i, q in payloads.items() if p == q) for p in payloads.values()}
    for r in got:
        payload = payloads[r.page_id]
        first = kept[payload]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
    assert len(got) == len(rows)


def test_records_are_standard_members(spark, scratch):
    rows = [(1, "http://a.example/", "one"), (2, "http://a.example/", "two")]
    archive = warc.write_archives(spark.createDataFrame(rows, PAGE).coalesce(1), scratch, "2026-01-01T00:00:00Z").first()
    store, root = FileSystem.from_uri(scratch)
    data = store.open_input_stream(f"{root}/{archive.archive}", compression=None).read()
    text = gzip.decompress(data).decode()
    assert text.count("WARC/1.1\r\n") == archive.records == 2 and "WARC-Date: 2026-01-01T00:00:00Z\r\n" in text
    assert text.endswith("\r\n\r\n") and "HTTP/1.1 200 OK\r\n" in text
    with pytest.raises(EOFError):
        list(warc.members(pa.BufferReader(data[:-3])))


def test_archives_are_read_by_several_tasks(spark, scratch):
    pages = spark.createDataFrame([(i, "u", str(i)) for i in range(80)], PAGE).repartition(8)
    archives = warc.write_archives(pages, scratch)
    read = warc.read_archives(archives, scratch).withColumn("task", F.spark_partition_id())
    assert archives.count() == 8 and read.select("task").distinct().count() == 8 and read.count() == 80


def test_small_payloads_are_stored_each(spark, scratch):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archives = warc.write_archives(spark.createDataFrame(rows, PAGE), scratch, min_revisit_bytes=3)
    got = {r.page_id: r.refers_to for r in warc.read_archives(archives, scratch).collect()}
    assert got == {1: None, 2: None, 3: 4, 4: None}


# Quality

def labelled_documents(spark, n=900):
    """Made-up rows: short junk and texts with a slur are bad, and junk comes mostly from one source."""
    rng, rows, labels = random.Random(9), [], []
    words = "river stone light cloud green walk talk house garden music paper window".split()
    for i in range(n):
        kind = rng.choice(["good"] * 4 + ["junk", "toxic"])
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        if kind == "junk":
            text = [w.upper() + "!!" for w in text[:9]] * 4
        elif kind == "toxic":
            text[rng.randrange(len(text))] = "grobbish"
        rows.append((i, " ".join(text), "en", "spam" if kind == "junk" and rng.random() < 0.8 else rng.choice("abc"), len(text)))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    return rows, labels


def test_quality_of_documents_without_labels(spark, scratch):
    rows, labels = labelled_documents(spark)
    rows += [(5000, None, None, None, None), (5001, "", "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels[:600] + labels[:3] + [(1, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = {r.doc_id: r for r in quality.document_quality(spark, scratch).collect()}
    assert len(got) == len(rows)
    new = labels[600:]
    assert sum(got[i].keep == bool(q and not t) for i, q, t in new) / len(new) > 0.95
    assert all(0 <= x <= 1 for r in got.values() for x in (r.text_score, r.page_score, r.score))
    assert got[5000].text_score is not None


def test_scores_are_sums_of_weights(spark):
    """Both views against a plain sum over each document's features, with made-up weights."""
    rng = np.random.default_rng(4)
    views = [quality.View(rng.normal(size=1 << quality.FEATURE_BITS), 0.3, 0.8, -0.1) for _ in range(2)]
    texts = [None, "", "One word", "same same", "x" * 5000, "é 漢字 Aa!"]
    rows = [(i, t, "en", None if i % 2 else "a", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    page = {r.doc_id: r.page for r in docs.select("doc_id", quality.page_features().alias("page")).collect()}
    for r in quality.score_documents(docs, views, 0.5).collect():
        own = quality.text_rows(pa.array([r.text], pa.string())).features
        odds = [0.8 * (0.3 + sum(v.weights[f] for f in features)) - 0.1 for v, features in zip(views, (own, page[r.doc_id]), strict=True)]
        expected = [1 / (1 + math.exp(-x)) for x in (*odds, sum(odds) - 0.5)]
        assert [r.text_score, r.page_score, r.score] == pytest.approx(expected)


def test_documents_without_any_label_are_as_likely_good_as_not(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "a", 9)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, good boolean")
    assert quality.score_documents(docs, *quality.fit(docs, labels)).first().score == pytest.approx(0.5)


# Pipeline

def test_pipeline_keeps_clean_documents(spark, scratch):
    rng = random.Random(12)
    words = "river stone light cloud green walk talk house garden music paper window".split()
    clean = [" ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(60)) for _ in range(30)]
    passage = " ".join(f"item{i}" for i in range(20))
    texts = [*clean, clean[0], None, "123 ... 4", passage]
    rows = [(i, t, "en", f"s{i % 15}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    assert sorted(r.doc_id for r in got.collect()) == list(range(30))
    empty = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, scratch)
    assert empty.isEmpty()
