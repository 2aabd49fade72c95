"""Paging: where a crawl stops and which page comes next. Crawls and pages are made up here.

Each crawl is a list of pages; a page is a string of cards, 'T' an offer of the crawl day and
'x' an older one; '' is a page without cards and '!' a failed fetch.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.operators import cards as C
from jobtide.operators.crawl import crawl_frontier
from jobtide.schema import TABLE_SCHEMAS

DAY = dt.date(2026, 3, 1)
CASES = [
    (["TT", "Tx", "TT"], 3, None),
    (["xT", "TT"], 3, 3),
    (["TxT", "x"], 2, None),
    (["", "Tx"], 1, None),
    (["T", "!"], 1, 2),
    (["T"] * 30, 29, None),
]


def card_rows(pages, site):
    rows, cid = [], site * 1000
    for page_no, cards in enumerate(pages, start=1):
        if cards == "!":
            continue
        if not cards:
            rows.append((cid, site, "Randstad", DAY, page_no, None, None, None))
            cid += 1
        for pos, c in enumerate(cards, start=1):
            when = DAY if c == "T" else DAY - dt.timedelta(days=3)
            rows.append((cid, site, "Randstad", DAY, page_no, pos, f"Oferta {cid}", f"desde {when:%d/%m/%Y}"))
            cid += 1
    return rows


def page_html(cards):
    items = "".join(
        f"<li><h3>Oferta {i}</h3><div class='cards__footer'><div class='cards__time-info'><span>desde "
        f"{(DAY if c == 'T' else DAY - dt.timedelta(days=3)):%d/%m/%Y}</span></div></div></li>"
        for i, c in enumerate(cards))
    return f"<html><body><div class='rand-job-search-results'><ul>{items}</ul></div></body></html>"


def test_crawl_cutoff_cases(spark):
    rows = [r for site, (pages, _, _) in enumerate(CASES, start=1) for r in card_rows(pages, site)]
    schema = "card_id long, site_id long, platform string, crawl_date date, page_no int, card_pos int, title string, posted string"
    cards = spark.createDataFrame(rows, schema)
    for c in ["location", "salary", "logo_src", "company", "summary", "hours", "contract"]:
        cards = cards.withColumn(c, F.lit(None).cast("string"))
    cards = cards.withColumn("date_block", F.lit(None).cast("boolean")).withColumn("skills", F.lit(None).cast("array<string>"))
    kept = C.crawl_cutoff(C.accept_today(cards)).groupBy("site_id").count().collect()
    got = {r.site_id: r["count"] for r in kept}
    assert got == {site: n for site, (_, n, _) in enumerate(CASES, start=1)}
    status = {r.site_id: (r.rows, r.has_data) for r in C.batch_status(cards, C.crawl_cutoff(C.accept_today(cards))).collect()}
    assert status == {site: (n, n > 0) for site, (_, n, _) in enumerate(CASES, start=1)}


def test_crawl_frontier_cases(spark):
    rows, pid, t0 = [], 1, dt.datetime(2026, 3, 2, 1, 0)
    for site, (pages, _, _) in enumerate(CASES, start=1):
        for page_no, cards in enumerate(pages, start=1):
            status, html = (503, None) if cards == "!" else (200, page_html(cards))
            rows.append((pid, site, "Randstad", DAY, page_no, "u", status, t0 + dt.timedelta(minutes=pid), html))
            pid += 1
    pages = spark.createDataFrame(rows, TABLE_SCHEMAS["crawl_pages"])
    got = {r.site_id: r.next_page for r in crawl_frontier(pages).collect()}
    assert got == {site: nxt for site, (_, _, nxt) in enumerate(CASES, start=1)}


def test_refetch_replaces_page(spark):
    """A later 200 fetch of a page replaces the earlier one; a failed refetch after it does not."""
    t0 = dt.datetime(2026, 3, 2, 1, 0)
    rows = [(1, 1, "Randstad", DAY, 1, "u", 200, t0, page_html("x")),
            (2, 1, "Randstad", DAY, 1, "u", 200, t0 + dt.timedelta(minutes=5), page_html("T")),
            (3, 1, "Randstad", DAY, 2, "u", 500, t0 + dt.timedelta(minutes=9), None)]
    pages = spark.createDataFrame(rows, TABLE_SCHEMAS["crawl_pages"])
    assert [r.next_page for r in crawl_frontier(pages).collect()] == [2]


@pytest.mark.parametrize("cards,expected", [
    (["d1", None, "bad", None], ["d1", "d1", None, None]),
    ([None, "d1"], [None, "d1"]),
])
def test_carry_forward_date(spark, cards, expected):
    rows = []
    for i, posted in enumerate(cards, start=1):
        text = {"d1": "01/03/2026", "bad": "1/3/26"}.get(posted)
        rows.append((i, 1, "Trabajoscom", DAY, 1 + (i > 2), i, text, True))
    df = spark.createDataFrame(rows, "card_id long, site_id long, platform string, crawl_date date, page_no int, card_pos int, posted string, date_block boolean")
    got = [r.carried_date for r in C.carry_forward_date(df).orderBy("card_id").collect()]
    assert got == [DAY if e == "d1" else None for e in expected]
