"""Crawls from fetched pages: their cards, where they stop, what to fetch next, how they went."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions import page_url
from jobtide.operators import cards as C
from jobtide.operators.extract import PORTAL_CARDS, extract_portals
from jobtide.schema import MAX_PAGE
from jobtide.sources.pages import read_pages

PAGE_COLUMNS = ["page_id", "site_id", "platform", "crawl_date", "page_no"]


def page_cards(pages: DataFrame, platforms=None) -> DataFrame:
    """Cards of read pages (latest 200 fetch per page) in the listing-card layout.

    Every portal's cards share one layout, the fields a portal lacks being NULL; a page without
    cards keeps one placeholder row with card_pos NULL.
    """
    known = pages.filter(F.col("platform").isin(*(platforms or PORTAL_CARDS)))
    return extract_portals(known, PAGE_COLUMNS, keep_empty=True)


def crawl_frontier(pages: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """The next page each crawl must fetch, and its URL.

    Taken from the crawl's latest fetch P: a failed fetch is fetched again; after a 200 fetch the
    next page is P + 1 unless P is the last page or a read page <= P stops the crawl.
    """
    crawl = C.CRAWL
    latest = (pages.groupBy(*crawl)
              .agg(F.max_by(F.struct("page_no", "status"), F.struct("fetched_at", "page_id")).alias("last")))
    flagged = C.accept_today(page_cards(read_pages(pages)))
    stops = C.stop_pages(flagged, max_page)
    out = latest.join(stops, crawl, "left").select(
        *crawl, F.col("last.page_no").alias("P"), F.col("last.status").alias("status"), "stop_page")
    stopped = F.coalesce(F.col("stop_page") <= F.col("P"), F.lit(False))
    next_page = (F.when(F.col("status") != 200, F.col("P"))
                 .when((F.col("P") >= max_page) | stopped, F.lit(None).cast("int"))
                 .otherwise(F.col("P") + 1))
    return (out.withColumn("next_page", next_page.cast("int"))
            .select(*crawl, "next_page", page_url("platform", "next_page").alias("url")))


def crawl_health(pages: DataFrame) -> DataFrame:
    """Per crawl: fetches, failed responses, pages loaded, pages fetched twice with 200,
    the last page loaded and the first and last fetch times."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    per_page = (pages.groupBy(*C.CRAWL, "page_no")
                .agg(F.count(F.lit(1)).alias("fetches"),
                     F.sum((~ok).cast("long")).alias("failed"),
                     F.sum(ok.cast("long")).alias("ok_fetches"),
                     F.min("fetched_at").alias("first_fetch"),
                     F.max("fetched_at").alias("last_fetch")))
    return (per_page.groupBy(*C.CRAWL)
            .agg(F.sum("fetches").cast("long").alias("fetches"),
                 F.sum("failed").cast("long").alias("failed"),
                 F.count(F.when(F.col("ok_fetches") > 0, True)).cast("long").alias("pages_ok"),
                 F.count(F.when(F.col("ok_fetches") >= 2, True)).cast("long").alias("refetched"),
                 F.max(F.when(F.col("ok_fetches") > 0, F.col("page_no"))).alias("last_page"),
                 F.min("first_fetch").alias("first_fetch"),
                 F.max("last_fetch").alias("last_fetch")))
