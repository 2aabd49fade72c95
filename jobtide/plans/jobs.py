"""Query entry points over the input tables.

Each function takes (spark, folder), where `folder` holds `<table>.parquet` for the tables
`offer_drops`, `crawl_pages`, `listing_cards`, `run_ledger` and `provinces`, and returns a lazy
DataFrame. Run-date parameters default to the last day of the data's span.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import functions as FN
from jobtide.operators import cards as C
from jobtide.operators import crawl as CR
from jobtide.operators import merge, runs
from jobtide.operators.extract import extract_portals
from jobtide.schema import (OFFER_COLUMNS, RANDSTAD, RETENTION_DAYS, SNAPSHOT_COLUMNS, TECNOEMPLEO, TRABAJOSCOM,
                            VALUE_COLUMNS)
from jobtide.sources import drops as D
from jobtide.sources.pages import read_pages as _read_pages
from jobtide.sources.tables import read_table

# Default job parameters: the last day of the span and its first day.
RUN_DATE = "2026-03-29"
SPAN_START = "2026-01-05"


def _drops(spark, folder):
    return read_table(spark, folder, "offer_drops")


# Drops ------------------------------------------------------------------------------------

def read_drops(spark: SparkSession, folder: str) -> DataFrame:
    return D.read_drops(_drops(spark, folder))


def skip_bad_drops(spark: SparkSession, folder: str) -> DataFrame:
    return D.skip_bad_drops(_drops(spark, folder))


def bad_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    return D.bad_drop_files(_drops(spark, folder))


def cast_fecha(spark: SparkSession, folder: str) -> DataFrame:
    return D.cast_fecha(_drops(spark, folder))


def drop_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return D.drop_catalog(_drops(spark, folder))


def select_daily_drops(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    return D.select_daily_drops(_drops(spark, folder), run_date)


def expired_files(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                  days: int = RETENTION_DAYS) -> DataFrame:
    return D.expired_files(_drops(spark, folder), run_date, days)


def late_drops(spark: SparkSession, folder: str) -> DataFrame:
    return D.late_drops(_drops(spark, folder))


def replaced_landings(spark: SparkSession, folder: str) -> DataFrame:
    return D.replaced_landings(_drops(spark, folder))


# Merging ----------------------------------------------------------------------------------

def union_offers(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Batch(run_date) of every site and portal, as UNION ALL: repeats stay."""
    rows = merge.batch_rows(_drops(spark, folder))
    return rows.filter(F.col("drop_date") == F.lit(run_date).cast("date")).select("drop_path", *SNAPSHOT_COLUMNS)


def retain_recent(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                  days: int = RETENTION_DAYS) -> DataFrame:
    good = D.skip_bad_drops(_drops(spark, folder))
    return merge.retain_recent(good, run_date, days).select("drop_path", *SNAPSHOT_COLUMNS)


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    good = D.skip_bad_drops(_drops(spark, folder)).select(*SNAPSHOT_COLUMNS)
    return merge.dedup_latest(good).select(*SNAPSHOT_COLUMNS)


def dedup_latest_by_title(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["site_id", "Plataforma", "Oferta_Empleo", "Empresa"]
    good = D.skip_bad_drops(_drops(spark, folder)).select(*SNAPSHOT_COLUMNS)
    rest = [c for c in ["Fecha"] + VALUE_COLUMNS if c not in keys]
    return merge.dedup_latest_by(good, keys).select(*keys, *rest)


def duplicate_sightings(spark: SparkSession, folder: str) -> DataFrame:
    good = D.skip_bad_drops(_drops(spark, folder))
    return merge.duplicate_sightings(good)


def merge_daily(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                days: int = RETENTION_DAYS) -> DataFrame:
    """Flagship: the offer snapshot on `run_date`, folded from every daily batch."""
    return merge.merge_daily(_drops(spark, folder), run_date, days)


def merge_metrics_history(spark: SparkSession, folder: str, start: str = SPAN_START,
                          run_date: str = RUN_DATE, days: int = RETENTION_DAYS) -> DataFrame:
    return merge.merge_metrics_history(_drops(spark, folder), start, run_date, days)


def merge_metrics(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                  days: int = RETENTION_DAYS) -> DataFrame:
    """The three counts a merge run on `run_date` reports, per site."""
    return merge.merge_metrics(_drops(spark, folder), run_date, days)


def snapshot_history(spark: SparkSession, folder: str, start: str = SPAN_START,
                     run_date: str = RUN_DATE, days: int = RETENTION_DAYS) -> DataFrame:
    """Snapshot(d) for every day of the span, computed in one pass (no files written)."""
    return merge.snapshot_history(_drops(spark, folder), start, run_date, days)


# Lookups ----------------------------------------------------------------------------------

def province_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Each Provincia value seen in good drops, NULL included, with its exact-match slug.

    The province table is a fixed 52-row dimension; Catalyst broadcasts it from its file size.
    """
    seen = D.skip_bad_drops(_drops(spark, folder)).select("Provincia").distinct()
    provinces = read_table(spark, folder, "provinces").select(
        F.col("name").alias("Provincia"), "slug", "search_url")
    return seen.join(provinces, "Provincia", "left").select("Provincia", "slug", "search_url")


def province_key(c):
    """Province text as a lookup key: Unicode-stripped, accents folded, lower case."""
    return F.lower(FN.strip_accents(FN.clean_text(c)))


def province_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per portal, how many good drop rows name a known province exactly, only after stripping
    and folding accents and case, or not at all (NULL included): the size of the province cleanup.

    Rows are counted by portal and name first, so that accents are folded once per name. The 52-row
    province table is joined twice, by name and by folded key, both distinct.
    """
    rows = D.skip_bad_drops(_drops(spark, folder)).groupBy("Plataforma", "Provincia").agg(F.count("*").alias("n"))
    provinces = read_table(spark, folder, "provinces")
    exact = provinces.select(F.col("name").alias("Provincia"), F.lit(True).alias("_exact")).distinct()
    folded = provinces.select(province_key("name").alias("_key")).distinct().withColumn("_folded", F.lit(True))
    matched = (rows.join(exact, "Provincia", "left")
               .withColumn("_key", province_key("Provincia"))
               .join(folded, "_key", "left"))
    is_exact = F.coalesce("_exact", F.lit(False))
    is_folded = ~is_exact & F.coalesce("_folded", F.lit(False))
    return (matched.groupBy("Plataforma")
            .agg(F.sum("n").alias("rows"),
                 F.sum(F.when(is_exact, F.col("n")).otherwise(0)).alias("exact_rows"),
                 F.sum(F.when(is_folded, F.col("n")).otherwise(0)).alias("folded_rows"),
                 F.sum(F.when(~is_exact & ~is_folded, F.col("n")).otherwise(0)).alias("unmatched_rows")))


# Ledger -----------------------------------------------------------------------------------

def last_success(spark: SparkSession, folder: str) -> DataFrame:
    return runs.last_success(read_table(spark, folder, "run_ledger"))


def pending_runs(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    return runs.pending_runs(read_table(spark, folder, "run_ledger"), run_date)


def stage_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return runs.stage_attempts(read_table(spark, folder, "run_ledger"))


# Cards ------------------------------------------------------------------------------------

def _cards(spark, folder):
    return read_table(spark, folder, "listing_cards")


def _real_cards(spark, folder, platform=None):
    cards = _cards(spark, folder).filter(F.col("card_pos").isNotNull())
    return cards if platform is None else cards.filter(F.col("platform") == platform)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select("card_id", FN.clean_text("title").alias("title_clean"))


def strip_accents(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select("card_id", FN.strip_accents("title").alias("title_folded"))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["title", "location", "salary", "posted", "logo_src", "company", "summary", "hours", "contract"]
    return FN.fill_missing(_cards(spark, folder), cols).select("card_id", *cols)


def split_location_dash(spark: SparkSession, folder: str) -> DataFrame:
    loc = FN.split_location_dash("location")
    return _real_cards(spark, folder, RANDSTAD).select("card_id", loc.Localidad.alias("Localidad"),
                                                       loc.Provincia.alias("Provincia"))


def split_location_comma(spark: SparkSession, folder: str) -> DataFrame:
    loc = FN.split_location_comma("location")
    return _real_cards(spark, folder, TRABAJOSCOM).select("card_id", loc.Localidad.alias("Localidad"),
                                                          loc.Provincia.alias("Provincia"))


def parse_summary_line(spark: SparkSession, folder: str) -> DataFrame:
    s = FN.parse_summary_line("summary", "crawl_date")
    return (_real_cards(spark, folder, TECNOEMPLEO).filter(F.col("summary").isNotNull())
            .select("card_id", s.Provincia.alias("Provincia"), s.Modalidad.alias("Modalidad"),
                    s.posted_date.alias("posted_date"), s.Salario.alias("Salario")))


def parse_posted_date(spark: SparkSession, folder: str) -> DataFrame:
    cards = _real_cards(spark, folder).filter(F.col("posted").isNotNull()
                                              & F.col("platform").isin(RANDSTAD, TRABAJOSCOM))
    d = F.when(F.col("platform") == RANDSTAD, FN.parse_posted_date("posted", "randstad")) \
        .otherwise(FN.parse_posted_date("posted", "trabajoscom"))
    return cards.select("card_id", d.alias("posted_date"))


def company_from_logo(spark: SparkSession, folder: str) -> DataFrame:
    return _real_cards(spark, folder, RANDSTAD).select("card_id", FN.company_from_logo("logo_src").alias("Empresa"))


def join_requirements(spark: SparkSession, folder: str) -> DataFrame:
    return _real_cards(spark, folder, TECNOEMPLEO).select("card_id", FN.join_requirements("skills").alias("Requisitos"))


def page_url(spark: SparkSession, folder: str) -> DataFrame:
    pages = _cards(spark, folder).select("platform", "page_no").distinct()
    return pages.select("platform", "page_no", FN.page_url("platform", "page_no").alias("url"))


def business_date(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_pages").select("page_id", FN.business_date("fetched_at").alias("business_date"))


def carry_forward_date(spark: SparkSession, folder: str) -> DataFrame:
    cards = _real_cards(spark, folder, TRABAJOSCOM)
    return C.carry_forward_date(cards).select("card_id", F.col("carried_date").alias("posted_date"))


def accept_today(spark: SparkSession, folder: str) -> DataFrame:
    return C.accept_today(_cards(spark, folder)).select("card_id", "accepted")


def crawl_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    kept = C.crawl_cutoff(C.accept_today(_cards(spark, folder)))
    return kept.select("card_id", "site_id", "platform", "crawl_date", "page_no", "card_pos")


def conform_offers(spark: SparkSession, folder: str) -> DataFrame:
    return C.conform_offers(_real_cards(spark, folder)).select("card_id", *OFFER_COLUMNS)


def batch_status(spark: SparkSession, folder: str) -> DataFrame:
    cards = _cards(spark, folder)
    return C.batch_status(cards, C.crawl_cutoff(C.accept_today(cards)))


# Pages ------------------------------------------------------------------------------------

def _pages(spark, folder):
    return read_table(spark, folder, "crawl_pages")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _read_pages(_pages(spark, folder))


def _extract(spark, folder, platform, fields):
    cards = CR.page_cards(_read_pages(_pages(spark, folder)), [platform]).filter(F.col("card_pos").isNotNull())
    return cards.select("page_id", "site_id", "crawl_date", "page_no", "card_pos", *fields)


def extract_randstad(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, RANDSTAD, ["title", "location", "salary", "posted", "logo_src"])


def extract_tecnoempleo(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, TECNOEMPLEO, ["date_block", "title", "company", "summary", "skills"])


def extract_trabajoscom(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, TRABAJOSCOM, ["title", "company", "date_block", "location", "posted",
                                                 "salary", "hours", "contract"])


def extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every page cut by its own portal's spec: one row per card with its page, position and title."""
    return extract_portals(_read_pages(_pages(spark, folder)), CR.PAGE_COLUMNS).select(*CR.PAGE_COLUMNS, "card_pos", "title")


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return CR.crawl_frontier(_pages(spark, folder))


def crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    return CR.crawl_health(_pages(spark, folder))
