"""Cards: from raw card fields to accepted, conformed offers, and where each crawl stops.

A crawl is one (site_id, platform, crawl_date). Its pages are read in order and the crawl stops
at the first page whose last card is not an offer of the crawl day; that page's accepted cards
stay and later pages are ignored. Page 30 is never read. A page without cards is kept as one
placeholder row (card_pos NULL) so it still counts as a page, and it never stops a crawl.

All windows here partition by the crawl, which the 29-page cap bounds (29 pages of cards), so no
window partition grows with the data. They share one shuffle on the crawl key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import (clean_text, company_from_logo, join_requirements, parse_posted_date,
                               parse_summary_line, split_location_comma, split_location_dash)
from jobtide.schema import MAX_PAGE, OFFER_COLUMNS, RANDSTAD, SD, SD_LOWER_D, TECNOEMPLEO, TRABAJOSCOM

CRAWL = ["site_id", "platform", "crawl_date"]

# Raw card fields; a field a portal does not have is NULL.
CARD_FIELDS = ["title", "location", "salary", "posted", "date_block", "logo_src", "company",
               "summary", "skills", "hours", "contract"]


def _crawl_order():
    return Window.partitionBy(*CRAWL).orderBy("page_no", "card_pos")


def carry_forward_date(cards: DataFrame) -> DataFrame:
    """Adds `carried_date`: a Trabajoscom card's posted date, inheriting when its date span
    is missing.

    Without the date block the date is NULL. With the block but no span the card takes the
    previous card's date in page and position order across the crawl, even a NULL one, and the
    crawl's first card gets NULL. Otherwise, also where nothing is known of the block, the span
    text must parse as it is stored.
    """
    no_block = F.coalesce(F.col("date_block") == F.lit(False), F.lit(False))
    inherits = F.coalesce(F.col("date_block"), F.lit(False)) & F.col("posted").isNull()
    own = F.when(no_block, F.lit(None).cast("date")).otherwise(parse_posted_date("posted", "trabajoscom"))
    carried = F.last(F.when(~inherits, F.struct(own.alias("d"))), ignorenulls=True).over(
        _crawl_order().rowsBetween(Window.unboundedPreceding, 0))
    return cards.withColumn("carried_date", carried.getField("d"))


def posted_date(platform: Column = None) -> Column:
    """The card's posted date per portal; expects `carried_date` for Trabajoscom rows."""
    p = F.col("platform") if platform is None else platform
    tecno = (F.when(F.coalesce(F.col("date_block") == F.lit(False), F.lit(False)), F.lit(None).cast("date"))
             .when(F.col("summary").isNull(), F.col("crawl_date"))
             .otherwise(parse_summary_line("summary", "crawl_date").getField("posted_date")))
    return (F.when(p == RANDSTAD, parse_posted_date("posted", "randstad"))
            .when(p == TECNOEMPLEO, tecno)
            .when(p == TRABAJOSCOM, F.col("carried_date")))


def accept_today(cards: DataFrame) -> DataFrame:
    """Adds `posted_date` and `accepted`: a non-empty stripped title (Tecnoempleo counts a
    missing title as SD) and a posted date equal to the crawl date. Never NULL."""
    real = cards.filter(F.col("card_pos").isNotNull())
    with_dates = carry_forward_date(real).withColumn("posted_date", posted_date())
    title = F.when(F.col("platform") == TECNOEMPLEO, F.coalesce(clean_text("title"), F.lit(SD))) \
        .otherwise(clean_text("title"))
    ok = title.isNotNull() & (title != "") & (F.col("posted_date") == F.col("crawl_date"))
    return with_dates.withColumn("accepted", F.coalesce(ok, F.lit(False)))


def crawl_cutoff(flagged: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """Accepted cards up to each crawl's stop page."""
    return mark_kept(flagged.filter(F.col("page_no") <= max_page), max_page).filter("kept").drop("kept")


def mark_kept(flagged: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """Adds `kept`: whether a card is accepted and no later than its crawl's stop page.

    `flagged` has `accepted` per real card; placeholders never stop a crawl, so they are not
    needed here. The stop page is the first page whose greatest card_pos is not accepted, else
    `max_page`; accepted cards of the stop page itself stay.
    """
    last_pos = F.max("card_pos").over(Window.partitionBy(*CRAWL, "page_no"))
    marked = flagged.withColumn("stops", (F.col("card_pos") == last_pos) & ~F.col("accepted"))
    stop_page = F.min(F.when(F.col("stops"), F.col("page_no"))).over(Window.partitionBy(*CRAWL))
    last_page = F.least(stop_page, F.lit(max_page))
    return marked.withColumn("kept", F.col("accepted") & (F.col("page_no") <= last_page)).drop("stops")


def stop_pages(flagged: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """(crawl, stop_page) for crawls where some page read stops them; others have no row."""
    read = flagged.filter(F.col("page_no") <= max_page)
    last = (read.groupBy(*CRAWL, "page_no")
            .agg(F.max_by(F.col("accepted"), F.col("card_pos")).alias("last_ok")))
    return last.filter(~F.col("last_ok")).groupBy(*CRAWL).agg(F.min("page_no").alias("stop_page"))


def conform_offers(cards: DataFrame) -> DataFrame:
    """The 12 offer columns per card, with each portal's constants and derived fields.

    Keeps every other input column; the offer columns are appended in file order.
    """
    p = F.col("platform")
    r, t, w = p == RANDSTAD, p == TECNOEMPLEO, p == TRABAJOSCOM
    dash = split_location_dash("location")
    comma = split_location_comma("location")
    summ = parse_summary_line("summary", "crawl_date")
    no_summary = F.col("summary").isNull()
    sd = F.lit(SD)

    def per(randstad, tecno, trabajos):
        return F.when(r, randstad).when(t, tecno).when(w, trabajos)

    cols = {
        "Fecha": F.col("crawl_date"),
        "Plataforma": p,
        "Provincia": per(dash.Provincia, F.when(no_summary, sd).otherwise(summ.Provincia), comma.Provincia),
        "Localidad": per(dash.Localidad, sd, comma.Localidad),
        "Oferta_Empleo": per(clean_text("title"), F.coalesce(clean_text("title"), sd), clean_text("title")),
        "Salario": per(F.coalesce(clean_text("salary"), sd), F.when(no_summary, sd).otherwise(summ.Salario),
                       F.coalesce(F.col("salary"), sd)),
        "Modalidad": per(F.lit(SD_LOWER_D), F.when(no_summary, sd).otherwise(summ.Modalidad), sd),
        "Tipo_Contrato": per(sd, sd, F.coalesce(F.col("contract"), sd)),
        "Tipo_Jornada": per(sd, sd, F.coalesce(F.col("hours"), sd)),
        "Experiencia": per(sd, sd, sd),
        "Empresa": per(company_from_logo("logo_src"), F.coalesce(clean_text("company"), sd),
                       F.coalesce(F.col("company"), sd)),
        "Requisitos": per(sd, join_requirements("skills"), sd),
    }
    return cards.withColumns(cols)


def batch_status(cards: DataFrame, kept: DataFrame) -> DataFrame:
    """Per crawl, how many offers it keeps and whether it found any; crawls whose pages have
    no card are included with 0."""
    crawls = cards.select(*CRAWL).distinct()
    counts = kept.groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("rows"))
    return (crawls.join(counts, CRAWL, "left")
            .select(*CRAWL, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
            .withColumn("has_data", F.col("rows") > 0))

