"""Reports for people who watch the portals and the scrapers, from the same tables as the jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.offers import fold_text, mean_pay, pay_amounts, pay_period, requirement_skills
from jobtide.functions.text import STRIP_CLASS, clean_text, strip_accents
from jobtide.operators import cards, merge
from jobtide.operators.crawl import page_cards
from jobtide.plans import daily, jobs
from jobtide.schema import KEY_COLUMNS, PLATFORMS, SD, SNAPSHOT_COLUMNS, VALUE_COLUMNS
from jobtide.sources import store
from jobtide.sources.drops import current_rows, drop_date_of, file_name, skip_bad_drops
from jobtide.sources.pages import read_pages
from jobtide.sources.tables import read_table
from jobtide.sources.workspace import new_workspace, stored


def snapshot_changes(spark: SparkSession, folder: str, start: str = jobs.SPAN_START, run_date: str = jobs.RUN_DATE) -> DataFrame:
    """The offers that entered and left each site's snapshot on each day.

    An offer's validity spans say when it sits in the snapshot; where one span follows another
    without a gap only its date moved, which is no change.
    """
    first, last = F.lit(start).cast("date"), F.lit(run_date).cast("date")
    spans = merge.snapshot_spans(read_table(spark, folder, "offer_drops"), run_date)
    offer = Window.partitionBy(*KEY_COLUMNS).orderBy("valid_from")
    ends = spans.withColumns({"before": F.lag("valid_to").over(offer), "after": F.lead("valid_from").over(offer)})
    entered = F.when(F.col("before").isNull() | (F.col("before") < F.date_sub("valid_from", 1)),
                     F.struct(F.col("valid_from").alias("run_date"), F.lit("entered").alias("change")))
    expired = F.when((F.col("valid_to") < last) & (F.col("after").isNull() | (F.col("after") > F.date_add("valid_to", 1))),
                     F.struct(F.date_add("valid_to", 1).alias("run_date"), F.lit("expired").alias("change")))
    changes = ends.select(F.explode(F.array_compact(F.array(entered, expired))).alias("c"), *SNAPSHOT_COLUMNS)
    return changes.filter(F.col("c.run_date") >= first).select("c.run_date", "site_id", "c.change", "Fecha", *VALUE_COLUMNS)


def offer_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """For how long and how steadily each offer was listed.

    A day starts a listing unless the offer was also seen the day before; listings after the first
    are relistings. An offer's set of days is bounded by the span of the data.
    """
    good = skip_bad_drops(read_table(spark, folder, "offer_drops"))
    seen = good.groupBy(*KEY_COLUMNS).agg(F.collect_set("Fecha").alias("days"))
    starts = F.array_except("days", F.transform("days", lambda d: F.date_add(d, 1)))
    return seen.select(*KEY_COLUMNS, F.array_min("days").alias("first_seen"), F.array_max("days").alias("last_seen"),
                       F.size("days").cast("long").alias("days_listed"), (F.size(starts) - 1).cast("long").alias("relistings"))


def portal_yield(spark: SparkSession, folder: str) -> DataFrame:
    """What each stage of crawling leaves, per portal and day: pages, cards, accepted cards, offers.

    Pages are parsed once; all counts are taken from the same marked cards.
    """
    day = ["platform", "crawl_date"]
    fetches = read_table(spark, folder, "crawl_pages")
    pages = read_pages(fetches)
    marked = cards.mark_kept(cards.accept_today(page_cards(pages)))
    cut = marked.groupBy(*day).agg(F.count("*").alias("cards_cut"), F.count_if("accepted").alias("cards_accepted"), F.count_if("kept").alias("offers_kept"))
    fetched = pages.groupBy(*day).agg(F.count("*").alias("pages_fetched"))
    counts = ["pages_fetched", "cards_cut", "cards_accepted", "offers_kept"]
    return fetches.select(*day).distinct().join(fetched, day, "left").join(cut, day, "left").fillna(0, counts).select(*day, *counts)


def expired_versions(spark: SparkSession, folder: str, run_date: str = jobs.RUN_DATE, workspace: str | None = None) -> DataFrame:
    """The stored snapshot versions that a newer one has made obsolete: run_date, rows. Deletes nothing."""
    ws = workspace or new_workspace(spark, "expired_versions")
    daily.daily_etl(spark, folder, run_date=run_date, workspace=ws)
    return obsolete_versions(spark, ws)


def obsolete_versions(spark: SparkSession, ws: str) -> DataFrame:
    """Every complete version of a workspace but the newest, with the day it is stamped with and its rows."""
    versions = store.complete_versions(spark, ws)[:-1]
    names = spark.createDataFrame([(day, path.rsplit("/", 1)[-1]) for day, _, path in versions], "run_date date, version string")
    sizes = daily.rows_by_site(spark, [path for _, _, path in versions]).groupBy("version").agg(F.sum("rows").alias("rows"))
    return names.join(sizes, "version", "left").fillna(0, ["rows"]).select("run_date", "rows")


def skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a week's offers ask for each skill, and their share of those that name any."""
    good = skip_bad_drops(read_table(spark, folder, "offer_drops"))
    offers = good.select(F.trunc("Fecha", "week").alias("week"), *VALUE_COLUMNS).distinct()
    naming = offers.select("week", requirement_skills("Requisitos").alias("skills")).filter(F.size("skills") > 0)
    weeks = naming.groupBy("week").agg(F.count("*").alias("naming"))
    return (naming.select("week", F.explode("skills").alias("skill")).groupBy("week", "skill").agg(F.count("*").alias("offers"))
            .join(weeks, "week").select("week", "skill", "offers", (F.col("offers") / F.col("naming")).alias("share")))


def scraper_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The share of missing values per portal, day and field, beside that of the week before.

    A jump means that the portal changed its pages under the scraper.
    """
    fields = VALUE_COLUMNS[1:]
    rows = current_rows(read_table(spark, folder, "offer_drops")).filter(F.col("good") & F.col("drop_date").isNotNull())
    missing = lambda c: F.coalesce(F.lower(clean_text(c)).isin("", SD.lower()), F.lit(True))
    days = (rows.groupBy(F.substring_index(file_name("drop_path"), "_", 1).alias("platform"), "drop_date")
            .agg(F.count("*").alias("offers"), *[F.count_if(missing(c)).alias(c) for c in fields])
            .unpivot(["platform", "drop_date", "offers"], fields, "field", "missing"))
    week = Window.partitionBy("platform", "field").orderBy(F.unix_date("drop_date")).rangeBetween(-7, -1)
    return days.select("platform", "drop_date", "field", "offers", "missing", (F.col("missing") / F.col("offers")).alias("missing_share"),
                       (F.sum("missing").over(week) / F.sum("offers").over(week)).alias("usual_share"))


def pay_by_province(spark: SparkSession, folder: str, run_date: str = jobs.RUN_DATE) -> DataFrame:
    """What live offers pay, per province and period of pay, read from the free-text salaries.

    An offer pays the mean of its first two amounts, or its only one. The same offer on several
    sites counts once.
    """
    offers = jobs.merge_daily(spark, folder, run_date).select(*VALUE_COLUMNS).distinct().select("Provincia", "Salario")
    paid = (offers.select("Provincia", mean_pay(pay_amounts("Salario")).alias("pay"), pay_period("Salario").alias("period"))
            .filter(F.col("pay").isNotNull() & F.col("period").isNotNull()))
    return (with_province(paid, read_table(spark, folder, "provinces")).groupBy("province", "period")
            .agg(F.count("*").alias("offers"), F.min("pay").alias("lowest"), F.median("pay").alias("median"), F.max("pay").alias("highest")))


def with_province(offers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Adds `province`, the known province that Provincia names; NULL if it names none."""
    names = provinces.groupBy(fold_text("name").alias("_key")).agg(F.min("name").alias("province"))
    return offers.withColumn("_key", fold_text("Provincia")).join(names, "_key", "left").drop("_key")


def cross_portal_offers(spark: SparkSession, folder: str, run_date: str = jobs.RUN_DATE) -> DataFrame:
    """Live offers with the other portals on which the same site has the same job.

    The same job has the same title, company and province, whatever their case, accents and white
    space. An offer that lacks one of them matches nothing.
    """
    # One text for all three, folded at once. Quotes within a part are escaped in it, so an empty
    # part or a sentinel can be told; such an offer gets NULL and meets nothing in the join.
    parts = [clean_text(F.regexp_replace(c, f"[{STRIP_CLASS}]+", " ")) for c in ("Oferta_Empleo", "Empresa", "Provincia")]
    folded = F.lower(strip_accents(F.to_json(F.array(*[F.coalesce(p, F.lit("")) for p in parts]))))
    job = F.when(~F.col("_folded").rlike(rf'[\[,]"({SD.lower()})?"[,\]]'), F.col("_folded"))
    offers = jobs.merge_daily(spark, folder, run_date).withColumn("_folded", folded).withColumn("_job", job).drop("_folded")
    # Offers without a comparable job are many; a key of their own keeps them apart, and it meets no job.
    # Stored, as both sides of the join need them.
    offers = stored(offers.withColumn("_key", F.coalesce("_job", F.xxhash64(*KEY_COLUMNS).cast("string"))), "jobs")
    portals = offers.filter(F.col("_job").isNotNull()).groupBy("site_id", F.col("_job").alias("_key")).agg(F.collect_set("Plataforma").alias("_portals"))
    others = F.array_sort(F.filter("_portals", lambda p: ~p.eqNullSafe(F.col("Plataforma"))))
    return offers.join(portals, ["site_id", "_key"], "left").select(
        *SNAPSHOT_COLUMNS, F.coalesce(others, F.array().cast("array<string>")).alias("also_on"))


def replay_crawls(spark: SparkSession, folder: str, run_date: str = jobs.RUN_DATE, workspace: str | None = None) -> DataFrame:
    """The snapshot rebuilt from the stored pages alone: pages to CSV drops, those to daily versions."""
    ws = workspace or new_workspace(spark, "replay_crawls")
    return daily.replay(spark, read_table(spark, folder, "crawl_pages"), ws, run_date)


def audit_drop_folder(files: DataFrame, ledger: DataFrame, run_date=jobs.RUN_DATE, days: int = jobs.RETENTION_DAYS) -> DataFrame:
    """Drop files that lie in the folder against those that successful crawls reported: drop_path, platform, drop_date, state, expired.

    `files` has the drop_path of each file, as list_drop_files gives it. state is 'found', 'unreported' (only in the folder) or 'missing' (only
    reported). A file of `days` days ago or older has expired. Nothing is opened or deleted.
    """
    portal = F.element_at(F.create_map(*[F.lit(x) for p in PLATFORMS for x in (f"scrape_{p.lower()}", p)]), F.col("stage"))
    reported = (ledger.filter("status = 'ok'").withColumn("portal", portal).filter("portal is not null and run_date is not null")
                .select(F.format_string("sites/%d/historico_scraping/%s_%s.csv", "site_id", "portal", F.col("run_date").cast("string")).alias("drop_path")).distinct())
    both = (files.select("drop_path").distinct().withColumn("_there", F.lit(True)).join(reported.withColumn("_reported", F.lit(True)), "drop_path", "full")
            .withColumn("drop_date", drop_date_of("drop_path")))
    state = F.when(F.col("_there") & F.col("_reported"), "found").when(F.col("_there"), "unreported").otherwise("missing")
    old = F.col("drop_date") <= F.date_sub(F.lit(run_date).cast("date"), days)
    return both.select("drop_path", F.substring_index(file_name("drop_path"), "_", 1).alias("platform"), "drop_date", state.alias("state"),
                       F.coalesce(old, F.lit(False)).alias("expired"))
