"""The daily chain as restartable Spark jobs: scrape, land drops, merge, publish.

Every job keeps its state in a workspace folder (see sources.workspace): snapshot versions,
drop files, the run ledger and per-run metrics. Passing the same workspace again resumes: the
ledger says which (site, stage, day) already succeeded, and a stage is recorded only after its
output is complete. A rerun does what has become due since, and a restart after a stop goes on
from the last recorded day.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.operators import cards as C
from jobtide.operators import merge
from jobtide.operators.crawl import page_cards
from jobtide.schema import (OFFER_COLUMNS, PLATFORMS, RETENTION_DAYS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA)
from jobtide.sources import drop_files, store
from jobtide.sources.drops import bad_drop_files, drop_date_of, skip_bad_drops
from jobtide.sources.pages import read_pages
from jobtide.sources.tables import read_table
from jobtide.sources.workspace import new_workspace

RUN_DATE = "2026-03-29"
SPAN_START = "2026-01-05"

SCRAPE_COLUMNS = ["site_id", "page_no", "card_pos"] + OFFER_COLUMNS
# Days merged between two ledger entries of a catch-up; a stop costs at most these.
DAYS_PER_ENTRY = 14
# Sites that are counted while a version is written; with more, the version is read again.
COUNTED_SITES = 20_000
# Batch rows of one retention period for each bucket of a snapshot, and from how many buckets on they pay.
ROWS_PER_BUCKET, LEAST_BUCKETS = 250_000, 4


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _staged(df: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a new folder under `folder` and read it back: a written table cuts the
    lineage, so later steps never recompute (or re-parse) its inputs. Every run stages afresh."""
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Scraping ---------------------------------------------------------------------------------

def scrape_offers(pages: DataFrame, platform: str, run_date) -> DataFrame:
    """Offers one day's crawls of `platform` keep: read pages, cards, acceptance, cutoff.

    The platform and day filters run before the latest-fetch choice and reach the scan.
    """
    day_pages = pages.filter((F.col("platform") == platform) & (F.col("crawl_date") == F.lit(_day(run_date))))
    cards = page_cards(read_pages(day_pages), [platform])
    kept = C.crawl_cutoff(C.accept_today(cards))
    return C.conform_offers(kept).select(*SCRAPE_COLUMNS)


def scrape_all_days(pages: DataFrame) -> DataFrame:
    """Kept offers of every crawl of every portal and day in one pass; the batch form of the
    page stream, as every scrape_<portal> run for each crawl day would give them."""
    kept = C.crawl_cutoff(C.accept_today(page_cards(read_pages(pages))))
    return C.conform_offers(kept).select(*SCRAPE_COLUMNS)


def scrape_portal(spark: SparkSession, pages: DataFrame, platform: str, run_date, ws: str) -> DataFrame:
    """Scrape one portal's day into drop files and ledger entries; returns the offer rows.

    Rows are staged once, then written as one CSV drop per site. A rerun replaces that drop, also if
    it finds no offer any more. Each crawled site gets a ledger entry: 'ok' with rows, 'no_data' without.
    """
    day = _day(run_date)
    stage = f"scrape_{platform.lower()}"
    rows = _staged(scrape_offers(pages, platform, day), f"{ws}/scraped/{platform}/{day}")
    crawled = pages.filter((F.col("platform") == platform) & (F.col("crawl_date") == F.lit(day))) \
        .select("site_id").distinct()
    drop_files.write_drops(rows.select("site_id", *OFFER_COLUMNS), f"{ws}/drops",
                           crawled=crawled.select("site_id", F.lit(platform).alias("Plataforma"), F.lit(day).alias("Fecha")))
    with_rows = rows.select("site_id").distinct().withColumn("has_rows", F.lit(True))
    entries = (crawled.join(with_rows, "site_id", "left")
               .select("site_id", F.lit(stage).alias("stage"), F.lit(day).alias("run_date"),
                       F.when(F.col("has_rows"), F.lit("ok")).otherwise(F.lit("no_data")).alias("status")))
    store.append_ledger(entries, ws)
    return rows


def scrape_job(platform: str):
    def job(spark: SparkSession, folder: str, run_date: str = RUN_DATE, workspace: str | None = None) -> DataFrame:
        ws = workspace or new_workspace(spark, f"scrape_{platform.lower()}")
        return scrape_portal(spark, read_table(spark, folder, "crawl_pages"), platform, run_date, ws)
    job.__name__ = f"scrape_{platform.lower()}"
    job.__doc__ = (f"Turn one day's fetched {platform} pages into that day's {platform} drop per site, "
                   "stopping where each crawl stops.")
    return job


scrape_randstad = scrape_job("Randstad")
scrape_tecnoempleo = scrape_job("Tecnoempleo")
scrape_trabajoscom = scrape_job("Trabajoscom")


# Merging ----------------------------------------------------------------------------------

def _merges(spark: SparkSession, ws: str) -> DataFrame:
    """Ledger entries of successful merges."""
    return store.read_ledger(spark, ws).filter("stage = 'etl' and status = 'ok'")


def merge_metrics(spark: SparkSession, ws: str) -> DataFrame:
    """Base, batch and output counts of every merge recorded in the workspace."""
    return _merges(spark, ws).select("site_id", "run_date", "base_rows", "batch_rows", "output_rows")


def _recorded_version(spark: SparkSession, ws: str) -> str | None:
    """The newest version that the ledger knows. A run that was stopped may have left newer ones,
    which its repetition must not take as its base."""
    known = {r.version for r in _merges(spark, ws).select("version").distinct().collect()}
    paths = [path for _, _, path in store.complete_versions(spark, ws) if path.rsplit("/", 1)[-1] in known]
    return paths[-1] if paths else None


def rows_by_site(spark: SparkSession, paths) -> DataFrame:
    """(version, site_id, rows) of snapshot versions."""
    if not paths:
        return spark.createDataFrame([], "version string, site_id bigint, rows bigint")
    version = F.regexp_extract(F.col("_metadata.file_path"), r"/(v_[^/]+)/[^/]*$", 1)
    read = spark.read.schema(SNAPSHOT_SCHEMA).parquet(*paths)
    return read.select(version.alias("version"), "site_id").groupBy("version", "site_id").agg(F.count("*").alias("rows"))


def _counted(rows: DataFrame, by_site: Observation) -> DataFrame:
    """The rows as they are; whatever reads them also counts them by site. The counts are exact for up to COUNTED_SITES sites."""
    return rows.observe(by_site, F.expr(f"approx_top_k(site_id, {COUNTED_SITES + 1}, {4 * COUNTED_SITES})").alias("sites"))


def merge_days(spark: SparkSession, ws: str, batches: DataFrame, due, base: str | None, days: int = RETENTION_DAYS,
               buckets: int | None = None) -> str | None:
    """Fold the batches of the `due` days, in order, into the version at `base`; returns the newest.

    `batches` has the snapshot columns and drop_date. Each day makes a new version. Writing it also counts
    the rows of the old and the new version, so neither is read again to record the days in the ledger.

    With `buckets`, versions are kept in that many buckets, and from the second on no merge shuffles the stored offers.
    """
    steps, sizes = [], {}
    name = lambda path: path and path.rsplit("/", 1)[-1]
    for day in due:
        newest = store.newest_version(spark, ws)
        stamp = max(day, newest[0]) if newest else day  # a day caught up late still makes the newest version
        before, after = Observation(), Observation()
        batch = batches.filter(F.col("drop_date") == F.lit(day))
        in_place = buckets is not None and store.bucket_count(base) == buckets
        stored = store.read_buckets(spark, base) if in_place else store.read_version(spark, base)
        stored = stored if base is None else _counted(stored, before)
        merged = (merge.merge_into_buckets(stored, batch, _staged(merge.sites_of(batch, day), f"{ws}/sites"), buckets, days) if in_place
                  else merge.merge_batch(stored, batch, day, days))
        path = store.write_snapshot(_counted(merged, after), ws, stamp, buckets)
        sizes |= {path: after.get["sites"] or []} | ({base: before.get["sites"] or []} if base else {})
        steps.append((day, name(path), name(base)))
        base = path
    if steps:
        chain = spark.createDataFrame(steps, "run_date date, version string, previous string")
        many = [path for path, sites in sizes.items() if len(sites) > COUNTED_SITES]
        few = [(name(path), s["item"], s["count"]) for path, sites in sizes.items() if path not in many for s in sites]
        rows = spark.createDataFrame(few, "version string, site_id bigint, rows bigint")
        rows = rows.unionByName(rows_by_site(spark, many)) if many else rows
        counts = batches.groupBy(F.col("drop_date").alias("run_date"), "site_id").agg(F.count("*").alias("batch_rows"))
        entries = (counts.join(F.broadcast(chain), "run_date")
                   .join(rows.withColumnRenamed("rows", "output_rows"), ["version", "site_id"], "left")
                   .join(rows.select(F.col("version").alias("previous"), "site_id", F.col("rows").alias("base_rows")), ["previous", "site_id"], "left")
                   .fillna(0, ["base_rows", "output_rows"])
                   .withColumns({"stage": F.lit("etl"), "status": F.lit("ok")}))
        store.append_ledger(entries, ws)
    return base


def _buckets_for(due: DataFrame, last_day: dt.date, days: int) -> int | None:
    """In how many buckets to keep a snapshot of these batches (site_id, drop_date, rows); None if it is small."""
    rows = due.filter(F.col("drop_date") >= F.lit(last_day - dt.timedelta(days=days))).agg(F.sum("rows")).first()[0]
    buckets = -(-rows // ROWS_PER_BUCKET)
    return buckets if buckets >= LEAST_BUCKETS else None


def daily_etl_run(spark: SparkSession, drops: DataFrame, ws: str, start=SPAN_START, run_date=RUN_DATE,
                  days: int = RETENTION_DAYS, buckets: int | None = None) -> DataFrame:
    """Catch up day by day from the workspace's snapshot to `run_date`.

    Due are the sites and days that have a batch and no ledger entry, so a repetition merges only
    what landed since. Bad files are listed in the quarantine table, anew in every run, and never merged.
    Large snapshots are kept in `buckets`, so that no merge shuffles the stored offers; see merge_days. Unless told, their number is that of
    the stored snapshot, or else follows from the rows that are due.
    """
    start, end = _day(start), _day(run_date)
    store.write_version(bad_drop_files(drops), ws, end, "quarantine")
    done = _merges(spark, ws).select("site_id", F.col("run_date").alias("drop_date"))
    due = _staged(merge.batch_parts(drops, end).filter(F.col("drop_date") >= F.lit(start))
                  .join(done, ["site_id", "drop_date"], "left_anti").select("site_id", "drop_date", "rows"), f"{ws}/due")
    due_days = sorted(r.drop_date for r in due.select("drop_date").distinct().collect())
    if due_days:
        merged_to = done.groupBy("site_id").agg(F.max("drop_date").alias("merged_to"))
        rows = merge.batch_rows(drops).join(due.drop("rows"), ["site_id", "drop_date"]).join(merged_to, "site_id", "left")
        staged = _staged(rows.select("drop_date", "merged_to", *SNAPSHOT_COLUMNS), f"{ws}/batches", partition_by="drop_date")
        base = _recorded_version(spark, ws)
        buckets = buckets or (store.bucket_count(base) if base else _buckets_for(due, due_days[-1], days))
        for i in range(0, len(due_days), DAYS_PER_ENTRY):
            part = due_days[i:i + DAYS_PER_ENTRY]
            base = merge_days(spark, ws, staged.filter(F.col("drop_date").between(part[0], part[-1])), part, base, days, buckets)
    return store.read_snapshot(spark, ws)


def daily_etl(spark: SparkSession, folder: str, start: str = SPAN_START, run_date: str = RUN_DATE,
              workspace: str | None = None) -> DataFrame:
    """The daily merge job over the stored drops; returns the newest snapshot version."""
    ws = workspace or new_workspace(spark, "daily_etl")
    return daily_etl_run(spark, read_table(spark, folder, "offer_drops"), ws, start, run_date)


def replay(spark: SparkSession, pages: DataFrame, ws: str, run_date=RUN_DATE) -> DataFrame:
    """Scrape all crawls up to `run_date` into drop files and merge those day by day, each as landed on its day.

    Repeating it in the same workspace scrapes anew, replaces the drops and merges them from the start.
    """
    rows = _staged(scrape_all_days(pages.filter(F.col("crawl_date") <= F.lit(_day(run_date)))), f"{ws}/scraped")
    root = f"{ws}/replays/{uuid.uuid4().hex[:12]}"
    if rows.isEmpty():
        return store.read_version(spark, None)
    drop_files.write_drops(rows.select("site_id", *OFFER_COLUMNS), f"{root}/drops")
    return daily_etl_run(spark, drop_files.read_landed_drops(spark, f"{root}/drops", on_own_day=True), root, dt.date(1900, 1, 1), run_date)


def run_daily(spark: SparkSession, folder: str, run_date: str = RUN_DATE, workspace: str | None = None) -> DataFrame:
    """Production chain for `run_date`: the three portals' pages to drops, then the merge.

    The base is the version of the day before; after a gap of days it is built from the stored
    drops. The new batch is what the scrapers just landed, read back from the drop files. A
    repetition scrapes and merges the day again, from the same base.
    """
    day = _day(run_date)
    ws = workspace or new_workspace(spark, "run_daily")
    pages = read_table(spark, folder, "crawl_pages")
    for platform in PLATFORMS:
        scrape_portal(spark, pages, platform, day, ws)
    before = day - dt.timedelta(days=1)
    stored = [path for stamp, _, path in store.complete_versions(spark, ws) if stamp == before]
    base = stored[-1] if stored else store.write_snapshot(merge.merge_daily(read_table(spark, folder, "offer_drops"), before), ws, before)
    if store.exists(spark, f"{ws}/drops"):
        batch = drop_files.read_drop_files(spark, f"{ws}/drops", day=day).select(F.lit(day).alias("drop_date"), *SNAPSHOT_COLUMNS)
        if not batch.isEmpty():
            return store.read_version(spark, merge_days(spark, ws, batch, [day], base))
    return store.read_version(spark, base)


def snapshot_backfill(spark: SparkSession, folder: str, start: str = SPAN_START, run_date: str = RUN_DATE,
                      workspace: str | None = None) -> DataFrame:
    """Every day's snapshot in [start, run_date] as a dated history, one partition per day.

    Days already recorded in the ledger are skipped, so a restart computes only the days after
    the last completed one, in one pass (merge.snapshot_history), and records them after the
    write completes.
    """
    ws = workspace or new_workspace(spark, "snapshot_backfill")
    start, end = _day(start), _day(run_date)
    done = store.read_ledger(spark, ws).filter((F.col("stage") == "backfill") & (F.col("status") == "ok"))
    last_done = done.agg(F.max("run_date")).first()[0]
    first = start if last_done is None or last_done < start else last_done + dt.timedelta(days=1)
    if first <= end:
        hist = merge.snapshot_history(read_table(spark, folder, "offer_drops"), first, end)
        # An offer becomes a row for each of its days only as it is written. With a file open for every day,
        # a task neither sorts nor moves these rows.
        settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.maxConcurrentOutputFileWriters": str((end - first).days + 1)}
        previous = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            hist.write.mode("overwrite").partitionBy("run_date").parquet(f"{ws}/history")
        finally:
            for key, value in previous.items():
                spark.conf.set(key, value)
        days_written = spark.range(1).select(
            F.explode(F.sequence(F.lit(first), F.lit(end), F.expr("interval 1 day"))).alias("run_date"))
        store.append_ledger(days_written.select(F.lit(None).cast("long").alias("site_id"),
                                                F.lit("backfill").alias("stage"), "run_date",
                                                F.lit("ok").alias("status")), ws)
    schema = T.StructType([T.StructField("run_date", T.DateType())] + SNAPSHOT_SCHEMA.fields)
    return store.read_table_or_empty(spark, ws, "history", schema).select("run_date", *SNAPSHOT_COLUMNS)


# Snapshot versions ------------------------------------------------------------------------

def write_snapshot(spark: SparkSession, folder: str, run_date: str = RUN_DATE, workspace: str | None = None) -> DataFrame:
    """Store merge_daily's snapshot for `run_date` as a new version and read it back."""
    ws = workspace or new_workspace(spark, "write_snapshot")
    path = store.write_snapshot(merge.merge_daily(read_table(spark, folder, "offer_drops"), run_date), ws, run_date)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_snapshot(spark: SparkSession, folder: str, run_date: str = RUN_DATE, workspace: str | None = None) -> DataFrame:
    """Write the snapshot for `run_date`, then load the newest complete version."""
    ws = workspace or new_workspace(spark, "read_snapshot")
    write_snapshot(spark, folder, run_date, ws)
    return store.read_snapshot(spark, ws)


LEDGER_STAGE_OF_TARGET = {"api": "enviar_api", "drive": "enviar_gd"}


def publish(spark: SparkSession, snapshot: DataFrame, ws: str, targets, run_date) -> DataFrame:
    """Write one full copy of `snapshot` per target; a failing target does not stop the others.

    Every attempt writes a new version at the target, so publishing again after a failure or a
    success works alike and readers take the newest complete one.

    Returns (target, ok, rows). Each target gets a ledger entry per site, under the target's
    stage ('enviar_api' for 'api', 'enviar_gd' for 'drive', else 'publish_<target>').
    """
    day = _day(run_date)
    results = []
    sites = snapshot.select("site_id").distinct()
    for target in targets:
        dest = target if "://" in target or target.startswith("/") else f"{ws}/publish/{target}"
        try:
            rows = spark.read.parquet(store.write_version(snapshot, dest, day, "snapshot")).count()
            ok = True
        except Exception:
            ok, rows = False, 0
        results.append((target, ok, int(rows)))
        stage = LEDGER_STAGE_OF_TARGET.get(target, f"publish_{target}")
        store.append_ledger(sites.select("site_id", F.lit(stage).alias("stage"), F.lit(day).alias("run_date"),
                                         F.lit("ok" if ok else "failed").alias("status")), ws)
    return spark.createDataFrame(results, "target string, ok boolean, rows bigint")


def publish_snapshot(spark: SparkSession, folder: str, run_date: str = RUN_DATE, targets=("api", "drive"),
                     workspace: str | None = None) -> DataFrame:
    """Publish the newest complete snapshot (merge_daily's for `run_date`) to every target."""
    ws = workspace or new_workspace(spark, "publish_snapshot")
    write_snapshot(spark, folder, run_date, ws)
    return publish(spark, store.read_snapshot(spark, ws), ws, targets, run_date)


# Drops ------------------------------------------------------------------------------------

def write_drops(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Land good, dated drop rows as one CSV per (site, portal, drop date) and read them back."""
    ws = workspace or new_workspace(spark, "write_drops")
    good = skip_bad_drops(read_table(spark, folder, "offer_drops"))
    rows = (good.withColumn("drop_date", drop_date_of("drop_path"))
            .filter(F.col("drop_date").isNotNull() & F.col("Plataforma").isNotNull()))
    drop_files.write_drops(rows.select("site_id", "drop_date", *OFFER_COLUMNS), f"{ws}/drops", day_col="drop_date")
    return drop_files.read_drop_files(spark, f"{ws}/drops")
