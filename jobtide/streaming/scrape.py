"""Extract offers continuously from fetched pages as they arrive.

The source is a folder where fetch records (the crawl_pages layout, html included) arrive as
files. Each micro-batch, in foreachBatch:

1. appends the batch's fetches, without html, to a fetch log;
2. parses each new HTTP 200 fetch once and appends its cards to a card store partitioned by
   portal and crawl day, tagged with the fetch (a later 200 fetch of a page replaces it);
3. for the (portal, day) partitions the batch touched, re-derives the crawls' kept offers from
   the current cards (acceptance, cutoff, conform) and overwrites just those partitions of the
   offers table;
4. writes the drop file of every touched crawl that is complete: its latest fetch answered 200
   and either read page 29 or a read page stopped it.

Only touched partitions are recomputed and pages are never parsed twice. The log and the cards are
kept by micro-batch: replaying one after a restart replaces what it wrote before, so a restart from
the checkpoint changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.operators import cards as C
from jobtide.operators.crawl import page_cards
from jobtide.schema import MAX_PAGE, OFFER_COLUMNS, TABLE_SCHEMAS
from jobtide.sources import drop_files, store
from jobtide.sources.pages import read_pages

FETCH_SCHEMA = TABLE_SCHEMAS["crawl_pages"]
FETCH_LOG_COLUMNS = ["page_id", "site_id", "platform", "crawl_date", "page_no", "status", "fetched_at"]
OFFER_KEY = ["site_id", "page_no", "card_pos"]


def _overwrite_partitions(df: DataFrame, path: str, by) -> None:
    """Replace the partitions that `df` has rows of. A partition is one file or, if it is large, several,
    where every task would else write a small file for each partition."""
    spark = df.sparkSession
    df = df.hint("rebalance", *map(F.col, by))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _cards_schema(spark) -> T.StructType:
    return page_cards(spark.createDataFrame([], FETCH_SCHEMA)).schema


def fold_fetches(batch: DataFrame, batch_id: int, ws: str, max_page: int = MAX_PAGE) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        number = F.lit(batch_id).alias("batch")
        _overwrite_partitions(batch.select(*FETCH_LOG_COLUMNS, number), f"{ws}/fetches", ["batch", "crawl_date"])
        _overwrite_partitions(page_cards(read_pages(batch)).select("*", number), f"{ws}/cards", ["batch", "platform", "crawl_date"])
        touched = [(r.platform, r.crawl_date) for r in batch.select("platform", "crawl_date").distinct().collect()]
        if not touched:
            return
        _refresh(spark, ws, touched, max_page)
    finally:
        batch.unpersist()


def _prune(touched):
    """Filter on the partition columns: the days and portals the batch touched (a superset of
    the touched pairs, which only means a few more partitions are recomputed unchanged)."""
    days = sorted({d for _, d in touched})
    platforms = sorted({p for p, _ in touched})
    return F.col("crawl_date").isin(days) & F.col("platform").isin(platforms)


def _refresh(spark: SparkSession, ws: str, touched, max_page: int) -> None:
    prune = _prune(touched)
    log_schema = T.StructType([FETCH_SCHEMA[c] for c in FETCH_LOG_COLUMNS])
    fetches = spark.read.schema(log_schema).parquet(f"{ws}/fetches").filter(prune)
    cards = spark.read.schema(_cards_schema(spark)).parquet(f"{ws}/cards").filter(prune)
    current = (fetches.filter(F.col("status") == 200)
               .groupBy(*C.CRAWL, "page_no")
               .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    live = cards.join(current.select("page_id"), "page_id", "left_semi")
    flagged = C.accept_today(live).persist()
    try:
        offers = C.conform_offers(C.crawl_cutoff(flagged, max_page=max_page)).select(*OFFER_KEY, *OFFER_COLUMNS)
        # One marker row per recomputed partition, so a partition left without offers is still
        # replaced rather than keeping rows of an earlier fetch.
        markers = fetches.select(F.col("platform").alias("portal"), F.col("crawl_date").alias("crawl_day")).distinct()
        rows = (offers.withColumn("portal", F.col("Plataforma")).withColumn("crawl_day", F.col("Fecha"))
                .unionByName(markers, allowMissingColumns=True))
        # Dynamic overwrite replaces a partition with all files this job writes to it, so a large
        # day isn't gathered into one task.
        _overwrite_partitions(rows, f"{ws}/offers", ["portal", "crawl_day"])
        written = (spark.read.schema(_offers_schema()).parquet(f"{ws}/offers")
                   .filter(F.col("crawl_day").isin(sorted({d for _, d in touched}))
                           & F.col("portal").isin(sorted({p for p, _ in touched}))
                           & F.col("site_id").isNotNull()))
        last = (fetches.groupBy(*C.CRAWL)
                .agg(F.max_by(F.struct("page_no", "status"), F.struct("fetched_at", "page_id")).alias("last")))
        stops = C.stop_pages(flagged, max_page)
        complete = (last.join(stops, C.CRAWL, "left")
                    .filter((F.col("last.status") == 200)
                            & ((F.col("last.page_no") >= max_page)
                               | F.coalesce(F.col("stop_page") <= F.col("last.page_no"), F.lit(False))))
                    .select("site_id", F.col("platform").alias("Plataforma"), F.col("crawl_date").alias("Fecha")))
        done = written.join(complete, ["site_id", "Plataforma", "Fecha"], "left_semi")
        drop_files.write_drops(done.select("site_id", *OFFER_COLUMNS), f"{ws}/drops", crawled=complete)
    finally:
        flagged.unpersist()


def _offers_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.LongType() if c == "site_id" else T.IntegerType()) for c in OFFER_KEY]
                        + list(drop_files.OFFER_SCHEMA.fields)
                        + [T.StructField("portal", T.StringType()), T.StructField("crawl_day", T.DateType())])


def stream_scrape_pages(spark: SparkSession, source: str, ws: str, checkpoint: str | None = None,
                        files_per_batch: int = 2, max_page: int = MAX_PAGE) -> DataFrame:
    """Run the extraction over every fetch file available in `source`; returns all kept offers
    (site_id, page_no, card_pos and the 12 columns)."""
    checkpoint = checkpoint or f"{ws}/_checkpoint"
    fetched = spark.readStream.schema(FETCH_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (fetched.writeStream
             .foreachBatch(lambda df, batch_id: fold_fetches(df, batch_id, ws, max_page))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    out = store.read_table_or_empty(spark, ws, "offers", _offers_schema())
    return out.filter(F.col("site_id").isNotNull()).select(*OFFER_KEY, *OFFER_COLUMNS)
