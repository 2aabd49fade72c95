"""Keep-latest merging of offers into the 21-day snapshot.

The snapshot for run date d keeps, per offer key (site_id and the 11 stored columns, NULL equal
to NULL), the row with the greatest Fecha, and drops rows with Fecha < d - 21 days. A day whose
batch is empty leaves a site's snapshot untouched. Because max() is monotone and expiry only
grows, folding day by day from an empty store equals one aggregate over every batch up to L,
the site's latest non-empty batch day, filtered at L - 21 days; that closed form is one
partial/final hash aggregate and no sort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.schema import KEY_COLUMNS, OFFER_COLUMNS, RETENTION_DAYS, SNAPSHOT_COLUMNS, VALUE_COLUMNS
from jobtide.functions.dates import iso_date
from jobtide.sources.drops import batch_files, drop_files, landing_parts
from jobtide.sources.workspace import stored


def _date(d):
    return F.lit(d).cast("date") if not hasattr(d, "_jc") else d


def retain_recent(df: DataFrame, run_date, days: int = RETENTION_DAYS) -> DataFrame:
    """Keep rows with Fecha >= run_date - days: 22 calendar days, no upper bound."""
    return df.filter(F.col("Fecha") >= F.date_sub(_date(run_date), days))


def dedup_latest(df: DataFrame, order_col: str = "Fecha", keys=None) -> DataFrame:
    """One row per key with the greatest `order_col`; the key defaults to KEY_COLUMNS.

    For the full key this is a plain max() aggregate: idempotent, order-free and combined
    map-side, so a key repeated across every file and day costs one row per task.
    """
    keys = list(keys or KEY_COLUMNS)
    cols = [c for c in df.columns if c not in keys and c != order_col]
    if cols:
        raise ValueError(f"columns outside key and order column: {cols}; use dedup_latest_by")
    return df.groupBy(*keys).agg(F.max(order_col).alias(order_col))


def dedup_latest_by(df: DataFrame, keys, order_col: str = "Fecha") -> DataFrame:
    """One whole row per narrower key, taken from the rows with the greatest `order_col`.

    max_by over a struct is an aggregate, so it combines map-side like max(); among rows tied
    on the date any one row is returned whole.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def batch_rows(drops: DataFrame) -> DataFrame:
    """Every row of every day's batch: current rows of good, dated files that landed on or
    before their own day (Caracas time). Columns: drop_path, drop_date and the snapshot columns.

    The rows meet the per-file facts in one join on (drop_path, landed_at). The facts hold one row
    per file; beyond the broadcast threshold the join shuffles the rows once.
    """
    files = batch_files(drop_files(drops))
    return (drops.join(files, ["drop_path", "landed_at"])
            .select("drop_path", "drop_date", "site_id", iso_date("Fecha").alias("Fecha"), *VALUE_COLUMNS))


def batch_parts(drops: DataFrame, end=None) -> DataFrame:
    """(site_id, drop_date, rows): row counts of every day's batch per site, from the per-landing
    counts and file facts alone, so no offer row is read. `end` bounds drop_date."""
    parts = landing_parts(drops)
    files = batch_files(drop_files(drops, parts))
    if end is not None:
        files = files.filter(F.col("drop_date") <= _date(end))
    return (parts.join(files, ["drop_path", "landed_at"])
            .groupBy("site_id", "drop_date").agg(F.sum("rows").alias("rows")))


def batch_days(batches: DataFrame) -> DataFrame:
    """Distinct (site_id, drop_date) with a non-empty batch."""
    return batches.select("site_id", "drop_date").distinct()


def merge_daily(drops: DataFrame, run_date, days: int = RETENTION_DAYS) -> DataFrame:
    """Snapshot(run_date) per site, folded from an empty store over every daily batch.

    L is each site's latest batch day <= run_date. It comes from the per-landing counts, and so does
    each file's newest Fecha: files with nothing recent enough to keep are left out before their rows
    are read into the join. These facts are stored first, as they also say how old a row may be at most. The rows meet one table of file facts, then the aggregate. The expiry
    filter runs before it, which is equivalent, since a key whose greatest date is old has only old rows.
    """
    parts = landing_parts(drops)
    files = batch_files(drop_files(drops, parts)).filter(F.col("drop_date") <= _date(run_date))
    batches = parts.join(files, ["drop_path", "landed_at"]).select("drop_path", "landed_at", "site_id", "drop_date", "newest")
    last = batches.groupBy("site_id").agg(F.date_sub(F.max("drop_date"), days).alias("_oldest"))
    live = stored(batches.join(last, "site_id").filter(F.col("newest") >= F.col("_oldest")).drop("drop_date", "newest"), "live_files")
    # Good files write dates so that they sort as text. Parquet then skips the row groups in which all are too old.
    oldest = live.agg(F.min("_oldest").cast("string")).first()[0]
    rows = (drops.filter(F.col("Fecha") >= F.lit(oldest)).join(live, ["drop_path", "landed_at", "site_id"])
            .select("site_id", iso_date("Fecha").alias("Fecha"), *VALUE_COLUMNS, "_oldest")
            .filter(F.col("Fecha") >= F.col("_oldest")))
    return rows.groupBy(*KEY_COLUMNS).agg(F.max("Fecha").alias("Fecha")).select(*SNAPSHOT_COLUMNS)


def merge_batch(base: DataFrame, batch: DataFrame, run_date, days: int = RETENTION_DAYS) -> DataFrame:
    """One daily merge: union a site's base with its batch, keep latest, expire.

    Sites without batch rows keep their base rows untouched, old rows included. One hash
    aggregate over base and batch; expiry is decided after it (a key's max is old exactly when
    all its rows are), joined to the day's distinct batch sites, a table of at most one row per
    site that AQE broadcasts when it is small.

    Where the batch has a column `merged_to`, its site was already merged up to that day, and rows
    expire by the later of the two days.
    """
    merged = (base.select(*SNAPSHOT_COLUMNS).unionByName(batch.select(*SNAPSHOT_COLUMNS))
              .groupBy(*KEY_COLUMNS).agg(F.max("Fecha").alias("Fecha")))
    return _unexpired(merged, sites_of(batch, run_date), days).select(*SNAPSHOT_COLUMNS)


def sites_of(batch: DataFrame, run_date) -> DataFrame:
    """(site_id, _day): the sites of a batch and the day by which their rows expire."""
    day = F.greatest(_date(run_date), F.col("merged_to")) if "merged_to" in batch.columns else _date(run_date)
    return batch.groupBy("site_id").agg(F.max(day).alias("_day"))


def _unexpired(merged: DataFrame, sites: DataFrame, days: int) -> DataFrame:
    return merged.join(sites, "site_id", "left").filter(F.col("_day").isNull() | (F.col("Fecha") >= F.date_sub("_day", days)))


def merge_into_buckets(base: DataFrame, batch: DataFrame, sites: DataFrame, buckets: int, days: int = RETENTION_DAYS) -> DataFrame:
    """As merge_batch, for a base that lies in buckets by `offer_hash`.

    Only the batch is shuffled, into the same buckets; base, aggregate and result stay where they are. That holds while
    `sites`, with sites_of the batch, is a stored table small enough to be broadcast.
    """
    own = batch.select(F.xxhash64(*KEY_COLUMNS).alias("offer_hash"), *SNAPSHOT_COLUMNS).repartition(buckets, "offer_hash")
    merged = base.unionByName(own).groupBy("offer_hash", *KEY_COLUMNS).agg(F.max("Fecha").alias("Fecha"))
    return _unexpired(merged, sites, days).select("offer_hash", *SNAPSHOT_COLUMNS)


def snapshot_spans(drops: DataFrame, end_date, days: int = RETENTION_DAYS) -> DataFrame:
    """For every offer key, the day ranges over which it sits in the snapshot, and its Fecha.

    Per key the latest Fecha over batches up to L is a running max that steps at the key's
    batch days b1 < b2 < ...; step j holds on batch days L in [b_j, b_{j+1}) while
    L <= M_j + days. A calendar day d shows the snapshot of its site's latest batch day, so the
    step covers calendar days from b_j up to the day before the site's first batch day after
    min(b_{j+1} - 1, M_j + days), capped at end_date. One pre-aggregate per (key, batch day)
    bounds each key's window to the number of days in the span, however often it recurs.

    Columns: the snapshot columns plus `valid_from`, `valid_to` (inclusive dates).
    """
    end = _date(end_date)
    batches = batch_rows(drops).filter(F.col("drop_date") <= end)
    per_day = batches.groupBy(*KEY_COLUMNS, "drop_date").agg(F.max("Fecha").alias("day_max"))
    w = Window.partitionBy(*KEY_COLUMNS).orderBy("drop_date")
    steps = (per_day
             .withColumn("M", F.max("day_max").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("next_b", F.lead("drop_date").over(w)))
    steps = steps.withColumn(
        "hi", F.least(F.coalesce(F.date_sub("next_b", 1), end), F.date_add("M", days), end))
    steps = steps.filter(F.col("hi") >= F.col("drop_date"))
    # Stored first, the calendar is known to be small, so a site's many steps needn't meet in one task.
    out = (steps.join(stored(next_batch_days(batch_parts(drops, end), end), "calendar"), ["site_id", "hi"], "left")
           .withColumn("valid_to", F.coalesce(F.date_sub("next_batch", 1), end))
           .select(*KEY_COLUMNS, F.col("M").alias("Fecha"), F.col("drop_date").alias("valid_from"), "valid_to"))
    return out.select(*SNAPSHOT_COLUMNS, "valid_from", "valid_to")


def site_calendar(sites: DataFrame, start, end) -> DataFrame:
    """One row per site and calendar day from `start` (a column or date) to `end`."""
    return sites.select("site_id", F.explode(F.sequence(start, end, F.expr("interval 1 day"))).alias("day"))


def next_batch_days(batches: DataFrame, end) -> DataFrame:
    """(site_id, hi, next_batch): the site's first batch day strictly after day `hi`.

    A window over each site's calendar, which has one row per day of the span however many
    rows the site holds, so a hot site costs no more than any other.
    """
    days = batch_days(batches).withColumn("is_batch", F.lit(True))
    first = days.groupBy("site_id").agg(F.min("drop_date").alias("first_day"))
    cal = (site_calendar(first, F.col("first_day"), end)
           .join(days.withColumnRenamed("drop_date", "day"), ["site_id", "day"], "left"))
    w = Window.partitionBy("site_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return cal.select("site_id", F.col("day").alias("hi"),
                      F.min(F.when(F.col("is_batch"), F.col("day"))).over(w).alias("next_batch"))


def snapshot_history(drops: DataFrame, start_date, end_date, days: int = RETENTION_DAYS) -> DataFrame:
    """Snapshot(d) for every day d in [start_date, end_date], each row stamped `run_date`.

    The output is the sum of the daily snapshot sizes, which is what a dated history holds;
    each span row expands to its days with one explode, with no further shuffle.
    """
    start = _date(start_date)
    spans = snapshot_spans(drops, end_date, days).filter(F.col("valid_to") >= start)
    return spans.select(
        F.explode(F.sequence(F.greatest("valid_from", start), "valid_to", F.expr("interval 1 day"))).alias("run_date"),
        *SNAPSHOT_COLUMNS)


def merge_metrics_history(drops: DataFrame, start_date, end_date, days: int = RETENTION_DAYS) -> DataFrame:
    """Base, batch and output row counts per site and run date, 0 when empty.

    Output is |Snapshot(d)|, base is |Snapshot(d - 1)| and batch counts Batch(d) with repeats.
    Each span adds +1 on its first day and -1 after its last; a running sum over each site's
    calendar (one row per day) gives the sizes without materializing any snapshot.
    """
    start = _date(start_date)
    end = _date(end_date)
    before = F.date_sub(start, 1)
    spans = snapshot_spans(drops, end, days).filter(F.col("valid_to") >= before)
    edges = F.array(
        F.struct(F.greatest("valid_from", before).alias("day"), F.lit(1).alias("delta")),
        F.struct(F.when(F.col("valid_to") < end, F.date_add("valid_to", 1)).alias("day"), F.lit(-1).alias("delta")))
    deltas = (spans.select("site_id", F.explode(edges).alias("e"))
              .filter(F.col("e.day").isNotNull())
              .groupBy("site_id", F.col("e.day").alias("day")).agg(F.sum("e.delta").alias("delta")))
    sites = drops.select("site_id").distinct()
    w = Window.partitionBy("site_id").orderBy("day")
    sizes = (site_calendar(sites, before, end).join(deltas, ["site_id", "day"], "left")
             .withColumn("output_rows",
                         F.sum(F.coalesce("delta", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
                         .cast("long")))
    sizes = sizes.withColumn("base_rows", F.coalesce(F.lag("output_rows").over(w), F.lit(0)).cast("long"))
    batch_counts = (batch_parts(drops, end).filter(F.col("drop_date") >= start)
                    .select("site_id", F.col("drop_date").alias("day"), F.col("rows").alias("batch_rows")))
    return (sizes.filter(F.col("day") >= start)
            .join(batch_counts, ["site_id", "day"], "left")
            .select("site_id", F.col("day").alias("run_date"), "base_rows",
                    F.coalesce("batch_rows", F.lit(0)).cast("long").alias("batch_rows"),
                    "output_rows"))


def merge_metrics(drops: DataFrame, run_date, days: int = RETENTION_DAYS) -> DataFrame:
    """(site_id, base_rows, batch_rows, output_rows) of the merge run on `run_date`, for every
    site in the drops: |Snapshot(D - 1)|, |Batch(D)| with repeats, |Snapshot(D)|.

    One aggregate per offer key gives both snapshots at once: the greatest Fecha over batches
    before D and over batches up to D; each is kept when it is within retention of the site's
    last batch day before D, resp. up to D. Those days and the batch count come from the file
    facts, so the offer rows are read once.
    """
    rd = _date(run_date)
    counts = batch_parts(drops, rd)
    lasts = counts.groupBy("site_id").agg(
        F.max("drop_date").alias("L_out"),
        F.max(F.when(F.col("drop_date") < rd, F.col("drop_date"))).alias("L_base"),
        F.sum(F.when(F.col("drop_date") == rd, F.col("rows"))).alias("batch_rows"))
    per_key = (batch_rows(drops).filter(F.col("drop_date") <= rd)
               .groupBy(*KEY_COLUMNS)
               .agg(F.max(F.when(F.col("drop_date") < rd, F.col("Fecha"))).alias("M_base"),
                    F.max("Fecha").alias("M_out")))
    sizes = (per_key.join(lasts, "site_id")
             .groupBy("site_id")
             .agg(F.count(F.when(F.col("M_base") >= F.date_sub("L_base", days), True)).alias("base_rows"),
                  F.count(F.when(F.col("M_out") >= F.date_sub("L_out", days), True)).alias("output_rows")))
    sites = drops.select("site_id").distinct()
    return (sites.join(sizes, "site_id", "left").join(lasts.select("site_id", "batch_rows"), "site_id", "left")
            .select("site_id",
                    F.coalesce("base_rows", F.lit(0)).cast("long").alias("base_rows"),
                    F.coalesce("batch_rows", F.lit(0)).cast("long").alias("batch_rows"),
                    F.coalesce("output_rows", F.lit(0)).cast("long").alias("output_rows")))


def duplicate_sightings(good: DataFrame) -> DataFrame:
    """(drop_path, offer key, Fecha) seen two or more times among a file's current rows."""
    return (good.groupBy("drop_path", "site_id", *OFFER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


__all__ = [
    "batch_rows", "dedup_latest", "dedup_latest_by", "duplicate_sightings", "merge_batch", "merge_daily",
    "merge_metrics", "merge_metrics_history", "retain_recent", "snapshot_history", "snapshot_spans",
    "VALUE_COLUMNS",
]
