"""Drop files: which landing of a file is current, which files are bad, and their dates.

A drop is one CSV file per site, portal and day, `.../<Plataforma>_<YYYY-MM-DD>.csv`. The
`offer_drops` table holds one row per landed CSV line; a rerun lands a file again and the latest
landing replaces the earlier ones. A file is bad when a current row's Fecha is not a real
YYYY-MM-DD date; bad files are quarantined whole, so a merge never keeps half a file.

Everything here is aggregate-then-join: per-file facts are computed with a partial/final hash
aggregate over (drop_path, landed_at), which stays small however hot one file is, and joined
back on both columns so only current rows survive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import business_date, is_iso_date, iso_date
from jobtide.functions.text import clean_text
from jobtide.schema import OFFER_COLUMNS, VALUE_COLUMNS

DROP_TEXT_COLUMNS = ["drop_path", "site_id"] + OFFER_COLUMNS + ["line_no"]


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def drop_date_of(path) -> Column:
    """The date in a drop file name: its second '_' field without '.csv', stripped, when that
    is a real YYYY-MM-DD date; else NULL, and dated jobs ignore the file."""
    field = clean_text(F.replace(F.get(F.split(file_name(path), "_", -1), 1), F.lit(".csv"), F.lit("")))
    return iso_date(field)


def landing_parts(drops: DataFrame) -> DataFrame:
    """One row per (drop_path, landed_at, site_id) with its row and bad-row counts and latest Fecha."""
    return (drops.groupBy("drop_path", "landed_at", "site_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(iso_date("Fecha")).alias("newest"),
                 F.sum((~is_iso_date("Fecha")).cast("long")).alias("bad_rows")))


def landings(drops: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """One row per landing (drop_path, landed_at) with its row and bad-row counts."""
    parts = landing_parts(drops) if parts is None else parts
    return (parts.groupBy("drop_path", "landed_at")
            .agg(F.first("site_id", ignorenulls=True).alias("site_id"),
                 F.sum("rows").alias("rows"),
                 F.sum("bad_rows").alias("bad_rows")))


def drop_files(drops: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """One row per drop file: its current landing and whether that landing is good.

    Columns: drop_path, site_id, landed_at (current), landings, rows, bad_rows, good,
    drop_date, landed_date (business date of the current landing), on_time.

    The file-name date is read from the aggregate's output (`cur.path`), once per file: a
    filter on it then stays above the aggregate and is never copied onto the rows of the
    drops, which it would be if it were written on the grouping column.
    """
    files = (landings(drops, parts).groupBy("drop_path")
             .agg(F.max_by(F.struct("landed_at", "site_id", "rows", "bad_rows", F.col("drop_path").alias("path")),
                           "landed_at").alias("cur"),
                  F.count(F.lit(1)).alias("landings")))
    return (files.select(
        "drop_path",
        F.col("cur.site_id").alias("site_id"),
        F.col("cur.landed_at").alias("landed_at"),
        "landings",
        F.col("cur.rows").alias("rows"),
        F.col("cur.bad_rows").alias("bad_rows"),
        drop_date_of(F.col("cur.path")).alias("drop_date"))
        .withColumn("good", F.col("bad_rows") == 0)
        .withColumn("landed_date", business_date("landed_at"))
        .withColumn("on_time", F.coalesce(F.col("landed_date") <= F.col("drop_date"), F.lit(False))))


def current_rows(drops: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Rows of each file's current landing, with the file's facts attached
    (good, drop_date, on_time)."""
    files = drop_files(drops) if files is None else files
    facts = files.select("drop_path", "landed_at", "good", "drop_date", "on_time")
    return drops.join(facts, ["drop_path", "landed_at"], "inner")


def read_drops(drops: DataFrame) -> DataFrame:
    """Current rows of every file, good or bad, all values text exactly as stored."""
    return current_rows(drops).select(*DROP_TEXT_COLUMNS)


def skip_bad_drops(drops: DataFrame) -> DataFrame:
    """Current rows of good files only, Fecha as a date. A bad file gives no row at all."""
    rows = current_rows(drops).filter("good")
    return rows.select("drop_path", "site_id", "line_no", iso_date("Fecha").alias("Fecha"), *VALUE_COLUMNS)


def batch_files(files: DataFrame) -> DataFrame:
    """(drop_path, landed_at, drop_date) of the current landing of every good, dated file that
    landed on or before its own day: the files a daily batch takes."""
    return (files.filter(F.col("good") & F.col("on_time") & F.col("drop_date").isNotNull())
            .select("drop_path", "landed_at", "drop_date"))


def bad_drop_files(drops: DataFrame) -> DataFrame:
    """The quarantine list: bad files with their current landing and row counts."""
    return (drop_files(drops).filter(~F.col("good"))
            .select("drop_path", "site_id", "landed_at", "rows", "bad_rows"))


def cast_fecha(drops: DataFrame) -> DataFrame:
    """Every current row with Fecha checked and cast; `valid` is false for anything not a real
    YYYY-MM-DD date, NULL included."""
    rows = current_rows(drops)
    return rows.select("drop_path", "line_no", "landed_at", "Fecha",
                       iso_date("Fecha").alias("fecha_date"), is_iso_date("Fecha").alias("valid"))


def drop_catalog(drops: DataFrame) -> DataFrame:
    """Every drop file with its portal and file-name date (NULL for stray names)."""
    files = drop_files(drops)
    return files.select(
        "drop_path", "site_id",
        file_name("drop_path").alias("file_name"),
        F.substring_index(file_name("drop_path"), "_", 1).alias("platform"),
        "drop_date",
        F.col("landings").cast("long").alias("landings"),
        F.col("landed_at").alias("last_landed_at"))


def select_daily_drops(drops: DataFrame, run_date) -> DataFrame:
    """Current rows, as text, of files whose file name carries `run_date`, good or bad."""
    rows = current_rows(drops)
    return rows.filter(F.col("drop_date") == F.lit(run_date).cast("date")).select(*DROP_TEXT_COLUMNS)


def expired_files(drops: DataFrame, run_date, days: int) -> DataFrame:
    """Drop files dated on or before run_date - days; reported, never deleted."""
    cutoff = F.date_sub(F.lit(run_date).cast("date"), days)
    return (drop_files(drops).filter(F.col("drop_date") <= cutoff)
            .select("drop_path", "site_id", "drop_date"))


def late_drops(drops: DataFrame) -> DataFrame:
    """Good dated files whose current landing fell after their own day (never merged daily)."""
    files = drop_files(drops)
    late = files.filter(F.col("good") & F.col("drop_date").isNotNull()
                        & (F.col("landed_date") > F.col("drop_date")))
    return late.select("drop_path", "site_id", "drop_date", "landed_at",
                       F.datediff("landed_date", "drop_date").cast("int").alias("days_late"),
                       F.col("rows").cast("long").alias("rows"))


def replaced_landings(drops: DataFrame) -> DataFrame:
    """Files landed more than once, with what the last landing dropped from the first."""
    per_landing = landings(drops)
    files = (per_landing.groupBy("drop_path")
             .agg(F.first("site_id", ignorenulls=True).alias("site_id"),
                  F.count(F.lit(1)).alias("landings"),
                  F.min_by(F.struct("landed_at", "rows"), "landed_at").alias("first"),
                  F.max_by(F.struct("landed_at", "rows"), "landed_at").alias("last"))
             .filter(F.col("landings") >= 2)
             .select("drop_path", "site_id", "landings",
                     F.col("first.landed_at").alias("first_landed_at"),
                     F.col("last.landed_at").alias("last_landed_at"),
                     F.col("first.rows").alias("first_rows"),
                     F.col("last.rows").alias("last_rows")))
    ends = files.select("drop_path", "first_landed_at", "last_landed_at")
    first_rows = (drops.join(ends.withColumnRenamed("first_landed_at", "landed_at"), ["drop_path", "landed_at"])
                  .select("drop_path", *OFFER_COLUMNS))
    last_rows = (drops.join(ends.withColumnRenamed("last_landed_at", "landed_at"), ["drop_path", "landed_at"])
                 .select("drop_path", *OFFER_COLUMNS).distinct())
    cond = [first_rows["drop_path"] == last_rows["drop_path"]] + [
        first_rows[c].eqNullSafe(last_rows[c]) for c in OFFER_COLUMNS]
    dropped = (first_rows.join(last_rows, cond, "left_anti")
               .groupBy("drop_path").agg(F.count(F.lit(1)).alias("dropped_rows")))
    return (files.join(dropped, "drop_path", "left")
            .select("drop_path", "site_id", F.col("landings").cast("long").alias("landings"),
                    "first_landed_at", "last_landed_at",
                    F.col("first_rows").cast("long").alias("first_rows"),
                    F.col("last_rows").cast("long").alias("last_rows"),
                    F.coalesce("dropped_rows", F.lit(0)).cast("long").alias("dropped_rows")))
