"""The run ledger: which stage succeeded when, and what is still due.

The ledger is an append-only table (site_id, stage, run_date, status, attempt, recorded_at);
a success is status exactly 'ok'. Every query here is one hash aggregate per (site, stage) or
(site, stage, day), plus anti-joins on those keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.schema import STAGES


def last_success(ledger: DataFrame) -> DataFrame:
    """Latest run_date with status 'ok' per (site_id, stage)."""
    return (ledger.filter(F.col("status") == "ok")
            .groupBy("site_id", "stage").agg(F.max("run_date").alias("last_date")))


def pending_runs(ledger: DataFrame, run_date, stages=STAGES, sites: DataFrame | None = None) -> DataFrame:
    """Stages still due on `run_date` per site: those with no 'ok' entry dated run_date or later.

    Candidates are every site with each stage; the stage list is expanded per site with
    explode, so no cross join is planned.
    """
    rd = F.lit(run_date).cast("date")
    sites = ledger.select("site_id").distinct() if sites is None else sites.select("site_id").distinct()
    candidates = sites.select("site_id", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"))
    done = ledger.filter((F.col("status") == "ok") & (F.col("run_date") >= rd)).select("site_id", "stage")
    due = candidates.join(done, ["site_id", "stage"], "left_anti")
    return due.join(last_success(ledger), ["site_id", "stage"], "left").select("site_id", "stage", "last_date")


def stage_attempts(ledger: DataFrame) -> DataFrame:
    """Attempts per (site, stage, run_date): entries, highest attempt, final status (latest
    recorded_at, ties by entry_id) and whether any attempt succeeded."""
    return (ledger.groupBy("site_id", "stage", "run_date")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.max("attempt").alias("max_attempt"),
                 F.max_by(F.struct(F.col("status").alias("s")), F.struct("recorded_at", "entry_id")).alias("_final"),
                 F.bool_or(F.coalesce(F.col("status") == "ok", F.lit(False))).alias("succeeded"))
            .select("site_id", "stage", "run_date", "entries", "max_attempt",
                    F.col("_final.s").alias("final_status"), "succeeded"))
