"""Laws of keep-latest merging and the restartable daily jobs, on drops made up here: a late
file, a rerun that replaces a file, a bad file and an offer repeated across days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.operators import merge
from jobtide.plans import daily, jobs
from jobtide.schema import SNAPSHOT_COLUMNS, TABLE_SCHEMAS
from jobtide.sources import store
from jobtide.sources.drops import skip_bad_drops
from jobtide.sources.workspace import new_workspace
from tests.compare import rows_of_spark


def landing(site, plat, day, landed, rows):
    path = f"sites/{site}/historico_scraping/{plat}_{day}.csv"
    out = []
    for i, (fecha, title) in enumerate(rows, start=1):
        out.append((path, i, landed, site, fecha, plat, "Madrid", "Getafe", title, "SD", "Sin data", "Sin Data",
                    "Sin Data", "Sin Data", "Acme", "Sin Data"))
    return out


def ts(day, hour):
    return dt.datetime.fromisoformat(f"{day}T{hour:02d}:00:00")


ROWS = (
    landing(1, "Randstad", "2026-01-05", ts("2026-01-06", 2), [("2026-01-05", "a"), ("2026-01-05", "a"), ("2026-01-04", "b")])
    + landing(1, "Randstad", "2026-01-06", ts("2026-01-07", 1), [("2026-01-06", "a"), ("2026-01-06", "c")])
    # landed two days late: never in a daily batch
    + landing(1, "Randstad", "2026-01-07", ts("2026-01-10", 1), [("2026-01-07", "late")])
    # a rerun replaces the first landing
    + landing(1, "Tecnoempleo", "2026-01-08", ts("2026-01-09", 1), [("2026-01-08", "old")])
    + landing(1, "Tecnoempleo", "2026-01-08", ts("2026-01-09", 3), [("2026-01-08", "new")])
    # a bad file is skipped whole
    + landing(1, "Trabajoscom", "2026-01-09", ts("2026-01-10", 2), [("2026-01-09", "bad1"), ("05/01/2026", "bad2")])
    + landing(1, "Randstad", "2026-02-10", ts("2026-02-11", 1), [("2026-02-10", "d")])
    + landing(2, "Randstad", "2026-01-05", ts("2026-01-06", 1), [("2026-01-05", "a")])
    + landing(1, "Randstad", "copia", ts("2026-01-06", 1), [("2026-01-05", "stray")])
)


def drops(spark):
    return spark.createDataFrame(ROWS, TABLE_SCHEMAS["offer_drops"])


def titles(df):
    return sorted((r.site_id, r.Oferta_Empleo, str(r.Fecha)) for r in df.collect())


def test_merge_daily_rules(spark):
    got = titles(merge.merge_daily(drops(spark), "2026-01-12"))
    assert got == [(1, "a", "2026-01-06"), (1, "b", "2026-01-04"), (1, "c", "2026-01-06"),
                   (1, "new", "2026-01-08"), (2, "a", "2026-01-05")]
    # site 1's batch of 02-10 expires everything older than 01-20; site 2 keeps its old row
    assert titles(merge.merge_daily(drops(spark), "2026-02-10")) == [(1, "d", "2026-02-10"), (2, "a", "2026-01-05")]


def test_dedup_is_idempotent_and_order_free(spark):
    good = skip_bad_drops(drops(spark)).select(*SNAPSHOT_COLUMNS)
    once = merge.dedup_latest(good).select(*SNAPSHOT_COLUMNS)
    assert rows_of_spark(merge.dedup_latest(once), SNAPSHOT_COLUMNS) == rows_of_spark(once, SNAPSHOT_COLUMNS)
    doubled = good.unionByName(good.orderBy(F.rand(7)))
    assert rows_of_spark(merge.dedup_latest(doubled), SNAPSHOT_COLUMNS) == rows_of_spark(once, SNAPSHOT_COLUMNS)


def test_empty_batch_keeps_base(spark):
    base = merge.merge_daily(drops(spark), "2026-01-06")
    empty = base.limit(0)
    assert titles(merge.merge_batch(base, empty, "2026-03-01")) == titles(base)


def test_history_matches_daily_closed_form(spark):
    hist = merge.snapshot_history(drops(spark), "2026-01-05", "2026-02-12")
    for day in ["2026-01-05", "2026-01-08", "2026-01-30", "2026-02-12"]:
        at = hist.filter(F.col("run_date") == F.lit(day).cast("date")).drop("run_date")
        assert titles(at) == titles(merge.merge_daily(drops(spark), day)), day


def test_daily_loop_equals_closed_form_and_resumes(spark):
    ws = new_workspace(spark, "test_daily")
    part = daily.daily_etl_run(spark, drops(spark), ws, "2026-01-05", "2026-01-08")
    assert titles(part) == titles(merge.merge_daily(drops(spark), "2026-01-08"))
    versions = len(store.complete_versions(spark, ws))
    full = daily.daily_etl_run(spark, drops(spark), ws, "2026-01-05", "2026-02-12")
    assert titles(full) == titles(merge.merge_daily(drops(spark), "2026-02-12"))
    after = len(store.complete_versions(spark, ws))
    again = daily.daily_etl_run(spark, drops(spark), ws, "2026-01-05", "2026-02-12")
    assert titles(again) == titles(full)
    assert len(store.complete_versions(spark, ws)) == after > versions
    metrics = daily.merge_metrics(spark, ws).filter("run_date = '2026-02-10'").first()
    assert (metrics.base_rows, metrics.batch_rows, metrics.output_rows) == (4, 1, 1)
    etl = store.read_ledger(spark, ws).filter("stage = 'etl'")
    assert etl.count() == etl.select("site_id", "run_date").distinct().count()


def test_metrics_history_counts(spark):
    hist = {(r.site_id, str(r.run_date)): (r.base_rows, r.batch_rows, r.output_rows)
            for r in merge.merge_metrics_history(drops(spark), "2026-01-05", "2026-02-12").collect()}
    assert hist[(1, "2026-01-05")] == (0, 3, 2)
    assert hist[(1, "2026-01-06")] == (2, 2, 3)
    assert hist[(1, "2026-01-07")] == (3, 0, 3)
    assert hist[(1, "2026-02-10")] == (4, 1, 1)
    assert hist[(2, "2026-02-12")] == (1, 0, 1)
    assert len(hist) == 2 * 39


def test_metrics_of_one_day_equal_history(spark):
    hist = merge.merge_metrics_history(drops(spark), "2026-01-05", "2026-02-12")
    for day in ["2026-01-05", "2026-01-06", "2026-01-07", "2026-02-10", "2026-02-12"]:
        want = sorted((r.site_id, r.base_rows, r.batch_rows, r.output_rows)
                      for r in hist.filter(F.col("run_date") == F.lit(day).cast("date")).collect())
        got = sorted(tuple(r) for r in merge.merge_metrics(drops(spark), day).collect())
        assert got == want, day


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_by_title_is_one_whole_row_of_the_last_day(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    latest = jobs.dedup_latest_by_title(spark, folder)
    given = {}
    for r in jobs.skip_bad_drops(spark, folder).select(*latest.columns).collect():
        given.setdefault(tuple(r)[:4], []).append(tuple(r))
    got = [tuple(r) for r in latest.collect()]
    assert len(got) == len(given) and {r[:4] for r in got} == set(given)
    assert all(r in given[r[:4]] and r[4] == max(other[4] for other in given[r[:4]]) for r in got)
