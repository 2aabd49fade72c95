"""The daily jobs run twice: what changed in between counts, and nothing counts twice.

Pages, drops and offers are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.operators import cards as C
from jobtide.operators import merge
from jobtide.plans import daily
from jobtide.schema import SNAPSHOT_SCHEMA, TABLE_SCHEMAS, VALUE_COLUMNS
from jobtide.sources import store
from jobtide.streaming import scrape

DAY = dt.date(2026, 3, 10)
AT = dt.datetime(2026, 3, 11, 2)


def randstad(*titles, day="10/03/2026"):
    cards = "".join(f'<li><h3>{t}</h3><p class="cards__subtitle">Getafe - Madrid</p><div class="cards__footer">'
                    f'<div class="cards__time-info"><span>desde {day}</span></div></div></li>' for t in titles)
    return f'<div class="rand-job-search-results"><ul>{cards}</ul></div>'


def tecnoempleo(*titles):
    cards = "".join(f'<div><div class="col-10 col-md-9 col-lg-7"><h3><a>{t}</a></h3></div></div>' for t in titles)
    return f'<div class="col-12 col-sm-12 col-md-12 col-lg-9">{cards}</div>'


def trabajoscom(*titles):
    return "".join(f'<div class="listado2014 card oferta"><div class="title-block"><a>{t}</a></div>'
                   '<div class="info-oferta"><span class="fecha">10/03/2026</span></div></div>' for t in titles)


def fetch(page_id, html, site=1, platform="Randstad", page_no=1, status=200, minutes=0):
    return (page_id, site, platform, DAY, page_no, "http://example.org", status, AT + dt.timedelta(minutes=minutes), html)


def write_pages(spark, folder, fetches):
    spark.createDataFrame(fetches, TABLE_SCHEMAS["crawl_pages"]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/crawl_pages.parquet")


def drop(site, day, titles, platform="Randstad", fecha=None):
    landed = dt.datetime.combine(day, dt.time(23))
    return [(f"sites/{site}/historico_scraping/{platform}_{day}.csv", i, landed, site, fecha or str(day), platform, "Madrid", "Getafe", t,
             *["Sin Data"] * 7) for i, t in enumerate(titles, 1)]


def drops(spark, *files):
    return spark.createDataFrame([row for file in files for row in file], TABLE_SCHEMAS["offer_drops"])


def titles(rows):
    return sorted((r.site_id, r.Oferta_Empleo) for r in rows.select("site_id", "Oferta_Empleo").collect())


def test_run_daily_merges_the_scraped_day_into_the_base(spark, scratch):
    write_pages(spark, scratch, [fetch(1, randstad("new")), fetch(2, tecnoempleo("soft"), platform="Tecnoempleo"), fetch(3, randstad(), site=2)])
    old = DAY - dt.timedelta(days=22)
    yesterday = DAY - dt.timedelta(days=1)
    drops(spark, drop(1, yesterday, ["kept", "expired"]), drop(2, old, ["old"])).withColumn(
        "Fecha", F.when(F.col("Oferta_Empleo") == "expired", F.lit(str(old))).otherwise(F.col("Fecha"))
    ).write.parquet(f"{scratch}/offer_drops.parquet")
    ws = f"{scratch}/ws"
    # Site 2 found nothing, so its base stays as it is, old row included.
    want = [(1, "kept"), (1, "new"), (1, "soft"), (2, "old")]
    assert titles(daily.run_daily(spark, scratch, str(DAY), ws)) == want
    metrics = daily.merge_metrics(spark, ws).collect()
    assert [(r.site_id, r.base_rows, r.batch_rows, r.output_rows) for r in metrics] == [(1, 2, 2, 3)]
    write_pages(spark, scratch, [fetch(1, randstad("new")), fetch(4, randstad("newer"), minutes=9), fetch(2, tecnoempleo("soft"), platform="Tecnoempleo")])
    assert titles(daily.run_daily(spark, scratch, str(DAY), ws)) == [(1, "kept"), (1, "newer"), (1, "soft"), (2, "old")]


def test_run_daily_after_a_gap_takes_yesterday_from_the_drops(spark, scratch):
    write_pages(spark, scratch, [fetch(1, randstad("new"))])
    past = [DAY - dt.timedelta(days=n) for n in (5, 1)]
    drops(spark, drop(1, past[0], ["old"]), drop(1, past[1], ["yesterday"])).write.parquet(f"{scratch}/offer_drops.parquet")
    ws = f"{scratch}/ws"
    daily.run_daily(spark, scratch, str(DAY - dt.timedelta(days=4)), ws)
    want = [(1, "new"), (1, "old"), (1, "yesterday")]
    assert titles(daily.run_daily(spark, scratch, str(DAY), ws)) == want
    assert titles(daily.run_daily(spark, scratch, str(DAY), f"{scratch}/fresh")) == want


def test_a_later_drop_is_merged_by_the_next_run_only(spark, scratch):
    next_day = DAY + dt.timedelta(days=1)
    first = [drop(1, DAY, ["a"]), drop(1, next_day, ["b"])]
    ws = f"{scratch}/ws"
    assert titles(daily.daily_etl_run(spark, drops(spark, *first), ws, DAY, next_day)) == [(1, "a"), (1, "b")]
    more = [*first, drop(2, DAY, ["c"]), drop(3, DAY, ["bad"], fecha="10/03/2026")]
    assert titles(daily.daily_etl_run(spark, drops(spark, *more), ws, DAY, next_day)) == [(1, "a"), (1, "b"), (2, "c")]
    daily.daily_etl_run(spark, drops(spark, *more), ws, DAY, next_day)
    metrics = sorted((r.site_id, str(r.run_date), r.base_rows, r.batch_rows, r.output_rows) for r in daily.merge_metrics(spark, ws).collect())
    assert metrics == [(1, "2026-03-10", 0, 1, 1), (1, "2026-03-11", 1, 1, 2), (2, "2026-03-10", 0, 1, 1)]
    bad = spark.read.parquet(store.newest_version(spark, ws, "quarantine")[2])
    assert [r.site_id for r in bad.collect()] == [3]


def test_merging_into_buckets_leaves_the_stored_offers_in_place(spark, scratch):
    days = [DAY + dt.timedelta(days=n) for n in (0, 1, 30)]
    files = [drop(site, d, [f"{i}-{d.day % 2}" for i in range(9)]) for site in (1, 2, 3) for d in days if site != 2 or d == DAY]
    plain = daily.daily_etl_run(spark, drops(spark, *files), f"{scratch}/plain", DAY, days[-1])
    for last in days[1:]:  # the second run goes on from the first one's buckets
        kept = daily.daily_etl_run(spark, drops(spark, *files), f"{scratch}/buckets", DAY, last, buckets=4)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, plain.collect()))
    metrics = [sorted(map(tuple, daily.merge_metrics(spark, f"{scratch}/{ws}").collect())) for ws in ("plain", "buckets")]
    assert metrics[0] == metrics[1]
    base = store.read_buckets(spark, store.newest_version(spark, f"{scratch}/buckets")[2])
    batch = drops(spark, drop(1, days[-1], ["x"])).withColumn("Fecha", F.lit(DAY))
    merge.sites_of(batch, days[-1]).write.parquet(f"{scratch}/sites")
    lines = merge.merge_into_buckets(base, batch, spark.read.parquet(f"{scratch}/sites"), 4)._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    above, at = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < at:
            above, at = [*above, line], depth(line)
    assert above and not any("Exchange" in line for line in above)


def test_large_snapshots_are_kept_in_buckets(spark, scratch, monkeypatch):
    days = [DAY, DAY + dt.timedelta(days=1)]
    files = [drop(site, d, [f"{i}-{d.day % 2}" for i in range(9)]) for site in (1, 2) for d in days]
    run = lambda ws, last: sorted(map(tuple, daily.daily_etl_run(spark, drops(spark, *files), f"{scratch}/{ws}", DAY, last).collect()))
    count = lambda ws: store.bucket_count(store.newest_version(spark, f"{scratch}/{ws}")[2])
    plain = run("plain", days[-1])
    monkeypatch.setattr(daily, "ROWS_PER_BUCKET", 4)
    run("large", DAY)
    first = count("large")
    assert run("large", days[-1]) == plain
    assert count("plain") is None and first == count("large") == 5


@pytest.mark.parametrize("counted", [20_000, 2])
def test_rows_are_counted_for_every_site(spark, scratch, monkeypatch, counted):
    monkeypatch.setattr(daily, "COUNTED_SITES", counted)
    days = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=40)]
    files = [drop(site, d, [f"{d}-{i}" for i in range(site)]) for site in range(1, 5) for d in days if site != 2 or d == DAY]
    daily.daily_etl_run(spark, drops(spark, *files), scratch, DAY, days[-1])
    got = sorted((r.site_id, r.run_date, r.base_rows, r.batch_rows, r.output_rows) for r in daily.merge_metrics(spark, scratch).collect())
    assert got == sorted((s, d, n * s, s, min(n + 1, 2 if d != days[2] else 1) * s) for s in range(1, 5) for n, d in enumerate(days) if s != 2 or d == DAY)


def test_a_version_that_was_not_recorded_is_no_base(spark, scratch):
    ws = f"{scratch}/ws"
    daily.daily_etl_run(spark, drops(spark, drop(1, DAY, ["a"])), ws, DAY, DAY)
    next_day = DAY + dt.timedelta(days=1)
    both = drops(spark, drop(1, DAY, ["a"]), drop(1, next_day, ["b"]))
    # As if a run had stopped after writing the next day's version.
    store.write_snapshot(daily.merge.merge_daily(both, next_day), ws, next_day)
    assert titles(daily.daily_etl_run(spark, both, ws, DAY, next_day)) == [(1, "a"), (1, "b")]
    last = daily.merge_metrics(spark, ws).filter(F.col("run_date") == F.lit(next_day)).collect()
    assert [(r.base_rows, r.batch_rows, r.output_rows) for r in last] == [(1, 1, 2)]


def test_versions_beyond_four_digits_are_read(spark, scratch):
    offer = lambda title: spark.createDataFrame([(1, DAY, "Randstad", "Madrid", "Getafe", title, *["Sin Data"] * 7)], SNAPSHOT_SCHEMA)
    offer("older").write.parquet(f"{scratch}/snapshot/v_{DAY}_9999")
    assert store.write_snapshot(offer("newer"), scratch, DAY).endswith("_10000")
    assert titles(store.read_snapshot(spark, scratch)) == [(1, "newer")]


def test_publishing_twice_and_past_a_failing_target(spark, scratch):
    offers = spark.createDataFrame([(1, DAY, "Randstad", "Madrid", "Getafe", "a", *["Sin Data"] * 7)], SNAPSHOT_SCHEMA)
    blocked = f"{scratch}/blocked"
    open(blocked, "w").close()  # a file where the target's folder should be
    for _ in range(2):
        result = daily.publish(spark, offers, f"{scratch}/ws", ["api", blocked, "drive"], DAY)
        assert [tuple(r) for r in result.collect()] == [("api", True, 1), (blocked, False, 0), ("drive", True, 1)]
    assert titles(store.read_snapshot(spark, f"{scratch}/ws/publish/api")) == [(1, "a")]


def test_replaying_a_micro_batch_changes_nothing(spark, scratch):
    batch = spark.createDataFrame([fetch(1, randstad("a", "b"))], TABLE_SCHEMAS["crawl_pages"])
    for _ in range(2):
        scrape.fold_fetches(batch, 0, scratch)
        offers = store.read_table_or_empty(spark, scratch, "offers", scrape._offers_schema()).filter("site_id is not null")
        assert titles(offers) == [(1, "a"), (1, "b")]


def test_date_is_inherited_only_with_a_date_block(spark):
    rows = [(i, 1, "Trabajoscom", DAY, 1, i, posted, block) for i, (posted, block) in enumerate(
        [("10/03/2026", True), (None, True), (None, None), (None, True), ("9/3/2026", None), (None, False)], 1)]
    cards = spark.createDataFrame(rows, "card_id long, site_id long, platform string, crawl_date date, page_no int, card_pos int, posted string, date_block boolean")
    dates = [r.carried_date for r in C.carry_forward_date(cards).orderBy("card_id").collect()]
    assert dates == [DAY, DAY, None, None, dt.date(2026, 3, 9), None]


def test_a_dated_history_is_written_where_its_rows_are(spark, scratch, monkeypatch):
    """A history has many rows for each offer; they go to the files of their days without being moved."""
    spark.createDataFrame([], TABLE_SCHEMAS["offer_drops"]).write.parquet(f"{scratch}/offer_drops.parquet")
    day = F.date_add(F.lit(dt.date(2026, 1, 5)), (F.col("id") % 3).cast("int"))
    rows = spark.range(0, 60, 1, 2).select(day.alias("run_date"), F.col("id").alias("site_id"), day.alias("Fecha"), *[F.lit("x").alias(c) for c in VALUE_COLUMNS])
    monkeypatch.setattr(merge, "snapshot_history", lambda *_: rows)
    history = daily.snapshot_backfill(spark, scratch, "2026-01-05", "2026-01-07", f"{scratch}/store")
    assert sorted((r.run_date.day, r.site_id) for r in history.collect()) == sorted((5 + i % 3, i) for i in range(60))
    files = history.select("run_date", F.input_file_name().alias("file")).distinct().groupBy("run_date").count().collect()
    assert [r["count"] for r in files] == [2, 2, 2]  # one of each task
