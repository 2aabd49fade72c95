"""Each report on a few drops and pages made up for the test, with the rows it must give written out."""

import datetime as dt

import pytest

from jobtide.plans import jobs, reports
from jobtide.schema import TABLE_SCHEMAS, VALUE_COLUMNS
from jobtide.sources.store import complete_versions
from tests.test_daily import fetch, randstad, write_pages

START = dt.date(2026, 3, 2)  # a Monday


def day(n):
    return START + dt.timedelta(days=n)


def drop(n, *offers, site=1, platform="Randstad"):
    """A file of day n; each offer is a title or a dict of its values."""
    path, landed = f"sites/{site}/historico_scraping/{platform}_{day(n)}.csv", dt.datetime.combine(day(n), dt.time(23))
    rows = []
    for i, offer in enumerate(offers, 1):
        values = {"Plataforma": platform, "Provincia": "Málvega", "Localidad": "Getafe", "Empresa": "Acme"} | (
            offer if isinstance(offer, dict) else {"Oferta_Empleo": offer})
        rows.append((path, i, landed, site, str(day(n)), *[values.get(c, "Sin Data") for c in VALUE_COLUMNS]))
    return rows


@pytest.fixture()
def tables(spark, scratch):
    def write(*files):
        rows = [row for file in files for row in file]
        spark.createDataFrame(rows, TABLE_SCHEMAS["offer_drops"]).write.parquet(f"{scratch}/offer_drops.parquet")
        spark.createDataFrame([(1, "Málvega", "malvega", "u"), (2, "Soria", "soria", "u")], TABLE_SCHEMAS["provinces"]).write.parquet(f"{scratch}/provinces.parquet")
        return scratch
    return write


def test_snapshot_changes(spark, tables):
    folder = tables(drop(0, "a", "b"), drop(1, "a"), drop(25, "c"), drop(26, "b"))
    got = reports.snapshot_changes(spark, folder, str(START), str(day(27))).collect()
    assert sorted((r.run_date, r.change, r.Oferta_Empleo, r.Fecha) for r in got) == [
        (day(0), "entered", "a", day(0)), (day(0), "entered", "b", day(0)), (day(25), "entered", "c", day(25)),
        (day(25), "expired", "a", day(1)), (day(25), "expired", "b", day(0)), (day(26), "entered", "b", day(26))]
    net = {}
    for r in got:
        net[r.run_date] = net.get(r.run_date, 0) + (1 if r.change == "entered" else -1)
    history = jobs.merge_metrics_history(spark, folder, str(START), str(day(27))).collect()
    assert all(r.output_rows - r.base_rows == net.get(r.run_date, 0) for r in history)


def test_offer_lifetimes(spark, tables):
    folder = tables(drop(0, "a", "a", "b"), drop(1, "a"), drop(2, "a"), drop(7, "b"), drop(8, "b"))
    got = {r.Oferta_Empleo: (r.first_seen, r.last_seen, r.days_listed, r.relistings) for r in reports.offer_lifetimes(spark, folder).collect()}
    assert got == {"a": (day(0), day(2), 3, 0), "b": (day(0), day(8), 3, 1)}


def test_portal_yield(spark, scratch):
    write_pages(spark, scratch, [
        fetch(1, randstad("a", "b")), fetch(2, randstad("c", "old", day="09/03/2026"), page_no=2), fetch(3, randstad("d"), page_no=3),
        fetch(4, None, status=500, platform="Tecnoempleo"), fetch(5, randstad("a", "b", "e"), minutes=3)])
    got = {r.platform: tuple(r)[2:] for r in reports.portal_yield(spark, scratch).collect()}
    assert got == {"Randstad": (3, 6, 4, 3), "Tecnoempleo": (0, 0, 0, 0)}


def test_expired_versions_are_kept_and_listed(spark, tables, scratch):
    folder = tables(drop(0, "a"), drop(2, "b"), drop(3, "c"))
    got = reports.expired_versions(spark, folder, str(day(5)), f"{scratch}/ws").collect()
    assert sorted(map(tuple, got)) == [(day(0), 1), (day(2), 2)]
    assert len(complete_versions(spark, f"{scratch}/ws")) == 3


def test_skill_demand(spark, tables):
    offer = lambda title, skills: {"Oferta_Empleo": title, "Requisitos": skills}
    folder = tables(drop(0, offer("a", "SQL -Java -sql"), offer("b", "java"), offer("c", "Sin Data"), offer("d", "")),
                    drop(6, offer("a", "SQL -Java -sql")), drop(7, offer("a", "C++ - ")), drop(0, offer("b", "java"), site=2))
    got = sorted(map(tuple, reports.skill_demand(spark, folder).collect()))
    assert got == [(day(0), "java", 2, 1.0), (day(0), "sql", 1, 0.5), (day(7), "c++", 1, 1.0)]


def test_scraper_drift(spark, tables):
    pay = lambda *values: [{"Oferta_Empleo": str(i), "Salario": v} for i, v in enumerate(values)]
    folder = tables(drop(0, *pay("1 €", None)), drop(1, *pay(" sin DATA ", "", "2 €", "3 €")), drop(8, *pay("4 €")), drop(16, *pay(None)))
    got = {r.drop_date: (r.offers, r.missing, r.missing_share, r.usual_share) for r in reports.scraper_drift(spark, folder).filter("field = 'Salario'").collect()}
    assert got == {day(0): (2, 1, 0.5, None), day(1): (4, 2, 0.5, 0.5), day(8): (1, 0, 0.0, 0.5), day(16): (1, 1, 1.0, None)}


def test_pay_by_province(spark, tables):
    offer = lambda title, pay, province: {"Oferta_Empleo": title, "Salario": pay, "Provincia": province}
    offers = [offer("a", "20.043-25.801 €/año", " malvega"), offer("b", "10,50 €/hora", "MÁLVEGA"), offer("c", "12 €/hora", "Málvega "),
              offer("d", "1,2,3 €/mes", "Soria"), offer("e", "900 €/mes", "Elsewhere"), offer("f", "30.000 b/a", None), offer("g", "30.000", "Soria")]
    folder = tables(drop(0, *offers), drop(0, *offers, site=2))
    got = {(r.province, r.period): tuple(r)[2:] for r in reports.pay_by_province(spark, folder, str(day(0))).collect()}
    assert got == {("Málvega", "year"): (1, 22922.0, 22922.0, 22922.0), ("Málvega", "hour"): (2, 10.5, 11.25, 12.0),
                   (None, "month"): (1, 900.0, 900.0, 900.0), (None, "year"): (1, 30000.0, 30000.0, 30000.0)}


def test_cross_portal_offers(spark, tables):
    offer = lambda title, company="Acme": {"Oferta_Empleo": title, "Empresa": company}
    folder = tables(drop(0, offer("Técnico  de \"red\""), offer("x", "Sin Data"), offer("solo")),
                    drop(0, offer(" TECNICO de \"red\" "), offer("x", "sin data"), platform="Tecnoempleo"), drop(0, offer("solo"), site=2, platform="Tecnoempleo"))
    got = sorted((r.site_id, r.Plataforma, r.Oferta_Empleo.strip()[:4], r.also_on) for r in reports.cross_portal_offers(spark, folder, str(day(0))).collect())
    assert got == [(1, "Randstad", "Técn", ["Tecnoempleo"]), (1, "Randstad", "solo", []), (1, "Randstad", "x", []),
                   (1, "Tecnoempleo", "TECN", ["Randstad"]), (1, "Tecnoempleo", "x", []), (2, "Tecnoempleo", "solo", [])]


def test_replay_takes_a_page_fetched_anew(spark, scratch):
    write_pages(spark, scratch, [fetch(1, randstad("a", "b, \"c\""))])
    ws = f"{scratch}/ws"
    offers = lambda: sorted(r.Oferta_Empleo for r in reports.replay_crawls(spark, scratch, workspace=ws).collect())
    assert offers() == offers() == ["a", "b, \"c\""]
    write_pages(spark, scratch, [fetch(1, randstad("a", "b")), fetch(2, randstad("d"), minutes=5)])
    assert offers() == ["d"]
