"""Vector tests for the column functions, on rows built here."""

import datetime as dt
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from jobtide import functions as FN

SD = "Sin Data"


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("value,expected", [
    ("\t a  b\n", "a  b"),
    (" x　", "x"),
    ("​x​", "​x​"),
    ("   ", ""),
    (None, None),
    ("\x1c mid  dle ", "mid  dle"),
])
def test_clean_text(spark, value, expected):
    assert one(spark, value, FN.clean_text("s")) == expected


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([("  a b ",), ("\n\n",)], "s string")
    once = df.select(FN.clean_text("s").alias("s"))
    assert once.select(FN.clean_text("s").alias("s")).collect() == once.collect()


RUN = dt.date(2026, 9, 1)


@pytest.mark.parametrize("value,form,expected", [
    ("desde 05/09/2025", "randstad", dt.date(2025, 9, 5)),
    ("5/9/2025", "randstad", dt.date(2025, 9, 5)),
    (" desde 5/9/2025 ", "randstad", dt.date(2025, 9, 5)),
    ("31/02/2025", "randstad", None),
    ("05/09/25", "randstad", None),
    ("05/09/2025 ", "trabajoscom", None),
    ("005/09/2025", "trabajoscom", None),
    ("05/09/2025", "trabajoscom", dt.date(2025, 9, 5)),
])
def test_parse_posted_date(spark, value, form, expected):
    assert one(spark, value, FN.parse_posted_date("s", form)) == expected


@pytest.mark.parametrize("value,expected", [
    ("Málaga", "Malaga"), ("Coruña", "Coruna"), ("ß ø ł 🙂", "ß ø ł 🙂"),
    ("Málaga", "Malaga"), (None, None), ("한", "한"),
])
def test_strip_accents(spark, value, expected):
    assert one(spark, value, FN.strip_accents("s")) == expected


def test_business_date(spark):
    df = spark.createDataFrame([("2026-08-22 03:59:59",), ("2026-08-22 04:00:00",), (None,)], "s string")
    got = [r.d for r in df.select(FN.business_date(F.col("s").cast("timestamp_ntz")).alias("d")).collect()]
    assert got == [dt.date(2026, 8, 21), dt.date(2026, 8, 22), None]


@pytest.mark.parametrize("platform,page,expected", [
    ("Trabajoscom", 2, "https://trabajos-listado.example/ofertas-empleo/?CADENA=&IDPAIS=100&ORD=F&DESDE=41#vignette"),
    ("Trabajoscom", 29, "https://trabajos-listado.example/ofertas-empleo/?CADENA=&IDPAIS=100&ORD=F&DESDE=1121#vignette"),
    ("Randstad", 1, "https://empleo-rd.example/candidatos/ofertas/"),
    ("Randstad", 3, "https://empleo-rd.example/candidatos/ofertas/pg-3/"),
    ("Tecnoempleo", 2, "https://tecno-ofertas.example/ofertas-trabajo/?pagina=2"),
    ("Tecnoempleo", None, None),
])
def test_page_url(spark, platform, page, expected):
    df = spark.createDataFrame([(platform, page)], "p string, n int")
    assert df.select(FN.page_url("p", "n").alias("u")).first()["u"] == expected


def test_fill_missing_keeps_empty(spark):
    df = spark.createDataFrame([(None, "", " ")], "a string, b string, c string")
    row = FN.fill_missing(df, ["a", "b", "c"]).first()
    assert (row.a, row.b, row.c) == (SD, "", " ")


@pytest.mark.parametrize("value,expected", [
    ("2026-03-05", True), ("2026-02-30", False), ("2026-3-05", False), ("05/03/2026", False),
    ("", False), (None, False), ("Fecha", False), ("2026-03-05 ", False), ("2026-03-05\n", False),
])
def test_is_iso_date(spark, value, expected):
    assert one(spark, value, FN.is_iso_date("s")) is expected


def fold(s):
    return "".join(x for x in unicodedata.normalize("NFD", s) if unicodedata.category(x) != "Mn")


def test_strip_accents_of_every_character(spark):
    known = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
    texts = ["".join(f"{ch}x" for ch in known[i:i + 500]) for i in range(0, len(known), 500)]
    frame = spark.createDataFrame([(t,) for t in texts], "s string")
    assert all(r.folded == fold(r.s) for r in frame.select("s", FN.strip_accents("s").alias("folded")).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_province_coverage_equals_brute_force(spark, data_dir, scale):
    import duckdb

    from jobtide.plans import jobs
    from jobtide.sources import drops as D
    from jobtide.sources.tables import read_table

    folder = f"{data_dir}/{scale}"

    def key(s):
        return None if s is None else fold(s.strip()).lower()

    names = [r[0] for r in duckdb.sql(f"SELECT name FROM read_parquet('{folder}/provinces.parquet')").fetchall()]
    keys = {key(n) for n in names}
    good = D.skip_bad_drops(read_table(spark, folder, "offer_drops")).select("Plataforma", "Provincia").collect()
    want = {}
    for plat, prov in good:
        counts = want.setdefault(plat, [0, 0, 0, 0])
        counts[0] += 1
        if prov in names:
            counts[1] += 1
        elif prov is not None and key(prov) in keys:
            counts[2] += 1
        else:
            counts[3] += 1
    got = {r.Plataforma: [r.rows, r.exact_rows, r.folded_rows, r.unmatched_rows]
           for r in jobs.province_coverage(spark, folder).collect()}
    assert got == want
