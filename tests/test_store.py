"""Sinks and stores: CSV drops round-trip exactly, reruns replace, versions are atomic.
The offer rows are made up for the test."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from jobtide.schema import SNAPSHOT_SCHEMA
from jobtide.sources import store
from jobtide.sources.drops import bad_drop_files, skip_bad_drops

D1 = dt.date(2026, 3, 1)
D2 = dt.date(2026, 3, 2)


def offer(site, day, title, **kw):
    row = {"site_id": site, "Fecha": day, "Plataforma": "Randstad", "Provincia": "Madrid", "Localidad": "Getafe",
           "Oferta_Empleo": title, "Salario": "10,50 €/hora", "Modalidad": "Sin data", "Tipo_Contrato": "Sin Data",
           "Tipo_Jornada": "Sin Data", "Experiencia": "Sin Data", "Empresa": "Acme", "Requisitos": "Sin Data"}
    row.update(kw)
    return tuple(row[f.name] for f in SNAPSHOT_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


TRICKY = [
    offer(1, D1, "  spaces kept  "),
    offer(1, D1, 'quote "inside", comma'),
    offer(1, D1, "line\nbreak"),
    offer(1, D1, "emoji 🙂", Salario=None),
    offer(1, D1, "", Empresa=""),
    offer(1, D1, "dup"),
    offer(1, D1, "dup"),
    offer(2, D1, "other site", Localidad=None),
]


def test_snapshot_versions(spark, scratch):
    ws = f"{scratch}/ws"
    assert store.read_snapshot(spark, ws).count() == 0
    store.write_snapshot(frame(spark, [offer(1, D1, "a")]), ws, D1)
    first = store.newest_version(spark, ws)[2]
    store.write_snapshot(frame(spark, [offer(1, D2, "b")]), ws, D2)
    os.makedirs(f"{ws}/snapshot/v_2026-03-09_0001")
    open(f"{ws}/snapshot/v_2026-03-09_0001/part-0.parquet", "w").close()
    assert [r.Oferta_Empleo for r in store.read_snapshot(spark, ws).collect()] == ["b"]
    assert [r.Oferta_Empleo for r in spark.read.parquet(first).collect()] == ["a"]
    store.write_snapshot(frame(spark, [offer(1, D2, "c")]), ws, D2)
    assert [r.Oferta_Empleo for r in store.read_snapshot(spark, ws).collect()] == ["c"]
    assert len(store.complete_versions(spark, ws)) == 3


def test_ledger_appends(spark, scratch):
    ws = f"{scratch}/ws"
    assert store.read_ledger(spark, ws).count() == 0
    entries = spark.createDataFrame([(1, "etl", D1, "ok")], "site_id long, stage string, run_date date, status string")
    store.append_ledger(entries, ws)
    store.append_ledger(entries, ws)
    assert store.read_ledger(spark, ws).filter(F.col("status") == "ok").count() == 2


HEADER = ",".join(f.name for f in SNAPSHOT_SCHEMA.fields[1:]) + "\n"
RECORD = "2026-03-01,Randstad,Madrid,Getafe,{},SD,SD,SD,SD,SD,Acme,SD\n"
# Corrupted on purpose: each of these files must be set aside whole.
UNREADABLE = {
    "cut-off": HEADER + RECORD.format("a") + RECORD.format("b")[:40],
    "too-many": HEADER + RECORD.format("a") + RECORD.format("b,c"),
    "open-quote": HEADER + RECORD.format('"a') + RECORD.format("b"),
    "open-end": HEADER + RECORD.format("a") + RECORD.format("b")[:-1] + '"',
    "torn-value": HEADER + RECORD.format("a") + RECORD.format('"b, c"')[:40],
}
READABLE = {"whole": HEADER + RECORD.format("a") + RECORD.format('"b, ""c""\nd"'), "header": HEADER, "empty": ""}


def write_files(root, files, site=1):
    for name, text in files.items():
        folder = f"{root}/site_id={site}/drop_file={name}_2026-03-01.csv"
        os.makedirs(folder)
        with open(f"{folder}/part-0.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
