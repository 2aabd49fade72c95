"""Market reports against plain Python versions of their rules, on offers made up for the test and on the test tables."""

import datetime as dt
import itertools
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction

import pytest

from jobtide.plans import jobs, market
from jobtide.schema import TABLE_SCHEMAS, VALUE_COLUMNS
from tests.test_reports import START, day, drop, tables


def fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn").strip()


def words(text):
    return " ".join(fold(text).split())


def company(text):
    return None if text is None or words(text) in ("", "sin data") else words(text)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def plain_hiring(rows):
    monday = lambda d: d - dt.timedelta(days=d.weekday())
    weeks, last = {}, monday(max(r.Fecha for r in rows))
    for r in rows:
        weeks.setdefault(tuple(r[c] for c in VALUE_COLUMNS), set()).add(monday(r.Fecha))
    out, week = {}, dt.timedelta(days=7)
    for offer, own in weeks.items():
        name = company(offer[VALUE_COLUMNS.index("Empresa")])
        for w in own | {w + week for w in own} if name else ():
            if w <= last:
                counts = out.setdefault((name, w), [0, 0, 0, 0])
                counts[0] += w in own
                counts[1] += w == min(own)
                counts[2] += w in own and w != min(own) and w - week not in own
                counts[3] += w not in own
    return sorted((*k, *v) for k, v in out.items() if v[0] or v[3])


def test_company_hiring(spark, folder):
    rows = jobs.skip_bad_drops(spark, folder).collect()
    got = sorted(map(tuple, market.company_hiring(spark, folder).select("company", "week", "listed", "first_listed", "relisted", "gone").collect()))
    assert got == plain_hiring(rows)


def test_dashboard_totals(spark, folder):
    names = {}
    for p in spark.read.parquet(f"{folder}/provinces.parquet").collect():
        names[fold(p.name)] = min(p.name, names.get(fold(p.name), p.name))
    offers = {tuple(r[c] for c in VALUE_COLUMNS) for r in jobs.merge_daily(spark, folder).collect()}
    expected = {}
    for offer in offers:
        o = dict(zip(VALUE_COLUMNS, offer, strict=True))
        values = {"platform": o["Plataforma"], "province": names.get(fold(o["Provincia"] or "")), "mode": (o["Modalidad"] or "").strip().lower() or "sin data"}
        for size in range(4):
            for parts in itertools.combinations(values, size):
                own = expected.setdefault((",".join(parts), *(values[p] if p in parts else None for p in values)), [0, set()])
                own[0] += 1
                own[1] |= {company(o["Empresa"])} - {None}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in market.dashboard_totals(spark, folder).collect()}
    assert got == {k: (n, len(c)) for k, (n, c) in expected.items()}


def plain_pay(text):
    amounts = [a for a in re.findall(r"[0-9](?:[0-9.,]*[0-9])?", text or "") if a.count(",") < 2][:2]
    exact = [Fraction(a.replace(".", "").replace(",", ".")) for a in amounts]
    found = [p for marks, p in ((("/ano", "b/a"), "year"), (("/mes",), "month"), (("/dia",), "day"), (("/hora",), "hour")) if any(m in fold(text or "") for m in marks)]
    return (sum(exact) / len(exact), found[0]) if exact and found else None


def plain_pay_changes(rows):
    days = {}
    for r in rows:
        if plain_pay(r.Salario) and all(t is not None and t.strip().lower() not in ("", "sin data") for t in (r.Oferta_Empleo, r.Empresa)):
            days.setdefault((r.site_id, r.Plataforma, r.Oferta_Empleo, r.Empresa, r.Localidad), {}).setdefault(r.Fecha, set()).add(plain_pay(r.Salario))
    for job, by_day in days.items():
        clear = sorted((d, *next(iter(pays))) for d, pays in by_day.items() if len(pays) == 1)
        yield from ((*job, a[0], float(a[1]), a[2], b[0], float(b[1]), b[2]) for a, b in itertools.pairwise(clear) if a[1:] != b[1:])


def test_pay_changes(spark, folder):
    got = list(map(tuple, market.pay_changes(spark, folder).collect()))
    assert sorted(got, key=str) == sorted(plain_pay_changes(jobs.skip_bad_drops(spark, folder).collect()), key=str)


def test_pay_changes_over_gaps_and_unclear_days(spark, tables):
    job = lambda pay, title="a": {"Oferta_Empleo": title, "Salario": pay}
    folder = tables(drop(0, job("20.000 €/año"), job(None, "b")), drop(3, job("20000 €/año"), job("10 €/hora", "b")), drop(4, job("21.000 €/año"), job("22.000 €/año")),
                    drop(20, job("10,5-11,5 €/hora"), job("Sin Data", "b"), job("1 €/mes", " sin data ")), drop(21, job("11 €/hora"), job("10 €/día", "b"), job("2 €/mes", " sin data ")))
    got = sorted(tuple(r)[2:3] + tuple(r)[5:] for r in market.pay_changes(spark, folder).collect())
    assert got == [("a", day(3), 20000.0, "year", day(20), 11.0, "hour"), ("b", day(3), 10.0, "hour", day(21), 10.0, "day")]


def plain_named(title, skills):
    text, inside = words(title), lambda c: c.isalpha() or c.isdecimal() or c in "+#"
    for skill in skills:
        own = words(skill)
        for m in re.finditer(f"(?={re.escape(own)})", text):
            if not (m.start() and inside(text[m.start() - 1])) and not inside(text[m.start() + len(own) :][:1] or " "):
                yield skill
                break


def test_named_skills(spark):
    skills = [".net", "java", "javascript", "c", "c#", "c++", "power bi", "bi", "gestión", "gestion", "a.b", "(x)"]
    rng = random.Random(3)
    parts = [*skills, "JAVA", "Ñ", " ", "  ", "\xa0", "/", "-", ".", "asp", "Power\tBI", "GESTIÓN", "3", ""]
    titles = ["Programador/a .NET", "", *{"".join(rng.choice(parts) for _ in range(rng.randrange(7))) for _ in range(400)}]
    found = market.named_skills(spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame([(s,) for s in skills], "skill string"))
    got = {r.title: sorted(r.skills) for r in found.collect()}
    assert got == {t: sorted(own) for t in titles if (own := list(plain_named(t, skills)))}


def test_title_phrases_are_short_and_never_blank(spark):
    """A row for every token, with the whole title in it, would make blanks the key of half of all rows."""
    titles = spark.createDataFrame([("Jefe de  obra .NET/C# " * 50,)], "title string")
    found = market.title_phrases(titles, spark.createDataFrame([([1, 3],)], "lengths array<int>")).collect()
    assert sorted(r.phrase for r in found) == ["c#", "c# jefe", "de", "de obra", "jefe", "jefe de", "net", "net/c#", "obra"]


def test_skill_tags(spark, folder):
    skills = {r.skill for r in market.known_skills(spark, folder).collect()}
    live = jobs.merge_daily(spark, folder).collect()
    own = lambda r: {s for s in (p.strip().lower() for p in (r.Requisitos or "").split(" -")) if s not in ("", "sin data")}
    expected = Counter((*r, *sorted(own(r) | set(plain_named(r.Oferta_Empleo or "", skills)))) for r in live)
    assert Counter((*tuple(r)[:-1], *r.skills) for r in market.skill_tags(spark, folder).collect()) == expected


def plain_groups(titles):
    letters = r"[^\W\d_]"
    both = rf"(?<!{letters})({letters}{{3,}})/as?(?!{letters})"
    known = {m for t in titles for m in re.findall(both, words(t))}
    feminine = lambda w: w[:-2] + "as" if w[-2:] in ("os", "es") else w[:-1] + "a" if w[-1] in "oe" else w + "a"
    groups = {}
    for t in titles:
        text = re.sub(both, lambda m: f"\0{m[1]}\0", words(t))
        key = re.sub(rf"\0({letters}+)\0|({letters}+)", lambda m: feminine(m[1] or m[2]) if m[1] or m[2] in known else m[2], text)
        groups.setdefault(key, []).append(t)
    return groups


def check_variants(got, counts):
    expected = []
    for own in plain_groups(counts).values():
        form = min(own, key=lambda t: (-counts[t], t))
        expected += [(t, form, len(own), counts[t]) for t in own]
    assert sorted(got) == sorted(expected)


def test_title_variants(spark, folder):
    offers = {tuple(r[c] for c in VALUE_COLUMNS) for r in jobs.merge_daily(spark, folder).collect()}
    at = VALUE_COLUMNS.index("Oferta_Empleo")
    check_variants(map(tuple, market.title_variants(spark, folder).collect()), Counter(o[at] for o in offers if o[at] is not None))


def test_gender_forms(spark, tables):
    titles = ["Camarero/a", "camarera", "CAMARERO", "Camarero  de sala", "camareros/as de sala", "camareras de sala", "Profesor/a", "profesora", "Profesores", "el/a",
              "el", "técnico/asesor", "tecnico", "Jefe/a x", "jefa x", "sol/A", "Sol", "ab1cde/a"]
    folder = tables(drop(0, *titles, {"Oferta_Empleo": "camarera", "Salario": "1"}, {"Oferta_Empleo": None}))
    counts = Counter([*titles, "camarera"])
    got = [tuple(r) for r in market.title_variants(spark, folder, str(START)).collect()]
    check_variants(got, counts)
    assert ("CAMARERO", "camarera", 3, 1) in got


def plain_repair(places, names):
    def distance_one(a, b):
        return a != b and any(x == y for x in {a, *(a[:i] + a[i + 1 :] for i in range(len(a)))} for y in {b, *(b[:i] + b[i + 1 :] for i in range(len(b)))}
                              if len(x) >= max(len(a), len(b)) - 1) and (len(a) != len(b) or sum(x != y for x, y in zip(a, b, strict=True)) == 1)
    folded = {n: fold(n) for n in names}
    by_name = lambda p: {n for n, f in folded.items() if f == fold(p)}
    towns = {}
    for p, town in places:
        if p is not None and town is not None and fold(p) not in ("", "sin data") and len(by_name(p)) == 1:
            towns.setdefault(fold(town), set()).update(by_name(p))
    for p, town in places:
        if p is None or fold(p) in ("", "sin data"):
            yield p, town, None, None
            continue
        torn = fold(f"{town.strip()}-{p.strip()}") if town is not None else None
        rules = {"name": by_name(p), "cut": {n for n, f in folded.items() if f.endswith(" " + fold(p))}, "town": towns.get(fold(p), set()) | towns.get(torn, set()),
                 "typo": {n for n, f in folded.items() if distance_one(f, fold(p))}}
        how = next((rule for rule, found in rules.items() if found), None)
        yield p, town, (min(rules[how]) if how and len(rules[how]) == 1 else None), how


def test_province_repair(spark, folder):
    places = {(r.Provincia, r.Localidad) for r in jobs.skip_bad_drops(spark, folder).collect()}
    names = {r.name for r in spark.read.parquet(f"{folder}/provinces.parquet").collect()}
    assert sorted(map(tuple, market.province_repair(spark, folder).collect()), key=str) == sorted(plain_repair(places, names), key=str)


def test_provinces_cut_swapped_and_misspelt(spark):
    names = ["Santa Cruz de Teneda", "Soria", "Sorias", "Málvega", "Alva", "Alba", "Las Palmas", "Otras Palmas"]
    towns = [("Málvega", "Etxano-Erdi"), ("Soria", "Dos"), ("Málvega", "Dos")]
    asked = ["TENEDA ", "cruz de Teneda", "soria", "Sori", "oSria", "Soriaz", "Ala", "Alvo", "malveg", "Mallvega", "palmas", "Erdi", "Dos", "Etxano-Erdi", "", " sin data", None, "x" * 300]
    places = towns + [(p, town) for p in asked for town in (None, "Etxano", "")]
    provinces = spark.createDataFrame([(i, n, "s", "u") for i, n in enumerate(names)], TABLE_SCHEMAS["provinces"])
    got = market.repair_provinces(spark.createDataFrame(places, "Provincia string, Localidad string"), provinces).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_repair(set(places), names), key=str)
    assert ("Erdi", "Etxano", "Málvega", "town") in set(map(tuple, got)) and ("palmas", None, None, "cut") in set(map(tuple, got))
