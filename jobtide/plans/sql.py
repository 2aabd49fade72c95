"""SQL that states each result, in DuckDB's dialect, for the jobs whose result SQL can state.

Each constant reads the input tables as views named after them (offer_drops, run_ledger,
provinces, listing_cards, crawl_pages) and computes the same rows as the Spark job of the same
name, written independently and as directly as SQL allows. Tests compare the two.
"""

RUN_DATE = "2026-03-29"
SPAN_START = "2026-01-05"

# Current landing of each drop file, whether the file is good, and its file-name date.
DROP_FILES_CTE = r"""
landing AS (
  SELECT drop_path, landed_at, any_value(site_id) AS site_id, count(*) AS n,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND try_strptime(Fecha, '%Y-%m-%d') IS NOT NULL, false)) AS bad
  FROM offer_drops GROUP BY drop_path, landed_at),
files0 AS (
  SELECT drop_path, max(landed_at) AS landed_at, arg_max(n, landed_at) AS n, arg_max(bad, landed_at) AS bad,
         arg_max(site_id, landed_at) AS site_id, count(*) AS landings,
         trim(replace(split_part(regexp_extract(drop_path, '[^/]*$'), '_', 2), '.csv', '')) AS date_text
  FROM landing GROUP BY drop_path),
files AS (
  SELECT *, bad = 0 AS good,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS drop_date,
         CAST(landed_at - INTERVAL 4 HOUR AS DATE) AS landed_date
  FROM files0),
cur AS (SELECT d.*, f.good, f.drop_date, f.landed_date FROM offer_drops d JOIN files f USING (drop_path, landed_at)),
good AS (SELECT * REPLACE (TRY_CAST(Fecha AS DATE) AS Fecha) FROM cur WHERE good),
batch AS (SELECT * FROM good WHERE drop_date IS NOT NULL AND landed_date <= drop_date)
"""

KEY = ("site_id, Plataforma, Provincia, Localidad, Oferta_Empleo, Salario, Modalidad, Tipo_Contrato, "
       "Tipo_Jornada, Experiencia, Empresa, Requisitos")
TEXT_COLS = ("Fecha, Plataforma, Provincia, Localidad, Oferta_Empleo, Salario, Modalidad, Tipo_Contrato, "
             "Tipo_Jornada, Experiencia, Empresa, Requisitos")


def _with(body: str) -> str:
    return "WITH " + DROP_FILES_CTE + body


READ_DROPS_SQL = _with(f"SELECT drop_path, site_id, {TEXT_COLS}, line_no FROM cur")

SKIP_BAD_DROPS_SQL = _with(f"SELECT drop_path, site_id, line_no, {TEXT_COLS} FROM good")

BAD_DROP_FILES_SQL = _with("SELECT drop_path, site_id, landed_at, n AS rows, bad AS bad_rows FROM files WHERE NOT good")

CAST_FECHA_SQL = _with(r"""
SELECT drop_path, line_no, landed_at, Fecha,
       CASE WHEN regexp_full_match(Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(Fecha, '%Y-%m-%d') AS DATE) END AS fecha_date,
       coalesce(regexp_full_match(Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Fecha, '%Y-%m-%d') IS NOT NULL, false) AS valid
FROM cur""")

DROP_CATALOG_SQL = _with("""
SELECT drop_path, site_id, regexp_extract(drop_path, '[^/]*$') AS file_name,
       split_part(regexp_extract(drop_path, '[^/]*$'), '_', 1) AS platform, drop_date,
       landings, landed_at AS last_landed_at
FROM files""")

SELECT_DAILY_DROPS_SQL = _with(f"SELECT drop_path, site_id, {TEXT_COLS}, line_no FROM cur WHERE drop_date = DATE '{RUN_DATE}'")

EXPIRED_FILES_SQL = _with(f"SELECT drop_path, site_id, drop_date FROM files WHERE drop_date <= DATE '{RUN_DATE}' - INTERVAL 21 DAY")

LATE_DROPS_SQL = _with("""
SELECT drop_path, site_id, drop_date, landed_at, CAST(landed_date - drop_date AS INTEGER) AS days_late, n AS rows
FROM files WHERE good AND drop_date IS NOT NULL AND landed_date > drop_date""")

UNION_OFFERS_SQL = _with(f"SELECT drop_path, site_id, {TEXT_COLS} FROM batch WHERE drop_date = DATE '{RUN_DATE}'")

RETAIN_RECENT_SQL = _with(f"SELECT drop_path, site_id, {TEXT_COLS} FROM good WHERE Fecha >= DATE '{RUN_DATE}' - INTERVAL 21 DAY")

DEDUP_LATEST_SQL = _with(f"SELECT {KEY}, max(Fecha) AS Fecha FROM good GROUP BY {KEY}")

DUPLICATE_SIGHTINGS_SQL = _with(f"""
SELECT drop_path, site_id, {TEXT_COLS}, count(*) AS copies FROM good
GROUP BY drop_path, site_id, {TEXT_COLS} HAVING count(*) >= 2""")

MERGE_DAILY_SQL = _with(f"""
, last AS (SELECT site_id, max(drop_date) AS L FROM batch WHERE drop_date <= DATE '{RUN_DATE}' GROUP BY site_id)
SELECT {KEY}, max(Fecha) AS Fecha FROM batch JOIN last USING (site_id)
WHERE drop_date <= L AND Fecha >= L - INTERVAL 21 DAY
GROUP BY {KEY}""")

# Every day's snapshot, by replaying the closed form for each day of the span.
SNAPSHOT_HISTORY_SQL = _with(f"""
, days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '{SPAN_START}', DATE '{RUN_DATE}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
last AS (SELECT days.run_date, b.site_id, max(b.drop_date) AS L FROM days JOIN (SELECT DISTINCT site_id, drop_date FROM batch) b
         ON b.drop_date <= days.run_date GROUP BY days.run_date, b.site_id)
SELECT last.run_date, {', '.join('b.' + c for c in KEY.split(', '))}, max(b.Fecha) AS Fecha
FROM last JOIN batch b ON b.site_id = last.site_id AND b.drop_date <= last.L AND b.Fecha >= last.L - INTERVAL 21 DAY
GROUP BY ALL""")

MERGE_METRICS_HISTORY_SQL = _with(f"""
, days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '{SPAN_START}' - INTERVAL 1 DAY, DATE '{RUN_DATE}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
last AS (SELECT days.run_date, b.site_id, max(b.drop_date) AS L FROM days JOIN (SELECT DISTINCT site_id, drop_date FROM batch) b
         ON b.drop_date <= days.run_date GROUP BY days.run_date, b.site_id),
snap AS (SELECT DISTINCT last.run_date, {', '.join('b.' + c for c in KEY.split(', '))}
         FROM last JOIN batch b ON b.site_id = last.site_id AND b.drop_date <= last.L AND b.Fecha >= last.L - INTERVAL 21 DAY),
sizes AS (SELECT run_date, site_id, count(*) AS n FROM snap GROUP BY ALL),
bsz AS (SELECT drop_date AS run_date, site_id, count(*) AS n FROM batch GROUP BY ALL),
sites AS (SELECT DISTINCT site_id FROM offer_drops)
SELECT s.site_id, d.run_date, coalesce(p.n, 0) AS base_rows, coalesce(b.n, 0) AS batch_rows, coalesce(o.n, 0) AS output_rows
FROM sites s CROSS JOIN days d
LEFT JOIN sizes o ON o.site_id = s.site_id AND o.run_date = d.run_date
LEFT JOIN sizes p ON p.site_id = s.site_id AND p.run_date = d.run_date - INTERVAL 1 DAY
LEFT JOIN bsz b ON b.site_id = s.site_id AND b.run_date = d.run_date
WHERE d.run_date >= DATE '{SPAN_START}'""")

MERGE_METRICS_SQL = (f"SELECT site_id, base_rows, batch_rows, output_rows FROM ({MERGE_METRICS_HISTORY_SQL}) "
                     f"WHERE run_date = DATE '{RUN_DATE}'")

PROVINCE_SLUG_SQL = _with("""
SELECT g.Provincia, p.slug, p.search_url FROM (SELECT DISTINCT Provincia FROM good) g
LEFT JOIN provinces p ON p.name = g.Provincia""")

LAST_SUCCESS_SQL = "SELECT site_id, stage, max(run_date) AS last_date FROM run_ledger WHERE status = 'ok' GROUP BY ALL"

PENDING_RUNS_SQL = f"""
WITH stages(stage) AS (VALUES ('scrape_randstad'), ('scrape_tecnoempleo'), ('scrape_trabajoscom'), ('etl'), ('enviar_api'), ('enviar_gd')),
cand AS (SELECT s.site_id, st.stage FROM (SELECT DISTINCT site_id FROM run_ledger) s CROSS JOIN stages st),
ok AS (SELECT site_id, stage, max(run_date) AS last_date FROM run_ledger WHERE status = 'ok' GROUP BY ALL)
SELECT c.site_id, c.stage, ok.last_date FROM cand c LEFT JOIN ok USING (site_id, stage)
WHERE NOT EXISTS (SELECT 1 FROM run_ledger r WHERE r.site_id = c.site_id AND r.stage = c.stage
                  AND r.status = 'ok' AND r.run_date >= DATE '{RUN_DATE}')"""

STAGE_ATTEMPTS_SQL = """
SELECT site_id, stage, run_date, count(*) AS entries, max(attempt) AS max_attempt,
       arg_max(status, (recorded_at, entry_id)) AS final_status,
       coalesce(bool_or(status = 'ok'), false) AS succeeded
FROM run_ledger GROUP BY site_id, stage, run_date"""

REPLACED_LANDINGS_SQL = r"""
WITH landing AS (SELECT drop_path, landed_at, any_value(site_id) AS site_id, count(*) AS n FROM offer_drops GROUP BY ALL),
f AS (SELECT drop_path, any_value(site_id) AS site_id, count(*) AS landings, min(landed_at) AS first_landed_at,
             max(landed_at) AS last_landed_at, arg_min(n, landed_at) AS first_rows, arg_max(n, landed_at) AS last_rows
      FROM landing GROUP BY drop_path HAVING count(*) >= 2),
first_r AS (SELECT d.* FROM offer_drops d JOIN f ON d.drop_path = f.drop_path AND d.landed_at = f.first_landed_at),
last_r AS (SELECT d.* FROM offer_drops d JOIN f ON d.drop_path = f.drop_path AND d.landed_at = f.last_landed_at),
dropped AS (
  SELECT a.drop_path, count(*) AS n FROM first_r a WHERE NOT EXISTS (
    SELECT 1 FROM last_r b WHERE b.drop_path = a.drop_path
      AND b.Fecha IS NOT DISTINCT FROM a.Fecha AND b.Plataforma IS NOT DISTINCT FROM a.Plataforma
      AND b.Provincia IS NOT DISTINCT FROM a.Provincia AND b.Localidad IS NOT DISTINCT FROM a.Localidad
      AND b.Oferta_Empleo IS NOT DISTINCT FROM a.Oferta_Empleo AND b.Salario IS NOT DISTINCT FROM a.Salario
      AND b.Modalidad IS NOT DISTINCT FROM a.Modalidad AND b.Tipo_Contrato IS NOT DISTINCT FROM a.Tipo_Contrato
      AND b.Tipo_Jornada IS NOT DISTINCT FROM a.Tipo_Jornada AND b.Experiencia IS NOT DISTINCT FROM a.Experiencia
      AND b.Empresa IS NOT DISTINCT FROM a.Empresa AND b.Requisitos IS NOT DISTINCT FROM a.Requisitos)
  GROUP BY a.drop_path)
SELECT f.drop_path, f.site_id, f.landings, f.first_landed_at, f.last_landed_at, f.first_rows, f.last_rows,
       coalesce(dropped.n, 0) AS dropped_rows
FROM f LEFT JOIN dropped USING (drop_path)"""


# Card functions ---------------------------------------------------------------------------

# The characters Python's str.strip() removes, as a literal for DuckDB's trim(text, chars).
STRIP_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "    　")
SD = "'Sin Data'"


def strip(x: str) -> str:
    return f"trim({x}, '{STRIP_CHARS}')"


def dmy(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END")


CLEAN_TEXT_SQL = f"SELECT card_id, {strip('title')} AS title_clean FROM listing_cards"

FILL_MISSING_SQL = ("SELECT card_id, " + ", ".join(
    f"coalesce({c}, {SD}) AS {c}" for c in
    ["title", "location", "salary", "posted", "logo_src", "company", "summary", "hours", "contract"])
    + " FROM listing_cards")

SPLIT_LOCATION_DASH_SQL = f"""
SELECT card_id,
  CASE WHEN s IS NULL OR position('-' IN s) = 0 THEN {SD} ELSE {strip("split_part(s, '-', 1)")} END AS Localidad,
  CASE WHEN s IS NULL OR position('-' IN s) = 0 THEN {SD} ELSE {strip("split_part(s, '-', 2)")} END AS Provincia
FROM (SELECT card_id, {strip('location')} AS s FROM listing_cards WHERE platform = 'Randstad' AND card_pos IS NOT NULL)"""

SPLIT_LOCATION_COMMA_SQL = f"""
SELECT card_id,
  CASE WHEN location IS NULL THEN {SD} WHEN contains(location, 'Todo') THEN 'Todo ' || {strip("regexp_extract(location, '[^ ]*$')")}
       WHEN contains(location, ',') THEN {strip("split_part(location, ',', 1)")} ELSE location END AS Localidad,
  CASE WHEN location IS NULL THEN {SD} WHEN contains(location, 'Todo') THEN {strip("regexp_extract(location, '[^ ]*$')")}
       WHEN contains(location, ',') THEN {strip("split_part(location, ',', 2)")} ELSE location END AS Provincia
FROM listing_cards WHERE platform = 'Trabajoscom' AND card_pos IS NOT NULL"""

_RANDSTAD_POSTED = "replace(" + strip("posted") + ", 'desde ', '')"
PARSE_POSTED_DATE_SQL = f"""
SELECT card_id, CASE WHEN platform = 'Randstad' THEN {dmy(_RANDSTAD_POSTED)} ELSE {dmy('posted')} END AS posted_date
FROM listing_cards WHERE platform IN ('Randstad', 'Trabajoscom') AND card_pos IS NOT NULL AND posted IS NOT NULL"""

_LOGO_NAME = "replace(replace(replace(regexp_extract(logo_src, '[^/]*$'), 'logo_', ''), '.svg', ''), '_', ' ')"
COMPANY_FROM_LOGO_SQL = f"""
SELECT card_id, CASE WHEN logo_src IS NULL THEN {SD}
                     ELSE upper(left({_LOGO_NAME}, 1)) || lower(substr({_LOGO_NAME}, 2)) END AS Empresa
FROM listing_cards WHERE platform = 'Randstad' AND card_pos IS NOT NULL"""

JOIN_REQUIREMENTS_SQL = f"""
SELECT card_id, CASE WHEN skills IS NULL THEN {SD}
  ELSE {strip("array_to_string(list_transform(skills, lambda x: " + strip("coalesce(x, '')") + "), ' -')")} END AS Requisitos
FROM listing_cards WHERE platform = 'Tecnoempleo' AND card_pos IS NOT NULL"""

PAGE_URL_SQL = """
SELECT platform, page_no, CASE
  WHEN page_no = 1 AND platform = 'Randstad' THEN 'https://empleo-rd.example/candidatos/ofertas/'
  WHEN page_no = 1 AND platform = 'Tecnoempleo' THEN 'https://tecno-ofertas.example/ofertas-trabajo/'
  WHEN page_no = 1 AND platform = 'Trabajoscom' THEN 'https://trabajos-listado.example/ofertas-empleo/'
  WHEN platform = 'Randstad' THEN 'https://empleo-rd.example/candidatos/ofertas/pg-' || page_no || '/'
  WHEN platform = 'Tecnoempleo' THEN 'https://tecno-ofertas.example/ofertas-trabajo/?pagina=' || page_no
  WHEN platform = 'Trabajoscom' THEN 'https://trabajos-listado.example/ofertas-empleo/?CADENA=&IDPAIS=100&ORD=F&DESDE='
       || ((page_no - 1) * 40 + 1) || '#vignette' END AS url
FROM (SELECT DISTINCT platform, page_no FROM listing_cards)"""

BUSINESS_DATE_SQL = "SELECT page_id, CAST(fetched_at - INTERVAL 4 HOUR AS DATE) AS business_date FROM crawl_pages"

# The summary split, as a CTE over Tecnoempleo cards with a summary.
_SUMMARY_CTE = f"""
s0 AS (SELECT card_id, crawl_date AS R, summary AS s, position('-' IN summary) AS i
       FROM listing_cards WHERE platform = 'Tecnoempleo' AND card_pos IS NOT NULL AND summary IS NOT NULL),
s1 AS (SELECT *, CASE WHEN i > 0 THEN left(s, i - 1) WHEN length(s) > 0 THEN left(s, length(s) - 1) ELSE '' END AS head,
              CASE WHEN i > 0 THEN substr(s, i + 1) ELSE s END AS tail FROM s0),
s2 AS (SELECT *, left({strip('tail')}, 10) AS d10,
              {strip("replace(replace(substr(tail, 12), 'Nueva', ''), 'Actualizada', '')")} AS sal,
              position('(' IN head) AS o, position(')' IN head) AS c FROM s1),
s3 AS (SELECT *, {dmy('d10')} AS pd FROM s2),
summ AS (SELECT card_id,
  CASE WHEN pd IS NULL THEN {SD} WHEN contains(s, '100% remoto') THEN {SD} WHEN o > 0 AND c > 0 THEN left(head, o - 1)
       ELSE {strip('head')} END AS Provincia,
  CASE WHEN pd IS NULL THEN {SD} WHEN contains(s, '100% remoto') THEN '100% remoto'
       WHEN o > 0 AND c > 0 THEN substr(head, o + 1, greatest(c - o - 1, 0)) ELSE {SD} END AS Modalidad,
  coalesce(pd, R) AS posted_date,
  CASE WHEN pd IS NULL THEN {SD} WHEN length(sal) > 1 THEN sal ELSE {SD} END AS Salario
FROM s3)"""

PARSE_SUMMARY_LINE_SQL = "WITH " + _SUMMARY_CTE + " SELECT * FROM summ"

# Posted date and acceptance of every real card, and each crawl's stop page.
_ACCEPT_CTE = _SUMMARY_CTE + f""",
real AS (SELECT * FROM listing_cards WHERE card_pos IS NOT NULL),
tj AS (SELECT *, coalesce(date_block = false, false) AS no_block,
              coalesce(date_block, false) AND posted IS NULL AS inherits FROM real WHERE platform = 'Trabajoscom'),
carried AS (SELECT card_id, (last_value(CASE WHEN NOT inherits THEN {{'d': CASE WHEN no_block THEN NULL ELSE {dmy('posted')} END}} END
                              IGNORE NULLS) OVER (PARTITION BY site_id, platform, crawl_date ORDER BY page_no, card_pos
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).d AS posted_date FROM tj),
dated AS (
  SELECT r.*, CASE
      WHEN r.platform = 'Randstad' THEN {dmy(_RANDSTAD_POSTED.replace('posted', 'r.posted'))}
      WHEN r.platform = 'Tecnoempleo' THEN CASE WHEN coalesce(r.date_block = false, false) THEN NULL
                                                WHEN r.summary IS NULL THEN r.crawl_date ELSE summ.posted_date END
      WHEN r.platform = 'Trabajoscom' THEN carried.posted_date END AS posted_date
  FROM real r LEFT JOIN summ USING (card_id) LEFT JOIN carried USING (card_id)),
accepted AS (
  SELECT *, coalesce(tv IS NOT NULL AND tv <> '' AND posted_date = crawl_date, false) AS accepted
  FROM (SELECT *, CASE WHEN platform = 'Tecnoempleo' THEN coalesce({strip('title')}, {SD}) ELSE {strip('title')} END AS tv
        FROM dated)),
pages_last AS (
  SELECT site_id, platform, crawl_date, page_no, arg_max(accepted, card_pos) AS last_ok
  FROM accepted WHERE page_no <= 29 GROUP BY ALL),
stops AS (SELECT site_id, platform, crawl_date, min(page_no) AS stop_page FROM pages_last WHERE NOT last_ok GROUP BY ALL),
kept AS (
  SELECT a.* FROM accepted a LEFT JOIN stops s USING (site_id, platform, crawl_date)
  WHERE a.accepted AND a.page_no <= coalesce(s.stop_page, 29))"""

CARRY_FORWARD_DATE_SQL = "WITH " + _ACCEPT_CTE + " SELECT card_id, posted_date FROM carried"

ACCEPT_TODAY_SQL = "WITH " + _ACCEPT_CTE + " SELECT card_id, accepted FROM accepted"

CRAWL_CUTOFF_SQL = "WITH " + _ACCEPT_CTE + " SELECT card_id, site_id, platform, crawl_date, page_no, card_pos FROM kept"

BATCH_STATUS_SQL = "WITH " + _ACCEPT_CTE + """
SELECT c.site_id, c.platform, c.crawl_date, coalesce(k.n, 0) AS rows, coalesce(k.n, 0) > 0 AS has_data
FROM (SELECT DISTINCT site_id, platform, crawl_date FROM listing_cards) c
LEFT JOIN (SELECT site_id, platform, crawl_date, count(*) AS n FROM kept GROUP BY ALL) k USING (site_id, platform, crawl_date)"""

_DASH_S = strip("location")
_COMMA_TAIL = strip("regexp_extract(location, '[^ ]*$')")
CONFORM_OFFERS_SQL = "WITH " + _SUMMARY_CTE + f"""
SELECT card_id, crawl_date AS Fecha, platform AS Plataforma,
  CASE platform
    WHEN 'Randstad' THEN CASE WHEN {_DASH_S} IS NULL OR position('-' IN {_DASH_S}) = 0 THEN {SD}
                              ELSE {strip("split_part(" + _DASH_S + ", '-', 2)")} END
    WHEN 'Tecnoempleo' THEN coalesce(summ.Provincia, {SD})
    ELSE CASE WHEN location IS NULL THEN {SD} WHEN contains(location, 'Todo') THEN {_COMMA_TAIL}
              WHEN contains(location, ',') THEN {strip("split_part(location, ',', 2)")} ELSE location END END AS Provincia,
  CASE platform
    WHEN 'Randstad' THEN CASE WHEN {_DASH_S} IS NULL OR position('-' IN {_DASH_S}) = 0 THEN {SD}
                              ELSE {strip("split_part(" + _DASH_S + ", '-', 1)")} END
    WHEN 'Tecnoempleo' THEN {SD}
    ELSE CASE WHEN location IS NULL THEN {SD} WHEN contains(location, 'Todo') THEN 'Todo ' || {_COMMA_TAIL}
              WHEN contains(location, ',') THEN {strip("split_part(location, ',', 1)")} ELSE location END END AS Localidad,
  CASE platform WHEN 'Tecnoempleo' THEN coalesce({strip('title')}, {SD}) ELSE {strip('title')} END AS Oferta_Empleo,
  CASE platform WHEN 'Randstad' THEN coalesce({strip('salary')}, {SD}) WHEN 'Tecnoempleo' THEN coalesce(summ.Salario, {SD})
                ELSE coalesce(salary, {SD}) END AS Salario,
  CASE platform WHEN 'Randstad' THEN 'Sin data' WHEN 'Tecnoempleo' THEN coalesce(summ.Modalidad, {SD}) ELSE {SD} END AS Modalidad,
  CASE platform WHEN 'Trabajoscom' THEN coalesce(contract, {SD}) ELSE {SD} END AS Tipo_Contrato,
  CASE platform WHEN 'Trabajoscom' THEN coalesce(hours, {SD}) ELSE {SD} END AS Tipo_Jornada,
  {SD} AS Experiencia,
  CASE platform
    WHEN 'Randstad' THEN CASE WHEN logo_src IS NULL THEN {SD}
                              ELSE upper(left({_LOGO_NAME}, 1)) || lower(substr({_LOGO_NAME}, 2)) END
    WHEN 'Tecnoempleo' THEN coalesce({strip('company')}, {SD}) ELSE coalesce(company, {SD}) END AS Empresa,
  CASE platform WHEN 'Tecnoempleo' THEN CASE WHEN skills IS NULL THEN {SD}
    ELSE {strip("array_to_string(list_transform(skills, lambda x: " + strip("coalesce(x, '')") + "), ' -')")} END
    ELSE {SD} END AS Requisitos
FROM listing_cards LEFT JOIN summ USING (card_id) WHERE card_pos IS NOT NULL"""

READ_PAGES_SQL = """
SELECT page_id, site_id, platform, crawl_date, page_no, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, platform, crawl_date, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM crawl_pages WHERE status = 200) WHERE rn = 1"""

CRAWL_HEALTH_SQL = """
SELECT site_id, platform, crawl_date, count(*) AS fetches,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed,
       count(DISTINCT page_no) FILTER (WHERE status = 200) AS pages_ok,
       (SELECT count(*) FROM (SELECT 1 FROM crawl_pages q WHERE q.site_id = p.site_id AND q.platform = p.platform
          AND q.crawl_date = p.crawl_date AND q.status = 200 GROUP BY q.page_no HAVING count(*) >= 2)) AS refetched,
       max(page_no) FILTER (WHERE status = 200) AS last_page,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM crawl_pages p GROUP BY site_id, platform, crawl_date"""


# Stored versions and written drops --------------------------------------------------------

DAILY_ETL_SQL = MERGE_DAILY_SQL
WRITE_SNAPSHOT_SQL = MERGE_DAILY_SQL
READ_SNAPSHOT_SQL = MERGE_DAILY_SQL
SNAPSHOT_BACKFILL_SQL = SNAPSHOT_HISTORY_SQL

WRITE_DROPS_SQL = _with(f"""
SELECT 'sites/' || site_id || '/historico_scraping/' || Plataforma || '_' || strftime(drop_date, '%Y-%m-%d') || '.csv'
       AS drop_path, site_id, {TEXT_COLS}
FROM good WHERE drop_date IS NOT NULL AND Plataforma IS NOT NULL""")

STRIP_ACCENTS_SQL = "SELECT card_id, strip_accents(title) AS title_folded FROM listing_cards"
