"""Declared schemas and constants shared by every job.

The offer layout keeps the column names and order of the drop files, so existing drops load
unchanged. Nothing is inferred: every read declares its schema.
"""

from pyspark.sql import types as T

# The sentinel stored for a missing field, and the lower-case spelling one portal writes.
SD = "Sin Data"
SD_LOWER_D = "Sin data"

# The three portals, with the base listing URL each crawl starts from.
RANDSTAD = "Randstad"
TECNOEMPLEO = "Tecnoempleo"
TRABAJOSCOM = "Trabajoscom"
PLATFORMS = (RANDSTAD, TECNOEMPLEO, TRABAJOSCOM)

# Business time zone: every run date and cutoff is a calendar date in Caracas.
BUSINESS_ZONE = "America/Caracas"

RETENTION_DAYS = 21
MAX_PAGE = 29

# The 12 offer columns, in file order; the 11 after Fecha identify an offer.
OFFER_COLUMNS = [
    "Fecha", "Plataforma", "Provincia", "Localidad", "Oferta_Empleo", "Salario", "Modalidad",
    "Tipo_Contrato", "Tipo_Jornada", "Experiencia", "Empresa", "Requisitos",
]
VALUE_COLUMNS = OFFER_COLUMNS[1:]
# An offer is identified by its site and every stored column except the date.
KEY_COLUMNS = ["site_id"] + VALUE_COLUMNS
SNAPSHOT_COLUMNS = ["site_id"] + OFFER_COLUMNS


def _strings(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


OFFER_SCHEMA = T.StructType([T.StructField("Fecha", T.DateType(), True)] + _strings(VALUE_COLUMNS))
OFFER_TEXT_SCHEMA = T.StructType(_strings(OFFER_COLUMNS))
SNAPSHOT_SCHEMA = T.StructType([T.StructField("site_id", T.LongType(), True)] + OFFER_SCHEMA.fields)

# Stage names recorded in the run ledger, in chain order.
STAGES = ("scrape_randstad", "scrape_tecnoempleo", "scrape_trabajoscom", "etl", "enviar_api", "enviar_gd")

TABLE_SCHEMAS = {
    "provinces": T.StructType([
        T.StructField("province_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("search_url", T.StringType()),
    ]),
    "crawl_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]),
    "listing_cards": T.StructType([
        T.StructField("card_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("posted", T.StringType()),
        T.StructField("date_block", T.BooleanType()),
        T.StructField("logo_src", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("hours", T.StringType()),
        T.StructField("contract", T.StringType()),
    ]),
    "offer_drops": T.StructType([
        T.StructField("drop_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("site_id", T.LongType()),
    ] + _strings(OFFER_COLUMNS)),
    "run_ledger": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
}
