"""Listing URLs per portal and page number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.schema import RANDSTAD, TECNOEMPLEO, TRABAJOSCOM

# Base listing URL of each portal; page 1 is the base itself.
LISTING_BASES = {
    RANDSTAD: "https://empleo-rd.example/candidatos/ofertas/",
    TECNOEMPLEO: "https://tecno-ofertas.example/ofertas-trabajo/",
    TRABAJOSCOM: "https://trabajos-listado.example/ofertas-empleo/",
}
# Trabajoscom pages hold 40 offers; page N starts at offer (N - 1) * 40 + 1.
TRABAJOSCOM_PAGE_SIZE = 40


def page_url(platform, page_no) -> Column:
    """URL of listing page `page_no` of `platform`; NULL for an unknown portal or page."""
    p = F.col(platform) if isinstance(platform, str) else platform
    n = F.col(page_no) if isinstance(page_no, str) else page_no
    n_text = n.cast("string")
    base = (F.when(p == RANDSTAD, F.lit(LISTING_BASES[RANDSTAD]))
            .when(p == TECNOEMPLEO, F.lit(LISTING_BASES[TECNOEMPLEO]))
            .when(p == TRABAJOSCOM, F.lit(LISTING_BASES[TRABAJOSCOM])))
    offset = ((n - 1) * TRABAJOSCOM_PAGE_SIZE + 1).cast("string")
    later = (F.when(p == RANDSTAD, F.concat(base, F.lit("pg-"), n_text, F.lit("/")))
             .when(p == TECNOEMPLEO, F.concat(base, F.lit("?pagina="), n_text))
             .when(p == TRABAJOSCOM, F.concat(base, F.lit("?CADENA=&IDPAIS=100&ORD=F&DESDE="), offset,
                                             F.lit("#vignette"))))
    return F.when(n.isNull() | (n < 1), F.lit(None).cast("string")).when(n == 1, base).otherwise(later)
