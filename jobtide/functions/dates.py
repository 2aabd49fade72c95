"""Date parsing with the portals' exact text forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import clean_text
from jobtide.schema import BUSINESS_ZONE


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """The date written as YYYY-MM-DD, or NULL when the text is anything else: the shape is
    checked first, then the parse rejects days that do not exist."""
    col = _c(c)
    return F.when(col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.try_to_date(col, "yyyy-MM-dd"))


def is_iso_date(c) -> Column:
    """True when text is exactly YYYY-MM-DD and a real calendar date; NULL text is false."""
    return iso_date(c).isNotNull()


def dmy_date(c) -> Column:
    """Day/month/year with 1-2 digit day and month and a 4-digit year, nothing around it."""
    col = _c(c)
    return F.when(col.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z"), F.try_to_date(col, "d/M/yyyy"))


def parse_posted_date(c, form: str) -> Column:
    """Posted date of a card. The Randstad form strips the text and removes every 'desde ';
    the Trabajoscom form parses the text as stored, so a trailing space gives NULL."""
    col = _c(c)
    if form == "randstad":
        col = F.replace(clean_text(col), F.lit("desde "), F.lit(""))
    elif form != "trabajoscom":
        raise ValueError(f"unknown posted-date form {form!r}")
    return dmy_date(col)


def business_date(ts) -> Column:
    """Calendar date in Caracas of a UTC wall-clock timestamp."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_ZONE), _c(ts)))
