"""Column functions: each turns raw card or drop text into a stored value, JVM-side."""

from jobtide.functions.text import clean_text, fill_missing, strip_accents
from jobtide.functions.dates import business_date, is_iso_date, iso_date, parse_posted_date
from jobtide.functions.urls import page_url

__all__ = [
    "business_date", "clean_text", "fill_missing", "is_iso_date", "iso_date",
    "page_url", "parse_posted_date",
     "strip_accents",
]
