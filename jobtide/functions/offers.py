"""Comparable values from the free text of stored offers: folded names, pay and skills."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import STRIP_CLASS, clean_text, strip_accents
from jobtide.schema import SD


def fold_case(c) -> Column:
    """Text for comparison: outer white space and case don't matter."""
    return F.lower(clean_text(c))


def fold_text(c) -> Column:
    """Text for comparison: outer white space, accents and case don't matter."""
    return F.lower(strip_accents(clean_text(c)))


def fold_words(c) -> Column:
    """As fold_text, and each inner run of white space is one space."""
    folded = strip_accents(F.lower(F.col(c) if isinstance(c, str) else c))
    return clean_text(F.regexp_replace(folded, f"[{STRIP_CLASS}]+", " "))


def company_name(c) -> Column:
    """The company that an offer names, for comparison; NULL if it names none."""
    folded = fold_words(c)
    return F.when(~folded.isin("", SD.lower()), folded)


def pay_amounts(c) -> Column:
    """The first two amounts of a salary, as digits with a decimal point: '20.043-25.801 €' gives 20043 and 25801."""
    runs = F.regexp_extract_all(c, F.lit(r"([0-9](?:[0-9.,]*[0-9])?)"))
    amounts = F.filter(runs, lambda a: F.length(a) - F.length(F.replace(a, F.lit(","))) < 2)
    return F.slice(F.transform(amounts, lambda a: F.translate(a, ",.", ".")), 1, 2)


def mean_pay(amounts: Column) -> Column:
    """The mean of the amounts; NULL if there are none."""
    total = F.aggregate(F.transform(amounts, lambda a: a.cast("double")), F.lit(0.0), lambda a, b: a + b)
    return F.when(F.size(amounts) > 0, total / F.size(amounts))


def pay_period(c) -> Column:
    """The period that a salary is for: year, month, day or hour; NULL if it names none."""
    text = fold_text(c)
    return (F.when(text.contains("/ano") | text.contains("b/a"), "year").when(text.contains("/mes"), "month")
            .when(text.contains("/dia"), "day").when(text.contains("/hora"), "hour"))


def requirement_skills(c) -> Column:
    """The skills in stored requirements, in lower case, each once; no NULL."""
    parts = F.transform(F.split(c, " -"), lambda s: F.lower(clean_text(s)))
    return F.coalesce(F.array_distinct(F.filter(parts, lambda s: (s != "") & (s != SD.lower()))), F.array().cast("array<string>"))
