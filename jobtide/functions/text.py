"""Whitespace stripping, sentinel filling and accent folding."""

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.schema import SD

# The characters Python's str.strip() removes: ASCII controls TAB..CR and FS..US, space, NEL,
# no-break space, Ogham space, the U+2000 spaces, line and paragraph separators, narrow no-break,
# medium mathematical space and ideographic space. Written as a Java regex character class.
STRIP_CLASS = (
    "\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)
_EDGES = f"^[{STRIP_CLASS}]+|[{STRIP_CLASS}]+\\z"


def clean_text(c) -> Column:
    """Strip Unicode white space at both ends; inner runs, case and other characters stay."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGES, "")


def fill_missing(df: DataFrame, cols, sentinel: str = SD) -> DataFrame:
    """Replace NULL in `cols` with the sentinel; present values, including '', are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(sentinel)) for c in cols})


@lru_cache(maxsize=1)
def _fold_tables():
    """Build the accent-folding tables from the Unicode database.

    Every code point whose canonical decomposition, minus its Mn marks, is one character goes
    into a translate() map. The others (Hangul syllables and some Indic vowel signs) give several
    characters: for them there is one map per place in the result, and a class that finds them.
    The marks are listed too, as Java's own Unicode tables are older and miss some.
    """
    src, dst, several, marks = [], [], {}, []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Mn":
            marks.append(ch)
        nfd = unicodedata.normalize("NFD", ch)
        folded = "".join(x for x in nfd if unicodedata.category(x) != "Mn")
        if nfd != ch and len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif nfd != ch and folded:
            several[ch] = folded
    # translate() deletes characters beyond the end of its replacements, so the longest come first.
    order = sorted(several, key=lambda ch: -len(several[ch]))
    places = ["".join(several[ch][i:i + 1] for ch in order) for i in range(len(several[order[0]]))]
    return "".join(src), "".join(dst), "".join(order), places, _char_class(order), "".join(marks)


def _char_class(chars):
    """A Java regex class matching exactly `chars`, written as code point ranges."""
    cps = sorted(ord(ch) for ch in chars)
    ranges, start, prev = [], cps[0], cps[0]
    for cp in cps[1:] + [None]:
        if cp is not None and cp == prev + 1:
            prev = cp
            continue
        ranges.append(f"\\x{{{start:x}}}" + (f"-\\x{{{prev:x}}}" if prev > start else ""))
        if cp is not None:
            start = prev = cp
    return "[" + "".join(ranges) + "]"


def strip_accents(c) -> Column:
    """NFD-decompose and remove combining marks (Mn); nothing is recomposed."""
    col = F.col(c) if isinstance(c, str) else c
    src, dst, order, places, several, marks = _fold_tables()
    folded = F.translate(col, src, dst)

    def expand(ch: Column) -> Column:
        return F.when(ch.rlike(several), F.concat(*[F.translate(ch, order, p) for p in places])).otherwise(ch)

    # Only the few texts with such a character are taken apart.
    expanded = F.when(folded.rlike(several), F.array_join(F.transform(F.split(folded, ""), expand), "")).otherwise(folded)
    return F.translate(expanded, marks, "")
