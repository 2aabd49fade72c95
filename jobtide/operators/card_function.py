"""Cutting pages into cards from SQL, by a table function whose columns follow from the card spec.

    register_cut_cards(spark)
    SELECT p.page_id, c.* FROM pages p, LATERAL cut_cards(p.html, 'Randstad') c

The second argument names a known portal or describes another one, as JSON:

    {"container": ["div.results", "ul"], "card": "li", "fields": {"title": "h3", "logo": "div.logo img@src", "skills": "ul.tags li*"}}

A step is a tag with, at most, one of: `.x` for a class, `[a b]` for the whole class attribute, `!` for none. Steps parted by
spaces each find the first such element within the one before. A field gives its text, `@name` an attribute and `*`
the texts of all elements of the last step. `"direct": true` takes only direct children of the container as cards.
"""

import json
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from jobtide.operators import html as H
from jobtide.operators.extract import PORTAL_CARDS, CardSpec, Field
from jobtide.udf import ship_by_value

_STEP = re.compile(r"([a-z][a-z0-9-]*)(?:\.([^\s.\[\]!@*]+)|\[([^\]]*)\]|(!))?(?=[\s@*]|$)")


def _steps(path: str) -> tuple:
    """The selector steps of a path."""
    found, at = [], 0
    while at < len(path):
        step = _STEP.match(path, at)
        if not step:
            raise ValueError(f"not a selector step: {path[at:]!r}")
        found.append(H.Match(step[1], token=step[2], exact=step[3], classless=bool(step[4])))
        at = step.end() + len(path[step.end() :]) - len(path[step.end() :].lstrip())
    return tuple(found)


def _field(name: str, path: str) -> Field:
    if path.endswith("*"):
        *outer, each = _steps(path[:-1])
        return Field(name, tuple(outer), read="texts", each=each, dtype=T.ArrayType(T.StringType()))
    steps, _, attribute = path.partition("@")
    return Field(name, _steps(steps.strip()), read="attr", attr=attribute) if attribute else Field(name, _steps(path))


def card_spec(text: str) -> CardSpec:
    """The spec of a known portal, or the one that a JSON text describes."""
    if text in PORTAL_CARDS:
        return PORTAL_CARDS[text]
    if not text.lstrip().startswith("{"):
        raise ValueError(f"no known portal: {text!r}; know {', '.join(PORTAL_CARDS)}")
    given = json.loads(text)
    return CardSpec(tuple(s for path in given.get("container", ()) for s in _steps(path)), *_steps(given["card"]), bool(given.get("direct")),
                    tuple(_field(name, path) for name, path in given["fields"].items()))


class CutCards:
    """One row per card of a page: card_pos, from 1, and the spec's fields. A NULL page has no cards."""

    def __init__(self):
        self.specs: dict[str, CardSpec] = {}

    @staticmethod
    def analyze(html: AnalyzeArgument, spec: AnalyzeArgument) -> AnalyzeResult:
        if not spec.isConstantExpression or spec.value is None:
            raise ValueError("the card spec must be a constant, as the result's columns follow from it")
        return AnalyzeResult(T.StructType([T.StructField("card_pos", T.IntegerType()), *card_spec(spec.value).schema()]))

    def eval(self, html: str, spec: str) -> Iterator[tuple]:
        if spec not in self.specs:
            self.specs[spec] = card_spec(spec)
        own = self.specs[spec]
        for place, card in enumerate(own.cards(html) if html is not None else (), 1):
            yield (place, *(card[f.name] for f in own.fields))


def register_cut_cards(spark: SparkSession, name: str = "cut_cards") -> None:
    """Makes the table function known to SQL in this session."""
    ship_by_value()
    spark.udtf.register(name, udtf(CutCards))
