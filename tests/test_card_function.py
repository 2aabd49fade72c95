"""The SQL table function cuts the same cards as extract_records; the pages with other markup are made up for the test."""

import json

import pytest

from jobtide.operators.card_function import register_cut_cards


def test_sql_describes_another_portal(spark):
    register_cut_cards(spark)
    spec = {"container": ["div.results", "ul"], "card": "li", "direct": True,
            "fields": {"title": "div h3", "logo": "img@src", "tags": "ul[a b] li!*", "plain": "span!"}}
    page = ("<div class='x results'><ul><li><div><h3>a <b>b</b></h3></div><img src='/i.svg'><span class='c'>no</span><span>yes</span>"
            "<ul class='a b'><li>1</li><li class='x'>2</li><li>3</li></ul></li><li>empty</li></ul></div>")
    rows = spark.createDataFrame([(page,), (None,), ("",)], "html string")
    rows.createOrReplaceTempView("other_pages")
    got = spark.sql(f"SELECT c.* FROM other_pages p, LATERAL cut_cards(p.html, '{json.dumps(spec)}') c ORDER BY card_pos").collect()
    assert [tuple(r) for r in got] == [(1, "ab", "/i.svg", ["1", "3"], "yes"), (2, None, None, None, None)]


@pytest.mark.parametrize("spec", ["'Nowhere'", "p.html", "NULL", """'{"card": ".x", "fields": {}}'"""])
def test_unusable_specs_are_told_at_once(spark, spec):
    register_cut_cards(spark)
    spark.createDataFrame([("<p>",)], "html string").createOrReplaceTempView("other_pages")
    with pytest.raises(Exception, match="card spec|known portal|selector step"):
        spark.sql(f"SELECT c.* FROM other_pages p, LATERAL cut_cards(p.html, {spec}) c")
