"""Tokens, vocabulary ids, padding, HTML cards and links, prices and the
blocked fuzzy match against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork.functions.html import read_page
from fieldwork.operators.fuzzy import fuzzy_match
from fieldwork.operators.web import clean_price


# made-up shop page for the test: a script with markup, a comment with a
# card, an unclosed card, a card without a price and entities in the title
PAGE = """<html><head><script>var s = '<div class="product-card"><a class="title" href="/x">X</a>';</script>
</head><body><!-- <div class="product-card"><a class="title" href="/produto/c">C</a></div> -->
<div class="product-card"><a class="title" href="/produto/a-1"> Caf&eacute; &amp; Ch&aacute; </a>
<span class="price">R$ 1.299,90</span></div>
<div class="product-card"><a class="title" href="https://other.example/produto/b">B</a>
<span class="unavailable">sem estoque</span>
<div class="product-card"><a class="title" href="produto/d">D</a><span class="price">R$ 9,99</span>
</body></html>"""


def test_page_reader_cards_and_links():
    page = read_page(PAGE)
    titles = [c["title"].strip() for c in page.cards]
    assert titles == ["Café & Chá", "B", "D"]
    assert [c["price"] for c in page.cards] == ["R$ 1.299,90", None, "R$ 9,99"]
    assert page.links == ["/produto/a-1", "https://other.example/produto/b", "produto/d"]


def test_clean_price(spark):
    df = spark.createDataFrame([("R$ 1.299,90",), ("R$ 513,18",), (None,), ("indisponível",)], "p string")
    assert [r[0] for r in df.select(clean_price("p")).collect()] == [1299.90, 513.18, None, None]


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_match_equals_brute_force(spark):
    refs = ["monitor 21 pol", "monitor 19 pol", "smartphone modelo a", "ab", "x", "cadeira gamer rosa", "çã"]
    queries = ["monitor 21 pl", "monitor 12 pol", "smartphone modelo b", "a", "xyz", "", "cadeira gamer azul",
               "ca", "abc", "monitor 19 pol"]
    q = spark.createDataFrame([(s,) for s in queries], "name string")
    r = spark.createDataFrame([(s,) for s in refs], "ref string")
    got = {row.name: (row.match, row.distance) for row in fuzzy_match(q, "name", r, "ref", 2).collect()}
    for s in queries:
        cands = sorted((_lev(s, t), t) for t in refs)
        best = cands[0] if cands[0][0] <= 2 else None
        assert got.get(s) == ((best[1], best[0]) if best else None), s
