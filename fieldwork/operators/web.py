"""Stored web pages as tables: product cards, links, URL sources and prices.

HTML is parsed once per page inside ``mapInPandas`` (Arrow batches, one
pass); everything after the parse (price text to numbers, dates, dedupe,
grouping) is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.html import absolute, read_page, url_path

CARD_SCHEMA = "page_id long, card_no int, name string, href string, url string, price_text string"
LINK_SCHEMA = "page_id long, link string"


def extract_cards(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """One row per product card of each page, numbered in page order."""

    def cards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for pid, base, html in zip(pdf[id_col], pdf[url_col], pdf[html_col]):
                page = read_page(html)
                for i, card in enumerate(page.cards, start=1):
                    title = card["title"]
                    out.append((pid, i, title.strip() if title is not None else None, card["href"],
                                absolute(base, card["href"]), card["price"]))
            yield pd.DataFrame(out, columns=["page_id", "card_no", "name", "href", "url", "price_text"])

    return pages.select(id_col, url_col, html_col).mapInPandas(cards, CARD_SCHEMA)


def extract_links(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """One row per anchor with an href in each page body, made absolute."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for pid, base, html in zip(pdf[id_col], pdf[url_col], pdf[html_col]):
                for href in read_page(html).links:
                    out.append((pid, absolute(base, href)))
            yield pd.DataFrame(out, columns=["page_id", "link"])

    return pages.select(id_col, url_col, html_col).mapInPandas(links, LINK_SCHEMA)


def link_path(col: str | Column) -> Column:
    """Path part of an absolute URL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_parse_url(c, F.lit("PATH")), F.lit(""))


def clean_price(col: str | Column) -> Column:
    """Brazilian currency text such as ``R$ 1.299,90`` as a double
    (dots separate thousands, the comma is the decimal mark)."""
    c = F.col(col) if isinstance(col, str) else col
    number = F.regexp_extract(c, r"(\d[\d.]*(,\d+)?)", 1)
    plain = F.regexp_replace(F.regexp_replace(number, r"\.", ""), ",", ".")
    return F.when(number != "", plain.try_cast("decimal(18,2)")).cast("double")


def url_host(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.try_parse_url(c, F.lit("HOST")))


def label_left_of(host: Column, label: str) -> Column:
    """The host label just left of ``label`` (NULL when absent or first)."""
    parts = F.split(host, r"\.")
    idx = F.array_position(parts, F.lit(label))
    return F.when(idx > 1, F.try_element_at(parts, (idx - 1).cast("int")))


def second_level_label(host: Column) -> Column:
    """The label left of the last one ('satire-daily' in 'satire-daily.example')."""
    parts = F.split(host, r"\.")
    return F.when(F.size(parts) >= 2, F.try_element_at(parts, F.lit(-2)))


def url_path_py(url: str) -> str:
    return url_path(url)
