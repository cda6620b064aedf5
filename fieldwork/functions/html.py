"""Small per-page HTML reader built on the standard library's ``html.parser``.

It walks the markup once and reports product cards (title text, link and
price text) and anchor links of the page body. Text inside ``<script>`` and
``<style>`` and inside comments is never content. Entities are decoded.
Unclosed cards end where the next card starts or where the page ends.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
_RAW = {"script", "style"}


def _classes(attrs) -> set[str]:
    for name, value in attrs:
        if name == "class" and value:
            return set(value.split())
    return set()


def _attr(attrs, key):
    for name, value in attrs:
        if name == key:
            return value
    return None


class PageReader(HTMLParser):
    """Collects cards and links of one page."""

    def __init__(self, card_class: str = "product-card", title_class: str = "title",
                 price_class: str = "price"):
        super().__init__(convert_charrefs=True)
        self.card_class, self.title_class, self.price_class = card_class, title_class, price_class
        self.cards: list[dict] = []
        self.links: list[str] = []
        self._raw = 0
        self._in_head = False
        self._stack: list[str] = []
        self._card_depth: int | None = None
        self._capture: str | None = None
        self._capture_depth: int | None = None
        self._buf: list[str] = []

    def _close_card(self):
        self._end_capture()
        self._card_depth = None

    def _end_capture(self):
        if self._capture is not None and self.cards:
            text = "".join(self._buf)
            card = self.cards[-1]
            if card.get(self._capture) is None:
                card[self._capture] = text
        self._capture = None
        self._capture_depth = None
        self._buf = []

    def handle_starttag(self, tag, attrs):
        if tag in _RAW:
            self._raw += 1
            return
        if self._raw:
            return
        if tag == "head":
            self._in_head = True
        elif tag == "body":
            self._in_head = False
        classes = _classes(attrs)
        if tag == "a":
            href = _attr(attrs, "href")
            if href is not None and not self._in_head:
                self.links.append(href)
        if self.card_class in classes and not self._in_head:
            if self._card_depth is not None:
                self._close_card()
            self.cards.append({"title": None, "href": None, "price": None})
            self._card_depth = len(self._stack)
        elif self._card_depth is not None and self._capture is None:
            if tag == "a" and self.title_class in classes:
                self.cards[-1]["href"] = _attr(attrs, "href")
                self._capture, self._capture_depth = "title", len(self._stack)
            elif self.price_class in classes:
                self._capture, self._capture_depth = "price", len(self._stack)
        if tag not in _VOID:
            self._stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        if tag == "a" and not self._raw and not self._in_head:
            href = _attr(attrs, "href")
            if href is not None:
                self.links.append(href)

    def handle_endtag(self, tag):
        if tag in _RAW:
            self._raw = max(0, self._raw - 1)
            return
        if self._raw or tag in _VOID:
            return
        if tag == "head":
            self._in_head = False
        if tag not in self._stack:
            return
        while self._stack:
            top = self._stack.pop()
            depth = len(self._stack)
            if self._capture_depth is not None and depth <= self._capture_depth:
                self._end_capture()
            if self._card_depth is not None and depth <= self._card_depth:
                self._close_card()
            if top == tag:
                break

    def handle_data(self, data):
        if self._raw:
            return
        if self._capture is not None:
            self._buf.append(data)

    def close(self):
        super().close()
        if self._card_depth is not None:
            self._close_card()


def read_page(html: str | None) -> PageReader:
    reader = PageReader()
    if html:
        reader.feed(html)
    reader.close()
    return reader


def absolute(base: str | None, href: str | None) -> str | None:
    """``href`` resolved against the page URL."""
    if href is None:
        return None
    href = href.strip()
    return urljoin(base or "", href)


def url_path(url: str | None) -> str:
    return urlsplit(url or "").path
