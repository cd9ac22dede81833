"""Parsing of web pages into text blocks with their place in the style tree, inside Spark tasks."""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ledgerline.llm import text_kernels as tk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary
table tbody td tfoot th thead tr ul""".split())
#: Elements that close an open one of the named kinds when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold article text.
UNREAD = frozenset("""aside button canvas datalist dialog footer form head iframe input menu nav noscript object script
select style svg template textarea title""".split())
#: Words of class, id and role attributes that mark what is not the article.
MARKS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
notice popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE = frozenset(("article", "main"))
#: Words that make a class tell how a page is laid out, as in has-sidebar, not what an element is.
STATES = frozenset("enabled disabled has is no not with without".split())
#: Whether text is read: not at all, not unless the article starts in there, or yes.
NEVER, UNLESS_ARTICLE, READ = range(3)
WORD = re.compile(r"[a-z]+")


def marked(names):
    """Whether one of the class, id or role names marks what is not the article."""
    words = [set(WORD.findall(name)) for name in names]
    return any(found & MARKS and not found & STATES for found in words)


class Page(HTMLParser):
    """Collects (style path, text, inside an article) for every block of readable text."""

    def __init__(self, with_forms=False):
        super().__init__(convert_charrefs=True)
        # Open elements: tag, style path, inside an article, and whether their text is read.
        self.open, self.blocks, self.text, self.place = [("", "", False, READ)], [], [], None
        self.with_forms, self.found = with_forms, False

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.place[0], text, self.place[1]))
        self.text, self.place = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.flush()
            while self.open[-1][0] == "p" or self.open[-1][0] in CLOSES.get(tag, ()) or (
                    self.open[-1][0] not in BLOCKS and any(t == "p" for t, *_ in self.open)):
                self.open.pop()
        if tag in VOID:
            return
        _, path, article, readable = self.open[-1]
        given = {k: v.lower() for k, v in attrs if v and k in ("class", "id", "role")}
        names = " ".join(given.values()).split()
        header = not article and (tag == "header" or any("header" in WORD.findall(name) for name in names))
        if tag in ARTICLE and not self.found:
            self.found, readable = readable != NEVER, READ if readable else NEVER
        elif tag == "form":
            readable = readable if self.with_forms else min(readable, UNLESS_ARTICLE)
        elif tag in UNREAD or header or any(k == "hidden" for k, _ in attrs):
            readable = NEVER
        elif tag not in ("html", "body") and marked(names):
            readable = min(readable, UNLESS_ARTICLE)
        style = tag if tag in BLOCKS or tag in UNREAD else ""
        if style and "class" in given:
            style += "." + ".".join(sorted(set(WORD.findall(given["class"]))))
        self.open.append((tag, f"{path}/{style}" if style else path, article or tag in ARTICLE, readable))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not any(t == tag for t, *_ in self.open):
            return
        if tag in BLOCKS:
            self.flush()
        while self.open[-1][0] != tag:
            self.open.pop()
        self.open.pop()

    def handle_data(self, data):
        _, path, article, readable = self.open[-1]
        if readable == READ:
            self.text.append(data)
            if self.place is None and not data.isspace():
                self.place = path, article


def blocks_of(html):
    """The text blocks of a page, in page order; an unclosed element ends with the page."""
    for with_forms in (False, True):
        page = Page(with_forms)
        page.feed(html or "")
        page.close()
        page.flush()
        if page.blocks or "<form" not in (html or "").lower():
            break
    return page.blocks


def _hashes(texts):
    """64-bit hashes of strings."""
    data, offsets = tk.column_bytes(pa.array(texts, pa.string()))
    return tk.as_long(tk.word_hashes(data, offsets[:-1], offsets[1:]))


def node_batches(batches):
    """host, html -> (host, path, page, content, shape), a row per page and style path with readable text.

    ``content`` names the text at the path and ``shape`` its number of blocks.
    """
    for batch in batches:
        for lo, hi in tk.row_blocks(batch.column("html")):
            hosts, paths, pages, contents, shapes = [], [], [], [], []
            part = batch.slice(lo, hi - lo)
            for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                at = {}
                for path, text, _ in blocks_of(html):
                    at.setdefault(path, []).append(text)
                for path, texts in at.items():
                    hosts.append(host)
                    paths.append(path)
                    contents.append("\n".join(texts))
                    shapes.append(len(texts))
                pages.extend(["\n".join(t for texts in at.values() for t in texts)] * len(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(_hashes(pages)),
                 pa.array(_hashes(contents)), pa.array(np.array(shapes, np.int64))],
                names=["host", "path", "page", "content", "shape"])


def main_text(html, noise):
    """The blocks of the article of a page, without the branches at the given style paths, a line each."""
    blocks = blocks_of(html)
    if any(b[2] for b in blocks):
        blocks = [b for b in blocks if b[2]]
    return "\n".join(text for path, text, _ in blocks
                     if not any(path == n or path.startswith(n + "/") for n in noise))


def text_batches(batches):
    """page_id, url, html, noise -> page_id, url, text."""
    for batch in batches:
        for lo, hi in tk.row_blocks(batch.column("html")):
            part = batch.slice(lo, hi - lo)
            texts = [main_text(html, noise or ()) for html, noise in
                     zip(part.column("html").to_pylist(), part.column("noise").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])
