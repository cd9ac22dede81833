"""Main text of web pages by the style tree of their site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import html_kernels
from ledgerline.operators.lookups import BROADCAST_ROW_LIMIT

#: A branch is judged if it occurs in this many different pages of a site.
LEAST_PAGES = 8
#: Weight of the text against the layout in a branch's importance, and the least importance kept.
CONTENT_WEIGHT, LEAST_IMPORTANCE = 0.9, 0.3


def _diversity(nodes: DataFrame, value: str) -> DataFrame:
    """Entropy of a value over the pages of each node, from 0 (all equal) to 1 (all different)."""
    counts = nodes.groupBy("host", "path", value).agg(F.count(F.lit(1)).alias("n"))
    total, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    return counts.groupBy("host", "path").agg(total.alias("pages"), F.when(
        total > 1, 1 - spread / (total * F.log(total))).otherwise(1.0).alias(value))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, path): for each site the style paths whose text and layout hardly differ between its pages.

    The pages of a host are merged into one tree by the tags and classes on
    the way to each block.  Copies of a page count once.
    """
    nodes = (pages.where("host != ''").select("host", "html").mapInArrow(
        html_kernels.node_batches, "host string, path string, page long, content long, shape long")
        .groupBy("host", "path", "page").agg(F.first("content").alias("content"), F.first("shape").alias("shape"))
        .checkpoint())
    both = _diversity(nodes, "content").join(_diversity(nodes, "shape").drop("pages"), ["host", "path"])
    importance = CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * F.col("shape")
    return both.where((F.col("pages") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE)).select("host", "path")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the main text, for every row of ``pages`` (page_id, url, html).

    Elements that by their kind never hold the article (menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, comments) are left
    out, as are the branches that the site's style tree shows to be the same
    on its pages.  If the rest has an article or main element, only that
    counts.  The first article of a page is read whatever its classes or those
    around it say, and a page that would have no text at all is read with its
    forms.  White space inside a block becomes one space and blocks are
    joined by newlines.  A null page, or one without text, gives an empty text;
    a page without a valid url belongs to no site.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    branches = unimportant_branches(pages).checkpoint()
    noise = branches.groupBy("host").agg(F.collect_list("path").alias("noise"))
    # What is sent to all tasks is the branches, so their number decides, not that of the hosts.
    noise = F.broadcast(noise) if branches.count() <= BROADCAST_ROW_LIMIT else noise
    return (pages.join(noise, "host", "left").select("page_id", "url", "html", "noise")
            .mapInArrow(html_kernels.text_batches, f"page_id {pages.schema['page_id'].dataType.simpleString()}, "
                        "url string, text string"))
