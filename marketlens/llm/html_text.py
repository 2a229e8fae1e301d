"""The main text of web pages, found with the help of the other pages of the same host.

Each page is cut into text blocks (see `page_blocks`), and its containers are judged by how much running text they
hold. A page votes for the path of its best container. Votes are counted for each host; every path that at least one in
LEAST_SHARE of a host's pages voted for is one of its templates. Pages are then read again and give the text under
the path with most votes that they have. So a short page, on which an advert may outweigh the article, follows the
long ones of its site. Pages with no such path, or without a host, use their own best container.

A null or empty page gives an empty text, repeated rows give the same text each, and a very long page is read in
one go in time proportional to its length. White space, no-break spaces included, counts as one space within a block.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.llm.page_blocks import Block, page_blocks
from marketlens.llm.stored import hint_small, stored
from marketlens.llm.url_filter import url_parts

LEAST_SHARE = 50
#: A page's first-level headings weigh as much as this share of its text.
TITLE_WEIGHT = 0.35
#: Share of the page's text that a container must hold: one that is tagged as an article, and any other.
ARTICLE_SHARE, CONTAINER_SHARE = 0.4, 0.8
ARTICLES = ("article", "main")
SALTS = 16


def container_weights(blocks: list[Block]) -> Counter:
    """How much of the page's running text stands under each path; blocks that are mostly links don't count."""
    weights: Counter = Counter()
    prose = [block for block in blocks if 2 * block.linked < len(block.text)]
    titles = sum(block.tag == "h1" for block in prose)
    total = sum(len(block.text) for block in prose)
    for block in prose:
        title = TITLE_WEIGHT * total / titles if block.tag == "h1" else 0
        for depth in range(len(block.path) + 1):
            weights[block.path[:depth]] += len(block.text) + title
    return weights


def best_container(blocks: list[Block]) -> tuple[str, ...]:
    """Path of the innermost container that holds most of the page's text, an article's if there is one."""
    weights = container_weights(blocks)
    article = lambda path: bool(path) and path[-1].split(".")[0] in ARTICLES
    fit = [path for path, weight in weights.items() if weight >= (ARTICLE_SHARE if article(path) else CONTAINER_SHARE) * weights[()]]
    return max(fit, key=lambda path: (article(path), len(path), weights[path], path), default=())


def text_under(blocks: list[Block], paths: list[str]) -> str:
    """Text of the first of the paths that the page has, or of its own best container."""
    held = {"/".join(block.path[:depth]) for block in blocks for depth in range(len(block.path) + 1)}
    path = next((path for path in paths if path in held), None)
    steps = best_container(blocks) if path is None else tuple(path.split("/")) if path else ()
    return " ".join(block.text for block in blocks if block.path[: len(steps)] == steps)


@F.arrow_udf(StringType())
def best_path(pages: pa.Array) -> pa.Array:
    return pa.array(["/".join(best_container(page_blocks(page.as_py() or ""))) for page in pages], pa.string())


@F.arrow_udf(StringType())
def main_text(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([text_under(page_blocks(page.as_py() or ""), known.as_py() or []) for page, known in zip(pages, paths, strict=True)], pa.string())


def host_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """`host` and `paths`, at most LEAST_SHARE container paths by descending votes, for each host."""
    votes = pages.select(url_parts(F.col(url))[0].alias("host"), F.col(html).alias("html")).where("host != '' AND html != ''")
    votes = stored(votes.select("host", best_path("html").alias("path")).groupBy("host", "path").agg(F.count("*").alias("votes")))
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    known = votes.join(totals, "host").where(F.col("votes") * LEAST_SHARE >= F.col("total"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("votes"), "path")))
    return known.groupBy("host").agg(ranked["path"].alias("paths"))


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """`pages` with the column `text`, which replaces one of that name."""
    templates = stored(host_templates(pages, url, html))
    # a host with very many pages is looked up by SALTS tasks if the templates are too many to send to all
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    templates = hint_small(templates.select("host", "paths", salts.alias("salt")), SALTS * templates.count())
    rows = pages.select(F.struct("*").alias("page"), url_parts(F.col(url))[0].alias("host"), F.pmod(F.xxhash64(url, html), F.lit(SALTS)).cast("int").alias("salt"))
    found = rows.join(templates, ["host", "salt"], "left").select("page", main_text(F.col("page")[html], "paths").alias("text"))
    return found.select(*(F.col("page")[name].alias(name) for name in pages.columns if name != "text"), "text")
