"""The main text of web pages, told from the template that pages of a host share.

Every page is aligned with one page of its host. Texts that stay the same at
an aligned place, while the pages' longest text changes, belong to the
template; places whose texts vary hold content. What names itself a menu,
advert, comment and the like is left out as well.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, table
from fleetlens.llm.page_trees import TEXT, PageTree, Shape, match_trees

#: A text is template if so many other pages have the place and this share of them has the same text there.
LEAST_PAGES, SAME = 5, 0.9
#: Facts about hosts are broadcast up to so many bytes in all; beyond, pages of a host are spread over so many keys.
BROADCAST_BYTES, SPREAD = 32 << 20, 32
#: Votes are passed on when a task holds so many.
HELD = 100_000

#: The host in a url.
HOST = r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def _join_hosts(pages: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    """``pages`` with ``column`` of their host, null where ``facts`` (host, column) has none."""
    size = facts.agg(F.sum(F.octet_length("host") + F.octet_length(column))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return pages.join(F.broadcast(facts), "host", "left")
    facts = facts.withColumn("key", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (pages.withColumn("key", F.pmod(F.xxhash64("html"), F.lit(SPREAD)).cast("int"))
            .join(facts, ["host", "key"], "left").drop("key"))


def outline(html: str | None) -> str:
    """A page's labels, parents and texts, as its host's other pages are compared with them."""
    page = PageTree(html)
    return json.dumps([page.labels, page.parents, page.texts])


def compare(model: list[list], shape: Shape, html: str) -> list[tuple[int, bool]]:
    """The model page's text nodes that ``html`` has too, and whether the text is the same; none for copies."""
    page = PageTree(html)
    pairs = [(x, y) for x, y in match_trees(shape, Shape(page.labels, page.parents)) if model[0][x] == TEXT]
    longest = max(pairs, key=lambda p: len(model[2][p[0]]) + len(page.texts[p[1]]), default=None)
    if longest is None or model[2][longest[0]] == page.texts[longest[1]]:
        return []
    return [(x, model[2][x] == page.texts[y]) for x, y in pairs]


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, a JSON list of the texts that its pages share, for ``pages`` (host, html)."""
    named = pages.where("host <> '' and html <> ''")
    # The page with the least hash stands for its host, so the choice doesn't depend on the order of rows.
    mark = F.xxhash64("html").cast("string")
    chosen = stored(named.groupBy("host").agg(F.min(mark).alias("mark"), F.count("*").alias("n"))
                    .where(F.col("n") > LEAST_PAGES).select("host", "mark"), "page-choices")

    @F.pandas_udf("string")
    def outlined(html: pd.Series) -> pd.Series:
        return html.map(outline)

    models = stored(_join_hosts(named.select("host", "html"), chosen, "mark").where(F.col("mark") == mark)
                    .groupBy("host").agg(F.min("html").alias("html"))
                    .select("host", outlined("html").alias("model")), "page-models")

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[list[list], Shape]] = {}
        votes: Counter = Counter()

        def passed_on() -> pd.DataFrame:
            rows = [(host, model[2][x], n, votes[host, x, True]) for (host, x, same), n in votes.items() if same is None
                    for model in [known[host][0]]]
            return pd.DataFrame(rows, columns=["host", "text", "pages", "same"])

        for batch in batches:
            for host, model, html in zip(batch["host"], batch["model"], batch["html"]):
                if host not in known:
                    if len(known) >= 1000 or len(votes) >= HELD:
                        yield passed_on()
                        known, votes = {}, Counter()
                    nodes = json.loads(model)
                    known[host] = nodes, Shape(nodes[0], nodes[1])
                for x, same in compare(*known[host], html):
                    votes[host, x, None] += 1
                    votes[host, x, True] += same
        yield passed_on()

    votes = _join_hosts(named.select("host", "html"), models, "model").where("model is not null").mapInPandas(
        vote, "host string, text string, pages long, same long")
    return (votes.groupBy("host", "text").agg(F.sum("pages").alias("pages"), F.sum("same").alias("same"))
            .where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= SAME * F.col("pages")))
            .groupBy("host").agg(F.to_json(F.sort_array(F.collect_list("text"))).alias("template")))


def main_text(html: str | None, template: frozenset[str] = frozenset()) -> str:
    """The texts of a page's article that are not template, one block a line."""
    page = PageTree(html)
    return "\n".join([page.texts[n] for n in page.main_texts() if page.texts[n] not in template])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (page_id, url, html).

    ``text`` is the main text: blocks in page order with a line feed between
    them, character references decoded and white space inside a block as one
    space. It is empty for null or empty pages. Pages without a host (null or
    odd urls) and hosts of few pages have no template; copies of a page don't
    make its text one. Rows may repeat.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.lower(F.regexp_extract("url", HOST, 1)), F.lit("")).alias("host"), "html")
    shared = stored(templates(rows.select("host", "html")), "page-templates")

    @F.pandas_udf("string")
    def texts(html: pd.Series, template: pd.Series) -> pd.Series:
        sets = {t: frozenset(json.loads(t)) for t in template.dropna().unique()}
        return pd.Series([main_text(h, sets.get(t, frozenset())) for h, t in zip(html, template)], dtype=object)

    return _join_hosts(rows, shared, "template").select("page_id", "url", texts("html", "template").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return extract(table(spark, base_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
