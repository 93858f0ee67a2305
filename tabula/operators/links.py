"""Links between web pages, and how many of them lead from one page to another."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.session import fresh_dir, write_and_reload


class _Anchors(HTMLParser):
    """Collects the first ``href`` of every ``a`` element."""

    def __init__(self) -> None:
        super().__init__()
        self.found: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.found += [value or "" for name, value in attrs if name == "href"][:1]


def links_of(url: str | None, html: str | None) -> list[str]:
    """The addresses that a page links to, in full and without fragments; those that can't be read are left out."""
    parser = _Anchors()
    parser.feed(html or "")
    parser.close()
    found = []
    for href in parser.found:
        href = href.strip(" \t\r\n\f").partition("#")[0]
        try:
            full = urljoin(url or "", href).partition("#")[0]
        except ValueError:  # such as an unfinished IPv6 address
            continue
        # joining drops the mark of an empty query
        found.append(f"{full}?" if href.endswith("?") and not full.endswith("?") else full)
    return list(dict.fromkeys(found))


def click_distance(pages: DataFrame, key: str) -> DataFrame:
    """How many links lead from the page with the smallest ``key`` to each row of ``pages(key, url, html)``.

    Returns the key and ``clicks``: 0 for the start, NULL for a page that no path
    of links reaches.  A link leads to all pages of its address.  The search runs
    over addresses, not pages, and goes one link further each round; what it has
    reached is written to the shared folder, and an address is reached once.
    """
    spark = pages.sparkSession

    @F.pandas_udf("array<string>")
    def links(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for url, html in parts:
            yield pd.Series([links_of(u, h) for u, h in zip(url, html, strict=True)])

    address = F.regexp_replace("url", "(?s)#.*$", "")
    start = pages.agg(F.min(key)).first()[0]
    known = pages.select(F.col(key).alias("key"), address.alias("address"))
    outgoing = pages.select(F.col(key).alias("key"), address.alias("source"), F.explode(links("url", "html")).alias("address"))
    outgoing = write_and_reload(outgoing.join(known.select("address"), "address", "left_semi"), fresh_dir(spark, "links"))
    edges = write_and_reload(outgoing.select("source", "address").distinct(), fresh_dir(spark, "links"))
    clicks = F.lit(1)
    newest = outgoing.where(F.col("key") == F.lit(start)).select("address").distinct()
    reached = newest = write_and_reload(newest.select("address", clicks.alias("clicks")), fresh_dir(spark, "links"))
    while not newest.isEmpty():
        ahead = newest.select(F.col("address").alias("source"), (F.col("clicks") + 1).alias("clicks")).join(edges, "source")
        found = ahead.select("address", "clicks").distinct().join(reached, "address", "left_anti")
        newest = write_and_reload(found, fresh_dir(spark, "links"))
        reached = reached.union(newest)
    found = known.join(reached, "address", "left")
    return found.select(F.col("key").alias(key), F.when(F.col("key") == F.lit(start), 0).otherwise(F.col("clicks")).alias("clicks"))
