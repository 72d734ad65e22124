"""Drop the lines that a web site repeats on its pages.

For each host, the number of pages that contain a line is divided by the number of its pages.
Lines above ``MAX_SHARE`` that are on ``MIN_COPIES`` pages at least are boilerplate (menus, notices,
imprints) and go from all pages of that host; on other hosts they may stay. Pages with the same set of
lines count as one in both numbers, so an article stored under several addresses doesn't become boilerplate.

A host has at most (lines of an average page / MAX_SHARE) such lines however many pages it has, so
they are gathered in one row for the host, and pages meet them without moving line by line. The pages
of a large host are spread over several keys, each with a copy of that row. Line counts are summed in
the map tasks, so a line on a third of all pages costs no more than others.

Defined cases: blank lines stay; a line repeated within a page counts once; pages without a host
and hosts with fewer than ``MIN_PAGES`` different pages stay as they are, as nothing can be said about
them; a NULL text becomes empty; a row loaded twice gives two rows and counts as one page.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table

MAX_SHARE = 0.2
MIN_PAGES = 5
MIN_COPIES = 3

# A host with more than one in so many pages is spread, so there are fewer such hosts than this.
SPREAD = 200

# Types of the columns that tell pages apart when they are spread.
PLAIN = {"string", "long", "integer"}


def host_of(url: Column) -> Column:
    """The host in lower case, NULL if there is none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", F.lower(found))


def html_lines(page: Column) -> Column:
    """The visible text of an HTML page, menus and footers too: a new line for each tag other than
    those within a sentence. Character references stay as written."""
    shown = F.regexp_replace(page, r"(?is)<!--.*?-->|<(script|style|title)\b.*?</\1\s*>", "")
    whole = F.regexp_replace(shown, r"(?i)</?(?:a|abbr|b|cite|code|em|i|q|s|small|span|strong|sub|sup|u)\b[^>]*>", "")
    return F.btrim(F.regexp_replace(F.regexp_replace(whole, r"<[^>]*>", "\n"), r"\s*\n\s*", "\n"), F.lit(" \n"))


def drop_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages``: host, text and any others. Returns them with text shortened, and n_lines, n_dropped."""
    key = lambda line: F.unhex(F.md5(line))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    told = F.filter(lines, lambda line: F.trim(line) != "")
    # The total goes with a host's lines as one more row with an empty key.
    keys = F.array_append(F.array_sort(F.array_distinct(F.transform(told, key))), F.lit(b""))
    different = pages.where("host is not null").groupBy("host", keys.alias("keys")).agg(F.count(F.lit(1)).alias("copies"))
    counts = (different.select("host", "copies", F.explode("keys").alias("key"))
              .groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("pages")))
    counts = shared_table(counts, "line-counts")
    totals = counts.where(F.col("key") == F.lit(b"")).select("host", F.col("n").alias("total"), "pages")
    share = max(min_pages, (totals.agg(F.sum("pages")).first()[0] or 0) / SPREAD)
    spread = {r["host"]: math.ceil(r["pages"] / share) for r in totals.where(F.col("pages") > share).collect()}
    sizes = F.create_map(*[F.lit(x) for pair in spread.items() for x in pair])
    keys_of = lambda host: F.coalesce(F.element_at(sizes, host), F.lit(1)) if spread else F.lit(1)
    # Most lines are on one page only, too few for any host.
    often = counts.where((F.col("key") != F.lit(b"")) & (F.col("n") > max_share * min_pages) & (F.col("n") >= MIN_COPIES))
    common = (often.drop("pages").join(totals.where(F.col("total") >= min_pages), "host")
              .where(F.col("n") > max_share * F.col("total"))
              .groupBy(F.col("host").alias("__host")).agg(F.collect_list("key").alias("__common"))
              .withColumn("__part", F.explode(F.sequence(F.lit(0), keys_of(F.col("__host")) - 1))))
    part = F.pmod(F.xxhash64(*[f.name for f in pages.schema if f.dataType.typeName() in PLAIN]), keys_of(F.col("host")))
    dropped = lambda line: F.coalesce((F.trim(line) != "") & F.array_contains("__common", key(line)), F.lit(False))
    kept = F.filter(lines, lambda line: ~dropped(line))
    return (pages.join(common, (F.col("host") == F.col("__host")) & (part == F.col("__part")), "left")
            .withColumn("__kept", kept)
            .withColumn("n_lines", F.size(lines)).withColumn("n_dropped", F.size(lines) - F.size("__kept"))
            .withColumn("text", F.array_join("__kept", "\n")).drop("__host", "__part", "__common", "__kept"))


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page without the lines that its site repeats."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    return drop_boilerplate(shared_table(texts, "page-lines"))
