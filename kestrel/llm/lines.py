"""Remove lines that a large share of a site's pages repeat, such as menus, notices and licence lines.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.shared import stored

#: A line is boilerplate when more than this share of its site's pages hold it, and at least MIN_PAGES of them.
#: Notices that only some kinds of page carry stand on about a tenth of a site's pages, give or take a few
#: hundredths; phrases that pages share by chance stay below a twentieth. The limit leaves room on both sides.
MAX_RATIO = 0.06
MIN_PAGES = 5
#: On sites of fewer than 2 x MIN_PAGES pages, half of the pages are enough, but never fewer than this many:
#: two pages with the same lines may as well be two versions of one page.
FEWEST_PAGES = 3


def _line_key(host: Column, line: Column) -> Column:
    return F.xxhash64(host, F.trim(line))


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """List every site's boilerplate: host and line_keys (hashes of host and trimmed line).

    Equal pages of a site count once, so copies of one page do not make its
    content boilerplate. On small sites half of the pages count as ``min_pages``,
    though never fewer than ``FEWEST_PAGES``. A site's list is short: it cannot hold more than
    1 / max_ratio times the average number of lines on its pages. ``max_ratio``
    should lie well between the shares of boilerplate and of ordinary lines, or
    chance decides which sites keep a notice.
    """
    fewest = min(FEWEST_PAGES, min_pages)
    rows = pages.filter(F.col(host).isNotNull() & F.col(text).isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    lines = rows.select("host", "page", F.explode(F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: _line_key(F.col("host"), x)))).alias("line_key"))
    # Two steps each: first distinct pages over all keys, then a count with few rows per task and key.
    counts = lines.distinct().groupBy("host", "line_key").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)
    totals = rows.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    # Stored, so that the planner knows their size before it chooses between a broadcast and a sorted join.
    counts, totals = stored(counts, "line-counts"), stored(totals, "site-pages")
    enough = F.least(F.lit(min_pages), F.col("pages") / 2)
    frequent = counts.join(totals, "host").filter((F.col("n") > max_ratio * F.col("pages")) & (F.col("n") >= enough))
    return stored(frequent.groupBy("host").agg(F.collect_list("line_key").alias("line_keys")), "boilerplate")


def remove_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                       min_pages: int = MIN_PAGES, removed: str = "lines_removed") -> DataFrame:
    """Drop boilerplate lines from every whole text and add the number of lines dropped.

    All rows and other columns stay, and the order of the remaining lines too.
    Blank lines are never dropped. Pages without a host belong to no site and
    stay as they are; a null text stays null. A page that is all boilerplate
    keeps an empty text. A column already named like ``removed`` is replaced.
    """
    found = boilerplate_lines(pages, host, text, max_ratio, min_pages)
    kept = pages.drop(removed)
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"), F.col(host).alias("host"), F.col(text).alias("text"))
    lines = F.split("text", "\n")
    clean = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("line_keys", _line_key(F.col("host"), x)))
    cleaned = rows.join(found, "host", "left").select("row", "line_keys", "text", F.when(F.col("line_keys").isNotNull(), clean).alias("clean"))
    new_text = F.when(F.col("clean").isNotNull(), F.array_join("clean", "\n")).otherwise(F.col("text"))
    columns = [new_text.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in kept.columns]
    dropped = F.when(F.col("clean").isNotNull(), F.size(lines) - F.size("clean")).otherwise(F.lit(0))
    return cleaned.select(*columns, dropped.alias(removed))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean all documents of the lines that their source repeats."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate(docs)
