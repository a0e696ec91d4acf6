"""Removes lines that are boilerplate of their site.

For each site, the pages that hold a line are divided by all pages of the site.
A line above the boilerplate ratio is dropped from every page of that site,
while the same line stays elsewhere. Few pages say little about a ratio, so what
counts is its lower confidence bound: two pages with the same line may be copies of
each other, while three of four pages with it show a habit of the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.llm.text import WORD, bind, stored, text_or_empty
from carrierscope.sources.tables import read_table

MAX_RATIO = 0.02
# Standard deviations between a line's pages and the lower bound of what to expect, for a confidence of 95%.
CONFIDENCE = 1.67
WHITE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """Lines that differ only in outer white space are the same line."""
    return F.xxhash64(F.trim(line, F.lit(WHITE)))


def site_boilerplate(
    docs: DataFrame, text_col: str, site_col: str, max_ratio: float = MAX_RATIO, confidence: float = CONFIDENCE
) -> DataFrame:
    """One row per site that has boilerplate: site, and the keys of its lines as an array.

    The array is small by construction: since each line is on more than
    max_ratio of the site's pages, there are fewer than the mean number of
    lines per page divided by max_ratio.
    """
    pages = docs.select(F.col(site_col).alias("site"), text_or_empty(text_col).alias("text"))
    totals = pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    counts = (
        pages.select("site", F.explode(F.array_distinct(F.transform(lines, line_key))).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_with"))
        .withColumn("expected", F.col("n_with") - confidence * F.sqrt("n_with"))
        .where("expected > 0")
    )
    frequent = counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
    return (
        frequent.where(F.col("expected") > F.lit(max_ratio) * F.col("n_pages"))
        .groupBy("c.site")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )


def drop_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    max_ratio: float = MAX_RATIO,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """One row per document: id, site, n_lines, n_dropped, text without boilerplate lines.

    n_lines counts the lines with a word. Blank lines stay. A line on n pages is
    dropped if n less `confidence` standard deviations (the root of n) is still more
    than `max_ratio` of the site's pages. One rule serves sites of all sizes.
    A null site is a site of its own; a null text counts as empty; repeated
    rows count as pages of their own. Other columns are ignored.
    """
    known = stored(site_boilerplate(docs, text_col, site_col, max_ratio, confidence), "site_boilerplate")
    pages = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("of"), text_or_empty(text_col).alias("text"))
    joined = pages.join(known, F.col("of").eqNullSafe(F.col("site")), "left")
    lines = F.split("text", "\n")
    cleaned = F.when(F.col("boilerplate").isNull(), lines).otherwise(
        bind(
            F.array_intersect(F.transform(lines, line_key), F.col("boilerplate")),
            lambda bad: F.filter(lines, lambda x: ~(F.array_contains(bad, line_key(x)) & x.rlike(WORD))),
        )
    )
    return joined.select(
        F.col("id").alias(id_col),
        F.col("of").alias(site_col),
        F.size(F.filter(lines, lambda x: x.rlike(WORD))).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(cleaned)).cast("long").alias("n_dropped"),
        F.array_join(cleaned, "\n").alias("text"),
    )


# What `site_lines` returns, in DuckDB's SQL; lines are compared as text.
SITE_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, x.place, x.line, trim(x.line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))) AS key, regexp_matches(x.line, '[^\x20\x09-\x0D]') AS worded
    FROM (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS l FROM documents),
         LATERAL (SELECT unnest(l) AS line, generate_subscripts(l, 1) AS place) x
), boilerplate AS (
    SELECT source, key
    FROM lines
    JOIN (SELECT source AS site, count(*) AS n_pages FROM documents GROUP BY site) ON source IS NOT DISTINCT FROM site
    WHERE worded
    GROUP BY source, key, n_pages
    HAVING count(DISTINCT doc_id) - 1.67 * sqrt(count(DISTINCT doc_id)) > 0.02 * n_pages
)
SELECT doc_id, l.source,
       count(*) FILTER (worded) AS n_lines,
       count(*) FILTER (worded AND b.key IS NOT NULL) AS n_dropped,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT worded OR b.key IS NULL), '') AS text
FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.key = b.key
GROUP BY doc_id, l.source
"""


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are boilerplate of its source."""
    return drop_boilerplate(read_table(spark, folder, "documents"))
