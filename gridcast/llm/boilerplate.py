"""Lines that a site repeats from page to page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.storage import set_aside, stored, table

#: A line is boilerplate if more than this share of its host's pages, and at least so many pages, have it.
#: Sites rotate footers and advertisements, so one of many variants is on a small share of the pages.
MOST_SHARE = 0.005
LEAST_PAGES = 3
#: The pages of each host are dealt over so many groups.
HOST_GROUPS = 32

#: As in a browser, a comment or script that never ends hides the rest of the page.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template)\b.*?(?:</\1\s*>|\z)"
_BREAKS = r"(?i)</?(?:address|article|aside|blockquote|br|div|dd|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
#: Named characters of HTML that often stand in text.
_NAMED = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&copy;": "©", "&middot;": "·", "&amp;": "&"}


def page_lines(html: Column) -> Column:
    """The visible lines of a page: text between block elements, with white space collapsed."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _HIDDEN, " "), _BREAKS, "\n"), "<[^>]*>", "")
    for name, character in _NAMED.items():
        text = F.replace(text, F.lit(name), F.lit(character))
    text = F.regexp_replace(text, r"[\t\x0B\f\r ]{2,}|[\t\x0B\f\r]", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def host_of(url: Column) -> Column:
    """The host of a web address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


def drop_site_lines(pages: DataFrame, most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages(host, lines)`` with ``kept``, the lines that are not boilerplate of their host.

    A line counts once for each page that has it. Pages without a host form one group. Null lines
    count as none, and ``kept`` is then empty. Repeated rows are pages of their own, and other
    columns stay, but for one named ``kept``. Lines are told apart by a 64-bit hash.

    One host may own most pages: counts are summed before they are shuffled, and its pages meet its
    boilerplate in many groups. The copy that each group gets is small, since a host can't have more
    boilerplate lines than its pages have lines on average, divided by ``most_share``."""
    pages, others = set_aside(pages.drop("kept"), ["host", "lines"])
    # Maps can't be hashed; rows that differ in nothing else share a group.
    part = F.pmod(F.xxhash64(*[c for c, kind in pages.dtypes if "map<" not in kind and "variant" not in kind]), F.lit(HOST_GROUPS)).alias("part")
    site, lines = F.coalesce("host", F.lit("")).alias("site"), F.coalesce("lines", F.array().cast("array<string>"))
    marked = pages.select(site, F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x))).alias("hashes"))
    repeated = marked.select("site", F.explode("hashes").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    totals = marked.groupBy("site").agg(F.count("*").alias("pages"))
    boilerplate = repeated.join(totals, "site").where(F.col("n") > most_share * F.col("pages")).groupBy("site").agg(F.collect_set("line").alias("repeated"))
    copies = boilerplate.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_GROUPS - 1)).cast("array<long>")))
    joined = pages.select("*", site, part).join(copies, ["site", "part"], "left")
    # The page's own boilerplate is looked up once, since a host may have thousands of such lines.
    own = F.array_intersect(F.transform(lines, lambda x: F.xxhash64(x)), F.coalesce("repeated", F.array().cast("array<long>")))
    kept = F.flatten(F.transform(F.array(own), lambda found: F.filter(lines, lambda x: ~F.array_contains(found, F.xxhash64(x)))))
    return joined.select("host", "lines", *others, kept.alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without its site's boilerplate lines."""
    pages = table(spark, folder, "pages").select("page_id", host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines"))
    cleaned = drop_site_lines(stored(pages, "page-lines"))
    lines = F.coalesce(F.size("lines"), F.lit(0))
    n_lines = F.greatest(lines, F.lit(0)).cast("long")
    return cleaned.select("page_id", "host", n_lines.alias("n_lines"), (n_lines - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
