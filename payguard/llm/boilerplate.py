"""Removing lines that a site repeats over its pages: menus, notices, sign-offs.

A line is judged by the share of its own site's pages that carry it, so a phrase that is common
on one site stays on the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.storage import stored

# Lines on more than this share of a site's pages are boilerplate...
MAX_PAGE_SHARE = 0.08
# ...if at least this many pages carry them, as on a tiny site any line has a large share.
MIN_PAGES = 5
# Lines on more than this share of a site's pages belong to its template, and don't make its pages copies of each other.
TEMPLATE_SHARE = 0.5
# So many lines are drawn from a page, long ones more often, to see whether most of its text is copied.
DRAWN_LINES = 16
# A page counts as so many units, shared among its near copies; whole numbers add up alike in any order.
PAGE_UNITS = 1_000_000_000


def _line_key(line):
    return F.xxhash64(F.trim(line))


def _lines_on(pages: DataFrame, share: float, min_pages: int, name: str) -> DataFrame:
    """(__host, ``name``): the lines on more than ``share`` of a site's pages, and at least ``min_pages`` of them.

    A site has at most (lines per page / ``share``) such lines, so they fit into one array.
    """
    totals = pages.groupBy("__host").agg((F.sum("__units") / PAGE_UNITS).alias("__pages"))
    carried = pages.select("__host", "__units", F.explode("__lines.key").alias("__line")).groupBy("__host", "__line")
    carried = carried.agg((F.sum("__units") / PAGE_UNITS).alias("__n")).where(F.col("__n") >= min_pages)
    same = F.col("c.__host").eqNullSafe(F.col("t.__host"))
    many = carried.alias("c").join(totals.alias("t"), same).where(F.col("__n") > share * F.col("__pages"))
    return many.groupBy("c.__host").agg(F.collect_list("__line").alias(name))


def _near_copies(pages: DataFrame) -> DataFrame:
    """(__page, __copies) of the pages that hold most of their text in common with others of their site.

    Each draw takes the line of least rank, so two pages draw the same one as often as the share of
    text that they have in common. ``__copies`` pages or more drew the same in most of the draws.
    """

    def drawn(i):
        rank = lambda x: -F.log((F.shiftrightunsigned(F.xxhash64(x["key"], i), 11) + 1) / F.lit(2.0**53)) / x["size"]
        least = F.array_min(F.transform("__lines", lambda x: F.struct(rank(x).alias("rank"), x["key"].alias("key"))))
        return F.xxhash64("__host", i, least["key"])

    draws = F.transform(F.sequence(F.lit(1), F.lit(DRAWN_LINES)), drawn)
    each = pages.where(F.size("__lines") > 0).select("__page", F.explode(draws).alias("__drawn"))
    alike = each.groupBy("__drawn").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    most = F.get(F.sort_array(F.collect_list("__n"), asc=False), F.lit(DRAWN_LINES // 2))
    return each.join(alike, "__drawn").groupBy("__page").agg(most.alias("__copies")).where("__copies is not null")


def drop_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    dropped_col: str | None = "n_dropped",
) -> DataFrame:
    """``docs`` with its text freed of site boilerplate, and the number of lines dropped.

    Pages of a site with equal text count as one page, and so do pages that have most of their text in
    common, so that copies of a document do not turn its own lines into boilerplate. Lines on more than
    half of a site's pages are left out of that comparison, so a long template over short texts does not
    make copies of them. Blank lines stay.
    A null site is a site of its own; null texts stay null, and a text of boilerplate alone becomes
    empty. A column already named ``dropped_col`` is replaced; with None none is added.

    Everything counted is pre-aggregated per task; only 64-bit line
    hashes are shuffled, never texts, unless the list outgrows a broadcast.
    """
    host, text = F.col(host_col), F.col(text_col)
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    keyed = F.transform(lines, lambda x: F.struct(_line_key(x).alias("key"), F.length(F.trim(x)).alias("size")))
    pages = docs.where(text.isNotNull()).select(
        host.alias("__host"), F.xxhash64(host, text).alias("__page"), F.array_distinct(keyed).alias("__lines")
    )
    pages = stored(pages.dropDuplicates(["__host", "__page"]), "page-lines")
    template = stored(_lines_on(pages.withColumn("__units", F.lit(PAGE_UNITS)), TEMPLATE_SHARE, min_pages, "__template"), "templates")
    own = F.filter("__lines", lambda x: ~F.coalesce(F.array_contains("__template", x["key"]), F.lit(False)))
    compared = pages.alias("p").join(template.alias("t"), F.col("p.__host").eqNullSafe(F.col("t.__host")), "left")
    copies = stored(_near_copies(compared.select("p.__host", "__page", own.alias("__lines"))), "near-copies")
    units = F.ceil(PAGE_UNITS / F.coalesce("__copies", F.lit(1)))
    pages = pages.join(copies, "__page", "left").withColumn("__units", units)
    repeated = stored(_lines_on(pages, max_share, min_pages, "__repeated"), "boilerplate")

    joined = docs.join(repeated, host.eqNullSafe(F.col("__host")), "left")
    all_lines = F.split(text, "\n")
    kept = F.filter(all_lines, lambda x: (F.trim(x) == "") | ~F.array_contains("__repeated", _line_key(x)))
    joined = joined.withColumn("__kept", F.when(F.col("__repeated").isNotNull(), kept))
    clean = F.when(F.col("__kept").isNull(), text).otherwise(F.array_join("__kept", "\n"))
    out = [clean.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != dropped_col]
    if dropped_col:
        out.append(F.when(F.col("__kept").isNull(), 0).otherwise(F.size(all_lines) - F.size("__kept")).cast("long").alias(dropped_col))
    return joined.select(*out)
