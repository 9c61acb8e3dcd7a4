"""Extraction of draws and winner places from fetched HTML result pages.

A page is one table of draws.  A data row is a ``tr`` with a ``bgcolor``
attribute; in an older layout without it, a data row is one with more than
two cells.  Cell 20 of a draw (for K = 15) holds a nested table of winner
places, whose rows are never draws and must not shift the cells.

Parsing is done with Spark's regular-expression functions, without a DOM:

1. Each nested table, which starts right after a ``td`` tag, is bracketed by
   two marker characters; inside a bracket, nested rows and cells become
   marker characters too, and other tags are dropped.
2. The page is split on the remaining ``<tr`` tags into rows, each row on
   its ``<td`` tags into cells, and tags are stripped from cell text.

A page is parsed by the task that reads it; the exploded rows are ordinary
rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.functions.parsing import DAY_FIRST, blank_to_null, parse_amount, parse_date, parse_long
from drawstats.sources.tables import PAYOUT_COLUMNS, POOL_COLUMNS

OPEN, CLOSE, ROW, CELL = "\u0003", "\u0004", "\u0005", "\u0006"


def _flatten_nested(inner: Column) -> Column:
    """Nested table text: rows and cells become markers, other tags go."""
    flat = F.regexp_replace(inner, r"(?is)<tr\b[^>]*>", ROW)
    flat = F.regexp_replace(flat, r"(?is)<td\b[^>]*>", CELL)
    return F.regexp_replace(flat, r"(?s)<[^>]*>", "")


def _mark_nested(html: Column) -> Column:
    """Bracket each nested table with markers and flatten its content.

    The page is split at the nested tables' starts, so each nested table is
    rewritten on its own and the work stays linear in the page length.
    """
    marked = F.regexp_replace(html, r"(?is)(<td[^>]*>\s*)<table[^>]*>", "$1" + OPEN)
    marked = F.regexp_replace(marked, f"(?is)({OPEN}[^{CLOSE}]*?)</table\\s*>", "$1" + CLOSE)
    parts = F.split(marked, OPEN)

    def rewrite(part: Column, i: Column) -> Column:
        inner = F.substring_index(part, CLOSE, 1)
        rest = part.substr(F.length(inner) + 1, F.length(part))
        return F.when(i == 0, part).otherwise(F.concat(_flatten_nested(inner), rest))

    return F.array_join(F.transform(parts, rewrite), OPEN)


def _after_first(parts: Column) -> Column:
    return F.slice(parts, 2, F.size(parts))


def _cell_text(cell: Column) -> Column:
    return blank_to_null(F.regexp_replace(cell, r"<[^>]*>", ""))


def page_rows(pages: DataFrame) -> DataFrame:
    """Data rows of every page: (page keys..., row_no, cells array<string>).

    ``cells`` holds raw cell text with tags still inside nested cells.
    """
    legacy = ~pages.html.rlike(r"(?is)<tr\b[^>]*\bbgcolor\s*=")
    rows = pages.withColumn("_legacy", legacy).select(
        "*",
        F.posexplode(F.split(_mark_nested(F.col("html")), r"(?i)<tr\b")).alias("row_no", "_row"),
    ).filter(F.col("row_no") > 0)
    tag = F.regexp_extract("_row", r"^([^>]*)>", 1)
    cells = _after_first(F.split(F.col("_row"), r"(?i)<td\b[^>]*>"))
    rows = rows.withColumn("cells", cells).withColumn(
        "_bg", tag.rlike(r"(?i)\bbgcolor\s*=")
    )
    data = F.when(F.col("_legacy"), F.size("cells") > 2).otherwise(F.col("_bg"))
    return rows.filter(data).drop("html", "_row", "_bg", "_legacy")


def draws_from_rows(rows: DataFrame, draw_size: Column) -> DataFrame:
    """Typed draws from :func:`page_rows`, with K items per draw."""
    k = draw_size
    # Tag-free, stripped text of every cell, computed once per cell.
    texts = rows.withColumn("_text", F.transform("cells", _cell_text))

    def cell(i: Column | int) -> Column:
        index = F.lit(i) if isinstance(i, int) else i.cast("int")
        return F.try_element_at("_text", index)

    items = F.transform(
        F.sequence(F.lit(3), k + 2), lambda i: parse_long(F.try_element_at("_text", i)).try_cast("int")
    )
    parsed = [
        parse_long(cell(1)).alias("draw_id"),
        parse_date(cell(2), DAY_FIRST).alias("draw_date"),
        F.array_sort(items).alias("items"),
        parse_amount(cell(k + 3)).alias("revenue"),
        parse_long(cell(k + 4)).alias("winners_1"),
        F.try_element_at("cells", (k + 5).cast("int")).alias("_places"),
        *[parse_long(cell(k + 4 + i)).alias(f"winners_{i}") for i in range(2, 6)],
        *[parse_amount(cell(k + 9 + i)).alias(c) for i, c in enumerate(PAYOUT_COLUMNS, start=1)],
        *[parse_amount(cell(k + 14 + i)).alias(c) for i, c in enumerate(POOL_COLUMNS, start=1)],
    ]
    # The parsed fields pass through a generator, so each is evaluated once
    # per row: a later filter on them (validation, the high-water mark)
    # cannot be pushed below it and re-run the parsing per reference.
    return texts.select(F.inline(F.array(F.struct(*[F.col(c) for c in rows.columns], *parsed))))


def places(draw_rows: DataFrame) -> DataFrame:
    """Winner places nested in the rows of draws with winners_1 above 0.

    Returns the draw row's keys plus (ordinal, city, state) with city and
    state trimmed and upper-cased, empty text as null.
    """
    awarded = draw_rows.filter(F.col("winners_1") > 0)
    nested = F.regexp_extract(F.coalesce(F.col("_places"), F.lit("")), f"{OPEN}([^{CLOSE}]*){CLOSE}", 1)
    place_rows = _after_first(F.split(nested, ROW))
    exploded = awarded.select(
        "*", F.posexplode(place_rows).alias("_i", "_place")
    )
    cells = F.split(F.col("_place"), CELL)

    def norm(c: Column) -> Column:
        return F.upper(blank_to_null(F.regexp_replace(c, r"<[^>]*>", "")))

    return exploded.select(
        "*",
        (F.col("_i") + 1).cast("int").alias("ordinal"),
        norm(F.try_element_at(cells, F.lit(2))).alias("city"),
        norm(F.try_element_at(cells, F.lit(3))).alias("state"),
    ).drop("_i", "_place")
