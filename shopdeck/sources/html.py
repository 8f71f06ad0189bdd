"""Saved marketplace listing pages -> positional grid rows.

Each Ably partner-centre page holds a summary table first and the data grid
second. Parsing is done with JVM regular expressions over the page text
(`regexp_extract_all`, `transform`), so it is a narrow, codegen-friendly map
over the pages table: no Python worker, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck.functions.columns import cell_text

# A page may be cut off anywhere: the next element of the same kind, or the end
# of the text, also ends a row or cell.
_TABLE_OPEN = r"(?i)<table\b"
_TABLE_TAG = r"(?i)(?=</?table\b)"
_ROW = r"(?is)<tr\b[^>]*>(.*?)(?:</tr\s*>|(?=<tr\b)|\z)"
_DATA_CELL = r"(?is)<td\b[^>]*>(.*?)(?:</td\s*>|(?=<td\b)|\z)"
_HAS_DATA_CELL = r"(?i)<td\b"


def table_count(html) -> Column:
    """Number of <table> elements opened in a page."""
    return F.size(F.regexp_extract_all(html, F.lit(_TABLE_OPEN), 0))


def grid(html) -> Column:
    """The page's second table as (depth, text); null when there are fewer than two.

    Table tags are followed by depth, so a table inside a cell neither ends the grid
    nor adds rows to it: only its text stays, as part of the cell. `depth` is 0 when the
    grid's own closing tag was found, and more when the page was cut off before it.
    """
    rest = F.get(F.split(html, _TABLE_OPEN, 3), 2)

    def step(state, piece):
        depth = state["depth"] + F.when(piece.rlike("(?i)^<table"), 1).when(piece.rlike("(?i)^</table"), -1).otherwise(0)
        own = F.regexp_replace(piece, r"(?i)^</table\s*>", "")
        inner = F.regexp_replace(piece, "<[^>]*>", " ")
        text = F.concat(state["text"], F.when(depth == 1, own).when(depth > 1, inner).otherwise(""))
        return F.when(state["depth"] == 0, state).otherwise(F.struct(depth.alias("depth"), text.alias("text")))

    start = F.struct(F.lit(1).alias("depth"), F.lit("").alias("text"))
    return F.when(rest.isNotNull(), F.aggregate(F.split(rest, _TABLE_TAG), start, step))


def grid_rows(text) -> Column:
    """array<array<string>>: the cleaned cells of each data row of a grid's text."""
    rows = F.regexp_extract_all(text, F.lit(_ROW), 1)
    data_rows = F.filter(rows, lambda r: r.rlike(_HAS_DATA_CELL))
    # Clean each cell once, then map empty text to null over the cleaned
    # values (nullif over the cleaning expression would evaluate it twice).
    return F.transform(
        data_rows,
        lambda r: F.transform(
            F.transform(F.regexp_extract_all(r, F.lit(_DATA_CELL), 1), cell_text),
            lambda c: F.nullif(c, F.lit("")),
        ),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page-level parse: keys, the table count, the grid's rows, and whether the grid is
    complete (`closed`; null without a grid)."""
    keys = ("account_id", "run_date", "resource", "page_no")
    found = pages.select(*keys, table_count(F.col("html")).alias("tables"), grid(F.col("html")).alias("grid"))
    return found.select(*keys, "tables", grid_rows(F.col("grid.text")).alias("rows"), (F.col("grid.depth") == 0).alias("closed"))


def explode_rows(parsed: DataFrame) -> DataFrame:
    """Grid rows of `parse_pages` output, one per data row with its position.

    The outer explode keeps the optimizer from inferring a `size(rows) > 0`
    filter below it, which would parse every page a second time in the scan;
    pages without rows are dropped right after the generator instead.
    """
    return parsed.select(
        "account_id",
        "run_date",
        "resource",
        "page_no",
        F.posexplode_outer("rows").alias("pos0", "cells"),
    ).filter(F.col("pos0").isNotNull()).select(
        "account_id",
        "run_date",
        "resource",
        "page_no",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "cells",
    )


def html_table_rows(pages: DataFrame) -> DataFrame:
    """One row per data row of each page's second table.

    pos is the 1-based position among the page's data rows (header rows of
    only <th> cells are skipped); cells are the row's <td> texts with tags
    removed, entities decoded, white space trimmed and empty text as null.
    Repeated rows and repeated pages are all kept.
    """
    return explode_rows(parse_pages(pages))
