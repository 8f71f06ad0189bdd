"""Column -> Column cleaning and typing expressions.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM. Inputs may be column names or Columns.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdeck import schemas

ColumnOrName = "Column | str"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_number(text: Column) -> Column:
    """Text of an optionally signed whole number, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def parse_won(c) -> Column:
    """Money text such as '12,900원' -> 12900; '무료' or other text -> null."""
    return _whole_number(F.regexp_replace(_col(c), "[,원]", ""))


def parse_count(c) -> Column:
    """Count text such as '1,024개' -> 1024; other text -> null."""
    return _whole_number(F.regexp_replace(_col(c), "[,개]", ""))


def parse_stock(c) -> Column:
    """Stock text such as '1,024' -> 1024; sold out ('품절') -> 0; other text -> null."""
    return F.when(_col(c) == "품절", F.lit(0)).otherwise(_whole_number(F.regexp_replace(_col(c), ",", "")))


def truncate_amount(c) -> Column:
    """Decimal text or number -> whole number truncated toward zero.

    '12000.90' -> 12000, '-1.9' -> -1, '0.99999' -> 0; non-numeric -> null.
    Goes through an exact decimal, so large amounts keep every digit; further
    decimals are cut off first, as the decimal would round them.
    """
    text = F.regexp_replace(_col(c).cast("string"), r"^(\s*[+-]?[0-9]*\.[0-9]{9})[0-9]+(\s*)$", "$1$2")
    return text.try_cast("decimal(38,9)").try_cast("bigint")


def zero_to_null(c) -> Column:
    """0 and null -> null; other values unchanged."""
    return F.nullif(_col(c), F.lit(0))


def empty_to_null(c) -> Column:
    """'' -> null; white space and other text unchanged."""
    return F.nullif(_col(c), F.lit(""))


def iso_date_prefix(c) -> Column:
    """The first 10 characters of ISO text as a date: the shop's local date,
    whatever offset follows ('2023-02-01T00:30:00+09:00' -> 2023-02-01)."""
    return F.substring(_col(c), 1, 10).try_cast("date")


# Accepted scraped time layouts: 'yyyy-MM-dd HH:mm:ss', 'yyyy.MM.dd HH:mm'
# and 'yyyy-MM-ddTHH:mm:ss'.
_TS_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TS_DOT = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}$"
_TS_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_timestamp(c) -> Column:
    """Scraped time text -> timestamp_ntz (shop wall-clock), else null.

    Independent of the session time zone: the text is matched against the
    accepted layouts and cast straight to a zone-less timestamp.
    """
    text = _col(c)
    dotted = F.concat(F.regexp_replace(text, r"\.", "-"), F.lit(":00"))
    return (
        F.when(text.rlike(_TS_DASH) | text.rlike(_TS_ISO), text.try_cast("timestamp_ntz"))
        .when(text.rlike(_TS_DOT), dotted.try_cast("timestamp_ntz"))
    )


def parse_export_date(c) -> Column:
    """Export date text 'YYYY-MM-DD' or 'YYYY.MM.DD' -> date, else null."""
    text = _col(c)
    return F.when(
        text.rlike(r"^[0-9]{4}([-.])[0-9]{2}\1[0-9]{2}$"),
        F.regexp_replace(text, r"\.", "-").try_cast("date"),
    )


def month_label(c) -> Column:
    """Timestamp or date -> calendar month label 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def strip_label_prefix(c) -> Column:
    """Category labels: text holding ') ' keeps the piece between its first
    ') ' and the next one (or the end): '(A) b' -> 'b', '(a) b) c' -> 'b'."""
    text = _col(c)
    return F.when(F.instr(text, ") ") > 0, F.get(F.split(text, r"\) "), 1)).otherwise(text)


def route_options(options) -> tuple[Column, Column]:
    """(option_size, option_color) from an order item's option array.

    With n0/n1 the first two option names and v0/v1 their texts:
    size+colour names -> (v0, v1); neither -> (v1, v0); only size -> (v1, null);
    only colour -> (null, v1); fewer than two options -> (null, null).
    """
    opts = _col(options)
    first, second = F.get(opts, 0), F.get(opts, 1)
    n0_size = F.coalesce(first["option_name"] == schemas.OPTION_SIZE_NAME, F.lit(False))
    n1_color = F.coalesce(second["option_name"] == schemas.OPTION_COLOR_NAME, F.lit(False))
    v0 = first["option_value"]["option_text"]
    v1 = second["option_value"]["option_text"]
    two = F.coalesce(F.size(opts), F.lit(0)) >= 2
    size = F.when(two & n0_size & n1_color, v0).when(two & ~n1_color, v1)
    color = F.when(two & n0_size & n1_color, v1).when(two & ~n0_size & ~n1_color, v0).when(
        two & ~n0_size & n1_color, v1
    )
    return size, color


def platform_label(c) -> Column:
    """Display label of a stored platform: the own shop ('Homepage') shows as 'Cafe24'."""
    p = _col(c)
    return F.when(p == schemas.CAFE24, F.lit("Cafe24")).otherwise(p)


def returned_flag(c) -> Column:
    """Stored cancel/return flag -> boolean: 'T'/'t' true, 'F'/'f' false, else null."""
    flag = _col(c)
    return F.when(flag.isin("T", "t"), F.lit(True)).when(flag.isin("F", "f"), F.lit(False))


def period_start(as_of: str, period: str) -> Column:
    """Inclusive window start: as_of minus the period's calendar interval.

    Folds to a literal, so the bound reaches the Parquet scan as a pushed filter.
    """
    return F.lit(as_of).cast("timestamp_ntz") - F.expr(schemas.PERIOD_INTERVALS[period])


# All named character references of HTML, by name as written after '&'.
HTML_ENTITIES = json.dumps(html5)


def decode_entities(c) -> Column:
    """Named, decimal and hexadecimal HTML character references -> characters, each
    decoded once ('&amp;lt;' -> '&lt;'). Unknown names stay as they are, numbers that
    stand for no character give the replacement character, and a non-breaking
    space becomes a plain one."""
    text = _col(c)
    names = F.from_json(F.lit(HTML_ENTITIES), "map<string,string>")

    def decoded(piece):
        code = F.when(piece.rlike("^&#[xX]"), F.upper(F.regexp_extract(piece, "^&#[xX]0*([0-9a-fA-F]*);$", 1))).otherwise(
            F.hex(F.regexp_extract(piece, "^&#([0-9]+);$", 1).try_cast("bigint")))
        six = F.lpad(code, 6, "0")
        exists = F.length(code).between(1, 6) & six.between("000001", "10FFFF") & ~six.between("00D800", "00DFFF")
        char = F.when(exists, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")).otherwise("\ufffd")
        return F.when(piece.rlike("^&#"), char).when(
            piece.rlike("^&."), F.coalesce(F.element_at(names, F.substring(piece, 2, 40)), piece)).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z][a-zA-Z0-9]{1,38});|[^&]+|&"), 0)
    joined = F.replace(F.array_join(F.transform(pieces, decoded), ""), F.lit("\u00a0"), F.lit(" "))
    return F.when(F.instr(text, "&") > 0, joined).otherwise(text)


def cell_text(c) -> Column:
    """Raw <td> inner HTML -> text: tags removed, entities decoded,
    surrounding white space trimmed (empty text stays '')."""
    text = decode_entities(F.regexp_replace(_col(c), r"<[^>]*>", ""))
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def clean_cell(c) -> Column:
    """Raw <td> inner HTML -> cleaned text, empty text as null."""
    return F.nullif(cell_text(c), F.lit(""))
