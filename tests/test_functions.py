"""Edge cases of the scalar cleaning and typing expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopdeck import functions as fx
from shopdeck.functions.columns import cell_text


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {type_}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_parse_won_and_count(spark):
    assert one_col(spark, ["12,900원", "12,900", "12900", "무료", None, "-", "1.5"], fx.parse_won) == [
        12900, 12900, 12900, None, None, None, None
    ]
    assert one_col(spark, ["1,024개", "5", "개", None], fx.parse_count) == [1024, 5, None, None]


def test_truncate_amount_toward_zero(spark):
    got = one_col(spark, ["12000.90", "-1.9", "0.99999", "14300", "abc", None, "99999999999.99"], fx.truncate_amount)
    assert got == [12000, -1, 0, 14300, None, None, 99999999999]


def test_truncate_then_zero_to_null(spark):
    got = one_col(spark, [None, "0.00", "0.50", "3000.00"], lambda c: fx.zero_to_null(fx.truncate_amount(c)))
    assert got == [None, None, None, 3000]


def test_iso_date_prefix_ignores_offset_and_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Seoul"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one_col(spark, ["2023-02-01T00:30:00+09:00", "bad"], fx.iso_date_prefix) == [
                dt.date(2023, 2, 1), None
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_timestamp_accepts_three_layouts_only(spark):
    got = one_col(
        spark,
        ["2024-01-30 21:08:09", "2026.05.21 02:49", "2025-01-22T01:32:04", "2024/01/30 10:00", "2024-02-30 10:00:00",
         None],
        fx.parse_timestamp,
    )
    assert got == [
        dt.datetime(2024, 1, 30, 21, 8, 9),
        dt.datetime(2026, 5, 21, 2, 49, 0),
        dt.datetime(2025, 1, 22, 1, 32, 4),
        None,
        None,
        None,
    ]


def test_parse_export_date(spark):
    got = one_col(spark, ["2024-03-25", "2024.03.25", "2024-03.25", "25/03/2024", None], fx.parse_export_date)
    assert got == [dt.date(2024, 3, 25), dt.date(2024, 3, 25), None, None, None]


def test_strip_label_prefix(spark):
    assert one_col(spark, ["(a) b", "(a) b) c", "plain", None], fx.strip_label_prefix) == ["b", "b", "plain", None]


def test_empty_to_null_keeps_space(spark):
    assert one_col(spark, ["", " ", "x"], fx.empty_to_null) == [None, " ", "x"]


def test_route_options(spark):
    schema = "o array<struct<option_name string, option_value struct<option_text string>>>"

    def opt(name, text):
        return {"option_name": name, "option_value": {"option_text": text}}

    rows = [
        ([opt("사이즈", "L"), opt("색상", "red")],),
        ([opt("a", "x"), opt("b", "y")],),
        ([opt("사이즈", "L"), opt("b", "y")],),
        ([opt("a", "x"), opt("색상", "red")],),
        ([opt("사이즈", "L")],),
        ([],),
        (None,),
        ([opt("사이즈", "L"), opt("색상", "red"), opt("c", "z")],),
    ]
    df = spark.createDataFrame(rows, schema)
    size, color = fx.route_options("o")
    got = [tuple(r) for r in df.select(size, color).collect()]
    assert got == [
        ("L", "red"),
        ("y", "x"),
        ("y", None),
        (None, "red"),
        (None, None),
        (None, None),
        (None, None),
        ("L", "red"),
    ]


def test_flags_and_labels(spark):
    assert one_col(spark, ["T", "t", "F", "f", "x", None], fx.returned_flag) == [True, True, False, False, None, None]
    assert one_col(spark, ["Homepage", "ABLY", None], fx.platform_label) == ["Cafe24", "ABLY", None]


def test_clean_cell(spark):
    # made-up cell markup for the test
    got = one_col(
        spark,
        [" <span class=\"v\">쿨링 셔츠 &amp; 코트</span>\n ", "<input type=\"checkbox\">", "&amp;lt;", " a &quot;b&quot; "],
        fx.clean_cell,
    )
    assert got == ["쿨링 셔츠 & 코트", None, "&lt;", 'a "b"']


def test_period_start_folds_to_calendar_bounds(spark):
    df = spark.range(1).select(
        *[fx.period_start("2026-07-01 00:00:00", p).alias(p) for p in ("week", "month", "year")]
    )
    row = df.first()
    assert (row["week"], row["month"], row["year"]) == (
        dt.datetime(2026, 6, 24), dt.datetime(2026, 6, 1), dt.datetime(2025, 7, 1)
    )
    clamped = spark.range(1).select(fx.period_start("2023-03-31 08:00:00", "month").alias("m")).first()["m"]
    assert clamped == dt.datetime(2023, 2, 28, 8, 0)


def test_long_decimals_are_cut_and_not_rounded(spark):
    rows = spark.createDataFrame([("0.9999999999",), ("-1.99999999999",), ("1.5e3",), ("x",)], "v string")
    assert [r[0] for r in rows.select(fx.truncate_amount("v")).collect()] == [0, -1, 1500, None]


def test_every_kind_of_html_entity_is_decoded_once(spark):
    cases = {"a&middot;b": "a·b", "&#44032;": "가", "&#039;x&#x27;": "'x'", "&amp;lt; &lt;": "&lt; <", "A & B &nosuch; &": "A & B &nosuch; &"}
    rows = spark.createDataFrame([(k,) for k in cases], "v string")
    assert [r[0] for r in rows.select(cell_text("v")).collect()] == list(cases.values())
