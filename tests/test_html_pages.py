"""Saved-page parsing, dedupe, typing and validation of Ably rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopdeck.functions.columns import decode_entities
from shopdeck.operators import ably
from shopdeck.plans.extracts import AblyExtract
from shopdeck.sources import html
from shopdeck.sources.tables import read_table
from tests import pages as P

R1 = dt.date(2026, 6, 30)


def test_grid_rows_cleaned_and_positioned(spark):
    # made-up page markup for the test
    page = (
        "<table><tr><td>summary</td></tr></table>"
        "<table><tr><th>a</th><th>b</th></tr>"
        "<tr><td> <span class=\"v\">x &amp; y</span>\n </td><td></td></tr>"
        "<tr><td colspan=\"2\">none</td></tr>"
        "<tr><td>&quot;q&quot;</td><td> 1,000원 </td></tr></table>"
    )
    df = P.pages_df(spark, [P.page_row(1, R1, "sales", 1, page), P.page_row(1, R1, "sales", 2, P.LOGIN_PAGE)])
    got = [(r["page_no"], r["pos"], r["cells"]) for r in html.html_table_rows(df).orderBy("page_no", "pos").collect()]
    assert got == [(1, 1, ["x & y", None]), (1, 2, ["none"]), (1, 3, ['"q"', "1,000원"])]


def test_round_trip_of_stored_pages(spark, sf_dir):
    """Render each parsed grid back to HTML and parse it again."""
    rows = html.html_table_rows(read_table(spark, sf_dir, "ably_pages"))
    escaped = F.transform("cells", lambda c: F.coalesce(
        F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                  F.lit('"'), F.lit("&quot;")), F.lit("")))
    rendered = rows.groupBy("account_id", "run_date", "resource", "page_no").agg(
        F.concat(
            F.lit("<table><tr><td>s</td></tr></table><table><tr><th>h</th></tr>"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", escaped.alias("e")))),
                                     lambda r: F.concat(F.lit("<tr><td>"), F.array_join(r["e"], "</td><td>"),
                                                        F.lit("</td></tr>"))), ""),
            F.lit("</table>"),
        ).alias("html")
    ).withColumn("fetched_at", F.current_timestamp().cast("timestamp_ntz"))
    again = html.html_table_rows(rendered)
    a = sorted((r["account_id"], r["run_date"], r["resource"], r["page_no"], r["pos"], tuple(r["cells"]))
               for r in rows.collect())
    b = sorted((r["account_id"], r["run_date"], r["resource"], r["page_no"], r["pos"], tuple(r["cells"]))
               for r in again.collect())
    assert a == b and len(a) > 1000


def test_dedupe_rules(spark):
    row = P.sales_cells("1001")
    other = P.sales_cells("1001", status="취소완료")
    pages = [
        P.page_row(1, R1, "sales", 1, P.grid_page([row, other])),
        P.page_row(1, R1, "sales", 2, P.grid_page([row, row])),
        P.page_row(2, R1, "sales", 1, P.grid_page([row])),
    ]
    out = ably.dedupe_scraped_rows(html.html_table_rows(P.pages_df(spark, pages)))
    got = sorted((r["account_id"], r["page_no"], r["pos"]) for r in out.collect())
    assert got == [(1, 1, 1), (1, 1, 2), (2, 1, 1)]
    shuffled = ably.dedupe_scraped_rows(html.html_table_rows(P.pages_df(spark, pages[::-1]).repartition(3)))
    assert sorted((r["account_id"], r["page_no"], r["pos"]) for r in shuffled.collect()) == got


def test_sales_typing_and_rules(spark):
    long_name = "가" * 151
    rows = [
        P.sales_cells("1001"),
        P.sales_cells("99999999999", name=long_name, paid="2026.06.30 10:00"),
        P.sales_cells("A12", total="1,000"),
        [None, "5", None, "n", None, "10", "o", "p", "s"],
    ]
    pages = [P.page_row(1, R1, "sales", 1, P.grid_page(rows))]
    ext = AblyExtract(P.pages_df(spark, pages), P.accounts_df(spark, [(1, 10, "ably", None)]),
                      P.sellers_df(spark, [10]))
    sales = {r["pos"]: r for r in ext.sales.collect()}
    assert sales[1]["total"] == 12900 and sales[1]["payment_date"] == dt.datetime(2026, 6, 30, 10)
    assert sales[2]["payment_date"] == dt.datetime(2026, 6, 30, 10, 0)
    checked = {r["pos"]: (r["errors"], r["valid"]) for r in ext.validated_sales().collect()}
    assert checked[1] == ([], True)
    assert checked[2] == (["product_order_number:integer", "product_name:max_length"], False)
    assert checked[3] == (["product_order_number:integer"], False)
    assert checked[4][0] == ["payment_date:required", "order_number:required", "options:required"]


def test_unknown_seller_is_reported(spark):
    pages = [P.page_row(1, R1, "sales", 1, P.grid_page([P.sales_cells("1")]))]
    ext = AblyExtract(P.pages_df(spark, pages), P.accounts_df(spark, [(1, 10, "ably", None)]), P.sellers_df(spark, [11]))
    assert [r["errors"] for r in ext.validated_sales().collect()] == [["user:unknown"]]


def test_products_cells_and_rules(spark):
    rows = [P.product_cells("77"), P.product_cells("78", price="무료", ship="무료")]
    pages = [P.page_row(1, R1, "products", 1, P.grid_page(rows, 17))]
    ext = AblyExtract(P.pages_df(spark, pages), P.accounts_df(spark, [(1, 10, "ably", None)]), P.sellers_df(spark, [10]))
    got = {r["product_number"]: r for r in ext.products.collect()}
    assert got["77"]["price"] == 9900 and got["77"]["total_review"] == 3 and got["77"]["extra_shipping_cost"] == 0
    assert got["78"]["price"] is None
    errors = {r["pos"]: r["errors"] for r in ext.validated_products().collect()}
    assert errors[1] == [] and errors[2] == ["price:required", "return_shipping_cost:required"]


def test_account_outcomes(spark):
    accounts = P.accounts_df(spark, [(1, 10, "ably", None), (2, 11, "ably", None), (3, 12, "ably", None),
                                     (4, 13, "ably", None), (5, 14, "ably", None)])
    pages = [
        P.page_row(1, R1, "sales", 1, P.grid_page([P.sales_cells("1")])),
        P.page_row(2, R1, "sales", 1, P.LOGIN_PAGE),
        P.page_row(3, R1, "sales", 1, P.grid_page([P.sales_cells("1")[:8]])),
        P.page_row(4, R1, "products", 1, P.grid_page([P.product_cells("9", ship="무료")], 17)),
        P.page_row(5, R1, "sales", 1, P.empty_page(9)),
        P.page_row(5, R1, "products", 1, P.empty_page(17)),
        P.page_row(6, R1, "sales", 1, P.grid_page([P.sales_cells("1")])),
    ]
    ext = AblyExtract(P.pages_df(spark, pages), accounts, P.sellers_df(spark, [10, 11, 12, 13, 14]))
    got = {r["account_id"]: (r["outcome"], r["reason"], r["user_id"]) for r in ext.outcomes().collect()}
    assert got == {
        1: ("ok", None, 10),
        2: ("failed", "no_table", 11),
        3: ("failed", "bad_row", 12),
        4: ("failed", "bad_value", 13),
        5: ("empty", None, 14),
        6: ("ok", None, None),
    }


def test_validation_rule_counts_brute_force(spark, sf_dir):
    from collections import defaultdict

    from shopdeck.plans import extracts

    rows, sellers = defaultdict(int), defaultdict(set)
    for table, job in (("ably_sales", extracts.validate_sales_rows_job),
                       ("ably_products", extracts.validate_product_rows_job)):
        for r in job(spark, sf_dir).collect():
            for e in r["errors"]:
                field, rule = e.split(":", 1)
                key = (r["run_date"], table, field, rule)
                rows[key] += 1
                if r["user_id"] is not None:
                    sellers[key].add(r["user_id"])
    want = {k + (n, len(sellers[k])) for k, n in rows.items()}
    got = {tuple(r) for r in extracts.validation_rule_counts_job(spark, sf_dir).collect()}
    assert got == want
    assert any(k[3] == "max_length" for k in want)


def test_a_page_cut_off_in_its_grid_keeps_its_readable_rows(spark):
    # Made-up pages that stop inside a cell, a row and the table.
    grid = "<table><tr><td>sum</td></tr></table><table><tr><th>h</th></tr><tr><td>a</td><td>b</td></tr>"
    pages = spark.createDataFrame([(1, grid + "<tr><td>c</td><td>d"), (2, grid + "<tr><td>c</td>"), (3, grid)], "page int, html string")
    found = {r[0]: r[1] for r in pages.select("page", html.grid_rows(html.grid(F.col("html"))["text"])).collect()}
    assert found == {1: [["a", "b"], ["c", "d"]], 2: [["a", "b"], ["c"]], 3: [["a", "b"]]}


def test_a_table_inside_a_cell_loses_no_rows(spark):
    # made-up page markup for the test
    page = ("<TABLE><tr><td>summary</td></tr></TABLE><table class='grid'><tr><th>h</th></tr><tr><td>a</td><td>x<table><tr><td>1</td><td>2"
            "<table><tr><td>deep</td></tr></table></td></tr></table>y</td></tr><tr><td>b</td><td>c</td></tr></table><table><tr><td>third</td></tr></table>")
    rows = html.html_table_rows(P.pages_df(spark, [P.page_row(1, R1, "sales", 1, page)])).orderBy("pos").collect()
    assert [(r["pos"], [" ".join(c.split()) for c in r["cells"]]) for r in rows] == [(1, ["a", "x 1 2 deep y"]), (2, ["b", "c"])]


def test_numbers_that_stand_for_no_character(spark):
    # made-up cells for the test
    cells = {"&#9999999;": "\ufffd", "&#55296;": "\ufffd", "a&#xD800;b": "a\ufffdb", "&#x110000;": "\ufffd", "&#0;": "\ufffd", "&#99999999999999999999;": "\ufffd",
             "&#x10FFFF;": "\U0010ffff", "&#x00000041;&#66;": "AB", "&#44032;": "가", "&#;": "&#;"}
    found = spark.createDataFrame([(k,) for k in cells], "c string").select("c", F.expr("1"), decode_entities("c").alias("d")).collect()
    assert {r["c"]: r["d"] for r in found} == cells


def test_only_a_grid_without_its_end_fails(spark):
    whole = P.grid_page([])  # a complete grid that has only its header
    pages = [P.page_row(1, R1, "sales", 1, whole), P.page_row(2, R1, "sales", 1, whole.split("</table></body>")[0]),
             P.page_row(3, R1, "sales", 1, P.LOGIN_PAGE), P.page_row(4, R1, "sales", 1, P.grid_page([P.sales_cells("1")]))]
    ext = AblyExtract(P.pages_df(spark, pages), P.accounts_df(spark, [(k, k, "ably", None) for k in range(1, 5)]), P.sellers_df(spark, range(1, 5)))
    assert {r["account_id"]: (r["outcome"], r["reason"]) for r in ext.outcomes().collect()} == {
        1: ("empty", None), 2: ("failed", "no_table"), 3: ("failed", "no_table"), 4: ("ok", None)}
