"""Builders of saved pages and API responses for tests (all content made up)."""

from __future__ import annotations

import datetime as dt
import html as _html
import json

from shopdeck import schemas

FETCHED = dt.datetime(2026, 7, 1, 9, 0)


def grid_page(rows: list[list[str | None]], header_cells: int = 9, raw: bool = False) -> str:
    """A partner-centre page: summary table, then the data grid."""
    head = "".join("<th>h</th>" for _ in range(header_cells))
    body = []
    for row in rows:
        cells = "".join(f"<td>{c if raw else _html.escape(c or '', quote=True)}</td>" for c in row)
        body.append(f"<tr>{cells}</tr>")
    return (
        "<html><body><table class=\"summary\"><tr><td>총 1건</td></tr></table>"
        f"<table class=\"grid\"><thead><tr>{head}</tr></thead><tbody>{''.join(body)}</tbody></table>"
        "</body></html>"
    )


def empty_page(cells: int = 9) -> str:
    return grid_page([[f"<td colspan=\"{cells}\">조회 결과가 없습니다</td>"]], cells, raw=True).replace(
        "<td><td colspan", "<td colspan").replace("</td></td>", "</td>")


LOGIN_PAGE = "<html><body><div class=\"login\"><form><input name=\"id\"></form></div></body></html>"


def sales_cells(order: str, name: str = "셔츠", total: str = "12,900원", status: str = "배송중",
                paid: str = "2026-06-30 10:00:00") -> list[str]:
    return [paid, order, "ORD" + order, name, "L", total, "김하나", "010-****-0000", status]


def product_cells(number: str, price: str = "9,900원", ship: str = "2,500원") -> list[str]:
    return ["", number, "", "", "", "상품" + number, price, "-", "-", "2025-01-01 00:00:00", "판매중", "10",
            "", "3개", "택배", ship, "0원"]


def page_row(account_id: int, run_date: dt.date, resource: str, page_no: int, html: str):
    return (account_id, run_date, resource, page_no, FETCHED, html)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ABLY_PAGES)


def response_row(account_id: int, run_date: dt.date, resource: str, page_no: int, body):
    text = body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)
    return (account_id, run_date, resource, page_no, FETCHED, text)


def responses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CAFE24_RESPONSES)


def accounts_df(spark, rows):
    """rows: (account_id, user_id, platform, mall_id)."""
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(a, u, p, f"login{a}", m, t, t) for a, u, p, m in rows], schemas.ACCOUNTS
    )


def sellers_df(spark, user_ids):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(u, f"seller{u}", None, t) for u in user_ids], schemas.SELLERS)
