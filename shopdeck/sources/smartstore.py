"""SmartStore exports: all-text product export and daily totals, typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.functions import parse_export_date, parse_won

PRODUCT_MONEY = ("price", "discount_price", "basic_shipping_cost", "return_shipping_cost", "exchange_shipping_cost")
PRODUCT_DATES = ("product_registration_date", "product_modification_date")


def _sellers_by_name(sellers: DataFrame) -> DataFrame:
    # usernames are distinct, so the join never multiplies export rows
    return sellers.select(F.col("username").alias("user_name"), "user_id")


def _typed_products(products: DataFrame) -> list[Column]:
    cols = []
    for f in schemas.SMARTSTORE_PRODUCTS.fields:
        if f.name in PRODUCT_MONEY:
            cols.append(parse_won(f.name).alias(f.name))
        elif f.name in PRODUCT_DATES:
            cols.append(parse_export_date(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return cols


def _product_errors() -> Column:
    parts = [
        F.when(F.col(c).isNotNull() & parse_won(c).isNull(), F.lit(f"{c}:not_a_number")) for c in PRODUCT_MONEY
    ] + [
        F.when(F.col(c).isNotNull() & parse_export_date(c).isNull(), F.lit(f"{c}:bad_date")) for c in PRODUCT_DATES
    ]
    return F.array_compact(F.array(*parts))


def smartstore_products_typed(products: DataFrame, sellers: DataFrame, with_errors: bool = False) -> DataFrame:
    """Whole-won prices and costs ('무료' and other text -> null), dates in
    'YYYY-MM-DD' or 'YYYY.MM.DD', and the seller whose username equals the
    export's user name exactly. Every export row stays, repeats included."""
    extra = [_product_errors().alias("errors")] if with_errors else []
    typed = products.select(*_typed_products(products), *extra)
    joined = typed.join(_sellers_by_name(sellers), "user_name", "left")
    names = [f.name for f in schemas.SMARTSTORE_PRODUCTS.fields]
    return joined.select(*names, "user_id", *(["errors"] if with_errors else []))


def smartstore_daily_sales_typed(daily: DataFrame, sellers: DataFrame, with_errors: bool = False) -> DataFrame:
    """Daily totals with a typed sale date and the matching seller. These
    rows are day aggregates and are kept apart from order lines."""
    extra = []
    if with_errors:
        extra = [
            F.array_compact(
                F.array(F.when(F.col("sale_date").isNotNull() & parse_export_date("sale_date").isNull(),
                               F.lit("sale_date:bad_date")))
            ).alias("errors")
        ]
    typed = daily.select(
        parse_export_date("sale_date").alias("sale_date"),
        *[F.col(c).cast("bigint") for c in schemas.SMARTSTORE_DAILY_NUMBERS],
        "user_name",
        *extra,
    )
    joined = typed.join(_sellers_by_name(sellers), "user_name", "left")
    return joined.select(
        "sale_date", *schemas.SMARTSTORE_DAILY_NUMBERS, "user_name", "user_id", *(["errors"] if with_errors else [])
    )


def smartstore_monthly_sales(daily_typed: DataFrame) -> DataFrame:
    """Daily totals rolled up to calendar months per seller name."""
    return (
        daily_typed.filter(F.col("sale_date").isNotNull())
        .groupBy("user_name", F.date_format("sale_date", "yyyy-MM").alias("month"))
        .agg(
            F.first("user_id", ignorenulls=True).alias("user_id"),
            F.count("*").alias("days"),
            F.sum("total_buyer").alias("buyers"),
            F.sum("total_payments").alias("payments"),
            F.sum("price").alias("revenue"),
            F.sum("number_refunds").alias("refunds"),
            F.sum("refund_amount").alias("refund_amount"),
        )
    )


# Reference SQL (DuckDB) for the typed exports, stated from the typing rules:
# money text loses ',' and '원' and must then be a whole number; dates are
# 'YYYY-MM-DD' or 'YYYY.MM.DD'; sellers match by exact username.
def _won_sql(c: str) -> str:
    t = f"regexp_replace({c}, '[,원]', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END"


def _date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"OR regexp_matches({c}, '^[0-9]{{4}}[.][0-9]{{2}}[.][0-9]{{2}}$') "
        f"THEN TRY_CAST(replace({c}, '.', '-') AS DATE) END"
    )


_PRODUCT_SELECT = ", ".join(
    _won_sql(f"p.{f.name}") + f" AS {f.name}" if f.name in PRODUCT_MONEY
    else _date_sql(f"p.{f.name}") + f" AS {f.name}" if f.name in PRODUCT_DATES
    else f"p.{f.name}"
    for f in schemas.SMARTSTORE_PRODUCTS.fields
)
_PRODUCT_BAD = " OR ".join(
    [f"(p.{c} IS NOT NULL AND ({_won_sql('p.' + c)}) IS NULL)" for c in PRODUCT_MONEY]
    + [f"(p.{c} IS NOT NULL AND ({_date_sql('p.' + c)}) IS NULL)" for c in PRODUCT_DATES]
)
_DAILY_NUMBERS = ", ".join(f"d.{c}" for c in schemas.SMARTSTORE_DAILY_NUMBERS)

SMARTSTORE_PRODUCTS_TYPED_SQL = f"""
SELECT {_PRODUCT_SELECT}, s.user_id
FROM smartstore_products p LEFT JOIN sellers s ON s.username = p.user_name
"""

SMARTSTORE_DAILY_SALES_TYPED_SQL = f"""
SELECT {_date_sql('d.sale_date')} AS sale_date, {_DAILY_NUMBERS}, d.user_name, s.user_id
FROM smartstore_daily_sales d LEFT JOIN sellers s ON s.username = d.user_name
"""

SMARTSTORE_MONTHLY_SALES_SQL = f"""
SELECT user_name, strftime(sale_date, '%Y-%m') AS month, max(user_id) AS user_id,
       count(*) AS days, sum(total_buyer) AS buyers, sum(total_payments) AS payments,
       sum(price) AS revenue, sum(number_refunds) AS refunds, sum(refund_amount) AS refund_amount
FROM ({SMARTSTORE_DAILY_SALES_TYPED_SQL}) typed
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
"""

SMARTSTORE_LOAD_SQL = f"""
WITH rows AS (
  SELECT p.user_name, s.user_id, 'p' AS kind, ({_PRODUCT_BAD}) OR s.user_id IS NULL AS bad
  FROM smartstore_products p LEFT JOIN sellers s ON s.username = p.user_name
  UNION ALL
  SELECT d.user_name, s.user_id, 'd' AS kind,
         (d.sale_date IS NOT NULL AND ({_date_sql('d.sale_date')}) IS NULL) OR s.user_id IS NULL AS bad
  FROM smartstore_daily_sales d LEFT JOIN sellers s ON s.username = d.user_name
)
SELECT user_name, max(user_id) AS user_id,
       count(*) FILTER (WHERE kind = 'p' AND NOT bad) AS product_rows,
       count(*) FILTER (WHERE kind = 'd' AND NOT bad) AS daily_rows,
       count(*) FILTER (WHERE bad) AS rejected_rows
FROM rows GROUP BY user_name
"""
