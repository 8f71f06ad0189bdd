"""Ably grid rows -> distinct, named, typed and validated seller rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.functions import parse_count, parse_timestamp, parse_won

ROW_KEYS = ("account_id", "run_date", "page_no", "pos")


def dedupe_scraped_rows(rows: DataFrame) -> DataFrame:
    """Drop rows repeating every raw cell within one account's pages of one
    resource in one run, keeping the row with the smallest (page_no, pos).

    One aggregation keyed by the whole cell array: partial aggregation
    collapses repeats before the shuffle, and the result does not depend on
    input order. Rows equal across accounts, runs or resources all stay.
    """
    return (
        rows.groupBy("account_id", "run_date", "resource", "cells")
        .agg(F.min(F.struct("page_no", "pos")).alias("first"))
        .select(
            "account_id",
            "run_date",
            "resource",
            F.col("first.page_no").alias("page_no"),
            F.col("first.pos").alias("pos"),
            "cells",
        )
    )


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def ably_sales(distinct_rows: DataFrame) -> DataFrame:
    """Distinct 9-cell sales rows with named and typed columns."""
    sales = distinct_rows.filter(
        (F.col("resource") == "sales") & (F.size("cells") == schemas.ABLY_SALES_CELLS)
    )
    cols = []
    for i, name in enumerate(schemas.ABLY_SALES_COLUMNS):
        if name == "payment_date":
            cols.append(parse_timestamp(_cell(i)).alias(name))
        elif name == "total":
            cols.append(parse_won(_cell(i)).alias(name))
        else:
            cols.append(_cell(i).alias(name))
    return sales.select(*ROW_KEYS, *cols)


def ably_products(distinct_rows: DataFrame) -> DataFrame:
    """Distinct 17-cell product rows; twelve cells kept, named and typed."""
    products = distinct_rows.filter(
        (F.col("resource") == "products") & (F.size("cells") == schemas.ABLY_PRODUCT_CELLS)
    )
    cols = []
    for i, name in schemas.ABLY_PRODUCT_CELLS_KEPT:
        if name in ("price", "return_shipping_cost", "extra_shipping_cost"):
            cols.append(parse_won(_cell(i)).alias(name))
        elif name == "total_review":
            cols.append(parse_count(_cell(i)).alias(name))
        elif name == "registration_date":
            cols.append(parse_timestamp(_cell(i)).alias(name))
        else:
            cols.append(_cell(i).alias(name))
    return products.select(*ROW_KEYS, *cols)


def typing_failures(distinct_rows: DataFrame) -> DataFrame:
    """Per (account_id, run_date): does any row break the grid shape, or hold
    a non-null payment time, amount, price, review count or shipping cost
    that does not type? Also counts the sales and product rows."""
    n = F.size("cells")
    is_sales = F.col("resource") == "sales"
    is_products = F.col("resource") == "products"
    sales9 = is_sales & (n == schemas.ABLY_SALES_CELLS)
    products17 = is_products & (n == schemas.ABLY_PRODUCT_CELLS)
    bad_row = (n != 1) & ~sales9 & ~products17

    def fails(i: int, parsed: Column) -> Column:
        return _cell(i).isNotNull() & parsed.isNull()

    sales_bad = fails(0, parse_timestamp(_cell(0))) | fails(5, parse_won(_cell(5)))
    product_bad = (
        fails(6, parse_won(_cell(6)))
        | fails(13, parse_count(_cell(13)))
        | fails(15, parse_won(_cell(15)))
        | fails(16, parse_won(_cell(16)))
    )
    bad_value = (sales9 & sales_bad) | (products17 & product_bad)
    return distinct_rows.groupBy("account_id", "run_date").agg(
        F.bool_or(bad_row).alias("bad_row"),
        F.bool_or(bad_value).alias("bad_value"),
        F.count_if(sales9).alias("sales_rows"),
        F.count_if(products17).alias("product_rows"),
    )


def _required_then(field: str, value: Column, *rules: tuple[str, Column]) -> Column:
    """'field:required' when null, else the first broken rule's 'field:rule'."""
    expr = F.when(value.isNull(), F.lit(f"{field}:required"))
    for rule, broken in rules:
        expr = expr.when(broken, F.lit(f"{field}:{rule}"))
    return expr


def _errors(parts: list[Column]) -> Column:
    return F.array_compact(F.array(*parts))


def _with_seller(rows: DataFrame, accounts: DataFrame, sellers: DataFrame) -> DataFrame:
    # account_id and user_id are unique keys of their tables, so neither
    # join can multiply rows.
    owners = accounts.select("account_id", "user_id")
    known = sellers.select("user_id", F.lit(True).alias("_known"))
    return rows.join(owners, "account_id", "left").join(known, "user_id", "left")


def validate_sales_rows(sales: DataFrame, accounts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Check each sales row against the store's field rules.

    Returns the row keys, user_id, errors ('field:rule' in field order) and
    valid, plus the typed columns so that valid rows load straight on.
    """
    rows = _with_seller(sales, accounts, sellers)
    limits = schemas.ABLY_SALES_MAX_LENGTH
    parts = []
    for name in schemas.ABLY_SALES_COLUMNS:
        value = F.col(name)
        if name == "product_order_number":
            whole = value.rlike(r"^-?[0-9]+$")
            as_long = value.try_cast("bigint")
            in_range = as_long.between(schemas.INT32_MIN, schemas.INT32_MAX)
            parts.append(_required_then(name, value, ("integer", ~(whole & F.coalesce(in_range, F.lit(False))))))
        elif name == "total":
            parts.append(_required_then(name, value, ("integer", ~value.between(schemas.INT32_MIN, schemas.INT32_MAX))))
        elif name in limits:
            parts.append(_required_then(name, value, ("max_length", F.length(value) > limits[name])))
        else:
            parts.append(_required_then(name, value))
    parts.append(F.when(F.col("_known").isNull(), F.lit("user:unknown")))
    errors = _errors(parts)
    return rows.select(
        *ROW_KEYS,
        "user_id",
        errors.alias("errors"),
        (F.size(errors) == 0).alias("valid"),
        *schemas.ABLY_SALES_COLUMNS,
    )


def validate_product_rows(products: DataFrame, accounts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Check each product row against the store's field rules (required,
    text no longer than 100 characters, names 150, known seller)."""
    rows = _with_seller(products, accounts, sellers)
    parts = []
    names = [name for _, name in schemas.ABLY_PRODUCT_CELLS_KEPT]
    for name in names:
        value = F.col(name)
        if name in schemas.ABLY_PRODUCT_TEXT_FIELDS:
            limit = schemas.ABLY_PRODUCT_MAX_LENGTH.get(name, schemas.ABLY_PRODUCT_DEFAULT_MAX_LENGTH)
            parts.append(_required_then(name, value, ("max_length", F.length(value) > limit)))
        else:
            parts.append(_required_then(name, value))
    parts.append(F.when(F.col("_known").isNull(), F.lit("user:unknown")))
    errors = _errors(parts)
    return rows.select(
        *ROW_KEYS,
        "user_id",
        errors.alias("errors"),
        (F.size(errors) == 0).alias("valid"),
        *names,
    )


def validation_rule_counts(sales_checked: DataFrame, products_checked: DataFrame) -> DataFrame:
    """Per collection run, table, field and broken rule: the rows breaking
    it and the sellers with such rows (null sellers not counted). Input is
    the output of `validate_sales_rows` and `validate_product_rows`; a row
    breaking several rules counts once under each. Partial aggregation
    collapses a seller with many broken rows before the shuffle."""
    def broken(df: DataFrame, table: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), "run_date", "user_id", F.explode("errors").alias("e"))

    both = broken(sales_checked, "ably_sales").unionByName(broken(products_checked, "ably_products"))
    parts = F.split(F.col("e"), ":", 2)
    return (
        both.select("table_name", "run_date", "user_id",
                    F.get(parts, 0).alias("field"), F.get(parts, 1).alias("rule"))
        .groupBy("run_date", "table_name", "field", "rule")
        .agg(F.count("*").alias("rows"), F.count_distinct("user_id").alias("sellers"))
    )
