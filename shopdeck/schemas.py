"""Table schemas and domain constants shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Platform labels as stored in the order-line table the dashboard reads.
ABLY = "ABLY"
CAFE24 = "Homepage"
SMARTSTORE = "스마트스토어"
PLATFORMS = (ABLY, CAFE24, SMARTSTORE)
ALL_PLATFORMS = "all"

# Platform names used by the account tables.
ACCOUNT_ABLY = "ably"
ACCOUNT_CAFE24 = "cafe24"

# Trailing periods of the dashboard and the calendar interval each covers.
PERIOD_INTERVALS = {
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
    "year": "INTERVAL 1 YEAR",
}
PERIODS = tuple(PERIOD_INTERVALS)

# Order statuses that mark an Ably order line as cancelled (취소) or returned (반품).
ABLY_RETURN_MARKERS = ("취소", "반품")

# Names of the two Cafe24 order options that carry size (사이즈) and colour (색상).
OPTION_SIZE_NAME = "사이즈"
OPTION_COLOR_NAME = "색상"

# Cafe24 resources and the top-level member each saved response carries.
CAFE24_RESOURCES = ("categories", "products", "product", "orders", "coupons")

# Ably grid cell counts: 9 cells per sales row, 17 per product row.
ABLY_SALES_CELLS = 9
ABLY_PRODUCT_CELLS = 17

ABLY_SALES_COLUMNS = (
    "payment_date",
    "product_order_number",
    "order_number",
    "product_name",
    "options",
    "total",
    "order_name",
    "phone_number",
    "order_status",
)

# Kept product cells (0-based grid position -> column); cells 0, 2, 3, 4 and 12
# (checkbox, image, two blanks, edit button) are dropped.
ABLY_PRODUCT_CELLS_KEPT = (
    (1, "product_number"),
    (5, "product_name"),
    (6, "price"),
    (7, "discount_period"),
    (8, "discount_price"),
    (9, "registration_date"),
    (10, "status_display"),
    (11, "stock"),
    (13, "total_review"),
    (14, "parcel"),
    (15, "return_shipping_cost"),
    (16, "extra_shipping_cost"),
)

# Store field rules for Ably sales rows: maximum characters per text field.
ABLY_SALES_MAX_LENGTH = {
    "order_number": 50,
    "product_name": 150,
    "options": 50,
    "order_name": 20,
    "phone_number": 30,
    "order_status": 20,
}
# Store field rules for Ably product rows: text fields hold 100 characters, names 150.
ABLY_PRODUCT_TEXT_FIELDS = (
    "product_number",
    "product_name",
    "discount_period",
    "discount_price",
    "status_display",
    "stock",
    "parcel",
)
ABLY_PRODUCT_DEFAULT_MAX_LENGTH = 100
ABLY_PRODUCT_MAX_LENGTH = {"product_name": 150}
INT32_MIN = -2147483648
INT32_MAX = 2147483647

SELLERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("date_joined", T.TimestampNTZType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("login", T.StringType()),
        T.StructField("mall_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ACCOUNT_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("login", T.StringType()),
        T.StructField("mall_id", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
    ]
)

ABLY_PAGES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("resource", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

CAFE24_RESPONSES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("resource", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

UNION_ORDERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("sale_amount", T.LongType()),
        T.StructField("profit", T.LongType()),
        T.StructField("cancel_return", T.StringType()),
    ]
)

SMARTSTORE_PRODUCTS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "product_number",
            "product_name",
            "price",
            "discount_price",
            "basic_shipping_cost",
            "return_shipping_cost",
            "exchange_shipping_cost",
            "large_category",
            "small_category",
            "product_registration_date",
            "product_modification_date",
            "user_name",
        )
    ]
)

SMARTSTORE_DAILY_NUMBERS = (
    "total_buyer",
    "total_payments",
    "price",
    "total_payment_product",
    "basic_shipping_cost",
    "product_coupons",
    "number_refunds",
    "refund_amount",
    "total_refund",
)

SMARTSTORE_DAILY_SALES = T.StructType(
    [T.StructField("sale_date", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in SMARTSTORE_DAILY_NUMBERS]
    + [T.StructField("user_name", T.StringType())]
)

SMARTSTORE_ORDERS = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("amount", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("buyer_name", T.StringType()),
        T.StructField("user_name", T.StringType()),
    ]
)

SELLER_REMOVALS = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("removed_at", T.TimestampNTZType())]
)

TABLE_SCHEMAS = {
    "sellers": SELLERS,
    "accounts": ACCOUNTS,
    "account_changes": ACCOUNT_CHANGES,
    "ably_pages": ABLY_PAGES,
    "cafe24_responses": CAFE24_RESPONSES,
    "union_orders": UNION_ORDERS,
    "smartstore_products": SMARTSTORE_PRODUCTS,
    "smartstore_daily_sales": SMARTSTORE_DAILY_SALES,
    "smartstore_orders": SMARTSTORE_ORDERS,
    "seller_removals": SELLER_REMOVALS,
}

# The unified order-line table every dashboard query reads.
UNIFIED_ORDERS = T.StructType(
    [f for f in UNION_ORDERS.fields if f.name != "cancel_return"]
    + [T.StructField("is_returned", T.BooleanType())]
)
