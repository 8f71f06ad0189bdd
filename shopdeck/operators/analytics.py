"""Dashboard analytics over the unified order-line table.

Input is the typed order table (`sources.tables.scan_union_orders`). Every
panel covers the three trailing periods in one pass: rows are filtered once
by the widest window start (a literal, pushed into the Parquet scan) and each
period becomes a conditional aggregate. Fixed result grids (periods x
platforms) come from unpivoting the aggregate row, so there are no cross
joins, and a hot seller, platform or product collapses in the map-side
partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.functions import month_label, period_start, platform_label

DEFAULT_AS_OF = "2026-07-01 00:00:00"
DETAIL_COLUMNS = (
    "platform",
    "order_no",
    "status",
    "order_ts",
    "customer_name",
    "product_name",
    "quantity",
    "sale_amount",
    "profit",
)


def _in_period(as_of: str, period: str) -> Column:
    return F.col("order_ts") >= period_start(as_of, period)


def _widest(as_of: str, periods) -> Column:
    """Rows in any of `periods`: at or after the earliest window start."""
    starts = [period_start(as_of, p) for p in periods]
    return F.col("order_ts") >= (starts[0] if len(starts) == 1 else F.least(*starts))


def _unpivot(df: DataFrame, keys: list[str], rows: list[tuple[dict, dict]]) -> DataFrame:
    """Turn one wide row into several: each entry of `rows` is
    ({label column: literal}, {value column: source column})."""
    structs = [
        F.struct(*[F.lit(v).alias(k) for k, v in labels.items()],
                 *[F.col(src).alias(dst) for dst, src in values.items()])
        for labels, values in rows
    ]
    return df.select(*keys, F.explode(F.array(*structs)).alias("_r")).select(*keys, "_r.*")


def trailing_window(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                    periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """Order lines of each trailing period: order_ts at or after as_of minus
    the period's interval, inclusive and with no upper bound, so rows dated
    after as_of stay. A row appears once per period whose window holds it."""
    labels = F.array_compact(
        F.array(*[F.when(_in_period(as_of, p), F.lit(p)) for p in periods])
    )
    cols = [c for c in orders.columns]
    return orders.filter(_widest(as_of, periods)).select(
        F.explode(labels).alias("period"), *cols
    )


def window_orders(orders: DataFrame, period: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines of one trailing period."""
    return orders.filter(_in_period(as_of, period))


def kpi_totals(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
               periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """Revenue, order lines with a status, and returned lines per period and
    platform ('all' and each platform), zero-filled: always
    len(periods) x 4 rows. One global aggregate: one row per partition is
    shuffled, whatever the data size or skew."""
    scopes = [(schemas.ALL_PLATFORMS, None)] + [(p, p) for p in schemas.PLATFORMS]
    aggs, rows = [], []
    for period in periods:
        for label, platform in scopes:
            cond = _in_period(as_of, period)
            if platform is not None:
                cond = cond & (F.col("platform") == platform)
            tag = f"{period}_{len(rows)}"
            aggs += [
                F.coalesce(F.sum(F.when(cond, F.col("sale_amount"))), F.lit(0)).cast("bigint").alias(f"r_{tag}"),
                F.count_if(cond & F.col("status").isNotNull()).alias(f"o_{tag}"),
                F.count_if(cond & F.coalesce(F.col("is_returned"), F.lit(False))).alias(f"x_{tag}"),
            ]
            rows.append(({"period": period, "platform": label},
                         {"revenue": f"r_{tag}", "orders": f"o_{tag}", "returns": f"x_{tag}"}))
    wide = orders.filter(_widest(as_of, periods)).agg(*aggs)
    return _unpivot(wide, [], rows)


def revenue_totals(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gross revenue (not multiplied by quantity; returns included)."""
    return kpi_totals(orders, as_of).select("period", "platform", "revenue")


def order_counts(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines with a non-null status (lines, not distinct order numbers)."""
    return kpi_totals(orders, as_of).select("period", "platform", "orders")


def return_counts(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cancelled or returned order lines."""
    return kpi_totals(orders, as_of).select("period", "platform", "returns")


def monthly_revenue(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue per calendar month over the trailing year, whatever period
    the dashboard shows; partial first and last months included."""
    return (
        window_orders(orders, "year", as_of)
        .groupBy(month_label("order_ts").alias("month"))
        .agg(F.sum("sale_amount").cast("bigint").alias("revenue"))
    )


def monthly_revenue_by_platform(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue per calendar month and stored platform over the trailing year."""
    return (
        window_orders(orders, "year", as_of)
        .groupBy(month_label("order_ts").alias("month"), "platform")
        .agg(F.sum("sale_amount").cast("bigint").alias("revenue"))
    )


def monthly_revenue_filled(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each platform's revenue in every month that has any order in the
    trailing year, 0 where the platform sold nothing; months with no order
    at all stay absent."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col("platform") == p, F.col("sale_amount"))), F.lit(0))
        .cast("bigint").alias(f"p{i}")
        for i, p in enumerate(schemas.PLATFORMS)
    ]
    wide = window_orders(orders, "year", as_of).groupBy(month_label("order_ts").alias("month")).agg(*aggs)
    rows = [({"platform": p}, {"revenue": f"p{i}"}) for i, p in enumerate(schemas.PLATFORMS)]
    return _unpivot(wide, ["month"], rows)


def platform_mix(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                 periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """Per period, each stored platform with rows in the window and its
    count of lines with a status, labelled for display ('Homepage' -> 'Cafe24')."""
    aggs = []
    rows = []
    for i, period in enumerate(periods):
        cond = _in_period(as_of, period)
        aggs += [F.count_if(cond).alias(f"n{i}"), F.count_if(cond & F.col("status").isNotNull()).alias(f"o{i}")]
        rows.append(({"period": period}, {"present": f"n{i}", "orders": f"o{i}"}))
    wide = orders.filter(_widest(as_of, periods)).groupBy("platform").agg(*aggs)
    return (
        _unpivot(wide, ["platform"], rows)
        .filter(F.col("present") > 0)
        .select("period", platform_label("platform").alias("platform"), "orders")
    )


def product_mix(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """Per period, platform and product name (compared exactly; null names
    are one group): the count of window lines with a quantity."""
    aggs, rows = [], []
    for i, period in enumerate(periods):
        cond = _in_period(as_of, period)
        aggs += [F.count_if(cond).alias(f"n{i}"), F.count_if(cond & F.col("quantity").isNotNull()).alias(f"l{i}")]
        rows.append(({"period": period}, {"present": f"n{i}", "lines": f"l{i}"}))
    wide = orders.filter(_widest(as_of, periods)).groupBy("platform", "product_name").agg(*aggs)
    return (
        _unpivot(wide, ["platform", "product_name"], rows)
        .filter(F.col("present") > 0)
        .select("period", "platform", "product_name", "lines")
    )


def dashboard_cube(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                   periods: tuple[str, ...] = schemas.PERIODS, by: tuple[str, ...] = ()) -> DataFrame:
    """The trailing year (which holds every period's window) pre-aggregated
    to (platform, month, product_name), and further columns `by`, with per-period conditional sums:
    n = lines, r = revenue, o = lines with a status, x = returned lines,
    l = lines with a quantity, and the year's revenue (yr) and lines (yn).

    Every small dashboard panel is a re-aggregation of this one frame, so a
    dashboard reads the order table once and shuffles once (Spark reuses
    the exchange across panels); a hot platform or product collapses in the
    map-side partial aggregate.
    """
    aggs = []
    for i, period in enumerate(periods):
        cond = _in_period(as_of, period)
        aggs += [
            F.count_if(cond).alias(f"n{i}"),
            F.sum(F.when(cond, F.col("sale_amount"))).alias(f"r{i}"),
            F.count_if(cond & F.col("status").isNotNull()).alias(f"o{i}"),
            F.count_if(cond & F.coalesce(F.col("is_returned"), F.lit(False))).alias(f"x{i}"),
            F.count_if(cond & F.col("quantity").isNotNull()).alias(f"l{i}"),
        ]
    year = _in_period(as_of, "year")
    aggs += [F.sum(F.when(year, F.col("sale_amount"))).alias("yr"), F.count_if(year).alias("yn")]
    return (
        orders.filter(_widest(as_of, (*periods, "year")))
        .groupBy(*by, "platform", month_label("order_ts").alias("month"), "product_name")
        .agg(*aggs)
    )


def cube_kpis(cube: DataFrame, periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """`kpi_totals` from the dashboard cube."""
    scopes = [(schemas.ALL_PLATFORMS, None)] + [(p, p) for p in schemas.PLATFORMS]
    aggs, rows = [], []
    for i, period in enumerate(periods):
        for j, (label, platform) in enumerate(scopes):
            cond = F.lit(True) if platform is None else F.col("platform") == platform
            tag = f"{i}_{j}"
            aggs += [
                F.coalesce(F.sum(F.when(cond, F.col(f"r{i}"))), F.lit(0)).cast("bigint").alias(f"r_{tag}"),
                F.coalesce(F.sum(F.when(cond, F.col(f"o{i}"))), F.lit(0)).cast("bigint").alias(f"o_{tag}"),
                F.coalesce(F.sum(F.when(cond, F.col(f"x{i}"))), F.lit(0)).cast("bigint").alias(f"x_{tag}"),
            ]
            rows.append(({"period": period, "platform": label},
                         {"revenue": f"r_{tag}", "orders": f"o_{tag}", "returns": f"x_{tag}"}))
    return _unpivot(cube.agg(*aggs), [], rows)


def cube_platform_mix(cube: DataFrame, periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """`platform_mix` from the dashboard cube."""
    aggs, rows = [], []
    for i, period in enumerate(periods):
        aggs += [F.sum(f"n{i}").alias(f"n{i}"), F.sum(f"o{i}").cast("bigint").alias(f"o{i}")]
        rows.append(({"period": period}, {"present": f"n{i}", "orders": f"o{i}"}))
    return (
        _unpivot(cube.groupBy("platform").agg(*aggs), ["platform"], rows)
        .filter(F.col("present") > 0)
        .select("period", platform_label("platform").alias("platform"), "orders")
    )


def cube_product_mix(cube: DataFrame, periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """`product_mix` from the dashboard cube."""
    aggs, rows = [], []
    for i, period in enumerate(periods):
        aggs += [F.sum(f"n{i}").alias(f"n{i}"), F.sum(f"l{i}").cast("bigint").alias(f"l{i}")]
        rows.append(({"period": period}, {"present": f"n{i}", "lines": f"l{i}"}))
    return (
        _unpivot(cube.groupBy("platform", "product_name").agg(*aggs), ["platform", "product_name"], rows)
        .filter(F.col("present") > 0)
        .select("period", "platform", "product_name", "lines")
    )


def cube_monthly_revenue(cube: DataFrame) -> DataFrame:
    """`monthly_revenue` from the dashboard cube."""
    return (
        cube.filter(F.col("yn") > 0)
        .groupBy("month")
        .agg(F.sum("yr").cast("bigint").alias("revenue"))
    )


def cube_monthly_revenue_filled(cube: DataFrame) -> DataFrame:
    """`monthly_revenue_filled` from the dashboard cube."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col("platform") == p, F.col("yr"))), F.lit(0)).cast("bigint").alias(f"p{i}")
        for i, p in enumerate(schemas.PLATFORMS)
    ]
    wide = cube.filter(F.col("yn") > 0).groupBy("month").agg(*aggs)
    rows = [({"platform": p}, {"revenue": f"p{i}"}) for i, p in enumerate(schemas.PLATFORMS)]
    return _unpivot(wide, ["month"], rows)


def cube_detail_counts(cube: DataFrame, periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """Lines of the detail panel per period and stored platform."""
    aggs, rows = [], []
    for i, period in enumerate(periods):
        aggs.append(F.sum(f"n{i}").alias(f"n{i}"))
        rows.append(({"period": period}, {"lines": f"n{i}"}))
    return (
        _unpivot(cube.groupBy("platform").agg(*aggs), ["platform"], rows)
        .filter(F.col("lines") > 0)
        .select("period", "platform", "lines")
    )


def cube_panels_long(cube: DataFrame, periods: tuple[str, ...] = schemas.PERIODS[:1], sellers: DataFrame | None = None) -> DataFrame:
    """Every small panel of the cube's periods, (period, panel, platform, label, value), in
    one pass over the dashboard cube; with `sellers` (user_id) and a cube by user_id,
    for every one of them.

    Each cube row is exploded into its contribution to every panel, a grid of zeros
    keeps the KPI rows present when a window is empty, and one aggregation sums the
    contributions, so the whole table is one plan: one order-table scan, the cube
    shuffle and a small final shuffle. Values equal the single-panel functions
    (`kpi_totals`, `monthly_revenue_filled`, `monthly_revenue`, `product_mix`, detail
    line counts). A platform's share of the order lines is its value in `orders`.
    """
    none = F.lit(None).cast("string")
    keys = ["user_id"] if sellers is not None else []

    def part(period, panel, platform, label, value, present, keep=F.lit(True)):
        return F.when(keep, F.struct(
            F.lit(period).alias("period"), F.lit(panel).alias("panel"), platform.cast("string").alias("platform"),
            label.cast("string").alias("label"), value.cast("bigint").alias("value"), present.cast("bigint").alias("present"),
        ))

    plat, in_year = F.col("platform"), F.col("yn") > 0
    parts, zeros = [], []
    for i, period in enumerate(periods):
        for scope in (F.lit(schemas.ALL_PLATFORMS), plat):
            parts += [
                part(period, "sales", scope, none, F.col(f"r{i}"), F.lit(1)),
                part(period, "orders", scope, none, F.col(f"o{i}"), F.lit(1)),
                part(period, "returns", scope, none, F.col(f"x{i}"), F.lit(1)),
            ]
        for p in schemas.PLATFORMS:
            parts.append(part(period, "charts", F.lit(p), F.col("month"),
                              F.when(plat == p, F.col("yr")).otherwise(F.lit(0)), F.lit(1), in_year))
        parts += [
            part(period, "chart_total", F.lit(schemas.ALL_PLATFORMS), F.col("month"), F.col("yr"), F.lit(1), in_year),
            part(period, "products", plat, F.col("product_name"), F.col(f"l{i}"), F.col(f"n{i}")),
            part(period, "detail", plat, none, F.col(f"n{i}"), F.col(f"n{i}")),
        ]
        zeros += [part(period, panel, F.lit(platform), none, F.lit(0), F.lit(1)) for panel in ("sales", "orders", "returns")
                  for platform in (schemas.ALL_PLATFORMS, *schemas.PLATFORMS)]
    contributions = cube.select(*keys, F.explode(F.array_compact(F.array(*parts))).alias("c")).select(*keys, "c.*")
    grid = (sellers or cube.sparkSession.range(1)).select(*keys, F.explode(F.array(*zeros)).alias("c")).select(*keys, "c.*")
    # the product-mix label keeps null names as their own group
    summed = contributions.unionByName(grid).groupBy(*keys, "period", "panel", "platform", "label").agg(
        F.sum("value").alias("value"), F.sum("present").alias("present")
    )
    kpi_or_chart = F.col("panel").isin("sales", "orders", "returns", "charts")
    value = F.when(kpi_or_chart, F.coalesce(F.col("value"), F.lit(0))).otherwise(F.col("value"))
    return summed.filter(F.col("present") > 0).select(
        *keys,
        "period",
        F.when(F.col("panel") == "chart_total", F.lit("charts")).otherwise(F.col("panel")).alias("panel"),
        "platform",
        "label",
        value.cast("bigint").alias("value"),
    )


def detail_order(*, with_period: bool = True) -> list[Column]:
    """Sort order of the detail panel: newest first, then the other display
    columns ascending with nulls first, so the listing is total and stable."""
    keys = [F.col("period").asc()] if with_period else []
    keys.append(F.col("order_ts").desc_nulls_last())
    keys += [F.col(c).asc_nulls_first() for c in DETAIL_COLUMNS if c != "order_ts"]
    return keys


def order_detail(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                 periods: tuple[str, ...] = schemas.PERIODS, platform: str | None = None) -> DataFrame:
    """The window's order lines with the nine display columns, newest first;
    with `platform`, the same rows filtered to that platform."""
    rows = trailing_window(orders, as_of, periods)
    if platform is not None:
        rows = rows.filter(F.col("platform") == platform)
    return rows.select("period", *DETAIL_COLUMNS).orderBy(*detail_order())


def filter_orders(orders: DataFrame, user_id: int | None = None, platform: str | None = None,
                  returned: bool | None = None) -> DataFrame:
    """Equality filters on seller, platform and return flag, combined by AND,
    applied ahead of any aggregate. Works on the stored text flag
    ('T'/'t' returned, 'F'/'f' not returned; a null flag matches neither)."""
    cond = F.lit(True)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    if platform is not None:
        cond = cond & (F.col("platform") == F.lit(platform))
    if returned is not None:
        cond = cond & F.col("cancel_return").isin(*(("T", "t") if returned else ("F", "f")))
    return orders.filter(cond)


def seller_kpis(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                periods: tuple[str, ...] = schemas.PERIODS) -> DataFrame:
    """Dashboard KPIs for every seller at once: per seller with rows in a
    period's window, four rows ('all' and each platform) of revenue, lines
    with a status and returned lines. One aggregation keyed by seller; the
    map-side partial aggregate keeps a seller holding a large share of all
    rows from landing on one task as raw rows."""
    scopes = [(schemas.ALL_PLATFORMS, None)] + [(p, p) for p in schemas.PLATFORMS]
    aggs, rows = [], []
    for i, period in enumerate(periods):
        in_period = _in_period(as_of, period)
        aggs.append(F.count_if(in_period).alias(f"n{i}"))
        for j, (label, platform) in enumerate(scopes):
            cond = in_period if platform is None else in_period & (F.col("platform") == platform)
            tag = f"{i}_{j}"
            aggs += [
                F.coalesce(F.sum(F.when(cond, F.col("sale_amount"))), F.lit(0)).cast("bigint").alias(f"r{tag}"),
                F.count_if(cond & F.col("status").isNotNull()).alias(f"o{tag}"),
                F.count_if(cond & F.coalesce(F.col("is_returned"), F.lit(False))).alias(f"x{tag}"),
            ]
            rows.append(({"period": period, "platform": label},
                         {"present": f"n{i}", "revenue": f"r{tag}", "orders": f"o{tag}", "returns": f"x{tag}"}))
    wide = orders.filter(_widest(as_of, periods)).groupBy("user_id").agg(*aggs)
    return (
        _unpivot(wide, ["user_id"], rows)
        .filter(F.col("present") > 0)
        .select("user_id", "period", "platform", "revenue", "orders", "returns")
    )


def seller_monthly_revenue(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue per seller and platform over the trailing year, 0 in
    the seller's active months where a platform sold nothing."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col("platform") == p, F.col("sale_amount"))), F.lit(0))
        .cast("bigint").alias(f"p{i}")
        for i, p in enumerate(schemas.PLATFORMS)
    ]
    wide = (
        window_orders(orders, "year", as_of)
        .groupBy("user_id", month_label("order_ts").alias("month"))
        .agg(*aggs)
    )
    rows = [({"platform": p}, {"revenue": f"p{i}"}) for i, p in enumerate(schemas.PLATFORMS)]
    return _unpivot(wide, ["user_id", "month"], rows)


def future_dated_orders(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines dated after as_of, which every trailing window includes:
    per seller and platform, their count and first and last times."""
    return (
        orders.filter(F.col("order_ts") > F.lit(as_of).cast("timestamp_ntz"))
        .groupBy("user_id", "platform")
        .agg(
            F.count("*").alias("lines"),
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
        )
    )


def duplicate_order_lines(orders: DataFrame) -> DataFrame:
    """Distinct stored order lines that occur more than once, with their
    number of copies (nulls equal, text compared exactly)."""
    cols = list(orders.columns)
    return orders.groupBy(*cols).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)


def approx_distinct_customers(orders: DataFrame, as_of: str = DEFAULT_AS_OF, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct named customers per seller and platform over the
    trailing year.

    Uses HLL sketches (2^lg_config_k buckets, about 1.6% relative error at
    the default for large counts) that keep small sets as exact coupon lists,
    so small sellers are counted exactly. Sketches merge map-side, so a hot
    seller costs one sketch per partition, and they could be stored to roll
    up further.
    """
    # The sketch skips empty text, which is a name like any other here.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col("customer_name")), lg_config_k)
    return (
        window_orders(orders, "year", as_of)
        .groupBy("user_id", "platform")
        .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("customers"))
    )


def order_amount_quantiles(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                           accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of order-line amounts per platform over
    the trailing year (rank error at most 1/accuracy of the line count)."""
    q = F.percentile_approx("sale_amount", [0.5, 0.9], accuracy)
    return (
        window_orders(orders, "year", as_of)
        .filter(F.col("sale_amount").isNotNull())
        .groupBy("platform")
        .agg(F.count("*").alias("lines"), q.alias("q"))
        .select("platform", "lines", F.col("q")[0].cast("bigint").alias("p50"),
                F.col("q")[1].cast("bigint").alias("p90"))
    )


# Reference SQL (DuckDB dialect) stating what the reports return, over the
# stored table `union_orders`, for as_of 2026-07-01 00:00:00.
_WINDOWS_SQL = """
    SELECT 'week' AS period, TIMESTAMP '2026-06-24 00:00:00' AS start
    UNION ALL SELECT 'month', TIMESTAMP '2026-06-01 00:00:00'
    UNION ALL SELECT 'year', TIMESTAMP '2025-07-01 00:00:00'
"""
_SCOPES_SQL = """
    SELECT 'all' AS platform UNION ALL SELECT 'ABLY' UNION ALL SELECT 'Homepage'
    UNION ALL SELECT '스마트스토어'
"""

KPI_TOTALS_SQL = f"""
WITH w AS ({_WINDOWS_SQL}), s AS ({_SCOPES_SQL}),
rows AS (
  SELECT w.period, o.* FROM union_orders o JOIN w ON o.order_ts >= w.start
)
SELECT w.period, s.platform,
  CAST(COALESCE((SELECT SUM(sale_amount) FROM rows r WHERE r.period = w.period
       AND (s.platform = 'all' OR r.platform = s.platform)), 0) AS BIGINT) AS revenue,
  (SELECT COUNT(status) FROM rows r WHERE r.period = w.period
       AND (s.platform = 'all' OR r.platform = s.platform)) AS orders,
  (SELECT COUNT(*) FROM rows r WHERE r.period = w.period
       AND (s.platform = 'all' OR r.platform = s.platform)
       AND r.cancel_return IN ('T', 't')) AS returns
FROM w, s
"""
REVENUE_TOTALS_SQL = f"SELECT period, platform, revenue FROM ({KPI_TOTALS_SQL})"
ORDER_COUNTS_SQL = f"SELECT period, platform, orders FROM ({KPI_TOTALS_SQL})"
RETURN_COUNTS_SQL = f"SELECT period, platform, returns FROM ({KPI_TOTALS_SQL})"

SCAN_UNION_ORDERS_SQL = """
SELECT user_id, platform, order_no, status, order_ts, customer_name, product_name,
  quantity, sale_amount, profit,
  CASE WHEN cancel_return IN ('T', 't') THEN TRUE
       WHEN cancel_return IN ('F', 'f') THEN FALSE END AS is_returned
FROM union_orders
"""

TRAILING_WINDOW_SQL = f"""
WITH w AS ({_WINDOWS_SQL})
SELECT w.period, o.* FROM ({SCAN_UNION_ORDERS_SQL}) o JOIN w ON o.order_ts >= w.start
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(order_ts, '%Y-%m') AS month, CAST(SUM(sale_amount) AS BIGINT) AS revenue
FROM union_orders WHERE order_ts >= TIMESTAMP '2025-07-01 00:00:00' GROUP BY 1
"""

MONTHLY_REVENUE_BY_PLATFORM_SQL = """
SELECT strftime(order_ts, '%Y-%m') AS month, platform, CAST(SUM(sale_amount) AS BIGINT) AS revenue
FROM union_orders WHERE order_ts >= TIMESTAMP '2025-07-01 00:00:00' GROUP BY 1, 2
"""

MONTHLY_REVENUE_FILLED_SQL = f"""
WITH y AS (SELECT strftime(order_ts, '%Y-%m') AS month, platform, sale_amount
           FROM union_orders WHERE order_ts >= TIMESTAMP '2025-07-01 00:00:00'),
m AS (SELECT DISTINCT month FROM y),
p AS (SELECT platform FROM ({_SCOPES_SQL}) WHERE platform <> 'all')
SELECT m.month, p.platform,
  CAST(COALESCE((SELECT SUM(sale_amount) FROM y WHERE y.month = m.month AND y.platform = p.platform), 0)
       AS BIGINT) AS revenue
FROM m, p
"""

PLATFORM_MIX_SQL = f"""
WITH w AS ({_WINDOWS_SQL})
SELECT w.period, CASE WHEN o.platform = 'Homepage' THEN 'Cafe24' ELSE o.platform END AS platform,
  COUNT(o.status) AS orders
FROM union_orders o JOIN w ON o.order_ts >= w.start GROUP BY w.period, o.platform
"""

PRODUCT_MIX_SQL = f"""
WITH w AS ({_WINDOWS_SQL})
SELECT w.period, o.platform, o.product_name, COUNT(o.quantity) AS lines
FROM union_orders o JOIN w ON o.order_ts >= w.start GROUP BY w.period, o.platform, o.product_name
"""

ORDER_DETAIL_SQL = f"""
WITH w AS ({_WINDOWS_SQL})
SELECT w.period, o.platform, o.order_no, o.status, o.order_ts, o.customer_name, o.product_name,
  o.quantity, o.sale_amount, o.profit
FROM union_orders o JOIN w ON o.order_ts >= w.start
"""

FILTER_ORDERS_SQL = """
SELECT * FROM union_orders
WHERE user_id = 1000000 AND platform = 'ABLY' AND cancel_return IN ('T', 't')
"""

SELLER_KPIS_SQL = f"""
WITH w AS ({_WINDOWS_SQL}), s AS ({_SCOPES_SQL}),
rows AS (SELECT w.period, o.* FROM union_orders o JOIN w ON o.order_ts >= w.start),
sellers AS (SELECT DISTINCT period, user_id FROM rows)
SELECT k.user_id, k.period, s.platform,
  CAST(COALESCE(SUM(r.sale_amount), 0) AS BIGINT) AS revenue,
  COUNT(r.status) AS orders,
  COUNT(CASE WHEN r.cancel_return IN ('T', 't') THEN 1 END) AS returns
FROM sellers k CROSS JOIN s
LEFT JOIN rows r ON r.user_id = k.user_id AND r.period = k.period
  AND (s.platform = 'all' OR r.platform = s.platform)
GROUP BY k.user_id, k.period, s.platform
"""

SELLER_MONTHLY_REVENUE_SQL = f"""
WITH y AS (SELECT user_id, strftime(order_ts, '%Y-%m') AS month, platform, sale_amount
           FROM union_orders WHERE order_ts >= TIMESTAMP '2025-07-01 00:00:00'),
m AS (SELECT DISTINCT user_id, month FROM y),
p AS (SELECT platform FROM ({_SCOPES_SQL}) WHERE platform <> 'all')
SELECT m.user_id, m.month, p.platform, CAST(COALESCE(SUM(y.sale_amount), 0) AS BIGINT) AS revenue
FROM m CROSS JOIN p
LEFT JOIN y ON y.user_id = m.user_id AND y.month = m.month AND y.platform = p.platform
GROUP BY m.user_id, m.month, p.platform
"""

FUTURE_DATED_ORDERS_SQL = """
SELECT user_id, platform, COUNT(*) AS lines, MIN(order_ts) AS first_ts, MAX(order_ts) AS last_ts
FROM union_orders WHERE order_ts > TIMESTAMP '2026-07-01 00:00:00' GROUP BY user_id, platform
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT user_id, platform, order_no, status, order_ts, customer_name, product_name, quantity,
  sale_amount, profit, cancel_return, COUNT(*) AS copies
FROM union_orders GROUP BY ALL HAVING COUNT(*) > 1
"""
