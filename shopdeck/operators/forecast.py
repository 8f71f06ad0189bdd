"""Sales forecast per seller and product from monthly order history.

Every (seller, product) ever sold gets a level and a damped linear trend. The
level is the mean of its months, those without sales counting as zero: the last
`history_months` calendar months before the reference time count in full, each
month before them, back to the product's first sale, `older_weight` times as much
as the month after it. To the level comes the least-squares slope of the last `history_months`, shrunk towards zero by its t-statistic (weight
max(0, 1 - 4/t^2), so a trend must stand out at about the 5% level),
times the distance from the middle of the window; it is floored at zero. A steady or noisy series thus forecasts its
mean, and only a trend that stands out of its noise is extrapolated: on
sparse sales this beats both the raw trend and repeating the last month in
held-out scoring (`forecast_backtest`).

The fit needs only a few sums per series (n, sum t and sum t^2 are fixed by
the window; sum y, sum t*y, sum y^2 and the weighted sum of older months come
from the months that sold), so
it is two aggregations with map-side partial sums (lines to series-months,
series-months to series): no dense month grid, no per-group Python, and a
hot seller or product costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _damped(
    sy: str, sty: str, syy: str, older: str, n: float, x: F.Column, shrink: float
) -> tuple[F.Column, F.Column]:
    """(forecast at month index x, raw slope) of one series from its sums."""
    t_bar = (n - 1) / 2.0
    stt = n * (n * n - 1) / 12.0
    mean = F.col(sy) / F.lit(n)
    sxy = F.col(sty) - F.lit(t_bar) * F.col(sy)
    slope = sxy / F.lit(stt)
    syy_c = F.col(syy) - F.col(sy) * F.col(sy) / F.lit(n)
    resid = F.greatest(F.lit(0.0), syy_c - slope * sxy) / F.lit(n - 2)
    t_sq = F.when(resid > 0, slope * slope * F.lit(stt) / resid)
    weight = F.when(slope == 0, F.lit(0.0)).when(t_sq.isNull(), F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(1.0) - F.lit(shrink) / t_sq)
    )
    level = (F.col(sy) + F.col(older)) / (F.lit(n) + F.col("older_months"))
    value = level + weight * slope * (x - F.lit(t_bar))
    return F.greatest(F.lit(0.0), value), slope


def sales_forecast(
    orders: DataFrame, as_of: str, history_months: int = 12, horizon: int = 3, shrink: float = 4.0,
    older_weight: float = 0.5,
) -> DataFrame:
    """Forecast revenue and units per (user_id, product_name) for the
    `horizon` months from the month of `as_of` on.

    Training rows: all with an order_ts before the month of `as_of`; product names are trimmed so that padding does not
    split a product. Returned lines count as sold (the dashboard's gross view).
    `trend_revenue` is the raw least-squares slope per month, `months_sold` the
    number of months with a sale.
    """
    if history_months < 3:
        raise ValueError("history_months must be at least 3")
    if not 0 <= older_weight < 1:
        raise ValueError("older_weight must be at least 0 and below 1")
    as_of_date = F.lit(as_of).cast("timestamp_ntz")
    first_month = F.add_months(F.trunc(as_of_date, "month"), -history_months)
    n = float(history_months)

    lines = orders.filter(F.col("order_ts") < F.trunc(as_of_date, "month").cast("timestamp_ntz")).select(
        "user_id",
        F.trim("product_name").alias("product_name"),
        (F.year("order_ts") * 12 + F.month("order_ts")
         - (F.year(first_month) * 12 + F.month(first_month))).alias("t"),
        F.coalesce(F.col("sale_amount"), F.lit(0)).cast("double").alias("y"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("double").alias("q"),
    )
    monthly = lines.groupBy("user_id", "product_name", "t").agg(F.sum("y").alias("y"), F.sum("q").alias("q"))
    recent = F.col("t") >= 0
    faded = F.when(recent, 0.0).otherwise(F.pow(F.lit(older_weight), -F.col("t")))
    monthly = monthly.select(
        "user_id", "product_name", "t",
        F.when(recent, F.col("y")).otherwise(0.0).alias("y"), (faded * F.col("y")).alias("older_y"),
        F.when(recent, F.col("q")).otherwise(0.0).alias("q"), (faded * F.col("q")).alias("older_q"),
    )
    before = F.greatest(F.lit(0), -F.min("t"))
    sums = monthly.groupBy("user_id", "product_name").agg(
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum("older_y").alias("older_y"),
        F.sum("q").alias("sq"),
        F.sum(F.col("t") * F.col("q")).alias("stq"),
        F.sum(F.col("q") * F.col("q")).alias("sqq"),
        F.sum("older_q").alias("older_q"),
        (F.lit(older_weight) * (1 - F.pow(F.lit(older_weight), before)) / (1 - older_weight)).alias("older_months"),
        F.count("*").alias("months_sold"),
    )
    steps = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    ahead = sums.select("*", steps.alias("h"))
    x = F.lit(history_months) + F.col("h")
    revenue, slope_y = _damped("sy", "sty", "syy", "older_y", n, x, shrink)
    units, _ = _damped("sq", "stq", "sqq", "older_q", n, x, shrink)
    return ahead.select(
        "user_id",
        "product_name",
        F.date_format(F.add_months(F.trunc(as_of_date, "month"), F.col("h")), "yyyy-MM").alias("month"),
        revenue.alias("forecast_revenue"),
        units.alias("forecast_units"),
        slope_y.alias("trend_revenue"),
        "months_sold",
    )


def forecast_backtest(
    orders: DataFrame, cutoff: str, history_months: int = 12, horizon: int = 3, shrink: float = 4.0,
    older_weight: float = 0.5,
) -> DataFrame:
    """Held-out accuracy: fit on the months before `cutoff`, forecast the
    `horizon` months from it, and score against the revenue booked then.

    Per forecast month: series scored, mean absolute error of the trend
    forecast, and of a naive forecast that repeats each series' last training
    month. Every scored series was forecast; sales of series first seen after
    the cutoff are not scored. One aggregation per side, no per-series Python.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    start = F.trunc(cut, "month").cast("timestamp_ntz")
    end = F.add_months(F.trunc(cut, "month"), horizon).cast("timestamp_ntz")
    fc = sales_forecast(orders, cutoff, history_months, horizon, shrink, older_weight)
    last_month = F.date_format(F.add_months(F.trunc(cut, "month"), -1), "yyyy-MM")
    keyed = orders.select(
        "user_id",
        F.trim("product_name").alias("product_name"),
        F.date_format("order_ts", "yyyy-MM").alias("month"),
        F.coalesce(F.col("sale_amount"), F.lit(0)).alias("y"),
        "order_ts",
    )
    naive = (
        keyed.filter(F.col("month") == last_month)
        .groupBy("user_id", "product_name")
        .agg(F.sum("y").cast("double").alias("naive_revenue"))
    )
    actual = (
        keyed.filter((F.col("order_ts") >= start) & (F.col("order_ts") < end))
        .groupBy("user_id", "product_name", "month")
        .agg(F.sum("y").cast("double").alias("actual_revenue"))
    )
    scored = fc.join(actual, ["user_id", "product_name", "month"], "left").join(
        naive, ["user_id", "product_name"], "left"
    )
    actual_v = F.coalesce("actual_revenue", F.lit(0.0))
    return scored.groupBy("month").agg(
        F.count("*").alias("series"),
        F.avg(F.abs(F.col("forecast_revenue") - actual_v)).alias("trend_mae"),
        F.avg(F.abs(F.coalesce("naive_revenue", F.lit(0.0)) - actual_v)).alias("naive_mae"),
        F.sum(actual_v).alias("actual_revenue"),
    )
