"""The dashboard: six panels for one period, and their stored copies."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.operators import analytics
from shopdeck.operators.forecast import forecast_backtest, sales_forecast
from shopdeck.plans import storage
from shopdeck.plans.reports import typed_orders

AS_OF = analytics.DEFAULT_AS_OF
#: Order lines per task of the job for all sellers. Each becomes up to some 50 panel rows.
TASK_LINES = 100_000
PANELS = ("detail", "sales", "orders", "charts", "products", "returns")


def dashboard(orders: DataFrame, period: str = "month", as_of: str = AS_OF) -> dict[str, DataFrame]:
    """All six panels for one period as named DataFrames: order detail
    (overall; filter on platform for the per-platform lists), sales, orders
    and returns (zero-filled, 'all' plus each platform), the monthly chart
    (always the trailing year, gaps filled) and the platform and product mix.

    Every panel but the detail rows comes from one pre-aggregate of the
    trailing year (`analytics.dashboard_cube`), so the small panels together
    cost one scan and one shuffle of the order table.
    """
    periods = (period,)
    cube = analytics.dashboard_cube(orders, as_of, periods)
    kpis = analytics.cube_kpis(cube, periods)
    return {
        "detail": analytics.order_detail(orders, as_of, periods),
        "detail_counts": analytics.cube_detail_counts(cube, periods),
        "sales": kpis.select("platform", "revenue"),
        "orders": kpis.select("platform", "orders"),
        "returns": kpis.select("platform", "returns"),
        "charts": analytics.cube_monthly_revenue_filled(cube),
        "chart_total": analytics.cube_monthly_revenue(cube),
        "platforms": analytics.cube_platform_mix(cube, periods),
        "products": analytics.cube_product_mix(cube, periods),
    }


def dashboard_job(spark: SparkSession, data_dir: str, period: str = "month", as_of: str = AS_OF,
                  user_id: int | None = None) -> DataFrame:
    """Every panel of the dashboard for one period in one long table, for all
    sellers or for one.

    The summed panels come from one pass over the order table. The `detail` panel
    lists every order line of the window: its order number as label, its amount as
    value, and the other display columns, which are null in the other panels.
    """
    orders = typed_orders(spark, data_dir)
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == F.lit(user_id))
    summed = analytics.cube_panels_long(analytics.dashboard_cube(orders, as_of, (period,)), (period,)).filter("panel <> 'detail'")
    return summed.unionByName(_listed(orders, as_of, (period,)), allowMissingColumns=True).drop("period")


def _listed(orders: DataFrame, as_of: str, periods: tuple[str, ...], *keys: str) -> DataFrame:
    """The `detail` panel: every order line of each period's window."""
    return analytics.trailing_window(orders, as_of, periods).select(
        *keys, "period", F.lit("detail").alias("panel"), "platform", F.col("order_no").alias("label"), F.col("sale_amount").alias("value"),
        "status", "order_ts", "customer_name", "product_name", "quantity", "profit")


def seller_dashboards(orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The dashboards of every seller with an order line, for week, month and year: for
    each of them what `dashboard_job` returns for that seller, from one aggregation."""
    cube = analytics.dashboard_cube(orders, as_of, schemas.PERIODS, ("user_id",))
    summed = analytics.cube_panels_long(cube, schemas.PERIODS, orders.select("user_id").distinct()).filter("panel <> 'detail'")
    return summed.unionByName(_listed(orders, as_of, schemas.PERIODS, "user_id"), allowMissingColumns=True)


@contextmanager
def _tasks_for(spark: SparkSession, lines: int) -> Iterator[None]:
    """Let shuffles of jobs run inside have a task for every `TASK_LINES` of the order lines,
    so that a task's memory doesn't grow with the table."""
    tasks = -(-lines // TASK_LINES)
    wanted = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    if tasks <= spark.sparkContext.defaultParallelism:
        wanted = {}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _as_of_folder(spark: SparkSession, data_dir: str, as_of: str) -> str:
    return os.path.join(storage.dataset_root(spark, data_dir), "seller_dashboards", as_of.replace(" ", "T").replace(":", "-"))


def seller_dashboards_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Store every seller's dashboards for reuse, in place of earlier ones of the same time.

    Rows are written in order of sellers, a seller with very many lines over several
    files, so a seller's page opens only the files that hold their rows.
    """
    orders = typed_orders(spark, data_dir)
    panels = seller_dashboards(orders, as_of)
    order = ["user_id", "period", "panel", "platform", "label", "order_ts"]
    stored = panels.withColumn("as_of", F.lit(as_of).cast("timestamp_ntz")).repartitionByRange(*order).sortWithinPartitions(*order)
    with _tasks_for(spark, orders.count()):
        return storage.overwrite_table(stored, _as_of_folder(spark, data_dir, as_of)).drop("as_of")


def seller_dashboard(spark: SparkSession, data_dir: str, user_id: int, period: str = "month", as_of: str = AS_OF) -> DataFrame:
    """One seller's stored dashboard."""
    stored = storage.stored_table(spark, _as_of_folder(spark, data_dir, as_of))
    return stored.filter((F.col("user_id") == F.lit(user_id)) & (F.col("period") == F.lit(period))).drop("user_id", "period", "as_of")


def dashboard_materialize(orders: DataFrame, root: str, as_of: str = AS_OF) -> None:
    """Compute the week, month and year dashboards once and store every
    panel partitioned by period with its reference time.

    The small panels come from one pre-aggregate of the trailing year
    (`analytics.dashboard_cube`, one scan), kept as a reliable checkpoint
    so that its size is bounded by platforms x months x products rather
    than by order lines; the order detail is written straight from a second
    scan. Results of the same as_of are replaced whole, earlier as_of values
    are kept.
    """
    cube = storage.checkpoint_every(analytics.dashboard_cube(orders, as_of, schemas.PERIODS))
    stamp = F.lit(as_of).cast("timestamp_ntz").alias("as_of")
    chart = analytics.cube_monthly_revenue_filled(cube)
    panels = {
        "kpis": analytics.cube_kpis(cube, schemas.PERIODS),
        "order_detail": analytics.trailing_window(orders, as_of).select("period", *analytics.DETAIL_COLUMNS),
        "platform_mix": analytics.cube_platform_mix(cube, schemas.PERIODS),
        "product_mix": analytics.cube_product_mix(cube, schemas.PERIODS),
        "monthly_revenue_filled": chart.select(
            F.explode(F.array(*[F.lit(p) for p in schemas.PERIODS])).alias("period"), *chart.columns
        ),
    }
    key = as_of.replace(" ", "T").replace(":", "-")
    for name, df in panels.items():
        storage.overwrite_table(df.select("*", stamp), os.path.join(root, name, f"as_of_key={key}"), ["period"])


def dashboard_materialize_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Store every panel for week, month and year; return the stored KPIs."""
    root = os.path.join(storage.dataset_root(spark, data_dir), "dashboard")
    dashboard_materialize(typed_orders(spark, data_dir), root, as_of)
    key = as_of.replace(" ", "T").replace(":", "-")
    return storage.stored_table(spark, os.path.join(root, "kpis", f"as_of_key={key}")).select(
        "period", "platform", "revenue", "orders", "returns", "as_of"
    )


def sales_forecast_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return sales_forecast(typed_orders(spark, data_dir), as_of)


BACKTEST_CUTOFF = "2026-04-01 00:00:00"


def sales_forecast_backtest_job(spark: SparkSession, data_dir: str, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """Score the sales forecast on the three months after `cutoff`, held out
    from its fit, against a naive repeat-last-month forecast."""
    return forecast_backtest(typed_orders(spark, data_dir), cutoff)
