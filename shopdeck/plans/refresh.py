"""Refresh jobs and the views of every seller's current data.

Applied in run order, a run replaces a seller's data on a marketplace whole when none
of the seller's accounts there failed in it, so each seller ends with the rows of
their latest successful run. `plans.runs` keeps the typed rows of all runs and the
choice of run per seller; the jobs here read both. Each view takes the `name` of
snapshots that another job has kept, and shows those of all saved pages otherwise.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopdeck.operators import accounts as acct
from shopdeck.operators import quality, tenants, unify
from shopdeck.plans import orders, runs, storage
from shopdeck.plans.runs import ABLY, CAFE24
from shopdeck.sources.json_api import OK
from shopdeck.sources.tables import read_table

DEFAULT_RUN_DATE = "2026-07-01"
DEFAULT_USER_ID = 1000000
CAFE24_KEYS = {
    "cafe24_categories": ("category", "category_no"),
    "cafe24_products": ("product", "product_no"),
    "cafe24_orders": ("order", "order_id"),
    "cafe24_coupons": ("coupon", "coupon_no"),
}


def _summary(snapshots: runs.Snapshots, source: str, names: dict[str, str]) -> DataFrame:
    """Per seller with any run on a marketplace: the run their data comes from and its rows."""
    chosen = tenants.choose_snapshot(snapshots.outcomes(source), source)
    counts = snapshots.counts.groupBy("user_id").agg(
        *[F.sum(F.when(F.col("table_name") == table, F.col("rows"))).alias(name) for table, name in names.items()])
    return chosen.join(counts, "user_id", "left").select("user_id", "snapshot_run", *[F.coalesce(c, F.lit(0)).alias(c) for c in names.values()])


def replace_tenant_snapshot_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Every seller's current Ably sales."""
    return runs.current(spark, data_dir, (ABLY,), name).table("ably_sales")


def ably_products_snapshot_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Every seller's current Ably products."""
    return runs.current(spark, data_dir, (ABLY,), name).table("ably_products")


def ably_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring every seller's Ably data up to date: store the typed rows of pages not seen
    before, with the rejected ones and their reasons, and choose each seller's run.
    Reports per seller the run that the data comes from and its row counts."""
    return _summary(runs.collected(spark, data_dir, (ABLY,)), ABLY, {"ably_sales": "sales_rows", "ably_products": "product_rows"})


def cafe24_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring every seller's Cafe24 data up to date and report per seller. Which accounts
    failed is kept with the run, and `isolate_failed_tenants` lists them."""
    names = {"cafe24_categories": "category_rows", "cafe24_products": "product_rows", "cafe24_orders": "order_rows",
             "cafe24_coupons": "coupon_rows"}
    return _summary(runs.collected(spark, data_dir, (CAFE24,)), CAFE24, names)


def isolate_failed_tenants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each account's extract of each run is usable, empty or failed, and why."""
    snapshots = runs.collected(spark, data_dir)
    return snapshots.outcomes(ABLY).unionByName(snapshots.outcomes(CAFE24)).select(
        "account_id", "run_date", "platform", "user_id", "outcome", "reason")


def current_snapshots(spark: SparkSession, data_dir: str, name: str | None = None) -> dict[str, DataFrame]:
    """All six tables of every seller's current data."""
    return runs.current(spark, data_dir, name=name).tables()


def seller_has_sales_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Whether each registered seller has any current Ably sales, from the kept counts."""
    snapshots = runs.current(spark, data_dir, (ABLY,), name)
    return acct.seller_has_sales(snapshots.sellers, snapshots.counts.filter("table_name = 'ably_sales'"))


def distinct_keys(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (user_id, kind, value): 'order' product order numbers and
    'product' product numbers of each seller; nulls left out."""
    orders = sales.select("user_id", F.lit("order").alias("kind"), F.col("product_order_number").alias("value"))
    items = products.select("user_id", F.lit("product").alias("kind"), F.col("product_number").alias("value"))
    return orders.unionByName(items).filter(F.col("value").isNotNull()).distinct()


def distinct_keys_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    snapshots = runs.current(spark, data_dir, (ABLY,), name)
    return distinct_keys(snapshots.table("ably_sales"), snapshots.table("ably_products"))


def distinct_order_status(sales: DataFrame) -> DataFrame:
    return sales.select("user_id", "product_order_number", "product_name", "order_status").distinct()


def distinct_order_status_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    return distinct_order_status(replace_tenant_snapshot_job(spark, data_dir, name))


def order_status_preview(distinct_rows: DataFrame, limit: int = 100) -> DataFrame:
    """The first `limit` distinct order-status rows of every seller in a
    fixed order (ascending, nulls first). The rank filter is pushed below
    the shuffle as a per-partition group limit, so a seller with many rows
    sends at most `limit` rows per map task."""
    order = [F.col(c).asc_nulls_first() for c in ("product_order_number", "product_name", "order_status")]
    w = Window.partitionBy("user_id").orderBy(*order)
    return (
        distinct_rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= limit)
        .select("user_id", F.col("rank").cast("int"), "product_order_number", "product_name", "order_status")
    )


def order_status_preview_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    return order_status_preview(distinct_order_status_job(spark, data_dir, name))


def _account_counts(snapshots: runs.Snapshots) -> DataFrame:
    return quality.tenant_row_counts(acct.active_accounts(snapshots.accounts, snapshots.sellers), snapshots.counts)


def tenant_row_counts_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    return _account_counts(runs.current(spark, data_dir, name=name))


def table_row_counts_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    return quality.table_row_counts(runs.current(spark, data_dir, name=name).counts)


def quality_report_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    snapshots = runs.current(spark, data_dir, name=name)
    return quality.quality_report(_account_counts(snapshots), snapshots.counts)


def quality_check_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Counts, issues and pass or fail of the current data; writes the table counts,
    account counts and issue list, and only reports."""
    snapshots = runs.current(spark, data_dir, name=name)
    root = f"{storage.dataset_root(spark, data_dir)}/quality"
    storage.overwrite_table(quality.table_row_counts(snapshots.counts), f"{root}/table_row_counts")
    counts = storage.overwrite_table(_account_counts(snapshots), f"{root}/tenant_row_counts")
    storage.overwrite_table(quality.quality_report(counts, snapshots.counts), f"{root}/quality_report")
    return quality.quality_summary(counts, snapshots.counts)


def stale_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers whose data on a marketplace is older than their latest collection run (or
    missing), with their number of failed account-runs."""
    snapshots = runs.collected(spark, data_dir)
    parts = []
    for platform in (ABLY, CAFE24):
        outcomes = snapshots.outcomes(platform)
        failed = outcomes.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.count_if(F.col("outcome") == tenants.FAILED).alias("failed_runs"))
        parts.append(tenants.choose_snapshot(outcomes, platform).join(failed, "user_id").select(
            "user_id", F.lit(platform).alias("platform"), "latest_run", "snapshot_run", "failed_runs"))
    return parts[0].unionByName(parts[1]).filter(F.col("snapshot_run").isNull() | (F.col("snapshot_run") < F.col("latest_run")))


def unified_orders_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The order lines of all current Ably and Cafe24 data in one table, of which only
    the parts of refreshed sellers are written again."""
    return orders.unified_orders(spark, data_dir, runs.current(spark, data_dir, name=name))


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order ever collected, with the runs that first and last held it, its status
    and amount then, and whether the seller's current data still lists it.

    Reads the typed rows of all runs, to which each refresh only adds. Account-runs
    that failed and accounts that are gone don't count.
    """
    snapshots = runs.collected(spark, data_dir)
    found = []
    for source, table, key, status, amount in (
        (ABLY, "ably_sales", "product_order_number", F.col("order_status"), "total"),
        (CAFE24, "cafe24_orders", "order_id", unify.cafe24_status(), "payment_amount"),
    ):
        usable = (snapshots.outcomes(source).filter((F.col("outcome") != tenants.FAILED) & F.col("user_id").isNotNull())
                  .transform(lambda o: runs.owners(o, snapshots.accounts, snapshots.sellers)).filter("known"))
        current = snapshots.chosen.filter(F.col("source") == source).select("load", "account_id", "run_date", F.lit(True).alias("now"))
        rows = (snapshots.stores[source].table(table).filter(F.col(key).isNotNull())
                .join(usable.select("load", "account_id", "run_date", "user_id"), ["load", "account_id", "run_date"])
                .join(current, ["load", "account_id", "run_date"], "left"))
        place = F.struct(F.date_diff(F.lit("2100-01-01").cast("date"), "run_date"), "page_no", "pos")  # latest run, then first row
        last = F.min_by(F.struct(status.alias("status"), F.col(amount).alias("amount")), place)
        found.append(rows.groupBy(F.lit(source).alias("platform"), "account_id", F.col(key).alias("order_key"))
                     .agg(F.first("user_id").alias("user_id"), F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                          last.alias("last"), F.coalesce(F.bool_or("now"), F.lit(False)).alias("listed")))
    return found[0].unionByName(found[1]).select("platform", "account_id", "order_key", "user_id", "first_run", "last_run",
                                                 "last.status", "last.amount", "listed")


def daily_refresh_job(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Bring all sellers' data to the state after one collection run, and report the run.

    Types only pages that no earlier refresh has typed, those of skipped runs included. A
    seller whose accounts on a marketplace all succeeded gets exactly their valid rows
    of the run; an empty extract clears them; a failed account leaves them as they
    were. Rewrites the order lines of refreshed sellers, then keeps the chosen runs,
    rejected rows, quality issues and report together under the name `daily`, so readers
    see either the day before or the whole day. Running it again gives the same.
    Returns accounts fetched and their ok / empty / failed split per platform.
    """
    snapshots = runs.collected(spark, data_dir, up_to=run_date)
    orders.unified_orders(spark, data_dir, snapshots)
    day = F.col("run_date") == F.lit(run_date).cast("date")
    split = snapshots.outcomes(ABLY).unionByName(snapshots.outcomes(CAFE24)).filter(day).groupBy(F.col("source").alias("platform")).agg(
        F.count("*").alias("accounts"), *[F.count_if(F.col("outcome") == o).alias(o) for o in (OK, tenants.EMPTY, tenants.FAILED)])
    grid = spark.createDataFrame([(p,) for p in (ABLY, CAFE24)], "platform string")
    report = grid.join(split, "platform", "left").select(
        "platform", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("accounts", OK, tenants.EMPTY, tenants.FAILED)])
    runs.keep(snapshots, spark, data_dir, "daily", report=report, rejected_rows=snapshots.rejected().filter(day),
              quality_report=quality.quality_report(_account_counts(snapshots), snapshots.counts))
    return runs.kept_table(spark, data_dir, "daily", "report")


def _refreshed_on_demand(snapshots: runs.Snapshots, source: str, user_id: int) -> runs.Snapshots:
    return runs.replaced(snapshots, source, runs.first_account_run(snapshots, source, user_id))


def seller_refresh_on_demand_job(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID,
                                 name: str = "on_request") -> DataFrame:
    """Refresh one seller's Ably data from their first Ably account's latest run, and read
    back the seller's distinct order and product numbers. After a failed run the seller
    keeps the current data. Later readers of the snapshots kept under `name` see it."""
    refreshed = _refreshed_on_demand(runs.collected(spark, data_dir), ABLY, user_id)
    runs.keep(refreshed, spark, data_dir, name)
    return distinct_keys_job(spark, data_dir, name).filter(F.col("user_id") == F.lit(user_id)).select("kind", "value")


def cafe24_refresh_on_demand_job(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID,
                                 name: str = "on_request") -> DataFrame:
    """Refresh one seller's Cafe24 data in the same way, and list the numbers that their
    four tables hold."""
    refreshed = _refreshed_on_demand(runs.collected(spark, data_dir), CAFE24, user_id)
    mine = runs.keep(refreshed, spark, data_dir, name)
    held = [mine.table(table).filter(F.col("user_id") == F.lit(user_id)).select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("value"))
            for table, (kind, key) in CAFE24_KEYS.items()]
    return reduce(DataFrame.unionByName, held).filter(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.count("*").alias("rows"))


def _rows_left(snapshots: runs.Snapshots) -> DataFrame:
    """Rows per (table_name, user_id) of the sellers, the accounts and the six tables."""
    people = [df.groupBy("user_id").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "user_id", "rows")
              for name, df in (("sellers", snapshots.sellers), ("accounts", snapshots.accounts))]
    return reduce(DataFrame.unionByName, [*people, snapshots.counts])


def remove_sellers_job(spark: SparkSession, data_dir: str, name: str = "after_removals") -> DataFrame:
    """Remove sellers on request, with their accounts and Ably data, and count what every
    seller has left; Cafe24 data stays as it is. Repeated requests and unknown sellers
    change nothing. Later readers of the snapshots kept under `name` no longer see them."""
    left = runs.without_sellers(runs.collected(spark, data_dir), read_table(spark, data_dir, "seller_removals"))
    return _rows_left(runs.keep(left, spark, data_dir, name))


def daily_operations_job(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, user_id: int = DEFAULT_USER_ID,
                         name: str = "operations") -> DataFrame:
    """A day's work on the shared tables: account changes, seller removals, the day's
    collection run with the accounts then left, and one seller's refresh requests.

    Starts from the state before the run. All four steps become visible together under
    `name`; a stop before then changes nothing. Counts what every seller then has.
    """
    everything = runs.collected(spark, data_dir, up_to=run_date)
    eve = (dt.date.fromisoformat(run_date) - dt.timedelta(days=1)).isoformat()
    before = runs.collected(spark, data_dir, up_to=eve)
    changed = acct.assign_account_ids(acct.account_sync(before.accounts, read_table(spark, data_dir, "account_changes")))
    state = runs.Snapshots(everything.stores, storage.checkpoint_every(changed), before.sellers, before.chosen, run_date)
    state = runs.without_sellers(state, read_table(spark, data_dir, "seller_removals"))
    day = F.col("run_date") == F.lit(run_date).cast("date")
    for source in (ABLY, CAFE24):
        outcomes = state.outcomes(source).filter(day)
        done = tenants.seller_runs(outcomes, source).filter("succeeded").select("user_id")
        state = runs.replaced(state, source, runs.owners(outcomes.join(done, "user_id", "left_semi"), state.accounts, state.sellers))
    for source in (ABLY, CAFE24):
        state = _refreshed_on_demand(state, source, user_id)
    return _rows_left(runs.keep(state, spark, data_dir, name))
