"""The current data of every seller, worked out directly from all saved pages at once:
what the stored runs and their choice must come to."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopdeck.operators import tenants


def ably_rows(ext):
    """Valid typed Ably rows of every account and run, with user_id."""
    return {name: df.filter(F.col("valid")).drop("errors", "valid").select("user_id", *[c for c in df.columns if c not in ("user_id", "errors", "valid")])
            for name, df in (("ably_sales", ext.validated_sales()), ("ably_products", ext.validated_products()))}


def cafe24_rows(ext):
    """Typed Cafe24 rows of every account and run with their seller and shop."""
    owners = ext.accounts.select("account_id", "user_id", "mall_id")
    tables = {"cafe24_categories": ext.categories(), "cafe24_products": ext.products(), "cafe24_orders": ext.orders(),
              "cafe24_coupons": ext.coupons()}
    return {name: df.join(owners, "account_id").select("user_id", "mall_id", *df.columns) for name, df in tables.items()}


def _snapshots(rows, outcomes, platform, up_to):
    if up_to is not None:
        outcomes = outcomes.filter(F.col("run_date") <= F.lit(up_to).cast("date"))
    chosen = tenants.choose_snapshot(outcomes, platform)
    return {name: tenants.snapshot_rows(df, chosen) for name, df in rows.items()}


def ably_snapshots(ext, up_to=None):
    return _snapshots(ably_rows(ext), ext.outcomes(), "ably", up_to)


def cafe24_snapshots(ext, up_to=None):
    return _snapshots(cafe24_rows(ext), ext.outcomes(), "cafe24", up_to)
