"""Tenant isolation: per-account run outcomes and per-seller snapshot choice.

A seller's snapshot on a platform is replaced whole by a run only when none
of the seller's accounts failed in that run; otherwise it stays as it was.
Applied in run order, that leaves each seller with the rows of their latest
successful run, which `choose_snapshot` computes directly with one
aggregation, instead of replaying runs one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.operators.ably import typing_failures
from shopdeck.sources.json_api import CORRUPT, ERROR, OK

FAILED = "failed"
EMPTY = "empty"

RUN_KEYS = ("account_id", "run_date")


def ably_run_facts(parsed_pages: DataFrame, distinct_rows: DataFrame) -> DataFrame:
    """Per Ably (account_id, run_date): failure flags and row counts. A page without a
    second table fails, and so does one cut off inside it, as rows may be missing; a
    complete grid without data rows is an empty listing."""
    pages = parsed_pages.groupBy(*RUN_KEYS).agg(
        F.bool_or((F.col("tables") < 2) | ~F.coalesce("closed", F.lit(False))).alias("no_table"), F.count("*").alias("pages")
    )
    rows = typing_failures(distinct_rows)
    facts = pages.join(rows, list(RUN_KEYS), "left")
    reason = (
        F.when(F.col("no_table"), F.lit("no_table"))
        .when(F.coalesce("bad_row", F.lit(False)), F.lit("bad_row"))
        .when(F.coalesce("bad_value", F.lit(False)), F.lit("bad_value"))
    )
    rows_total = F.coalesce("sales_rows", F.lit(0)) + F.coalesce("product_rows", F.lit(0))
    return facts.select(
        *RUN_KEYS,
        F.lit(schemas.ACCOUNT_ABLY).alias("source"),
        reason.alias("reason"),
        rows_total.alias("rows"),
    )


def cafe24_run_facts(responses: DataFrame) -> DataFrame:
    """Per Cafe24 (account_id, run_date): failure flags and order/product
    record counts, from `parse_responses` output."""
    counted = F.when(
        (F.col("outcome") == OK) & F.col("resource").isin("orders", "products"), F.col("records")
    )
    facts = responses.groupBy(*RUN_KEYS).agg(
        F.bool_or(F.col("outcome") == ERROR).alias("error_body"),
        F.bool_or(F.col("outcome") == CORRUPT).alias("corrupt_body"),
        F.coalesce(F.sum(counted), F.lit(0)).alias("rows"),
    )
    reason = F.when(F.col("error_body"), F.lit("error_body")).when(
        F.col("corrupt_body"), F.lit("corrupt_body")
    )
    return facts.select(
        *RUN_KEYS,
        F.lit(schemas.ACCOUNT_CAFE24).alias("source"),
        reason.alias("reason"),
        "rows",
    )


def run_outcomes(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome of every (account_id, run_date): 'failed' with its reason,
    'empty' without rows, else 'ok'; platform and user_id from accounts."""
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit(FAILED))
        .when(F.col("rows") == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    owners = accounts.select("account_id", "platform", "user_id")
    return facts.join(owners, "account_id", "left").select(
        *RUN_KEYS, "source", "platform", "user_id", outcome.alias("outcome"), "reason"
    )


def seller_runs(outcomes: DataFrame, source: str) -> DataFrame:
    """Per (user_id, run_date) of `source`: True when no account of the
    seller failed in that run."""
    return (
        outcomes.filter((F.col("source") == source) & F.col("user_id").isNotNull())
        .groupBy("user_id", "run_date")
        .agg((~F.bool_or(F.col("outcome") == FAILED)).alias("succeeded"))
    )


def choose_snapshot(outcomes: DataFrame, source: str) -> DataFrame:
    """Per seller concerned by any run of `source`: snapshot_run = the latest
    run in which none of their accounts failed (null when there is none)."""
    return seller_runs(outcomes, source).groupBy("user_id").agg(
        F.max(F.when(F.col("succeeded"), F.col("run_date"))).alias("snapshot_run"),
        F.max("run_date").alias("latest_run"),
    )


def snapshot_rows(valid_rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of each seller's chosen run. `valid_rows` carries user_id
    and run_date; `chosen` has one row per seller, so the join never
    multiplies rows and AQE can broadcast it when it is small."""
    runs = chosen.filter(F.col("snapshot_run").isNotNull()).select(
        "user_id", F.col("snapshot_run").alias("run_date")
    )
    return valid_rows.join(runs, ["user_id", "run_date"], "left_semi").select(*valid_rows.columns)


def replace_tenant_snapshot(previous: DataFrame, refreshed: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace whole sellers: drop every previous row of the sellers in
    `refreshed` (user_id), then add their new rows. An empty extract clears
    the seller; sellers not refreshed keep every row."""
    kept = previous.join(refreshed.select("user_id").distinct(), "user_id", "left_anti")
    return kept.unionByName(new_rows.select(*previous.columns))


def stamp_tenant(pages: DataFrame, responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Tag every landed (account_id, run_date) extract with its seller and
    shop, counting its pages or responses."""
    landed = (
        pages.groupBy(*RUN_KEYS).agg(F.count("*").alias("pages")).withColumn("source", F.lit("ably_pages"))
        .unionByName(
            responses.groupBy(*RUN_KEYS)
            .agg(F.count("*").alias("pages"))
            .withColumn("source", F.lit("cafe24_responses"))
        )
    )
    owners = accounts.select("account_id", "user_id", "mall_id")
    return landed.join(owners, "account_id", "left").select(
        "source", *RUN_KEYS, "user_id", "mall_id", "pages"
    )


# Reference SQL (DuckDB) for stamp_tenant.
STAMP_TENANT_SQL = """
WITH landed AS (
  SELECT 'ably_pages' AS source, account_id, run_date, count(*) AS pages FROM ably_pages GROUP BY 2, 3
  UNION ALL
  SELECT 'cafe24_responses', account_id, run_date, count(*) FROM cafe24_responses GROUP BY 2, 3
)
SELECT l.source, l.account_id, l.run_date, a.user_id, a.mall_id, l.pages
FROM landed l LEFT JOIN accounts a ON a.account_id = l.account_id
"""
