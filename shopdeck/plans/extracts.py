"""Extract jobs: saved pages and responses -> typed, validated seller rows.

Each job reads the tables under a data folder and returns a DataFrame; the
refresh jobs in `plans.refresh` build on the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck.operators import ably, cafe24, tenants
from shopdeck.sources import html, json_api
from shopdeck.plans.storage import checkpoint_every
from shopdeck.sources.tables import read_table, spread

AS_OF_DATE = "2026-07-01"
HISTORY_START = "2022-02-14"


class AblyExtract:
    """The Ably parse of one pages table, shared by every step that needs it.

    With `materialize`, the page parse, the distinct rows and the per
    account-run outcomes are written to the shared checkpoint folder once,
    so jobs with several outputs parse each page and type each row once,
    and a lost executor costs a re-read, not a re-parse.
    """

    def __init__(self, pages: DataFrame | None, accounts: DataFrame, sellers: DataFrame, materialize: bool = False,
                 parsed: DataFrame | None = None):
        self.pages = pages
        self.accounts = accounts
        self.sellers = sellers
        self.materialize = materialize
        self._outcomes = None
        self.parsed = parsed if parsed is not None else html.parse_pages(spread(pages))
        if materialize:
            self.parsed = checkpoint_every(self.parsed)
        self.rows = html.explode_rows(self.parsed)
        self.distinct = ably.dedupe_scraped_rows(self.rows)
        if materialize:
            self.distinct = checkpoint_every(self.distinct)
        self.sales = ably.ably_sales(self.distinct)
        self.products = ably.ably_products(self.distinct)

    def facts(self) -> DataFrame:
        return tenants.ably_run_facts(self.parsed, self.distinct)

    def outcomes(self) -> DataFrame:
        """One row per (account_id, run_date); small, so kept once when materialized."""
        if self._outcomes is None:
            outcomes = tenants.run_outcomes(self.facts(), self.accounts)
            self._outcomes = checkpoint_every(outcomes) if self.materialize else outcomes
        return self._outcomes

    def validated_sales(self) -> DataFrame:
        return ably.validate_sales_rows(self.sales, self.accounts, self.sellers)

    def validated_products(self) -> DataFrame:
        return ably.validate_product_rows(self.products, self.accounts, self.sellers)


class Cafe24Extract:
    """The Cafe24 parse of one responses table (each body parsed once;
    with `materialize`, kept in the shared checkpoint folder)."""

    def __init__(self, responses: DataFrame, accounts: DataFrame, materialize: bool = False):
        self.responses = responses
        self.accounts = accounts
        self.materialize = materialize
        self._outcomes = None
        self.parsed = json_api.parse_responses(spread(responses))
        if materialize:
            self.parsed = checkpoint_every(self.parsed)

    def facts(self) -> DataFrame:
        return tenants.cafe24_run_facts(self.parsed)

    def outcomes(self) -> DataFrame:
        if self._outcomes is None:
            outcomes = tenants.run_outcomes(self.facts(), self.accounts)
            self._outcomes = checkpoint_every(outcomes) if self.materialize else outcomes
        return self._outcomes

    def categories(self) -> DataFrame:
        return cafe24.cafe24_categories(self.parsed)

    def products(self) -> DataFrame:
        return cafe24.cafe24_products(self.parsed)

    def orders(self) -> DataFrame:
        return cafe24.cafe24_orders(self.parsed)

    def coupons(self) -> DataFrame:
        return cafe24.cafe24_coupons(self.parsed)


def _of_run(df: DataFrame, run_date: str | None) -> DataFrame:
    """Only the rows of one collection run (the filter reaches the Parquet scan)."""
    return df if run_date is None else df.filter(F.col("run_date") == F.lit(run_date).cast("date"))


def ably_extract(spark: SparkSession, data_dir: str, materialize: bool = False,
                 run_date: str | None = None) -> AblyExtract:
    """The Ably parse of every saved page, or of one run's pages."""
    return AblyExtract(
        _of_run(read_table(spark, data_dir, "ably_pages"), run_date),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "sellers"),
        materialize,
    )


def cafe24_extract(spark: SparkSession, data_dir: str, materialize: bool = False,
                   run_date: str | None = None) -> Cafe24Extract:
    """The Cafe24 parse of every saved response, or of one run's responses."""
    return Cafe24Extract(
        _of_run(read_table(spark, data_dir, "cafe24_responses"), run_date),
        read_table(spark, data_dir, "accounts"),
        materialize,
    )


def html_table_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return html.html_table_rows(spread(read_table(spark, data_dir, "ably_pages")))


def dedupe_scraped_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ably.dedupe_scraped_rows(html.html_table_rows(spread(read_table(spark, data_dir, "ably_pages"))))


def ably_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ably_extract(spark, data_dir).sales


def ably_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ably_extract(spark, data_dir).products


def validate_sales_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ably_extract(spark, data_dir).validated_sales().select(
        *ably.ROW_KEYS, "user_id", "errors", "valid"
    )


def validate_product_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ably_extract(spark, data_dir).validated_products().select(
        *ably.ROW_KEYS, "user_id", "errors", "valid"
    )


def json_resource_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_api.json_resource_records(spread(read_table(spark, data_dir, "cafe24_responses")))


def cafe24_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cafe24_extract(spark, data_dir).categories()


def cafe24_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cafe24_extract(spark, data_dir).products()


def cafe24_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cafe24_extract(spark, data_dir).orders()


def cafe24_coupons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cafe24_extract(spark, data_dir).coupons()


def product_category_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cafe24.product_category_lookup(cafe24_extract(spark, data_dir).parsed)


def orders_by_date_slice_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE,
                             history_start: str = HISTORY_START) -> DataFrame:
    return cafe24.orders_by_date_slice(cafe24_extract(spark, data_dir).orders(), as_of, history_start)


def category_paths_from_parents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cafe24.category_paths_from_parents(cafe24_extract(spark, data_dir).categories())


def stamp_tenant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenants.stamp_tenant(
        read_table(spark, data_dir, "ably_pages"),
        read_table(spark, data_dir, "cafe24_responses"),
        read_table(spark, data_dir, "accounts"),
    )


def validation_rule_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each field rule breaks per collection run, over both Ably tables."""
    ext = ably_extract(spark, data_dir, materialize=True)
    return ably.validation_rule_counts(ext.validated_sales(), ext.validated_products())
