"""Typed rows of collection runs, stored once, and the seller snapshots chosen from them.

A `RunStore` holds one marketplace's rows as they were typed, in loads that are only
added. An account's pages of one run are typed again only when they have changed, and
then the newer load counts. `Snapshots` says which account-runs make up each seller's
current data: a small table with a row per account, joined to the rows when
they are read. So a refresh writes new rows and small tables, never old rows again.

Snapshots can be kept under a name. All their tables become visible at once.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.operators import tenants
from shopdeck.operators.ably import ROW_KEYS
from shopdeck.plans import storage
from shopdeck.plans.extracts import AblyExtract, Cafe24Extract
from shopdeck.sources.tables import read_table, table_path

ABLY, CAFE24 = schemas.ACCOUNT_ABLY, schemas.ACCOUNT_CAFE24
PAGES = {ABLY: "ably_pages", CAFE24: "cafe24_responses"}
TABLES = {ABLY: ("ably_sales", "ably_products"),
          CAFE24: ("cafe24_categories", "cafe24_products", "cafe24_orders", "cafe24_coupons")}
SOURCE_OF = {name: source for source, names in TABLES.items() for name in names}
OWNER = ("source", "account_id", "run_date", "load", "user_id", "mall_id", "known")


@dataclass
class Typed:
    """Typed rows of some account-runs: the tables, what is known of each account-run
    (`tenants.ably_run_facts`, `cafe24_run_facts`), and rows that broke a field rule."""

    tables: dict[str, DataFrame]
    facts: DataFrame
    rejected: DataFrame | None = None


def typed_ably(ext: AblyExtract) -> Typed:
    """Rows that keep all field rules; whether their seller is registered is judged when
    snapshots are chosen, as sellers come and go."""
    errors = F.array_remove("errors", "user:unknown")
    checked = {"ably_sales": ext.validated_sales(), "ably_products": ext.validated_products()}
    broken = [df.filter(~F.col("valid")).select(F.lit(name).alias("table_name"), *ROW_KEYS, "user_id", "errors")
              for name, df in checked.items()]
    kept = {name: df.filter(F.size(errors) == 0).drop("user_id", "errors", "valid") for name, df in checked.items()}
    return Typed(kept, ext.facts(), reduce(DataFrame.unionByName, broken))


def typed_cafe24(ext: Cafe24Extract) -> Typed:
    return Typed({"cafe24_categories": ext.categories(), "cafe24_products": ext.products(), "cafe24_orders": ext.orders(),
                  "cafe24_coupons": ext.coupons()}, ext.facts())


class RunStore:
    """The loads of one marketplace below `root`. A load counts once its name is recorded,
    after all its tables are written, so a stop in between leaves nothing half-loaded."""

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.spark, self.source, self.root = spark, source, f"{root}/{source}"

    def loads(self) -> list[str]:
        return storage.marks(self.spark, f"{self.root}/loads")

    def append(self, typed: Typed, number: int | None = None) -> None:
        """Add a load. One with a `number` that is already there adds nothing."""
        loads = self.loads()
        number = len(loads) if number is None else number
        if any(int(load.split("-")[0]) == number for load in loads):
            return
        load = f"{number:09d}-{uuid.uuid4().hex}"
        counts = []
        for name, rows in typed.tables.items():
            path = f"{self.root}/{name}/load={load}"
            rows.hint("rebalance", "account_id").write.parquet(path)
            counts.append(self.spark.read.schema(rows.schema).parquet(path).groupBy("account_id", "run_date")
                          .agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "account_id", "run_date", "rows"))
        reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(f"{self.root}/counts/load={load}")
        if typed.rejected is not None:
            typed.rejected.write.parquet(f"{self.root}/rejected_rows/load={load}")
        typed.facts.write.parquet(f"{self.root}/facts/load={load}")
        storage.mark(self.spark, f"{self.root}/loads", load)

    def table(self, name: str) -> DataFrame:
        """Rows of every load, with the `load` they came in."""
        base = f"{self.root}/{name}"
        return self.spark.read.option("basePath", base).parquet(*[f"{base}/load={load}" for load in self.loads()])

    def facts(self, up_to: str | None = None) -> DataFrame:
        """What is known of every account-run, from its latest load."""
        facts = self.table("facts")
        if up_to is not None:
            facts = facts.filter(F.col("run_date") <= F.lit(up_to).cast("date"))
        rest = [c for c in facts.columns if c not in ("load", "account_id", "run_date")]
        return (facts.groupBy("account_id", "run_date").agg(F.max_by(F.struct("load", *rest), "load").alias("f"))
                .select("account_id", "run_date", "f.*"))

    def collect(self, pages: DataFrame, accounts: DataFrame, sellers: DataFrame) -> None:
        """Type and add the account-runs of `pages` that are new or have changed."""
        page = F.pmod(F.xxhash64("resource", "page_no", "fetched_at"), F.lit(1 << 40))
        seen = pages.groupBy("account_id", "run_date").agg(F.sum(page).alias("seen"))
        known = self.loads()
        if known:
            seen = seen.join(self.facts().select("account_id", "run_date", "seen"), ["account_id", "run_date", "seen"], "left_anti")
        seen = storage.checkpoint_every(seen)
        dates = [r["run_date"] for r in seen.select("run_date").distinct().collect()]  # one value per day of collection
        if known and not dates:
            return
        new = pages.filter(F.col("run_date").isin(dates)).join(seen.select("account_id", "run_date"), ["account_id", "run_date"], "left_semi")
        if self.source == ABLY:
            typed = typed_ably(AblyExtract(new, accounts, sellers, materialize=True))
        else:
            typed = typed_cafe24(Cafe24Extract(new, accounts, materialize=True))
        typed.facts = typed.facts.join(seen, ["account_id", "run_date"])
        self.append(typed)


@dataclass
class Snapshots:
    """Every seller's current data: `chosen` has the account-runs that make it up, with
    the seller and shop that they count for (columns `OWNER`)."""

    stores: dict[str, RunStore]
    accounts: DataFrame
    sellers: DataFrame
    chosen: DataFrame
    up_to: str | None = None

    def table(self, name: str) -> DataFrame:
        """The current rows of one table, with user_id (and mall_id for the own shops)."""
        source = SOURCE_OF[name]
        rows = self.stores[source].table(name)
        owners = self.chosen.filter((F.col("source") == source) & F.col("known")).drop("source", "known")
        columns = [c for c in rows.columns if c != "load"]
        owner = ["user_id"] if source == ABLY else ["user_id", "mall_id"]
        return rows.join(owners, ["load", "account_id", "run_date"]).select(*owner, *columns)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SOURCE_OF if SOURCE_OF[name] in self.stores}

    @cached_property
    def counts(self) -> DataFrame:
        """Rows per (table_name, user_id), added up from the counts kept with each load."""
        kept = reduce(DataFrame.unionByName, [store.table("counts") for store in self.stores.values()])
        return (kept.join(self.chosen.filter("known"), ["load", "account_id", "run_date"])
                .groupBy("table_name", "user_id").agg(F.sum("rows").alias("rows")))

    def outcomes(self, source: str) -> DataFrame:
        """How each account-run ended (`tenants.run_outcomes`), with the load of its rows."""
        facts = self.stores[source].facts(self.up_to)
        return tenants.run_outcomes(facts, self.accounts).join(facts.select("account_id", "run_date", "load"), ["account_id", "run_date"])

    def rejected(self) -> DataFrame:
        """Rows of the latest loads that broke a field rule, with every broken rule."""
        latest = self.stores[ABLY].facts(self.up_to).select("load", "account_id", "run_date")
        return self.stores[ABLY].table("rejected_rows").join(latest, ["load", "account_id", "run_date"], "left_semi").drop("load")


def owners(outcomes: DataFrame, accounts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Account-runs with the seller and shop that their rows count for."""
    known = sellers.select("user_id", F.lit(True).alias("known"))
    return (outcomes.join(accounts.select("account_id", "mall_id"), "account_id").join(known, "user_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False)) | (F.col("source") != ABLY)).select(*OWNER))


def of_latest_runs(store: RunStore, accounts: DataFrame, sellers: DataFrame, up_to: str | None = None) -> Snapshots:
    """Each seller's latest run in which none of their accounts failed."""
    snapshots = Snapshots({store.source: store}, accounts, sellers, None, up_to)
    outcomes = snapshots.outcomes(store.source)
    latest = tenants.choose_snapshot(outcomes, store.source).select("user_id", F.col("snapshot_run").alias("run_date"))
    snapshots.chosen = owners(outcomes.join(latest, ["user_id", "run_date"], "left_semi"), accounts, sellers)
    return snapshots


def store_root(spark: SparkSession, data_dir: str) -> str:
    return f"{storage.dataset_root(spark, data_dir)}/runs"


def collected(spark: SparkSession, data_dir: str, sources=(ABLY, CAFE24), up_to: str | None = None) -> Snapshots:
    """Snapshots after the runs up to `up_to` (all by default), from the saved pages.

    Pages not typed yet are typed and stored first; a listing of the input files tells
    when there can't be any. The chosen account-runs are stored under a
    digest of what they follow from, so equal states are worked out once.
    """
    root = store_root(spark, data_dir)
    accounts, sellers = (read_table(spark, data_dir, name) for name in ("accounts", "sellers"))
    stores, parts = {}, []
    for source in sources:
        store = stores[source] = RunStore(spark, root, source)
        files = f"{storage.input_fingerprint(spark, [table_path(data_dir, PAGES[source])])}.{up_to or 'all'}"
        if files not in storage.marks(spark, f"{store.root}/inputs"):
            pages = read_table(spark, data_dir, PAGES[source])
            store.collect(pages if up_to is None else pages.filter(F.col("run_date") <= F.lit(up_to).cast("date")), accounts, sellers)
            storage.mark(spark, f"{store.root}/inputs", files)
        people = storage.input_fingerprint(spark, [table_path(data_dir, name) for name in ("accounts", "sellers")])
        digest = hashlib.sha1("\n".join([source, str(up_to), people, *store.loads()]).encode()).hexdigest()
        if not storage.marks(spark, f"{root}/chosen/{digest}/_current"):
            storage.overwrite_table(of_latest_runs(store, accounts, sellers, up_to).chosen, f"{root}/chosen/{digest}")
        parts.append(storage.stored_table(spark, f"{root}/chosen/{digest}"))
    return Snapshots(stores, accounts, sellers, reduce(DataFrame.unionByName, parts), up_to)


def keep(snapshots: Snapshots, spark: SparkSession, data_dir: str, name: str, **more: DataFrame) -> Snapshots:
    """Keep snapshots, their accounts and sellers, and further tables under a name. Readers
    see either all of the earlier tables or all of the new ones."""
    folder = f"{storage.dataset_root(spark, data_dir)}/kept/{name}"
    version = f"{len(storage.marks(spark, f'{folder}/_current')):09d}-{uuid.uuid4().hex}"
    tables = {"accounts": snapshots.accounts, "sellers": snapshots.sellers, "chosen": snapshots.chosen, **more}
    for table, rows in tables.items():
        rows.write.parquet(f"{folder}/{version}/{table}")
    storage.mark(spark, f"{folder}/_current", version)
    return kept(spark, data_dir, name)


def kept_table(spark: SparkSession, data_dir: str, name: str, table: str) -> DataFrame:
    folder = f"{storage.dataset_root(spark, data_dir)}/kept/{name}"
    return spark.read.parquet(f"{folder}/{max(storage.marks(spark, f'{folder}/_current'))}/{table}")


def kept(spark: SparkSession, data_dir: str, name: str) -> Snapshots:
    """The snapshots last kept under `name`."""
    stores = {source: RunStore(spark, store_root(spark, data_dir), source) for source in TABLES}
    return Snapshots(stores, *[kept_table(spark, data_dir, name, table) for table in ("accounts", "sellers", "chosen")])


def current(spark: SparkSession, data_dir: str, sources=(ABLY, CAFE24), name: str | None = None) -> Snapshots:
    """The snapshots kept under `name`, or by default those of all saved pages."""
    return kept(spark, data_dir, name) if name else collected(spark, data_dir, sources)


def replaced(snapshots: Snapshots, source: str, account_runs: DataFrame) -> Snapshots:
    """Let whole sellers' data on one marketplace become that of the given account-runs
    (columns `OWNER`); other sellers and marketplaces keep theirs."""
    same = (F.col("old.user_id") == F.col("new.user_id")) & (F.col("old.source") == F.lit(source))
    account_runs = storage.checkpoint_every(account_runs)  # small, and read twice below
    others = snapshots.chosen.alias("old").join(account_runs.select("user_id").distinct().alias("new"), same, "left_anti")
    return Snapshots(snapshots.stores, snapshots.accounts, snapshots.sellers, others.unionByName(account_runs), snapshots.up_to)


def first_account_run(snapshots: Snapshots, source: str, user_id: int) -> DataFrame:
    """The latest run of a seller's first account on a marketplace, unless it failed: at
    most one row (columns `OWNER`)."""
    mine = snapshots.accounts.filter((F.col("user_id") == F.lit(user_id)) & (F.col("platform") == source))
    first = mine.agg(F.min("account_id").alias("account_id"))
    runs = snapshots.outcomes(source).join(first, "account_id", "left_semi").orderBy(F.desc("run_date")).limit(1)
    return owners(runs.filter(F.col("outcome") != tenants.FAILED), snapshots.accounts, snapshots.sellers)


def without_sellers(snapshots: Snapshots, removed: DataFrame) -> Snapshots:
    """Remove sellers with their accounts and Ably data; their own shops' data stays."""
    gone = removed.select("user_id").distinct()
    kept_rows = snapshots.chosen.filter(F.col("source") == ABLY).join(gone, "user_id", "left_anti").select(*OWNER)
    chosen = kept_rows.unionByName(snapshots.chosen.filter(F.col("source") != ABLY))
    return Snapshots(snapshots.stores, *[t.join(gone, "user_id", "left_anti").select(t.columns) for t in (snapshots.accounts, snapshots.sellers)],
                     chosen, snapshots.up_to)
