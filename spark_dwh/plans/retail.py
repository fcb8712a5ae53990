"""Retail warehouse job: weekly staging extracts to Data Vault to star schema.

``RetailModel`` describes every target table of one load as a lazy DataFrame built on
the previous state (``None`` before the first extract) and the staged rows of the new
extracts.  ``retail_warehouse_load`` runs it extract batch by extract batch, writes a
new version of every table and commits it last, so a stopped job resumes after the last
committed extract and a rerun with no new extract changes nothing.

Every version keeps a ledger: how many rows of each staging table and extract it has seen.
Rows that land after their extract was loaded make the ledger differ, and the job goes back
to the newest version that they don't concern and loads the later extracts again.  The
tables are then those of an extract that came in time.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_dwh.operators import cleanse, star, vault
from spark_dwh.operators.quality import row_counts
from spark_dwh.operators.skew import hot_keys
from spark_dwh.plans.commits import commit, commit_history
from spark_dwh.sources.tables import read_table

STAGE_TABLES = ["shop_clients", "shop_products", "shop_orders", "shop_warehouses",
                "stock_levels", "stock_movements", "order_activities"]
EXTRACT_TABLES = ["shop_clients", "shop_products", "shop_orders"]

# Facts are rebuilt from these tables as they stand; the other tables enter the vault once.
FACT_SOURCES = ["stock_levels", "stock_movements", "order_activities"]

HUBS = ["clients", "products", "warehouses", "orders"]
# The target tables, in steps: a step reads only what earlier steps have written.
STEPS = [
    ["clean_shop_clients", "clean_shop_products", "clean_shop_warehouses", "clean_shop_orders", "vault_hubs"],
    ["sat_clients", "sat_products", "sat_warehouses", "sat_orders",
     "link_order_product", "link_order_client", "link_product_warehouse"],
    ["dim_date", "dim_product", "dim_client", "dim_warehouse", "dim_order"],
    ["fact_sales", "fact_inventory", "fact_product_movement", "fact_customer_activity"],
]
TARGET_TABLES = [name for step in STEPS for name in step]
# Kept between runs besides the target tables: link pairs waiting for a hub key.
WORK_TABLES = ["pending_order_product", "pending_order_client"]


def read_stage(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in STAGE_TABLES}


def extract_dates(stage: dict[str, DataFrame]) -> DataFrame:
    """One row per extract: the distinct ``extract_date`` of clients, products and orders."""
    parts = [stage[n].select("extract_date") for n in EXTRACT_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


class RetailModel:
    """Target tables after loading the extracts in ``(after, through]`` on top of ``state``."""

    def __init__(self, stage: dict[str, DataFrame], state: dict[str, DataFrame] | None = None,
                 after: dt.date | None = None, through: dt.date | None = None,
                 first_extract: dt.date | None = None, writes: bool = False):
        self.stage = stage
        self.writes = writes
        self.state = state or {}
        self.after = after
        self.through = through
        self.first_extract = first_extract or cleanse.first_extract_date(*[stage[n] for n in EXTRACT_TABLES])

    # -- staged rows -------------------------------------------------------------
    def _window(self, df: DataFrame, cumulative: bool = False) -> DataFrame:
        c = F.col("extract_date")
        if self.after is not None and not cumulative:
            df = df.filter(c > F.lit(self.after))
        if self.through is not None:
            df = df.filter(c <= F.lit(self.through))
        return df

    @property
    def loads_first_extract(self) -> bool:
        return self.after is None

    @cached_property
    def clean_shop_clients(self) -> DataFrame:
        return cleanse.clean_clients(self._window(self.stage["shop_clients"], cumulative=True))

    @cached_property
    def clean_shop_products(self) -> DataFrame:
        return cleanse.clean_products(self._window(self.stage["shop_products"], cumulative=True))

    @cached_property
    def clean_shop_orders(self) -> DataFrame:
        return cleanse.clean_orders(self._window(self.stage["shop_orders"], cumulative=True))

    @property
    def new_clients(self) -> DataFrame:
        return self._window(self.clean_shop_clients)

    @property
    def new_products(self) -> DataFrame:
        return self._window(self.clean_shop_products)

    @property
    def new_orders(self) -> DataFrame:
        return self._window(self.clean_shop_orders)

    @cached_property
    def hot_products(self) -> list:
        return hot_keys(self._window(self.stage["shop_orders"], cumulative=True), "product_id")

    @cached_property
    def hot_clients(self) -> list:
        return hot_keys(self._window(self.stage["shop_orders"], cumulative=True), "client_id")

    @cached_property
    def clean_shop_warehouses(self) -> DataFrame:
        return cleanse.clean_warehouses(self.stage["shop_warehouses"], self.first_extract)

    @cached_property
    def pairs_order_product(self) -> DataFrame:
        return vault.link_pairs(self.new_orders, "product_id", self._prev("pending_order_product"))

    @cached_property
    def pairs_order_client(self) -> DataFrame:
        return vault.link_pairs(self.new_orders, "client_id", self._prev("pending_order_client"))

    @cached_property
    def pending_order_product(self) -> DataFrame:
        return vault.pending_pairs(self.pairs_order_product, "product_id", self.hub_products)

    @cached_property
    def pending_order_client(self) -> DataFrame:
        return vault.pending_pairs(self.pairs_order_client, "client_id", self.hub_clients)

    # -- vault -------------------------------------------------------------------
    def _prev(self, name: str) -> DataFrame | None:
        return self.state.get(name)

    def _reused(self, df: DataFrame) -> DataFrame:
        """Keep a table read by several later tables, unless each is written before it is read."""
        if self.writes:
            return df
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    def _known_hub(self, name: str) -> DataFrame | None:
        hubs = self._prev("vault_hubs")
        return None if hubs is None else hub_rows(hubs, name)

    @cached_property
    def hub_clients(self) -> DataFrame:
        return vault.load_hub(self._known_hub("clients"), self.new_clients, "client_id")

    @cached_property
    def hub_products(self) -> DataFrame:
        return self._reused(vault.load_hub(self._known_hub("products"), self.new_products, "product_id"))

    @cached_property
    def hub_orders(self) -> DataFrame:
        return vault.load_hub(self._known_hub("orders"), self.new_orders, "order_id")

    @cached_property
    def hub_warehouses(self) -> DataFrame:
        if not self.loads_first_extract:
            return self._known_hub("warehouses")
        return vault.load_hub(None, self.clean_shop_warehouses, "warehouse_id")

    @cached_property
    def vault_hubs(self) -> DataFrame:
        parts = [getattr(self, f"hub_{h}").select(F.lit(h).alias("hub"), "business_key", "load_date", "record_source")
                 for h in HUBS]
        return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])

    @cached_property
    def sat_clients(self) -> DataFrame:
        return self._reused(vault.load_satellite(self._prev("sat_clients"), self.new_clients, "client_id",
                                                 ["name", "email", "phone", "region"], "sat_clients"))

    @cached_property
    def sat_products(self) -> DataFrame:
        return self._reused(vault.load_satellite(self._prev("sat_products"), self.new_products,
                                                 "product_id", ["name", "category", "price"], "sat_products"))

    @cached_property
    def sat_orders(self) -> DataFrame:
        return self._reused(vault.load_satellite(self._prev("sat_orders"), self.new_orders, "order_id",
                                                 ["order_date"], "sat_orders"))

    @cached_property
    def sat_warehouses(self) -> DataFrame:
        if not self.loads_first_extract:
            return self._prev("sat_warehouses")
        return vault.load_satellite(None, self.clean_shop_warehouses, "warehouse_id",
                                    ["region", "capacity"], "sat_warehouses")

    @cached_property
    def link_order_product(self) -> DataFrame:
        return vault.load_link(self._prev("link_order_product"), self.pairs_order_product, "product_id",
                               self.hub_products, self.hot_products)

    @cached_property
    def link_order_client(self) -> DataFrame:
        return self._reused(vault.load_link(self._prev("link_order_client"), self.pairs_order_client,
                                            "client_id", self.hub_clients, self.hot_clients))

    @cached_property
    def link_product_warehouse(self) -> DataFrame:
        ext = self._window(extract_dates(self.stage))
        return vault.load_product_warehouse(self._prev("link_product_warehouse"),
                                            self._window(self.stage["shop_products"], cumulative=True),
                                            self.stage["shop_warehouses"], self.hub_products,
                                            self.hub_warehouses, ext)

    # -- star --------------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.load_dim_date(self._prev("dim_date"), self.sat_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.load_dimension(self._prev("dim_product"), self.sat_products, "product_id", "product_key",
                                   {"product_name": "name", "category": "category"})

    @cached_property
    def dim_client(self) -> DataFrame:
        return star.load_dimension(self._prev("dim_client"), self.sat_clients, "client_id", "client_key",
                                   {"client_name": "name", "email": "email"})

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return star.load_dimension(self._prev("dim_warehouse"), self.sat_warehouses, "warehouse_id",
                                   "warehouse_key", {"region": "region"})

    @cached_property
    def dim_order(self) -> DataFrame:
        return star.load_dimension(self._prev("dim_order"), self.sat_orders, "order_id", "order_key",
                                   {"order_date": "order_date"})

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self._window(self.stage["shop_orders"], cumulative=True), cleanse.keep_orders,
                               self.link_product_warehouse, self.sat_orders, self.sat_products, self.dim_date,
                               self.dim_product, self.dim_client, self.dim_warehouse, self.hot_products, self.hot_clients)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return star.fact_inventory(self.stage["stock_levels"], self.dim_date, self.dim_product, self.dim_warehouse)

    @cached_property
    def fact_product_movement(self) -> DataFrame:
        return star.fact_product_movement(self.stage["stock_movements"], self.dim_date, self.dim_product,
                                          self.dim_warehouse)

    @cached_property
    def fact_customer_activity(self) -> DataFrame:
        return star.fact_customer_activity(self.stage["order_activities"], self.link_order_client, self.dim_date,
                                           self.dim_client, self.dim_order)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def written(self, name: str, table: DataFrame) -> None:
        """Use the stored copy of a table from now on."""
        self.__dict__[name] = table
        if name == "vault_hubs":
            self.__dict__.update({f"hub_{h}": hub_rows(table, h) for h in HUBS})


def hub_rows(hubs: DataFrame, name: str) -> DataFrame:
    return hubs.where(F.col("hub") == name).select("business_key", "load_date", "record_source")


# -- the job -------------------------------------------------------------------------

def load_state(spark: SparkSession, state_dir: str, version: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{state_dir.rstrip('/')}/{version}/{n}") for n in TARGET_TABLES + WORK_TABLES}


Ledger = dict[tuple[str, dt.date | None], int]


def stage_ledger(stage: dict[str, DataFrame]) -> Ledger:
    """Staged rows per table and extract; tables that don't come in extracts have one count."""
    counts = None
    for name, df in stage.items():
        extract = F.col("extract_date") if name in EXTRACT_TABLES else F.lit(None).cast("date")
        found = df.groupBy(extract.alias("e")).count().select(F.lit(name).alias("name"), "e", "count")
        counts = found if counts is None else counts.unionByName(found)
    return {(r["name"], r["e"]): r["count"] for r in counts.collect()}


def complete_through(ledger: Ledger) -> dt.date | None:
    """The last extract that every weekly table has reached; None before all have begun."""
    last = {}
    for name, extract in ledger:
        if extract is not None:
            last[name] = max(extract, last.get(name, extract))
    return min(last.values()) if len(last) == len(EXTRACT_TABLES) else None


def _concerns(ledger: Ledger, through: dt.date, facts: bool) -> Ledger:
    return {(name, e): n for (name, e), n in ledger.items()
            if (name in FACT_SOURCES) == facts and (e is None or e <= through)}


def _write_tables(model: RetailModel, folder: str) -> None:
    """Write every table, those of one step at the same time."""
    spark = next(iter(model.stage.values())).sparkSession

    def write(name: str) -> tuple[str, DataFrame]:
        model.table(name).write.mode("overwrite").parquet(f"{folder}/{name}")
        return name, spark.read.parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(4) as pool:
        for step in [*STEPS, WORK_TABLES]:
            for name, table in list(pool.map(write, step)):
                model.written(name, table)


def retail_warehouse_load(spark: SparkSession, stage: dict[str, DataFrame], state_dir: str,
                          extracts_per_run: int | None = None, stop_after: int | None = None,
                          wait: bool = False) -> DataFrame:
    """Load every pending extract in ``extract_date`` order and return final row counts.

    Extracts after those of the version in force are taken in ascending date,
    ``extracts_per_run`` at a time (all at once when None).  Each run writes a new version
    folder of every table and then appends its commit, so an interrupted run leaves the
    previous version in force.  ``stop_after`` ends the job after that many runs (to resume
    later).  With ``wait``, extracts that some weekly table has not reached yet are left for a
    later call, which saves loading them twice.
    """
    state_dir = state_dir.rstrip("/")
    ledger = stage_ledger(stage)
    dates = sorted({e for _, e in ledger if e is not None})
    history = commit_history(spark, state_dir)
    version, done, stale = None, None, False
    for m in history:
        through = dt.date.fromisoformat(m["through"])
        seen = {(r["name"], r["e"]): r["n"] for r in spark.read.parquet(f"{state_dir}/{m['version']}/ledger").collect()}
        if _concerns(seen, through, facts=False) == _concerns(ledger, through, facts=False):
            version, done = m["version"], through
            stale = _concerns(seen, through, facts=True) != _concerns(ledger, through, facts=True)
            break
    last = complete_through(ledger) if wait else dates[-1] if dates else None
    pending = [d for d in dates if (done is None or d > done) and last is not None and d <= last]
    chunks = [pending[i:i + (extracts_per_run or len(pending))] for i in range(0, len(pending), extracts_per_run or len(pending))] \
        if pending else [[done]] if stale else []
    n = history[0]["n"] if history else 0
    for chunk in chunks[:stop_after]:
        n += 1
        state = load_state(spark, state_dir, version) if version else None
        model = RetailModel(stage, state, after=done, through=chunk[-1], first_extract=dates[0], writes=True)
        version, done = f"v{n:05d}", chunk[-1]
        _write_tables(model, f"{state_dir}/{version}")
        spark.createDataFrame([(*k, v) for k, v in ledger.items()], "name string, e date, n long").coalesce(1).write.mode(
            "overwrite").parquet(f"{state_dir}/{version}/ledger")
        commit(spark, state_dir, n, version, done.isoformat())
    if version is None:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    state = load_state(spark, state_dir, version)
    return row_counts({name: state[name] for name in TARGET_TABLES})
