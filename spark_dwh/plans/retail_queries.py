"""Retail tables and reports as functions of a folder of staging tables.

Each function takes a session and the folder holding the staging Parquet tables and
returns one result DataFrame.  Target tables are those of a single load of every extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_dwh.operators import audit, purchases, quality, star, stock, vault
from spark_dwh.operators.cleanse import keep_orders
from spark_dwh.operators.keys import assign_keys
from spark_dwh.plans.retail import RetailModel, extract_dates, read_stage, retail_warehouse_load
from spark_dwh.session import scratch_path


def model(spark: SparkSession, root: str) -> RetailModel:
    return RetailModel(read_stage(spark, root))


def clean_shop_clients(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).clean_shop_clients


def clean_shop_products(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).clean_shop_products


def clean_shop_warehouses(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).clean_shop_warehouses


def clean_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).clean_shop_orders


def vault_hubs(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).vault_hubs


def sat_clients(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).sat_clients


def sat_products(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).sat_products


def sat_warehouses(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).sat_warehouses


def sat_orders(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).sat_orders


def open_client_versions(spark: SparkSession, root: str) -> DataFrame:
    sat = model(spark, root).sat_clients
    return star.current(sat).select("client_id", "name", "email", "phone", "region", "start_date", "end_date")


def link_order_product(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).link_order_product


def link_order_client(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).link_order_client


def link_product_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).link_product_warehouse


def warehouse_capacity_rank(spark: SparkSession, root: str) -> DataFrame:
    return vault.rank_warehouses(read_stage(spark, root)["shop_warehouses"])


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).dim_date


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).dim_product


def dim_client(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).dim_client


def dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).dim_warehouse


def dim_order(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).dim_order


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).fact_sales


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).fact_inventory


def fact_product_movement(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).fact_product_movement


def fact_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).fact_customer_activity


# -- quality reports ----------------------------------------------------------------

KEYS = {"shop_clients": "client_id", "shop_products": "product_id", "shop_orders": "order_id",
        "shop_warehouses": "warehouse_id"}


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    st = read_stage(spark, root)
    return quality.duplicate_keys({n: (st[n], k) for n, k in KEYS.items()})


def invalid_contacts_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_contacts(read_stage(spark, root)["shop_clients"])


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    st = read_stage(spark, root)
    required = {
        "shop_clients": ["client_id", "name", "email", "phone"],
        "shop_products": st["shop_products"].columns,
        "shop_warehouses": st["shop_warehouses"].columns,
        "shop_orders": st["shop_orders"].columns,
    }
    return quality.null_audit({n: (st[n], cols) for n, cols in required.items()})


def orphan_refs(st: dict[str, DataFrame]) -> list:
    return [
        ("shop_orders", st["shop_orders"], "client_id", st["shop_clients"], "client_id"),
        ("shop_orders", st["shop_orders"], "product_id", st["shop_products"], "product_id"),
        ("stock_levels", st["stock_levels"], "product_id", st["shop_products"], "product_id"),
        ("stock_movements", st["stock_movements"], "product_id", st["shop_products"], "product_id"),
        ("stock_levels", st["stock_levels"], "warehouse_id", st["shop_warehouses"], "warehouse_id"),
        ("stock_movements", st["stock_movements"], "source_warehouse_id", st["shop_warehouses"], "warehouse_id"),
        ("stock_movements", st["stock_movements"], "destination_warehouse_id", st["shop_warehouses"],
         "warehouse_id"),
        ("order_activities", st["order_activities"], "order_id", st["shop_orders"], "order_id"),
    ]


def orphan_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_keys(orphan_refs(read_stage(spark, root)))


def ordered_client_listing(spark: SparkSession, root: str) -> DataFrame:
    clients = read_stage(spark, root)["shop_clients"]
    # Rows equal in (client_id, extract_date) may take their positions in any order; the row
    # hash as a last sort key lets the range sort split one client's many rows over tasks.
    listed = assign_keys(clients, "position", order_by=[F.asc_nulls_last("client_id"), F.asc("extract_date"),
                                                        F.xxhash64(*clients.columns)])
    return listed.select("position", *clients.columns)


def stage_hub_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    ent = {"clients": ("shop_clients", "client_id"), "products": ("shop_products", "product_id"),
           "orders": ("shop_orders", "order_id"), "warehouses": ("shop_warehouses", "warehouse_id")}
    parts = []
    for e, (table, key) in ent.items():
        stage = m.stage[table].agg(F.count(F.lit(1)).alias("stage_rows"),
                                   F.count_distinct(key).alias("distinct_keys"))
        clean = m.table(f"clean_{table}").agg(F.count(F.lit(1)).alias("clean_rows"))
        hub = m.table(f"hub_{e}").agg(F.count(F.lit(1)).alias("hub_rows"))
        parts.append(stage.crossJoin(clean).crossJoin(hub).select(F.lit(e).alias("entity"), "stage_rows",
                                                                  "distinct_keys", "clean_rows", "hub_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    parts = [
        quality.rule_counts("clean_shop_clients", m.clean_shop_clients,
                            length={"name": 100, "email": 100, "phone": 15, "region": 50},
                            not_null=["client_id"], key=["client_id", "extract_date"]),
        quality.rule_counts("clean_shop_products", m.clean_shop_products,
                            length={"name": 100, "category": 50}, key=["product_id", "extract_date"]),
        quality.rule_counts("clean_shop_warehouses", m.clean_shop_warehouses,
                            length={"region": 50}, not_null=["region"], key=["warehouse_id"]),
        quality.rule_counts("order_activities", m.stage["order_activities"],
                            length={"activity_type": 50, "activity_details": 200}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shop_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    st = read_stage(spark, root)
    dups = (quality.duplicate_keys({n: (st[n], k) for n, k in KEYS.items()})
            .groupBy(F.col("source").alias("table_name")).agg(F.count(F.lit(1)).alias("n_dup_keys")))
    orphans = (quality.orphan_keys(orphan_refs(st))
               .groupBy(F.col("child_table").alias("table_name")).agg(F.sum("n_rows").alias("n_orphan_rows")))
    invalid = quality.invalid_contacts(st["shop_clients"]).agg(F.count(F.lit(1)).alias("n_invalid_contacts"))
    invalid = invalid.select(F.lit("shop_clients").alias("table_name"), "n_invalid_contacts")
    parts = []
    for name, df in st.items():
        first = df.columns[0]
        base = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(first).isNull()).alias("n_null_key"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
        parts.append(base.crossJoin(distinct).select(F.lit(name).alias("table_name"), "n_rows",
                                                     (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_repeats"),
                                                     "n_null_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.join(dups, "table_name", "left").join(invalid, "table_name", "left").join(orphans, "table_name", "left")
    return out.select("table_name", "n_rows", "n_exact_repeats",
                      F.coalesce("n_dup_keys", F.lit(0)).cast("bigint").alias("n_dup_keys"),
                      F.col("n_null_key").cast("bigint").alias("n_null_key"),
                      F.coalesce("n_invalid_contacts", F.lit(0)).cast("bigint").alias("n_invalid_contacts"),
                      F.coalesce("n_orphan_rows", F.lit(0)).cast("bigint").alias("n_orphan_rows"))


def retail_load(spark: SparkSession, root: str) -> DataFrame:
    """The whole retail job into a fresh state folder under the checkpoint root."""
    state_dir = scratch_path(spark, "retail")
    return retail_warehouse_load(spark, read_stage(spark, root), state_dir)


def order_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return star.order_revenue_by_month(m.stage["shop_orders"], keep_orders, m.sat_orders, m.sat_products)


def stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Stock that each warehouse holds of each product now, and how much of it is free to sell."""
    st = read_stage(spark, root)
    return stock.stock_position(st["stock_levels"], st["stock_movements"])


def client_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each client has bought, at the prices in force when the orders were placed."""
    m = model(spark, root)
    return purchases.client_purchases(m.stage["shop_orders"], m.stage["shop_clients"], m.sat_products)


def sales_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that never reach the sales fact, with the reason; conflicting rows are reported, not fatal."""
    m = model(spark, root)
    warehouses = m.stage["shop_warehouses"].groupBy("warehouse_id").agg(F.max("capacity").alias("capacity"))
    held = vault.load_product_warehouse(None, m.stage["shop_products"], warehouses, m.hub_products, m.hub_warehouses, extract_dates(m.stage))
    return audit.lost_sales(m.stage["shop_orders"], m.stage["shop_clients"], m.clean_shop_products, held)
