"""Star schema: dimensions with stable surrogate keys and facts rebuilt from the vault."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.operators.incremental import open_versions
from spark_dwh.operators.keys import assign_keys, extend_keys
from spark_dwh.operators.skew import lookup_join
from spark_dwh.operators.vault import OPEN_END
from spark_dwh.session import cut_lineage


# Largest dimension (in rows) joined to a fact by broadcast; larger ones are shuffled.
BROADCAST_DIM_ROWS = 1_000_000


def counted_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when a count proves it small, else left to the planner."""
    limit = BROADCAST_DIM_ROWS if max_rows is None else max_rows
    return F.broadcast(dim) if dim.limit(limit + 1).count() <= limit else dim


def current(sat: DataFrame) -> DataFrame:
    """Open satellite versions, compared by calendar day so that a 23:59:59 end counts."""
    return open_versions(sat, OPEN_END)


def _members(sat: DataFrame, natural: str) -> DataFrame:
    """Every key of a satellite with the start of its first version (when it joined)."""
    return sat.groupBy(natural).agg(F.min("start_date").alias("first_start"))


def load_dimension(dim: DataFrame | None, sat: DataFrame, natural: str, key: str,
                   attrs: dict[str, str]) -> DataFrame:
    """One member per satellite key with its open attributes.

    Keys continue from the dimension's largest; members new at one load take them in
    (first load, natural key) order, and a member keeps its key when attributes change.
    ``attrs`` maps output column to satellite column.
    """
    keys = extend_keys(dim, _members(sat, natural), [natural], key, order_by=["first_start", natural])
    cur = current(sat).select(natural, *[F.col(s).alias(o) for o, s in attrs.items()])
    return keys.join(cur, natural, "left").select(key, natural, *attrs)


def load_dim_date(dim: DataFrame | None, sat_orders: DataFrame) -> DataFrame:
    """Distinct order dates carried by any order version, with day, month and year.

    A date enters when an open version first carries it and never leaves, so it is the
    set of dates of all versions; new dates take the next keys in date order.
    """
    dates = (sat_orders.groupBy(F.col("order_date").alias("date_value"))
             .agg(F.min("start_date").alias("first_start")))
    keys = extend_keys(dim, dates, ["date_value"], "date_key", order_by=["first_start", "date_value"])
    d = F.col("date_value")
    return keys.select("date_key", "date_value", F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
                       F.year(d).alias("year"))


def fact_sales(stage_orders: DataFrame, clean_filter, link_pw: DataFrame, sat_orders: DataFrame,
               sat_products: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_client: DataFrame,
               dim_warehouse: DataFrame, hot_products: list | None = None, hot_clients: list | None = None) -> DataFrame:
    """One row per distinct staged order per warehouse holding its product.

    This grain repeats a sale once per holding warehouse, so the sum of ``sales_amount`` is
    not revenue.  An order is linked to its product and client exactly if both are in their
    dimensions, so the joins that fetch the keys also decide which orders count.

    Sales are numbered before they fan out: sorted by how many warehouses hold their
    product, each takes that many numbers in a row.  So the sort and its table cover the
    orders, not the far larger fact.
    """
    orders = (clean_filter(stage_orders)
              .select("order_id", "client_id", "product_id", F.col("order_date").cast("date"), "quantity")
              .repartition("order_id").distinct().drop("order_date"))
    holders = (link_pw.select("product_id", "warehouse_id")
               .join(counted_broadcast(dim_warehouse.select("warehouse_id", "warehouse_key")), "warehouse_id")
               .groupBy("product_id").agg(F.sort_array(F.collect_list("warehouse_key")).alias("warehouse_keys")))
    products = cut_lineage(dim_product.select("product_id", "product_key").join(holders, "product_id")
                           .join(current(sat_products).select("product_id", "price"), "product_id")
                           .withColumn("holders", F.size("warehouse_keys")))
    sales = (orders.join(current(sat_orders).select("order_id", F.col("order_date").alias("date_value")), "order_id")
             .join(counted_broadcast(dim_date.select("date_value", "date_key")), "date_value"))
    sales = lookup_join(sales, products.select("product_id", "product_key", "price", "holders"), "product_id", hot_products or [])
    sales = lookup_join(sales, dim_client.select("client_id", "client_key"), "client_id", hot_clients or []).select(
        "holders", "order_id", "date_key", "product_id", "product_key", "client_key", "quantity",
        (F.col("quantity") * F.col("price")).cast("decimal(10,2)").alias("sales_amount"))
    numbered = assign_keys(sales, "number", ["holders", "order_id"])
    # One row per count of holding warehouses: the first sale with it, and the keys taken before.
    taken = Window.orderBy("holders").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy("holders").agg(F.min("number").alias("first"), F.count("*").alias("n")).select(
        "holders", "first", F.coalesce(F.sum(F.col("n") * F.col("holders")).over(taken), F.lit(0)).alias("before"))
    placed = numbered.join(F.broadcast(blocks), "holders")
    fanned = lookup_join(placed, products.select("product_id", "warehouse_keys"), "product_id", hot_products or []).select(
        "*", F.posexplode("warehouse_keys").alias("position", "warehouse_key"))
    key = F.col("before") + (F.col("number") - F.col("first")) * F.col("holders") + F.col("position") + 1
    return fanned.select(key.alias("sales_key"), "date_key", "product_key", "client_key", "warehouse_key", "quantity", "sales_amount")


def fact_inventory(stock: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                   dim_warehouse: DataFrame) -> DataFrame:
    """Each stock count mapped to date, product and warehouse keys; days with no order are lost.

    Dimension members come from satellites, each of which always has one open version,
    so membership in the dimension implies an open version.
    """
    facts = (stock.join(counted_broadcast(dim_date.select(F.col("date_value").alias("inventory_date"), "date_key")),
                        "inventory_date")
             .join(dim_product.select("product_id", "product_key"), "product_id")
             .join(counted_broadcast(dim_warehouse.select("warehouse_id", "warehouse_key")), "warehouse_id")
             .select("date_key", "product_key", "warehouse_key", "quantity_on_hand", "quantity_reserved"))
    return assign_keys(facts, "inventory_key").select("inventory_key", *facts.columns)


def fact_product_movement(moves: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                          dim_warehouse: DataFrame) -> DataFrame:
    """Each transfer mapped to date, product, source and destination keys (the warehouse dimension twice)."""
    wh = counted_broadcast(dim_warehouse.select("warehouse_id", "warehouse_key"))
    src = wh.select(F.col("warehouse_id").alias("source_warehouse_id"),
                    F.col("warehouse_key").alias("source_warehouse_key"))
    dst = wh.select(F.col("warehouse_id").alias("destination_warehouse_id"),
                    F.col("warehouse_key").alias("destination_warehouse_key"))
    facts = (moves.join(counted_broadcast(dim_date.select(F.col("date_value").alias("movement_date"), "date_key")),
                        "movement_date")
             .join(dim_product.select("product_id", "product_key"), "product_id")
             .join(src, "source_warehouse_id").join(dst, "destination_warehouse_id")
             .select("date_key", "product_key", "source_warehouse_key", "destination_warehouse_key",
                     "quantity_moved"))
    return assign_keys(facts, "movement_key").select("movement_key", *facts.columns)


def fact_customer_activity(activities: DataFrame, link_oc: DataFrame, dim_date: DataFrame,
                           dim_client: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Each order event mapped to date, client (through the order-client link) and order keys."""
    facts = (activities.join(dim_order.select("order_id", "order_key"), "order_id")
             .join(link_oc.select("order_id", "client_id"), "order_id")
             .join(dim_client.select("client_id", "client_key"), "client_id")
             .join(counted_broadcast(dim_date.select(F.col("date_value").alias("activity_date"), "date_key")),
                   "activity_date")
             .select("date_key", "client_key", "order_key", "activity_type", "activity_details"))
    return assign_keys(facts, "activity_key").select("activity_key", *facts.columns)


def order_revenue_by_month(stage_orders: DataFrame, clean_filter, sat_orders: DataFrame,
                           sat_products: DataFrame) -> DataFrame:
    """Revenue per order month and product category, counting each distinct staged order once.

    Uses the open order date and the open product price and category, like the sales fact,
    but without the per-warehouse repetition, so ``revenue`` is real revenue.
    """
    orders = (clean_filter(stage_orders)
              .select("order_id", "client_id", "product_id", "order_date", "quantity").distinct())
    dates = current(sat_orders).select("order_id", F.col("order_date").alias("open_date"))
    prices = current(sat_products).select("product_id", "price", "category")
    j = orders.join(dates, "order_id").join(prices, "product_id")
    return (j.groupBy(F.trunc("open_date", "month").alias("month"), "category")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(F.col("quantity") * F.col("price")).cast("decimal(20,2)").alias("revenue")))
