"""Purchases valued at the prices in force when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_dwh.operators.cleanse import keep_orders
from spark_dwh.operators.skew import hot_keys, lookup_join


def price_history(sat_products: DataFrame) -> DataFrame:
    """One row per product: its versions' starts and prices, oldest first.  A product has at most one version per extract."""
    return sat_products.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("start_date", "price"))).alias("prices"))


def client_purchases(stage_orders: DataFrame, stage_clients: DataFrame, sat_products: DataFrame) -> DataFrame:
    """Orders, units, revenue and first and last order date of each staged client that bought something.

    A line costs what the product version open on the order date says; a line from before the
    product's first version takes that version's price.  Lines sent again count once.
    """
    lines = keep_orders(stage_orders).select("order_id", "client_id", "product_id", "order_date", "quantity").distinct()
    priced = lookup_join(lines, price_history(sat_products), "product_id", hot_keys(stage_orders, "product_id"))
    open_then = F.filter("prices", lambda version: version["start_date"] <= F.col("order_date").cast("timestamp_ntz"))
    price = F.coalesce(F.get(open_then, F.size(open_then) - 1), F.col("prices")[0])["price"]
    orders = (priced.select("client_id", "order_id", "order_date", "quantity", (F.col("quantity") * price).alias("revenue"))
              .groupBy("client_id", "order_id").agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"),
                                                    F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    return (orders.groupBy("client_id").agg(
        F.count("*").alias("n_orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.min("first").cast("date").alias("first_order_date"), F.max("last").cast("date").alias("last_order_date"))
        .join(stage_clients.select("client_id").distinct(), "client_id", "left_semi"))
