"""Order lines that a load leaves out, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_dwh.operators.cleanse import keep_orders, order_passes
from spark_dwh.operators.incremental import conflicting_keys

LINE = ["order_id", "client_id", "product_id", "order_date", "quantity"]


def lost_sales(stage_orders: DataFrame, clients: DataFrame, products: DataFrame, held: DataFrame) -> DataFrame:
    """Distinct staged order lines that cannot reach the sales fact, each with the first reason that applies.

    ``clients``, ``products`` and ``held`` give the stored clients, the stored products and the
    products that some warehouse holds.  The reasons follow the load: a line is cleansed, its
    order's date must be unambiguous, and then the fact looks up client, product and warehouses.
    """
    def known(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.where(F.col(key).isNotNull()).select(key).distinct().withColumn(name, F.lit(True))

    conflicts = conflicting_keys(keep_orders(stage_orders), ["order_id", "extract_date"], ["order_date"])
    lines = (stage_orders.select(*LINE).distinct().join(known(conflicts, "order_id", "conflicting"), "order_id", "left")
             .join(known(clients, "client_id", "client"), "client_id", "left")
             .join(known(products, "product_id", "product"), "product_id", "left")
             .join(known(held, "product_id", "held"), "product_id", "left"))
    reason = (F.when(~F.coalesce(order_passes(), F.lit(False)), "invalid").when(F.col("conflicting"), "conflicting_date")
              .when(F.col("client").isNull(), "unknown_client").when(F.col("product").isNull(), "unknown_product")
              .when(F.col("held").isNull(), "no_warehouse"))
    return lines.select(*LINE, reason.alias("reason")).where("reason is not null")
