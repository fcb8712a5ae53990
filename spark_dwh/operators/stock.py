"""Stock on hand from counts and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stock_position(levels: DataFrame, movements: DataFrame) -> DataFrame:
    """What each warehouse holds of each product: its last count, and the transfers dated after it.

    Of several counts on the last day the most cautious one is taken: least on hand, then most
    reserved.  A transfer repeated in all columns is one transfer; one with an unknown warehouse
    still counts at the other.  Pairs never counted have no row.
    """
    counted = (levels.where("warehouse_id is not null and quantity_on_hand is not null")
               .groupBy("product_id", "warehouse_id").agg(F.max(F.struct(
                   "inventory_date", (-F.col("quantity_on_hand").cast("long")).alias("missing"),
                   F.coalesce("quantity_reserved", F.lit(0)).cast("long").alias("reserved"))).alias("last")))
    sides = F.array(F.struct(F.col("source_warehouse_id").alias("warehouse_id"), (-F.col("quantity_moved").cast("long")).alias("change")),
                    F.struct(F.col("destination_warehouse_id").alias("warehouse_id"), F.col("quantity_moved").cast("long").alias("change")))
    moved = (movements.where("movement_date is not null and quantity_moved > 0").distinct()
             .select("product_id", "movement_date", F.inline(sides)).where("warehouse_id is not null")
             .groupBy("product_id", "warehouse_id", "movement_date").agg(F.sum("change").alias("change")))
    later = F.when(F.col("movement_date") > F.col("last.inventory_date"), F.col("change")).otherwise(0)
    found = (counted.join(moved, ["product_id", "warehouse_id"], "left").groupBy("product_id", "warehouse_id", "last")
             .agg(F.sum(later).alias("moved")))
    on_hand = F.col("moved") - F.col("last.missing")
    return found.select("product_id", "warehouse_id", F.col("last.inventory_date").alias("counted_on"), on_hand.alias("on_hand"),
                        F.col("last.reserved").alias("reserved"), (on_hand - F.col("last.reserved")).alias("available"))
