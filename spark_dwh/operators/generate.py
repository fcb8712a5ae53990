"""Synthetic staging rows for load tests, generated in parallel from ``spark.range``.

Every value is a seeded hash of (seed, id, column), so the rows do not depend on how
the range is partitioned, unlike ``rand()``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Small word lists for generated names, regions and categories.
FIRST_NAMES = ["Anna", "Boris", "Daria", "Egor", "Irina", "Maxim", "Olga", "Pavel"]
LAST_NAMES = ["Ivanova", "Petrov", "Smirnova", "Kuznetsov", "Popova", "Sokolov"]
REGIONS = ["Moscow", "Saint-Petersburg", "Kazan", "Novosibirsk"]
CATEGORIES = ["Electronics", "Books", "Clothing", "Home"]
PRODUCT_WORDS = ["lamp", "chair", "kettle", "novel", "jacket", "phone", "table", "scarf"]


def _h(seed: int, name: str) -> Column:
    return F.abs(F.xxhash64(F.lit(seed), F.lit(name), F.col("id")))


def _pick(seed: int, name: str, words: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(_h(seed, name), F.lit(len(words))) + 1).cast("int"))


def generate_entities(spark: SparkSession, kind: str, n: int, seed: int = 1) -> DataFrame:
    """Clients, products or warehouses with ids 1..n."""
    ids = spark.range(1, n + 1)
    if kind == "clients":
        name = F.concat_ws(" ", _pick(seed, "first", FIRST_NAMES), _pick(seed, "last", LAST_NAMES))
        phone = F.concat(F.lit("8"), F.lpad((F.pmod(_h(seed, "phone"), F.lit(10 ** 10))).cast("string"), 10, "0"))
        return ids.select(F.col("id").alias("client_id"), name.alias("name"),
                          F.concat(F.lit("user"), F.col("id"), F.lit("@example.com")).alias("email"),
                          phone.alias("phone"), _pick(seed, "region", REGIONS).alias("region"))
    if kind == "products":
        price = (F.pmod(_h(seed, "price"), F.lit(99001)) + 1000) / 100
        return ids.select(F.col("id").alias("product_id"), F.initcap(_pick(seed, "word", PRODUCT_WORDS)).alias("name"),
                          _pick(seed, "category", CATEGORIES).alias("category"),
                          price.cast("decimal(10,2)").alias("price"))
    if kind == "warehouses":
        return ids.select(F.col("id").alias("warehouse_id"), _pick(seed, "region", REGIONS).alias("region"),
                          (F.pmod(_h(seed, "capacity"), F.lit(9001)) + 1000).cast("int").alias("capacity"))
    raise ValueError(kind)


def generate_orders(spark: SparkSession, n: int, n_clients: int, n_products: int, as_of: dt.date,
                    seed: int = 1) -> DataFrame:
    """Orders 1..n with an existing client and product, a date in the year before ``as_of``, quantity 1-10."""
    ids = spark.range(1, n + 1)
    return ids.select(F.col("id").alias("order_id"),
                      (F.pmod(_h(seed, "client"), F.lit(n_clients)) + 1).alias("client_id"),
                      (F.pmod(_h(seed, "product"), F.lit(n_products)) + 1).alias("product_id"),
                      F.date_sub(F.lit(as_of), F.pmod(_h(seed, "date"), F.lit(365)).cast("int")).alias("order_date"),
                      (F.pmod(_h(seed, "quantity"), F.lit(10)) + 1).cast("int").alias("quantity"))
