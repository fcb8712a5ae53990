"""Cleansing projections of the retail staging extracts.

Each keeps the staged business columns, repairs the text columns and adds ``load_ts``,
the extract's load time (its ``extract_date`` at midnight).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_dwh.functions.text import title_case


def load_ts(col: str = "extract_date") -> Column:
    return F.col(col).cast("timestamp_ntz")


def phone_digits(col: Column | str) -> Column:
    """Only the ASCII digits of a phone, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[^0-9]", "")


def normalize_phone(col: Column | str) -> Column:
    """ASCII digits of the phone with a leading 7 turned into 8 (NULL stays NULL)."""
    d = phone_digits(col)
    return F.when(d.startswith("7"), F.concat(F.lit("8"), F.substring(d, 2, 1 << 30))).otherwise(d)


def clean_clients(stage: DataFrame, valid_only: bool = False) -> DataFrame:
    """Title-case names, lower-case emails, normalise phones, default a missing region.

    No row is dropped unless ``valid_only``: then only rows whose raw phone has 11
    digits and starts with 8, and whose email is well formed, are kept.
    """
    out = stage
    if valid_only:
        out = out.filter((F.length(phone_digits("phone")) == 11) & F.col("phone").startswith("8")
                         & F.col("email").rlike(EMAIL_PATTERN))
    return out.select(
        "client_id",
        title_case("name").alias("name"),
        F.lower("email").alias("email"),
        normalize_phone("phone").alias("phone"),
        F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"),
        "extract_date",
        load_ts().alias("load_ts"),
    )


def clean_products(stage: DataFrame) -> DataFrame:
    """Keep named, categorised, non-negatively priced products; normalise name and category."""
    cat = F.trim(F.col("category"))
    return (stage.filter((F.col("price") >= 0) & F.col("name").isNotNull() & F.col("category").isNotNull())
            .select("product_id",
                    title_case("name").alias("name"),
                    F.when(cat == "", F.lit("Unknown")).otherwise(F.lower(cat)).alias("category"),
                    "price", "extract_date", load_ts().alias("load_ts")))


def clean_warehouses(stage: DataFrame, first_load) -> DataFrame:
    """Keep identified warehouses with positive capacity; title-case the region."""
    return (stage.filter(F.col("warehouse_id").isNotNull() & (F.col("capacity") > 0))
            .select("warehouse_id", title_case("region").alias("region"),
                    F.col("capacity").cast("decimal(10,2)").alias("capacity"),
                    F.lit(first_load).cast("timestamp_ntz").alias("load_ts")))


def order_passes() -> Column:
    return (F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
            & F.col("order_date").isNotNull() & (F.col("quantity") > 0))


def keep_orders(stage: DataFrame) -> DataFrame:
    """Staged order rows with an id, product, date and positive quantity."""
    return stage.filter(order_passes())


def clean_orders(stage: DataFrame) -> DataFrame:
    """Keep orders with an id, product, date and positive quantity; quantity is not output."""
    return (keep_orders(stage)
            .select("order_id", "client_id", "product_id", F.col("order_date").cast("date").alias("order_date"),
                    "extract_date", load_ts().alias("load_ts")))


def first_extract_date(*stages: DataFrame) -> Column:
    """Scalar subquery: the smallest ``extract_date`` across the given extracts."""
    dates = None
    for s in stages:
        d = s.select(F.min("extract_date").alias("d"))
        dates = d if dates is None else dates.unionByName(d)
    return dates.agg(F.min("d")).first()[0]


# The accepted e-mail shape, matched case-insensitively and anchored at the very end of the text.
EMAIL_PATTERN = r"(?i)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
