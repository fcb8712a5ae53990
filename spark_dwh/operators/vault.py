"""Data Vault loads: hubs, satellites and links, incremental over weekly extracts.

Every loader takes the current target (``None`` before the first load) and the
cleansed rows of one or more new extracts, and returns the next state of the target.
Loading all extracts at once gives the same table as loading them one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.operators.incremental import assert_no_conflicts, insert_if_absent, scd2_merge
from spark_dwh.operators.keys import assign_keys
from spark_dwh.operators.skew import lookup_join

# Satellite versions that are still current end at this instant.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)
RECORD_SOURCE = "stage"


def load_hub(hub: DataFrame | None, clean: DataFrame, key: str) -> DataFrame:
    """Each non-NULL business key once, stamped with the load that first brought it."""
    rows = (clean.filter(F.col(key).isNotNull())
            .select(F.col(key).alias("business_key"), F.col("load_ts").alias("load_date"),
                    F.lit(RECORD_SOURCE).alias("record_source")))
    return insert_if_absent(hub, rows, ["business_key"], order_by=["load_date"])


def load_satellite(sat: DataFrame | None, clean: DataFrame, key: str, attrs: list[str], what: str) -> DataFrame:
    """Versioned attributes per key: a change between extracts opens a new version.

    Two different rows for one key in one extract raise; identical rows collapse.
    """
    snaps = clean.filter(F.col(key).isNotNull()).select(key, "load_ts", *attrs)
    return scd2_merge(sat, snaps, [key], attrs, ts="load_ts", open_end=OPEN_END,
                      new_cols={"load_date": F.col("load_ts"), "record_source": F.lit(RECORD_SOURCE)},
                      check=what)


def link_pairs(clean_orders: DataFrame, other: str, pending: DataFrame | None = None) -> DataFrame:
    """Distinct (order, other key) pairs of new cleansed orders, with their first load time,
    merged with the pairs still waiting for their hub key from earlier loads."""
    pairs = clean_orders.filter(F.col(other).isNotNull()).select("order_id", other, F.col("load_ts").alias("first_ts"))
    if pending is not None:
        pairs = pairs.unionByName(pending.select("order_id", other, "first_ts"))
    return pairs.groupBy("order_id", other).agg(F.min("first_ts").alias("first_ts"))


def load_link(link: DataFrame | None, pairs: DataFrame, other: str, hub_other: DataFrame,
              hot: list | None = None) -> DataFrame:
    """(order, other key) pairs whose other key is in its hub.

    The load date is the first extract carrying the pair, or the extract that brought
    the other key into its hub if that is later.  Pairs whose key is not in the hub yet
    stay pending (see ``pending_pairs``) and are added once it arrives.  Every cleansed
    order id is in the order hub by construction, so that hub needs no join.  ``hot``
    names other keys with a large share of the pairs, whose rows are spread over all tasks.
    """
    hub = hub_other.select(F.col("business_key").alias(other), F.col("load_date").alias("hub_ts"))
    rows = (lookup_join(pairs, hub, other, hot or [])
            .select("order_id", other, F.greatest("first_ts", "hub_ts").alias("load_date"),
                    F.lit(RECORD_SOURCE).alias("record_source")))
    return _add_new(link, rows, ["order_id", other])


def _add_new(link: DataFrame | None, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``link`` with those of ``rows``, one per key, that it lacks."""
    if link is None:
        return rows
    return link.unionByName(rows.join(link.select(*keys), keys, "left_anti").select(*link.columns))


def pending_pairs(pairs: DataFrame, other: str, hub_other: DataFrame) -> DataFrame:
    """Pairs whose other key is not (yet) in its hub: the next load reconsiders only these."""
    return pairs.join(hub_other.select(F.col("business_key").alias(other)), other, "left_anti")


def rank_warehouses(warehouses: DataFrame) -> DataFrame:
    """Number warehouses by capacity, largest first (NULL capacity first), then id (NULL last).

    Ranks are dense keys from a parallel sort, so no single task holds the whole list.
    """
    order = [F.desc_nulls_first("capacity"), F.asc_nulls_last("warehouse_id")]
    return assign_keys(warehouses.select("warehouse_id", "capacity"), "capacity_rank", order) \
        .select("warehouse_id", "capacity", F.col("capacity_rank").cast("int"))


# Largest warehouse count joined to ranked products by broadcast; above it, rank slots are
# expanded and joined on the rank.
BROADCAST_WAREHOUSES = 100_000


def load_product_warehouse(link: DataFrame | None, raw_products: DataFrame, raw_warehouses: DataFrame,
                           hub_products: DataFrame, hub_warehouses: DataFrame, extracts: DataFrame) -> DataFrame:
    """Give every warehouse the ``capacity`` lowest product ids seen by each extract.

    At extract E the distinct product ids staged up to E are ranked ascending; a
    warehouse holds ranks 1..capacity, kept where the product is in its hub by E.
    Warehouses are staged with the first extract, so a known one is known at every extract.

    A product's rank only rises as more products arrive, so what counts is its rank at the
    first extract that finds it in its hub: one row per product meets the warehouses.  Only
    the lowest ``max(capacity)`` ids of an extract can ever qualify, so each extract keeps a
    bounded top list.  ``extracts`` holds one ``extract_date`` per extract.
    """
    wh = raw_warehouses.filter(F.col("warehouse_id").isNotNull()).select("warehouse_id", "capacity").distinct()
    assert_no_conflicts(wh, ["warehouse_id"], ["capacity"], "shop_warehouses capacity")
    max_cap, n_wh = wh.agg(F.max("capacity"), F.count(F.lit(1))).first()
    max_cap = max(max_cap or 0, 0)
    first_seen = (raw_products.filter(F.col("product_id").isNotNull())
                  .groupBy("product_id").agg(F.min("extract_date").alias("first_extract")))
    # A product among the lowest max_cap ids at any extract is among them in its own first
    # extract, so each first extract keeps at most max_cap products before the expansion.
    first_seen = (first_seen.withColumn("r0", F.row_number().over(
                      Window.partitionBy("first_extract").orderBy("product_id")))
                  .filter(F.col("r0") <= max_cap).drop("r0"))
    ext = F.broadcast(extracts.select(F.col("extract_date").alias("e")).distinct())
    ranked = (first_seen.join(ext, F.col("e") >= F.col("first_extract"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("e").orderBy("product_id")))
              .filter(F.col("rank") <= max_cap))
    hubp = hub_products.select(F.col("business_key").alias("product_id"), F.col("load_date").alias("hub_p"))
    entered = (ranked.join(hubp, "product_id").filter(F.col("hub_p") <= F.col("e").cast("timestamp_ntz"))
               .groupBy("product_id").agg(F.min(F.struct("e", "rank")).alias("entry"))
               .select("product_id", F.col("entry.e").cast("timestamp_ntz").alias("load_date"), F.col("entry.rank").alias("rank")))
    known = (wh.filter(F.col("capacity") > 0)
             .join(hub_warehouses.select(F.col("business_key").alias("warehouse_id")), "warehouse_id"))
    if n_wh <= BROADCAST_WAREHOUSES:
        held = entered.join(F.broadcast(known), F.col("rank") <= F.col("capacity"))
    else:
        # Each warehouse asks for the ranks it holds, so the work is the size of the holdings.
        slots = known.select("warehouse_id", F.explode(F.sequence(F.lit(1), F.col("capacity").cast("int"))).alias("rank"))
        held = entered.join(slots, "rank")
    rows = held.select("product_id", "warehouse_id", "load_date", F.lit(RECORD_SOURCE).alias("record_source"))
    return _add_new(link, rows, ["product_id", "warehouse_id"])
