"""Retail vault and star: incremental loads equal one-pass loads, and the tricky rules hold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_dwh.operators import cleanse, vault
from spark_dwh.operators.incremental import ConflictingRowsError, scd2_merge
from spark_dwh.operators.keys import assign_keys, rows_before
from spark_dwh.plans.retail import RetailModel, extract_dates, read_stage
from tests.compare import rows_of_spark


def test_product_warehouse_link_matches_extract_loop(spark, data_dir):
    stage = read_stage(spark, f"{data_dir}/sf0.01")
    model = RetailModel(stage)
    got = {(r["product_id"], r["warehouse_id"]): r["load_date"] for r in model.link_product_warehouse.collect()}
    hub = {r["business_key"]: r["load_date"] for r in model.hub_products.collect()}
    raw = [(r["product_id"], r["extract_date"]) for r in stage["shop_products"].collect() if r["product_id"] is not None]
    wh = {r["warehouse_id"]: r["capacity"] for r in stage["shop_warehouses"].collect() if r["warehouse_id"] is not None}
    want = {}
    for (e,) in sorted(tuple(r) for r in extract_dates(stage).collect()):
        ids = sorted({p for p, d in raw if d <= e})
        ets = dt.datetime.combine(e, dt.time())
        for rank, p in enumerate(ids, start=1):
            if p not in hub or hub[p] > ets:
                continue
            for w, cap in wh.items():
                if cap is not None and rank <= cap and (p, w) not in want:
                    want[(p, w)] = ets
    assert got == want


def test_satellite_versions_match_extract_loop(spark, data_dir):
    stage = read_stage(spark, f"{data_dir}/sf0.01")
    sat = RetailModel(stage).sat_clients
    clean = sorted((tuple(r) for r in cleanse.clean_clients(stage["shop_clients"])
                    .filter(F.col("client_id").isNotNull())
                    .select("client_id", "load_ts", "name", "email", "phone", "region").distinct().collect()),
                   key=lambda r: (r[0], r[1]))
    want, open_v = set(), {}
    for cid, ts, *attrs in clean:
        if cid not in open_v or open_v[cid][1] != tuple(attrs):
            open_v[cid] = (ts, tuple(attrs))
            want.add((cid, ts))
    assert {(r["client_id"], r["start_date"]) for r in sat.collect()} == want
    opens = sat.filter(F.to_date("end_date") == F.lit(dt.date(9999, 12, 31)))
    assert opens.count() == opens.select("client_id").distinct().count() == len(open_v)


def test_conflicting_rows_in_one_extract_fail(spark):
    rows = [(1, dt.datetime(2025, 1, 1), "a"), (1, dt.datetime(2025, 1, 1), "b"), (2, dt.datetime(2025, 1, 1), "c"),
            (2, dt.datetime(2025, 1, 1), "c")]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v string")
    with pytest.raises(ConflictingRowsError, match="1"):
        scd2_merge(None, df, ["k"], ["v"], "ts", vault.OPEN_END, check="test")


def test_scd2_reload_changes_nothing_and_null_equals_null(spark):
    rows = [(1, dt.datetime(2025, 1, d), v) for d, v in [(1, "A"), (2, "B"), (3, "B"), (4, "A")]]
    rows += [(2, dt.datetime(2025, 1, 1), None), (2, dt.datetime(2025, 1, 2), None), (2, dt.datetime(2025, 1, 3), "x")]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v string")
    first = scd2_merge(None, df, ["k"], ["v"], "ts", vault.OPEN_END)
    again = scd2_merge(first, df, ["k"], ["v"], "ts", vault.OPEN_END)
    assert rows_of_spark(first) == rows_of_spark(again)
    got = sorted(((r["k"], r["v"] or "", r["start_date"].day) for r in first.collect()))
    assert got == [(1, "A", 1), (1, "A", 4), (1, "B", 2), (2, "", 1), (2, "x", 3)]


def test_keys_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    a = assign_keys(df.repartition(7), "k", order_by=["v"], start=10)
    b = assign_keys(df.repartition(3), "k", order_by=["v"], start=10)
    ra, rb = rows_of_spark(a), rows_of_spark(b)
    assert ra == rb
    assert sorted(r[1] for r in ra) == list(range(10, 5010))
    assert all(k - 10 == v for v, k in ra)


def test_files_count_in_the_order_of_their_partitions(spark):
    # Made-up file names, as a job with more than 99,999 partitions would write them.
    names = [f"part-{n:05d}-ab-c{part:03d}.snappy.parquet" for n, part in [(0, 0), (7, 0), (7, 1), (99999, 0), (100000, 0), (1000000, 0)]]
    files = spark.createDataFrame([(name, i + 1) for i, name in enumerate(names)], "_kf string, _kn long")
    found = dict(map(tuple, rows_before(files.orderBy("_kn", ascending=False)).collect()))
    assert [found[name] for name in names] == [0, 1, 3, 6, 10, 15]


def test_edge_cleansing_rules(spark):
    # Made-up staging rows exercising the cleansing branches.
    clients = spark.createDataFrame([(1, "anne-marie o'NEIL", "A@B.COM", "+7 (900) 111-22-33", None,
                                      dt.date(2025, 1, 1))],
                                    "client_id long, name string, email string, phone string, region string, "
                                    "extract_date date")
    r = cleanse.clean_clients(clients).first()
    assert (r["name"], r["email"], r["phone"], r["region"]) == ("Anne-Marie O'Neil", "a@b.com", "89001112233",
                                                                "Unknown")
    products = spark.createDataFrame([(1, "x", "  ", 1.0), (2, "x", None, 1.0), (3, "x", "  BOOKS ", 0.0),
                                      (4, "x", "a", -1.0), (5, "x", "a", None)],
                                     "product_id long, name string, category string, price double")
    products = products.withColumn("price", F.col("price").cast("decimal(10,2)")).withColumn(
        "extract_date", F.lit(dt.date(2025, 1, 1)))
    got = sorted((r["product_id"], r["category"]) for r in cleanse.clean_products(products).collect())
    assert got == [(1, "Unknown"), (3, "books")]


@pytest.mark.parametrize("broadcast_limit", [100_000, 0])
def test_product_warehouse_link_when_capacity_is_below_product_count(spark, monkeypatch, broadcast_limit):
    # Small made-up extracts: more new products per extract than the largest capacity, lower ids
    # arriving later (pushing earlier products out), a product outside its hub and a warehouse
    # with no capacity.
    days = [dt.date(2025, 1, d) for d in (1, 8, 15)]
    delivered = [(p, days[0]) for p in (10, 11, 12, 13, 14)] + [(p, days[1]) for p in (3, 4, 20, 21)] \
        + [(p, days[2]) for p in (1, 2, 11)] + [(None, days[2])]
    warehouses = [(1, 2), (2, 3), (3, 0), (4, 1)]
    raw_p = spark.createDataFrame(delivered, "product_id long, extract_date date")
    raw_w = spark.createDataFrame(warehouses, "warehouse_id long, capacity int")
    ts = {d: dt.datetime.combine(d, dt.time()) for d in days}
    first = {}
    for p, d in delivered:
        if p is not None:
            first[p] = min(first.get(p, d), d)
    hub_rows = [(p, ts[d]) for p, d in first.items() if p != 2]
    hub_p = spark.createDataFrame(hub_rows, "business_key long, load_date timestamp_ntz")
    hub_w = spark.createDataFrame([(w, ts[days[0]]) for w, c in warehouses if c > 0],
                                  "business_key long, load_date timestamp_ntz")
    extracts = spark.createDataFrame([(d,) for d in days], "extract_date date")
    monkeypatch.setattr(vault, "BROADCAST_WAREHOUSES", broadcast_limit)
    got = {(r["product_id"], r["warehouse_id"]): r["load_date"]
           for r in vault.load_product_warehouse(None, raw_p, raw_w, hub_p, hub_w, extracts).collect()}
    hub = dict(hub_rows)
    want = {}
    for e in days:
        ids = sorted(p for p, d in first.items() if d <= e)
        for rank, p in enumerate(ids, start=1):
            if p not in hub or hub[p] > ts[e]:
                continue
            for w, cap in warehouses:
                if rank <= cap and (p, w) not in want:
                    want[(p, w)] = ts[e]
    assert got == want and want


def test_warehouse_capacity_rank_orders_nulls_like_the_listing(spark):
    rows = [(5, 10), (2, None), (None, 10), (7, 30), (1, 10), (None, None)]
    df = spark.createDataFrame(rows, "warehouse_id long, capacity int")
    got = sorted((r["capacity_rank"], r["warehouse_id"], r["capacity"]) for r in vault.rank_warehouses(df).collect())
    assert got == [(1, 2, None), (2, None, None), (3, 7, 30), (4, 1, 10), (5, 5, 10), (6, None, 10)]


def test_ordered_client_listing_keeps_every_row_in_key_order(spark, data_dir):
    from spark_dwh.plans import retail_queries
    root = f"{data_dir}/odd"
    got = sorted((tuple(r) for r in retail_queries.ordered_client_listing(spark, root).collect()), key=lambda r: r[0])
    staged = [tuple(r) for r in read_stage(spark, root)["shop_clients"].collect()]
    assert [r[0] for r in got] == list(range(1, len(staged) + 1))
    assert sorted(map(repr, (r[1:] for r in got))) == sorted(map(repr, staged))
    blocks = [(r[1] is None, r[1] or 0, r[-1]) for r in got]
    assert blocks == sorted(blocks)
