"""Row edits with outcomes, and partition-independent generators."""

from __future__ import annotations

import datetime as dt

from spark_dwh.operators import generate, mutate
from spark_dwh.sources.tables import append_rows, reshape_table
from tests.compare import rows_of_spark


def test_insert_update_delete_outcomes(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    rows = spark.createDataFrame([("c", 2), ("d", 1)], "v string, seq int")
    nxt, stored = mutate.insert_records(table, rows.select("v", "seq"), "id", ["seq"])
    assert sorted(tuple(r) for r in stored.collect()) == [(3, "d"), (4, "c")]
    edits = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (9, "z", 3)], "id long, v string, seq int")
    nxt2, out = mutate.update_records(nxt.drop("seq") if "seq" in nxt.columns else nxt, edits, "id", "seq")
    assert sorted(tuple(r) for r in nxt2.collect()) == [(1, "y"), (2, "b"), (3, "d"), (4, "c")]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, "updated"), (1, 2, "updated"), (9, 3, "not_found")]
    nxt3, gone = mutate.delete_records(nxt2, spark.createDataFrame([(2,), (7,)], "id long"), "id")
    assert sorted(r["id"] for r in nxt3.collect()) == [1, 3, 4]
    assert sorted(tuple(r) for r in gone.collect()) == [(2, "deleted"), (7, "not_found")]


def test_generators_ignore_partitioning(spark):
    a = generate.generate_orders(spark, 500, 20, 10, dt.date(2025, 1, 1))
    b = generate.generate_orders(spark, 500, 20, 10, dt.date(2025, 1, 1)).repartition(7)
    assert rows_of_spark(a) == rows_of_spark(b)
    assert a.filter("client_id < 1 or client_id > 20 or quantity < 1 or quantity > 10").count() == 0
    w = generate.generate_entities(spark, "warehouses", 50)
    assert w.filter("capacity < 1000 or capacity > 10000").count() == 0
    assert generate.generate_entities(spark, "clients", 5).count() == 5


def test_append_and_reshape(spark):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    out = append_rows(df, ["id", "v", "source"], {"source": "stage"})
    assert [tuple(r) for r in out.collect()] == [(1, "a", "stage")]
    assert reshape_table(out, "truncate").count() == 0
    assert reshape_table(out, "drop_columns", ["v"]).columns == ["id", "source"]
