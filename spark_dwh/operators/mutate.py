"""Batches of row edits applied to a table: inserts with assigned ids, updates and deletes by id.

Parquet tables cannot be updated in place, so each operator returns the next table
state (to be written to a new location) together with one outcome row per edit, the
set-based stand-in for a per-request ``RETURNING`` clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.operators.keys import assign_keys, next_key


def insert_records(table: DataFrame, rows: DataFrame, key: str, order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Insert every row (no de-duplication) with ids continuing after the table's largest.

    Returns (next table, inserted rows with their ids).
    """
    start = next_key(table, key)
    stored = assign_keys(rows, key, order_by=order_by, start=start).select(*table.columns)
    return table.unionByName(stored), stored


def update_records(table: DataFrame, edits: DataFrame, key: str, seq: str) -> tuple[DataFrame, DataFrame]:
    """Replace all non-key columns by id; the last edit (by ``seq``) of a key wins.

    Returns (next table, outcomes ``key, seq, outcome`` with 'updated' or 'not_found').
    """
    cols = [c for c in table.columns if c != key]
    last = Window.partitionBy(key).orderBy(F.desc(seq))
    latest = edits.withColumn("_r", F.row_number().over(last)).filter("_r = 1").drop("_r")
    found = edits.join(table.select(key), key, "left_semi").select(key, seq, F.lit("updated").alias("outcome"))
    missing = edits.join(table.select(key), key, "left_anti").select(key, seq, F.lit("not_found").alias("outcome"))
    repl = latest.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_hit"))
    nxt = table.join(repl, key, "left").select(
        key, *[F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
    return nxt.select(*table.columns), found.unionByName(missing)


def delete_records(table: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Delete by id. Returns (next table, outcomes ``key, outcome`` with 'deleted' or 'not_found')."""
    wanted = ids.select(key).distinct()
    deleted = wanted.join(table.select(key), key, "left_semi").withColumn("outcome", F.lit("deleted"))
    missing = wanted.join(table.select(key), key, "left_anti").withColumn("outcome", F.lit("not_found"))
    return table.join(wanted, key, "left_anti"), deleted.unionByName(missing)
