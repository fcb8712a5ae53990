"""Dense surrogate keys without a single-task global window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id`` leaves
gaps.  ``assign_keys`` sorts (range-partitioned, in parallel), writes the sorted rows
once as a Parquet table under the checkpoint root, and numbers them from the files:
files are named in partition order and each row knows its index within its file, so
key = start + (rows in earlier files) + row index.  The per-file count table has one
row per file, which is what makes its broadcast safe at any data size, and numbering
from written files cannot change if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.session import scratch_path


def assign_keys(df: DataFrame, key: str, order_by: list | None = None, start: int | Column = 1) -> DataFrame:
    """Add ``key`` = start, start+1, ... in ``order_by`` order (any fixed order if None)."""
    spark = df.sparkSession
    src = df.orderBy(*order_by) if order_by else df
    path = scratch_path(spark, "keys")
    src.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    cols = rows.columns
    rows = rows.select(*cols, F.col("_metadata.file_name").alias("_kf"), F.col("_metadata.row_index").alias("_ki"))
    stats = rows.groupBy("_kf").agg(F.count(F.lit(1)).alias("_kn"))
    stats = rows_before(stats)
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    out = rows.join(F.broadcast(stats), "_kf")
    out = out.withColumn(key, (start_col + F.col("_koff") + F.col("_ki")).cast("bigint"))
    return out.select(*cols, key)


def rows_before(files: DataFrame) -> DataFrame:
    """``_koff``: rows in earlier files, by the number of the partition that wrote them.

    Names pad that number to five digits only, so as text they would be out of order beyond 99,999.
    """
    partition = F.regexp_extract("_kf", r"^part-([0-9]+)", 1).cast("long")
    before = Window.orderBy(partition, "_kf").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("_kf", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))


def next_key(target: DataFrame | None, key: str) -> int:
    """First free key after the largest in ``target`` (1 for an empty or missing table)."""
    if target is None:
        return 1
    row = target.agg(F.max(key).alias("m")).first()
    return 1 if row is None or row["m"] is None else int(row["m"]) + 1


def extend_keys(target: DataFrame | None, members: DataFrame, natural: list[str], key: str,
                order_by: list) -> DataFrame:
    """Keys for members new to ``target``; known members keep theirs.

    Returns (key, natural...) for every member of ``target`` and ``members``.
    """
    if target is None:
        return assign_keys(members.select(*natural, *[c for c in _order_cols(order_by) if c not in natural]),
                           key, order_by).select(key, *natural)
    known = target.select(key, *natural)
    new = members.join(known.select(*natural), natural, "left_anti")
    start = next_key(target, key)
    new_keys = assign_keys(new, key, order_by, start=start).select(key, *natural)
    return known.unionByName(new_keys)


def _order_cols(order_by: list) -> list[str]:
    return [c for c in order_by if isinstance(c, str)]
