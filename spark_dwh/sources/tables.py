"""Parquet table access: one folder holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(df: DataFrame, target_columns: list[str], defaults: dict | None = None) -> DataFrame:
    """``INSERT ... SELECT`` with a column list: align ``df`` to the target's columns.

    Columns missing from ``df`` take their default (a Column or literal) or NULL, typed by
    the caller's default; write the result with ``mode("append")``.
    """
    from pyspark.sql import Column
    from pyspark.sql import functions as F
    defaults = defaults or {}
    cols = []
    for c in target_columns:
        if c in df.columns:
            cols.append(F.col(c))
        else:
            d = defaults.get(c)
            cols.append((d if isinstance(d, Column) else F.lit(d)).alias(c))
    return df.select(*cols)


def create_table_as(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Name a query result: written to ``path`` and read back, or kept as a temporary view."""
    if path:
        df.write.mode("overwrite").parquet(path)
        df = df.sparkSession.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def reshape_table(df: DataFrame, action: str, columns: list[str] | None = None) -> DataFrame:
    """The next state of a table before a reload: emptied, or with columns dropped.

    Parquet tables have no ``TRUNCATE`` or ``DROP COLUMN``; write the result to a new path.
    """
    if action == "truncate":
        return df.limit(0)
    if action == "drop_columns":
        return df.drop(*(columns or []))
    raise ValueError(action)
