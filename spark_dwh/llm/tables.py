"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spark_dwh.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The rows survive lost executors, are computed once, and their size is known to the
    optimizer, which then broadcasts them only if they are small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
