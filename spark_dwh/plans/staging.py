"""Staging exports: each retail staging table written as a CSV folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_dwh.session import scratch_path
from spark_dwh.sources.csv import as_text_columns, read_stage_csv, write_csv
from spark_dwh.sources.tables import read_table

CSV_TABLES = ["shop_clients", "shop_products", "shop_orders", "shop_warehouses"]


def export_and_read_back(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write every table as CSV with a header, read each back with its own schema, tag and stack them."""
    parts = []
    for name, df in tables.items():
        write_csv(df, f"{out}/{name}")
        parts.append(as_text_columns(read_stage_csv(spark, f"{out}/{name}", df.schema), name))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def staging_csv_export(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: read_table(spark, root, n) for n in CSV_TABLES}
    return export_and_read_back(spark, tables, scratch_path(spark, "csv_export"))
