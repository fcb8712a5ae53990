"""spark_dwh: analytical warehouse jobs expressed as Spark DataFrame plans.

The package is organised by layer:

* ``sources``   readers and writers (Parquet tables, CSV extracts, markdown folders, JDBC).
* ``functions`` Column-expression helpers (title case, Python-style strip, URL quoting, vectors).
* ``operators`` reusable DataFrame operators (cleansing, Data Vault loads, SCD2, keys, marts, ...).
* ``plans``     whole jobs that compose operators and write their target tables.
* ``streaming`` Structured Streaming versions of the jobs that consume arriving data.
"""

__all__ = ["session"]
