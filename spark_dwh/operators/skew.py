"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of all rows, so there are at most 100 of them.
HOT_SHARE = 0.01


def hot_keys(rows: DataFrame, key: str) -> list:
    """Keys that hold more than HOT_SHARE of the rows; null is never one, since it joins nothing."""
    counts = rows.groupBy(key).count()
    total = F.lit(rows.count() * HOT_SHARE)
    return [r[0] for r in counts.where((F.col("count") > total) & F.col(key).isNotNull()).collect()]


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, hot: list) -> DataFrame:
    """Inner join to a table with one row per key, with the rows of ``hot`` keys dealt over all tasks.

    The lookup's few hot rows are repeated once per shuffle partition; each row of ``rows``
    meets one of the copies, chosen by its hash.  ``hot`` only moves work: any list, also an
    outdated one, gives the same result.
    """
    if not hot:
        return rows.join(lookup, key)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(hot)
    dealt = rows.withColumn("_part", F.when(is_hot, F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).otherwise(0).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(lookup.withColumn("_part", F.explode(copies)), [key, "_part"]).drop("_part")
