"""Finding chosen rows of a large table without moving the table.

The keys of the chosen rows are marked in a bitmap small enough to send to every task.  Rows
on no marked bit were not chosen.  Of the keys that were not chosen, those that fall on a
marked bit anyway are listed too; they are so few that the list can be sent along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_dwh.llm.tables import stored

MOST_BITS = 1 << 27  # of a bitmap, 16 MB
BITS_PER_KEY = 64


def likely(rows: DataFrame, key: str, name: str, chosen: DataFrame) -> DataFrame:
    """``rows`` with the boolean ``name``: true if ``key`` is among ``chosen`` (one column), and for few others."""
    bits = min(MOST_BITS, max(1, chosen.count()) * BITS_PER_KEY)
    spot, place = F.pmod(F.xxhash64(key), F.lit(bits)), F.bitmap_bit_position(F.pmod(F.xxhash64(key), F.lit(bits)))
    taken = F.pmod(F.xxhash64(chosen.columns[0]), F.lit(bits))
    marks = chosen.groupBy(F.bitmap_bucket_number(taken).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(taken)).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(spot)).join(F.broadcast(marks), "_bucket", "left")
            .withColumn(name, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_marks"))


def flagged(rows: DataFrame, key: str, name: str, chosen: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` with the boolean ``name``: true if ``key`` is in ``chosen``, false if it is in ``others``.

    ``key`` is a long that is never null.  ``chosen`` and ``others`` have it as their only column;
    together they hold every key of ``rows``.  A key in both counts as one of ``others``.
    """
    chosen, others = chosen.toDF("_other"), others.toDF("_other")
    mistaken = stored(likely(others, "_other", "_likely", chosen).where("_likely").select("_other").distinct(), "mistaken")
    return (likely(rows, key, name, chosen).join(mistaken, F.col(key) == F.col("_other"), "left")
            .withColumn(name, F.col(name) & F.col("_other").isNull()).drop("_other"))
