"""Daily snapshot marts over the insert-only request fact.

For every report day D a known member (one with a dimension version started by D)
gets one row summarising its facts loaded by D with ``service_date <= D``.  The facts
counted for D only grow with D, so the mart is a running aggregate: facts are first
summarised per (member, effective day), accumulated per member in day order, and each
accumulated state is repeated for the days until the next change.  The only per-member
window runs over at most one row per day, whatever the member's number of requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MART_COLUMNS = ["report_date", "total_requests", "avg_service_cost", "max_service_cost", "min_service_cost",
                "total_revenue"]


def snapshot_mart(fact: DataFrame, dim: DataFrame, member: str, first_day: dt.date, last_day: dt.date,
                  from_day: dt.date | None = None) -> DataFrame:
    """One row per (member, report_date) for report days in [from_day or first_day, last_day]."""
    known = dim.groupBy(member).agg(F.min("start_date").alias("known_from"))
    eff = F.greatest(F.col("loaded_on"), F.col("service_date"))
    daily = (fact.filter(F.col(member).isNotNull()).withColumn("eff", eff)
             .filter(F.col("eff") <= F.lit(last_day))
             .join(known, member, "left_semi")
             .groupBy(member, "eff")
             .agg(F.count(F.lit(1)).alias("n"), F.count("service_cost").alias("n_cost"),
                  F.sum("service_cost").alias("s"), F.min("service_cost").alias("lo"),
                  F.max("service_cost").alias("hi")))
    w = Window.partitionBy(member).orderBy("eff")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = daily.select(member, "eff",
                       F.sum("n").over(run).alias("total_requests"),
                       F.sum("n_cost").over(run).alias("n_cost"),
                       F.sum("s").over(run).alias("total_revenue"),
                       F.min("lo").over(run).alias("min_service_cost"),
                       F.max("hi").over(run).alias("max_service_cost"),
                       F.lead("eff").over(w).alias("next_eff"))
    acc = acc.join(known, member)
    start = F.greatest(F.col("eff"), F.col("known_from"), F.lit(from_day or first_day))
    end = F.least(F.coalesce(F.date_sub("next_eff", 1), F.lit(last_day)), F.lit(last_day))
    spans = acc.withColumn("_from", start).withColumn("_to", end).filter(F.col("_from") <= F.col("_to"))
    # The figures are worked out once per span, not again for each of its days.
    totals = spans.select(
        member, F.sequence("_from", "_to", F.expr("interval 1 day")).alias("_days"),
        F.col("total_requests").cast("bigint").alias("total_requests"),
        F.when(F.col("n_cost") > 0, F.col("total_revenue").cast("double") / F.col("n_cost")).alias("avg_service_cost"),
        F.col("max_service_cost").cast("decimal(10,2)").alias("max_service_cost"),
        F.col("min_service_cost").cast("decimal(10,2)").alias("min_service_cost"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
    )
    return totals.select(member, F.explode("_days").alias("report_date"), *MART_COLUMNS[1:])
