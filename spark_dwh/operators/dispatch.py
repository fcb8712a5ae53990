"""Giving open care requests to nurses, each day's visits spread evenly over a region's nurses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.operators.keys import assign_keys
from spark_dwh.session import cut_lineage


def assign_nurses(clients: DataFrame, nurses: DataFrame, requests: DataFrame) -> DataFrame:
    """A nurse of the client's region for every pending request without one; null if the region has none.

    One by one, a day's requests would each go to the nurse with the fewest visits that day, the
    lowest id among equals.  So visits fill the free places in order of (visits before it,
    nurse_id), and the places taken are known at once: as if water were poured over the nurses'
    visits, all below its level are raised to it, and what is left goes to the lowest ids.
    Places and requests of a region and day are equally many; both are numbered by a parallel
    sort and meet by number, so no task holds a whole region.
    """
    nurses = nurses.where("nurse_id <> 0 and region_id is not null").select("nurse_id", "region_id")
    waiting = (requests.where("nurse_id = 0 and status = 'Pending'").select("request_id", "client_id", "service_date")
               .join(clients.select("client_id", "region_id"), "client_id", "left"))
    waiting = cut_lineage(waiting)
    days = waiting.groupBy("region_id", "service_date").agg(F.count("*").alias("wanted"))
    visits = requests.groupBy("nurse_id", "service_date").agg(F.count("*").alias("visits"))
    teams = (nurses.join(days, "region_id").join(visits, ["nurse_id", "service_date"], "left")
             .select("region_id", "service_date", "nurse_id", "wanted", F.coalesce("visits", F.lit(0)).alias("visits")))

    day = ["region_id", "service_date"]
    up_to = Window.partitionBy(*day).orderBy("visits", "nurse_id")
    teams = teams.withColumn("n", F.row_number().over(up_to)).withColumn("below", F.sum("visits").over(up_to))
    # Nurses whose visits the requests can level out, and the level that they reach together.
    reached = cut_lineage(teams.where(F.col("visits") * F.col("n") - F.col("below") <= F.col("wanted")))
    level = reached.groupBy(*day).agg(F.floor((F.first("wanted") + F.sum("visits")) / F.count("*")).alias("level"),
                                      ((F.first("wanted") + F.sum("visits")) % F.count("*")).alias("rest"))
    by_id = Window.partitionBy(*day).orderBy("nurse_id")
    more = F.when(F.row_number().over(by_id) <= F.col("rest"), 1).otherwise(0)
    taken = reached.join(level, day).withColumn("until", F.col("level") + more - 1).where("until >= visits")
    places = taken.select(*day, "nurse_id", F.explode(F.sequence("visits", "until")).alias("before"))

    numbered = assign_keys(places, "number", [*day, "before", "nurse_id"]).select("number", "nurse_id")
    served = assign_keys(waiting.join(teams.select(*day).distinct(), day, "left_semi"), "number", [*day, "request_id"])
    found = served.join(numbered, "number").select("request_id", "nurse_id")
    return waiting.join(found, "request_id", "left").select("request_id", "client_id", "region_id", "service_date", "nurse_id")
