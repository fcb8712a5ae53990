"""Mixing sources to target weights by entropy balancing.

Document rates stay as close as possible to their prior, in relative entropy weighted by words,
while each source's words meet its target.  The dual of that problem is convex: a document's
rate is ``prior * exp(tilt of its source)``, never above the bound.  Each Newton step sums the
tilted words and their slope over all documents, per source, and moves every source's tilt.
Rates then become whole copies: documents are ordered by source and size and numbered, and a
document gets a copy whenever the running total of rates passes a whole number.  Neighbours in
that order have similar sizes, so a source misses its target by about one document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.llm.marks import flagged
from spark_dwh.llm.tables import stored
from spark_dwh.operators.keys import assign_keys

MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: list[float], percent: int) -> DataFrame:
    """source, source_size, target: ``percent`` of all words shared by weight.

    Weights repeat over the sources by code point, null last.  No target exceeds MOST_COPIES
    times its source; what is above goes to the others by weight.  With the sources ordered by
    the level at which they fill up, the common level follows from running sums.  The windows
    run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.select("*", (F.col("source_size") * MOST_COPIES).cast("double").alias("most"),
                             F.get(every, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"))
    full = F.col("most") / F.col("weight")
    before = Window.orderBy(full, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    room = F.sum("source_size").over(everything) * percent / 100 - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sources.withColumn("full", full).withColumn("level", room / open_weight)
    level = level.withColumn("level", F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything))
    return level.select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most"))
                        .alias("target"))


def tilted(prior: Column, tilt: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), prior * F.exp(tilt))


def balance(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-9, steps: int = 50) -> DataFrame:
    """``targets`` with ``tilt``, so that words times rates sum to each target."""
    words = stored(sizes.groupBy("source", "prior").agg(F.sum("size").alias("size")), "words")
    tilts = targets.withColumn("tilt", F.lit(0.0))
    for _ in range(steps):
        rate = tilted(F.col("prior"), F.col("tilt"))
        at = F.when(rate < MOST_COPIES, F.col("size") * rate).otherwise(0.0)
        sums = (words.join(tilts.select(F.col("source").alias("s"), "tilt"), F.col("source").eqNullSafe(F.col("s")))
                .groupBy(F.col("source").alias("s")).agg(F.sum(F.col("size") * rate).alias("total"), F.sum(at).alias("slope")))
        gap = F.log(F.col("target") / F.col("total"))
        step = F.when((F.col("slope") > 0) & (F.col("total") > 0) & (F.col("target") > 0),
                      gap * F.col("total") / F.col("slope")).otherwise(0.0)
        tilts = stored(tilts.join(sums, F.col("source").eqNullSafe(F.col("s"))).withColumn("step", step)
                       .withColumn("tilt", F.col("tilt") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), "step")))
                       .select(*targets.columns, "tilt", "step"), "tilts")
        if not tilts.where(F.abs("step") > tolerance).limit(1).count():
            break
        tilts = tilts.drop("step")
    return tilts.drop("step")


def _mixed(docs: DataFrame, weights: list[float], percent: int, prior: Column | None, *kept: Column) -> DataFrame:
    size = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    sizes = docs.select("doc_id", "source", F.when(F.col("text").isNull(), 0).otherwise(size).cast("long").alias("size"),
                        F.coalesce(prior if prior is not None else F.lit(1.0), F.lit(1.0)).cast("double").alias("prior"), *kept)
    numbered = assign_keys(sizes, "number", ["source", "prior", "size", "doc_id"])
    tilts = balance(numbered, source_targets(numbered, weights, percent)).withColumnRenamed("source", "s")
    rated = numbered.join(tilts, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "rate", tilted(F.col("prior"), F.when(F.col("target") > 0, F.col("tilt")).otherwise(float("-inf"))))
    copies = F.floor(F.col("number") * F.col("rate") + 0.5) - F.floor((F.col("number") - 1) * F.col("rate") + 0.5)
    return rated.withColumn("copies", F.least(copies, F.lit(MOST_COPIES)).cast("int"))


def mix(docs: DataFrame, weights: list[float], percent: int = 100, prior: Column | None = None) -> DataFrame:
    """``doc_id, source, size, source_size, target, rate, copies, taken`` for each row of ``docs``.

    ``percent`` is the size of the mix against all words.  ``prior`` is a document's rate before
    balancing, above 0 and 1 by default.  A null text has size 0, null sources form one source,
    equal rows may get different numbers of copies, and reruns agree.  A source without words
    takes none.  Other columns are ignored; an empty table gives an empty one.
    """
    return _mixed(docs, weights, percent, prior).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat(docs: DataFrame, weights: list[float], percent: int = 100, prior: Column | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows are told apart by a hash of all their columns, so different documents may share an id or
    have none.  Of equal rows, which the mix counts one by one, one is repeated for all.
    """
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    taken = stored(_mixed(docs, weights, percent, prior, row.alias("row"))
                   .groupBy("row").agg(F.sum("copies").cast("int").alias("copies"), F.count("*").alias("equal")), "copies")
    found, copies = docs.select(F.struct("*").alias("document"), row.alias("row")), F.lit(MOST_COPIES)
    for n in range(MOST_COPIES):
        alike = F.when(F.col("equal") == 1, F.col("copies")).otherwise(0) == n
        found = flagged(found, "row", f"taken_{n}", taken.where(alike).select("row"), taken.where(~alike).select("row"))
        copies = F.when(F.col(f"taken_{n}"), n).otherwise(copies)
    found = found.withColumn("copies", copies).where("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    repeated = taken.where("equal > 1 and copies > 0")
    if not repeated.isEmpty():
        found = found.union(docs.select(F.struct("*").alias("document"), row.alias("row")).join(repeated, "row").select(
            "document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).dropDuplicates())
    return found.select("document.*")
