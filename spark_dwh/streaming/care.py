"""Care call log as a stream: staging tables kept current, a few hash buckets at a time.

Every record belongs to one of ``BUCKETS`` buckets by the hash of its id, and so do its calls,
outcomes and staging row.  Calls may arrive out of order, so a micro-batch replays all calls of
the buckets it touches, in (received_at, call_id) order, and writes these buckets anew.  Others
are neither read nor copied.  A commit names the batch that last wrote each bucket: a stopped
batch leaves the earlier files in force, a committed one is skipped when it comes again, and
repeated deliveries are dropped by call id.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from spark_dwh.operators import care
from spark_dwh.plans.commits import commit, read_commits

ENTITIES = ["clients", "nurses", "requests"]
BUCKETS = 64


class CareStagingSink:
    """``foreachBatch`` handler maintaining calls, outcomes and the three staging tables."""

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = BUCKETS):
        """More ``buckets`` make small batches cheaper and whole reads dearer; keep the number that ``state_dir`` began with."""
        self.spark, self.root, self.buckets = spark, state_dir.rstrip("/"), buckets

    def _bucket(self) -> Column:
        """A record's bucket; calls without a record stand alone, so their own id deals them out."""
        own = F.when(F.col("record_id").isNull(), F.col("call_id"))
        return F.pmod(F.xxhash64("entity", "record_id", own), F.lit(self.buckets)).cast("int")

    def _written(self) -> dict[int, int]:
        """The batch that last wrote each bucket."""
        m = read_commits(self.spark, self.root)
        return {int(bucket): n for bucket, n in json.loads(m["version"]).items()} if m else {}

    def table(self, name: str) -> DataFrame | None:
        """``outcomes`` or a staging table as of the last commit."""
        written: dict[int, list[int]] = {}
        for bucket, n in self._written().items():
            written.setdefault(n, []).append(bucket)
        try:
            stored = self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
        if not written:
            return None
        current = reduce(Column.__or__, [(F.col("batch_id") == n) & F.col("bucket").isin(b) for n, b in written.items()])
        return stored.where(current).drop("batch_id", "bucket")

    def _store(self, rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.root}/{name}/batch_id={batch_id}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        m = read_commits(self.spark, self.root)
        if m is not None and batch_id <= m["n"]:
            return
        written = self._written()
        new = batch.withColumn("bucket", self._bucket())
        self._store(new, "calls", batch_id)
        calls = self.spark.read.schema(StructType([*new.schema.fields, StructField("batch_id", IntegerType())])).parquet(f"{self.root}/calls")
        touched = [r[0] for r in calls.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
        committed = F.col("batch_id") <= (m["n"] if m else -1)
        history = calls.where(F.col("bucket").isin(touched) & (committed | (F.col("batch_id") == batch_id)))
        replayed = care.replay(history.select(*batch.columns)).cache()
        self._store(care.outcomes(replayed).withColumn("bucket", self._bucket()), "outcomes", batch_id)
        states = care.daily_states(replayed)
        for entity in ENTITIES:
            key = care.KEY_OF[entity]
            rows = care.staging_as_of(states, entity).withColumns(
                {"entity": F.lit(entity), "record_id": F.col(key), "call_id": F.lit(None).cast("long")})
            rows = rows.withColumn("bucket", self._bucket()).select(key, *care.COLUMNS_OF[entity], "bucket")
            self._store(rows, f"staging_{entity}", batch_id)
        replayed.unpersist()
        commit(self.spark, self.root, batch_id, json.dumps(written | dict.fromkeys(touched, batch_id)), "")
