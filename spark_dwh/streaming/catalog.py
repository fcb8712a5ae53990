"""Book requests as a stream: books created and enriched as titles arrive, every request answered.

Book ids follow the order of first requests by (sent_at, message_id), and requests can
arrive late, so each micro-batch only settles requests older than the event-time
frontier (the latest ``sent_at`` seen minus ``lateness``); younger ones wait in a
pending table.  Settled requests go through the batch catalog job on top of the stored
books and adaptations.  A request that comes behind the frontier may belong before settled
ones, so all are then settled again from the request log, and the new answers replace the
old.  Rows of other chats (for example heartbeats) only move event time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_dwh.operators import catalog
from spark_dwh.plans.catalog import CatalogModel
from spark_dwh.plans.commits import commit, read_commits


class BookRequestSink:
    """``foreachBatch`` handler; a commit's version names its tables and the batch from which answers count."""

    def __init__(self, spark: SparkSession, pages: DataFrame, state_dir: str,
                 lateness: dt.timedelta = dt.timedelta(hours=3)):
        self.spark, self.pages, self.root, self.lateness = spark, pages, state_dir.rstrip("/"), lateness

    def _batches(self, name: str, first: int, last: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").filter(F.col("batch_id").between(first, last)).drop("batch_id")

    def answers(self) -> DataFrame:
        """Answers of committed batches, without those that were settled again."""
        m = read_commits(self.spark, self.root)
        return self._batches("answers", int(m["version"].split("-")[1]), m["n"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        m = read_commits(self.spark, self.root)
        if m is not None and batch_id <= m["n"]:
            return
        seen = dt.datetime.fromisoformat(m["through"]) if m and m["through"] else None
        newest = max((x for x in (seen, batch.agg(F.max("sent_at")).first()[0]) if x), default=None)
        requests = catalog.book_requests(batch)
        books = store = None
        first = 0
        if m is not None:
            version, since = m["version"].split("-")
            first = int(since)
            known = self._batches("requests", 0, m["n"])
            requests = requests.join(known.select("message_id"), "message_id", "left_anti")
        requests.write.mode("overwrite").parquet(f"{self.root}/requests/batch_id={batch_id}")
        requests = self._batches("requests", batch_id, batch_id)
        if m is not None:
            behind = requests.filter(F.col("sent_at") < F.lit(seen and seen - self.lateness))
            if behind.isEmpty():
                requests = requests.unionByName(self.spark.read.parquet(f"{self.root}/{version}/pending"))
                books, store = (self.spark.read.parquet(f"{self.root}/{version}/{name}") for name in ("books", "adaptations"))
            else:
                requests, first = requests.unionByName(known), batch_id
        settled = F.coalesce(F.col("sent_at") < F.lit(newest and newest - self.lateness), F.lit(False))
        version = f"v{batch_id + 1:06d}"
        out = f"{self.root}/{version}"
        model = CatalogModel(requests.filter(settled), self.pages, books, store)
        for name, table in (("books", model.books), ("adaptations", model.store)):
            table.write.mode("overwrite").parquet(f"{out}/{name}")
        model.books, model.store = (self.spark.read.parquet(f"{out}/{name}") for name in ("books", "adaptations"))
        model.answers.write.mode("overwrite").parquet(f"{self.root}/answers/batch_id={batch_id}")
        requests.filter(~settled).write.mode("overwrite").parquet(f"{out}/pending")
        commit(self.spark, self.root, batch_id, f"{version}-{first}", newest.isoformat() if newest else "")
