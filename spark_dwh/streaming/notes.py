"""Question stream answered against the stored unit note vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_dwh.plans.commits import commit, read_commits
from spark_dwh.plans.notes import answer_questions


def committed_prompts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Prompts of the batches that were committed."""
    root = state_dir.rstrip("/")
    last = read_commits(spark, root)["n"]
    return spark.read.parquet(f"{root}/prompts").where(F.col("batch") <= last).drop("batch")


class QuestionSink:
    """``foreachBatch`` handler: answer questions not answered before.

    Each batch has its own folder, which a repeated batch replaces.
    """

    def __init__(self, spark: SparkSession, corpus: DataFrame, state_dir: str):
        self.spark, self.corpus, self.root = spark, corpus, state_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        m = read_commits(self.spark, self.root)
        if m is not None and batch_id <= m["n"]:
            return
        q = batch.dropDuplicates(["query_id"])
        if m is not None:
            q = q.join(committed_prompts(self.spark, self.root).select("query_id"), "query_id", "left_anti")
        answer_questions(self.corpus, q).write.mode("overwrite").parquet(f"{self.root}/prompts/batch={batch_id}")
        commit(self.spark, self.root, batch_id, "prompts", "")
