"""Intake chat job: field checks, completed forms and their registration as care records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_dwh.operators import intake
from spark_dwh.plans.commits import commit, read_commits
from spark_dwh.session import cut_lineage, scratch_path
from spark_dwh.sources.tables import read_table


def next_record_ids(calls: DataFrame) -> tuple[int, int]:
    """First free client and request ids after the largest logged ``record_id`` of each."""
    r = calls.agg(F.max(F.when(F.col("entity") == "clients", F.col("record_id"))).alias("c"),
                  F.max(F.when(F.col("entity") == "requests", F.col("record_id"))).alias("r")).first()
    return (r["c"] or 0) + 1, (r["r"] or 0) + 1


class Registration:
    """Registers batches of completed forms, each form once; also a ``foreachBatch`` handler.

    Each form becomes a new client and a pending, unassigned request (ids continuing
    after the largest ids so far, in (completed_at, completed_message_id) order).  A batch
    is stored under its number and committed last: a repeated batch is skipped, and a form
    that comes again in a later one is left out.  A form that a late message undoes stays
    registered, since its client and request exist by then.
    """

    def __init__(self, spark, calls: DataFrame, state_dir: str):
        self.spark, self.calls, self.root = spark, calls, state_dir.rstrip("/")
        self.base_ids = next_record_ids(calls)

    def registered(self) -> DataFrame:
        m = read_commits(self.spark, self.root)
        schema = ("completed_message_id long, client_id long, name string, phone string, region_id long, "
                  "request_id long, nurse_id long, service_date date, status string, service_cost decimal(10,2), "
                  "completed_at timestamp_ntz, batch_id int")
        t = self.spark.read.schema(schema).parquet(f"{self.root}/registered")
        return t.filter(F.col("batch_id") <= m["n"]).drop("batch_id")

    def __call__(self, forms: DataFrame, batch_id: int) -> None:
        m = read_commits(self.spark, self.root)
        if m is not None and batch_id <= m["n"]:
            return
        # Sorting reads its input twice; a streaming batch would run all dialogues again for that.
        forms = cut_lineage(forms)
        prev = self.registered() if m is not None else None
        c0, r0 = self.base_ids
        if prev is not None:
            top = prev.agg(F.max("client_id"), F.max("request_id")).first()
            c0, r0 = max(c0, (top[0] or 0) + 1), max(r0, (top[1] or 0) + 1)
            forms = forms.join(prev.select("completed_message_id"), "completed_message_id", "left_anti")
        intake.register_forms(forms, c0, r0).write.mode("overwrite").parquet(f"{self.root}/registered/batch_id={batch_id}")
        commit(self.spark, self.root, batch_id, "", "")

    def staging(self, entity: str) -> DataFrame:
        """The registered rows of the client or request staging table."""
        rows = self.registered()
        if entity == "clients":
            return rows.select("client_id", "name", "phone", "region_id")
        return rows.select("request_id", "client_id", "nurse_id", "service_date", "status", "service_cost")

    def as_calls(self) -> DataFrame:
        """The registrations as logged create calls (clients first, then their requests)."""
        reg = self.registered()
        top = self.calls.agg(F.max("call_id")).first()[0] or 0
        client = reg.select(F.col("completed_at").alias("received_at"), F.lit("clients").alias("entity"),
                            F.col("client_id").alias("record_id"),
                            F.to_json(F.struct("name", "phone", "region_id")).alias("body"),
                            (F.col("completed_message_id") * 2).alias("_o"))
        request = reg.select(F.col("completed_at").alias("received_at"), F.lit("requests").alias("entity"),
                             F.col("request_id").alias("record_id"),
                             F.to_json(F.struct("client_id", "nurse_id",
                                                F.date_format("service_date", "yyyy-MM-dd").alias("service_date"),
                                                "status", "service_cost")).alias("body"),
                             (F.col("completed_message_id") * 2 + 1).alias("_o"))
        both = client.unionByName(request)
        return both.select((F.lit(top) + F.col("_o")).alias("call_id"), "received_at", "entity",
                           F.lit("POST").alias("method"), "record_id", "body")


def intake_field_validation(spark: SparkSession, root: str) -> DataFrame:
    return intake.field_validation(read_table(spark, root, "chat_messages"))


def intake_forms(spark: SparkSession, root: str) -> DataFrame:
    return intake.intake_forms(read_table(spark, root, "chat_messages"))


def intake_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dialogues started, reaching each step and completed per day, to see where users give up."""
    return intake.funnel_by_day(read_table(spark, root, "chat_messages"))


def intake_form_registration(spark: SparkSession, root: str) -> DataFrame:
    """Store a client and a request for every completed form, and return them."""
    registration = Registration(spark, read_table(spark, root, "care_calls"), scratch_path(spark, "registration"))
    registration(intake_forms(spark, root), 0)
    return registration.registered().drop("completed_at")
