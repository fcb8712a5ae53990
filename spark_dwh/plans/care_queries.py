"""Care tables as functions of a folder holding the ``care_calls`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_dwh.operators import care, dispatch
from spark_dwh.plans.care import CareModel, care_api_job, care_daily_load, read_calls
from spark_dwh.session import scratch_path


def model(spark: SparkSession, root: str) -> CareModel:
    return CareModel(read_calls(spark, root))


def care_payload_validation(spark: SparkSession, root: str) -> DataFrame:
    return care.validate_payloads(read_calls(spark, root))


def care_api_replay(spark: SparkSession, root: str) -> DataFrame:
    """The whole API job: staging tables, quarantine and outcomes written to a fresh folder."""
    return care_api_job(spark, read_calls(spark, root), scratch_path(spark, "care_api"))


def care_clients_staging(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).staging("clients")


def care_nurses_staging(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).staging("nurses")


def care_requests_staging(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).staging("requests")


def care_dim_clients(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).care_dim_clients


def care_dim_nurses(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).care_dim_nurses


def care_dim_regions(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).care_dim_regions


def care_fact_requests(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).care_fact_requests


def mart_client_requests(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).mart_client_requests


def mart_nurse_performance(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).mart_nurse_performance


def care_client_changes(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).client_changes()


def care_request_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status at the end of each day, to follow them from pending to done."""
    m = model(spark, root)
    return care.status_by_day(m.states, m.last_day)


def care_daily(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily care job into a fresh state folder under the checkpoint root."""
    return care_daily_load(spark, read_calls(spark, root), scratch_path(spark, "care"))


def nurse_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Write a table of all open requests with the nurse that each is given, and return it."""
    m = model(spark, root)
    path = scratch_path(spark, "nurse_assignment")
    dispatch.assign_nurses(*[m.staging(entity) for entity in ("clients", "nurses", "requests")]).write.parquet(path)
    return spark.read.parquet(path)
