"""Care warehouse: API call log to staging, type-2 dimensions, request fact and daily marts.

``CareModel`` gives every table of the daily runs in closed form over the call log:
the staging state at the end of each day is derived once, and each daily load is the
same SCD2 / insert-only step applied to it in day order.  ``care_daily_load`` runs
the days in batches, writes the tables and commits each batch, so it can stop after
any day and resume, and a rerun of a day changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_dwh.operators import care, marts
from spark_dwh.operators.incremental import insert_if_absent
from spark_dwh.operators.quality import row_counts
from spark_dwh.plans.commits import commit, read_commits
from spark_dwh.session import cut_lineage
from spark_dwh.sources.tables import read_table

CLIENT_ATTRS = ["name", "phone", "region_id"]
NURSE_ATTRS = ["name", "specialization", "region_id"]


def day_range(calls: DataFrame) -> tuple[dt.date, dt.date]:
    r = calls.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    return r[0], r[1]


class CareModel:
    """Tables of the daily care loads for days in ``(after, through]`` on top of ``state``."""

    def __init__(self, calls: DataFrame, state: dict[str, DataFrame] | None = None,
                 after: dt.date | None = None, through: dt.date | None = None,
                 days: tuple[dt.date, dt.date] | None = None, states: DataFrame | None = None):
        self.calls = calls
        if states is not None:
            self.__dict__["states"] = states
        self.state = state or {}
        self.first_day, self.last_day = days or day_range(calls)
        self.after = after
        self.through = through or self.last_day

    @cached_property
    def replayed(self) -> DataFrame:
        return cut_lineage(care.replay(self.calls))

    @cached_property
    def states(self) -> DataFrame:
        return cut_lineage(care.daily_states(self.replayed))

    @cached_property
    def outcomes(self) -> DataFrame:
        return care.outcomes(self.replayed)

    def staging(self, entity: str, through: dt.date | None = None) -> DataFrame:
        return care.staging_as_of(self.states, entity, through)

    @cached_property
    def care_dim_clients(self) -> DataFrame:
        snaps = care.entity_snapshots(self.states, "clients", self.after, self.through)
        return care.load_scd2_dim(self.state.get("care_dim_clients"), snaps, "client_id", CLIENT_ATTRS)

    @cached_property
    def care_dim_nurses(self) -> DataFrame:
        snaps = care.entity_snapshots(self.states, "nurses", self.after, self.through)
        return care.load_scd2_dim(self.state.get("care_dim_nurses"), snaps, "nurse_id", NURSE_ATTRS)

    @cached_property
    def care_dim_regions(self) -> DataFrame:
        s = self.states.filter(F.col("day") <= F.lit(self.through))
        return insert_if_absent(self.state.get("care_dim_regions"), care.region_rows(s), ["region_id"])

    @cached_property
    def care_fact_requests(self) -> DataFrame:
        new = care.fact_rows(self.states, self.after, self.through)
        return insert_if_absent(self.state.get("care_fact_requests"), new, ["request_id"], order_by=["loaded_on"])

    def _mart(self, name: str, dim: DataFrame, member: str) -> DataFrame:
        start = self.after + dt.timedelta(days=1) if self.after else self.first_day
        rows = marts.snapshot_mart(self.care_fact_requests, dim, member, self.first_day, self.through, start)
        return insert_if_absent(self.state.get(name), rows, [member, "report_date"], unique=True)

    @cached_property
    def mart_client_requests(self) -> DataFrame:
        return self._mart("mart_client_requests", self.care_dim_clients, "client_id")

    @cached_property
    def mart_nurse_performance(self) -> DataFrame:
        return self._mart("mart_nurse_performance", self.care_dim_nurses, "nurse_id")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def client_changes(self, as_of: dt.date | None = None) -> DataFrame:
        as_of = as_of or self.last_day
        staged = self.staging("clients", as_of)
        before = as_of - dt.timedelta(days=1)
        dim = None
        if before >= self.first_day:
            snaps = care.entity_snapshots(self.states, "clients", None, before)
            dim = care.load_scd2_dim(None, snaps, "client_id", CLIENT_ATTRS)
        return care.changes(staged, dim, "client_id", CLIENT_ATTRS)


CARE_TABLES = ["care_dim_clients", "care_dim_nurses", "care_dim_regions", "care_fact_requests",
               "mart_client_requests", "mart_nurse_performance"]
APPEND_TABLES = {"care_fact_requests": ["request_id"], "mart_client_requests": ["client_id", "report_date"],
                 "mart_nurse_performance": ["nurse_id", "report_date"]}
_MART = ("total_requests bigint, avg_service_cost double, max_service_cost decimal(10,2), "
         "min_service_cost decimal(10,2), total_revenue decimal(20,2), report_date date")
APPEND_SCHEMAS = {
    "care_fact_requests": ("request_id bigint, client_id bigint, nurse_id bigint, service_date date, "
                           "status string, service_cost decimal(10,2), loaded_on date"),
    "mart_client_requests": "client_id bigint, " + _MART,
    "mart_nurse_performance": "nurse_id bigint, " + _MART,
}


def care_daily_load(spark: SparkSession, calls: DataFrame, state_dir: str, days_per_run: int | None = None,
                    stop_after: int | None = None) -> DataFrame:
    """Run the daily loads from the first to the last day of the log, in day order.

    Days after the last committed one are run ``days_per_run`` at a time (all at once
    when None).  Dimensions are rewritten as a new version per run; the fact and the
    marts grow by one folder per run (marts partitioned by ``report_date``) with keys they do
    not hold yet.  Only committed runs are read, so a run stopped at any point can be repeated.
    """
    first_day, last_day = day_range(calls)
    root = state_dir.rstrip("/")
    m = read_commits(spark, root)
    done = dt.date.fromisoformat(m["through"]) if m else None
    n = m["n"] if m else 0
    runs = 0
    replayed_states = None
    while (done is None or done < last_day) and (stop_after is None or runs < stop_after):
        start = done + dt.timedelta(days=1) if done else first_day
        through = min(last_day, start + dt.timedelta(days=(days_per_run or 10 ** 6) - 1))
        state = _read_state(spark, root, m)
        model = CareModel(calls, state, after=done, through=through, days=(first_day, last_day),
                          states=replayed_states)
        replayed_states = model.states
        n += 1
        version = f"v{n:05d}"
        for name in ("care_dim_clients", "care_dim_nurses", "care_dim_regions"):
            model.table(name).write.mode("overwrite").parquet(f"{root}/{version}/{name}")
        for name, keys in APPEND_TABLES.items():
            new = _only_new(model.table(name), state.get(name) if state else None, keys)
            # A folder per run: repeating a run that never committed replaces what it left.
            w = new.write.mode("overwrite")
            if name.startswith("mart_"):
                w = new.hint("rebalance", "report_date").write.mode("overwrite").partitionBy("report_date")
            w.parquet(f"{root}/{name}/run={n}")
        commit(spark, root, n, version, through.isoformat())
        m = read_commits(spark, root)
        done = through
        runs += 1
    state = _read_state(spark, root, m)
    if state is None:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return row_counts({t: state[t] for t in CARE_TABLES})


def _only_new(table: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    if existing is None:
        return table
    return table.join(existing.select(*keys), keys, "left_anti")


def _read_state(spark: SparkSession, root: str, m: dict | None) -> dict[str, DataFrame] | None:
    if m is None:
        return None
    out = {n: spark.read.parquet(f"{root}/{m['version']}/{n}")
           for n in ("care_dim_clients", "care_dim_nurses", "care_dim_regions")}
    for name in APPEND_TABLES:
        out[name] = (spark.read.schema(APPEND_SCHEMAS[name] + ", run int").parquet(f"{root}/{name}")
                     .where(F.col("run") <= m["n"]).drop("run"))
    return out


def read_calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "care_calls")


def care_api_job(spark: SparkSession, calls: DataFrame, out_dir: str) -> DataFrame:
    """Apply the whole call log: write the three staging tables, the outcomes and a quarantine.

    The quarantine holds every distinct call whose body was rejected, with its reason.
    Returns the outcomes as written.
    """
    root = out_dir.rstrip("/")
    model = CareModel(calls)
    for entity in ("clients", "nurses", "requests"):
        model.staging(entity).write.mode("overwrite").parquet(f"{root}/stg_{entity}")
    typed = care.validate_payloads(calls)
    (typed.filter(~F.col("valid")).select("call_id", "entity", "reason")
     .join(care.distinct_calls(calls).select("call_id", "received_at", "method", "record_id", "body"), "call_id")
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    model.outcomes.write.mode("overwrite").parquet(f"{root}/outcomes")
    return spark.read.parquet(f"{root}/outcomes")
