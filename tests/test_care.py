"""Care jobs against a brute-force replay of the call log, call by call and day by day."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spark_dwh.operators import care, dispatch
from spark_dwh.plans.care import APPEND_SCHEMAS, CareModel, care_daily_load, day_range
from spark_dwh.sources.tables import read_table
from spark_dwh.streaming.care import CareStagingSink
from tests import brute
from tests.compare import rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_dir):
    calls = read_table(spark, f"{data_dir}/{request.param}", "care_calls")
    rows = [r.asDict() for r in calls.collect()]
    outcomes, eod, final = brute.replay(rows)
    first, last = day_range(calls)
    return calls, rows, outcomes, eod, final, brute.daily_loads(eod, first, last), (first, last)


def test_outcomes_match_call_by_call_replay(setup):
    calls, _, outcomes, *_ = setup
    got = {r["call_id"]: r["outcome"] for r in CareModel(calls).outcomes.collect()}
    assert got == outcomes


def test_payload_reasons_match(setup):
    calls, rows, *_ = setup
    got = {r["call_id"]: r["reason"] for r in care.validate_payloads(calls).collect()}
    want = {}
    for r in rows:
        if r["body"] is not None and r["call_id"] not in want:
            want[r["call_id"]] = brute.validate(r["entity"], r["body"])[0]
    assert got == want


@pytest.mark.parametrize("entity", ["clients", "nurses", "requests"])
def test_final_staging(setup, entity):
    calls, _, _, _, final, *_ = setup
    key = care.KEY_OF[entity]
    got = {r[key]: tuple(r[c] for c in care.COLUMNS_OF[entity]) for r in CareModel(calls).staging(entity).collect()}
    want = {k: tuple(v[c] for c in care.COLUMNS_OF[entity]) for k, v in final[entity].items()}
    assert got == want


def test_dimensions_fact_and_marts_match_daily_loop(setup):
    calls, *_, loads, _ = setup
    dims, regions, fact, marts = loads
    m = CareModel(calls)
    got = {(r["client_id"], r["start_date"]): (r["name"], r["phone"], r["region_id"], r["end_date"])
           for r in m.care_dim_clients.collect()}
    want = {(k, v[1]): (*v[0], v[2]) for k, vs in dims["clients"].items() for v in vs}
    assert got == want
    got_n = {(r["nurse_id"], r["start_date"]) for r in m.care_dim_nurses.collect()}
    assert got_n == {(k, v[1]) for k, vs in dims["nurses"].items() for v in vs}
    assert {r["region_id"] for r in m.care_dim_regions.collect()} == regions
    got_f = {r["request_id"]: (r["loaded_on"], r["service_cost"]) for r in m.care_fact_requests.collect()}
    assert got_f == {k: (v["loaded_on"], v["service_cost"]) for k, v in fact.items()}
    for mart, entity, member in ((m.mart_client_requests, "clients", "client_id"), (m.mart_nurse_performance, "nurses", "nurse_id")):
        found = {(r[member], r["report_date"]): r for r in mart.collect()}
        costs = ("total_requests", "avg_service_cost", "max_service_cost", "min_service_cost", "total_revenue")
        assert {k: tuple(r[c] for c in costs if c != "avg_service_cost") for k, r in found.items()} == {
            k: (v[0], *v[2:]) for k, v in marts[entity].items()}
        assert all(found[k]["avg_service_cost"] == (v[1] if v[1] is None else pytest.approx(float(v[1]))) for k, v in marts[entity].items())


def test_daily_job_in_runs_resumes_and_reruns_to_same_tables(spark, data_dir, scratch):
    calls = read_table(spark, f"{data_dir}/sf0.001", "care_calls")
    one = care_daily_load(spark, calls, f"{scratch}/one")
    care_daily_load(spark, calls, f"{scratch}/many", days_per_run=60, stop_after=2)
    resumed = care_daily_load(spark, calls, f"{scratch}/many", days_per_run=90)
    again = care_daily_load(spark, calls, f"{scratch}/many", days_per_run=90)
    assert rows_of_spark(one) == rows_of_spark(resumed) == rows_of_spark(again)
    m = CareModel(calls)
    for t in ("mart_client_requests", "care_fact_requests"):
        stored = spark.read.schema(APPEND_SCHEMAS[t]).parquet(f"{scratch}/many/{t}")
        assert rows_of_spark(stored.select(*m.table(t).columns)) == rows_of_spark(m.table(t))


def test_client_changes_against_previous_day(spark):
    # Made-up calls: client 1 created on day 1 and renamed on day 2, client 2 created on day 2.
    rows = [(1, dt.datetime(2025, 1, 1, 10), "clients", "POST", 1, '{"name": "A", "phone": "+1", "region_id": 1}'),
            (2, dt.datetime(2025, 1, 2, 10), "clients", "PUT", 1, '{"name": "B", "phone": "+1", "region_id": 1}'),
            (3, dt.datetime(2025, 1, 2, 11), "clients", "POST", 2, '{"name": "C", "phone": "+2", "region_id": 2}')]
    calls = spark.createDataFrame(rows, "call_id long, received_at timestamp_ntz, entity string, method string, "
                                        "record_id long, body string")
    got = {(r["client_id"], r["change_type"]) for r in CareModel(calls).client_changes().collect()}
    assert got == {(1, "changed"), (2, "new")}


def test_payload_edge_forms(spark):
    # Made-up request bodies: numbers as text, trailing line breaks, decimals where integers belong.
    bodies = {
        1: '{"name": "A", "phone": "+1", "region_id": "12"}',
        2: '{"name": "A", "phone": "+1", "region_id": "12\\n"}',
        3: '{"name": "A", "phone": "+1", "region_id": 7.0}',
        4: '{"name": "A", "phone": 5, "region_id": 1}',
        5: '{"name": null, "phone": "+1", "region_id": 1}',
        6: '{"phone": "+1", "region_id": 1, "extra": 1}',
        7: '{"name": "A", "phone": "+1", "region_id": 99999999999999999999}',
    }
    rows = [(i, dt.datetime(2025, 1, 1), "clients", "POST", i, b) for i, b in bodies.items()]
    rows.append((8, dt.datetime(2025, 1, 1), "requests", "POST", 8,
                 '{"client_id": 1, "nurse_id": "0", "service_date": "2025-02-30", "status": "x", "service_cost": 1}'))
    rows.append((9, dt.datetime(2025, 1, 1), "requests", "POST", 9,
                 '{"client_id": 1, "nurse_id": 0, "service_date": "2025-02-03", "status": "x", "service_cost": "2.675"}'))
    calls = spark.createDataFrame(rows, "call_id long, received_at timestamp_ntz, entity string, method string, "
                                        "record_id long, body string")
    got = {r["call_id"]: (r["reason"], r["region_id"], r["service_cost"]) for r in care.validate_payloads(calls).collect()}
    from decimal import Decimal
    assert got == {1: (None, 12, None), 2: ("type:region_id", None, None), 3: ("type:region_id", None, None),
                   4: ("type:phone", None, None), 5: ("missing:name", None, None), 6: ("missing:name", None, None),
                   7: ("type:region_id", None, None), 8: ("type:service_date", None, None),
                   9: (None, None, Decimal("2.68"))}
    for cid, body in bodies.items():
        assert brute.validate("clients", body)[0] == got[cid][0]


def test_daily_load_stopped_before_any_commit_adds_nothing_twice(spark, data_dir, scratch, monkeypatch):
    from spark_dwh.plans import care as plan
    calls = plan.read_calls(spark, f"{data_dir}/sf0.001").where("received_at < timestamp_ntz'2025-03-20'")
    whole = {r.table_name: r.row_count for r in plan.care_daily_load(spark, calls, f"{scratch}/whole").collect()}

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(plan, "commit", stop)
        plan.care_daily_load(spark, calls, f"{scratch}/stopped")
    again = plan.care_daily_load(spark, calls, f"{scratch}/stopped").collect()
    assert {r.table_name: r.row_count for r in again} == whole


def test_request_status_per_day_matches_counting_each_day(spark, data_dir):
    calls = read_table(spark, f"{data_dir}/sf0.001", "care_calls")
    model = CareModel(calls)
    got = {(r.report_date, r.status): r.n_requests for r in care.status_by_day(model.states, model.last_day).collect()}
    want, current = {}, {}
    states = sorted((r.day, r.record_id, r.stored, r.status) for r in model.states.where("entity = 'requests'").collect())
    for n in range((model.last_day - model.first_day).days + 1):
        day = model.first_day + dt.timedelta(days=n)
        current |= {i: status if stored else None for d, i, stored, status in states if d == day}
        for status in current.values():
            if status is not None:
                want[day, status] = want.get((day, status), 0) + 1
    assert got == want


@pytest.mark.parametrize("seed", range(4))
def test_nurses_are_given_requests_one_by_one(spark, seed):
    rnd = random.Random(seed)
    clients = [(c, rnd.choice([1, 2, 3, None])) for c in range(20)]
    nurses = [(n, rnd.choice([1, 1, 2, None])) for n in range(9)]  # no nurse in region 3; nurse 0 is never one
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    requests = [(r, rnd.randrange(22), rnd.choice([0, 0, 0, *range(12)]), rnd.choice(days), rnd.choice(["Pending", "Pending", "pending", "Done"]))
                for r in rnd.sample(range(1000), 150)]
    got = dispatch.assign_nurses(spark.createDataFrame(clients, "client_id long, region_id long"),
                                 spark.createDataFrame(nurses, "nurse_id long, region_id long"), spark.createDataFrame(
        requests, "request_id long, client_id long, nurse_id long, service_date date, status string"))
    visits = Counter((n, day) for _, _, n, day, _ in requests)
    want = []
    for r, c, n, day, status in sorted(requests):
        if n == 0 and status == "Pending":
            region = dict(clients).get(c)
            team = [m for m, home in nurses if m and home == region and region is not None]
            nurse = min(team, key=lambda m: (visits[m, day], m), default=None)
            visits[nurse, day] += 1
            want.append((r, c, region, day, nurse))
    assert sorted(map(tuple, got.collect())) == want


def test_a_small_batch_rewrites_only_its_own_buckets(spark, data_dir, scratch):
    calls = read_table(spark, f"{data_dir}/sf0.001", "care_calls").dropDuplicates(["call_id"]).orderBy("call_id").cache()
    last = calls.orderBy(F.desc("call_id")).limit(10).cache()
    sink = CareStagingSink(spark, scratch)
    sink(calls.join(last.select("call_id"), "call_id", "left_anti").select(*calls.columns), 0)
    before = sink.table("outcomes").count()
    for _ in range(2):  # the second time as after a restart
        sink(last, 1)
    assert before + 10 == sink.table("outcomes").count()
    for name in ("outcomes", "staging_clients", "staging_nurses", "staging_requests"):
        assert len([d for d in os.listdir(f"{scratch}/{name}/batch_id=1") if d.startswith("bucket=")]) <= 10
    model = CareModel(calls)
    for entity in ("clients", "nurses", "requests"):
        want = model.staging(entity)
        assert rows_of_spark(sink.table(f"staging_{entity}").select(*want.columns)) == rows_of_spark(want)
