"""Intake forms: the set-based job equals feeding messages through the dialogue one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from spark_dwh.operators import intake
from spark_dwh.plans.intake import Registration
from spark_dwh.sources.tables import read_table
from tests import brute


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_forms_match_dialogue_replay(spark, data_dir, size):
    msgs = read_table(spark, f"{data_dir}/{size}", "chat_messages")
    want = sorted(brute.intake_forms([r.asDict() for r in msgs.collect()]))
    got = sorted(tuple(r) for r in intake.intake_forms(msgs).collect())
    assert got == want


def test_hand_written_dialogue(spark):
    t0 = dt.datetime(2025, 1, 1)
    texts = ["hello", "Request a nurse", "Ann", "123", "+123", "0", "5", "/start", "wash", "after",
             "Request a nurse", "Bob", "Request a nurse", "Cid", "+7", "+0012", "  care "]
    rows = [(i + 1, "care", 9, t0 + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)]
    msgs = spark.createDataFrame(rows, "message_id long, chat string, user_id long, sent_at timestamp_ntz, text string")
    got = [tuple(r)[3:] for r in intake.intake_forms(msgs).orderBy("completed_message_id").collect()]
    assert got == [("Ann", "+123", 5, "wash"), ("Cid", "+7", 12, "care")]


def test_field_checks(spark):
    texts = ["+123", " +5 ", "123", "0", "1_0", "１２", "١", "+", "++1", "9223372036854775808", "\t7\n"]
    msgs = spark.createDataFrame([(i, "care", 1, dt.datetime(2025, 1, 1), t) for i, t in enumerate(texts)],
                                 "message_id long, chat string, user_id long, sent_at timestamp_ntz, text string")
    got = {r["message_id"]: (r["phone_ok"], r["region_id"]) for r in intake.field_validation(msgs).collect()}
    assert got == {0: (True, 123), 1: (True, 5), 2: (False, 123), 3: (False, None), 4: (False, None),
                   5: (False, None), 6: (False, None), 7: (False, None), 8: (False, None), 9: (False, None),
                   10: (False, 7)}


def test_funnel_counts_each_dialogue_on_the_day_it_began(spark):
    t0 = dt.datetime(2025, 1, 1, 23)
    texts = ["Request a nurse", "Request a nurse", "Ann", "no phone", "Request a nurse", "/start", "Bob", "+7", "+8",
             "3", "help at home", "later", "Request a nurse", "Cid", "+1"]
    rows = [(i, "care", 9, t0 + dt.timedelta(minutes=20 * i), t) for i, t in enumerate(texts)]
    rows += [(99, "books", 9, t0, "Request a nurse"), rows[0]]
    msgs = spark.createDataFrame(rows, "message_id long, chat string, user_id long, sent_at timestamp_ntz, text string")
    got = sorted(map(tuple, intake.funnel_by_day(msgs).collect()))
    assert got == [(dt.date(2025, 1, 1), 2, 1, 0, 0, 0), (dt.date(2025, 1, 2), 2, 2, 2, 1, 1)]


def test_forms_are_registered_once_and_ids_continue(spark, scratch):
    # Names and numbers are made up for the test.
    at = dt.datetime(2025, 1, 1, 9)
    forms = [(7, 10 - i, at + dt.timedelta(days=i // 2), f"name {i}", "+7", 3, "care") for i in range(5)]
    schema = ("user_id long, completed_message_id long, completed_at timestamp_ntz, name string, phone string, region_id long, "
              "service_description string")
    calls = spark.createDataFrame([(1, "clients", 40), (2, "requests", 90), (3, "clients", None)], "call_id long, entity string, record_id long")
    first, second = spark.createDataFrame(forms[:3], schema), spark.createDataFrame(forms[1:], schema)
    for _ in range(2):  # the second time as after a restart
        registration = Registration(spark, calls, scratch)
        registration(first, 0)
        registration(second, 1)
        registration(second, 1)
    got = sorted(tuple(r) for r in registration.registered().select("client_id", "request_id", "completed_message_id", "service_date").collect())
    day = at.date()
    assert got == [(41, 91, 9, day), (42, 92, 10, day), (43, 93, 8, day + dt.timedelta(1)), (44, 94, 7, day + dt.timedelta(1)),
                   (45, 95, 6, day + dt.timedelta(2))]
    requests = registration.staging("requests").collect()
    assert {(r.nurse_id, r.status, str(r.service_cost)) for r in requests} == {(0, "Pending", "0.00")}
    assert registration.staging("clients").count() == len(requests) == 5


def test_registration_computes_its_forms_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            computed.add(len(pdf))
            yield pdf

    schema = ("user_id long, completed_message_id long, completed_at timestamp_ntz, name string, phone string, "
              "region_id long, service_description string")
    forms = spark.createDataFrame([(i, i, dt.datetime(2025, 1, 1), "Ann", "+7", 1, "care") for i in range(20)], schema)
    calls = spark.createDataFrame([(1, "clients", 40)], "call_id long, entity string, record_id long")
    registration = Registration(spark, calls, scratch)
    registration(forms.mapInPandas(count, schema), 0)
    assert registration.registered().count() == computed.value == 20
