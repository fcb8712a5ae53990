"""The intake dialogue on a message stream, with each user's form kept across micro-batches.

Messages can arrive up to ``lateness`` after later-sent messages of the same user, so a
user's messages are buffered in the state and only those older than the event-time
watermark are run through the dialogue, in (sent_at, message_id) order.  Completed
forms are appended to the sink; part-filled forms stay in state without a time limit.
Rows of any other chat (for example heartbeat rows) only advance event time.

Messages later than that are dropped by the stream.  ``LateSenders`` remembers who sent them,
and ``corrected_forms`` reads the dialogues of these users again from the message log.
"""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from spark_dwh.operators.intake import COMMANDS, TRIGGER, intake_forms
from spark_dwh.plans.commits import commit, read_commits
from spark_dwh.session import ship_package

FORM_SCHEMA = ("user_id long, completed_message_id long, completed_at timestamp_ntz, name string, "
               "phone string, region_id long, service_description string")
STATE_SCHEMA = "dialogues string"

def strip(text: str) -> str:
    """Leading and trailing white space of any kind removed (``str.strip``)."""
    return text.strip()


def is_phone(s: str) -> bool:
    return len(s) > 1 and s[0] == "+" and all("0" <= c <= "9" for c in s[1:])


def region(s: str) -> int | None:
    body = s[1:] if s.startswith("+") else s
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    v = int(body)
    return v if 0 < v <= 9223372036854775807 else None


def advance(machine: dict, text: str, trigger: str = TRIGGER) -> dict | None:
    """Apply one message to the form; returns a completed form or None (``machine`` is updated)."""
    if text in COMMANDS:
        return None
    if text == trigger:
        machine.clear()
        machine["step"] = "name"
        return None
    step = machine.get("step")
    s = strip(text)
    if step == "name":
        machine.update(step="phone", name=s)
    elif step == "phone" and is_phone(s):
        machine.update(step="region", phone=s)
    elif step == "region" and region(s) is not None:
        machine.update(step="service", region_id=region(s))
    elif step == "service":
        form = {"name": machine["name"], "phone": machine["phone"], "region_id": machine["region_id"],
                "service_description": s}
        machine.clear()
        return form
    return None


def _forms_fn(trigger: str):
    def fn(key, batches, state):
        users = {}
        if state.exists:
            (dialogues,) = state.get
            users = {user: (machine, {p[1]: p for p in pending}) for user, machine, pending in json.loads(dialogues)}
        for pdf in batches:
            for user, ts, mid, text in zip(pdf["user"], pdf["ts_us"], pdf["message_id"], pdf["text"]):
                users.setdefault(user, ({}, {}))[1].setdefault(int(mid), [int(ts), int(mid), text])
        watermark_us = state.getCurrentWatermarkMs() * 1000
        out, kept, wake = [], [], []
        for user, (machine, messages) in users.items():
            pending = sorted(messages.values(), key=lambda p: (p[0], p[1]))
            n_ready = bisect_left(pending, watermark_us, key=lambda p: p[0])
            for ts, mid, text in pending[:n_ready]:
                form = advance(machine, text, trigger)
                if form is not None:
                    out.append({"user_id": None if user is None else int(user), "completed_message_id": mid,
                                "completed_at": pd.Timestamp(ts, unit="us"), **form})
            pending = pending[n_ready:]
            if pending:
                wake.append(pending[-1][0])
            if pending or machine:
                kept.append((user, machine, pending))
        if not kept:
            state.remove()
        else:
            state.update((json.dumps(kept),))
            if wake:
                state.setTimeoutTimestamp(max(min(wake) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out).astype({"user_id": "Int64"})
    return fn


def intake_forms_stream(messages: DataFrame, trigger: str = TRIGGER, lateness: str = "3 hours",
                        user_groups: int = 1024) -> DataFrame:
    """Streaming completed forms from a streaming ``chat_messages`` DataFrame (append mode).

    Calling Python costs far more per state than per message, so users share ``user_groups`` states.
    More groups keep each state small for very many users; a checkpoint only fits the number it began with.
    """
    ship_package(messages.sparkSession)
    timed = (messages.withColumn("_et", F.col("sent_at").cast("timestamp"))
             .withWatermark("_et", lateness)
             .dropDuplicatesWithinWatermark(["message_id"]))
    care = timed.filter(F.col("chat") == "care").select(
        F.pmod(F.xxhash64("user_id"), F.lit(user_groups)).alias("user_group"),
        F.col("user_id").cast("string").alias("user"), "message_id", "text", F.unix_micros("_et").alias("ts_us"), "_et")
    return care.groupBy("user_group").applyInPandasWithState(
        _forms_fn(trigger), FORM_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


class LateSenders:
    """``foreachBatch`` handler on the raw message stream: which users had a message come too late.

    The form stream drops messages older than its watermark.  Its batches may be cut elsewhere,
    so a message counts as late here if it is older than ``lateness`` before any message that
    came earlier or in the same batch: that covers every dropped one.
    """

    def __init__(self, spark: SparkSession, state_dir: str, lateness: dt.timedelta = dt.timedelta(hours=3)):
        self.spark, self.root, self.lateness = spark, state_dir.rstrip("/"), lateness

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        m = read_commits(self.spark, self.root)
        if m is not None and batch_id <= m["n"]:
            return
        newest = [messages.agg(F.max("sent_at")).first()[0], m and m["through"] and dt.datetime.fromisoformat(m["through"])]
        newest = max((x for x in newest if x), default=None)
        late = messages.where((F.col("chat") == "care") & (F.col("sent_at") < F.lit(newest and newest - self.lateness)))
        late.select("user_id").distinct().write.mode("overwrite").parquet(f"{self.root}/users/batch_id={batch_id}")
        commit(self.spark, self.root, batch_id, "", newest.isoformat() if newest else "")

    def users(self) -> DataFrame:
        m = read_commits(self.spark, self.root)
        if m is None:
            return self.spark.createDataFrame([], "user_id long")
        found = self.spark.read.schema("user_id long, batch_id int").parquet(f"{self.root}/users")
        return found.where(F.col("batch_id") <= m["n"]).select("user_id").distinct()


def corrected_forms(forms: DataFrame, late: DataFrame, messages: DataFrame, trigger: str = TRIGGER) -> DataFrame:
    """The streamed forms, with those of ``late`` users read again from the message log.

    A late message can complete, change or undo forms, so a late user's dialogue is replayed as
    a whole by the set-based batch operator.  Others keep the forms that the stream has emitted.
    """
    replayed = intake_forms(messages.join(late, "user_id", "left_semi"), trigger)
    return forms.join(late, "user_id", "left_anti").unionByName(replayed)
