"""Nurse-request intake dialogue over a chat message log.

The bot runs a four-step form per user: after the trigger text it asks for a name, a
phone, a region number and a service description.  Instead of replaying messages one
by one, each user's messages are cut into segments that start at a trigger (a trigger
always restarts the form), and each step is "the first qualifying message after the
previous step" inside a segment, found by a grouped ``min``.  Segments are assigned with
a per-day running maximum plus a carried maximum from earlier days, so a user with a
very large number of messages is spread over many (user, day) tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.functions.text import py_strip
from spark_dwh.operators.keys import assign_keys
from spark_dwh.session import cut_lineage

TRIGGER = "Request a nurse"
COMMANDS = ["/start", "/new_request"]
FORM_COLUMNS = ["user_id", "completed_message_id", "completed_at", "name", "phone", "region_id",
                "service_description"]


def phone_ok(stripped: Column) -> Column:
    """A phone is a plus sign followed by one or more ASCII digits."""
    return stripped.rlike(r"^\+[0-9]+\z")


def region_value(stripped: Column) -> Column:
    """A region is an optional plus and ASCII digits with a value from 1 to the BIGINT maximum."""
    v = stripped.try_cast("bigint")
    return F.when(stripped.rlike(r"^\+?[0-9]+\z") & (v > 0), v)


def care_messages(messages: DataFrame) -> DataFrame:
    """Distinct care-chat messages with their stripped text and field checks."""
    m = messages.filter(F.col("chat") == "care").dropDuplicates(["message_id"])
    s = py_strip(F.col("text"))
    return m.select("message_id", "user_id", "sent_at", "text", s.alias("stripped"))


def field_validation(messages: DataFrame) -> DataFrame:
    m = care_messages(messages)
    return m.select("message_id", "stripped", phone_ok(F.col("stripped")).alias("phone_ok"),
                    region_value(F.col("stripped")).alias("region_id"))


def _segments(m: DataFrame, trigger: str) -> DataFrame:
    """Tag each message with the position of the latest trigger at or before it (NULL if none)."""
    pos = F.struct("sent_at", "message_id")
    m = m.withColumn("pos", pos).withColumn("day", F.to_date("sent_at"))
    trig = F.when(F.col("text") == trigger, F.col("pos"))
    in_day = Window.partitionBy("user_id", "day").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    m = m.withColumn("_day_seg", F.max(trig).over(in_day))
    per_day = m.groupBy("user_id", "day").agg(F.max(trig).alias("_day_last"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("user_id", "day", F.max("_day_last").over(earlier).alias("_carry"))
    m = m.join(carry, ["user_id", "day"])
    return m.withColumn("seg", F.coalesce("_day_seg", "_carry")).drop("_day_seg", "_carry")


def _first_after(cands: DataFrame, segs: DataFrame, prev: str | None, cond: Column, name: str, how: str) -> DataFrame:
    """Per segment, the first candidate after step ``prev`` satisfying ``cond``."""
    c = cands
    if prev is not None:
        c = c.join(segs.select("user_id", "seg", F.col(f"{prev}.pos").alias("_after")), ["user_id", "seg"])
        c = c.filter(F.col("pos") > F.col("_after"))
    step = (c.filter(cond).groupBy("user_id", "seg")
            .agg(F.min(F.struct("pos", "message_id", "sent_at", "stripped", "region")).alias(name)))
    return segs.join(step, ["user_id", "seg"], how)


def _dialogues(messages: DataFrame, trigger: str, how: str) -> DataFrame:
    """One row per trigger message with the message that took each step; ``how`` "left" keeps unfinished ones."""
    m = _segments(care_messages(messages), trigger).filter(F.col("seg").isNotNull())
    m = cut_lineage(m.filter(~F.col("text").isin(*COMMANDS)).withColumn("region", region_value(F.col("stripped"))))
    opens = F.col("pos") == F.col("seg")
    cands, segs = m.filter(~opens), m.filter(opens).select("user_id", "seg")
    segs = _first_after(cands, segs, None, F.lit(True), "s_name", how)
    segs = _first_after(cands, segs, "s_name", phone_ok(F.col("stripped")), "s_phone", how)
    segs = _first_after(cands, segs, "s_phone", F.col("region").isNotNull(), "s_region", how)
    return _first_after(cands, segs, "s_region", F.lit(True), "s_service", how)


def funnel_by_day(messages: DataFrame, trigger: str = TRIGGER) -> DataFrame:
    """Dialogues per day of their trigger: how many began, and how many took each step on any later day."""
    steps = {"reached_phone": "s_name", "reached_region": "s_phone", "reached_service": "s_region", "completed": "s_service"}
    return _dialogues(messages, trigger, "left").groupBy(F.to_date("seg.sent_at").alias("start_date")).agg(
        F.count(F.lit(1)).alias("started"), *[F.count(step).alias(name) for name, step in steps.items()])


def intake_forms(messages: DataFrame, trigger: str = TRIGGER) -> DataFrame:
    """Completed forms: one row per service message that finishes a form."""
    segs = _dialogues(messages, trigger, "inner")
    return segs.select("user_id",
                       F.col("s_service.message_id").alias("completed_message_id"),
                       F.col("s_service.sent_at").alias("completed_at"),
                       F.col("s_name.stripped").alias("name"),
                       F.col("s_phone.stripped").alias("phone"),
                       F.col("s_region.region").alias("region_id"),
                       F.col("s_service.stripped").alias("service_description"))


def register_forms(forms: DataFrame, next_client_id, next_request_id) -> DataFrame:
    """A new client and a pending, unassigned, zero-cost request per form.

    Ids continue from the given next free ids in (completed_at, completed_message_id) order.
    ``completed_at`` is kept as the time of the registration.
    """
    seq = assign_keys(forms, "_seq", order_by=["completed_at", "completed_message_id"], start=0)
    return seq.select("completed_message_id",
                      (F.lit(next_client_id) + F.col("_seq")).alias("client_id"),
                      "name", "phone", "region_id",
                      (F.lit(next_request_id) + F.col("_seq")).alias("request_id"),
                      F.lit(0).cast("bigint").alias("nurse_id"),
                      F.to_date("completed_at").alias("service_date"),
                      F.lit("Pending").alias("status"),
                      F.lit(0).cast("decimal(10,2)").alias("service_cost"), "completed_at")
