"""Care service staging: typing API payloads, replaying the call log, daily snapshots.

The care API stores clients, nurses and service requests, one HTTP call per create
(``POST``), replace (``PUT``) or delete (``DELETE``).  The call log is replayed here as a
windowed job per record instead of one row update at a time: whether a record is
stored before a call is decided by the last valid create or delete before it, and its
values by the last accepted create or replace.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_dwh.operators.incremental import first_per_key, open_versions, scd2_merge

# Required body fields per entity, in the order in which a failure is reported.
ENTITY_FIELDS = {
    "clients": [("name", "string"), ("phone", "string"), ("region_id", "integer")],
    "nurses": [("name", "string"), ("specialization", "string"), ("region_id", "integer")],
    "requests": [("client_id", "integer"), ("nurse_id", "integer"), ("service_date", "date"),
                 ("status", "string"), ("service_cost", "number")],
}
TYPED_COLUMNS = {"name": "string", "phone": "string", "specialization": "string", "region_id": "bigint",
                 "client_id": "bigint", "nurse_id": "bigint", "service_date": "date", "status": "string",
                 "service_cost": "decimal(10,2)"}
KEY_OF = {"clients": "client_id", "nurses": "nurse_id", "requests": "request_id"}
COLUMNS_OF = {"clients": ["name", "phone", "region_id"],
              "nurses": ["name", "specialization", "region_id"],
              "requests": ["client_id", "nurse_id", "service_date", "status", "service_cost"]}
DIM_OPEN_END = dt.date(2999, 12, 31)

_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _field(v: Column, name: str) -> tuple[Column, Column, Column, Column]:
    """(missing, raw variant, JSON type name, text) of one body field."""
    raw = F.variant_get(v, f"$.{name}", "variant")
    missing = raw.isNull() | F.is_variant_null(raw)
    kind = F.schema_of_variant(raw)
    text = F.variant_get(v, f"$.{name}", "string")
    return missing, raw, kind, text


def _convert(kind: Column, text: Column, typ: str) -> Column:
    if typ == "string":
        return F.when(kind == "STRING", text)
    if typ == "integer":
        ok = kind.isin(*_INT_TYPES) | ((kind == "STRING") & text.rlike(r"^[+-]?[0-9]+\z"))
        return F.when(ok, text.try_cast("bigint"))
    if typ == "date":
        ok = (kind == "STRING") & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))
    if typ == "number":
        is_num = kind.startswith(F.lit("DECIMAL")) | kind.isin("DOUBLE", "FLOAT", *_INT_TYPES)
        ok = is_num | ((kind == "STRING") & text.rlike(_NUMERIC_TEXT))
        return F.when(ok, text.try_cast("decimal(10,2)"))
    raise ValueError(typ)


def typed_payloads(calls: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` and one typed column per body field to each call.

    A missing or JSON-null field gives ``missing:FIELD``, an unconvertible one
    ``type:FIELD``; the first failing field in the entity's order is reported.
    Unknown fields are ignored and strings kept exactly.  Typed columns are NULL for
    fields that do not apply to the entity or fail.
    """
    v = F.try_parse_json(F.col("body"))
    out = calls.withColumn("_v", v)
    reasons_by_entity, typed_by_entity = {}, {}
    for entity, fields in ENTITY_FIELDS.items():
        reasons, typed = [], {}
        for name, typ in fields:
            missing, _, kind, text = _field(F.col("_v"), name)
            val = _convert(kind, text, typ)
            reasons.append(F.when(missing, F.lit(f"missing:{name}"))
                           .when(val.isNull(), F.lit(f"type:{name}")))
            typed[name] = val
        reasons_by_entity[entity] = F.coalesce(*reasons)
        typed_by_entity[entity] = typed
    reason = reduce(lambda acc, e: acc.when(F.col("entity") == e, reasons_by_entity[e]),
                    list(ENTITY_FIELDS)[1:], F.when(F.col("entity") == "clients", reasons_by_entity["clients"]))
    reason = reason.otherwise(F.lit("unknown:entity"))
    out = out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    for col, typ in TYPED_COLUMNS.items():
        expr = None
        for entity, typed in typed_by_entity.items():
            if col in typed:
                cond = F.col("entity") == entity
                expr = F.when(cond, typed[col]) if expr is None else expr.when(cond, typed[col])
        out = out.withColumn(col, F.when(F.col("valid"), expr).cast(typ))
    return out.drop("_v")


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Rows equal in ``call_id`` are copies of one call."""
    return calls.dropDuplicates(["call_id"])


def validate_payloads(calls: DataFrame) -> DataFrame:
    """One typed row per distinct call that carries a body."""
    typed = typed_payloads(distinct_calls(calls).filter(F.col("body").isNotNull()))
    return typed.select("call_id", "entity", "valid", "reason", *TYPED_COLUMNS)


def replay(calls: DataFrame) -> DataFrame:
    """Every distinct call with its outcome and the record's state after it.

    Adds ``outcome`` (created, updated, deleted, not_found, invalid), ``stored_after``
    and the record's values after the call, plus ``day`` (the calendar day received).
    """
    typed = typed_payloads(distinct_calls(calls))
    is_create = (F.col("method") == "POST") & F.col("valid") & F.col("record_id").isNotNull()
    is_delete = F.col("method") == "DELETE"
    typed = typed.withColumn("_mark", F.when(is_create, F.lit(True)).when(is_delete, F.lit(False)))
    # Calls without a record id never touch a stored record, so each is its own group
    # rather than all of them meeting in one task.
    typed = typed.withColumn("_solo", F.when(F.col("record_id").isNull(), F.col("call_id")))
    rec = Window.partitionBy("entity", "record_id", "_solo").orderBy("received_at", "call_id")
    before = rec.rowsBetween(Window.unboundedPreceding, -1)
    upto = rec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stored = F.coalesce(F.last("_mark", ignorenulls=True).over(before), F.lit(False))
    typed = typed.withColumn("_stored_before", stored)
    m = F.col("method")
    outcome = (F.when(m == "POST", F.when(is_create & ~F.col("_stored_before"), "created").otherwise("invalid"))
               .when(m == "PUT", F.when(~F.col("valid"), "invalid")
                     .when(~F.col("_stored_before"), "not_found").otherwise("updated"))
               .when(m == "DELETE", F.when(F.col("_stored_before"), "deleted").otherwise("not_found"))
               .otherwise("invalid"))
    typed = typed.withColumn("outcome", outcome)
    accepted = F.col("outcome").isin("created", "updated")
    values = F.struct(*[F.col(c) for c in TYPED_COLUMNS])
    typed = typed.withColumn("_val", F.when(accepted, values))
    typed = typed.withColumn("_cur", F.last("_val", ignorenulls=True).over(upto))
    typed = typed.withColumn("stored_after", F.coalesce(F.last("_mark", ignorenulls=True).over(upto), F.lit(False)))
    typed = typed.withColumn("day", F.to_date("received_at"))
    return typed.select("call_id", "received_at", "day", "entity", "method", "record_id", "outcome",
                        "stored_after", *[F.col(f"_cur.{c}").alias(c) for c in TYPED_COLUMNS])


def outcomes(replayed: DataFrame) -> DataFrame:
    return replayed.select("call_id", "entity", "method", "record_id", "outcome")


def daily_states(replayed: DataFrame) -> DataFrame:
    """Each record's state at the end of every day on which it received a call.

    On days without calls a record keeps the state of its last active day.
    """
    last = F.max_by(F.struct("stored_after", *TYPED_COLUMNS), F.struct("received_at", "call_id"))
    g = (replayed.filter(F.col("record_id").isNotNull())
         .groupBy("entity", "record_id", "day").agg(last.alias("_s")))
    return g.select("entity", "record_id", "day", F.col("_s.stored_after").alias("stored"),
                    *[F.col(f"_s.{c}").alias(c) for c in TYPED_COLUMNS])


def staging_as_of(states: DataFrame, entity: str, through: dt.date | None = None) -> DataFrame:
    """The entity's staging table after all calls received up to the end of ``through``."""
    s = states.filter(F.col("entity") == entity)
    if through is not None:
        s = s.filter(F.col("day") <= F.lit(through))
    last = first_per_key(s.select("record_id", F.struct("stored", *COLUMNS_OF[entity]).alias("_s"),
                                  (-F.datediff("day", F.lit(dt.date(1970, 1, 1)))).alias("_neg_day")),
                         ["record_id"], order_by=["_neg_day"])
    return (last.filter(F.col("_s.stored"))
            .select(F.col("record_id").alias(KEY_OF[entity]), *[F.col(f"_s.{c}").alias(c) for c in COLUMNS_OF[entity]]))


def entity_snapshots(states: DataFrame, entity: str, after: dt.date | None = None,
                     through: dt.date | None = None) -> DataFrame:
    """End-of-day snapshots of stored records, keyed and dated, for SCD2 loads."""
    s = states.filter((F.col("entity") == entity) & F.col("stored"))
    if after is not None:
        s = s.filter(F.col("day") > F.lit(after))
    if through is not None:
        s = s.filter(F.col("day") <= F.lit(through))
    return s.select(F.col("record_id").alias(KEY_OF[entity]), "day", *COLUMNS_OF[entity])


def status_by_day(states: DataFrame, last_day: dt.date) -> DataFrame:
    """Stored requests per status at the end of each day up to ``last_day``.

    A request adds one to its new status and takes one from its old.  These changes are summed
    per status and day before the running totals, so a common status is one row per day there.
    """
    now = F.when(F.col("stored"), F.col("status"))
    before = F.lag(now).over(Window.partitionBy("record_id").orderBy("day"))
    moves = states.filter(F.col("entity") == "requests").select("day", F.array(
        F.struct(now.alias("status"), F.lit(1).alias("n")), F.struct(before.alias("status"), F.lit(-1).alias("n"))).alias("moves"))
    net = (moves.select("day", F.inline("moves")).filter(F.col("status").isNotNull())
           .groupBy("status", "day").agg(F.sum("n").alias("n")))
    days = Window.partitionBy("status").orderBy("day")
    totals = net.select("status", "day", F.sum("n").over(days).alias("n_requests"),
                        F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last_day)).alias("until"))
    return totals.filter(F.col("n_requests") > 0).select(
        F.explode(F.sequence("day", "until")).alias("report_date"), "status", "n_requests")


def load_scd2_dim(dim: DataFrame | None, snapshots: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Daily type-2 load: new keys open a version, a tracked change closes and reopens."""
    return scd2_merge(dim, snapshots, [key], attrs, ts="day", open_end=DIM_OPEN_END)


def changes(staged: DataFrame, dim: DataFrame | None, key: str, attrs: list[str]) -> DataFrame:
    """Staged rows that are new or differ from their open version in a tracked column (NULL equals NULL)."""
    if dim is None:
        return staged.withColumn("change_type", F.lit("new"))
    cur = open_versions(dim, DIM_OPEN_END).select(key, *[F.col(a).alias(f"_o_{a}") for a in attrs],
                                                  F.lit(True).alias("_has"))
    j = staged.join(cur, key, "left")
    differs = reduce(lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(f"_o_{a}")) for a in attrs])
    j = j.withColumn("change_type", F.when(F.col("_has").isNull(), "new").when(differs, "changed"))
    return j.filter(F.col("change_type").isNotNull()).select(*staged.columns, "change_type")


def region_rows(states: DataFrame) -> DataFrame:
    """Distinct non-NULL region ids of clients and nurses in any end-of-day state."""
    return (states.filter(F.col("entity").isin("clients", "nurses") & F.col("stored")
                          & F.col("region_id").isNotNull())
            .select("region_id").distinct()
            .select("region_id", F.lit(None).cast("string").alias("region_name")))


def fact_rows(states: DataFrame, after: dt.date | None = None, through: dt.date | None = None) -> DataFrame:
    """Each request at the end of the first day it was stored, stamped ``loaded_on``."""
    s = entity_snapshots(states, "requests", None, through)
    first = first_per_key(s.withColumnRenamed("day", "loaded_on"), ["request_id"], order_by=["loaded_on"])
    if after is not None:
        first = first.filter(F.col("loaded_on") > F.lit(after))
    return first.select("request_id", *COLUMNS_OF["requests"], "loaded_on")
