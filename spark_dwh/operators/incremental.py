"""Incremental load operators: insert-if-absent, conflict checks and type-2 history."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ConflictingRowsError(ValueError):
    """Two different rows were delivered for one key in one load."""


def first_per_key(rows: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` (the smallest row when None).

    Uses ``min_by`` so the work is a partial (map-side) aggregation; a hot key never
    gathers its rows in one task.
    """
    rest = [c for c in rows.columns if c not in keys]
    if not rest:
        return rows.select(*keys).distinct()
    payload = F.struct(*rest)
    if order_by:
        picked = F.min_by(payload, F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest]))
    else:
        picked = F.min(payload)
    return rows.groupBy(*keys).agg(picked.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def insert_if_absent(target: DataFrame | None, rows: DataFrame, keys: list[str],
                     order_by: list[str] | None = None, unique: bool = False) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: existing rows win, new keys are added once.

    ``unique`` says that ``rows`` hold each key once by construction, which saves grouping them.
    """
    fresh = rows if unique else first_per_key(rows, keys, order_by)
    if target is None:
        return fresh
    fresh = fresh.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def conflicting_keys(rows: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Keys with more than one distinct attribute row (identical rows do not conflict)."""
    return (rows.select(*keys, *attrs).distinct()
            .groupBy(*keys).count().filter(F.col("count") > 1).drop("count"))


def assert_no_conflicts(rows: DataFrame, keys: list[str], attrs: list[str], what: str) -> None:
    """Raise ``ConflictingRowsError`` naming a few offending keys, if there are any."""
    sample = conflicting_keys(rows, keys, attrs).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r)) for r in sample)
        raise ConflictingRowsError(f"{what}: conflicting rows for key {keys} = {shown}")


def _changed(cols: list[str], prev: str) -> Column:
    diffs = [~F.col(c).eqNullSafe(F.col(f"{prev}{c}")) for c in cols]
    return reduce(lambda a, b: a | b, diffs) if diffs else F.lit(False)


def scd2_merge(history: DataFrame | None, batch: DataFrame, key: list[str], attrs: list[str],
               ts: str, open_end: dt.date | dt.datetime, start: str = "start_date", end: str = "end_date",
               new_cols: dict[str, Column] | None = None, check: str | None = None) -> DataFrame:
    """Type-2 history from snapshots.

    ``batch`` holds (key, ts, attrs) snapshots, possibly many per key at different ``ts``
    (one per extract or per day).  A snapshot opens a version when its attributes differ
    from the version open just before it (NULL equals NULL); the previous version is
    then closed with ``end = ts``.  Only the open version of ``history`` is compared and
    closed; older versions are kept as they are.  Snapshots not later than the open
    version's start are ignored, so a rerun adds nothing.  ``new_cols`` gives extra
    columns (audit stamps) for newly opened versions as expressions of ``ts``.

    Versions are ``[start, end)``; ``end`` on the day of ``open_end`` means open.
    """
    new_cols = new_cols or {}
    snap = batch.select(*key, ts, *attrs).distinct()
    if check:
        assert_no_conflicts(snap, key + [ts], attrs, check)
    is_ts = isinstance(open_end, dt.datetime)
    open_lit = F.lit(open_end).cast("timestamp_ntz" if is_ts else "date")
    open_day = F.lit(open_end.date() if is_ts else open_end)

    extra = list(new_cols)
    if history is None:
        kept = None
        seeds = None
    else:
        is_open = F.to_date(F.col(end)) == open_day
        kept = history.filter(~is_open)
        seeds = history.filter(is_open).select(*key, F.col(start).alias(ts), *attrs, *extra,
                                               F.lit(True).alias("_seed"))
        seed_start = seeds.select(*key, F.col(ts).alias("_seed_ts"))
        snap = (snap.join(seed_start, key, "left")
                .filter(F.col("_seed_ts").isNull() | (F.col(ts) > F.col("_seed_ts"))).drop("_seed_ts"))

    cand = snap.select(*key, ts, *attrs, *[e.alias(n) for n, e in new_cols.items()], F.lit(False).alias("_seed"))
    allv = cand if seeds is None else seeds.unionByName(cand)
    w = Window.partitionBy(*key).orderBy(ts)
    for c in attrs:
        allv = allv.withColumn(f"_p_{c}", F.lag(c).over(w))
    allv = allv.withColumn("_first", F.row_number().over(w) == 1)
    versions = allv.filter(F.col("_seed") | F.col("_first") | _changed(attrs, "_p_"))
    versions = versions.withColumn(end, F.coalesce(F.lead(ts).over(w), open_lit))
    versions = versions.select(*key, *attrs, F.col(ts).alias(start), end, *extra)
    if kept is None:
        return versions
    return kept.select(*versions.columns).unionByName(versions)


def open_versions(df: DataFrame, open_end: dt.date | dt.datetime, end: str = "end_date") -> DataFrame:
    """Versions whose end falls on the open sentinel's calendar day (any time of day)."""
    day = open_end.date() if isinstance(open_end, dt.datetime) else open_end
    return df.filter(F.to_date(F.col(end)) == F.lit(day))
