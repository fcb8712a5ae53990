"""Brute-force, one-row-at-a-time versions of the jobs, used as independent references in tests."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = {
    "clients": [("name", "s"), ("phone", "s"), ("region_id", "i")],
    "nurses": [("name", "s"), ("specialization", "s"), ("region_id", "i")],
    "requests": [("client_id", "i"), ("nurse_id", "i"), ("service_date", "d"), ("status", "s"),
                 ("service_cost", "n")],
}
MAX_BIGINT = 2 ** 63 - 1


def _conv(v, kind):
    if kind == "s":
        return v if isinstance(v, str) else None
    if kind == "i":
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v if -MAX_BIGINT - 1 <= v <= MAX_BIGINT else None
        if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
            x = int(v)
            return x if -MAX_BIGINT - 1 <= x <= MAX_BIGINT else None
        return None
    if kind == "d":
        if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return None
        return None
    if kind == "n":
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, Decimal)) or (isinstance(v, str) and re.fullmatch(
                r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v)):
            try:
                q = Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                return None
            return q if abs(q) < Decimal("100000000") else None
        return None
    raise ValueError(kind)


def validate(entity: str, body: str | None):
    """(reason or None, typed fields) of one body."""
    try:
        obj = json.loads(body, parse_float=Decimal) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = {}
    typed = {}
    for name, kind in FIELDS[entity]:
        if obj.get(name) is None:
            return f"missing:{name}", {}
        val = _conv(obj[name], kind)
        if val is None:
            return f"type:{name}", {}
        typed[name] = val
    return None, typed


def replay(calls: list[dict]):
    """Outcomes per call and end-of-day staging states, applying calls one at a time."""
    seen, uniq = set(), []
    for c in calls:
        if c["call_id"] not in seen:
            seen.add(c["call_id"])
            uniq.append(c)
    uniq.sort(key=lambda c: (c["received_at"], c["call_id"]))
    store = {e: {} for e in FIELDS}
    outcomes, eod = {}, {}
    for c in uniq:
        e, rid, m = c["entity"], c["record_id"], c["method"]
        reason, typed = validate(e, c["body"]) if m != "DELETE" else (None, {})
        tab = store[e]
        if m == "POST":
            if reason is None and rid is not None and rid not in tab:
                tab[rid] = typed
                out = "created"
            else:
                out = "invalid"
        elif m == "PUT":
            if reason is not None:
                out = "invalid"
            elif rid not in tab:
                out = "not_found"
            else:
                tab[rid] = typed
                out = "updated"
        else:
            if rid in tab:
                del tab[rid]
                out = "deleted"
            else:
                out = "not_found"
        outcomes[c["call_id"]] = out
        eod[c["received_at"].date()] = {k: dict(v) for k, v in store.items()}
    return outcomes, eod, store


def daily_loads(eod: dict, first: dt.date, last: dt.date):
    """Run the daily warehouse loads day by day from end-of-day staging states."""
    open_end = dt.date(2999, 12, 31)
    dims = {"clients": {}, "nurses": {}}
    attrs = {"clients": ["name", "phone", "region_id"], "nurses": ["name", "specialization", "region_id"]}
    regions, fact, marts = set(), {}, {"clients": {}, "nurses": {}}
    state = {e: {} for e in FIELDS}
    d = first
    while d <= last:
        if d in eod:
            state = eod[d]
        for e in ("clients", "nurses"):
            for rid, rec in state[e].items():
                versions = dims[e].setdefault(rid, [])
                vals = tuple(rec[a] for a in attrs[e])
                if not versions:
                    versions.append([vals, d, open_end])
                elif versions[-1][0] != vals:
                    versions[-1][2] = d
                    versions.append([vals, d, open_end])
                if rec["region_id"] is not None:
                    regions.add(rec["region_id"])
        for rid, rec in state["requests"].items():
            if rid not in fact:
                fact[rid] = dict(rec, loaded_on=d)
        for e, member in (("clients", "client_id"), ("nurses", "nurse_id")):
            known = {k for k, v in dims[e].items() if v[0][1] <= d}
            groups = {}
            for rid, f in fact.items():
                if f["loaded_on"] <= d and f["service_date"] <= d and f[member] in known:
                    groups.setdefault(f[member], []).append(f["service_cost"])
            for k, costs in groups.items():
                if (k, d) in marts[e]:
                    continue
                vals = [c for c in costs if c is not None]
                marts[e][(k, d)] = (len(costs), float(sum(vals)) / len(vals) if vals else None,
                                    max(vals) if vals else None, min(vals) if vals else None,
                                    sum(vals) if vals else None)
        d += dt.timedelta(days=1)
    return dims, regions, fact, marts


def intake_forms(messages: list[dict], trigger: str = "Request a nurse"):
    """Completed forms, feeding each user's messages through the dialogue one by one."""
    seen, by_user = set(), {}
    for m in messages:
        if m["chat"] != "care" or m["message_id"] in seen:
            continue
        seen.add(m["message_id"])
        by_user.setdefault(m["user_id"], []).append(m)
    forms = []
    for user, msgs in by_user.items():
        msgs.sort(key=lambda m: (m["sent_at"], m["message_id"]))
        step, form = None, {}
        for m in msgs:
            text = m["text"]
            s = text.strip()
            if text in ("/start", "/new_request"):
                continue
            if text == trigger:
                step, form = "name", {}
            elif step == "name":
                form["name"], step = s, "phone"
            elif step == "phone":
                if re.fullmatch(r"\+[0-9]+", s) and s.isascii():
                    form["phone"], step = s, "region"
            elif step == "region":
                if re.fullmatch(r"\+?[0-9]+", s) and s.isascii() and 0 < int(s) <= MAX_BIGINT:
                    form["region_id"], step = int(s), "service"
            elif step == "service":
                forms.append((user, m["message_id"], m["sent_at"], form["name"], form["phone"], form["region_id"], s))
                step, form = None, {}
    return forms
