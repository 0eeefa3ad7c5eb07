"""Plain-Python models of the pipeline, used as oracles on small inputs.

They follow the written rules literally, one batch day at a time, with no
Spark at all, so a test can compare multisets of rows.
"""

import datetime as dt
from collections import Counter, defaultdict

QTY = "Qty Sold Missing"
VENDOR = "Vendor ID Missing"
LANDING = ["sale_id", "product_id", "quantity_sold", "vendor_id", "sale_date", "sale_amount", "sale_currency"]
HOLD = LANDING + ["hold_reason"]


def clean(v):
    if isinstance(v, str):
        v = v.strip(" ")
        return v or None
    return v


def clean_row(row: dict) -> dict:
    return {k: clean(v) for k, v in row.items()}


def complete(r):
    return r["quantity_sold"] is not None and r["vendor_id"] is not None


def refine(landing, hold, policy="keep_all"):
    """One day: returns (valid rows, new hold rows, carried rows, released ids)."""
    by_id = defaultdict(list)
    for h in hold:
        if h["sale_id"] is not None:
            by_id[h["sale_id"]].append(h)
    valid, new_hold, released = [], [], set()
    for row in landing:
        matches = by_id.get(row["sale_id"], []) if row["sale_id"] is not None else []
        pairs = []
        if matches:
            for h in matches:
                p = dict(row)
                if p["quantity_sold"] is None:
                    p["quantity_sold"] = h["quantity_sold"]
                if p["vendor_id"] is None:
                    p["vendor_id"] = h["vendor_id"]
                pairs.append((p, True))
        else:
            pairs.append((dict(row), False))
        for p, matched in pairs:
            if complete(p):
                valid.append(p)
                if matched:
                    released.add(p["sale_id"])
            else:
                p["hold_reason"] = QTY if p["quantity_sold"] is None else VENDOR
                new_hold.append(p)
    if policy == "keep_all":
        carried = [
            h
            for h in hold
            if (h["sale_id"] is not None and h["sale_id"] not in released)
            or (h["sale_id"] is None and not released)
        ]
    else:
        seen = {r["sale_id"] for r in landing if r["sale_id"] is not None}
        carried = [h for h in hold if h["sale_id"] is None or h["sale_id"] not in seen]
    return valid, new_hold, carried, released


def replay(landing, opening, first, last, policy="keep_all"):
    """All days in order.  Returns dict of per-day valid, snapshot and released."""
    landing = [clean_row(r) for r in landing]
    hold = [{k: clean(r[k]) for k in HOLD} for r in opening]
    by_day = defaultdict(list)
    for r in landing:
        by_day[r["batch_date"]].append(r)
    out = {"valid": {}, "hold": {}, "released": {}, "new_hold": {}, "carried": {}, "held_before": {}}
    day = first
    while day <= last:
        rows = by_day.get(day, [])
        out["held_before"][day] = hold
        valid, new_hold, carried, released = refine(rows, hold, policy)
        hold = [{k: h[k] for k in HOLD} for h in new_hold] + carried
        out["valid"][day] = valid
        out["new_hold"][day] = new_hold
        out["carried"][day] = carried
        out["hold"][day] = hold
        out["released"][day] = released
        day += dt.timedelta(days=1)
    return out


def multiset(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)
