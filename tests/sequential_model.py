"""A record-at-a-time model of the feed merge, used only to check the set-based Spark job.

It applies loadable batches in order; within a batch rockets, then launches (date row, launch row,
cores), then payloads, each in ``seq`` order, with unique keys that evict every conflicting row,
cascading core deletes and link clearing on launch removal, exactly as a relational store with
``INSERT OR REPLACE`` and foreign-key actions would.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

from skyledger.operators.flatten import LAUNCH_COLUMNS, PAYLOAD_COLUMNS, ROCKET_COLUMNS


JSON_COLUMNS = {"fairings_ships_json", "failures_json", "crew_json", "ships_json", "capsules_json"}


def _same(column: str, a, b) -> bool:
    if column in JSON_COLUMNS and a is not None and b is not None:
        try:
            return json.loads(a) == json.loads(b)
        except ValueError:
            return a == b
    return a == b


def _records(pdf: pd.DataFrame) -> list[dict]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return pdf.to_dict("records")


class TwoKeyTable:
    """Rows with a primary key and a unique name; NULL ids never conflict."""

    def __init__(self):
        self.rows: dict[int, dict] = {}
        self._next = 0

    def conflicts(self, row: dict) -> list[int]:
        return [k for k, r in self.rows.items()
                if (row["id"] is not None and r["id"] == row["id"]) or r["name"] == row["name"]]

    def insert(self, row: dict) -> list[dict]:
        removed = [self.rows.pop(k) for k in self.conflicts(row)]
        self.rows[self._next] = row
        self._next += 1
        return removed


def run(stored: dict[str, pd.DataFrame], flat: dict[str, pd.DataFrame]) -> dict:
    """``stored``: the five stored tables; ``flat``: flattened feeds with ``seq`` and ``batch``
    (``rockets``, ``launches``, ``dates``, ``cores``, ``payloads``) and raw feeds for validation."""
    rockets = TwoKeyTable()
    for r in _records(stored["rockets"]):
        r["_origin"] = "stored"
        rockets.rows[rockets._next] = r
        rockets._next += 1
    launches = TwoKeyTable()
    for r in _records(stored["launches"]):
        r["_origin"] = "stored"
        launches.rows[launches._next] = r
        launches._next += 1
    dates = {r["launch_id"]: r for r in _records(stored["launch_dates"])}
    cores = {r["id"]: dict(r) for r in _records(stored["launch_cores"])}
    next_core_id = max(cores, default=0) + 1
    payloads = [dict(r, _stored=i) for i, r in enumerate(_records(stored["payloads"]))]
    stored_payloads = [dict(p) for p in payloads]

    bad = set(flat["bad_batches"])
    by_batch = defaultdict(lambda: defaultdict(list))
    for name in ("rockets", "launches", "dates", "payloads"):
        for r in _records(flat[name]):
            by_batch[r["batch"]][name].append(r)
    feed_cores = defaultdict(list)
    for c in _records(flat["cores"]):
        feed_cores[c["seq"]].append(c)

    stored_launch_ids = {r["id"] for r in launches.rows.values()}
    present = set(stored_launch_ids)
    replaced, evicted = set(), set()
    evictions, changes, rejects = [], [], []

    for batch in sorted(by_batch):
        if batch in bad:
            continue
        recs = by_batch[batch]
        for r in sorted(recs["rockets"], key=lambda x: x["seq"]):
            rockets.insert({c: r[c] for c in ROCKET_COLUMNS})
        dates_by_seq = {d["seq"]: d for d in recs["dates"]}
        for r in sorted(recs["launches"], key=lambda x: x["seq"]):
            d = dates_by_seq[r["seq"]]
            dates[d["launch_id"]] = {k: d[k] for k in stored["launch_dates"].columns}
            row = {c: r[c] for c in LAUNCH_COLUMNS}
            row["_origin"] = "feed"
            row["_seq"] = r["seq"]
            if r["id"] in stored_launch_ids:
                replaced.add(r["id"])
            for old in launches.insert(row):
                if old["id"] != row["id"]:
                    evictions.append((r["seq"], row["id"], old["name"], old["id"],
                                      "stored" if old["_origin"] == "stored" else "feed"))
                    if old["id"] in stored_launch_ids:
                        evicted.add(old["id"])
                else:
                    for c in LAUNCH_COLUMNS:
                        if c in ("id", "date_key"):
                            continue
                        if not _same(c, old[c], row[c]):
                            changes.append((r["seq"], row["id"], c))
                for k in [k for k, c in cores.items() if c["launch_id"] == old["id"]]:
                    del cores[k]
                for p in payloads:
                    if p["launch_id"] == old["id"]:
                        p["_lost"], p["launch_id"] = p["launch_id"], None
            for k in [k for k, c in cores.items() if c["launch_id"] == row["id"]]:
                del cores[k]
            for c in sorted(feed_cores.get(r["seq"], []), key=lambda x: x["core_pos"]):
                cores[next_core_id] = {**{k: c[k] for k in c if k not in ("seq",)},
                                       "id": next_core_id, "_new": True}
                next_core_id += 1
        present = {r["id"] for r in launches.rows.values()}
        for p in sorted(recs["payloads"], key=lambda x: x["seq"]):
            if p["launch_id"] is None or p["launch_id"] == "":
                rejects.append((p["seq"], batch, p["id"], p["launch_id"], "no launch"))
                continue
            if p["launch_id"] not in present:
                rejects.append((p["seq"], batch, p["id"], p["launch_id"], "missing launch"))
                continue
            row = {c: p[c] for c in PAYLOAD_COLUMNS}
            if row["id"] is not None:
                payloads = [q for q in payloads if q["id"] != row["id"]]
            payloads.append(row)

    final_by_stored = {q["_stored"]: q for q in payloads if "_stored" in q}
    final_by_id = {q["id"]: q for q in payloads if q["id"] is not None}
    unlinked = []
    for sp in stored_payloads:
        if sp["launch_id"] is None:
            continue
        now = final_by_stored.get(sp["_stored"]) or final_by_id.get(sp["id"])
        if now is not None and now["launch_id"] is None:
            unlinked.append((sp["id"], sp["launch_id"]))

    return {
        "rockets": [{c: r[c] for c in ROCKET_COLUMNS} for r in rockets.rows.values()],
        "launches": [{c: r[c] for c in LAUNCH_COLUMNS} for r in launches.rows.values()],
        "launch_dates": list(dates.values()),
        "launch_cores": list(cores.values()),
        "payloads": [{c: q[c] for c in PAYLOAD_COLUMNS} for q in payloads],
        "rejects": rejects,
        "displaced": sorted((i, i in replaced, i in evicted) for i in replaced | evicted),
        "evictions": evictions,
        "changes": changes,
        "unlinked": unlinked,
        "sources": [(r["id"], r["name"], r.get("_seq")) for r in launches.rows.values()],
        "lost": [(q["id"], q["_lost"], q["_lost"] if q["_lost"] in present else None)
                 for q in payloads if q["launch_id"] is None and "_lost" in q],
    }
