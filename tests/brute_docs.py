"""Plain-Python readings of the document rules, for checking the Spark jobs."""

from __future__ import annotations

import json

from fundlens.functions.text import NA_TOKENS
from fundlens.sources.fund_json import CATEGORY_LABELS

ITEM_KEYS = ("ISIN", "QUANTITY", "MARKET CAP", "NAME", "TICKER", "SECTOR", "INDUSTRY")


def na(x):
    return None if x is None or x in NA_TOKENS else x


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), sort_keys=True)
    return str(v)


def unwrap(item, key):
    if key not in item:
        return ""
    v = item[key]
    if isinstance(v, dict):
        if "$numberDouble" in v:
            return None if v["$numberDouble"] == "NaN" else text(v["$numberDouble"])
        if "$numberLong" in v:
            return text(v["$numberLong"])
    return text(v)


def parse(body):
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def documents(body):
    ok, j = parse(body)
    if not ok:
        return None
    if isinstance(j, dict):
        return [(0, j)]
    if isinstance(j, list):
        return [(i, d) for i, d in enumerate(j) if isinstance(d, dict)]
    return []


def month_entries(seq, body):
    out = []
    for di, d in documents(body) or []:
        h = d.get("holdings")
        if not isinstance(h, list):
            continue
        for mi, e in enumerate(h):
            if not isinstance(e, dict):
                continue
            ym = e.get("year_month")
            ym = ym if isinstance(ym, str) else None
            data = e.get("data")
            n = sum(1 for v in data.values() if isinstance(v, dict)) if isinstance(data, dict) else 0
            out.append(dict(doc_seq=seq, doc_index=di, month_pos=mi, year_month=ym,
                            period=ym.replace("_", "-") if ym is not None else None, n_funds=n, _doc=d, _entry=e))
    return out


def fund_entries(seq, body):
    out = []
    for m in month_entries(seq, body):
        data = m["_entry"].get("data")
        if not isinstance(data, dict):
            continue
        for f, det in data.items():
            if not isinstance(det, dict):
                continue
            lists = [v for k, v in det.items() if k in CATEGORY_LABELS and isinstance(v, list) and v]
            out.append(dict(doc_seq=seq, doc_index=m["doc_index"], month_pos=m["month_pos"], fund=f,
                            n_categories=len(lists), n_items=sum(isinstance(i, dict) for v in lists for i in v),
                            _details=det, _m=m))
    return out


def flat(seq, body):
    rows = []
    for fe in fund_entries(seq, body):
        d = fe["_m"]["_doc"]
        _id = d.get("_id")
        oid = text(_id.get("$oid", "")) if isinstance(_id, dict) else ""
        amc = d.get("fund_name") if isinstance(d.get("fund_name"), str) else ""
        for key, label in CATEGORY_LABELS.items():
            items = fe["_details"].get(key)
            if not isinstance(items, list):
                continue
            for it in items:
                if isinstance(it, dict):
                    rows.append(dict(doc_seq=seq, doc_id=na(oid), amc=na(amc), fund=na(fe["fund"]),
                                     period=na(fe["_m"]["period"]),
                                     **{c: na(unwrap(it, k)) for c, k in zip(
                                         ("isin", "quantity", "investment_value", "name", "ticker", "sector",
                                          "industry"), ITEM_KEYS)},
                                     holding_type=label))
    return rows
