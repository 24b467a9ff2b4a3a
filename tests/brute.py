"""Plain-Python versions of the netting rules, written for clarity rather than speed.

Tests run them on the same rows as the Spark jobs and compare the results.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import SparkSession

from fundlens.functions.text import NA_TOKENS, clean_derivative_name

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)


def na(v):
    return None if v is None or v in NA_TOKENS else v


def number(v):
    if v is None or not NUMBER.match(v):
        return None
    return float(v.strip(" \t\n\r\f\v"))


def junk(v):
    return v is not None and not NUMBER.match(v)


def clean_names(names):
    """Issuer name of each contract name, as the library cleans it; that rule is tested with literal names."""
    known = sorted({n for n in names if n is not None})
    df = SparkSession.active().createDataFrame([(n,) for n in known], "name string")
    cleaned = [r[0] for r in df.select(clean_derivative_name("name")).collect()]
    return dict(zip(known, cleaned)) | {None: None}


def pct(qs, qf):
    if qs == 0:
        return None
    return f"{abs(qf / qs) * 100:.2f}%"


def net_positions(lines: pd.DataFrame) -> list[dict]:
    rows = [{k: (na(v) if k not in ("line_id",) else v) for k, v in r.items()} for r in lines.to_dict("records")]
    issuers = clean_names(r["name"] for r in rows)
    stocks, derivs = [], []
    for r in rows:
        if junk(r["quantity"]) or junk(r["investment_value"]):
            continue
        if r["holding_type"] == "Equity Listed" and r["sector"] and r["ticker"] and r["industry"]:
            stocks.append(r)
        elif r["holding_type"] in ("Futures", "Options"):
            d = dict(r)
            d["name"] = issuers[r["name"]]
            derivs.append(d)
    by_key = {}
    for d in derivs:
        by_key.setdefault((d["amc"], d["fund"], d["period"], d["name"]), []).append(d)
    out, matched = [], set()
    for s in stocks:
        key = (s["amc"], s["fund"], s["period"], s["name"])
        partners = by_key.get(key, []) if s["name"] is not None else []
        for d in partners or [None]:
            if d is not None:
                matched.add(d["line_id"])
            out.append((s, d))
    for d in derivs:
        if d["line_id"] not in matched:
            out.append((None, d))
    res = []
    for s, d in out:
        base = s or d
        res.append({
            "stock_line_id": s["line_id"] if s else None,
            "fno_line_id": d["line_id"] if d else None,
            "amc": base["amc"], "fund": base["fund"], "period": base["period"], "name": base["name"],
            "ticker_stock": s["ticker"] if s else None,
            "sector_stock": s["sector"] if s else None,
            "industry_stock": s["industry"] if s else None,
            "quantity_stock": (number(s["quantity"]) if s else None) or 0.0,
            "investment_value_stock": (number(s["investment_value"]) if s else None) or 0.0,
            "quantity_fno": (number(d["quantity"]) if d else None) or 0.0,
            "investment_value_fno": (number(d["investment_value"]) if d else None) or 0.0,
        })

    def sort_key(r):
        return tuple((v is None, v if v is not None else 0) for v in
                     (r["amc"], r["fund"], r["period"], r["stock_line_id"], r["fno_line_id"]))

    groups = {}
    for r in sorted(res, key=sort_key):
        if r["name"] is not None:
            groups.setdefault(r["name"], []).append(r)
    for members in groups.values():
        for col in ("ticker_stock", "sector_stock", "industry_stock"):
            last = None
            for r in members:
                if r[col] is None:
                    r[col] = last
                else:
                    last = r[col]
            nxt = None
            for r in reversed(members):
                if r[col] is None:
                    r[col] = nxt
                else:
                    nxt = r[col]
    for r in res:
        r["net_position"] = r["quantity_stock"] + r["quantity_fno"]
        r["pct_hedged"] = pct(r["quantity_stock"], r["quantity_fno"])
    return res
