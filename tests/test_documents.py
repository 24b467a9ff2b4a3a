"""Document jobs against plain-Python readings of the same rules."""

import collections
import datetime
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundlens.operators import documents
from fundlens.sources import fund_json
from fundlens.sources.tables import FUND_DOCS_SCHEMA
from tests import brute_docs
from tests.helpers import assert_same, rows_of, spark_rows

# An invented two-manager export with misshapen branches: a non-object item,
# an unknown category key, a NaN-wrapped category, a NaN value, a fund whose
# value is a string, an empty data array, a document without months, a
# string _id, a repeated key whose last value wins, and a cut-off body.
SAMPLE = [
    json.dumps([
        {"_id": {"$oid": "a1"}, "fund_name": "Alder", "holdings": [
            {"year_month": "2024_06", "data": {
                "Growth": {
                    "equity_listed": [
                        {"ISIN": "X1", "NAME": "Acme Ltd", "QUANTITY": {"$numberLong": "100"}, "MARKET CAP": 600,
                         "TICKER": "ACME", "SECTOR": "Tech", "INDUSTRY": "Software"},
                        {"ISIN": "X2", "NAME": "Birch Limited", "QUANTITY": 32.0,
                         "MARKET CAP": {"$numberDouble": "300.0"}, "TICKER": "BIRCH", "SECTOR": "Energy",
                         "INDUSTRY": "Oil"},
                        7],
                    "dericatives_futures": [{"NAME": "Acme Ltd. June 2024 Future", "QUANTITY": -40, "MARKET CAP": -240}],
                    "derivatives_futures": [{"NAME": "Ignored: unknown key", "MARKET CAP": 999}],
                    "reits": {"$numberDouble": "NaN"},
                    "margin": [{"NAME": "Margin", "MARKET CAP": {"$numberDouble": "NaN"}}, {}],
                    "repo": [{"NAME": "Overnight repo", "MARKET CAP": 350}]},
                "Skipped": "not an object"}},
            {"year_month": "2024_07", "data": []},
            5]},
        "loose element",
        {"_id": "plain", "fund_name": 17, "holdings": [{"year_month": None, "data": {"Solo": {"t_bills": [{"NAME": "TB"}]}}}]},
    ]),
    '{"fund_name": "Fir", "holdings": {"$numberDouble": "NaN"}}',
    '{"_id": {"$oid": "d1"}, "fund_name": "Dup", "holdings": [{"year_month": "2024_01", "data": '
    '{"F": {"repo": [{"NAME": "first"}]}, "F": {"repo": [{"NAME": "last"}, {"NAME": "x"}]}}}]}',
    '{"_id": {"$oid": "cut"}, "fund_name": "Cut", "holdings": [',
]


@pytest.fixture(scope="module")
def sample(spark):
    frame = pd.DataFrame({
        "doc_seq": range(len(SAMPLE)),
        "source_file": "sample.json",
        "loaded_at": pd.Timestamp("2024-07-05"),
        "body": SAMPLE,
    })
    return spark.createDataFrame(frame, FUND_DOCS_SCHEMA)


def _bodies(df):
    return [(r["doc_seq"], r["body"]) for r in df.select("doc_seq", "body").collect()]


def test_flatten_sample(spark, sample):
    got = fund_json.flatten_documents(sample)
    want = [r for s, b in _bodies(sample) for r in brute_docs.flat(s, b)]
    assert len(want) == 9
    assert_same(spark_rows(got), rows_of(want, got.columns), "flatten sample")
    by_name = {r["name"]: r for r in got.collect()}
    assert by_name["Birch Limited"]["quantity"] == "32.0"
    assert by_name["Birch Limited"]["investment_value"] == "300.0"
    assert by_name["Margin"]["investment_value"] is None
    assert by_name["last"]["amc"] == "Dup" and "first" not in by_name
    assert by_name["TB"]["period"] is None and by_name["TB"]["amc"] is None and by_name["TB"]["doc_id"] is None


def test_flatten_tables_match_python(spark, sf001):
    docs = spark.read.schema(FUND_DOCS_SCHEMA).parquet(f"{sf001}/fund_docs.parquet")
    got = fund_json.flatten_documents(docs)
    want = [r for s, b in _bodies(docs) for r in brute_docs.flat(s, b)]
    assert_same(spark_rows(got), rows_of(want, got.columns), "flatten sf0.01")


@pytest.mark.parametrize("which", ["sample", "tables"])
def test_document_views(spark, sample, sf001, which):
    docs = sample if which == "sample" else spark.read.schema(FUND_DOCS_SCHEMA).parquet(f"{sf001}/fund_docs.parquet")
    bodies = _bodies(docs)
    months = documents.month_entries(docs)
    want_m = [m for s, b in bodies for m in brute_docs.month_entries(s, b)]
    assert_same(spark_rows(months), rows_of(want_m, months.columns), "month entries")
    funds = documents.fund_entries(docs)
    want_f = [f for s, b in bodies for f in brute_docs.fund_entries(s, b)]
    assert_same(spark_rows(funds), rows_of(want_f, funds.columns), "fund entries")
    unknown = collections.defaultdict(lambda: [0, 0])
    for f in want_f:
        for k, v in f["_details"].items():
            if k not in fund_json.CATEGORY_LABELS:
                unknown[k][0] += 1
                unknown[k][1] += len(v) if isinstance(v, list) else 0
    got_u = documents.unknown_category_keys(docs)
    want_u = [dict(category_key=k, n_funds=a, n_items=b) for k, (a, b) in unknown.items()]
    assert_same(spark_rows(got_u), rows_of(want_u, got_u.columns), "unknown keys")
    val = documents.document_validation(docs)
    want_v = []
    for s, b in bodies:
        docs_ = brute_docs.documents(b)
        n = len(brute_docs.flat(s, b))
        status = "bad_json" if docs_ is None else ("empty" if n == 0 else "ok")
        want_v.append(dict(doc_seq=s, status=status, n_documents=len(docs_ or []), n_lines=n))
    assert_same(spark_rows(val), rows_of(want_v, val.columns), "validation")


def test_quarantine_keeps_bad_bodies(spark, sample):
    bad = fund_json.quarantine_rows(fund_json.flatten_bodies(sample)).collect()
    assert [r["doc_seq"] for r in bad] == [3]


def _loaded(spark, bodies):
    """Made-up bodies as loaded rows, one a day."""
    rows = [(k, "made-up.json", datetime.datetime(2024, 7, 1 + k % 30), b) for k, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FUND_DOCS_SCHEMA)


def _doc(items, oid="a", fund="Growth", month="2024_06"):
    months = [] if items is None else [{"year_month": month, "data": {fund: {"equity_listed": items}}}]
    return json.dumps({"_id": {"$oid": oid}, "fund_name": "Alder", "holdings": months})


def _plain_restatements(flattened):
    """The same comparison with one counter of lines per version."""
    versions, lines = {}, collections.defaultdict(collections.Counter)
    for r in flattened:
        if r.kind == "document" and r.oid is not None:
            key = (r.oid, r.loaded_at, r.doc_seq)
            versions[key] = max(versions.get(key, 0), r.doc_index)
    for r in flattened:
        if r.kind == "line" and versions.get((r.oid, r.loaded_at, r.doc_seq)) == r.doc_index:
            lines[r.oid, r.doc_seq][tuple(r)[7:]] += 1
    out = []
    ordered = sorted(versions)
    for before, after in zip(ordered, ordered[1:]):
        if before[0] == after[0]:
            old, new = lines[before[0], before[2]], lines[after[0], after[2]]
            for group in {(x[2], x[3]) for x in old + new}:
                side = [[(n, x) for x, n in c.items() if (x[2], x[3]) == group] for c in (old, new)]
                n_added = sum(n for x, n in (new - old).items() if (x[2], x[3]) == group)
                n_removed = sum(n for x, n in (old - new).items() if (x[2], x[3]) == group)
                if n_added or n_removed:
                    values = [sum(n * float(x[6] or 0) for n, x in own) for own in side]
                    out.append((after[0], after[2], before[2], *group, n_added, n_removed, *values))
    return out
