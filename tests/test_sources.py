"""Raw JSON files as a document table, the result CSV writer and the holdings CSV round trip."""

import json
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import types as T

from fundlens.sources import fund_json, holdings_csv


def _flat_without_seq(docs):
    flat = fund_json.flatten_documents(docs)
    return flat.drop("doc_seq")


def test_positions_count_on_across_batches():
    files = [pd.Series(f, dtype="int64") for f in ([4, 4, 1], [1, 1], [], [1, 7, 7, 2], [2])]
    assert [list(p) for p in holdings_csv._position_in_file(iter(files))] == [[0, 1, 0], [1, 2], [], [3, 0, 1, 0], [1]]
