"""Jobs that combine or inspect the two vendor feeds, against direct readings of the inputs.

The payload side comes from the DuckDB statement of the clean payload bars;
the CSV side from the line-by-line reader in ``tests.csv_plain``; the
schema report from parsing every body with Python's ``json`` module.
"""

import json
import math
from collections import Counter

import pandas as pd
import pytest

from crossmark.plans import fetch_jobs as FJ
from crossmark.plans import fetch_sql as Q
from crossmark.sources import tables
from tests.compare import assert_same, duck
from tests.csv_plain import read_file

DECLARED = ["date", "open", "high", "low", "close", "volume"]


def _csv_rows(spark, base):
    rows = []
    for f in tables.bar_csv_files(spark, base).collect():
        good, _ = read_file(f["file_id"], f["ticker"], f["content"])
        rows += [(*g, f["uploaded_at"]) for g in good]
    cols = ["file_id", "line_no", "ticker", "datetime", "open", "high", "low", "close", "volume", "uploaded_at"]
    out = pd.DataFrame(rows, columns=cols)
    out["volume"] = out["volume"].astype("Int64")
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_payload_schema_drift(spark, request, folder):
    base = request.getfixturevalue(folder)
    skipped = set(duck(base, Q.SKIPPED_TICKERS_SQL)["payload_id"])
    elements, present, nulls = Counter(), Counter(), Counter()
    for p in tables.quote_payloads(spark, base).collect():
        if p["payload_id"] in skipped:
            continue
        for e in json.loads(p["body"])["historicalData"]:
            elements[p["run_id"]] += 1
            for k, v in (e or {}).items():
                present[(p["run_id"], k)] += 1
                nulls[(p["run_id"], k)] += v is None
    keys = set(present) | {(r, f) for r in elements for f in DECLARED}
    expected = pd.DataFrame(
        [
            (r, f, f in DECLARED, present[(r, f)], nulls[(r, f)], elements[r] - present[(r, f)])
            for r, f in sorted(keys)
        ],
        columns=["run_id", "field", "declared", "present", "nulls", "missing"],
    )
    assert_same(FJ.payload_schema_drift(spark, base), expected)
