"""Approximate queries against exact brute force: error bounds and rank rules."""

import os

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from tidemark.plans import feed

SCALES = ["sf0.01", "odd"]


def _table(name, scale):
    return pd.read_parquet(os.path.join(data_dir(), scale, f"{name}.parquet"))


def _rank_ok(values, got, q, slack):
    """``got`` is an actual value whose rank is within ``slack`` of q * n."""
    s = np.sort(np.asarray(values))
    if got not in set(s.tolist()):
        return False
    lo = np.searchsorted(s, got, side="left")
    hi = np.searchsorted(s, got, side="right")
    target = q * len(s)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_keys_within_five_percent(spark, scale):
    got = {r["table_name"]: r["distinct_ids"] for r in feed.approx_distinct_keys(spark, os.path.join(data_dir(), scale)).collect()}
    for table, label in (("pa_policy", "PA_POLICY"), ("cl_claim", "CL_CLAIM")):
        exact = _table(table, scale)["id"].dropna().nunique()
        assert abs(got[label] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_lag_percentiles_follow_the_rank_rule(spark, scale):
    rows = feed.replication_lag_percentiles(spark, os.path.join(data_dir(), scale)).collect()
    for r in rows:
        df = _table(r["table_name"].lower(), scale)
        lags = (df["gwcbi___connector_ts_ms"] - df["gwcbi___payload_ts_ms"]).dropna().astype("int64")
        slack = max(1, 0.005 * len(lags))
        for col, q in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            assert _rank_ok(lags, r[col], q, slack), (r["table_name"], col)


@pytest.mark.parametrize("scale", SCALES)
def test_task_duration_percentiles_follow_the_rank_rule(spark, scale):
    runs = _table("task_runs", scale).drop_duplicates("query_id")
    ok = runs[(runs.state == "SUCCEEDED") & runs.query_start_time.notna() & runs.completed_time.notna()].copy()
    ok["task"] = ok["name"].str.upper()
    ok["s"] = (ok.completed_time - ok.query_start_time).dt.total_seconds()
    for r in feed.task_duration_percentiles(spark, os.path.join(data_dir(), scale)).collect():
        durations = ok.loc[ok.task == r["task"], "s"].round(6)
        slack = max(1, 0.01 * len(durations))
        for col, q in (("p50_s", 0.5), ("p95_s", 0.95)):
            assert _rank_ok(durations, round(r[col], 6), q, slack), (r["task"], col)
