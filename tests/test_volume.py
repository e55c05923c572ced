"""Volume anomalies against a brute-force pandas computation."""

import math

import numpy as np
import pandas as pd

from tidemark.operators.volume import HOUR_MS, volume_anomalies

BASE_MS = 1740787200000  # 2025-03-01 00:00 UTC


def _changes(spark):
    rows = []
    rng = np.random.default_rng(7)
    for day in range(10):
        for hour in range(24):
            n = int(rng.integers(4, 8))
            if (day, hour) == (6, 13):
                n = 60  # a burst
            if (day, hour) == (3, 2):
                n = 0  # an outage: the hour has no rows at all
            rows += [(BASE_MS + (day * 24 + hour) * HOUR_MS + i * 1000,) for i in range(n)]
    rows.append((None,))  # a change without a time is left out
    return spark.createDataFrame(rows, "gwcbi___connector_ts_ms bigint")


def _expected(pdf, threshold=3.5):
    hours = (pdf["gwcbi___connector_ts_ms"].dropna() // HOUR_MS).astype("int64")
    counts = hours.value_counts()
    full = pd.Series(0, index=range(hours.min(), hours.max() + 1))
    full.loc[counts.index] = counts.values
    out = {}
    for hod in range(24):
        s = full[[h for h in full.index if h % 24 == hod]]
        med = float(np.median(s))
        mad = float(np.median(np.abs(s - med)))
        scale = max(1.4826 * mad, math.sqrt(max(med, 1.0)))
        for h, v in s.items():
            out[h] = (v, (v - med) / scale, abs((v - med) / scale) > threshold)
    return out


def test_matches_brute_force(spark):
    df = _changes(spark)
    got = volume_anomalies({"T": df}).collect()
    want = _expected(df.toPandas())
    assert len(got) == len(want)
    for r in got:
        hour = int(r["hour_start"].timestamp() // 3600) if r["hour_start"].tzinfo else int(
            (r["hour_start"] - pd.Timestamp("1970-01-01").to_pydatetime()).total_seconds() // 3600
        )
        v, score, flagged = want[hour]
        assert r["changes"] == v
        assert math.isclose(r["score"], score, rel_tol=1e-9, abs_tol=1e-9)
        assert r["is_anomaly"] == flagged
    flagged = {(r["hour_start"].day, r["hour_start"].hour) for r in got if r["is_anomaly"]}
    assert (7, 13) in flagged
