"""Property tests: rounding forms against NumPy and DuckDB, the detector against a
plain-Python brute force on random small series."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
from helpers import ROW_SCHEMA
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spikewatch.functions.numeric import round_half_away, round_half_even
from spikewatch.operators.detect import mtd_scores

FINITE = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(FINITE, min_size=1, max_size=40))
def test_half_even_matches_numpy(spark, xs):
    xs = xs + [x / 1000 for x in range(1000, 1100, 5)] + [2.675, 1.015, -0.005, 0.125]
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    want = [float(np.round(np.float64(x), 2)) + 0.0 for x in xs]
    assert got == want


@SETTINGS
@given(st.lists(FINITE, min_size=1, max_size=40))
def test_half_away_matches_duckdb(spark, xs):
    xs = xs + [2.675, 1.015, -2.5, 0.5, -0.125, 10.005]
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    con = duckdb.connect()
    want = [con.execute("SELECT round(?::DOUBLE, 2) + 0.0", [x]).fetchall()[0][0] for x in xs]
    assert got == want


def _brute(rows, as_of, history=18):
    """The detector written out directly: dense history lists and NumPy statistics."""
    day = as_of.day
    windows = [w for w in (7, 14, 21, 28) if w <= day] or [day]
    series = {(p, t) for _, p, t, _ in rows}
    out = {}
    for p, t in series:
        for w in windows:
            def wsum(k):
                idx = as_of.year * 12 + as_of.month - 1 - k
                y, m = idx // 12, idx % 12 + 1
                if p is None or t is None:
                    return 0
                return sum(c for d, pp, tt, c in rows if pp == p and tt == t and c is not None
                           and d.year == y and d.month == m and d.day <= w)
            cur = wsum(0)
            hist = [wsum(k) for k in range(1, history + 1)]
            mean = np.mean(hist)
            std = np.std(hist, ddof=1)
            z = (cur - mean) / std if std > 0 else 0.0
            pct = (cur - mean) / mean * 100 if mean > 0 else 0.0
            out[(p, t, w)] = (cur, round(mean, 2) + 0.0, round(std, 2) + 0.0, round(z, 2) + 0.0,
                              round(pct, 1) + 0.0, bool(z >= 2.0))
    return out


ROW = st.tuples(
    st.integers(min_value=0, max_value=22),   # months back
    st.integers(min_value=1, max_value=28),   # day
    st.sampled_from(["A", "B", "a", None]),
    st.sampled_from(["X", "Y"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=60), st.sampled_from([3, 10, 16, 24, 28]))
def test_detector_matches_brute_force(spark, raw, as_of_day):
    as_of = dt.date(2025, 6, as_of_day)
    rows = []
    for k, dday, p, t, c in raw:
        idx = as_of.year * 12 + as_of.month - 1 - k
        rows.append((dt.date(idx // 12, idx % 12 + 1, dday), p, t, c))
    got = {(r["product"], r["issue_type"], r["window_days"]):
           (r["current_count"], r["hist_mean"], r["hist_std"], r["z_score"], r["pct_above_mean"], r["is_spike"])
           for r in mtd_scores(spark.createDataFrame(rows, ROW_SCHEMA), as_of).collect()}
    want = _brute(rows, as_of)
    assert got.keys() == want.keys()
    for k in want:
        g, e = got[k], want[k]
        assert g[0] == e[0] and g[5] == e[5], (k, g, e)
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(g[1:5], e[1:5])), (k, g, e)
