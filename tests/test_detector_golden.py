"""Golden cases of the month-to-date detector, computed by hand from its formulas."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import by_key, frame, month_back, series_rows
from pyspark.sql import functions as F

from spikewatch.functions.severity import severity_label
from spikewatch.operators import detect
from spikewatch.operators.windows import active_windows, comparison_periods

AS_OF = dt.date(2024, 3, 10)
# Series below are made up for the test; each month's value sits on its first day.

# (name, history values, current) -> (mean, std, z, pct, spike, severity)
CASES = [
    ("below", [8] * 9 + [12] * 9, 14, (10.0, 2.06, 1.94, 40.0, False, None)),
    ("elevated", [8] * 9 + [12] * 9, 15, (10.0, 2.06, 2.43, 50.0, True, "ELEVATED")),
    ("high", [8] * 9 + [12] * 9, 17, (10.0, 2.06, 3.4, 70.0, True, "HIGH")),
    ("critical", [8] * 9 + [12] * 9, 21, (10.0, 2.06, 5.35, 110.0, True, "CRITICAL")),
    ("drop", [8] * 9 + [12] * 9, 2, (10.0, 2.06, -3.89, -80.0, False, None)),
    ("exact threshold", [14, 6, 13, 13, 7, 7] + [10] * 12, 14, (10.0, 2.0, 2.0, 40.0, True, "ELEVATED")),
    ("flat history", [10] * 18, 100, (10.0, 0.0, 0.0, 900.0, False, None)),
    ("sparse history", [18] + [None] * 17, 10, (1.0, 4.24, 2.12, 900.0, True, "ELEVATED")),
    ("rounds up to 2", [9000] * 9 + [11000] * 9, 12054, (10000.0, 1028.99, 2.0, 20.5, False, None)),
    ("rounds up to 5", [9000] * 9 + [11000] * 9, 15141, (10000.0, 1028.99, 5.0, 51.4, True, "CRITICAL")),
]


def _rows():
    rows = []
    for name, hist, cur, _ in CASES:
        hist_rows = [(k, v) for k, v in enumerate(hist, start=1) if v is not None]
        rows.append((month_back(AS_OF, 0), name, "T", cur))
        rows += [(month_back(AS_OF, k), name, "T", v) for k, v in hist_rows]
    rows.append((month_back(AS_OF, 0), "new series", "T", 9))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    scores = detect.mtd_scores(frame(spark, _rows()), AS_OF)
    graded = scores.withColumn("severity", F.when(F.col("is_spike"), severity_label(F.col("z_score"))))
    return by_key(graded, "product")


@pytest.mark.parametrize("name,hist,cur,expected", CASES, ids=[c[0] for c in CASES])
def test_golden_case(golden, name, hist, cur, expected):
    r = golden[(name,)]
    assert r["window_days"] == 7
    assert r["current_count"] == cur
    assert (r["hist_mean"], r["hist_std"], r["z_score"], r["pct_above_mean"], r["is_spike"], r["severity"]) \
        == expected


def test_new_series_scores_zero(golden):
    r = golden[("new series",)]
    assert (r["hist_mean"], r["hist_std"], r["z_score"], r["pct_above_mean"], r["is_spike"]) == (0.0, 0.0, 0.0, 0.0,
                                                                                               False)


@pytest.mark.parametrize("day,expected", [(1, [1]), (6, [6]), (7, [7]), (13, [7]), (14, [7, 14]),
                                          (28, [7, 14, 21, 28]), (31, [7, 14, 21, 28])])
def test_active_windows(day, expected):
    assert active_windows(dt.date(2024, 1, day)) == expected


def test_history_crosses_year_end(spark):
    rows = comparison_periods(spark, dt.date(2024, 1, 15)).collect()
    p = {(r["window_days"], r["months_back"]): (r["period_year"], r["period_month"], r["label"]) for r in rows}
    assert len(rows) == 2 * 19
    assert p[(7, 0)] == (2024, 1, "January 1–7") and p[(14, 1)] == (2023, 12, "December 2023 1–14")
    assert p[(7, 18)][:2] == (2022, 7)


def test_series_only_outside_lookback_scores_zero(spark):
    as_of = dt.date(2025, 6, 28)
    rows = [(month_back(as_of, 19), "old", "T", 50), (month_back(as_of, 0), "now", "T", 3)]
    out = by_key(detect.mtd_scores(frame(spark, rows), as_of), "product", "window_days")
    assert len(out) == 8
    for w in (7, 14, 21, 28):
        r = out[("old", w)]
        assert (r["current_count"], r["hist_mean"], r["z_score"], r["is_spike"]) == (0, 0.0, 0.0, False)


def test_null_key_series_scores_zero(spark):
    rows = series_rows(AS_OF, [1] * 18, 50, product=None) + series_rows(AS_OF, [1, 2] * 9, 50)
    out = by_key(detect.mtd_scores(frame(spark, rows), AS_OF), "product")
    assert out[(None,)]["current_count"] == 0 and out[(None,)]["z_score"] == 0.0
    assert out[("P",)]["is_spike"]


def test_days_after_window_and_future_rows_ignored(spark):
    rows = series_rows(AS_OF, [1, 2] * 9, 5) + [(dt.date(2024, 3, 8), "P", "T", 100),
                                                 (dt.date(2024, 4, 1), "P", "T", 100)]
    out = by_key(detect.mtd_scores(frame(spark, rows), AS_OF), "product")
    assert out[("P",)]["current_count"] == 5


def test_null_counts_add_nothing_and_repeats_add(spark):
    rows = series_rows(AS_OF, [1, 2] * 9, 5) + [(month_back(AS_OF, 0), "P", "T", None),
                                                 (month_back(AS_OF, 0), "P", "T", 5)]
    out = by_key(detect.mtd_scores(frame(spark, rows), AS_OF), "product")
    assert out[("P",)]["current_count"] == 10


def test_result_independent_of_order_and_partitioning(spark):
    df = frame(spark, _rows())
    a = sorted(map(tuple, detect.mtd_scores(df, AS_OF).collect()))
    b = sorted(map(tuple, detect.mtd_scores(df.repartition(7).orderBy(F.rand(3)), AS_OF).collect()))
    assert a == b


def test_zero_padding_existing_series_changes_nothing(spark):
    rows = _rows()
    padded = rows + [(month_back(AS_OF, k, 2), name, "T", 0) for name, *_ in CASES for k in range(0, 19)]
    a = sorted(map(tuple, detect.mtd_scores(frame(spark, rows), AS_OF).collect()))
    b = sorted(map(tuple, detect.mtd_scores(frame(spark, padded), AS_OF).collect()))
    assert a == b


def test_no_rows_gives_typed_empty_result(spark):
    out = detect.mtd_scores(frame(spark, []), AS_OF)
    assert out.count() == 0
    assert out.columns == detect.score_columns()
    assert dict(out.dtypes)["current_count"] == "bigint" and dict(out.dtypes)["is_spike"] == "boolean"


def test_trailing_baseline_matches_dense_grid(spark):
    df = frame(spark, _rows())
    grid = detect.history_matrix(df, AS_OF)
    assert grid.count() == (len(CASES) + 1) * 19
    base = by_key(detect.trailing_baseline(df, AS_OF), "product")
    r = base[("sparse history",)]
    assert r["months_with_rows"] == 1 and r["hist_mean"] == 1.0
    assert abs(r["hist_std"] - 4.242640687119285) < 1e-12


def test_distinct_series_keeps_null_parts(spark):
    rows = [(AS_OF, "P", "T", 1), (AS_OF, "P", "T", 2), (AS_OF, None, "T", 3), (AS_OF, "P", None, None)]
    got = sorted(detect.distinct_series(frame(spark, rows)).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([("P", "T"), (None, "T"), ("P", None)], key=repr)
