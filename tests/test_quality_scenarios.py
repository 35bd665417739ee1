"""Small dirty inputs for the checks, quarantine routing, dedup merges and scenarios."""

from __future__ import annotations

import datetime as dt

from spikewatch.operators import dedup, quality, scenarios
from spikewatch.operators.detect import mtd_scores
from spikewatch.sources.tables import DAILY_ISSUES_SCHEMA

TS = dt.datetime(2025, 6, 2, 6, 0)
# Feed rows, catalogues and rules in these tests are made up for the test.


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_ISSUES_SCHEMA)


def _catalogues(spark):
    products = spark.createDataFrame([("Basic",), ("Team",)], "product string")
    types = spark.createDataFrame([("Setup",), ("Invoicing",)], "issue_type string")
    return [("product", products, "product"), ("issue_type", types, "issue_type")], products, types


def test_null_and_unknown_product(spark):
    rows = [("2025-06-01", 1, "Basic", "Setup", 1, TS), ("2025-06-01", 1, None, "Setup", 1, TS),
            ("2025-06-01", 1, "basic ", "Setup", 1, TS), ("2025-06-01", 1, "basic ", "Setup", 1, TS)]
    pairs, _, _ = _catalogues(spark)
    nulls = {r["column_name"]: r["null_rows"] for r in quality.null_counts(_daily(spark, rows)).collect()}
    assert nulls["product"] == 1 and nulls["issue_type"] == 0
    bad = [tuple(r) for r in quality.accepted_value_violations(_daily(spark, rows), pairs).collect()]
    assert bad == [("product", "basic ", 2)]


def test_quarantine_reasons_and_partition(spark):
    rows = [("2025-06-01", 1, "Basic", "Setup", 1, TS),
            ("06/01/2025", 1, "Basic", "Setup", -1, TS),
            (" 2025-06-32", 1, None, "Misc", None, TS),
            ("2025-06-01 ", 1, "Team", "Invoicing", 0, TS)]
    _, products, types = _catalogues(spark)
    out = quality.quarantine_reasons(_daily(spark, rows), products, types).collect()
    reasons = {r["date"]: r["reasons"] for r in out}
    assert reasons["2025-06-01"] == [] and reasons["2025-06-01 "] == []
    assert reasons["06/01/2025"] == ["bad_date", "negative_count"]
    assert reasons[" 2025-06-32"] == ["bad_date", "null_count", "null_product", "unknown_issue_type"]
    assert len(out) == len(rows)


def test_key_duplicates(spark):
    later = TS + dt.timedelta(days=3)
    rows = [("2025-06-01", 1, "Basic", "Setup", 1, TS), ("2025-06-01", 1, "Basic", "Setup", 1, TS),
            ("2025-06-01", 1, "Basic", "Setup", 4, later), ("2025-06-01", 1, None, None, None, TS),
            ("2025-06-01", 1, None, None, 2, TS), ("2025-06-02", 1, "Basic", "Setup", 1, TS)]
    out = {(r["date"], r["product"]): r for r in quality.key_duplicates(_daily(spark, rows),
                                                                         ["date", "account_id", "product",
                                                                          "issue_type"]).collect()}
    r = out[("2025-06-01", "Basic")]
    assert (r["row_count"], r["distinct_counts"], r["exact_repeat"], r["last_loaded_at"]) == (3, 2, True, later)
    n = out[("2025-06-01", None)]
    assert (n["row_count"], n["distinct_counts"], n["exact_repeat"]) == (2, 1, False)
    assert len(out) == 2


def test_merge_is_idempotent_and_order_free(spark):
    t0, t1 = TS, TS + dt.timedelta(hours=1)
    rows = [(1, "2025-06-01", 5, t0), (1, "2025-06-01", 7, t1), (1, "2025-06-01", None, t1),
            (2, "2025-06-01", None, t0)]
    df = spark.createDataFrame(rows, "k long, d string, issue_count int, loaded_at timestamp")
    keys, order = ["k", "d"], dedup.DAILY_VERSION_ORDER
    once = sorted(map(tuple, dedup.merge_latest(None, df, keys, order).collect()))
    assert once == [(1, "2025-06-01", 7, t1), (2, "2025-06-01", None, t0)]
    first, second = df.where("issue_count = 7"), df.where("issue_count IS NULL OR issue_count <> 7")
    staged = dedup.merge_latest(dedup.merge_latest(None, first, keys, order), second, keys, order)
    again = dedup.merge_latest(staged, df, keys, order)
    assert sorted(map(tuple, again.collect())) == once


def test_first_rule_wins_and_planted_spike_is_caught(spark):
    rules = spark.createDataFrame(
        [(1, "Basic", "Setup", 2025, 6, 6.0), (2, "Basic", "Setup", 2025, 6, 0.5), (3, "Team", "Setup", 2025, 5, 2.0)],
        "rule_order int, product string, issue_type string, year int, month int, multiplier double")
    res = {(r["product"], r["month"]): r for r in scenarios.resolve_scenarios(rules).collect()}
    assert (res[("Basic", 6)]["multiplier"], res[("Basic", 6)]["winning_rule"], res[("Basic", 6)]["rules"]) \
        == (6.0, 1, 2)
    base = [(dt.date(2025, 6, 1), "Basic", "Setup", 5)]
    for k in range(1, 19):
        y, m = divmod(2025 * 12 + 5 - k, 12)
        base.append((dt.date(y, m + 1, 1), "Basic", "Setup", 4 + k % 3))
    rows = spark.createDataFrame(base, "issue_date date, product string, issue_type string, issue_count int")
    plain = mtd_scores(rows, dt.date(2025, 6, 28)).where("window_days = 7").first()
    planted = mtd_scores(scenarios.planted_counts(rows, rules), dt.date(2025, 6, 28)).where("window_days = 7").first()
    assert not plain["is_spike"] and planted["is_spike"] and planted["current_count"] == 30
    assert planted["z_score"] >= 5


def test_half_up_rounding_of_planted_counts(spark):
    rules = spark.createDataFrame([(1, "Basic", "Setup", 2025, 6, 2.5)],
                                  "rule_order int, product string, issue_type string, year int, month int, "
                                  "multiplier double")
    rows = spark.createDataFrame([(dt.date(2025, 6, 1), "Basic", "Setup", c) for c in (1, 3, None)],
                                 "issue_date date, product string, issue_type string, issue_count int")
    got = sorted((r["issue_count"] is None, r["issue_count"]) for r in scenarios.planted_counts(rows, rules).collect())
    assert got == [(False, 3), (False, 8), (True, None)]


def test_calendar_spine_is_dense(spark):
    _, products, types = _catalogues(spark)
    rows = spark.createDataFrame([(dt.date(2025, 6, 2), "Basic", "Setup", 3), (dt.date(2025, 6, 2), "Basic", "Setup", 4),
                                  (dt.date(2025, 6, 2), "Ghost", "Setup", 9)],
                                 "issue_date date, product string, issue_type string, issue_count int")
    out = scenarios.calendar_spine(rows, products, types, dt.date(2025, 6, 1), dt.date(2025, 6, 3))
    got = {(r[0], r[1], r[2]): r[3] for r in out.collect()}
    assert len(got) == 3 * 2 * 2
    assert got[(dt.date(2025, 6, 2), "Basic", "Setup")] == 7 and sum(got.values()) == 7


def test_window_rows_cover_whole_month_when_days_exceed_it(spark):
    from spikewatch.operators.windows import mtd_filter

    rows = spark.createDataFrame([(dt.date(2024, 2, d),) for d in (1, 14, 28, 29)] + [(dt.date(2024, 3, 1),)],
                                 "issue_date date")

    def got(n):
        return sorted(r[0].day for r in mtd_filter(rows, 2024, 2, n).collect())

    assert got(14) == [1, 14] and got(31) == [1, 14, 28, 29] and got(1) == [1]


def test_state_merge_job_is_safe_to_rerun(spark, scratch_dir):
    import os

    from helpers import tables

    from spikewatch.plans import events

    d = tables("sf0.01")
    path = os.path.join(scratch_dir, "state")
    first = sorted(map(tuple, events.issue_event_dedup(spark, d, out_dir=path).collect()))
    again = sorted(map(tuple, events.issue_event_dedup(spark, d, out_dir=path).collect()))
    assert first == again and len(first) == len({r[0] for r in first})
