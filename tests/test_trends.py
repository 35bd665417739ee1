"""Trend jobs against brute-force computations."""

from __future__ import annotations

import datetime as dt

from helpers import tables
from oracle import assert_same
from pyspark.sql import types as T

from spikewatch.plans import trends

HIST_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("product", T.StringType()),
    T.StructField("issue_type", T.StringType()), T.StructField("window_days", T.IntegerType()),
    T.StructField("is_spike", T.BooleanType()),
])


def test_series_gap_report_matches_sql(spark):
    d = tables("sf0.01")
    assert_same(trends.series_gap_report(spark, d), trends.SERIES_GAP_REPORT_SQL, d)


def test_persistence_streaks(spark):
    # A spike history made up for the test.
    months = [dt.date(2025, m, 28) for m in range(1, 7)]
    flags = {
        "running": [False, True, False, True, True, True],
        "ended": [True, True, True, True, True, False],
        "never": [False] * 6,
        "always": [True] * 6,
    }
    rows = [(a, p, "T", 7, f) for p, fs in flags.items() for a, f in zip(months, fs)]
    rows += [(months[2], "stopped", "T", 7, True)]  # not scored in the latest month
    hist = spark.createDataFrame(rows, HIST_SCHEMA)
    got = {r["product"]: r for r in trends.persistence(hist).collect()}
    assert (got["running"]["current_streak"], got["running"]["flagged_months"]) == (3, 4)
    assert got["ended"]["current_streak"] == 0 and got["ended"]["last_flagged_as_of"] == months[4]
    assert got["never"]["current_streak"] == 0 and got["never"]["last_flagged_as_of"] is None
    assert got["always"]["current_streak"] == 6
    assert got["stopped"]["current_streak"] == 0 and got["stopped"]["latest_as_of"] == months[-1]


def test_streak_of_a_window_that_a_part_month_has_not_reached(spark):
    # A spike history made up for the test; it ends on the 10th.
    days = [dt.date(2025, 4, 28), dt.date(2025, 5, 28), dt.date(2025, 6, 10)]
    rows = [(d, "P", "T", w, True) for d in days for w in (7, 28) if w <= d.day]
    got = {r["window_days"]: r["current_streak"] for r in trends.persistence(spark.createDataFrame(rows, HIST_SCHEMA)).collect()}
    assert got == {7: 3, 28: 2}


def test_spike_persistence_runs_on_tables(spark):
    out = trends.spike_persistence(spark, tables("sf0.01")).collect()
    assert out and all(r["current_streak"] <= r["flagged_months"] <= r["months_scored"] for r in out)


def test_account_insights_equal_insights_of_each_account_alone(spark):
    from pyspark.sql import functions as F

    from spikewatch.operators import marts as mart_ops
    from spikewatch.operators.detect import mtd_scores
    from spikewatch.operators.staging import dated_rows, stage_daily
    from spikewatch.plans import accounts
    from spikewatch.sources.tables import read_daily

    d = tables("sf0.01")
    out = accounts.account_monthly_insights(spark, d)
    daily = read_daily(spark, d)
    top = [r[0] for r in daily.groupBy("account_id").count().orderBy(F.desc("count"), "account_id").limit(2)
           .collect()]
    cols = [c for c in out.columns if c != "account_id"]
    for acc in top:
        mine = daily.where(F.col("account_id") == acc)
        facts = mart_ops.monthly_facts(stage_daily(mine))
        alone = mart_ops.insights(facts, mtd_scores(dated_rows(mine), "2025-06-24"), "2025-06-24")
        got = sorted(map(tuple, out.where(F.col("account_id") == acc).select(*cols).collect()), key=repr)
        want = sorted(map(tuple, alone.select(*cols).collect()), key=repr)
        assert got == want


def test_account_history_equals_history_of_each_account_alone(spark, scratch_dir):
    from pyspark.sql import functions as F

    from spikewatch.operators.staging import stage_daily
    from spikewatch.operators import marts as mart_ops
    from spikewatch.plans import accounts, runs
    from spikewatch.sources.tables import read_daily

    d = tables("sf0.01")
    out = accounts.account_spike_history(spark, d, out_dir=scratch_dir + "/acc")
    daily = read_daily(spark, d)
    facts_all = mart_ops.monthly_facts(stage_daily(daily))
    last = facts_all.agg(F.max("month_end_observed")).first()[0]
    acc = daily.groupBy("account_id").count().orderBy(F.desc("count"), "account_id").first()[0]
    alone = runs.history_scores(mart_ops.monthly_facts(stage_daily(daily.where(F.col("account_id") == acc))), last)
    cols = [c for c in alone.columns]
    got = sorted(map(tuple, out.where(F.col("account_id") == acc).select(*cols).collect()), key=repr)
    want = sorted(map(tuple, alone.select(*cols).collect()), key=repr)
    assert got == want and got


def test_account_persistence_agrees_with_its_history(spark):
    from pyspark.sql import functions as F

    out = trends.account_spike_persistence(spark, tables("sf0.01"))
    rows = out.collect()
    assert rows and all(r["current_streak"] <= r["flagged_months"] <= r["months_scored"] for r in rows)
    assert out.select("account_id", "product", "issue_type", "window_days").distinct().count() == len(rows)
    assert out.agg(F.countDistinct("latest_as_of")).first()[0] == 1
