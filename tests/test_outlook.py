"""Replayed runs against the detector itself, forecasts at month-end, episodes and the synthetic feed."""

from __future__ import annotations

import datetime as dt

import numpy as np
from helpers import frame, tables
from oracle import normalized
from pyspark.sql import functions as F

from spikewatch.operators import replay, scenarios
from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores
from spikewatch.operators.reports import reported_spikes
from spikewatch.operators.staging import counted_rows
from spikewatch.plans import arrivals, monitor, outlook
from spikewatch.plans import scenarios as scenario_jobs
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily


def test_replayed_runs_equal_the_detector(spark):
    d = tables("sf0.01")
    rows = counted_rows(read_daily(spark, d))
    mondays = [dt.date(2025, 6, 2), dt.date(2025, 6, 23), dt.date(2024, 2, 12)]
    runs = [(replay.weekly_run_number(m), m) for m in mondays] + [(replay.ALL_LOADED, dt.date(2024, 2, 29))]
    got = replay.replay_scores(replay.month_sums(rows, replay.first_weekly_run(F.col("loaded_at"))), runs)
    want = [(*r[:2], replay.ALL_LOADED, dt.date(2024, 2, 29), *r[2:]) for r in mtd_scores(rows, dt.date(2024, 2, 29)).collect()]
    for m in mondays:
        known = arrivals.point_in_time_scores(spark, d, m, f"{m}T07:00:00Z")
        want += [(*r[:2], replay.weekly_run_number(m), m, *r[2:]) for r in known.collect()]
    assert normalized(got.collect()) == normalized(want)


def test_first_weekly_run_is_the_next_monday_morning(spark):
    times = {"2025-06-23T07:00:00Z": 0, "2025-06-23T07:00:00.000001Z": 1, "2025-06-16T07:00:00.000001Z": 0, "2025-06-29T00:00:00Z": 1}
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", replay.first_weekly_run(F.to_timestamp("t")).alias("n"))
    first = replay.weekly_run_number(dt.date(2025, 6, 23))
    assert {r["t"]: r["n"] - first for r in rows.collect()} == times


def test_forecast_on_the_last_day_is_the_count(spark):
    rows = outlook.month_end_forecast(spark, tables("sf0.01"), "2025-05-31").collect()
    known = [r for r in rows if r["forecast_total"] is not None]
    assert known and all(r["forecast_total"] == r["current_count"] and r["share_by_now"] == 1 for r in known)


def test_spike_lines_are_read_back(spark):
    text = ("Compliance MTD\n\nTEAM setup is up.\n── Raw Spike Data ──\n product  issue_type  window_days  current_count  hist_mean  z_score\r\n"
            "  Team  Setup  7  12  3.5  2.1\r  Team  Login / MFA  7  12  3.5  high\n\nAdd-on: Insights   Setup  14  -1  3  -2.0  ")
    docs = spark.createDataFrame([(1, "g", dt.date(2025, 6, 9), text), (2, "g", None, None), (3, "g", None, "no table  a  b  1  2  3")],
                                 "report_id long, report_group string, as_of date, text string")
    found = [tuple(r)[1:2] + tuple(r)[4:] for r in reported_spikes(docs).orderBy("line_no").collect()]
    assert found == [(1, "Team", "Setup", 7, 12, 3.5, 2.1, True), (2, "Add-on: Insights", "Setup", 14, -1, 3.0, -2.0, False)]


def test_poisson_chances(spark):
    for mean in (0.0, 0.3, 4.0, 900.0):
        table = spark.range(1).select(scenarios.poisson_chances(F.lit(mean)).alias("c"))
        drawn = spark.range(20_000).withColumn("u", scenarios.uniform("id")).crossJoin(table).select(
            F.size(F.filter("c", lambda c: c <= F.col("u"))).alias("n"))
        n = np.array([r["n"] for r in drawn.collect()], float)
        assert abs(n.mean() - mean) <= 5 * np.sqrt(mean / len(n)) and abs(n.var() - mean) <= 0.06 * mean


def test_synthetic_feed_keeps_its_rates_and_feeds_the_monitor(spark, scratch_dir):
    d = tables("sf0.01")
    feed = scenario_jobs.synthetic_daily_feed(spark, d, out_dir=scratch_dir)
    sums = feed.groupBy(*PRODUCT_KEYS).agg(F.sum("issue_count").alias("n"), F.sum("expected_count").alias("e")).collect()
    assert sums and all(abs(r["n"] - r["e"]) <= 5 + 5 * r["e"] ** 0.5 for r in sums)
    keys = ["date", "account_id", *PRODUCT_KEYS]
    assert feed.select(*keys).distinct().count() == feed.count() == feed.select("account_id", *PRODUCT_KEYS).distinct().count() * 601
    again = scenario_jobs.synthetic_daily_feed(spark, d, out_dir=scratch_dir + "/again")
    other = scenario_jobs.synthetic_daily_feed(spark, d, seed=1, out_dir=scratch_dir + "/other")
    total = F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)"))
    assert feed.agg(total).first() == again.agg(total).first() != other.agg(total).first()
    assert monitor.daily_scores(spark, storage.latest_version(spark, scratch_dir)).where("current_count > 0").count() > 0


def test_episode_of_a_made_up_burst(spark, monkeypatch):
    as_of = dt.date(2024, 3, 20)
    days = [as_of - dt.timedelta(days=i) for i in range(580)]
    rows = [(x, "P", "T", 30 if dt.date(2024, 3, 11) <= x <= dt.date(2024, 3, 14) else 0 if x >= dt.date(2024, 3, 1)
             else x.day % 3 + x.month % 2) for x in days]
    monkeypatch.setattr(outlook, "read_daily", lambda *_: frame(spark, rows).withColumn("date", F.col("issue_date").cast("string")).drop("issue_date"))
    row = outlook.spike_onset_dates(spark, "", as_of).first()
    assert (row["started_on"], row["ended_on"], row["ongoing"], row["issues"]) == (dt.date(2024, 3, 11), dt.date(2024, 3, 14), False, 120)
