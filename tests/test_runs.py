"""End-to-end runs against their building blocks, and the backfill against a brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import tables
from oracle import normalized
from pyspark.sql import functions as F

from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores
from spikewatch.operators.staging import counted_rows
from spikewatch.plans import reports, runs
from spikewatch.sources import files, storage
from spikewatch.sources.tables import read_daily


def test_backfill_equals_detector_rerun_per_month(spark, scratch_dir):
    d = tables("sf0.01")
    hist = runs.spike_history_backfill(spark, d, out_dir=scratch_dir)
    rows = counted_rows(read_daily(spark, d))
    months = sorted({(r[0].year, r[0].month) for r in rows.select("issue_date").distinct().collect()})
    last = rows.agg(F.max("issue_date")).first()[0]
    expected = []
    for y, m in months:
        as_of = min(dt.date(y, m, 28), last)
        part = mtd_scores(rows.where(F.col("issue_date") <= F.lit(as_of)), as_of, PRODUCT_KEYS)
        expected += [(as_of, *r) for r in part.collect()]
    assert normalized(hist.collect()) == normalized(expected)


def test_weekly_run_alerts_equal_chat_payloads(spark, scratch_dir):
    d = tables("sf0.01")
    got = {r["report_group"]: r["payload"] for r in runs.weekly_monitor_run(spark, d, out_dir=scratch_dir).collect()}
    want = {r["report_group"]: r["payload"] for r in reports.chat_alert_payloads(spark, d).collect()}
    assert got == want


def test_monthly_close_scores_the_closed_month(spark, scratch_dir):
    d = tables("sf0.01")
    out = runs.monthly_close_run(spark, d, dt.date(2025, 6, 1), out_dir=scratch_dir).collect()
    assert {r["as_of"] for r in out} == {dt.date(2025, 5, 31)}
    assert all("May 2025" in r["subject"] for r in out)
    want = {r["report_group"]: r["html"] for r in reports.email_digests(spark, d, dt.date(2025, 5, 31)).collect()}
    assert {r["report_group"]: r["html"] for r in out} == want


def test_score_table_round_trip_and_missing_table(spark, scratch_dir):
    d = tables("sf0.01")
    back = runs.score_table_reload(spark, d, out_dir=scratch_dir + "/scores")
    direct = mtd_scores(counted_rows(read_daily(spark, d)), "2025-06-24", PRODUCT_KEYS)
    assert normalized(back.collect()) == normalized(direct.collect())
    missing = files.read_scores(spark, scratch_dir + "/nothing-here", missing_ok=True)
    assert missing.count() == 0 and missing.columns == back.columns


def test_weekly_run_early_in_month_scores_from_the_feed(spark, scratch_dir):
    d = tables("sf0.01")
    run_date = dt.date(2025, 6, 2)
    got = {r["report_group"]: r["payload"] for r in
           runs.weekly_monitor_run(spark, d, run_date, out_dir=scratch_dir).collect()}
    want = {r["report_group"]: r["payload"] for r in reports.chat_alert_payloads(spark, d, run_date).collect()}
    assert got == want
    run = storage.latest_version(spark, scratch_dir)
    scores = spark.read.parquet(storage.latest_version(spark, run + "/mtd_scores"))
    assert {r["window_days"] for r in scores.select("window_days").distinct().collect()} == {2}


def test_a_run_stopped_half_way_leaves_the_previous_tables(spark, scratch_dir, monkeypatch):
    d = tables("sf0.001")
    runs.weekly_monitor_run(spark, d, out_dir=scratch_dir)
    before = storage.latest_version(spark, scratch_dir)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(reports, "chat_alert_payloads", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        runs.weekly_monitor_run(spark, d, out_dir=scratch_dir)
    assert before is not None and storage.latest_version(spark, scratch_dir) == before
