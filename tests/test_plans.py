"""Plan shape: one scan of the feed, no Python UDF in the batch jobs, bounds pushed to the scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from helpers import tables

from spikewatch.plans import arrivals, comparisons, events, marts, monitor, quality
from spikewatch.sources.tables import DAILY_ISSUES_SCHEMA, ISSUE_EVENTS_SCHEMA


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_detector_scans_the_feed_once_without_python(spark):
    plan = _plan(monitor.daily_scores(spark, tables("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<date:string,product:string,issue_type:string,issue_count:int>" in plan


def test_insights_read_scores_off_the_facts(spark, scratch_dir):
    d = tables("sf0.01")
    facts = marts.build_facts(spark, d, scratch_dir + "/facts")
    from spikewatch.operators import marts as mart_ops

    scores = mart_ops.scores_from_facts(facts, "2025-06-24")
    plan = _plan(scores)
    assert "daily_issues" not in plan


def test_point_in_time_bound_reaches_the_scan(spark):
    plan = _plan(arrivals.point_in_time_scores(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at," in plan


def test_key_duplicates_aggregate_before_every_shuffle(spark):
    plan = _plan(quality.daily_key_duplicates(spark, tables("sf0.01")))
    assert "RoundRobinPartitioning" not in plan
    assert plan.count("partial_count") >= 1 and "Exchange hashpartitioning(date" in plan


def test_profile_counts_distinct_values_among_groups(spark):
    plan = _plan(quality.daily_issues_profile(spark, tables("sf0.01")))
    # Printed from the result down to the scan: the feed is grouped before anything is expanded.
    expand, first_grouping = plan.index("Expand"), plan.rindex("HashAggregate(keys=[account_id")
    assert expand < first_grouping < plan.index("FileScan parquet")


def test_approx_distinct_accounts_within_bounds(spark):
    from pyspark.sql import functions as F

    from spikewatch.functions.dates import utc_date
    from spikewatch.sources.tables import read_events

    d = tables("sf0.01")
    approx = events.approx_distinct_accounts(spark, d)
    ev = read_events(spark, d)
    dd = utc_date("opened_at")
    exact = ev.groupBy(F.year(dd).alias("issue_year"), F.month(dd).alias("issue_month"), "product",
                       "issue_type").agg(F.count_distinct("account_id").alias("exact"))
    keys = ["issue_year", "issue_month", "product", "issue_type"]
    a = {tuple(r[k] for k in keys): r["accounts_approx"] for r in approx.collect()}
    e = {tuple(r[k] for k in keys): r["exact"] for r in exact.collect()}
    assert a.keys() == e.keys()
    rows = [{"exact": e[k], "accounts_approx": a[k]} for k in e]
    for r in rows:
        if r["exact"] <= 100:
            assert abs(r["accounts_approx"] - r["exact"]) <= 1
        else:
            assert abs(r["accounts_approx"] - r["exact"]) <= 0.05 * r["exact"]


def test_issue_counts_shuffle_no_summaries(spark):
    plan = _plan(events.daily_counts_from_events(spark, tables("sf0.01")))
    narrow = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "summary" not in ln]
    assert narrow, "the deciding aggregation should read the log without summaries"
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_larger_feeds_are_reconciled_in_more_parts(spark, scratch_dir, monkeypatch):
    # Made-up feeds for the test: 400 accounts with one issue each, the daily feed counts two for every tenth.
    at = dt.datetime(2025, 6, 3, 9, 0)
    daily = [("2025-06-03", a, "Basic", None, 1 + (a % 10 == 0), at) for a in range(400)]
    log = [(a, at, a, "Basic", None, "chat", "s", at) for a in range(400)]
    spark.createDataFrame(daily, DAILY_ISSUES_SCHEMA).write.parquet(f"{scratch_dir}/daily_issues.parquet")
    spark.createDataFrame(log, ISSUE_EVENTS_SCHEMA).write.parquet(f"{scratch_dir}/issue_events.parquet")
    per_task = 800 // (3 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(comparisons, "ROWS_PER_TASK", per_task, raising=False)

    out = comparisons.feed_reconciliation(spark, scratch_dir)
    keys = r"Exchange hashpartitioning\(issue_date#\d+, account_id#\d+L, product#\d+, issue_type#\d+, (\d+)\), (\w+)"
    parts = [int(n) for n, why in re.findall(keys, _plan(out)) if why == "REPARTITION_BY_NUM"]
    assert len(parts) == 2 and parts[0] == parts[1] and parts[0] * per_task >= 800
    assert [tuple(r) for r in out.collect()] == [(dt.date(2025, 6, 3), "Basic", None, 440, 400, 40, 40, True)]


def test_backfill_shuffles_facts_once_by_series(spark, scratch_dir):
    from spikewatch.plans import marts, runs

    facts = marts.build_facts(spark, tables("sf0.01"), scratch_dir + "/facts")
    plan = _plan(runs.history_scores(facts, dt.date(2025, 6, 24)))
    assert plan.count("Exchange hashpartitioning(product") == 1
    assert "RangeFrame, -18, -1" in plan


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from spikewatch import jobs
    from spikewatch.__main__ import main

    names = jobs.catalogue()
    assert {"mtd_spike_monitor", "streaming_event_counts", "spike_history_backfill"} <= set(names)
    main(["list"])
    assert "mtd_spike_monitor" in capsys.readouterr().out
    out = jobs.run(spark, "ranked_spikes", tables("sf0.01"), as_of="2025-06-24")
    assert out.columns[0] == "spike_rank"
