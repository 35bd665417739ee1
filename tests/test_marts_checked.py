"""Quality checks on empty input and on damaged marts, output folders, and the compared periods."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import tables
from pyspark.sql import functions as F

from spikewatch.operators import dedup
from spikewatch.operators.staging import counted_rows
from spikewatch.plans import events, marts, monitor, quality, reports, scenarios
from spikewatch.sources import storage
from spikewatch.sources.tables import SCHEMAS, read_daily, read_events


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_empty_feeds_fail_no_check(spark, empty_tables):
    for job, rows in ((quality.mart_quality_tests, 11), (events.event_quality_checks, 13)):
        out = job(spark, empty_tables).collect()
        assert len(out) == rows and all(r["failures"] == 0 and r["passed"] for r in out)


def test_nulls_in_a_built_mart_are_seen(spark):
    facts = marts.facts_frame(spark, tables("sf0.001")).where("product is not null and issue_type is not null")
    planted = facts.withColumn("product", F.when(F.col("issue_month") != 3, F.col("product")))
    row = quality.mart_failures(facts, planted).first()
    assert row["facts_product"] == 0 and row["insights_product"] == facts.where("issue_month = 3").count() > 0


def test_summaries_are_not_read_when_no_issue_is_undecided(spark, scratch_dir):
    keys = dedup.latest_event_keys(read_events(spark, tables("sf0.001")),
                                   lambda per: storage.write_table(per, scratch_dir))
    assert "summary" not in keys._jdf.queryExecution().toString()


def test_a_cluster_needs_a_shared_folder():
    class Settings:
        master, conf = "yarn", {}
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    session = Settings()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_root(session)


def test_compared_periods(spark):
    d = tables("sf0.001")
    rows = {(r["window_days"], r["months_back"]): r for r in monitor.comparison_periods(spark, d, "2025-06-24").collect()}
    assert len(rows) == 3 * 19 and rows[14, 0]["label"] == "June 1–14" and rows[14, 1]["label"] == "May 2025 1–14"
    staged = marts.staged_daily(spark, d).where(F.col("issue_date").between("2025-05-01", "2025-05-14"))
    want = staged.agg(F.count("*"), F.countDistinct("issue_date"), F.sum("issue_count")).first()
    assert tuple(rows[14, 1])[3:] == (dt.date(2025, 5, 1), dt.date(2025, 5, 14), *want)


def test_expected_rates_keep_every_row(spark):
    d = tables("sf0.001")
    assert scenarios.expected_vs_observed(spark, d).count() == counted_rows(read_daily(spark, d)).count()


def test_messages_come_from_the_stored_scores(spark, scratch_dir):
    d = tables("sf0.01")
    none = reports.notifications(spark, d, score_table=f"{scratch_dir}/none").collect()
    assert none and all(r["spike_count"] == 0 and r["status"] == "All clear" for r in none)
    saved = {r["report_group"]: r["spike_count"] for r in reports.saved_run_notifications(spark, d).collect()}
    assert saved == {r["report_group"]: r["spike_count"] for r in reports.chat_alert_payloads(spark, d).collect()}
    assert any(saved.values())
