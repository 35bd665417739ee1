"""Jobs whose wording is open, on the odd tables: shapes and cross-checks between them."""

from __future__ import annotations

import json
import os

import pytest
from helpers import tables

from spikewatch.plans import marts, reports, runs


@pytest.fixture(scope="module")
def odd():
    d = tables("odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


def test_report_counts_agree(spark, odd):
    summary = {r["report_group"]: r["spike_count"] for r in reports.alert_summary(spark, odd).collect()}
    chat = {r["report_group"]: r for r in reports.chat_alert_payloads(spark, odd).collect()}
    email = {r["report_group"]: r for r in reports.email_digests(spark, odd).collect()}
    docs = {r["report_group"]: r for r in reports.spike_report_documents(spark, odd).collect()}
    brief = {r["report_group"]: r for r in reports.briefing_context(spark, odd).collect()}
    assert summary.keys() == chat.keys() == email.keys() == docs.keys() == brief.keys()
    for g, n in summary.items():
        payload = json.loads(chat[g]["payload"])
        assert len(payload["blocks"]) == 8 and chat[g]["spike_count"] == n
        assert email[g]["spike_count"] == n and email[g]["html"].count("<tr><td>") == n
        assert docs[g]["spike_count"] == n and len(brief[g]["spike_lines"]) == n
        tail = docs[g]["text"].split("── Raw Spike Data ──\n", 1)[1]
        assert len(tail.split("\n")) == max(n, 1)


def test_email_never_carries_raw_markup(spark, odd):
    for r in reports.email_digests(spark, odd).collect():
        body = r["html"].split("</h2>", 1)[1].split("<table>", 1)[0]
        assert "<b>" not in body and "<" not in body.replace("<p>", "").replace("</p>", "")


def test_preview_is_the_head_of_the_insights(spark, odd):
    preview = marts.ordered_insights_preview(spark, odd).collect()
    assert [r["row_no"] for r in preview] == list(range(1, len(preview) + 1))
    full = marts.compliance_insights(spark, odd).collect()
    key = ("issue_year", "issue_month", "product", "issue_type", "total_issues", "z_score", "is_current_spike")
    assert [tuple(r[k] for k in key) for r in preview] == [tuple(r[k] for k in key) for r in full[:10]]


def test_weekly_run_writes_marts(spark, odd, scratch_dir):
    from spikewatch.sources import storage

    runs.weekly_monitor_run(spark, odd, out_dir=scratch_dir).collect()
    run = storage.latest_version(spark, scratch_dir)
    for part in ("monthly_facts", "mtd_scores", "insights", "chat_alerts"):
        assert spark.read.parquet(storage.latest_version(spark, os.path.join(run, part))).count() > 0
