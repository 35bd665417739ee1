"""Report content: exact line formats, JSON shape, HTML escaping, empty groups, body extraction."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions.text import num_text
from spikewatch.operators import reports
from spikewatch.operators.detect import score_columns
from spikewatch.plans.defaults import ALL_PRODUCTS

AS_OF = dt.date(2025, 6, 24)
# Score rows and narratives below are made up for the test.
SCORE_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()), T.StructField("issue_type", T.StringType()),
    T.StructField("window_days", T.IntegerType()), T.StructField("current_count", T.LongType()),
    T.StructField("hist_mean", T.DoubleType()), T.StructField("hist_std", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()), T.StructField("pct_above_mean", T.DoubleType()),
    T.StructField("is_spike", T.BooleanType()),
])
SCORES = [
    ("Basic", "Setup", 7, 65, 16.83, 3.5, 13.75, 286.1, True),
    ("Basic", "Setup", 14, 128, 35.67, 6.7, 4.996, 258.9, True),
    ("Team", "Invoicing", 21, 10, 0.78, 3.3, 2.79, 1185.7, True),
    ("Team", "Checkout", 21, 900, 800.0, 90.0, 1.11, 12.5, False),
    ("Growth", "Setup", 21, 12000000, 12345678.5, 1.0, -0.5, -2.8, False),
]
NARRATIVES = [
    (ALL_PRODUCTS, "First line.\n\n  Second <b>&</b> line.  \r\n"),
    ("Basic", None),
    ("Team", "   \n\t "),
    ("Corporate", "= Heading kept in narratives\nBody."),
]


@pytest.fixture(scope="module")
def frames(spark):
    scores = spark.createDataFrame(SCORES, SCORE_SCHEMA).select(*score_columns())
    narratives = spark.createDataFrame(NARRATIVES, "report_group string, narrative string")
    return scores, narratives


def test_num_text(spark):
    df = spark.createDataFrame([(10.0,), (2.43,), (165.1,), (12345678.5,), (0.0,), (-0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(num_text(F.col("x"))).collect()] == [
        "10.0", "2.43", "165.1", "12345678.5", "0.0", "-0.5", None]


def test_alert_lines_exact(frames):
    scores, _ = frames
    lines = {r["line_no"]: r["line"] for r in reports.alert_lines(scores).collect()}
    assert lines[1] == ("- Basic / Setup: 65 issues in first 7 days vs. 18-month avg of 16.83 "
                        "(z=13.75, 286.1% above mean)")
    assert lines[3].startswith("- Team / Invoicing: 10 issues in first 21 days")


def test_severity_uses_rounded_z(frames):
    scores, _ = frames
    g = {(r["product"], r["window_days"]): r["severity"] for r in reports.severity_grades(scores).collect()}
    assert g[("Basic", 14)] == "HIGH"  # 4.996 as given is below 5
    assert g[("Basic", 7)] == "CRITICAL" and g[("Team", 21)] == "ELEVATED"


def test_summary_keeps_groups_without_rows(frames):
    scores, narratives = frames
    grouped = reports.group_spikes(scores, narratives, ALL_PRODUCTS)
    s = {r["report_group"]: r for r in reports.alert_summary(grouped, AS_OF).collect()}
    assert s[ALL_PRODUCTS]["spike_count"] == 3 and s[ALL_PRODUCTS]["max_severity"] == "CRITICAL"
    assert s["Corporate"]["spike_count"] == 0 and s["Corporate"]["status"] == "All clear"
    assert s["Corporate"]["status_color"] == "#16a34a" and s["Corporate"]["max_severity"] is None
    assert s["Corporate"]["subject"] == "Compliance Monthly Report — June 2025 | 0 spike(s) detected"
    assert s["Basic"]["status"] == "2 spike(s) detected"


def test_chat_payload_is_json_with_eight_blocks(frames):
    scores, narratives = frames
    grouped = reports.group_spikes(scores, narratives, ALL_PRODUCTS)
    out = {r["report_group"]: r for r in reports.chat_payloads(grouped, AS_OF).collect()}
    blocks = json.loads(out[ALL_PRODUCTS]["payload"])["blocks"]
    assert [b["type"] for b in blocks] == ["header", "context", "divider", "section", "divider", "section",
                                          "divider", "context"]
    assert "June 24, 2025" in blocks[0]["text"]["text"]
    assert blocks[2] == {"type": "divider"}
    spikes = blocks[3]["text"]["text"]
    assert spikes.index("Basic") < spikes.index("Team") and "🔴" in spikes and "usual level: 3" in spikes
    clear = json.loads(out["Corporate"]["payload"])["blocks"][3]["text"]["text"]
    assert clear.startswith("All clear")
    assert reports.MISSING_NARRATIVE in json.loads(out["Basic"]["payload"])["blocks"][5]["text"]["text"]


def test_email_escapes_and_lists_paragraphs(frames):
    scores, narratives = frames
    grouped = reports.group_spikes(scores, narratives, ALL_PRODUCTS)
    out = {r["report_group"]: r for r in reports.email_html(grouped, AS_OF).collect()}
    html = out[ALL_PRODUCTS]["html"]
    assert "<p>First line.</p>" in html and "<p>Second &lt;b&gt;&amp;&lt;/b&gt; line.</p>" in html
    assert "<b>&</b>" not in html
    assert html.count("<tr><td>") == 3 and "CRITICAL z=13.75" in html
    assert "No spikes detected" in out["Corporate"]["html"]
    assert reports.MISSING_NARRATIVE in out["Basic"]["html"]
    assert reports.MISSING_NARRATIVE not in out["Team"]["html"] and "<p>" not in out["Team"]["html"].split(
        "</h2>")[1].split("<table>")[0]


def test_report_document_layout(frames):
    scores, narratives = frames
    grouped = reports.group_spikes(scores, narratives, ALL_PRODUCTS)
    docs = {r["report_group"]: r["text"] for r in reports.report_documents(grouped, AS_OF).collect()}
    lines = docs[ALL_PRODUCTS].split("\n")
    assert lines[0] == "Compliance MTD Monitor — 2025-06-24" and lines[1] == "=" * 60 and lines[2] == ""
    marker = lines.index(reports.RAW_DATA_MARKER)
    assert len(lines) - marker - 1 == 3 and lines[marker + 1].startswith("Basic")
    assert docs["Corporate"].endswith("── Raw Spike Data ──\nNo spikes detected.")


def test_document_round_trip_recovers_narrative(frames, spark):
    scores, narratives = frames
    grouped = reports.group_spikes(scores, narratives, ALL_PRODUCTS)
    docs = reports.report_documents(grouped, AS_OF)
    back = {r["report_group"]: r["b"] for r in docs.select("report_group", reports.extract_body(
        F.col("text")).alias("b")).collect()}
    assert back[ALL_PRODUCTS] == "First line.\n\n  Second <b>&</b> line."
    assert back["Basic"] == reports.MISSING_NARRATIVE
    assert back["Corporate"] == "Body."  # a narrative line starting with '=' is dropped


def test_extract_body_edge_cases(spark):
    texts = [
        ("Compliance MTD Monitor — 2025-06-02\r\n" + "=" * 60 + "\r\n\r\nLine one.\r\n  Line two.\r\n\r\n"
         "── Raw Spike Data ──\r\nNo spikes detected.",),
        ("Just a body\nwith no marker\n",),
        ("Body \n── Raw Spike Data ──\nrow",),
        ("Compliance MTD summary line\nKeep me\n=== rule\nAnd me",),
        (None,),
    ]
    df = spark.createDataFrame(texts, "text string")
    got = [r[0] for r in df.select(reports.extract_body(F.col("text"))).collect()]
    assert got == ["Line one.\n  Line two.", "Just a body\nwith no marker", "Body", "Keep me\nAnd me",
                   reports.MISSING_DOCUMENT_BODY]


def test_top_normal_ranks_per_group(frames):
    scores, narratives = frames
    rows = reports.top_normal(scores, narratives, ALL_PRODUCTS, 1).collect()
    got = {(r["report_group"], r["normal_rank"]): (r["product"], r["current_count"]) for r in rows}
    assert got == {(ALL_PRODUCTS, 1): ("Growth", 12000000), ("Team", 1): ("Team", 900)}


def test_briefing_context_lists_lines(frames):
    scores, narratives = frames
    grouped = reports.group_spikes(scores, narratives, ALL_PRODUCTS)
    normals = reports.top_normal(scores, narratives, ALL_PRODUCTS, 5)
    out = {r["report_group"]: r for r in reports.briefing_context(grouped, normals, AS_OF).collect()}
    ctx = out[ALL_PRODUCTS]
    assert ctx["normal_lines"][0] == "- Growth / Setup: 12000000 issues in first 21 days (within normal range)"
    assert "2025-06-24" in ctx["context"] and "day 24 " in ctx["context"]
    assert out["Corporate"]["spike_lines"] == []
    assert reports.NO_SPIKES_SENTENCE in out["Corporate"]["context"]


def test_documents_written_as_files_read_back(spark, scratch_dir):
    from helpers import tables

    from spikewatch.plans import reports as report_jobs
    from spikewatch.sources.files import read_documents

    d = tables("sf0.01")
    docs = {r["report_group"]: r["text"] for r in
            report_jobs.spike_report_documents(spark, d, out_dir=scratch_dir).collect()}
    from spikewatch.sources import storage

    files = read_documents(spark, storage.latest_version(spark, scratch_dir + "/documents"))
    back = {r["report_group"]: (r["text"], r["b"]) for r in files.select(
        "report_group", "text", reports.extract_body(F.col("text")).alias("b")).collect()}
    assert back.keys() == docs.keys()
    for g, text in docs.items():
        assert back[g][0].rstrip("\n") == text
        narrative = text.split("\n\n", 1)[1].split("\n\n── Raw Spike Data", 1)[0].strip()
        assert back[g][1] == "\n".join(x for x in narrative.split("\n")
                                       if not (x.startswith("Compliance MTD") or x.startswith("="))).strip()
