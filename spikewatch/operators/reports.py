"""Alert and report content built as tables, one row per report group.

A report group is a narrative's ``report_group``: the all-products group covers every
score row, any other group the rows whose product equals it exactly. Score tables hold
one row per series and window, so the per-group lists gathered here are bounded by the
number of series, not by the size of the daily feed. Nothing is sent anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions.dates import as_date, english_long_date, english_month_year
from spikewatch.functions.severity import (
    CLEAR_STATUS_COLOR,
    SPIKE_STATUS_COLOR,
    severity_color,
    severity_label,
    severity_legend,
    severity_marker,
    severity_of_rank,
    severity_rank,
)
from spikewatch.functions.text import html_escape, int_text, is_blank, num_text, split_lines, strip_ws
from spikewatch.operators.windows import active_windows

# Fixed texts of the reports.
TITLE_PREFIX = "Compliance MTD Monitor — "
RULE_LINE = "=" * 60
RAW_DATA_MARKER = "── Raw Spike Data ──"
RAW_DATA_PREFIX = "── Raw Spike Data"
NO_SPIKES_LINE = "No spikes detected."
NO_SPIKES_SENTENCE = "No statistically significant spikes detected this month."
SUBJECT_PREFIX = "Compliance Monthly Report — "
MISSING_NARRATIVE = "No analyst narrative was provided for this report group."
# Body given for a saved document whose text is missing, as the notifier jobs expect it.
MISSING_DOCUMENT_BODY = "No narrative found — run monitor.py first."
LEGEND = severity_legend()


def ranked_order() -> list[Column]:
    """Flagged rows by rounded z-score descending, then product, issue type and window."""
    return [F.col("z_score").desc(), F.col("product").asc_nulls_last(), F.col("issue_type").asc_nulls_last(),
            F.col("window_days").asc()]


def ranked_spikes(scores: DataFrame) -> DataFrame:
    """Flagged rows numbered in ranked order; standard deviation and flag columns dropped.

    The numbering window runs over flagged score rows only (at most series x windows).
    """
    flagged = scores.where(F.col("is_spike"))
    return flagged.select(
        F.row_number().over(Window.orderBy(*ranked_order())).alias("spike_rank"),
        "product", "issue_type", "window_days", "current_count", "hist_mean", "z_score", "pct_above_mean")


def severity_grades(scores: DataFrame) -> DataFrame:
    """Tier, colour and marker of every flagged row from its rounded z-score."""
    z = F.col("z_score")
    return scores.where(F.col("is_spike")).select(
        "product", "issue_type", "window_days", "z_score",
        severity_label(z).alias("severity"), severity_color(z).alias("color"), severity_marker(z).alias("marker"))


def alert_line(c: Column | None = None) -> Column:
    """``- P / T: N issues in first W days vs. 18-month avg of M (z=Z, X% above mean)``."""
    return F.concat(
        F.lit("- "), F.col("product"), F.lit(" / "), F.col("issue_type"), F.lit(": "),
        int_text(F.col("current_count")), F.lit(" issues in first "), int_text(F.col("window_days")),
        F.lit(" days vs. 18-month avg of "), num_text(F.col("hist_mean")),
        F.lit(" (z="), num_text(F.col("z_score")), F.lit(", "), num_text(F.col("pct_above_mean")),
        F.lit("% above mean)"))


def alert_lines(scores: DataFrame) -> DataFrame:
    """One readable line per flagged row, numbered in ranked order."""
    flagged = scores.where(F.col("is_spike"))
    return flagged.select(
        F.row_number().over(Window.orderBy(*ranked_order())).alias("line_no"),
        "product", "issue_type", "window_days", alert_line().alias("line"))


def assign_groups(scores: DataFrame, narratives: DataFrame, all_group: str) -> DataFrame:
    """Score rows tagged with each report group they belong to (all-products and own product)."""
    groups = narratives.select("report_group").where(F.col("report_group").isNotNull()).distinct()
    tagged = scores.withColumn(
        "report_group", F.explode(F.array_distinct(F.array(F.lit(all_group), F.col("product")))))
    return tagged.join(groups, "report_group", "left_semi")


def _spike_entry() -> Column:
    return F.struct(
        (-F.col("z_score")).alias("neg_z"), "product", "issue_type", "window_days", "current_count",
        "hist_mean", "z_score", "pct_above_mean")


def group_spikes(scores: DataFrame, narratives: DataFrame, all_group: str) -> DataFrame:
    """Per narrative group: narrative, flagged-row count, the flagged rows in ranked order
    and the worst tier. Groups without score rows are kept, with no spikes."""
    tagged = assign_groups(scores, narratives, all_group)
    per = tagged.groupBy("report_group").agg(
        F.count_if("is_spike").cast("int").alias("spike_count"),
        F.sort_array(F.collect_list(F.when(F.col("is_spike"), _spike_entry()))).alias("spikes"),
        F.max(F.when(F.col("is_spike"), severity_rank(F.col("z_score")))).alias("_sev"),
    )
    out = narratives.select("report_group", "narrative").where(F.col("report_group").isNotNull()) \
        .join(per, "report_group", "left")
    empty = F.array().cast(per.schema["spikes"].dataType)
    return out.select(
        "report_group", "narrative",
        F.coalesce(F.col("spike_count"), F.lit(0)).alias("spike_count"),
        F.coalesce(F.col("spikes"), empty).alias("spikes"),
        severity_of_rank(F.col("_sev")).alias("max_severity"))


def status_text(n: Column) -> Column:
    """``N spike(s) detected`` or ``All clear``."""
    return F.when(n > 0, F.concat(n.cast("string"), F.lit(" spike(s) detected"))).otherwise(F.lit("All clear"))


def subject_line(n: Column, as_of: dt.date) -> Column:
    """Email subject naming ``as_of``'s month in English and the spike count, even when 0."""
    return F.concat(F.lit(SUBJECT_PREFIX + english_month_year(as_of) + " | "), n.cast("string"),
                    F.lit(" spike(s) detected"))


def alert_summary(grouped: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per group: flagged-row count, status text and colour, subject line, worst tier."""
    d = as_date(as_of)
    n = F.col("spike_count")
    return grouped.select(
        "report_group", "spike_count", status_text(n).alias("status"),
        F.when(n > 0, F.lit(SPIKE_STATUS_COLOR)).otherwise(F.lit(CLEAR_STATUS_COLOR)).alias("status_color"),
        subject_line(n, d).alias("subject"), "max_severity")


def top_normal(scores: DataFrame, narratives: DataFrame, all_group: str, k: int) -> DataFrame:
    """Per group, the ``k`` unflagged rows with the largest current counts, ranked 1..k.

    ``row_number() <= k`` over a group-partitioned window is planned as a group limit,
    so each task forwards at most k rows per group before the shuffle.
    """
    tagged = assign_groups(scores.where(~F.col("is_spike")), narratives, all_group)
    w = Window.partitionBy("report_group").orderBy(
        F.col("current_count").desc(), F.col("product").asc_nulls_last(), F.col("issue_type").asc_nulls_last(),
        F.col("window_days").asc())
    return (tagged.withColumn("normal_rank", F.row_number().over(w)).where(F.col("normal_rank") <= k)
            .select("report_group", "normal_rank", "product", "issue_type", "window_days", "current_count",
                    "hist_mean", "z_score"))


def _lines(arr: Column, fmt) -> Column:
    return F.transform(arr, fmt)


def _spike_line(e: Column) -> Column:
    return F.concat(
        F.lit("- "), e["product"], F.lit(" / "), e["issue_type"], F.lit(": "), int_text(e["current_count"]),
        F.lit(" issues in first "), int_text(e["window_days"]), F.lit(" days vs. 18-month avg of "),
        num_text(e["hist_mean"]), F.lit(" (z="), num_text(e["z_score"]), F.lit(", "),
        num_text(e["pct_above_mean"]), F.lit("% above mean)"))


def briefing_context(grouped: DataFrame, normals: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Prompt-ready briefing input per group: spike lines, the top normal lines (labelled
    with the widest active window) and one context text."""
    d = as_date(as_of)
    widest = max(active_windows(d))
    nl = normals.groupBy("report_group").agg(
        F.sort_array(F.collect_list(F.struct("normal_rank", "product", "issue_type", "current_count")))
        .alias("_normals"))
    j = grouped.join(nl, "report_group", "left")
    spike_lines = _lines(F.col("spikes"), _spike_line)
    normal_lines = F.transform(
        F.coalesce(F.col("_normals"), F.array().cast(nl.schema["_normals"].dataType)),
        lambda e: F.concat(F.lit("- "), e["product"], F.lit(" / "), e["issue_type"], F.lit(": "),
                           int_text(e["current_count"]), F.lit(f" issues in first {widest} days (within normal range)")))
    head = f"Run date {d.isoformat()}, day {d.day} of the month.\n\nSeries above their spike threshold:\n"
    spikes_text = F.when(F.size("spike_lines") > 0, F.array_join("spike_lines", "\n")).otherwise(
        F.lit(NO_SPIKES_SENTENCE))
    context = F.concat(F.lit(head), spikes_text,
                       F.lit("\n\nLargest series still within their usual range:\n"),
                       F.array_join("normal_lines", "\n"))
    return (j.select("report_group", spike_lines.alias("spike_lines"), normal_lines.alias("normal_lines"))
            .select("report_group", "spike_lines", "normal_lines", context.alias("context")))


def narrative_text(c: Column) -> Column:
    """The narrative with surrounding white space removed; a fixed sentence when NULL or blank."""
    return F.when(is_blank(c), F.lit(MISSING_NARRATIVE)).otherwise(strip_ws(c))


_TEXT = T.StructType([T.StructField("type", T.StringType()), T.StructField("text", T.StringType()),
                      T.StructField("emoji", T.BooleanType())])
_ELEMENTS = T.ArrayType(T.StructType([T.StructField("type", T.StringType()), T.StructField("text", T.StringType())]))


def _block(kind: str, text: Column | None = None, text_type: str = "mrkdwn", emoji: bool | None = None,
           element: Column | None = None) -> Column:
    t = F.lit(None).cast(_TEXT) if text is None else F.struct(
        F.lit(text_type).alias("type"), text.alias("text"), F.lit(emoji).cast("boolean").alias("emoji"))
    els = F.lit(None).cast(_ELEMENTS) if element is None else F.array(
        F.struct(F.lit("mrkdwn").alias("type"), element.alias("text")))
    return F.struct(F.lit(kind).alias("type"), t.alias("text"), els.alias("elements"))


def chat_payloads(grouped: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Chat alert JSON per group: header, day context, divider, spike section (severity
    marker and label per flagged row) or all-clear, divider, narrative, divider, legend.
    Missing fields are omitted from the JSON."""
    d = as_date(as_of)
    entries = F.transform(F.col("spikes"), lambda e: F.concat(
        F.lit("• "), e["issue_type"], F.lit(" in "), e["product"], F.lit(" — "), severity_marker(e["z_score"]),
        F.lit(" "), severity_label(e["z_score"]), F.lit(": "), int_text(e["current_count"]), F.lit(" by day "),
        int_text(e["window_days"]), F.lit(", usually "), num_text(e["hist_mean"]), F.lit("; up "),
        num_text(e["pct_above_mean"]), F.lit("%, z-score "), num_text(e["z_score"])))
    n = F.col("spike_count")
    spikes_text = F.when(n > 0, F.concat(F.lit("Series above their usual level: "), n.cast("string"), F.lit("\n"),
                                         F.array_join(entries, "\n"))).otherwise(
        F.lit("All clear: every series is within its usual range for this point of the month."))
    blocks = F.array(
        _block("header", F.lit(f"Issue counts to {english_long_date(d)}"), "plain_text", False),
        _block("context", element=F.lit(f"Month to date, {d.day} days in")),
        _block("divider"),
        _block("section", spikes_text),
        _block("divider"),
        _block("section", narrative_text(F.col("narrative"))),
        _block("divider"),
        _block("context", element=F.lit(LEGEND)),
    )
    payload = F.to_json(F.struct(blocks.alias("blocks")), {"ignoreNullFields": "true"})
    return grouped.select("report_group", "spike_count", payload.alias("payload"))


def narrative_paragraph_array(c: Column) -> Column:
    """Non-blank lines of a narrative, trimmed, in order (empty for NULL)."""
    lines = F.transform(F.split(F.coalesce(c, F.lit("")), "\n", -1), strip_ws)
    return F.filter(lines, lambda x: x != "")


def email_html(grouped: DataFrame, as_of: dt.date | str, with_as_of: bool = False) -> DataFrame:
    """Email digest per group: subject, status and an HTML body with the escaped narrative
    paragraphs and a severity-graded spike table or an all-clear row."""
    d = as_date(as_of)
    n = F.col("spike_count")
    paragraphs = F.transform(narrative_paragraph_array(F.col("narrative")),
                             lambda p: F.concat(F.lit("<p>"), html_escape(p), F.lit("</p>")))
    # A missing narrative gets the fallback sentence; a blank one has no paragraphs.
    paragraphs_html = F.when(F.col("narrative").isNull(), F.lit(f"<p>{MISSING_NARRATIVE}</p>")).otherwise(
        F.array_join(paragraphs, "\n"))
    rows = F.transform(F.col("spikes"), lambda e: F.concat(
        F.lit("<tr><td>"), html_escape(e["product"]), F.lit("</td><td>"), html_escape(e["issue_type"]),
        F.lit("</td><td>"), int_text(e["window_days"]), F.lit("</td><td>"), int_text(e["current_count"]),
        F.lit("</td><td>"), num_text(e["hist_mean"]), F.lit('</td><td style="color:'),
        severity_color(e["z_score"]), F.lit('">'), severity_label(e["z_score"]), F.lit(" z="),
        num_text(e["z_score"]), F.lit("</td></tr>")))
    table_rows = F.when(n > 0, F.array_join(rows, "\n")).otherwise(
        F.lit('<tr><td colspan="6">✅ No spikes detected: every series is within its usual range.</td></tr>'))
    status = status_text(n)
    color = F.when(n > 0, F.lit(SPIKE_STATUS_COLOR)).otherwise(F.lit(CLEAR_STATUS_COLOR))
    html = F.concat(
        F.lit(f"<html><body>\n<h1>Compliance Monthly Report — {english_month_year(d)}</h1>\n"),
        F.lit('<p style="color:'), color, F.lit('"><strong>'), html_escape(status), F.lit("</strong></p>\n"),
        F.lit(f"<h2>Group: "), html_escape(F.col("report_group")), F.lit("</h2>\n"),
        paragraphs_html,
        F.lit("\n<table>\n<tr><th>Product</th><th>Issue type</th><th>Window (days)</th><th>Count</th>"
              "<th>18-month avg</th><th>Severity</th></tr>\n"),
        table_rows, F.lit("\n</table>\n</body></html>"))
    cols = ["report_group"]
    if with_as_of:
        cols.append(F.lit(d).alias("as_of"))
    return grouped.select(*cols, "spike_count", status.alias("status"), subject_line(n, d).alias("subject"),
                          html.alias("html"))


def report_documents(grouped: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Saved report text per group: dated title, rule, narrative, marker line, then one line
    per flagged row in ranked order or a no-spike line."""
    d = as_date(as_of)
    lines = F.transform(F.col("spikes"), lambda e: F.format_string(
        "%-22s %-18s %4s %8s %10s %7s %8s",
        e["product"], e["issue_type"], int_text(e["window_days"]), int_text(e["current_count"]),
        num_text(e["hist_mean"]), num_text(e["z_score"]), num_text(e["pct_above_mean"])))
    body = F.when(F.col("spike_count") > 0, F.array_join(lines, "\n")).otherwise(F.lit(NO_SPIKES_LINE))
    text = F.concat(F.lit(f"{TITLE_PREFIX}{d.isoformat()}\n{RULE_LINE}\n\n"), narrative_text(F.col("narrative")),
                    F.lit(f"\n\n{RAW_DATA_MARKER}\n"), body)
    return grouped.select("report_group", "spike_count", text.alias("text"))


def extract_body(text: Column) -> Column:
    """The narrative of a saved report document.

    Lines (CRLF, CR or LF) before the first one starting with the raw-data marker are
    kept, lines starting with the title prefix or ``=`` are dropped, even inside the
    narrative, and the rest is joined with newlines and stripped of surrounding white
    space. NULL text gives a fixed sentence.
    """
    lines = split_lines(text)
    pos = F.array_position(F.transform(lines, lambda s: s.startswith(RAW_DATA_PREFIX)), True)
    head = F.when(pos > 0, F.slice(lines, F.lit(1), pos - 1)).otherwise(lines)
    kept = F.filter(head, lambda s: ~(s.startswith("Compliance MTD") | s.startswith("=")))
    return F.when(text.isNull(), F.lit(MISSING_DOCUMENT_BODY)).otherwise(strip_ws(F.array_join(kept, "\n")))


def latest_documents(texts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per group, the latest document dated on or before ``as_of`` (ties: greatest id)."""
    d = as_date(as_of)
    best = (texts.where(F.col("as_of") <= F.lit(d))
            .groupBy("report_group")
            .agg(F.max(F.struct("as_of", "report_id", "text")).alias("_b")))
    return best.select("report_group", F.col("_b.report_id").alias("report_id"),
                       F.col("_b.as_of").alias("report_as_of"), extract_body(F.col("_b.text")).alias("body"))


def narrative_paragraphs(narratives: DataFrame) -> DataFrame:
    """One row per non-blank narrative line, numbered from 1 in text order."""
    return narratives.select("report_group", F.posexplode(narrative_paragraph_array(F.col("narrative")))) \
        .select("report_group", (F.col("pos") + 1).cast("int").alias("paragraph_no"), F.col("col").alias("paragraph"))


def reported_spikes(documents: DataFrame) -> DataFrame:
    """Every spike line in the data section of saved report documents, numbered within each.

    A spike line has six fields, two or more spaces apart; headings and other lines are skipped.
    ``in_narrative`` tells whether the document's own narrative names both product and issue type.
    """
    lines = split_lines(F.col("text"))
    marker = F.array_position(F.transform(lines, lambda s: s.startswith(RAW_DATA_PREFIX)), True).cast("int")
    table = F.when(marker > 0, F.slice(lines, marker + 1, F.size(lines)))
    whole, decimal = r"^-?[0-9]+$", r"^-?[0-9]+(\.[0-9]+)?$"
    fields = F.filter(F.transform(table, lambda s: F.split(F.trim(s), " {2,}")), lambda f: (F.size(f) == 6) & (
        F.get(f, F.lit(2)).rlike(whole) & F.get(f, F.lit(3)).rlike(whole)
        & F.get(f, F.lit(4)).rlike(decimal) & F.get(f, F.lit(5)).rlike(decimal)))
    kinds = {"product": "string", "issue_type": "string", "window_days": "int", "reported_count": "bigint",
             "reported_mean": "double", "reported_z": "double"}
    found = documents.select("report_id", "report_group", "as_of", F.lower(extract_body(F.col("text"))).alias("body"),
                             F.posexplode(fields).alias("place", "f"))
    rows = found.select("report_id", (F.col("place") + 1).alias("line_no"), "report_group", "as_of", "body",
                        *[F.get("f", F.lit(i)).try_cast(kind).alias(c) for i, (c, kind) in enumerate(kinds.items())])
    named = F.contains("body", F.lower("product")) & F.contains("body", F.lower("issue_type"))
    return rows.withColumn("in_narrative", named).drop("body")
