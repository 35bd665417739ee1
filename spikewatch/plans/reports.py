"""Report jobs: rankings, severity, summaries, briefing input, chat, email and documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date
from spikewatch.operators import replay, reports
from spikewatch.operators.detect import PRODUCT_KEYS, score_columns
from spikewatch.operators.staging import dated_rows
from spikewatch.plans.defaults import ALL_PRODUCTS, DEFAULT_AS_OF
from spikewatch.plans import monitor
from spikewatch.plans.monitor import daily_scores
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, mtd_scores_sql
from spikewatch.sources import storage
from spikewatch.sources.files import SCORE_SCHEMA
from spikewatch.sources.tables import read_daily, read_table


def _narratives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "narratives")


def ranked_spikes(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Console view: flagged rows ranked by rounded z-score, ties broken by keys and window."""
    return reports.ranked_spikes(daily_scores(spark, tables_dir, as_of))


def severity_grades(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """CRITICAL / HIGH / ELEVATED with colour and marker for each flagged row."""
    return reports.severity_grades(daily_scores(spark, tables_dir, as_of))


def alert_lines(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One readable alert line per flagged row, in ranked order."""
    return reports.alert_lines(daily_scores(spark, tables_dir, as_of))


def grouped_spikes(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                   scores: DataFrame | None = None) -> DataFrame:
    """Per narrative group: narrative, flagged-row count and ranked flagged rows."""
    sc = daily_scores(spark, tables_dir, as_of) if scores is None else scores
    return reports.group_spikes(sc, _narratives(spark, tables_dir), ALL_PRODUCTS)


def alert_summary(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per report group: flagged-row count, status text and colour, email subject, worst tier."""
    return reports.alert_summary(grouped_spikes(spark, tables_dir, as_of), as_of)


def top_normal_rows(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                    k: int = 5) -> DataFrame:
    """Per report group, the k unflagged rows with the largest current counts."""
    return reports.top_normal(daily_scores(spark, tables_dir, as_of), _narratives(spark, tables_dir),
                              ALL_PRODUCTS, k)


def briefing_context(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per report group, the prompt-ready briefing input: spike lines, top five normal
    lines and one context text."""
    scores = daily_scores(spark, tables_dir, as_of)
    narratives = _narratives(spark, tables_dir)
    grouped = reports.group_spikes(scores, narratives, ALL_PRODUCTS)
    normals = reports.top_normal(scores, narratives, ALL_PRODUCTS, 5)
    return reports.briefing_context(grouped, normals, as_of)


def chat_alert_payloads(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                        scores: DataFrame | None = None) -> DataFrame:
    """The weekly chat alert message per report group as JSON; built, not sent."""
    return reports.chat_payloads(grouped_spikes(spark, tables_dir, as_of, scores), as_of)


def email_digests(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                  scores: DataFrame | None = None) -> DataFrame:
    """The monthly email content per report group: subject, status and HTML; not sent."""
    return reports.email_html(grouped_spikes(spark, tables_dir, as_of, scores), as_of)


def spike_report_documents(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Write the score table, then one saved text document per report group.

    Documents are written as text files partitioned by group; the returned table holds
    the group, its flagged-row count and the document text.
    """
    d = as_date(as_of)
    root = out_dir or storage.job_dir(spark, "spike_report_documents", tables_dir, d)
    scores = storage.write_table(daily_scores(spark, tables_dir, d).select(*score_columns(PRODUCT_KEYS)),
                                 f"{root}/scores")
    docs = storage.write_table(reports.report_documents(grouped_spikes(spark, tables_dir, d, scores), d),
                               f"{root}/documents_table")
    folder = storage.new_version(f"{root}/documents")
    docs.select("report_group", "text").repartition("report_group").write.mode("errorifexists") \
        .partitionBy("report_group").text(folder)
    storage.commit_version(spark, f"{root}/documents", folder)
    return docs


def notifications(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                  score_table: str | None = None) -> DataFrame:
    """Chat alert and email of every report group, from stored scores and the latest report
    document; nothing is scored anew or sent.

    ``score_table`` is the folder of a stored score table, by default the monitor's for these
    tables and this date. If there is none yet, every group is all clear.
    """
    stored = storage.read_latest(spark, score_table or monitor.score_table(spark, tables_dir, as_of), SCORE_SCHEMA)
    scores = spark.createDataFrame([], SCORE_SCHEMA) if stored is None else stored
    bodies = latest_report_narratives(spark, tables_dir, as_of).select("report_group", F.col("body").alias("narrative"))
    groups = _narratives(spark, tables_dir).select("report_group").join(bodies, "report_group", "left").select(
        "report_group", F.coalesce("narrative", F.lit(reports.MISSING_DOCUMENT_BODY)).alias("narrative"))
    grouped = reports.group_spikes(scores, groups, ALL_PRODUCTS)
    emails = reports.email_html(grouped, as_of)
    return (emails.join(groups, "report_group").join(
        reports.chat_payloads(grouped, as_of).select("report_group", "payload"), "report_group")
        .select("report_group", "spike_count", "status", "subject", "narrative", "payload", "html"))


def saved_run_notifications(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the monitor, which stores its scores, and build both messages from what it stored."""
    monitor.mtd_spike_monitor(spark, tables_dir, as_of)
    return notifications(spark, tables_dir, as_of)


def report_body_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analyst narrative recovered from every saved report document."""
    t = read_table(spark, tables_dir, "report_texts")
    return t.select("report_id", "report_group", "as_of", reports.extract_body(F.col("text")).alias("body"))


def latest_report_narratives(spark: SparkSession, tables_dir: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per report group, the narrative body of its latest document dated on or before ``as_of``."""
    return reports.latest_documents(read_table(spark, tables_dir, "report_texts"), as_of)


def reported_spike_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spike in the report archive against today's data and the narrative sent with it.

    The detector is replayed for all report dates at once, from one scan of the feed. Rows that
    arrived since, or were restated, show as counts that differ from the reported ones.
    """
    spikes = reports.reported_spikes(read_table(spark, tables_dir, "report_texts"))
    # Report dates are as many as the calendar has run dates.
    dates = [r[0] for r in spikes.select("as_of").distinct().collect() if r[0] is not None]
    sums = replay.month_sums(dated_rows(read_daily(spark, tables_dir)))
    now = replay.replay_scores(sums, [(replay.ALL_LOADED, d) for d in dates]).select(
        "as_of", "product", "issue_type", "window_days", F.col("current_count").alias("count_now"),
        F.col("z_score").alias("z_now"), F.col("is_spike").alias("is_spike_now"))
    return spikes.join(now, ["as_of", "product", "issue_type", "window_days"], "left").select(
        "report_id", "line_no", "report_group", "as_of", "product", "issue_type", "window_days", "reported_count",
        "reported_mean", "reported_z", "count_now", "z_now", "is_spike_now", "in_narrative")


def narrative_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's narrative split into its non-blank, trimmed lines."""
    return reports.narrative_paragraphs(_narratives(spark, tables_dir))


# DuckDB references.
_SCORES_CTE = f"""{COUNTED_DAILY_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS)}"""

RANKED_SPIKES_SQL = f"""WITH {_SCORES_CTE}
SELECT CAST(row_number() OVER (ORDER BY z_score DESC, product, issue_type, window_days) AS INTEGER) AS spike_rank,
       product, issue_type, window_days, current_count, hist_mean, z_score, pct_above_mean
FROM scores WHERE is_spike"""

SEVERITY_GRADES_SQL = f"""WITH {_SCORES_CTE}
SELECT product, issue_type, window_days, z_score,
       CASE WHEN z_score >= 5 THEN 'CRITICAL' WHEN z_score >= 3 THEN 'HIGH' ELSE 'ELEVATED' END AS severity,
       CASE WHEN z_score >= 5 THEN '#dc2626' WHEN z_score >= 3 THEN '#ea580c' ELSE '#ca8a04' END AS color,
       CASE WHEN z_score >= 5 THEN '🔴' WHEN z_score >= 3 THEN '🟠' ELSE '🟡' END AS marker
FROM scores WHERE is_spike"""

ALERT_LINES_SQL = f"""WITH {_SCORES_CTE}
SELECT CAST(row_number() OVER (ORDER BY z_score DESC, product, issue_type, window_days) AS INTEGER) AS line_no,
       product, issue_type, window_days,
       '- ' || product || ' / ' || issue_type || ': ' || current_count || ' issues in first ' || window_days
       || ' days vs. 18-month avg of ' || CAST(hist_mean AS VARCHAR) || ' (z=' || CAST(z_score AS VARCHAR)
       || ', ' || CAST(pct_above_mean AS VARCHAR) || '% above mean)' AS line
FROM scores WHERE is_spike"""

_GROUPED_CTE = f"""{_SCORES_CTE},
tagged AS (
    SELECT n.report_group, s.* FROM narratives n JOIN scores s
      ON n.report_group = 'All products' OR s.product = n.report_group
)"""

ALERT_SUMMARY_SQL = f"""WITH {_GROUPED_CTE},
per AS (
    SELECT n.report_group, CAST(count(t.product) FILTER (WHERE t.is_spike) AS INTEGER) AS spike_count,
           max(t.z_score) FILTER (WHERE t.is_spike) AS top_z
    FROM narratives n LEFT JOIN tagged t ON t.report_group = n.report_group
    GROUP BY n.report_group
)
SELECT report_group, spike_count,
       CASE WHEN spike_count > 0 THEN spike_count || ' spike(s) detected' ELSE 'All clear' END AS status,
       CASE WHEN spike_count > 0 THEN '#dc2626' ELSE '#16a34a' END AS status_color,
       'Compliance Monthly Report — June 2025 | ' || spike_count || ' spike(s) detected' AS subject,
       CASE WHEN top_z >= 5 THEN 'CRITICAL' WHEN top_z >= 3 THEN 'HIGH' WHEN top_z IS NOT NULL THEN 'ELEVATED'
       END AS max_severity
FROM per"""

TOP_NORMAL_ROWS_SQL = f"""WITH {_GROUPED_CTE}
SELECT * FROM (
    SELECT report_group,
           CAST(row_number() OVER (PARTITION BY report_group
                ORDER BY current_count DESC, product, issue_type, window_days) AS INTEGER) AS normal_rank,
           product, issue_type, window_days, current_count, hist_mean, z_score
    FROM tagged WHERE NOT is_spike
) WHERE normal_rank <= 5"""

_BODY = """CASE WHEN text IS NULL THEN 'No narrative found — run monitor.py first.' ELSE
    regexp_replace(array_to_string(list_filter(
        CASE WHEN list_position(list_transform(string_split_regex(text, '\\r\\n|\\r|\\n'),
                                               lambda s: starts_with(s, '── Raw Spike Data')), true) > 0
             THEN string_split_regex(text, '\\r\\n|\\r|\\n')[1:list_position(list_transform(
                 string_split_regex(text, '\\r\\n|\\r|\\n'), lambda s: starts_with(s, '── Raw Spike Data')), true) - 1]
             ELSE string_split_regex(text, '\\r\\n|\\r|\\n') END,
        lambda s: NOT (starts_with(s, 'Compliance MTD') OR starts_with(s, '='))), chr(10)),
        '^\\s+|\\s+$', '', 'g') END"""

REPORT_BODY_EXTRACT_SQL = f"""
SELECT report_id, report_group, as_of, {_BODY} AS body FROM report_texts"""

LATEST_REPORT_NARRATIVES_SQL = f"""
SELECT report_group, report_id, as_of AS report_as_of, {_BODY} AS body FROM (
    SELECT *, row_number() OVER (PARTITION BY report_group ORDER BY as_of DESC, report_id DESC) AS rn
    FROM report_texts WHERE as_of <= DATE '{DEFAULT_AS_OF.isoformat()}'
) WHERE rn = 1"""

NARRATIVE_PARAGRAPHS_SQL = """
SELECT report_group, CAST(row_number() OVER (PARTITION BY report_group ORDER BY i) AS INTEGER) AS paragraph_no,
       p AS paragraph
FROM (
    SELECT report_group, unnest(string_split(narrative, chr(10))) AS raw,
           generate_subscripts(string_split(narrative, chr(10)), 1) AS i
    FROM narratives WHERE narrative IS NOT NULL
), LATERAL (SELECT regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS p)
WHERE p <> ''"""

REPORTED_SPIKE_AUDIT_SQL = f"""WITH {COUNTED_DAILY_CTE},
documents AS (
    SELECT report_id, report_group, as_of, lower({_BODY}) AS body, string_split_regex(text, '\\r\\n|\\r|\\n') AS lines,
           list_position(list_transform(lines, lambda s: starts_with(s, '── Raw Spike Data')), true) AS marker
    FROM report_texts
),
tables AS (
    SELECT *, list_filter(list_transform(lines[marker + 1:], lambda s: string_split_regex(trim(s), ' {{2,}}')), lambda f:
        len(f) = 6 AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
        AND regexp_full_match(f[5], '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(f[6], '-?[0-9]+(\\.[0-9]+)?')) AS rows
    FROM documents WHERE marker > 0
),
spikes AS (
    SELECT report_id, report_group, as_of, body, unnest(rows) AS f, generate_subscripts(rows, 1) AS n FROM tables
),
wanted AS (
    SELECT DISTINCT as_of, f[1] AS product, f[2] AS issue_type, CAST(f[3] AS INTEGER) AS w FROM spikes
    WHERE CAST(f[3] AS INTEGER) <= day(as_of) AND CAST(f[3] AS INTEGER) IN (7, 14, 21, 28)
       OR day(as_of) < 7 AND CAST(f[3] AS INTEGER) = day(as_of)
),
months AS (
    SELECT as_of, q.product, q.issue_type, w, date_diff('month', d, as_of) AS k,
           coalesce(sum(issue_count) FILTER (WHERE day(d) <= w AND k BETWEEN 0 AND 18), 0) AS x
    FROM wanted q JOIN counted c ON c.product = q.product AND c.issue_type = q.issue_type GROUP BY ALL
),
moments AS (
    SELECT as_of, product, issue_type, w, coalesce(sum(x) FILTER (WHERE k = 0), 0) AS cur,
           coalesce(sum(x) FILTER (WHERE k > 0), 0) AS s1, coalesce(sum(x * x) FILTER (WHERE k > 0), 0) AS s2,
           CASE WHEN 18 * s2 > s1 * s1
                THEN (cur - CAST(s1 AS DOUBLE) / 18) / sqrt(CAST(18 * s2 - s1 * s1 AS DOUBLE) / 306) ELSE 0.0 END AS z
    FROM months GROUP BY ALL
)
SELECT s.report_id, CAST(s.n AS INTEGER) AS line_no, s.report_group, s.as_of, f[1] AS product, f[2] AS issue_type,
       CAST(f[3] AS INTEGER) AS window_days, CAST(f[4] AS BIGINT) AS reported_count, CAST(f[5] AS DOUBLE) AS reported_mean,
       CAST(f[6] AS DOUBLE) AS reported_z, CAST(m.cur AS BIGINT) AS count_now, round_even(m.z * 100, 0) / 100 + 0.0 AS z_now,
       m.z >= 2 AS is_spike_now, contains(body, lower(f[1])) AND contains(body, lower(f[2])) AS in_narrative
FROM spikes s LEFT JOIN moments m
  ON m.as_of = s.as_of AND m.product = f[1] AND m.issue_type = f[2] AND m.w = CAST(f[3] AS INTEGER)"""
