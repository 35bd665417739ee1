"""Jobs that look past today's alert: how the month will end, when a spike began, how early runs saw it."""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date, month_index, shift_month
from spikewatch.functions.numeric import sample_std_from_moments
from spikewatch.operators import replay
from spikewatch.operators.detect import DEFAULT_THRESHOLD, PRODUCT_KEYS, mtd_scores
from spikewatch.operators.staging import dated_rows
from spikewatch.operators.windows import DEFAULT_HISTORY
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, mtd_scores_sql
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily


def _months_back(as_of: dt.date) -> Column:
    return F.lit(as_of.year * 12 + as_of.month - 1) - month_index(F.year("issue_date"), F.month("issue_date"))


def _counts() -> Column:
    """Counts of series with both keys; the others score zero."""
    return F.when(F.col("product").isNotNull() & F.col("issue_type").isNotNull(), F.col("issue_count").cast("bigint"))


def month_end_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each series' projected month-end total, and whether it will probably close as a spike.

    The count so far is divided by the share that the same days had in the 18 months before.
    ``typical_error`` is how far that rule was off in those months, on average.
    """
    d = as_date(as_of)
    length = calendar.monthrange(d.year, d.month)[1]
    back, day = _months_back(d), F.dayofmonth("issue_date")
    rows = dated_rows(read_daily(spark, tables_dir)).select(
        *PRODUCT_KEYS, F.when((back >= 0) & (back <= DEFAULT_HISTORY) & (day <= length), back).alias("back"),
        day.alias("day"), _counts().alias("n"))
    months = rows.groupBy(*PRODUCT_KEYS, "back").agg(
        F.coalesce(F.sum(F.when(F.col("day") <= d.day, F.col("n"))), F.lit(0)).alias("early"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("day").alias("dated"))
    past = F.col("back") >= 1

    def summed(value: Column, when: Column = past) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0))

    series = months.groupBy(*PRODUCT_KEYS).agg(
        summed(F.col("early"), F.col("back") == 0).alias("current_count"), summed(F.col("early")).alias("early"),
        summed(F.col("total")).alias("total"), summed(F.col("total").cast("decimal(38,0)") * F.col("total")).alias("squares"),
        F.collect_list(F.when(past & (F.col("total") > 0), F.struct("early", "total"))).alias("months"),
        F.sum("dated").alias("dated")).where("dated > 0")
    share = F.when((F.col("early") > 0) & (F.col("total") > 0), F.col("early") / F.col("total"))
    errors = F.transform("months", lambda m: F.abs(m["early"] / F.col("share_by_now") - m["total"]) / m["total"])
    std = sample_std_from_moments(DEFAULT_HISTORY, F.col("total").cast("decimal(38,0)"), F.col("squares").cast("decimal(38,0)"))
    out = series.withColumn("share_by_now", share).select(
        *PRODUCT_KEYS, "current_count", "share_by_now", (F.col("current_count") / F.col("share_by_now")).alias("forecast_total"),
        F.when(F.size("months") > 0, F.aggregate(errors, F.lit(0.0), lambda a, b: a + b) / F.size("months")).alias("typical_error"),
        (F.col("total") / F.lit(float(DEFAULT_HISTORY))).alias("hist_mean"), std.alias("hist_std"))
    z = F.when(F.col("hist_std") > 0, (F.col("forecast_total") - F.col("hist_mean")) / F.col("hist_std"))
    return out.withColumn("forecast_z", z).withColumn(
        "likely_spike", F.coalesce(F.col("forecast_z") >= DEFAULT_THRESHOLD, F.lit(False)))


def spike_onset_dates(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The days of the month on which each flagged spike began, peaked and ended.

    A day is expected to bring the mean of its weekday over the 18 months before. The episode is
    the run of days with the greatest excess. Excesses are compared as whole numbers, over a
    common denominator of the weekdays' means, so ties are true ties.
    """
    d = as_date(as_of)
    start = dt.date(*shift_month(d.year, d.month, DEFAULT_HISTORY), 1)
    month = d.replace(day=1)
    weekdays = Counter((start + dt.timedelta(days=i)).weekday() for i in range((month - start).days))
    scale = math.lcm(*weekdays.values())
    date = F.col("issue_date")
    rows = dated_rows(read_daily(spark, tables_dir))
    flagged = mtd_scores(rows, d).where("is_spike").select(*PRODUCT_KEYS).distinct()
    # Days of this month are numbered from 1, weekdays of the history from -7 to -1.
    slot = F.when((date >= F.lit(month)) & (date <= F.lit(d)), F.dayofmonth(date)).when(
        (date >= F.lit(start)) & (date < F.lit(month)), F.weekday(date) - 7)
    held = rows.groupBy(*PRODUCT_KEYS, slot.alias("slot")).agg(F.coalesce(F.sum(_counts()), F.lit(0)).alias("n"))
    series = held.where("slot is not null").groupBy(*PRODUCT_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("held")).join(flagged, list(PRODUCT_KEYS), "left_semi")

    def day(i: int) -> Column:
        weekday = (month + dt.timedelta(days=i - 1)).weekday()
        n, usual = (F.coalesce(F.get(F.array(F.try_element_at("held", F.lit(k))), F.lit(0)), F.lit(0)) for k in (i, weekday - 7))
        return F.struct((n * scale - usual * (scale // weekdays[weekday])).alias("excess"), F.lit(-i).alias("place"),
                        n.alias("n"), (usual / F.lit(float(weekdays[weekday]))).alias("expected"))

    days = series.select(*PRODUCT_KEYS, F.array(*[day(i) for i in range(1, d.day + 1)]).alias("days"))
    zero = F.lit(0).cast("bigint")

    def total(first: Column, last: Column) -> Column:
        return F.aggregate(F.slice("days", first, last - first + 1), zero, lambda s, x: s + x["excess"])

    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(d.day)), lambda a: F.transform(
        F.sequence(a, F.lit(d.day)), lambda b: F.struct(total(a, b).alias("excess"), (-a).alias("first"), (-b).alias("last")))))
    best = days.withColumn("best", F.array_max(runs)).select(
        *PRODUCT_KEYS, (-F.col("best.first")).alias("first"), (-F.col("best.last")).alias("last"), "days").withColumn(
        "episode", F.slice("days", F.col("first"), F.col("last") - F.col("first") + 1))

    def dated(n: Column) -> Column:
        return F.date_add(F.lit(month), n - 1)

    return best.select(
        *PRODUCT_KEYS, dated(F.col("first")).alias("started_on"), dated(F.col("last")).alias("ended_on"),
        (F.col("last") == d.day).alias("ongoing"), dated(-F.array_max("episode")["place"]).alias("peak_on"),
        F.aggregate("episode", zero, lambda s, x: s + x["n"]).alias("issues"),
        F.aggregate("episode", F.lit(0.0), lambda s, x: s + x["expected"]).alias("expected_issues"))


def alert_lead_time(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """How long before month-end the Monday runs alerted each spike, which they missed, and false alarms.

    Every run sees only the rows loaded by its time. The feed is read once, into sums per series,
    month and first run that knew them; all runs are scored from those.
    """
    d = as_date(as_of)
    rows = dated_rows(read_daily(spark, tables_dir))
    sums = storage.write_table(replay.month_sums(rows, replay.first_weekly_run(F.col("loaded_at"))),
                               storage.job_dir(spark, "weekly_month_sums", tables_dir))
    held = sorted(r[0] for r in sums.select("month").distinct().collect())  # bounded by the calendar span
    runs = []
    for m in held:
        last = dt.date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1])
        if last <= d:
            days = [last.replace(day=i) for i in range(1, last.day + 1)]
            runs += [(replay.weekly_run_number(x), x) for x in days if x.weekday() == 0] + [(replay.ALL_LOADED, last)]
    scores = replay.replay_scores(sums, runs).withColumn("month", F.trunc("as_of", "month"))
    final = F.col("run") == replay.ALL_LOADED
    close = F.when(final & (F.col("window_days") == 28), F.struct("z_score", "is_spike"))
    series = scores.groupBy("month", *PRODUCT_KEYS).agg(
        F.min(F.when(~final & F.col("is_spike"), F.col("as_of"))).alias("first_alert"), F.max(close).alias("close"))
    alerted, closed = F.col("first_alert").isNotNull(), F.col("close.is_spike")
    number = month_index(F.year("month"), F.month("month"))
    compared = F.filter(F.lit(held).cast("array<int>"), lambda m: (m < number) & (m >= number - DEFAULT_HISTORY))
    return series.where(alerted | closed).select(
        "month", *PRODUCT_KEYS, "first_alert", F.datediff(F.last_day("month"), "first_alert").alias("lead_days"),
        F.col("close.z_score").alias("close_z"),
        F.when(alerted & closed, "caught").when(closed, "missed").otherwise("false alarm").alias("outcome"),
        F.size(compared).alias("history_months"))


# DuckDB references.
_AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

MONTH_END_FORECAST_SQL = f"""WITH {COUNTED_DAILY_CTE},
series AS (SELECT DISTINCT product, issue_type FROM counted),
months AS (
    SELECT s.product, s.issue_type, k,
           coalesce(sum(issue_count) FILTER (WHERE day(d) <= day({_AS_OF})), 0) AS early,
           coalesce(sum(issue_count) FILTER (WHERE day(d) <= day(last_day({_AS_OF}))), 0) AS total
    FROM series s CROSS JOIN range(0, 19) t(k)
    LEFT JOIN counted c ON c.product = s.product AND c.issue_type = s.issue_type
         AND date_trunc('month', c.d) = date_trunc('month', {_AS_OF}) - to_months(CAST(k AS INTEGER))
    GROUP BY ALL
),
shares AS (
    SELECT product, issue_type, CAST(sum(early) FILTER (WHERE k = 0) AS BIGINT) AS current_count,
           CASE WHEN sum(early) FILTER (WHERE k > 0) > 0 AND sum(total) FILTER (WHERE k > 0) > 0
                THEN sum(early) FILTER (WHERE k > 0) / sum(total) FILTER (WHERE k > 0) END AS share_by_now,
           avg(total) FILTER (WHERE k > 0) AS hist_mean, stddev_samp(total) FILTER (WHERE k > 0) AS hist_std
    FROM months GROUP BY ALL
),
errors AS (
    SELECT m.product, m.issue_type, avg(abs(m.early / s.share_by_now - m.total) / m.total) AS typical_error
    FROM months m JOIN shares s ON m.product = s.product AND m.issue_type = s.issue_type
    WHERE m.k > 0 AND m.total > 0 GROUP BY ALL
)
SELECT s.product, s.issue_type, current_count, share_by_now, current_count / share_by_now AS forecast_total, typical_error,
       hist_mean, hist_std, CASE WHEN hist_std > 0 THEN (forecast_total - hist_mean) / hist_std END AS forecast_z,
       coalesce(forecast_z >= 2, FALSE) AS likely_spike
FROM shares s LEFT JOIN errors e ON e.product = s.product AND e.issue_type = s.issue_type"""

SPIKE_ONSET_DATES_SQL = f"""WITH {COUNTED_DAILY_CTE},
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS)},
flagged AS (SELECT DISTINCT product, issue_type FROM scores WHERE is_spike),
month AS (SELECT CAST(date_trunc('month', {_AS_OF}) AS DATE) AS first),
usual AS (
    SELECT f.product, f.issue_type, isodow(x) AS dow, count(DISTINCT x) AS n, coalesce(sum(c.issue_count), 0) AS s
    FROM flagged f, month, generate_series(first - INTERVAL 18 MONTH, first - INTERVAL 1 DAY, INTERVAL 1 DAY) g(x)
    LEFT JOIN counted c ON c.d = x AND c.product = f.product AND c.issue_type = f.issue_type
    GROUP BY ALL
),
days AS (
    SELECT f.product, f.issue_type, CAST(x AS DATE) AS day, coalesce(sum(c.issue_count), 0) AS n, any_value(u.s) AS s,
           any_value(u.n) AS w
    FROM flagged f, month, generate_series(first, {_AS_OF}, INTERVAL 1 DAY) g(x)
    JOIN usual u ON u.product = f.product AND u.issue_type = f.issue_type AND u.dow = isodow(x)
    LEFT JOIN counted c ON c.d = x AND c.product = f.product AND c.issue_type = f.issue_type
    GROUP BY ALL
),
whole AS (  -- 76 to 80 of each weekday: one common multiple makes the excesses whole numbers
    SELECT *, n * (CAST(76 AS HUGEINT) * 77 * 78 * 79 * 80) - s * (CAST(76 AS HUGEINT) * 77 * 78 * 79 * 80 // w) AS excess FROM days
),
runs AS (
    SELECT a.product, a.issue_type, a.day AS a, b.day AS b, sum(x.excess) AS excess, sum(x.n) AS n, sum(x.s / x.w) AS e,
           arg_min(x.day, (-x.excess, x.day)) AS peak
    FROM whole a JOIN whole b ON a.product = b.product AND a.issue_type = b.issue_type AND a.day <= b.day
    JOIN whole x ON x.product = a.product AND x.issue_type = a.issue_type AND x.day BETWEEN a.day AND b.day
    GROUP BY ALL
)
SELECT product, issue_type, a AS started_on, b AS ended_on, b = {_AS_OF} AS ongoing, peak AS peak_on,
       CAST(n AS BIGINT) AS issues, e AS expected_issues
FROM runs QUALIFY row_number() OVER (PARTITION BY product, issue_type ORDER BY excess DESC, a, b) = 1"""

ALERT_LEAD_TIME_SQL = f"""WITH {COUNTED_DAILY_CTE},
held AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS m FROM counted),
runs AS (
    SELECT m, CAST(x AS DATE) AS day, timezone('UTC', x + INTERVAL 7 HOUR) AS known, FALSE AS final
    FROM held, generate_series(m, last_day(m), INTERVAL 1 DAY) g(x) WHERE last_day(m) <= {_AS_OF} AND isodow(x) = 1
    UNION ALL SELECT m, last_day(m), TIMESTAMPTZ '9999-01-01 00:00:00+00', TRUE FROM held WHERE last_day(m) <= {_AS_OF}
),
wins AS (
    SELECT runs.*, w FROM runs, (VALUES (7), (14), (21), (28)) v(w) WHERE w <= day(day)
    UNION ALL SELECT *, day(day) FROM runs WHERE day(day) < 7
),
sums AS (
    SELECT m, day, final, w, product, issue_type, date_diff('month', d, m) AS k, sum(issue_count) AS x
    FROM wins JOIN counted ON loaded_at <= known AND day(d) <= w AND date_diff('month', d, m) BETWEEN 0 AND 18
    WHERE product IS NOT NULL AND issue_type IS NOT NULL GROUP BY ALL
),
moments AS (
    SELECT m, day, final, w, product, issue_type, coalesce(sum(x) FILTER (WHERE k = 0), 0) AS cur,
           coalesce(sum(x) FILTER (WHERE k > 0), 0) AS s1, coalesce(sum(x * x) FILTER (WHERE k > 0), 0) AS s2
    FROM sums GROUP BY ALL
),
zs AS (
    SELECT *, CASE WHEN 18 * s2 > s1 * s1
                   THEN (cur - CAST(s1 AS DOUBLE) / 18) / sqrt(CAST(18 * s2 - s1 * s1 AS DOUBLE) / 306) ELSE 0.0 END AS z
    FROM moments
),
series AS (
    SELECT m AS month, product, issue_type, min(day) FILTER (WHERE NOT final AND z >= 2) AS first_alert,
           max(round_even(z * 100, 0) / 100 + 0.0) FILTER (WHERE final AND w = 28) AS close_z,
           coalesce(bool_or(z >= 2) FILTER (WHERE final AND w = 28), FALSE) AS closed
    FROM zs GROUP BY ALL
)
SELECT month, product, issue_type, first_alert, CAST(last_day(month) - first_alert AS INTEGER) AS lead_days, close_z,
       CASE WHEN closed AND first_alert IS NOT NULL THEN 'caught' WHEN closed THEN 'missed' ELSE 'false alarm' END AS outcome,
       CAST((SELECT count(*) FROM held WHERE m < month AND m >= month - INTERVAL 18 MONTH) AS INTEGER) AS history_months
FROM series WHERE closed OR first_alert IS NOT NULL"""
