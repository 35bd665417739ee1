"""What-if scenario, expected-rate and gap-fill jobs over the daily feed."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date
from spikewatch.operators import scenarios
from spikewatch.operators.detect import PRODUCT_KEYS, mtd_scores
from spikewatch.operators.staging import counted_rows
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE, mtd_scores_sql
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily, read_table

log = logging.getLogger(__name__)

DAILY_ROW_COLUMNS = ["issue_date", "account_id", "product", "issue_type", "issue_count"]


def scenario_multipliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One multiplier per product, issue type and month; the first listed rule wins."""
    return scenarios.resolve_scenarios(read_table(spark, tables_dir, "spike_scenarios"))


def scenario_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted daily row scaled by the first rule matching its key and month, else by one."""
    rows = counted_rows(read_daily(spark, tables_dir)).select(*DAILY_ROW_COLUMNS)
    return scenarios.apply_scenarios(rows, read_table(spark, tables_dir, "spike_scenarios"))


def planted_spike_detection(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                            threshold: float = 2.0) -> DataFrame:
    """Plant the what-if spikes into the real counts and run the detector on the result."""
    rows = counted_rows(read_daily(spark, tables_dir)).select(*DAILY_ROW_COLUMNS)
    built = scenarios.planted_counts(rows, read_table(spark, tables_dir, "spike_scenarios"))
    return mtd_scores(built, as_of, PRODUCT_KEYS, threshold=threshold)


def expected_vs_observed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each counted daily row with its series' expected base rate and the excess over it.

    The number of rows without a matching rate is counted per product and issue type, logged
    and stored; the enriched rows themselves stay lazy.
    """
    rows = counted_rows(read_daily(spark, tables_dir)).select(*DAILY_ROW_COLUMNS)
    rates = read_table(spark, tables_dir, "base_rates")
    unmatched = (rows.groupBy(*PRODUCT_KEYS).agg(F.count(F.lit(1)).alias("rows"))
                 .join(rates, list(PRODUCT_KEYS), "left_anti"))
    root = out_dir or storage.job_dir(spark, "expected_vs_observed", tables_dir)
    missing = storage.write_table(unmatched, f"{root}/unmatched").agg(F.sum("rows")).first()[0]
    log.info("expected_vs_observed: %s rows have no matching base rate", missing or 0)
    return scenarios.expected_counts(rows, rates)


def calendar_spine_fill(spark: SparkSession, tables_dir: str, start: dt.date | str = dt.date(2023, 10, 1),
                        end: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Dense date x catalogue product x catalogue issue type grid of summed counts, zero-filled."""
    rows = counted_rows(read_daily(spark, tables_dir))
    return scenarios.calendar_spine(rows, read_table(spark, tables_dir, "products"),
                                    read_table(spark, tables_dir, "issue_types"), as_date(start), as_date(end))


def synthetic_daily_feed(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, seed: int = 42,
                         days: int = 600, out_dir: str | None = None) -> DataFrame:
    """A feed shaped like the real one, with known spikes: for demonstrations and load tests.

    Every series of the feed that has a base rate gets a row for each day. Its count is drawn
    from the Poisson distribution around the rate, scaled by the what-if rules. The draw depends
    on the seed and the row's own key alone. The feed is written as ``daily_issues.parquet`` in a
    new folder under ``out_dir``, which the other jobs take as their tables folder
    (``storage.latest_version`` names it).
    """
    last = as_date(as_of)
    series = read_daily(spark, tables_dir).select("account_id", *PRODUCT_KEYS).distinct()
    rates = read_table(spark, tables_dir, "base_rates").select(*PRODUCT_KEYS, "base_rate").distinct()
    dates = F.explode(F.sequence(F.lit(last - dt.timedelta(days=days)), F.lit(last))).alias("issue_date")
    planned = scenarios.apply_scenarios(rates.select("*", dates), read_table(spark, tables_dir, "spike_scenarios"), value="base_rate")
    # One table of chances for each rate in use, not one for each row.
    expected = planned.select(*PRODUCT_KEYS, "issue_date", F.greatest("adjusted_count", F.lit(0.0)).alias("expected_count"))
    chances = expected.select("expected_count").distinct().withColumn("chances", scenarios.poisson_chances(F.col("expected_count")))
    drawn = series.join(expected.join(chances, "expected_count"), list(PRODUCT_KEYS))
    level = scenarios.uniform(F.lit(seed), "account_id", *PRODUCT_KEYS, "issue_date")
    feed = drawn.select(F.date_format("issue_date", "yyyy-MM-dd").alias("date"), "account_id", *PRODUCT_KEYS,
                        F.size(F.filter("chances", lambda c: c <= level)).alias("issue_count"), "expected_count")
    root = out_dir or storage.job_dir(spark, "synthetic_feed", tables_dir, last, seed, days)
    folder = storage.new_version(root)
    feed.write.parquet(f"{folder}/daily_issues.parquet")
    storage.commit_version(spark, root, folder)
    return spark.read.schema(feed.schema).parquet(f"{folder}/daily_issues.parquet")


# DuckDB references.
SCENARIO_MULTIPLIERS_SQL = """
SELECT product, issue_type, year, month, arg_min(multiplier, rule_order) AS multiplier,
       min(rule_order) AS winning_rule, CAST(count(*) AS INTEGER) AS rules
FROM spike_scenarios GROUP BY product, issue_type, year, month"""

_OVERLAY_CTE = f"""{COUNTED_DAILY_CTE},
rules AS (
    SELECT product, issue_type, year, month, arg_min(multiplier, rule_order) AS multiplier
    FROM spike_scenarios GROUP BY ALL
),
overlay AS (
    SELECT c.d AS issue_date, c.account_id, c.product, c.issue_type, c.issue_count,
           COALESCE(r.multiplier, 1.0) AS multiplier,
           c.issue_count * COALESCE(r.multiplier, 1.0) AS adjusted_count
    FROM counted c LEFT JOIN rules r ON c.product = r.product AND c.issue_type = r.issue_type
         AND year(c.d) = r.year AND month(c.d) = r.month
)"""

SCENARIO_OVERLAY_SQL = f"WITH {_OVERLAY_CTE}\nSELECT * FROM overlay"

PLANTED_SPIKE_DETECTION_SQL = f"""WITH {_OVERLAY_CTE},
built AS (
    SELECT issue_date AS d, product, issue_type, CAST(round(adjusted_count) AS BIGINT) AS issue_count FROM overlay
),
{mtd_scores_sql(DEFAULT_AS_OF.isoformat(), PRODUCT_KEYS, source="built")}
SELECT * FROM scores"""

EXPECTED_VS_OBSERVED_SQL = f"""WITH {COUNTED_DAILY_CTE},
rates AS (SELECT DISTINCT product, issue_type, base_rate FROM base_rates)
SELECT c.d AS issue_date, c.account_id, c.product, c.issue_type, c.issue_count, r.base_rate,
       c.issue_count - r.base_rate AS excess
FROM counted c LEFT JOIN rates r ON c.product = r.product AND c.issue_type = r.issue_type"""

CALENDAR_SPINE_FILL_SQL = f"""WITH {COUNTED_DAILY_CTE},
days AS (SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '{DEFAULT_AS_OF.isoformat()}',
                                            INTERVAL 1 DAY)) AS DATE) AS issue_date),
grid AS (
    SELECT issue_date, p.product, t.issue_type
    FROM days, (SELECT DISTINCT product FROM products WHERE product IS NOT NULL) p,
         (SELECT DISTINCT issue_type FROM issue_types WHERE issue_type IS NOT NULL) t
),
sums AS (SELECT d, product, issue_type, sum(issue_count) AS s FROM counted GROUP BY ALL)
SELECT g.issue_date, g.product, g.issue_type, CAST(COALESCE(s.s, 0) AS BIGINT) AS issue_count
FROM grid g LEFT JOIN sums s ON s.d = g.issue_date AND s.product = g.product AND s.issue_type = g.issue_type"""
