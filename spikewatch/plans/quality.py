"""Data-quality and profiling jobs over the daily feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.dates import as_date, month_index
from spikewatch.operators import quality
from spikewatch.operators.detect import PRODUCT_KEYS
from spikewatch.operators.staging import dated_rows, stage_daily
from spikewatch.plans import marts
from spikewatch.plans.defaults import DEFAULT_AS_OF
from spikewatch.plans.reference_sql import COUNTED_DAILY_CTE
from spikewatch.sources import storage
from spikewatch.sources.tables import read_daily, read_table

DAILY_COLUMNS = ("date", "account_id", "product", "issue_type", "issue_count", "loaded_at")


def _catalogue_pairs(spark: SparkSession, tables_dir: str):
    return [
        ("product", read_table(spark, tables_dir, "products"), "product"),
        ("issue_type", read_table(spark, tables_dir, "issue_types"), "issue_type"),
    ]


def daily_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the daily feed, six rows."""
    return quality.null_counts(read_daily(spark, tables_dir), DAILY_COLUMNS)


def accepted_value_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and issue-type values outside their catalogues, with their row counts."""
    return quality.accepted_value_violations(read_daily(spark, tables_dir), _catalogue_pairs(spark, tables_dir))


def mart_failures(facts: DataFrame, insights: DataFrame) -> DataFrame:
    """One row with the NULLs in the tested columns of the built facts and insights."""
    def nulls(table: DataFrame, prefix: str, columns: tuple[str, ...]) -> DataFrame:
        return table.agg(*[F.count_if(F.col(c).isNull()).alias(f"{prefix}_{c}") for c in columns])

    return nulls(facts, "facts", ("total_issues", *PRODUCT_KEYS)).crossJoin(nulls(insights, "insights", PRODUCT_KEYS))


def mart_quality_tests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eleven declared column tests on staging, facts and insights, failures per test.

    The facts and insights are built, stored and then tested as they are. The staged feed is
    folded once into a small table of counters per month, product and issue type, which is
    written so that the list of distinct failing values reuses it. Results are written (and
    returned) whether or not tests fail; an empty feed fails none.
    """
    root = out_dir or storage.job_dir(spark, "mart_quality_tests", tables_dir)
    staged = stage_daily(read_daily(spark, tables_dir))
    groups = staged.groupBy("issue_year", "issue_month", "product", "issue_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("issue_count").isNull()).alias("null_counts"),
    )
    pairs = _catalogue_pairs(spark, tables_dir)
    cats = quality.catalogue_values(pairs)
    okp = cats.where(F.col("column_name") == "product").select(F.col("value").alias("_p"), F.lit(True).alias("_okp"))
    oki = cats.where(F.col("column_name") == "issue_type").select(F.col("value").alias("_i"),
                                                                   F.lit(True).alias("_oki"))
    marked = (groups.join(okp, groups["product"] == okp["_p"], "left")
              .join(oki, groups["issue_type"] == oki["_i"], "left").drop("_p", "_i"))
    marked = storage.stored(marked, "staging-groups")
    facts = marts.build_facts(spark, tables_dir, f"{root}/monthly_facts")
    insights = marts.build_insights(spark, tables_dir, DEFAULT_AS_OF, "all", facts=facts, out_dir=f"{root}/insights")
    rows, total = F.col("rows"), quality.total
    agg = marked.agg(
        total(F.when(F.col("issue_year").isNull(), rows)).alias("stg_date"),
        total(F.when(F.col("product").isNull(), rows)).alias("stg_product"),
        total(F.when(F.col("issue_type").isNull(), rows)).alias("stg_issue_type"),
        total(F.col("null_counts")).alias("stg_count"),
        total(F.when(F.col("product").isNotNull() & F.col("_okp").isNull(), rows)).alias("stg_acc_p"),
        total(F.when(F.col("issue_type").isNotNull() & F.col("_oki").isNull(), rows)).alias("stg_acc_i"),
    ).crossJoin(mart_failures(facts, insights))  # one row each
    entries = [
        (("staging", "issue_date", "not_null"), "stg_date"),
        (("staging", "product", "not_null"), "stg_product"),
        (("staging", "issue_type", "not_null"), "stg_issue_type"),
        (("staging", "issue_count", "not_null"), "stg_count"),
        (("staging", "product", "accepted_values"), "stg_acc_p"),
        (("staging", "issue_type", "accepted_values"), "stg_acc_i"),
        *[(("facts", c, "not_null"), f"facts_{c}") for c in ("total_issues", *PRODUCT_KEYS)],
        *[(("insights", c, "not_null"), f"insights_{c}") for c in PRODUCT_KEYS],
    ]
    results = quality.unpivot_counts(agg, entries, ["model", "column_name", "test"], "failures") \
        .select("model", "column_name", "test", F.col("failures").cast("bigint").alias("failures"),
                (F.col("failures") == 0).alias("passed"))
    failing = (marked.select(F.explode(F.array(
        F.struct(F.lit("product").alias("column_name"),
                 F.when(F.col("product").isNotNull() & F.col("_okp").isNull(), F.col("product")).alias("value"),
                 rows.alias("rows")),
        F.struct(F.lit("issue_type").alias("column_name"),
                 F.when(F.col("issue_type").isNotNull() & F.col("_oki").isNull(), F.col("issue_type")).alias("value"),
                 rows.alias("rows")))).alias("f"))
        .select("f.*").where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.sum("rows").alias("rows")))
    storage.write_table(failing, f"{root}/accepted_values_failing")
    return storage.write_table(results, f"{root}/results")


def quarantine_daily_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows breaking a rule, with their sorted reason codes; passing rows go to staging.

    One pass writes both tables as two partitions of one output (``routing=quarantine``
    and ``routing=staging``), so together they hold every input row exactly once.
    """
    root = out_dir or storage.job_dir(spark, "quarantine", tables_dir)
    daily = read_daily(spark, tables_dir)
    products = read_table(spark, tables_dir, "products")
    issue_types = read_table(spark, tables_dir, "issue_types")
    annotated = quality.quarantine_reasons(daily, products, issue_types)
    routed = annotated.withColumn(
        "routing", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("staging")))
    back = storage.write_table(routed, root, partition_by=["routing"])
    return back.where(F.col("routing") == "quarantine").select(*DAILY_COLUMNS, "reasons")


def daily_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys (date as delivered, account, product, issue type) delivered more than once."""
    return quality.key_duplicates(read_daily(spark, tables_dir), ["date", "account_id", "product", "issue_type"])


def daily_issues_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, malformed dates, valid date range and exact distinct counts of the feed."""
    return quality.profile(read_daily(spark, tables_dir))


def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product and issue-type series with its row count, accounts and date range."""
    return quality.series_inventory(dated_rows(read_daily(spark, tables_dir)), PRODUCT_KEYS)


def series_lifecycle(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                     history: int = 18) -> DataFrame:
    """Each series at ``as_of``: active, new (rows now, none in the history months) or
    dormant (no rows now or in the history months)."""
    d = as_date(as_of)
    rows = dated_rows(read_daily(spark, tables_dir))
    dd = F.col("issue_date")
    back = F.lit(d.year * 12 + d.month - 1) - month_index(F.year(dd), F.month(dd))
    current = (back == 0) & (dd <= F.lit(d))
    out = rows.groupBy(*PRODUCT_KEYS).agg(
        F.count_if(current).alias("current_rows"),
        F.count_distinct(F.when((back >= 1) & (back <= history), back)).cast("int").alias("history_months"),
        F.min(dd).alias("first_date"),
        F.max(dd).alias("last_date"),
        F.count(dd).alias("_dated"),
    ).where(F.col("_dated") > 0)
    status = (F.when((F.col("current_rows") == 0) & (F.col("history_months") == 0), F.lit("dormant"))
              .when((F.col("current_rows") > 0) & (F.col("history_months") == 0), F.lit("new"))
              .otherwise(F.lit("active")))
    return out.select(*PRODUCT_KEYS, "current_rows", "history_months", status.alias("status"),
                      "first_date", "last_date")


# DuckDB references.
DAILY_NULL_COUNTS_SQL = """
SELECT column_name, null_rows, total_rows, null_rows = 0 AS passed FROM (
    SELECT unnest(['date', 'account_id', 'product', 'issue_type', 'issue_count', 'loaded_at']) AS column_name,
           unnest([count(*) - count(date), count(*) - count(account_id), count(*) - count(product),
                   count(*) - count(issue_type), count(*) - count(issue_count), count(*) - count(loaded_at)])
               AS null_rows,
           count(*) AS total_rows
    FROM daily_issues
)"""

ACCEPTED_VALUE_VIOLATIONS_SQL = """
SELECT 'product' AS column_name, product AS value, count(*) AS rows FROM daily_issues
WHERE product IS NOT NULL AND product NOT IN (SELECT product FROM products WHERE product IS NOT NULL)
GROUP BY product
UNION ALL
SELECT 'issue_type', issue_type, count(*) FROM daily_issues
WHERE issue_type IS NOT NULL AND issue_type NOT IN (SELECT issue_type FROM issue_types WHERE issue_type IS NOT NULL)
GROUP BY issue_type"""

_STAGED_CTE = """staged AS (
    SELECT CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS issue_date,
           product, issue_type, issue_count
    FROM daily_issues
),
facts AS (
    SELECT year(issue_date) AS y, month(issue_date) AS m, product, issue_type, sum(issue_count) AS total_issues
    FROM staged WHERE issue_date IS NOT NULL GROUP BY ALL
)"""

MART_QUALITY_TESTS_SQL = f"""WITH {_STAGED_CTE},
results AS (
    SELECT 'staging' AS model, 'issue_date' AS column_name, 'not_null' AS test,
           (SELECT count(*) FROM staged WHERE issue_date IS NULL) AS failures
    UNION ALL SELECT 'staging', 'product', 'not_null', (SELECT count(*) FROM staged WHERE product IS NULL)
    UNION ALL SELECT 'staging', 'issue_type', 'not_null', (SELECT count(*) FROM staged WHERE issue_type IS NULL)
    UNION ALL SELECT 'staging', 'issue_count', 'not_null', (SELECT count(*) FROM staged WHERE issue_count IS NULL)
    UNION ALL SELECT 'staging', 'product', 'accepted_values',
        (SELECT count(*) FROM staged WHERE product IS NOT NULL
            AND product NOT IN (SELECT product FROM products WHERE product IS NOT NULL))
    UNION ALL SELECT 'staging', 'issue_type', 'accepted_values',
        (SELECT count(*) FROM staged WHERE issue_type IS NOT NULL
            AND issue_type NOT IN (SELECT issue_type FROM issue_types WHERE issue_type IS NOT NULL))
    UNION ALL SELECT 'facts', 'total_issues', 'not_null', (SELECT count(*) FROM facts WHERE total_issues IS NULL)
    UNION ALL SELECT 'facts', 'product', 'not_null', (SELECT count(*) FROM facts WHERE product IS NULL)
    UNION ALL SELECT 'facts', 'issue_type', 'not_null', (SELECT count(*) FROM facts WHERE issue_type IS NULL)
    UNION ALL SELECT 'insights', 'product', 'not_null', (SELECT count(*) FROM facts WHERE product IS NULL)
    UNION ALL SELECT 'insights', 'issue_type', 'not_null', (SELECT count(*) FROM facts WHERE issue_type IS NULL)
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results"""

QUARANTINE_DAILY_ROWS_SQL = """
WITH x AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL, FALSE) THEN 'bad_date' END,
        CASE WHEN product IS NULL THEN 'null_product' END,
        CASE WHEN product IS NOT NULL AND product NOT IN (SELECT product FROM products WHERE product IS NOT NULL)
             THEN 'unknown_product' END,
        CASE WHEN issue_type IS NULL THEN 'null_issue_type' END,
        CASE WHEN issue_type IS NOT NULL
              AND issue_type NOT IN (SELECT issue_type FROM issue_types WHERE issue_type IS NOT NULL)
             THEN 'unknown_issue_type' END,
        CASE WHEN issue_count IS NULL THEN 'null_count' END,
        CASE WHEN issue_count < 0 THEN 'negative_count' END], lambda r: r IS NOT NULL)) AS reasons
    FROM daily_issues
)
SELECT date, account_id, product, issue_type, issue_count, loaded_at, reasons FROM x WHERE len(reasons) > 0"""

DAILY_KEY_DUPLICATES_SQL = """
WITH copies AS (
    SELECT date, account_id, product, issue_type, issue_count, loaded_at, count(*) AS c
    FROM daily_issues GROUP BY ALL
)
SELECT date, account_id, product, issue_type, CAST(sum(c) AS BIGINT) AS row_count,
       count(DISTINCT issue_count) AS distinct_counts, max(c) >= 2 AS exact_repeat,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM copies GROUP BY date, account_id, product, issue_type HAVING sum(c) >= 2"""

DAILY_ISSUES_PROFILE_SQL = """
WITH x AS (
    SELECT CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(trim(date), '%Y-%m-%d') END AS DATE) AS d, *
    FROM daily_issues
)
SELECT count(*) AS row_count, count(*) - count(d) AS bad_date_rows, min(d) AS min_date, max(d) AS max_date,
       count(DISTINCT account_id) AS distinct_accounts, count(DISTINCT product) AS distinct_products,
       count(DISTINCT issue_type) AS distinct_issue_types,
       count(DISTINCT (coalesce(product, chr(1)) || chr(0) || coalesce(issue_type, chr(1)))) AS distinct_series
FROM x"""

SERIES_INVENTORY_SQL = f"""WITH {COUNTED_DAILY_CTE}
SELECT product, issue_type, count(*) AS row_count, count(DISTINCT account_id) AS accounts,
       min(d) AS first_date, max(d) AS last_date
FROM counted GROUP BY product, issue_type"""

SERIES_LIFECYCLE_SQL = f"""WITH {COUNTED_DAILY_CTE},
x AS (
    SELECT *, ({DEFAULT_AS_OF.year} * 12 + {DEFAULT_AS_OF.month - 1}) - (year(d) * 12 + month(d) - 1) AS back
    FROM counted
),
s AS (
    SELECT product, issue_type,
           count(*) FILTER (WHERE back = 0 AND d <= DATE '{DEFAULT_AS_OF.isoformat()}') AS current_rows,
           CAST(count(DISTINCT back) FILTER (WHERE back BETWEEN 1 AND 18) AS INTEGER) AS history_months,
           min(d) AS first_date, max(d) AS last_date
    FROM x GROUP BY product, issue_type
)
SELECT product, issue_type, current_rows, history_months,
       CASE WHEN current_rows = 0 AND history_months = 0 THEN 'dormant'
            WHEN current_rows > 0 AND history_months = 0 THEN 'new' ELSE 'active' END AS status,
       first_date, last_date
FROM s"""
