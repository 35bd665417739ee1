"""Shared pieces of the DuckDB reference queries that the tests compare the jobs with.

Each job module keeps the full SQL of what it computes as a top-level constant; the
pieces here are the common row filter and rounding forms those constants are built from.
Tables are expected as DuckDB views named like the input tables.
"""

# Counted daily rows: the trimmed date must be a real yyyy-MM-dd date.
COUNTED_DAILY_CTE = """
counted AS (
    SELECT CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) AS d,
           account_id, product, issue_type, issue_count, loaded_at
    FROM daily_issues
    WHERE regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL
)"""


def half_even(expr: str, digits: int) -> str:
    """Scale, round half to even, unscale; -0.0 becomes 0.0."""
    scale = 10**digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def half_away(expr: str, digits: int) -> str:
    """Scale, round half away from zero, unscale; -0.0 becomes 0.0."""
    return f"(round(({expr}), {digits}) + 0.0)"


def mtd_scores_sql(as_of: str, keys: tuple[str, ...], source: str = "counted",
                   history: int = 18, threshold: float = 2.0) -> str:
    """Brute-force detector: a dense series x window x month grid joined to window sums."""
    key_list = ", ".join(keys)
    s_keys = ", ".join(f"s.{k}" for k in keys)
    join_keys = " AND ".join(f"x.{k} = s.{k}" for k in keys)
    n = history
    return f"""
params AS (SELECT DATE '{as_of}' AS as_of),
wins AS (
    SELECT w FROM (VALUES (7), (14), (21), (28)) t(w), params WHERE w <= day(as_of)
    UNION ALL SELECT day(as_of) FROM params WHERE day(as_of) < 7
),
months AS (
    SELECT k, CAST(date_trunc('month', as_of) - to_months(k) AS DATE) AS m
    FROM params, range(0, {n + 1}) t(k)
),
series AS (SELECT DISTINCT {key_list} FROM {source}),
sums AS (
    SELECT {", ".join(f"c.{k}" for k in keys)}, w.w, mo.k, sum(c.issue_count) AS x
    FROM {source} c
    JOIN months mo ON CAST(date_trunc('month', c.d) AS DATE) = mo.m
    JOIN wins w ON day(c.d) <= w.w
    GROUP BY ALL
),
grid AS (
    SELECT {s_keys}, w.w, mo.k, COALESCE(x.x, 0) AS x
    FROM series s CROSS JOIN wins w CROSS JOIN months mo
    LEFT JOIN sums x ON {join_keys} AND x.w = w.w AND x.k = mo.k
),
stats AS (
    SELECT {key_list}, w,
           sum(x) FILTER (WHERE k = 0) AS cur,
           sum(x) FILTER (WHERE k > 0) AS s1,
           sum(CAST(x AS HUGEINT) * x) FILTER (WHERE k > 0) AS s2
    FROM grid GROUP BY ALL
),
moments AS (
    SELECT *, CAST(s1 AS DOUBLE) / {n} AS mean,
           sqrt(greatest(CAST({n} * s2 - s1 * s1 AS DOUBLE), 0) / {n * (n - 1)}) AS std
    FROM stats
),
zs AS (
    SELECT *, CASE WHEN std > 0 THEN (cur - mean) / std ELSE 0.0 END AS z,
              CASE WHEN mean > 0 THEN (cur - mean) / mean * 100 ELSE 0.0 END AS pct
    FROM moments
),
scores AS (
    SELECT {key_list}, CAST(w AS INTEGER) AS window_days, CAST(cur AS BIGINT) AS current_count,
           {half_even('mean', 2)} AS hist_mean, {half_even('std', 2)} AS hist_std,
           {half_even('z', 2)} AS z_score, {half_even('pct', 1)} AS pct_above_mean,
           z >= {threshold} AS is_spike
    FROM zs
)"""
