"""DuckDB reference queries for the best-seller ranking jobs."""

from tillroll.plans import duckdb_sql as sql


def rankings_with_counts_sql(
    events: str,
    resources: str = "resource_docs",
    categories: str = sql.LISTED_CATEGORIES,
    period: str = "left(process_time, 10)",
) -> str:
    return f"""
SELECT report_date,
    dense_rank() OVER (PARTITION BY report_date, category_id
        ORDER BY purchases DESC NULLS LAST)::INT AS position,
    category_id, category_name, resource_id, r.name AS resource_name, purchases
FROM (
    SELECT {period} AS report_date, resource_id, nullif(count(resource_id), 0) AS purchases
    FROM {events} WHERE report_date IS NOT NULL GROUP BY ALL)
LEFT JOIN {resources} r ON r.id = resource_id LEFT JOIN {categories} USING (category_id)
QUALIFY position <= 10
"""


def published_rankings_sql(events: str, categories: str = sql.LISTED_CATEGORIES) -> str:
    return f"SELECT * EXCLUDE (purchases) FROM ({rankings_with_counts_sql(events, categories=categories)})"


TOP_SELLERS_DAILY = rankings_with_counts_sql("usage_events")

TOP_SELLERS_MONTHLY = f"""
SELECT * RENAME (report_date AS report_month)
FROM ({rankings_with_counts_sql("usage_events", period="left(event_time, 7)")})
"""

_LATEST_SNAPSHOT_LINES = f"""(FROM {sql.SNAPSHOT_LINES}
    WHERE fetch_id = (SELECT max(fetch_id) FROM {sql.SNAPSHOTS}))"""

TOP_TEN_DAILY_REPORT = published_rankings_sql(
    sql.BUCKET_EVENTS, sql.listed(_LATEST_SNAPSHOT_LINES)
)

REQUESTS_TO_TOP_TEN = rankings_with_counts_sql(sql.LANDED_EVENTS, sql.MERGED_RESOURCES)

TOP_TEN_DAY_RERUN = published_rankings_sql(
    "(FROM usage_events WHERE received_at < '2024-03-23' OR left(process_time, 10) = '2024-03-22')"
)

TOP_SELLERS_BY_COUNTRY = """
WITH sales AS (
    SELECT left(event_time, 7) AS report_month, country_code, resource_id, count(*) AS purchases
    FROM usage_events WHERE event_time IS NOT NULL AND resource_id IS NOT NULL GROUP BY ALL),
world AS (
    SELECT *, sum(purchases) OVER (PARTITION BY report_month, resource_id) AS worldwide FROM sales)
SELECT report_month, country_code, resource_id, r.name AS resource_name, purchases,
    dense_rank() OVER (PARTITION BY report_month, country_code ORDER BY purchases DESC)::INT
        AS position,
    dense_rank() OVER (PARTITION BY report_month ORDER BY worldwide DESC)::INT AS world_position
FROM world LEFT JOIN resource_docs r ON r.id = resource_id QUALIFY position <= 10
"""


def _daily_ranking_ctes(events: str) -> str:
    return f"""
sales AS (
    SELECT {sql.parse_date("left(process_time, 10)")} AS report_date, category_id, resource_id,
        count(*) AS purchases
    FROM {events} LEFT JOIN resource_docs ON id = resource_id
    WHERE resource_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL),
days AS (SELECT report_date, sum(purchases)::BIGINT AS day_total FROM sales GROUP BY ALL),
charts AS (
    SELECT *, dense_rank() OVER (PARTITION BY report_date, category_id ORDER BY purchases DESC)::INT
        AS position
    FROM sales QUALIFY position <= 10)"""


_DAILY_RANKING_CTES = _daily_ranking_ctes("usage_events")

TOP_SELLERS_TRAILING_WEEK = f"""
WITH {_DAILY_RANKING_CTES},
weeks AS (
    SELECT d.report_date, category_id, resource_id, sum(purchases)::BIGINT AS week_purchases,
        sum(if(s.report_date = d.report_date, purchases, 0))::BIGINT AS day_purchases
    FROM days d JOIN sales s ON s.report_date BETWEEN d.report_date - 6 AND d.report_date
    GROUP BY ALL)
SELECT *, dense_rank() OVER (
    PARTITION BY report_date, category_id ORDER BY week_purchases DESC)::INT AS position
FROM weeks QUALIFY position <= 10
"""

TOP_TEN_MOVERS = f"""
WITH {_DAILY_RANKING_CTES},
earlier AS (
    SELECT report_date + 1 AS report_date, category_id, resource_id, position AS previous_position
    FROM charts WHERE report_date + 1 IN (SELECT report_date FROM days))
SELECT report_date, coalesce(c.category_id, e.category_id) AS category_id, resource_id, position,
    previous_position,
    CASE WHEN previous_position IS NULL THEN 'new' WHEN position IS NULL THEN 'out'
        WHEN position < previous_position THEN 'up' WHEN position > previous_position THEN 'down'
        ELSE 'same' END AS movement
FROM charts c FULL JOIN earlier e USING (report_date, resource_id)
"""

TOP_TEN_REPEAT_IMPACT = f"""
WITH a AS (WITH {_DAILY_RANKING_CTES} FROM charts), b AS (WITH {_daily_ranking_ctes(sql.CURRENT_EVENTS)} FROM charts)
SELECT report_date, coalesce(a.category_id, b.category_id) AS category_id, resource_id, a.position,
    b.position AS position_counted_once
FROM a FULL JOIN b USING (report_date, resource_id)
WHERE a.position IS DISTINCT FROM b.position
"""

TOP_TEN_ARCHIVE_STREAKS = f"""
WITH {_DAILY_RANKING_CTES},
marked AS (
    SELECT *, report_date - 1 IS DISTINCT FROM
        lag(report_date) OVER (PARTITION BY resource_id ORDER BY report_date) AS opens
    FROM charts),
runs AS (
    SELECT *, max(report_date) FILTER (opens) OVER (PARTITION BY resource_id ORDER BY report_date)
        AS first_date
    FROM marked)
SELECT resource_id, category_id, first_date, max(report_date) AS last_date, count(*)::INT AS days,
    min(position) AS best_position, count_if(position = 1)::INT AS days_at_top
FROM runs GROUP BY ALL
"""

TOP_TEN_BUYER_AUDIT = """
WITH per_buyer AS (
    SELECT left(process_time, 10) AS report_date, category_id, resource_id, user_id, count(*) AS n
    FROM usage_events LEFT JOIN resource_docs ON id = resource_id
    WHERE resource_id IS NOT NULL AND process_time IS NOT NULL GROUP BY ALL),
sales AS (
    SELECT report_date, category_id, resource_id, sum(n)::BIGINT AS purchases,
        count(user_id) AS buyers, any_value(user_id ORDER BY n DESC, user_id) AS top_buyer,
        max(if(user_id IS NULL, 0, n)) AS top_buyer_purchases
    FROM per_buyer GROUP BY ALL)
SELECT report_date, category_id, resource_id,
    dense_rank() OVER (chart ORDER BY purchases DESC)::INT AS position,
    purchases, buyers, top_buyer, top_buyer_purchases,
    dense_rank() OVER (chart ORDER BY buyers DESC)::INT AS position_by_buyers
FROM sales WINDOW chart AS (PARTITION BY report_date, category_id) QUALIFY position <= 10
"""

SALES_SPIKES = f"""
WITH {_DAILY_RANKING_CTES},
compared AS (
    SELECT report_date, resource_id, purchases, day_total,
        (SELECT coalesce(sum(p.purchases), 0)::BIGINT FROM sales p
            WHERE p.resource_id = s.resource_id AND s.report_date - p.report_date BETWEEN 1 AND 28)
            AS prior_purchases,
        (SELECT coalesce(sum(p.day_total), 0)::BIGINT FROM days p
            WHERE s.report_date - p.report_date BETWEEN 1 AND 28) AS prior_total
    FROM sales s JOIN days USING (report_date) WHERE purchases >= 10)
SELECT *, purchases * prior_total / ((prior_purchases + 1) * day_total) AS lift
FROM compared WHERE purchases * prior_total >= 5 * (prior_purchases + 1) * day_total
"""
