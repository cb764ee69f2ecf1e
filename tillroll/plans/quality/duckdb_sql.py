"""DuckDB SQL equivalents of the feed's data quality checks."""

from tillroll.plans import duckdb_sql as sql

EVENT_REDELIVERY_AUDIT = """
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id) > 1 AS replay,
        to_json([event_id, event_time, process_time, resource_id, user_id, country_code,
            duration::VARCHAR, item_price]) AS event
    FROM usage_events),
kinds AS (
    SELECT *,
        CASE WHEN replay THEN 'replay' WHEN lag(event) OVER versions IS NULL THEN 'first'
            WHEN lag(event) OVER versions = event THEN 'retry' ELSE 'correction' END AS kind,
        NOT replay AND lead(event) OVER versions IS NULL AS survives
    FROM copies WINDOW versions AS (PARTITION BY event_id, replay ORDER BY delivery_id))
SELECT left(process_time, 10) AS report_date, kind, count(*) AS deliveries,
    coalesce(sum(duration), 0)::BIGINT AS seconds, count(*) FILTER (survives) AS surviving
FROM kinds GROUP BY ALL
"""

_FIELD_RULES = {
    "event_time": f"{sql.parse_local_time('event_time')} IS NOT NULL",
    "process_time": f"{sql.parse_local_time('process_time')} IS NOT NULL",
    "resource_id": "resource_id <> '' AND resource_id NOT LIKE ' %' AND resource_id NOT LIKE '% '",
    "country_code": "regexp_full_match(country_code, '[A-Z][A-Z]')",
    "duration": "duration BETWEEN 0 AND 86400",
    "item_price": f"{sql.parse_amount('item_price')} IS NOT NULL",
}

EVENT_FIELD_QUALITY = " UNION ALL ".join(f"""
SELECT received_at::DATE AS received_date, '{field}' AS field_name, count(*) AS row_count,
    count(*) FILTER ({field} IS NULL) AS null_count,
    count({field}) FILTER (NOT ({rule})) AS malformed_count,
    100 * (row_count - null_count - malformed_count) / row_count AS good_percent
FROM usage_events GROUP BY received_date
""" for field, rule in _FIELD_RULES.items())

REPORT_PERIODS = f"""
SELECT kind, period, count(*) AS purchases, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    {sql.parse_date("period || if(kind = 'month', '-01', '')")} IS NOT NULL AS well_formed
FROM (
    SELECT received_at, unnest(['day', 'month']) AS kind,
        unnest([left(process_time, 10), left(event_time, 7)]) AS period
    FROM usage_events)
WHERE period IS NOT NULL GROUP BY kind, period
"""

PERIOD_RECONCILIATION = f"""
SELECT left(event_time, 7) AS local_month,
    strftime({sql.parse_utc_time("event_time")}, '%Y-%m') AS utc_month,
    left(process_time, 7) AS process_month, count(*) AS purchases,
    coalesce(sum(duration), 0)::BIGINT AS seconds
FROM usage_events GROUP BY ALL
"""

PROCESSING_LAG_DAILY = f"""
WITH lags AS (
    SELECT left(process_time, 10) AS report_date,
        date_diff('second', {sql.parse_utc_time("event_time")}, {sql.parse_utc_time("process_time")}) AS lag
    FROM usage_events WHERE lag IS NOT NULL)
SELECT report_date, count(*) AS purchases,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS lag_p50,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS lag_p95,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS lag_p99,
    max(lag) AS lag_max, count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag > 86400) AS over_a_day
FROM lags GROUP BY report_date
"""

REPORT_DAY_COMPLETENESS = f"""
WITH arrivals AS (
    SELECT {sql.parse_date("left(process_time, 10)")} AS report_date,
        received_at::DATE - report_date AS late
    FROM usage_events)
SELECT report_date, count(*) AS purchases,
    100 * count_if(late <= 0) / purchases AS percent_after_0d,
    100 * count_if(late <= 1) / purchases AS percent_after_1d,
    100 * count_if(late <= 3) / purchases AS percent_after_3d,
    100 * count_if(late <= 7) / purchases AS percent_after_7d,
    max(late)::INT AS days_to_complete
FROM arrivals WHERE report_date IS NOT NULL GROUP BY report_date
"""
