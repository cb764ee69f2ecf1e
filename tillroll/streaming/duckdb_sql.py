"""DuckDB SQL equivalents of the streaming jobs' results after all input has been processed."""

from tillroll.plans import duckdb_sql as sql
from tillroll.plans.charts.duckdb_sql import published_rankings_sql
from tillroll.plans.ingest.duckdb_sql import LANDED_COLUMNS
from tillroll.plans.revenue.duckdb_sql import ROYALTIES_MONTHLY
from tillroll.plans.usage.duckdb_sql import usage_reports_sql

STREAM_EVENT_LANDING = f"SELECT {LANDED_COLUMNS}, versions FROM {sql.LANDED_EVENTS}"

STREAM_DIMENSION_UPSERTS = f"""
SELECT 'resources' AS collection, id AS doc_key, name, category_id, provider_id, promotion,
    NULL::INT AS age, request_id
FROM {sql.MERGED_RESOURCES}
UNION ALL SELECT 'users', email, name, NULL, NULL, NULL, age, request_id FROM {sql.MERGED_USERS}
"""

STREAM_TOP_TEN_REFRESH = published_rankings_sql(sql.CURRENT_EVENTS)

STREAM_USAGE_REFRESH = usage_reports_sql(sql.CURRENT_EVENTS)

STREAM_HOURLY_USAGE = f"""
SELECT date_trunc('hour', {sql.parse_utc_time("event_time")}) AS hour_start, country_code,
    count(*) AS purchases, coalesce(sum(duration), 0)::BIGINT AS seconds
FROM usage_events WHERE hour_start IS NOT NULL GROUP BY ALL
"""

STREAM_ROYALTY_ACCRUAL = f"""
SELECT report_month, provider_id, purchases, royalty FROM ({ROYALTIES_MONTHLY})
"""

STREAM_USER_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER arrival + INTERVAL 30 MINUTE, true)
        AS opens
    FROM usage_events WHERE user_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY user_id ORDER BY received_at))
SELECT user_id, first_at, max(received_at) AS last_at, count(*) AS purchases,
    coalesce(sum(duration), 0)::BIGINT AS seconds
FROM (
    SELECT *, max(received_at) FILTER (opens) OVER (PARTITION BY user_id ORDER BY received_at)
        AS first_at
    FROM marked)
GROUP BY ALL
"""

STREAM_PENDING_RESOURCES = f"""
WITH registrations AS (
    FROM {sql.RESOURCE_REQUESTS} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id) = 1)
SELECT DISTINCT delivery_id, resource_id,
    CASE WHEN request_id IS NULL THEN 'unregistered'
        WHEN r.received_at > e.received_at THEN 'waited' ELSE 'known' END AS status,
    request_id, category_id, provider_id
FROM usage_events e LEFT JOIN registrations r ON r.id = resource_id
WHERE resource_id IS NOT NULL AND resource_id NOT IN (SELECT id FROM resource_docs)
"""
