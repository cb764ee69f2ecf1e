"""DuckDB reference queries for the royalty and revenue jobs."""

from tillroll.plans import duckdb_sql as sql


def _sales_sql(
    events: str, catalog: str = "resource_docs", categories: str = sql.LISTED_CATEGORIES
) -> str:
    return f"""(SELECT e.*, left(event_time, 7) AS report_month,
        {sql.parse_amount("item_price")} AS price, category_id, provider_id, rate
    FROM {events} e LEFT JOIN {catalog} ON id = resource_id
    LEFT JOIN {categories} USING (category_id) WHERE event_time IS NOT NULL)"""


def _statements_sql(sales: str) -> str:
    return f"""
SELECT report_month, provider_id, count(*) AS purchases,
    count_if(price IS NULL OR rate IS NULL)::BIGINT AS unrated_purchases,
    coalesce(sum(price), 0) AS revenue, sum({sql.royalty_amount("price", "rate")}) AS royalty
FROM {sales} GROUP BY ALL
"""


_CURRENT_SALES = _sales_sql(sql.CURRENT_EVENTS)
_LATEST_CATEGORIES = sql.listed(
    f"(FROM {sql.SNAPSHOT_LINES} WHERE fetch_id = (SELECT max(fetch_id) FROM {sql.SNAPSHOTS}))"
)

ROYALTIES_MONTHLY = _statements_sql(_CURRENT_SALES)

REQUESTS_TO_ROYALTIES = _statements_sql(
    _sales_sql(sql.LANDED_EVENTS, sql.MERGED_RESOURCES, _LATEST_CATEGORIES)
)


def _join_state_as_of_sql(events: str) -> str:
    return f"""(
    SELECT e.*, s.provider_id, s.category_id, s.promotion
    FROM (SELECT *, row_number() OVER () AS row_id FROM {events}) e
    LEFT JOIN {sql.RESOURCE_STATES} s
        ON s.id = e.resource_id AND coalesce(s.received_at, '-infinity') <= e.received_at
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY s.request_id DESC NULLS LAST) = 1)"""


ROYALTIES_AS_OF = f"""
WITH rates AS MATERIALIZED (
    SELECT fetch_id, fetched_at, line_no, {sql.normalize_catalog_id("id")} AS category_id,
        {sql.parse_amount("percent")} AS rate
    FROM {sql.SNAPSHOT_LINES}),
rated AS (
    SELECT row_id, left(event_time, 7) AS report_month, provider_id,
        {sql.parse_amount("item_price")} AS price, arg_max_null(rate, (fetch_id, line_no)) AS rate
    FROM {_join_state_as_of_sql(sql.CURRENT_EVENTS)} e
    LEFT JOIN rates r ON r.category_id = e.category_id AND fetched_at <= e.received_at
    WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT report_month, provider_id, count(*) AS purchases,
    sum({sql.royalty_amount("price", "rate")}) AS royalty
FROM rated GROUP BY ALL
"""

ROYALTY_LATE_ADJUSTMENTS = f"""
WITH versions AS (
    SELECT *, {sql.royalty_amount("price", "rate")} AS royalty,
        {sql.parse_date("report_month || '-01'")} + INTERVAL 1 MONTH AS closes
    FROM {_sales_sql("(SELECT DISTINCT * FROM usage_events)")} WHERE closes IS NOT NULL),
judged AS (
    SELECT *,
        delivery_id = (SELECT max(o.delivery_id) FROM usage_events o
            WHERE o.event_id IS NOT DISTINCT FROM v.event_id AND o.received_at < v.closes) AS paid,
        delivery_id IN (SELECT max(delivery_id) FROM usage_events GROUP BY event_id) AS stands
    FROM versions v)
SELECT report_month, provider_id, sum(if(paid, royalty, 0)) AS closed_royalty,
    sum(if(stands, royalty, 0)) AS final_royalty, final_royalty - closed_royalty AS adjustment
FROM judged GROUP BY report_month, provider_id HAVING adjustment <> 0
"""

TOP_PROVIDERS_BY_REVENUE = f"""
WITH providers AS (
    SELECT report_month, category_id, provider_id, sum(price) AS revenue,
        count(DISTINCT resource_id) AS resources_sold
    FROM {_CURRENT_SALES} WHERE price IS NOT NULL AND provider_id IS NOT NULL GROUP BY ALL)
SELECT *, {sql.percent("revenue", "sum(revenue) OVER category")} AS revenue_percent,
    dense_rank() OVER (category ORDER BY revenue DESC)::INT AS position
FROM providers WINDOW category AS (PARTITION BY report_month, category_id) QUALIFY position <= 10
"""

REVENUE_CUBE = f"""
SELECT grouping(report_month, category_id, country_code)::INT AS rolled_up,
    report_month, category_id, country_code, count(*) AS purchases,
    count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0) AS revenue,
    coalesce(sum(price) FILTER (price < 0), 0) AS refunds
FROM {_CURRENT_SALES} GROUP BY CUBE (report_month, category_id, country_code) HAVING count(*) > 0
"""

PROMOTION_SALES = f"""
SELECT resource_id, promotion, count(*) AS purchases,
    count(DISTINCT received_at::DATE) AS selling_days,
    purchases / selling_days AS purchases_per_day,
    coalesce(sum({sql.parse_amount("item_price")}), 0) AS revenue
FROM {_join_state_as_of_sql("usage_events")}
WHERE resource_id IS NOT NULL GROUP BY resource_id, promotion
"""

RESOURCE_PRICE_HISTORY = f"""
WITH sales AS (
    SELECT resource_id, received_at::DATE AS day, {sql.parse_amount("item_price")} AS price, count(*) AS n
    FROM usage_events WHERE resource_id IS NOT NULL AND price > 0 GROUP BY ALL),
days AS (
    FROM sales
    QUALIFY row_number() OVER (PARTITION BY resource_id, day ORDER BY n DESC, price DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY day)
        - row_number() OVER (PARTITION BY resource_id, price ORDER BY day) AS run
    FROM days)
SELECT resource_id, min(day) AS first_date, max(day) AS last_date, count(*) AS selling_days, price,
    lag(price) OVER (PARTITION BY resource_id ORDER BY min(day)) AS previous_price
FROM runs GROUP BY resource_id, price, run
"""

PROVIDER_PAYOUTS = f"""
WITH RECURSIVE due AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY report_month) AS nth
    FROM ({ROYALTIES_MONTHLY})
    WHERE provider_id IS NOT NULL AND {sql.parse_date("report_month || '-01'")} IS NOT NULL),
accounts AS (
    SELECT provider_id, nth, 0::DECIMAL(38,8) AS brought_forward FROM due WHERE nth = 1
    UNION ALL SELECT provider_id, nth + 1, balance - if(balance >= 25, trunc(balance, 2), 0)
    FROM (SELECT *, brought_forward + royalty AS balance FROM accounts NATURAL JOIN due))
SELECT report_month, provider_id, brought_forward, royalty,
    if(brought_forward + royalty >= 25, trunc(brought_forward + royalty, 2), 0) AS paid,
    brought_forward + royalty - paid AS carried_forward, 0::DECIMAL(38,8) AS held
FROM accounts NATURAL JOIN due
UNION ALL SELECT report_month, provider_id, 0, royalty, 0, 0, royalty
FROM ({ROYALTIES_MONTHLY}) ANTI JOIN due USING (report_month, provider_id)
"""

REVENUE_BY_USAGE_TIME = f"""
WITH divided AS (
    SELECT *, seconds * (sum(price) OVER own / sum(seconds) OVER own) AS per_user,
        seconds * (sum(price) OVER pool / sum(seconds) OVER pool) AS pooled
    FROM (SELECT *, if(duration BETWEEN 1 AND 86400, duration, NULL) AS seconds
        FROM {_CURRENT_SALES} WHERE price IS NOT NULL)
    WINDOW own AS (PARTITION BY report_month, seconds IS NULL, user_id),
        pool AS (PARTITION BY report_month, seconds IS NULL))
SELECT report_month, provider_id, coalesce(sum(seconds), 0)::BIGINT AS seconds,
    sum(price) AS sold_revenue,
    sum(if(user_id IS NULL, price, coalesce(per_user, price))) AS per_user_revenue,
    sum(coalesce(pooled, price)) AS pooled_revenue
FROM divided GROUP BY ALL
"""

REFUND_MATCHES = f"""
WITH events AS MATERIALIZED (
    SELECT *, {sql.parse_amount("item_price")} AS price, {sql.parse_utc_time("event_time")} AS instant
    FROM {sql.CURRENT_EVENTS}),
matched AS (
    SELECT r.delivery_id, r.user_id, r.resource_id, -r.price AS refunded,
        p.delivery_id AS purchase_delivery_id, p.price AS paid,
        date_diff('second', p.instant, r.instant) AS seconds_later, r.instant
    FROM events r LEFT JOIN (FROM events WHERE price > 0) p
        ON p.user_id = r.user_id AND p.resource_id = r.resource_id AND p.instant <= r.instant
    WHERE r.price < 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY r.delivery_id ORDER BY p.instant DESC, p.delivery_id DESC))
SELECT * EXCLUDE (instant),
    CASE WHEN instant IS NULL THEN 'undated' WHEN paid IS NULL THEN 'unmatched'
        WHEN refunded_so_far < paid THEN 'partial' WHEN refunded_so_far > paid THEN 'excess'
        ELSE 'full' END AS status
FROM (SELECT *, if(paid IS NULL, NULL, sum(refunded) OVER (
        PARTITION BY purchase_delivery_id ORDER BY instant, delivery_id)) AS refunded_so_far
    FROM matched)
"""
