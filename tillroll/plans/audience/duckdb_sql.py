"""DuckDB reference queries for the audience jobs."""

from tillroll.plans import duckdb_sql as sql

USER_SESSIONS = f"""
WITH uses AS (
    SELECT user_id, resource_id, {sql.parse_utc_time("event_time")} AS starts_at,
        if(duration BETWEEN 0 AND 86400, duration, 0) AS seconds,
        starts_at + to_seconds(seconds) AS ends_at
    FROM usage_events WHERE user_id IS NOT NULL AND starts_at IS NOT NULL),
marked AS (
    SELECT *, coalesce(starts_at > max(ends_at) OVER earlier + INTERVAL 1800 SECOND, true) AS opens
    FROM uses WINDOW earlier AS (PARTITION BY user_id ORDER BY starts_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id, session_start, max(ends_at) AS session_end, count(*) AS purchases,
    count(DISTINCT resource_id) AS resource_count, sum(seconds)::BIGINT AS seconds
FROM (
    SELECT *, max(starts_at) FILTER (opens) OVER (PARTITION BY user_id ORDER BY starts_at)
        AS session_start
    FROM marked)
GROUP BY ALL
"""

USER_COHORT_RETENTION = """
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', received_at)::DATE AS week
    FROM usage_events WHERE user_id IS NOT NULL),
users AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
grid AS (
    SELECT *, unnest(range(((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1))::INT
        AS weeks_later
    FROM users)
SELECT cohort_week, weeks_later, count(*) AS cohort_users, count(week) AS active_users,
    100 * count(week) / count(*) AS retention_percent
FROM grid g LEFT JOIN weeks w ON w.user_id = g.user_id AND week = cohort_week + 7 * weeks_later
GROUP BY ALL
"""

USER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT a.email, b.email AS other FROM user_profiles a JOIN user_profiles b USING (id)
    UNION
    SELECT a.email, b.email FROM user_profiles a
    JOIN user_profiles b ON {sql.folded("a.email")} = {sql.folded("b.email")}),
reached AS (
    FROM links UNION SELECT r.email, l.other FROM reached r JOIN links l ON l.email = r.other)
SELECT p.email, p.id, min(o.email) AS person_email, count(*) AS profiles,
    count(DISTINCT o.id) AS user_ids
FROM user_profiles p JOIN reached r ON r.email = p.email JOIN user_profiles o ON o.email = r.other
GROUP BY ALL
"""

RESOURCE_JOURNEY_RANK = """
WITH RECURSIVE purchases AS (
    SELECT DISTINCT user_id, delivery_id, resource_id FROM usage_events
    WHERE user_id IS NOT NULL AND resource_id IS NOT NULL),
steps AS (
    SELECT lag(resource_id) OVER (PARTITION BY user_id ORDER BY delivery_id) AS source,
        resource_id AS target
    FROM purchases QUALIFY source <> target),
edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps GROUP BY source, target),
nodes AS MATERIALIZED (
    SELECT resource_id, (SELECT count(*) FROM steps WHERE target = resource_id) AS inbound,
        resource_id NOT IN (SELECT source FROM edges) AS dead_end, count(*) OVER () AS n
    FROM (SELECT DISTINCT resource_id FROM purchases)),
scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, resource_id, inbound, dead_end, n,
        0.15 / n + 0.85 * (coalesce(flow, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS flow FROM scores JOIN edges ON source = resource_id
        GROUP BY target) ON target = resource_id
    WHERE iteration < 20)
SELECT resource_id, inbound, score FROM scores WHERE iteration = 20
"""

_BASKETS = """
members AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, received_at::DATE) AS basket, resource_id
    FROM usage_events WHERE user_id IS NOT NULL AND resource_id IS NOT NULL)"""
_BASKET_COUNT = "(SELECT max(basket) FROM members)"

RESOURCES_BOUGHT_TOGETHER = f"""
WITH {_BASKETS},
held AS (SELECT *, count(*) OVER (PARTITION BY resource_id) AS baskets FROM members),
pairs AS (
    SELECT a.resource_id, b.resource_id AS companion_id, a.baskets, b.baskets AS its_baskets,
        count(*) AS together
    FROM held a JOIN held b ON a.basket = b.basket AND a.resource_id <> b.resource_id
    GROUP BY ALL HAVING together >= 2)
SELECT resource_id, companion_id,
    row_number() OVER (PARTITION BY resource_id ORDER BY together DESC, companion_id)::INT
        AS position,
    together, together / baskets AS confidence, confidence / (its_baskets / {_BASKET_COUNT}) AS lift
FROM pairs QUALIFY position <= 5
"""

FREQUENT_RESOURCE_BUNDLES = f"""
WITH RECURSIVE {_BASKETS},
holdings AS (
    SELECT basket, [resource_id] AS ids FROM members
    UNION ALL
    SELECT basket, list_append(ids, resource_id) FROM holdings JOIN members USING (basket)
    WHERE resource_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, resource_id) >= greatest(5, {_BASKET_COUNT} / 5000))
SELECT array_to_string(ids, ',') AS bundle, len(ids)::INT AS bundle_size, count(*) AS baskets,
    count(*) / {_BASKET_COUNT} AS support
FROM holdings WHERE len(ids) > 1 GROUP BY ids
"""

INACTIVE_USER_ERASURE = f"""
WITH objects AS (
    SELECT *, doc ->> 'userId' AS new_id, doc ->> 'useId' AS old_id
    FROM {sql.with_parsed_json("event_objects", "content")}),
named(id, seen) AS (
    SELECT user_id, received_at FROM usage_events
    UNION ALL SELECT unnest([new_id, old_id]), updated_at FROM objects),
expired AS MATERIALIZED (
    SELECT id FROM named WHERE id IS NOT NULL GROUP BY id HAVING max(seen) < '2024-03-01')
SELECT 'feed' AS store, delivery_id::VARCHAR AS record_key,
    if(gone, 'stripped', 'kept') AS action, count(*) AS stored_rows, if(gone, NULL, id) AS user_id
FROM (SELECT delivery_id, user_id AS id, user_id IN (FROM expired) AS gone FROM usage_events)
GROUP BY ALL
UNION ALL
SELECT 'bucket', object_name,
    CASE WHEN doc IS NULL THEN 'unreadable'
        WHEN new_gone OR old_gone THEN 'stripped' ELSE 'kept' END,
    1, coalesce(if(new_gone, NULL, new_id), if(old_gone, NULL, old_id))
FROM (SELECT *, new_id IN (FROM expired) AS new_gone, old_id IN (FROM expired) AS old_gone
    FROM objects)
UNION ALL
SELECT 'profiles', email, if(gone, 'deleted', 'kept'), if(gone, 0, 1), if(gone, NULL, id)
FROM (SELECT *, id IN (FROM expired) AS gone FROM user_profiles)
"""
