"""DuckDB reference queries for the ingest jobs."""

from tillroll.plans import duckdb_sql as sql

LANDED_COLUMNS = f"""event_id, event_time, process_time, resource_id, user_id, country_code,
    duration, {sql.parse_amount("item_price")} AS item_price, request_id"""

EVENT_LANDING = f"SELECT {LANDED_COLUMNS} FROM {sql.LANDED_EVENTS}"

RESOURCE_UPSERT = f"SELECT * EXCLUDE (received_at) FROM {sql.MERGED_RESOURCES}"

USER_UPSERT = f"SELECT * FROM {sql.MERGED_USERS}"

_OBJECT_NAME = "'events/event-' || coalesce(event_id, 'None') || '.json'"

EVENT_STORE_MERGE = f"""
WITH targeted AS (
    SELECT *, count(*) OVER (PARTITION BY object_name) AS writes
    FROM (SELECT *, {_OBJECT_NAME} AS object_name FROM {sql.ACCEPTED_EVENTS}))
SELECT object_name,
    CASE WHEN request_id IS NULL THEN 'kept' WHEN updated_at IS NULL THEN 'inserted'
        ELSE 'replaced' END AS action,
    coalesce(writes, 0) AS writes, request_id, doc ->> 'processTime' AS old_process_time,
    if(request_id IS NULL, doc ->> 'processTime', w.process_time) AS process_time,
    if(request_id IS NULL, doc ->> 'resourceId', w.resource_id) AS resource_id
FROM {sql.with_parsed_json("event_objects", "content")} o
FULL JOIN {sql.latest_per_key("targeted", "object_name", "request_id")} w USING (object_name)
"""

EVENT_BUCKET_COMPACTION = f"""
SELECT object_name, event_id, event_time, process_time, resource_id,
    coalesce(user_id, old_user_id) AS user_id, country_code, duration,
    {sql.parse_amount("item_price")} AS item_price, left(process_time, 10) AS report_date
FROM {sql.BUCKET_EVENTS}
"""

EVENT_BUCKET_AUDIT = f"""
SELECT updated_at::DATE AS updated_date,
    CASE WHEN NOT starts_with(object_name, 'events/') THEN 'outside'
        WHEN doc IS NULL OR NOT {sql.DURATION_IS_VALID} THEN 'unreadable'
        WHEN object_name IS DISTINCT FROM 'events/event-' || (doc ->> 'eventId') || '.json'
            THEN 'misnamed'
        WHEN list_contains(json_keys(doc), 'useId') THEN 'legacy'
        WHEN NOT list_has_all(json_keys(doc), {sql.EVENT_DOCUMENT_SCHEMA.names}) THEN 'incomplete'
        ELSE 'ok' END AS status,
    count(*) AS objects, coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes
FROM {sql.with_parsed_json("event_objects", "content")} GROUP BY ALL
"""

EVENT_JSON_EXPORT = f"""
WITH named AS (SELECT *, {_OBJECT_NAME} AS object_name FROM usage_events)
SELECT object_name, delivery_id,
    json_object('eventId', event_id, 'eventTime', event_time, 'processTime', process_time,
        'resourceId', resource_id, 'userId', user_id, 'countryCode', country_code,
        'duration', duration, 'itemPrice', item_price)::VARCHAR AS document
FROM {sql.latest_per_key("named", "object_name", "delivery_id")}
"""

_ALL_REQUESTS = f"""(
    SELECT 'event' AS endpoint, event_id AS external_id, * FROM {sql.EVENT_REQUESTS}
    UNION ALL BY NAME
    SELECT 'resource' AS endpoint, id AS external_id, * FROM {sql.RESOURCE_REQUESTS}
    UNION ALL BY NAME
    SELECT 'user' AS endpoint, email AS external_id, * FROM {sql.USER_REQUESTS})"""

REQUEST_QUARANTINE = f"""
SELECT endpoint, request_id, received_at, reason, missing_keys, body
FROM {_ALL_REQUESTS} WHERE reason IS NOT NULL
"""

REQUEST_ACKNOWLEDGEMENTS = f"""
SELECT endpoint, request_id, external_id, row_number() OVER record AS version,
    lead(request_id) OVER record AS superseded_by
FROM {_ALL_REQUESTS} WHERE reason IS NULL
WINDOW record AS (PARTITION BY endpoint, external_id ORDER BY request_id)
"""

PAYLOAD_SCHEMA_PROFILE = f"""
WITH requests AS (
    SELECT 'event' AS endpoint, * FROM event_requests
    UNION ALL SELECT 'resource', * FROM resource_requests
    UNION ALL SELECT 'user', * FROM user_requests),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint) AS bodies
    FROM {sql.with_parsed_json("requests")} WHERE doc IS NOT NULL),
members AS (
    SELECT endpoint, bodies, received_at, unnest(json_keys(doc)) AS field_name,
        unnest(json_extract(doc, '$.*')) AS value
    FROM objects)
SELECT endpoint, field_name,
    CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
        WHEN json_type(value) = 'DOUBLE' THEN 'float'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(json_type(value), 'NULL')) END AS json_type,
    count(*) AS requests, count(*) / any_value(bodies) AS share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members GROUP BY ALL
"""

EVENT_LATEST_VERSION = """
SELECT * EXCLUDE (delivery_id, received_at), delivery_id, received_at,
    count(DISTINCT delivery_id) OVER (PARTITION BY event_id) AS versions
FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id DESC) = 1
"""

EVENTS_ENRICHED = f"""
SELECT delivery_id, event_id, left(process_time, 10) AS report_date,
    left(event_time, 7) AS report_month, substr(event_time, 20, 6) AS time_zone, resource_id,
    r.name AS resource_name, category_id, category_name, provider_id, promotion
FROM usage_events LEFT JOIN resource_docs r ON r.id = resource_id
LEFT JOIN {sql.LISTED_CATEGORIES} USING (category_id)
"""

DAILY_SALES_INCREMENTAL = """
SELECT left(process_time, 10) AS report_date, resource_id, count(*) AS purchases,
    max(delivery_id) AS last_delivery_id
FROM usage_events WHERE process_time IS NOT NULL GROUP BY ALL
"""
