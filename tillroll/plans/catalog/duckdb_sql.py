"""DuckDB reference queries for the catalog jobs."""

from tillroll.plans import duckdb_sql as sql

RESOURCE_HISTORY = f"""
WITH changes AS (
    SELECT *, to_json([name, category_id, provider_id, promotion::VARCHAR]) AS state
    FROM {sql.RESOURCE_STATES}
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY id ORDER BY request_id NULLS FIRST))
SELECT id, row_number() OVER resource AS version, name, category_id, provider_id, promotion,
    received_at AS valid_from, lead(received_at) OVER resource AS valid_to,
    lead(id) OVER resource IS NULL AS is_current
FROM changes WINDOW resource AS (PARTITION BY id ORDER BY request_id NULLS FIRST)
"""

CATEGORY_ENVELOPE_LOAD = f"""
SELECT fetch_id, line_no::INT AS element_index, tenant, id AS raw_id,
    {sql.normalize_catalog_id("id")} AS category_id, name AS category_name, {sql.parse_amount("percent")} AS rate
FROM {sql.SNAPSHOT_LINES}
"""

CATEGORY_CHANGES = f"""
WITH listings AS (
    SELECT fetch_id, id AS raw_id, name, {sql.parse_amount("percent")} AS rate, true AS present
    FROM {sql.latest_per_key(sql.SNAPSHOT_LINES, "fetch_id, id", "line_no")} WHERE id IS NOT NULL),
succession AS (
    SELECT fetch_id, lead(fetch_id) OVER (ORDER BY fetch_id) AS next_id FROM {sql.SNAPSHOTS}),
earlier AS (
    SELECT next_id AS fetch_id, raw_id, name, rate, present
    FROM listings JOIN succession USING (fetch_id) WHERE next_id IS NOT NULL)
SELECT fetch_id, raw_id,
    CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed'
        ELSE 'changed' END
        AS change,
    o.name AS old_name, n.name AS new_name, o.rate AS old_rate, n.rate AS new_rate
FROM earlier o FULL JOIN listings n USING (fetch_id, raw_id)
WHERE change <> 'changed' OR o.name IS DISTINCT FROM n.name OR o.rate IS DISTINCT FROM n.rate
"""

CATALOG_COVERAGE = f"""
WITH resources AS (
    SELECT *, (SELECT count(*) FROM usage_events WHERE resource_id = id) AS sold FROM resource_docs)
SELECT coalesce(r.category_id, c.category_id) AS category_id, c.category_id IS NOT NULL AS listed,
    category_name, count(id) AS resource_count, count(DISTINCT provider_id) AS providers,
    count(*) FILTER (promotion) AS promoted, count(*) FILTER (sold = 0) AS never_sold,
    coalesce(sum(sold), 0)::BIGINT AS purchases
FROM resources r FULL JOIN {sql.LISTED_CATEGORIES} c ON r.category_id = c.category_id GROUP BY ALL
"""


def _orphans_sql(kind: str, dimension: str) -> str:
    return f"""
SELECT *, (SELECT min(id) FROM {dimension} WHERE {sql.folded("id")} = {sql.folded("orphan_id")})
    AS suggested_id
FROM (
    SELECT '{kind}' AS kind, {kind}_id AS orphan_id, count(*) AS purchases,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM usage_events ANTI JOIN {dimension} ON id = {kind}_id
    WHERE {kind}_id IS NOT NULL GROUP BY ALL)
"""


ORPHAN_REFERENCES = f"""
{_orphans_sql("resource", "resource_docs")} UNION ALL {_orphans_sql("user", "user_profiles")}
"""
