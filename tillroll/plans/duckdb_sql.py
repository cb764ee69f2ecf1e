"""Pieces shared by the ``duckdb_sql`` module of each package.

Those modules state what the queries return, as plainly as possible, in SQL over views named like
the tables. The tests run them in DuckDB and compare; no job uses them.
"""

from string import ascii_lowercase, ascii_uppercase

from tillroll.schemas import (
    EVENT_DOCUMENT_SCHEMA,
    RESOURCE_DOCUMENT_SCHEMA,
    USER_DOCUMENT_SCHEMA,
)


def parse_amount(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,9}}([.][0-9]{{1,4}})?')
        THEN ({text})::DECIMAL(18,4) END"""


def royalty_amount(price: str, rate: str) -> str:
    return f"coalesce(({price})::DECIMAL(24,4) * ({rate})::DECIMAL(13,4), 0)"


def percent(part: str, whole: str) -> str:
    return f"100 * ({part})::DOUBLE / nullif({whole}, 0)::DOUBLE"


def normalize_catalog_id(listed_id: str) -> str:
    return rf"regexp_replace({listed_id}, '[.]([0-9])', '.0\1', 'g')"


def parse_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
        THEN try_cast({text} AS DATE) END"""


def parse_local_time(text: str) -> str:
    pattern = r".{10}T([01]\d|2[0-3])(:[0-5]\d){2}([.]\d+)?(Z|[+-]\d\d:[0-5]\d)"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        AND ({text} LIKE '%Z' OR right({text}, 5) <= '18:00')
        THEN {parse_date(f"left({text}, 10)")} + substr({text}, 12, 8)::TIME END"""


def parse_utc_time(text: str) -> str:
    return f"""({parse_local_time(text)} - to_minutes(CASE WHEN {text} LIKE '%Z' THEN 0
        ELSE if({text}[-6] = '-', -1, 1)
            * (try_cast({text}[-5:-4] AS INT) * 60 + try_cast(right({text}, 2) AS INT)) END))"""


def folded(text: str) -> str:
    return f"translate(trim({text}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def with_parsed_json(table: str, text: str = "body") -> str:
    """The table with ``doc``, which is null unless the text is a JSON object."""
    return f"""(SELECT *, CASE WHEN json_valid({text})
        THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END AS doc
    FROM {table})"""


def int32(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '{key}' AS INT) END"""


def _is_nonempty_string(key: str) -> str:
    return f"json_type(doc, '{key}') = 'VARCHAR' AND (doc ->> '{key}') <> ''"


def _validated_requests_sql(
    table: str, keys: list[str], check: str, failure: str, values: str
) -> str:
    return f"""(SELECT request_id, received_at, body, {values},
        nullif(array_to_string(
            list_filter({keys}, lambda k: NOT list_contains(json_keys(doc), k)), ','), ''
        ) AS missing_keys,
        CASE WHEN doc IS NULL THEN 'not_json_object'
            WHEN missing_keys IS NOT NULL THEN 'missing_keys'
            WHEN NOT ({check}) THEN '{failure}' END AS reason
    FROM {with_parsed_json(table)})"""


def latest_per_key(rows: str, keys: str, sequence: str) -> str:
    return f"""(SELECT * FROM {rows}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {sequence} DESC NULLS LAST) = 1)"""


def listed(lines: str) -> str:
    return f"""(SELECT {normalize_catalog_id("id")} AS category_id, name AS category_name,
        {parse_amount("percent")} AS rate FROM {latest_per_key(lines, "id", "line_no")} WHERE id IS NOT NULL)"""


DURATION_IS_VALID = f"((doc ->> 'duration') IS NULL OR {int32('duration')} IS NOT NULL)"
EVENT_VALUES = f"""doc ->> 'eventId' AS event_id, doc ->> 'eventTime' AS event_time,
    doc ->> 'processTime' AS process_time, doc ->> 'resourceId' AS resource_id,
    doc ->> 'userId' AS user_id, doc ->> 'countryCode' AS country_code,
    {int32("duration")} AS duration, doc ->> 'itemPrice' AS item_price"""
_RESOURCE_VALUES = """doc ->> 'id' AS id, doc ->> 'name' AS name,
    doc ->> 'categoryId' AS category_id, doc ->> 'providerId' AS provider_id,
    CASE WHEN json_type(doc, 'promotion') = 'BOOLEAN'
        THEN (doc ->> 'promotion') = 'true' END AS promotion"""
_USER_VALUES = (
    f"doc ->> 'email' AS email, doc ->> 'name' AS name, {int32('age')} AS age"
)

EVENT_REQUESTS = _validated_requests_sql(
    "event_requests",
    EVENT_DOCUMENT_SCHEMA.names,
    DURATION_IS_VALID,
    "bad_duration",
    EVENT_VALUES,
)
RESOURCE_REQUESTS = _validated_requests_sql(
    "resource_requests",
    RESOURCE_DOCUMENT_SCHEMA.names,
    _is_nonempty_string("id"),
    "bad_key",
    _RESOURCE_VALUES,
)
USER_REQUESTS = _validated_requests_sql(
    "user_requests",
    USER_DOCUMENT_SCHEMA.names,
    _is_nonempty_string("email"),
    "bad_key",
    _USER_VALUES,
)

ACCEPTED_EVENTS = f"""(SELECT *, count(*) OVER (PARTITION BY event_id) AS versions
    FROM {EVENT_REQUESTS} WHERE reason IS NULL)"""
LANDED_EVENTS = latest_per_key(ACCEPTED_EVENTS, "event_id", "request_id")
RESOURCE_STATES = f"""(SELECT id, name, category_id, provider_id, promotion, request_id, received_at
    FROM (FROM resource_docs UNION ALL BY NAME FROM {RESOURCE_REQUESTS} WHERE reason IS NULL))"""
USER_STATES = f"""(SELECT email, name, age, request_id
    FROM (FROM user_profiles UNION ALL BY NAME FROM {USER_REQUESTS} WHERE reason IS NULL))"""
MERGED_RESOURCES = latest_per_key(RESOURCE_STATES, "id", "request_id")
MERGED_USERS = latest_per_key(USER_STATES, "email", "request_id")

BUCKET_EVENTS = f"""(SELECT object_name, {EVENT_VALUES}, doc ->> 'useId' AS old_user_id
    FROM {with_parsed_json("event_objects", "content")}
    WHERE starts_with(object_name, 'events/') AND doc IS NOT NULL AND {DURATION_IS_VALID})"""

CURRENT_EVENTS = latest_per_key("usage_events", "event_id", "delivery_id")
LISTED_CATEGORIES = listed("categories")

SNAPSHOTS = f"""(SELECT fetch_id, fetched_at, json_extract(doc, '$.content[*]') AS content
    FROM {with_parsed_json("category_responses")} WHERE json_type(doc, 'content') = 'ARRAY')"""
SNAPSHOT_LINES = f"""(SELECT fetch_id, fetched_at, line_no, line ->> 'tenant' AS tenant,
        line ->> 'id' AS id, line ->> 'name' AS name, line ->> 'percent' AS percent
    FROM (SELECT fetch_id, fetched_at, unnest(content) AS line,
        unnest(range(len(content))) AS line_no FROM {SNAPSHOTS}))"""
