"""DuckDB reference queries for the usage jobs."""

from tillroll.plans import duckdb_sql as sql


def _usage_events_sql(events: str) -> str:
    return f"""(SELECT *, left(event_time, 7) AS report_month,
        substr(event_time, 20, 6) AS time_zone
        FROM {events})"""


def _total(*keys: str) -> str:
    keys = ("report_month", *keys)
    return f"""CASE WHEN {" || ".join(keys)} IS NOT NULL
        THEN sum(duration) OVER (PARTITION BY {", ".join(keys)})::BIGINT END"""


def _usage_shares_sql(
    events: str, area_col: str, relative_alias: str = "usage_percent_relative"
) -> str:
    return f"""
SELECT DISTINCT report_month, resource_id, {area_col},
    {sql.percent(_total("resource_id"), _total())} AS usage_percent_total,
    {sql.percent(_total("resource_id", area_col), _total(area_col))} AS {relative_alias},
    {_total("resource_id")} AS total_duration_in_sec
FROM {_usage_events_sql(events)} WHERE report_month IS NOT NULL
"""


def usage_reports_sql(events: str) -> str:
    return f"""
SELECT 'country' AS report, * RENAME (country_code AS area) FROM ({_usage_shares_sql(events, "country_code")})
UNION ALL SELECT 'timezone', * FROM ({_usage_shares_sql(events, "time_zone")})
"""


USAGE_BY_COUNTRY = _usage_shares_sql(
    "usage_events", "country_code", "usage_percent_relative_country"
)

USAGE_BY_TIMEZONE = _usage_shares_sql(
    "usage_events", "time_zone", "usage_percent_relative_tz"
)

PLATFORM_USAGE_REPORTS = usage_reports_sql(sql.BUCKET_EVENTS)

REQUESTS_TO_USAGE = usage_reports_sql(sql.LANDED_EVENTS)

USAGE_MONTH_RERUN = usage_reports_sql(
    "(FROM usage_events WHERE received_at < '2024-03-01' OR left(event_time, 7) = '2024-02')"
)

EVENT_USAGE_VIEW = f"""
SELECT delivery_id, report_month, time_zone, resource_id, country_code, duration,
    {_total()} AS month_total, {_total("resource_id")} AS resource_total,
    {_total("country_code")} AS country_total,
    {_total("country_code", "resource_id")} AS country_resource_total,
    {_total("time_zone")} AS zone_total, {_total("time_zone", "resource_id")} AS zone_resource_total
FROM {_usage_events_sql("usage_events")}
"""

USAGE_TOTALS_ROLLUP = f"""
SELECT grain, report_month, if(grain LIKE '%resource', resource_id, NULL) AS resource_id,
    if(grain LIKE 'country%', country_code, NULL) AS country_code,
    if(grain LIKE 'zone%', time_zone, NULL) AS time_zone,
    count(*) AS purchases, sum(duration)::BIGINT AS seconds
FROM (
    SELECT *, unnest(['month', 'resource', 'country', 'country_resource', 'zone', 'zone_resource'])
        AS grain
    FROM {_usage_events_sql("usage_events")} WHERE report_month IS NOT NULL)
GROUP BY ALL
"""


def _resource_totals_sql(events: str) -> str:
    return f"""(SELECT report_month, resource_id, count(*) AS events,
        sum(duration)::BIGINT AS seconds
        FROM {_usage_events_sql(sql.latest_per_key(events, "event_id", "delivery_id"))}
        WHERE report_month IS NOT NULL AND resource_id IS NOT NULL GROUP BY ALL)"""


USAGE_LATE_RESTATEMENT = f"""
SELECT report_month, resource_id,
    CASE WHEN o.events IS NULL THEN 'added' WHEN n.events IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    o.seconds AS old_seconds, n.seconds AS new_seconds
FROM {_resource_totals_sql("(FROM usage_events WHERE received_at < '2024-03-23')")} o
FULL JOIN {_resource_totals_sql("usage_events")} n USING (report_month, resource_id)
WHERE change <> 'changed' OR o.seconds IS DISTINCT FROM n.seconds
"""

USAGE_BY_AGE_BAND = f"""
WITH bands AS (
    SELECT id, CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 END AS age_band
    FROM user_profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY email) = 1),
cells AS (
    SELECT report_month, category_id, age_band, sum(duration)::BIGINT AS seconds
    FROM {_usage_events_sql("usage_events")} LEFT JOIN resource_docs r ON r.id = resource_id
    LEFT JOIN bands b ON b.id = user_id WHERE report_month IS NOT NULL GROUP BY ALL)
SELECT *,
    {sql.percent("sum(seconds) OVER category", "sum(seconds) OVER whole")} AS usage_percent_total,
    {sql.percent("seconds", "sum(seconds) OVER band")} AS usage_percent_relative
FROM cells WINDOW whole AS (PARTITION BY report_month),
    category AS (PARTITION BY report_month, category_id),
    band AS (PARTITION BY report_month, age_band)
"""

PROVIDER_USAGE_TREND = f"""
WITH months AS (
    SELECT report_month, {sql.parse_date("report_month || '-01'")} AS first_day, provider_id,
        coalesce(sum(duration), 0)::BIGINT AS seconds
    FROM {_usage_events_sql("usage_events")} LEFT JOIN resource_docs ON id = resource_id
    WHERE first_day IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, {sql.percent("seconds", "sum(seconds) OVER (PARTITION BY first_day)")}
        AS usage_percent
    FROM months)
SELECT s.report_month, s.provider_id, s.seconds, s.usage_percent, p.seconds AS previous_seconds,
    p.usage_percent AS previous_percent,
    {sql.percent("s.seconds - p.seconds", "p.seconds")} AS growth_percent
FROM shares s LEFT JOIN shares p
    ON p.provider_id IS NOT DISTINCT FROM s.provider_id
    AND p.first_day + INTERVAL 1 MONTH = s.first_day
"""

USAGE_CONCENTRATION = f"""
WITH totals AS (
    SELECT report_month, resource_id, sum(duration)::BIGINT AS seconds FROM {_usage_events_sql("usage_events")}
    WHERE report_month IS NOT NULL AND resource_id IS NOT NULL AND duration > 0 GROUP BY ALL)
SELECT *, row_number() OVER curve AS place, sum(seconds) OVER curve::BIGINT AS running_seconds,
    {sql.percent("sum(seconds) OVER curve", "sum(seconds) OVER (PARTITION BY report_month)")}
        AS running_percent
FROM totals WINDOW curve AS (PARTITION BY report_month ORDER BY seconds DESC, resource_id)
"""

USAGE_LOCAL_HOURS = f"""
WITH spans AS (
    SELECT country_code, {sql.parse_local_time("event_time")} AS starts_at,
        starts_at + to_seconds(duration) AS ends_at
    FROM usage_events WHERE duration BETWEEN 1 AND 86400),
hours AS (
    SELECT country_code, isodow(clock)::INT AS weekday, hour(clock)::INT AS local_hour,
        sum(date_diff('second', greatest(starts_at, clock),
            least(ends_at, clock + INTERVAL 1 HOUR)))::BIGINT AS seconds,
        count_if(starts_at >= clock)::BIGINT AS starts
    FROM (SELECT *, unnest(range(date_trunc('hour', starts_at), ends_at, INTERVAL 1 HOUR)) AS clock
        FROM spans)
    GROUP BY ALL)
SELECT *, {sql.percent("seconds", "sum(seconds) OVER (PARTITION BY country_code)")} AS usage_percent
FROM hours
"""

PEAK_CONCURRENT_USAGE = f"""
WITH spans AS (
    SELECT {sql.parse_utc_time("event_time")} AS starts_at, starts_at + to_seconds(duration) AS ends_at
    FROM {sql.CURRENT_EVENTS} WHERE duration BETWEEN 1 AND 86400 AND starts_at IS NOT NULL),
steps AS (
    SELECT moment, sum(step) AS step FROM (
        SELECT unnest([starts_at, ends_at, ends_at::DATE::TIMESTAMP]) AS moment,
            unnest([1, -1, 0]) AS step
        FROM spans)
    GROUP BY ALL),
levels AS (
    SELECT moment, sum(step) OVER (ORDER BY moment) AS active,
        date_diff('second', moment, lead(moment) OVER (ORDER BY moment)) AS lasts
    FROM steps)
SELECT moment::DATE AS utc_date, max(active)::BIGINT AS peak_uses,
    first(moment ORDER BY active DESC, moment) AS peak_at,
    sum(active * lasts)::BIGINT AS active_seconds
FROM levels WHERE active > 0 GROUP BY ALL
"""
