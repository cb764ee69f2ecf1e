"""Repair rejected requests that contain all required fields but are incorrectly formatted.

Nothing is ingested here and no values are imputed. The sender must confirm each repaired body.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructField

from tillroll.functions.documents import NUMBER_PATTERN, to_json_document
from tillroll.jobs import job
from tillroll.plans.ingest.requests import union_endpoints
from tillroll.schemas import INT, TEXT, column_name
from tillroll.sources.requests import (
    EVENT_ENDPOINT,
    Endpoint,
    rejected,
    validate_requests,
)
from tillroll.workspace import materialize

# Keys of nested objects that only wrap the record's own fields.
WRAPPER_KEYS = ("attributes", "body", "data", "details", "fields", "payload")

_MEMBERS_SCHEMA = "map<string,string>"
_STRING_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_NEXT_NUMBER_PATTERN = rf"""\G((?:{_STRING_PATTERN}|[^"'\d-]++)*+)({NUMBER_PATTERN})"""


def repair_requests(rejected_requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return each rejected request with either its ``repaired_body`` or its ``unresolved_keys``.

    Handles single quotes, form encoding, an object wrapped in an array, miscased or wrapped keys,
    and integers that are quoted or have a zero fractional part. Values are never altered: those
    the endpoint already accepts are preserved, and a fractional duration is left unresolved.
    """
    parsed = rejected_requests.withColumn("_members", _members("body"))
    parsed = parsed.withColumn("_members", _flatten_wrappers("_members", endpoint))
    parsed = parsed.withColumns(
        {f"_sent_{key}": _find(key) for key in endpoint.document.names}
    )
    values, unresolved = {}, []
    for field in endpoint.document:
        member = col(f"_sent_{field.name}")
        name = column_name(field.name)
        values[name], is_unresolved = member["value"], member.isNull()
        if field.dataType != TEXT:
            typed_value = _parse_typed_value(member["value"], field)
            values[name] = coalesce(
                typed_value.cast("variant"), member["value"].cast("variant")
            )
            if endpoint == EVENT_ENDPOINT:
                is_unresolved |= member["value"].isNotNull() & typed_value.isNull()
        elif name == endpoint.key and endpoint != EVENT_ENDPOINT:
            is_unresolved = coalesce(member["value"], lit("")) == ""
        unresolved.append(when(is_unresolved, field.name))
    unresolved_keys = concat_ws(",", *unresolved)
    return parsed.withColumns(values).select(
        "request_id",
        "reason",
        when(unresolved_keys == "", to_json_document(endpoint.document)).alias(
            "repaired_body"
        ),
        when(unresolved_keys != "", unresolved_keys).alias("unresolved_keys"),
    )


def _members(body_col: str) -> Column:
    """Parse a form-encoded body or a single, loosely formatted JSON object into key-value pairs."""
    # Quote numbers to preserve their original formatting.
    quoted = regexp_replace(body_col, _NEXT_NUMBER_PATTERN, '$1"$2"')
    unwrapped = regexp_replace(quoted, r"(?s)\A\s*\[(.*)\]\s*\z", "$1")
    objects = from_json(
        concat(lit("["), unwrapped, lit("]")), f"array<{_MEMBERS_SCHEMA}>"
    )
    return when(
        col(body_col).rlike(r"\A\w+="),
        transform(split(body_col, "&"), _parse_form_field),
    ).when(size(objects) == 1, map_entries(objects[0]))


def _parse_form_field(field: Column) -> Column:
    parts = split(field, "=", 2)
    key, value = parts[0], get(parts, 1)
    return struct(
        key.alias("key"), coalesce(try_url_decode(value), value).alias("value")
    )


def _flatten_wrappers(members_col: str, endpoint: Endpoint) -> Column:
    """Append the members of wrapper objects only; other nested objects describe other entities."""
    wrappers = F.filter(
        members_col,
        lambda member: lower(member["key"]).isin(*WRAPPER_KEYS, endpoint.name),
    )
    nested = transform(
        wrappers["value"], lambda text: map_entries(from_json(text, _MEMBERS_SCHEMA))
    )
    return concat(members_col, flatten(array_compact(nested)))


def _find(key: str) -> Column:
    """Return the first member named ``key``, falling back to ignoring case and separators."""

    def matches_normalized_key(member: Column) -> Column:
        return lower(translate(member["key"], "_- ", "")) == key.lower()

    exact_matches = F.filter("_members", lambda member: member["key"] == key)
    return get(concat(exact_matches, F.filter("_members", matches_normalized_key)), 0)


def _parse_typed_value(text: Column, field: StructField) -> Column:
    """Parse a string as an integer or boolean, returning null unless the conversion is lossless."""
    if field.dataType == INT:
        return regexp_extract(text, r"\A(-?[0-9]+)([.]0+)?\z", 1).try_cast(INT)
    return when(lower(text).isin("true", "false"), text.try_cast(field.dataType))


@job
def request_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each rejected request with a body its endpoint would accept, if it can be repaired."""

    def repair_rejected(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        return repair_requests(
            materialize(rejected(validate_requests(requests, endpoint)), "rejected"),
            endpoint,
        )

    return union_endpoints(spark, tables_dir, repair_rejected)
