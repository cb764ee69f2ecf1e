"""Explicit schemas for the JSON documents and input tables. Schema inference is never used."""

import re

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(38, 4)
ROYALTY = DecimalType(38, 8)
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def column_name(key: str) -> str:
    """Convert a camelCase JSON key to a snake_case column name: ``eventId`` to ``event_id``."""
    return re.sub("[A-Z]", lambda match: "_" + match[0].lower(), key)


def json_key(column: str) -> str:
    """Convert a snake_case column name to a camelCase JSON key: ``event_id`` to ``eventId``."""
    return re.sub("_([a-z])", lambda match: match[1].upper(), column)


# The fields that each endpoint requires and stores.
EVENT_DOCUMENT_SCHEMA = build_schema(
    eventId=TEXT,
    eventTime=TEXT,
    processTime=TEXT,
    resourceId=TEXT,
    userId=TEXT,
    countryCode=TEXT,
    duration=INT,
    itemPrice=TEXT,
)
RESOURCE_DOCUMENT_SCHEMA = build_schema(
    id=TEXT, name=TEXT, categoryId=TEXT, providerId=TEXT, promotion=FLAG
)
USER_DOCUMENT_SCHEMA = build_schema(email=TEXT, name=TEXT, age=INT)


def get_column_types(document_schema: StructType) -> dict[str, DataType]:
    """Return the column name and data type for each field in a document schema."""
    return {column_name(field.name): field.dataType for field in document_schema}


EVENT_COLUMNS = list(get_column_types(EVENT_DOCUMENT_SCHEMA))

FEED_SCHEMA = build_schema(
    delivery_id=LONG, received_at=TIME, **get_column_types(EVENT_DOCUMENT_SCHEMA)
)
REQUEST_SCHEMA = build_schema(request_id=LONG, received_at=TIME, body=TEXT)

TABLE_SCHEMAS = {
    "usage_events": FEED_SCHEMA,
    "event_objects": build_schema(object_name=TEXT, updated_at=TIME, content=TEXT),
    "event_requests": REQUEST_SCHEMA,
    "resource_requests": REQUEST_SCHEMA,
    "user_requests": REQUEST_SCHEMA,
    "resource_docs": build_schema(
        **get_column_types(RESOURCE_DOCUMENT_SCHEMA), tenant=TEXT, external_id=TEXT
    ),
    "user_profiles": build_schema(
        **get_column_types(USER_DOCUMENT_SCHEMA), id=TEXT, tenant=TEXT, external_id=TEXT
    ),
    "categories": build_schema(
        line_no=LONG, id=TEXT, name=TEXT, percent=TEXT, tenant=TEXT
    ),
    "category_responses": build_schema(fetch_id=LONG, fetched_at=TIME, body=TEXT),
}
