"""Formatting and normalization of IDs and object names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, translate, trim

from tillroll.functions import ColumnOrName

# An event is stored as events/event-<id>.json; a null ID is written as "None".
EVENT_FOLDER = "events/"
OBJECT_PREFIX = "event-"
OBJECT_SUFFIX = ".json"
NULL_EVENT_ID = "None"


def object_name(event_id: ColumnOrName) -> Column:
    """Build the bucket object name for an event."""
    id_or_placeholder = coalesce(event_id, lit(NULL_EVENT_ID))
    return concat(
        lit(EVENT_FOLDER + OBJECT_PREFIX), id_or_placeholder, lit(OBJECT_SUFFIX)
    )


def catalog_category_id(listed_id: ColumnOrName) -> Column:
    """Convert a category service ID to the catalog format: ``CAT.23`` becomes ``CAT.023``.

    Not idempotent: a zero is inserted after every dot that precedes a digit, so apply exactly once.
    """
    return regexp_replace(listed_id, "[.]([0-9])", ".0$1")


def folded(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
