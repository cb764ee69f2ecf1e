"""Strict parsing of JSON objects, with one parse per row.

JSON strings are parsed to Spark's variant type, which unlike ``from_json`` distinguishes ``"5"``
from ``5`` and a null from a missing key. A schema then defines the keys to extract and their types.
"""

import secrets
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    ltrim,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from tillroll.schemas import FLAG, INT, TEXT, column_name

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"

_WHITESPACE = " \t\r\n"
_LONG_INTEGER_PATTERN = r'("\s*:\s*-?[1-9]\d{17})\d+'

# Maps variant types to JSON type names; all others are numbers with a decimal point or exponent.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}

# The sentinel is random so that a payload cannot spoof the end of the input.
_END_SENTINEL = secrets.token_hex(8)


@dataclass(frozen=True)
class Document:
    """Typed access to the top-level keys of the object at ``path`` in a variant."""

    variant: Column
    path: str = "$"

    def is_object(self) -> Column:
        """Check whether the input was exactly one JSON object."""
        return self.variant.isNotNull()

    def has(self, key: str) -> Column:
        """Check whether the key exists, even with a null value. Keys must match exactly."""
        return self._get(key, "variant").isNotNull()

    def is_null(self, key: str) -> Column:
        """Check whether the key is missing or null."""
        return self.text(key).isNull()

    def is_int32_or_null(self, key: str) -> Column:
        """Check whether the value fits a nullable 32-bit integer column."""
        return self.int32(key).isNotNull() | self.is_null(key)

    def text(self, key: str) -> Column:
        """Return a string's content or any other value as JSON text; null if missing or null."""
        return self._get(key, "string")

    def string(self, key: str) -> Column:
        """Return the value if it is a JSON string, else null."""
        return self._get_if(key, "STRING", "string")

    def int32(self, key: str) -> Column:
        """Return the value if it fits 32 bits and has no quotes, decimal point or exponent."""
        return self._get_if(key, "BIGINT", "int")

    def boolean(self, key: str) -> Column:
        """Return the value if it is a JSON boolean, else null."""
        return self._get_if(key, "BOOLEAN", "boolean")

    def elements(self, key: str) -> Column:
        """Return the value as an array of variants if it is a JSON array, else null."""
        return self._get(key, "array<variant>")

    def columns(self, schema: StructType) -> list[Column]:
        """Return one snake_case column per field of ``schema``; type mismatches become null."""
        readers = {TEXT: self.text, INT: self.int32, FLAG: self.boolean}
        return [
            readers[field.dataType](field.name).alias(column_name(field.name))
            for field in schema
        ]

    def _get(self, key: str, target_type: str) -> Column:
        return try_variant_get(self.variant, f"{self.path}.{key}", target_type)

    def _get_if(self, key: str, variant_type: str, target_type: str) -> Column:
        type_matches = schema_of_variant(self._get(key, "variant")) == variant_type
        return when(type_matches, self._get(key, target_type))


def text_keys(schema: StructType) -> list[str]:
    """Return the names of the string fields in ``schema``."""
    return [field.name for field in schema if field.dataType == TEXT]


def parse_documents(
    df: DataFrame, json_col: str, string_keys: Collection[str]
) -> tuple[DataFrame, Document]:
    """Parse ``json_col`` and return the DataFrame and an accessor for its documents.

    Numbers under ``string_keys`` are quoted first to preserve their formatting, e.g. ``4.50``.
    """
    # Checking for a digit before matching the key makes the regex twice as fast.
    numeric_field_pattern = rf'"(?=\s*:\s*[-\d])(?<="(?:{"|".join(string_keys)})")(\s*:\s*)({NUMBER_PATTERN})'
    return _parse_object(
        df, json_col, regexp_replace(json_col, numeric_field_pattern, '"$1"$2"')
    )


def parse_key_types(df: DataFrame, json_col: str) -> tuple[DataFrame, Column]:
    """Parse ``json_col`` and return the DataFrame and a map from each top-level key to its type.

    The types are string, integer, float, boolean, null, array and object.
    """
    # Integers wider than 64 bits would parse as decimals, so truncate them to preserve the type.
    df, document = _parse_object(
        df, json_col, regexp_replace(json_col, _LONG_INTEGER_PATTERN, "$1")
    )
    fields = try_variant_get(document.variant, document.path, "map<string,variant>")
    return df, transform_values(fields, lambda _, value: _json_type(value))


def _json_type(value: Column) -> Column:
    type_map = create_map(
        *[lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair]
    )
    outer_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(type_map[outer_type], lit("float"))


def _parse_object(
    df: DataFrame, json_col: str, preprocessed_json: Column
) -> tuple[DataFrame, Document]:
    """Return the DataFrame and a document that is null unless ``json_col`` is exactly one object.

    The parser ignores trailing content after a complete value. Wrapping the input in an array
    forces it to continue, and the sentinel is the second element only if nothing trails the object.
    """
    starts_with_brace = ltrim(json_col, lit(_WHITESPACE)).startswith("{")
    parsed_array = try_parse_json(
        concat(lit("["), preprocessed_json, lit(f',"{_END_SENTINEL}"]'))
    )
    df = _with_pushdown_barrier(df, "_pair", when(starts_with_brace, parsed_array))
    is_single_object = try_variant_get("_pair", "$[1]", "string") == _END_SENTINEL
    df = _with_pushdown_barrier(df, "_pair", when(is_single_object, col("_pair")))
    return df, Document(col("_pair"), "$[0]")


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator, blocking predicate pushdown so it is evaluated only once."""
    return df.withColumn(name, explode(array(value)))


def to_json_document(schema: StructType) -> Column:
    """Serialize snake_case columns to single-line JSON with exactly the keys of ``schema``."""
    fields = struct(*[col(column_name(key)).alias(key) for key in schema.names])
    return to_json(fields, {"ignoreNullFields": "false"})
