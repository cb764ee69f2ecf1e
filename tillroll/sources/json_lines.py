"""Reader for line-delimited JSON with an explicit schema."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when
from pyspark.sql.types import StructType

from tillroll.functions.documents import parse_documents, text_keys
from tillroll.schemas import TEXT


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one row per non-blank line, with the schema's fields as snake_case columns.

    Missing keys are read as null. If a line is not a JSON object, or an integer or boolean field
    has the wrong type, the ``misfit`` column holds its file path and raw text. ``line_no`` orders
    the lines by file and then by position within the file.
    """
    file_path = col("_metadata.file_path").alias("file")
    row_id = monotonically_increasing_id().alias("row")
    line_no = struct(file_path, "_metadata.file_block_start", row_id).alias("line_no")
    lines = (
        spark.read.text(path).select(line_no, "value").where(col("value").rlike(r"\S"))
    )
    parsed, document = parse_documents(lines, "value", text_keys(schema))
    columns = document.columns(schema)
    type_checks = [
        document.is_null(field.name) | value.isNotNull()
        for field, value in zip(schema, columns)
        if field.dataType != TEXT
    ]
    is_valid = reduce(and_, type_checks, document.is_object())
    corrupt_record = when(~is_valid, struct("line_no.file", col("value").alias("line")))
    return parsed.select(*columns, "line_no", corrupt_record.alias("misfit"))
