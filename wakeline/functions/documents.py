"""Conversion between rows and search index documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, as_column

# The delimiter between key columns in a document ID, and the placeholder for a null key column.
KEY_DELIMITER = "$"
NULL_KEY = "n/a"

MILLISECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def document_id(
    keys: Sequence[ColumnOrName],
    delimiter: str = KEY_DELIMITER,
    null_key: str = NULL_KEY,
) -> Column:
    """Concatenate the key columns into a document ID. Values are not escaped, so different keys can collide."""
    return F.concat_ws(
        delimiter,
        *[F.coalesce(as_column(key).cast("string"), F.lit(null_key)) for key in keys],
    )


def to_document(
    row: ColumnOrName, timestamp_format: str = MILLISECOND_TIMESTAMP_FORMAT
) -> Column:
    """Serialize a struct to compact JSON. Null fields are included so that an update can clear a field."""
    return F.to_json(
        row, {"ignoreNullFields": "false", "timestampNTZFormat": timestamp_format}
    )


def from_document(
    document: ColumnOrName,
    schema: str,
    timestamp_format: str = MILLISECOND_TIMESTAMP_FORMAT,
) -> Column:
    return F.from_json(
        document, schema, {"timestampNTZFormat": timestamp_format, "mode": "FAILFAST"}
    )
