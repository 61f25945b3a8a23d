"""Column expressions for parsing CSV records into fields.

Spark's CSV parser returns null for both empty and missing fields, so it cannot distinguish a record
with extra empty fields from a short one. These expressions preserve the exact field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

# Matches the content of a quoted field. Backslashes are not treated as escape characters.
QUOTED_TEXT_PATTERN = r'(?:[^"]+|"")*+'

_FIELD_PATTERN = f'((?:"{QUOTED_TEXT_PATTERN}")?[^,]*),'


def is_data_record(record: Column) -> Column:
    """Return false for comments and for records that are empty or contain only spaces."""
    return ~record.startswith("#") & (trim(record) != "")


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, f'\\A"({QUOTED_TEXT_PATTERN})"', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving empty and trailing fields."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def count_fields(record: Column) -> Column:
    """Count the fields of a record as one plus the number of commas outside quoted fields."""
    unquoted_text = regexp_replace(record, f'"(?<![^,]"){QUOTED_TEXT_PATTERN}"', "")
    return size(split(when(record.contains('"'), unquoted_text).otherwise(record), ","))
