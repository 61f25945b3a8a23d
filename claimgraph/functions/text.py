"""Column expressions for cleaning and parsing text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    substring,
    transform,
    when,
)

# All Unicode whitespace; the highest code point is U+3000. Spark's ``trim`` only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Tokens that represent a missing value when they make up an entire dump field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "1.#IND",
    "1.#QNAN",
    "-1.#IND",
    "-1.#QNAN",
    "#N/A",
    "#NA",
    "#N/A N/A",
)
MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

_ITEM_BOUNDARY_PATTERN = r"[^|\s\x1c-\x1f\x85\p{Z}]"
_LIST_ITEM_PATTERN = f"{_ITEM_BOUNDARY_PATTERN}(?:[^|]*{_ITEM_BOUNDARY_PATTERN})?"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: most values start and end with visible ASCII, which is much cheaper to check.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def fold(text: Column | str) -> Column:
    """Strip and lowercase ``text`` to normalize names and labels for comparison."""
    return lower(strip(text))


def null_if_missing(expr: str) -> str:
    """Return a SQL expression that replaces missing-value tokens in ``expr`` with null.

    The result is a string so that a reader can convert many columns in one ``selectExpr`` call.
    """
    return f"CASE WHEN {expr} NOT IN ({MISSING_TOKENS_SQL}) THEN {expr} END"


def split_list(text: Column | str) -> Column:
    """Split ``|``-delimited text into stripped, non-empty items, in order; empty for null."""
    return coalesce(regexp_extract_all(text, lit(_LIST_ITEM_PATTERN), 0), array())


def clean_list(items: Column | str) -> Column:
    """Strip the items of an array and drop null and empty ones; null gives an empty array."""
    return coalesce(F.filter(transform(items, strip), lambda item: item != ""), array())


def join_list(items: Column | str) -> Column:
    """Join the non-null items of an array with ``|``; return an empty string if there are none."""
    return concat_ws("|", items)


def distinct_entries(items: Column | str) -> Column:
    """Deduplicate an array and drop its nulls."""
    return array_except(items, array(lit(None)))


def collect_sorted_list(value: Column | str) -> Column:
    """Aggregate a group's non-null values into a ``|``-delimited string, in code point order."""
    return join_list(sort_array(collect_list(value)))


def parse_decimal(text: Column | str) -> Column:
    """Parse text such as ``3`` or `` 3.20`` as a double; null for ``3,20``, ``>3`` or ``1e3``."""
    return regexp_extract(strip(text), r"\A[0-9]+(?:\.[0-9]+)?\z", 0).try_cast("double")


def parse_integer(text: Column | str) -> Column:
    """Parse one to nine ASCII digits as an int; return null for anything else."""
    return regexp_extract(strip(text), r"\A[0-9]{1,9}\z", 0).try_cast("int")
