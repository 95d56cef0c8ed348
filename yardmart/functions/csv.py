"""Expressions for parsing a column of CSV text, where each value may have its own header.

``from_csv`` requires one schema for all rows and does not expose a record's field count, so these
expressions split the text and let the caller select fields by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches one field and its trailing comma. Possessive quantifiers keep matching time linear.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def text_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping any leading byte-order mark and empty lines."""
    without_bom = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
    return array_remove(split(without_bom.otherwise(content), r"\r?\n"), "")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and unquote each field."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    unquoted_fields = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range."""
    field = try_element_at(fields, position)
    return when(field != "", field)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
