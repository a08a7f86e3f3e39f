"""Strict parsing of a CSV record stored in a string column.

``from_csv`` repairs stray quotes and pads short records. Malformed records must be detected here,
so the record structure is validated with a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_CONTENT = r'[^",\r\n]*+'
_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_CONTENT_BEFORE_COMMA = f'"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?,'


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_csv_record(record: Column, num_fields: int) -> Column:
    """Split a record into fields, or return null unless it has ``num_fields`` well-formed fields.

    Enclosing quotes are removed. Inner quotes stay escaped, since only fields that remain strings
    need ``unescape_quotes``.
    """
    is_valid = is_full_match(
        record, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}"
    )
    fields = regexp_extract_all(concat(record, lit(",")), lit(_CONTENT_BEFORE_COMMA), 1)
    return when(
        is_valid, when(record.contains('"'), fields).otherwise(split(record, ","))
    )


def unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))
