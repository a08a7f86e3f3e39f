"""Normalization of manually entered text and display formatting of IDs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    format_string,
    lit,
    regexp_replace,
    rlike,
    translate,
    trim,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters only, so the result is locale-independent."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_email(email: Column | str) -> Column:
    """Return the trimmed, lowercased address, or null for a placeholder such as ``n/a``."""
    return when(contains(email, lit("@")), normalize_text(email))


def normalize_phone(phone: Column | str) -> Column:
    """Return the digits of a phone number, or null for a placeholder such as ``000-000-0000``."""
    return when(rlike(phone, lit("[1-9]")), regexp_replace(phone, "[^0-9]+", ""))


def format_bill_id(bill_id: Column) -> Column:
    """Format an ID as ``BILL-000042``, preserving nulls. IDs over six digits are not truncated."""
    # format_string is slow, and in a large table few IDs are short enough to need padding.
    padded = when(bill_id < 100_000, format_string("%06d", bill_id))
    return concat(lit("BILL-"), padded.otherwise(bill_id.cast("string")))


def format_appointment_id(appointment_id: Column) -> Column:
    """Format an ID as ``APT-42``, preserving nulls."""
    return concat(lit("APT-"), appointment_id.cast("string"))


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
