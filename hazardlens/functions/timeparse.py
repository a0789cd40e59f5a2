"""Parsing of the date and time text posted by the forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a posted moment: date, 'T' or one space, hours and minutes,
# optional seconds.  The cast afterwards rejects impossible dates and times.
FORM_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
FORM_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS_PATTERN = r"^ *[0-9]+ *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_form_timestamp(c) -> Column:
    """Zone-less timestamp of a posted moment, NULL when malformed or not a real moment."""
    c = _col(c)
    return F.when(c.rlike(FORM_TIMESTAMP_PATTERN),
                  F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def parse_form_date(c) -> Column:
    """Date of a posted 'YYYY-MM-DD', NULL when absent, malformed or not a real date."""
    c = _col(c)
    return F.when(c.rlike(FORM_DATE_PATTERN), c.try_cast("date"))


def parse_form_id(c) -> Column:
    """Integer of a posted id made of digits with optional spaces around; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), F.trim(c).try_cast("long"))
