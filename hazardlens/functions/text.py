"""Text rules of the web forms, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the form handlers strip from both ends of a comment: space, tab,
# newline, carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"
_TRIM_CLASS = "[ \\t\\n\\r\\x00\\x0B]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_absent(c) -> Column:
    """True when a form field counts as not given: NULL, '' or '0'."""
    c = _col(c)
    return c.isNull() | c.isin("", "0")


def is_present(c) -> Column:
    return ~is_absent(c)


def is_nonempty(c) -> Column:
    """True when text is neither NULL nor ''; whitespace-only text counts as given."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def given(value) -> bool:
    """Whether a report filter was given: None, '' and '0' (or 0) mean not given."""
    return value is not None and str(value) not in ("", "0")


def strip_form_text(c) -> Column:
    """Remove leading and trailing whitespace of the kinds in TRIM_CHARS only."""
    return F.regexp_replace(_col(c), f"^{_TRIM_CLASS}+|{_TRIM_CLASS}+\\z", "")


def upper_first(c) -> Column:
    """Upper-case the first character and leave the rest as it is."""
    c = _col(c)
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), c.substr(F.lit(2), F.length(c)))


def safe_file_name(c) -> Column:
    """The part after the last '/', keeping only ASCII letters, digits, '.', '-' and '_'."""
    return F.regexp_replace(F.substring_index(_col(c), "/", -1), "[^A-Za-z0-9._-]", "")


def empty_to(c, default: str) -> Column:
    """Replace NULL or '' by ``default``; whitespace-only text is kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def like_escape(q: str) -> str:
    """Escape backslashes so a search text can be used as a LIKE pattern.

    '%' and '_' keep their wildcard meaning, as in the search box.
    """
    return q.replace("\\", "\\\\")
