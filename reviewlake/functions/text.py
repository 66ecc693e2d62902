"""Text lists and the three category matchers.

Lists of friends and categories are held as comma-separated text. The three
matchers deliberately differ, because the questions they serve differ:

* ``category_like``: case-insensitive SQL wildcard test on the whole text
  (``%`` and ``_`` in the term stay wildcards, and a term may span two names);
* ``category_regex``: unanchored, case-sensitive regular expression on the whole text;
* ``name_contains``: plain, case-insensitive substring of one single category name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SURROUNDING_SPACE = r"^\s+|\s+$"


def trimmed(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(text, SURROUNDING_SPACE, "")


def split_list(text: Column) -> Column:
    """Comma-separated text -> array of trimmed, non-empty tokens (null text -> empty array)."""
    tokens = F.transform(F.split(F.coalesce(text, F.lit("")), ","), trimmed)
    return F.filter(tokens, lambda t: t != "")


def category_like(categories: Column, term: str) -> Column:
    """lower(categories) LIKE '%' || lower(term) || '%'; null never matches, and a backslash is a plain character."""
    return F.lower(categories).like("%" + term.lower().replace("\\", "\\\\") + "%")


def category_regex(categories: Column, pattern: str) -> Column:
    """Unanchored, case-sensitive regular-expression search; null never matches."""
    return categories.rlike(pattern)


def name_contains(name: Column, term: str) -> Column:
    """lower(name) contains lower(term) as plain text; no character is special."""
    return F.contains(F.lower(name), F.lit(term.lower()))
