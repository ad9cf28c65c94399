"""Text cleaning.

There are two kinds of trimming. Spreadsheet cells are trimmed of all Unicode whitespace (``strip``).
Staged and stored text is trimmed of ASCII spaces only (``trim``), so tabs and non-breaking spaces are preserved.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    nvl,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    upper,
)

Case = Literal["upper", "lower", "keep"]

# Tab through carriage return, the Unicode separators, and the byte order mark.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
HEADER_STRIP_PATTERN = "[^a-z0-9]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def has_text(cell: Column) -> Column:
    """Check whether a cell contains a non-whitespace character. Return null for null input."""
    # Fast path: most cells start with a visible ASCII character, and checking that is much cheaper than stripping.
    return cell.between("!", "~") | (strip(cell) != "")


def is_present(value: Column | str) -> Column:
    """Check whether a staged value contains a non-space character. Return false for null input."""
    return nvl(trim(value) != "", lit(False))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def set_case(text: Column, case: Case) -> Column:
    """Convert ``text`` to the given case using full Unicode case mappings."""
    return text if case == "keep" else {"upper": upper, "lower": lower}[case](text)


def clean_text(cell: Column | str) -> Column:
    """Strip a cell, returning null if the result is empty. Internal whitespace is preserved."""
    return empty_as_null(strip(cell))


def fold_case(cell: Column | str, case: Case) -> Column:
    """Apply ``clean_text`` and convert the result to the given case."""
    return set_case(clean_text(cell), case)


def first_segment(cell: Column | str, separator: str = "/") -> Column:
    """Return the cleaned, uppercased text before the first separator: "Hanoi / Ha Noi" -> "HANOI"."""
    return fold_case(substring_index(cell, separator, 1), "upper")


def normalize_header(header: Column | str) -> Column:
    """A header without case, spacing or punctuation: "% Female Workers" gives "femaleworkers"."""
    return regexp_replace(lower(header), HEADER_STRIP_PATTERN, "")


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated string into distinct, non-empty items, trimmed of spaces."""
    items = transform(split(text, ","), lambda item: trim(item))
    return array_distinct(array_remove(items, ""))
