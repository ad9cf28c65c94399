"""Extract the URL components used to group pages. Slightly malformed URLs are tolerated."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def host(url_column: str) -> Column:
    """Return the lowercased host without user info or port, or null if there is no host."""
    return nullif(lower(regexp_extract(url_column, URL_PATTERN, 1)), lit(""))


def extract_site_levels(url_column: str) -> dict[str, Column]:
    """Return the ``host`` and top-level directory (``path``). The path is empty for pages at the site root."""
    return {
        "host": host(url_column),
        "path": regexp_extract(url_column, URL_PATTERN, 2),
    }
