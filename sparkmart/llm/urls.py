"""Spark SQL expressions for URL parsing. All parts are empty if a URL is null or lacks ``://``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.llm.words import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_query(url: Column) -> Column:
    """Extract the query string, excluding the leading ``?`` and any ``#`` fragment."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
