"""Column expressions for parsing URLs and canonicalizing them for blocklists and comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Tracking parameters identify the traffic source, not the page.
TRACKING_PARAM_PATTERN = r"(?i)\A(utm_\w*|fbclid|gclid|msclkid)(=|\z)"
# Unreserved characters are equivalent to their percent-encoded forms (RFC 3986, section 2.3).
UNRESERVED_CHAR_PATTERN = r"[A-Za-z0-9._~-]"

_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_LENIENT_URL_PATTERN = (
    r"\A(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased authority following the first ``://``, or an empty string."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the path without the query or fragment, or an empty string if ``://`` is missing."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to ``host/path?query``, or return null if it has no host.

    Strips surrounding whitespace, the scheme, credentials, ``www.``, ports 80 and 443, the host's
    trailing dot, empty and dot segments, tracking parameters and the fragment. Lowercases the host,
    decodes percent-encoded unreserved characters, and sorts the query parameters.
    """
    url = btrim(url, lit(" \t\r\n"))
    host, path, query = (
        regexp_extract(url, _LENIENT_URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = regexp_replace(
        _ascii_lower(host), r"\Awww\.|\.(?=(:\d*)?\z)|:(80|443)?\z", ""
    )
    query_params = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    path_and_query = concat_ws(
        "?", _resolve_dot_segments(_normalize_percent_encoding(path)), query
    )
    return concat(nullif(host, lit("")), lit("/"), path_and_query)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(chunk: Column) -> Column:
        escape = substring(chunk, 1, 3)
        decoded = char(conv(substring(chunk, 2, 2), 16, 10).cast("int"))
        replacement = when(decoded.rlike(UNRESERVED_CHAR_PATTERN), decoded).otherwise(
            upper(escape)
        )
        normalized = concat(replacement, substr(chunk, lit(4)))
        return when(escape.rlike(_PERCENT_ESCAPE_PATTERN), normalized).otherwise(chunk)

    return array_join(
        transform(split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape), ""
    )


def _resolve_dot_segments(path: Column) -> Column:
    """Drop empty and ``.`` path segments, and resolve each ``..`` to its parent."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, greatest(size(stack) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(stack, segment))

    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return array_join(when(path.contains(".."), resolved).otherwise(segments), "/")
