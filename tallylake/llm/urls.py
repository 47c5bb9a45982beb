"""Column expressions for parsing URLs. None of them fails on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.frames import ascii_lower, let

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, or an empty string if there is none.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_part(url, 2)


def _extract_path_and_query(url: Column) -> Column:
    return F.concat(
        F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/")),
        _extract_part(url, 3),
    )


def normalize_url(url: Column) -> Column:
    """Return the host, path and query, dropping the scheme and fragment. Null if there is no host."""
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), _extract_path_and_query(url)
    )


def reversed_host_key(url: Column) -> Column:
    """Build a SURT-style key so that URLs from the same domain sort together.

    For example, ``https://www.example.org/a?b#c`` becomes ``org,example,www)/a?b``.
    """
    labels = F.split(F.regexp_replace(extract_host(url), r"^.*@|:[0-9]*$", ""), r"\.")
    port = F.regexp_extract(extract_host(url), r"(:(?!80$|443$)[0-9]+)$", 1)
    key = F.concat(
        F.array_join(F.reverse(labels), ","),
        port,
        F.lit(")"),
        _extract_path_and_query(url),
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` and return the absolute URL."""
    scheme = F.regexp_extract(base, r"^[^:/?#]*:", 0)
    origin = F.regexp_extract(base, r"^[^:/?#]*://[^/?#]*", 0)
    base_dir = F.regexp_extract(
        F.concat(extract_path(base), F.lit("?")), r"(?s)^/(.*/)?", 1
    )
    absolute_url = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, extract_path(base), link))
        .when((link == "") | link.startswith("#"), base)
        .otherwise(F.concat(origin, F.lit("/"), base_dir, link))
    )
    return let(absolute_url, _remove_dot_segments)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/[^/]*\z", "")
        child = F.concat(path, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", path).otherwise(child)
        )

    terminated_path = F.regexp_replace(extract_path(url), r"/(\.\.?)\z", "/$1/")
    path = F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    origin = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.when(
        terminated_path.rlike(r"/\.\.?/"), F.concat(origin, path, _extract_part(url, 3))
    ).otherwise(url)
