"""Extract the host and path of a URL. Both are empty if the URL is null or has no ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group_index), F.lit("")
    )
