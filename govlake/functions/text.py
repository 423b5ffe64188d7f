"""String helpers for the inconsistently populated text fields of admin records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first non-null, non-empty value, falling back to the last column unchanged."""
    *preferred, fallback = columns
    return F.coalesce(*map(empty_to_null, preferred), fallback)


def mentions_failure(status: Column | str) -> Column:
    """Check whether a status contains ``fail``, ignoring ASCII case, e.g. ``PartialFailure``."""
    return F.regexp_like(status, F.lit("(?i)fail"))


def is_trial_sku(sku: Column | str) -> Column:
    """Check whether a SKU has a free-trial prefix (``Trial`` or ``FT1``), ignoring ASCII case."""
    return F.regexp_like(sku, F.lit("(?i)^(trial|ft1)"))
