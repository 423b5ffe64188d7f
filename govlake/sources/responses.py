"""Parse stored API responses: a ``status_code`` and a ``body`` of ``{"value": [record, ...]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.json_text import parse_object


def call_failed() -> Column:
    """Return a predicate matching calls with an HTTP client or server error."""
    return F.expr("status_code >= 400")


def parsed_body(record_type: str = "string") -> Column:
    """Parse the body into a struct with a ``value`` array; null if not a valid JSON object."""
    return parse_object("body", f"value: array<{record_type}>")


def call_unusable() -> Column:
    """Return a predicate matching calls that failed or have an unparseable body."""
    return call_failed() | parsed_body().isNull()


def records(calls_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Explode responses into one row per ``record``, with its ``position`` and the input columns.

    Failed calls and unparseable bodies produce no rows. Undeclared fields are dropped so they
    cannot reach a table. A non-object array element yields a record with no field values.
    """
    record_type = f"struct<{fields_ddl}>"
    parsed_df = calls_df.where(~call_failed()).withColumn(
        "_answer", parsed_body(record_type)
    )
    # The typed parser rejects the whole array if any element is not an object. Only then is the
    # body reparsed as a variant, which is slower but converts each element independently.
    fallback = F.try_variant_get(
        F.try_parse_json("body"), "$.value", f"array<{record_type}>"
    )
    elements = F.when(F.isnotnull("_answer"), F.coalesce("_answer.value", fallback))
    return parsed_df.select(
        "*", F.posexplode(elements).alias("position", "record")
    ).drop("_answer")


def repartition_for_parsing(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition the calls across all cores if there are fewer input files than cores.

    Response bodies compress very well, so even a small file can be too much for one task to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_cols)
        if len(df.inputFiles()) < parallelism
        else df
    )
