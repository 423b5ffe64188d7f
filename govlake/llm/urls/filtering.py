"""Apply allow and block rules to URLs without joining the pages to the rules.

Each URL is expanded into a few candidate rules: every combination of host suffix and path prefix,
limited to the host depths and path lengths found in the rule set. The candidates of all pages form
the universe of a Bloom filter cascade, which lets each task test exactly which ones are real rules.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.arrays import (
    run_start_mask,
    flatten_list_array,
    segment_ids,
    concat_ranges,
)
from govlake.llm.common.rows import pack_rows, unpack_rows
from govlake.llm.urls.cascade import MAX_BYTES, build_cascade
from govlake.llm.urls.parts import extract_host, lower_ascii, extract_path

VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    otherwise: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence, with
    ties broken by the longer host and then in favour of ``block``. If no rule matches, ``rule`` is
    null and the verdict defaults to ``otherwise``.

    A null or malformed URL gets an empty host and path and matches no rule. Rules with a missing
    host or an unknown verdict are ignored, and a null rule path matches all paths. Returns one row
    per input row, including duplicates; empty input gives empty output. Output columns overwrite
    input columns of the same name.
    """
    rules = rules.select(
        lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).where((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    parsed = pack_rows(pages, host=extract_host(url), path=extract_path(url))
    parsed = parsed.withColumn("keys", _candidate_rules(rules))
    cascade = build_cascade(
        _hash_keys(rules.select(F.struct("*").alias("key"))),
        _hash_keys(parsed.select(F.explode("keys").alias("key"))),
        max_bytes,
    )

    @F.arrow_udf("long")
    def find_first_match(highs: pa.Array, lows: pa.Array) -> pa.Array:
        (high, counts), (low, _) = flatten_list_array(highs), flatten_list_array(lows)
        is_match = cascade.contains(high, low)
        page_indices = segment_ids(counts)[is_match]
        key_indices = concat_ranges(0, counts)[is_match]
        first_match = np.full(len(counts), -1)
        first_match[page_indices[run_start_mask(page_indices)]] = key_indices[
            run_start_mask(page_indices)
        ]
        return pa.array(first_match)

    match_index = find_first_match(
        F.transform("keys", _hash_high), F.transform("keys", _hash_low)
    )
    with_best_match = parsed.withColumn(
        "winner", F.get("keys", match_index.cast("int"))
    )
    return unpack_rows(
        with_best_match,
        "host",
        "path",
        rule=F.concat("winner.host", "winner.path"),
        verdict=F.coalesce("winner.verdict", F.lit(otherwise)),
    )


def _candidate_rules(rules: DataFrame) -> Column:
    """Build the array of candidate rules for ``host`` and ``path``, highest priority first."""
    host_depths, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    hosts = _choices([F.substring_index("host", ".", -depth) for depth in host_depths])
    paths = _choices([F.substring("path", 1, length) for length in path_lengths])

    def build_candidates(host: Column, path: Column) -> Column:
        priority = F.array(F.length(host) + F.length(path), F.length(host)).alias(
            "strength"
        )
        fields = [priority, host.alias("host"), path.alias("path")]
        return F.array(
            *(
                F.struct(*fields, F.lit(verdict).alias("verdict"))
                for verdict in VERDICTS
            )
        )

    nested = F.transform(
        hosts,
        lambda host: F.transform(paths, lambda path: build_candidates(host, path)),
    )
    return F.sort_array(F.flatten(F.flatten(nested)), asc=False)


def _choices(columns: list[Column]) -> Column:
    return F.array_distinct(F.array(*columns).cast("array<string>"))


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.select(
        _hash_high(F.col("key")).alias("high"), _hash_low(F.col("key")).alias("low")
    )


def _hash_high(key: Column) -> Column:
    return F.xxhash64(F.lit("high"), key.host, key.path, key.verdict)


def _hash_low(key: Column) -> Column:
    return F.xxhash64(F.lit("low"), key.host, key.path, key.verdict)
