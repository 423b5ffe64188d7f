"""Group free-text failure messages into recurring problems using log template mining.

1. Normalize messages by masking recognizable variables (numbers, ids, quoted names) with ``*``.
2. Within an error code, also mask words that occur in far fewer distinct messages than the other
   words in their message, unless they recur across many failures and items, which suggests a cause.
   This needs no list of known messages and works in any language.
3. Group messages with the same template into one problem if the template recurs across items. Each
   is evaluated independently. The rest are unclassified and grouped by error code.

Every step is a count or an equi-join. There are no pairwise message comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.operators.joins import join_dimension
from govlake.storage.scratch import materialize

RARE_WORD_RATIO = 3
# Minimum failures and items for a template to count as a problem, or a word as a cause. The item
# thresholds are capped at the number of items that have the error code.
MIN_RECURRENCES = 3
MIN_PROBLEM_ITEMS = 2
MIN_CAUSE_FAILURES = 10
MIN_CAUSE_ITEMS = 3

# Stack frames identify where a failure occurred, not its cause.
_STACK_FRAME_PATTERN = r"""(?m)^[ \t]+(at |File ").*$"""
_QUOTED_STRING_PATTERN = r""""[^"\n]*"|(?<!\w)'[^'\n]*'"""
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)\S*?(\d|\w[._/\\@]\w)\S*"
_REPEATED_WILDCARD_PATTERN = r"(?<=\*) \*(?!\S)"


def assign_problems(
    failures: DataFrame, min_recurrences: int = MIN_RECURRENCES
) -> DataFrame:
    """Add ``problem_id``, ``template`` and ``is_classified`` to failed runs.

    Unclassified runs with the same run kind and error code share an id and have a null template.
    """
    runs = materialize(
        failures.withColumn("scope", _fingerprint("run_kind", "error_code"))
        .withColumn("wording", _mask_variables("message"))
        .withColumn("wording_id", _fingerprint("scope", "wording"))
    )
    messages = runs.groupBy("wording_id", "scope", "wording").agg(
        F.count("*").alias("failures"), F.hll_sketch_agg("item_id").alias("items")
    )
    messages = materialize(messages)
    scopes = messages.groupBy("scope").agg(_approx_distinct_items().alias("all_items"))
    templates = materialize(
        join_dimension(
            _extract_templates(messages, scopes), messages, "wording_id", ["items"]
        )
    )
    template_stats = (
        templates.where(F.col("template").rlike(r"[^* ]"))
        .groupBy("template_id", "scope", "template")
        .agg(F.sum("failures").alias("failures"), _approx_distinct_items())
    )
    recurring = join_dimension(template_stats, scopes, "scope", ["all_items"]).where(
        _is_recurring(min_recurrences, MIN_PROBLEM_ITEMS)
    )
    classified = join_dimension(
        templates.drop("template"), recurring, "template_id", ["template"], how="inner"
    )
    return join_dimension(runs, classified, "wording_id", ["template"]).select(
        *failures.columns,
        _fingerprint("scope", "template").alias("problem_id"),
        "template",
        F.isnotnull("template").alias("is_classified"),
    )


def summarize_problems(assignments: DataFrame) -> DataFrame:
    """Return counts and an example per problem, most frequent first and unclassified last."""
    group_cols = ["problem_id", "run_kind", "error_code", "template", "is_classified"]
    problems = assignments.groupBy(*group_cols).agg(
        F.count("*").alias("failures"),
        F.count_distinct("item_id").alias("affected_items"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
        F.min(F.struct(F.length("message"), "message"))["message"].alias(
            "example_message"
        ),
    )
    return problems.orderBy(F.desc("is_classified"), F.desc("failures"), "problem_id")


def _approx_distinct_items() -> Column:
    """Estimate distinct items by merging HyperLogLog sketches. Exact at low cardinality."""
    return F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items")


def _is_recurring(min_failures: int, min_items: int) -> Column:
    return F.expr(
        f"failures >= {min_failures} AND items >= least({min_items}, all_items)"
    )


def _fingerprint(*columns: str) -> Column:
    return F.md5(F.to_json(F.struct(*columns)))


def _mask_variables(message_col: str) -> Column:
    text = F.regexp_replace(message_col, _STACK_FRAME_PATTERN, "")
    text = F.regexp_replace(
        F.regexp_replace(text, _QUOTED_STRING_PATTERN, "*"),
        _VARIABLE_TOKEN_PATTERN,
        "*",
    )
    return F.nullif(F.trim(F.regexp_replace(text, r"\s+", " ")), F.lit(""))


def _extract_templates(messages: DataFrame, scopes: DataFrame) -> DataFrame:
    """Derive a ``template`` for each distinct normalized message by masking rare words as ``*``."""
    group_cols = ["wording_id", "scope", "failures"]
    term = F.concat("scope", "word").alias("term")
    terms = (
        messages.withColumn(
            "word", F.explode(F.array_distinct(F.split("wording", " ")))
        )
        .groupBy("scope", term)
        .agg(
            F.count("*").alias("support"),
            F.sum("failures").alias("failures"),
            _approx_distinct_items(),
        )
    )
    terms = join_dimension(terms, scopes, "scope", ["all_items"])
    terms = terms.withColumn(
        "cause", _is_recurring(MIN_CAUSE_FAILURES, MIN_CAUSE_ITEMS)
    )
    words = messages.selectExpr(
        *group_cols, "posexplode(split(wording, ' ')) AS (position, word)"
    )
    reassembled = (
        join_dimension(words.select("*", term), terms, "term", ["support", "cause"])
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, word, support, cause))) AS words"
            )
        )
        .selectExpr("*", "sort_array(words.support)[int(size(words) / 2)] AS typical")
    )
    keep_word_sql = f"w.cause OR w.support * {RARE_WORD_RATIO} > typical"
    mask_sql = f"transform(words, w -> IF({keep_word_sql}, w.word, '*'))"
    template = F.regexp_replace(
        F.array_join(F.expr(mask_sql), " "), _REPEATED_WILDCARD_PATTERN, ""
    )
    return reassembled.select(*group_cols, template.alias("template")).withColumn(
        "template_id", _fingerprint("scope", "template")
    )
