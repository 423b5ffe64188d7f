import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from govlake.llm.urls.cascade import build_cascade
from govlake.llm.urls.filtering import apply_url_rules
from tests.llm.support import collect_checked, make_df, tally

RULE_SCHEMA = "host string, path string, verdict string"


def collect_url_verdicts(spark, urls, rules, **options):
    pages = make_df(
        spark, [(url, "stale") for url in urls], "url string, verdict string"
    )
    return collect_checked(
        apply_url_rules(pages, make_df(spark, rules, RULE_SCHEMA), **options)
    )


def test_url_parsing_and_rule_matching(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.ORG", "/es/", "block"),
        ("b.com", "/", "allow"),
        ("com", "/de", "block"),
        ("twice.net", None, "allow"),
        ("twice.net", "", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    long_path = "x" * 200_000
    cases = [
        (
            "https://A.Example.org/es/1?q=/x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "review"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "review"),
        ("http://É.b.com/de", "É.b.com", "/de", "b.com/", "allow"),
        ("x://twice.net", "twice.net", "", "twice.net", "block"),
        ("x://twice.net", "twice.net", "", "twice.net", "block"),
        ("http://a.net/go/http://b.org/", "a.net", "/go/http://b.org/", None, "review"),
        (
            f"http://{'a.' * 5000}org/{long_path}",
            f"{'a.' * 5000}org",
            f"/{long_path}",
            "org/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "review"),
        ("", "", "", None, "review"),
        (None, "", "", None, "review"),
    ]
    rows = collect_url_verdicts(
        spark, [case[0] for case in cases], rules, otherwise="review"
    )
    assert tally(rows, "url", "host", "path", "rule", "verdict") == Counter(cases)


def test_random_rules_match_brute_force(spark):
    rng = random.Random(3)

    def make_host_and_path():
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    for row in collect_url_verdicts(
        spark, ["http://{}{}".format(*make_host_and_path()) for _ in range(1500)], rules
    ):
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["verdict"], row["rule"]) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_cascade_is_exact_and_compact(spark):
    universe = spark.range(200_000).select(
        F.col("id").alias("high"), F.lit(5).cast("long").alias("low")
    )
    members = universe.where("high % 40 = 0")
    cascade = build_cascade(members, universe)
    keys = np.arange(200_000)
    assert (cascade.contains(keys, np.full(len(keys), 5)) == (keys % 40 == 0)).all()
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 5000
    with pytest.raises(ValueError, match=re.escape("max_bytes=100")):
        build_cascade(members, universe, max_bytes=100)


def test_empty_tables(spark):
    assert collect_url_verdicts(spark, [], [("org", "/", "block")]) == []
    assert tally(
        collect_url_verdicts(spark, ["http://a.org/"], []), "rule", "verdict"
    ) == {(None, "allow"): 1}
