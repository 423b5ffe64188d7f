"""Test the ML models for held-out accuracy, data leakage and detection of injected patterns."""

import random
from datetime import timedelta

import pytest

from govlake.learning.cost_anomalies import score_usage_changes
from govlake.learning.failure_messages import assign_problems, summarize_problems
from govlake.learning.failure_risk import FEATURES, RiskModel, refresh_features
from govlake.queries import capacity, refreshes
from govlake.queries.defaults import TRAINING_CUTOFF
from tests.support import (
    assert_same_rows,
    day,
    expected_result,
    fetch_time,
    make_df,
    records,
    collect_tuples,
)

REFRESHES_SCHEMA = """
    refresh_id string, item_id string, start_time timestamp, end_time timestamp,
    is_failure boolean"""
ACTIVITY_SCHEMA = "item_id string, activity string, creation_time timestamp"
FAILURES_SCHEMA = """
    run_kind string, run_id int, item_id string, start_time timestamp, error_code string,
    message string"""
USAGE_SCHEMA = "item_id string, billing_type string, date_id date, sum_cu double"


def test_risk_model_outperforms_base_rate_on_held_out_refreshes(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    started_refreshes = [
        r
        for r in expected_result(folder, "fact_refresh").to_pylist()
        if r["start_time"]
    ]
    training_labels = [
        bool(row["is_failure"])
        for row in started_refreshes
        if row["date_id"] < TRAINING_CUTOFF
    ]
    base_rate = sum(training_labels) / len(training_labels)
    predictions = collect_tuples(
        refreshes.refresh_failure_risk(spark, folder), "failed", "risk"
    )
    model_brier_score = sum((risk - failed) ** 2 for failed, risk in predictions) / len(
        predictions
    )
    baseline_brier_score = sum(
        (base_rate - failed) ** 2 for failed, _ in predictions
    ) / len(predictions)
    assert model_brier_score < 0.8 * baseline_brier_score
    metrics_df = refreshes.refresh_risk_accuracy(spark, folder)
    assert_same_rows(
        metrics_df, [(len(predictions), model_brier_score, baseline_brier_score)]
    )


@pytest.mark.parametrize("feeds", ["unruly_folder", "empty_folder"])
def test_every_held_out_refresh_gets_a_probability(spark, request, feeds):
    folder = request.getfixturevalue(feeds)
    held_out_refreshes = [
        (row["refresh_id"], row["item_id"], bool(row["is_failure"]))
        for row in expected_result(folder, "fact_refresh").to_pylist()
        if row["date_id"] and row["date_id"] >= TRAINING_CUTOFF
    ]
    predictions_df = refreshes.refresh_failure_risk(spark, folder)
    assert_same_rows(
        predictions_df.select("refresh_id", "item_id", "failed"), held_out_refreshes
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_tuples(predictions_df, "risk"))


def compute_target_features(spark, others=(), edits=(), end=None, failed=False):
    runs = [
        ("target", "d", fetch_time(10), end, failed),
        ("first", "d", fetch_time(1), fetch_time(2), False),
    ]
    events_df = make_df(
        spark, ACTIVITY_SCHEMA, [("d", "EditDataset", time) for time in edits]
    )
    features_df = refresh_features(
        make_df(spark, REFRESHES_SCHEMA, [*runs, *others]), events_df
    )
    (row,) = records(features_df.where("refresh_id = 'target'").select(*FEATURES))
    return row


@pytest.mark.parametrize(
    "unknown",
    [
        pytest.param(
            {"failed": True, "end": fetch_time(9)},
            id="own outcome, ending before its start",
        ),
        pytest.param(
            {"others": [("o", "d", fetch_time(9), fetch_time(11), True)]},
            id="still running",
        ),
        pytest.param(
            {"others": [("o", "d", fetch_time(9), fetch_time(10), True)]},
            id="ending just then",
        ),
        pytest.param(
            {"others": [("o", "d", fetch_time(9), None, True)]}, id="never ended"
        ),
        pytest.param(
            {"others": [("o", "d", fetch_time(11), fetch_time(9), True)]},
            id="started later",
        ),
        pytest.param(
            {"edits": [fetch_time(10), fetch_time(11), None]}, id="later edits"
        ),
    ],
)
def test_features_exclude_data_unavailable_at_refresh_start(spark, unknown):
    assert compute_target_features(spark, **unknown) == compute_target_features(spark)


def test_features_include_data_available_at_refresh_start(spark):
    just_before_start = fetch_time(10) - timedelta(microseconds=1)
    row = compute_target_features(
        spark, [("o", "d", fetch_time(9), just_before_start, True)], [just_before_start]
    )
    assert (row["last_failed"], row["recently_edited"]) == (1, 1)


@pytest.mark.parametrize(
    ("outcomes", "risk"), [([], 0), ([False, None], 0), ([True, True], 1)]
)
def test_risk_is_constant_with_fewer_than_two_training_classes(spark, outcomes, risk):
    runs = [
        (f"r{n}", "d", fetch_time(n), fetch_time(n, 7), failed)
        for n, failed in enumerate(outcomes)
    ]
    runs.append(("new", "d", fetch_time(20), None, None))
    features_df = refresh_features(
        make_df(spark, REFRESHES_SCHEMA, runs), make_df(spark, ACTIVITY_SCHEMA, [])
    )
    model = RiskModel.train(features_df.where("refresh_id != 'new'"))
    assert set(collect_tuples(model.predict(features_df), "risk")) == {(risk,)}


def test_messages_are_grouped_by_source_template(spark):
    # The messages, names and stack traces are synthetic test data.
    patterns = [
        ("Script", "Cell {n} stopped: the name '{word}' is unknown"),
        ("Script", 'Column "{word} {word}" holds text where a number was due'),
        ("Script", "Module {word} is not installed on the pool"),
        ("Missing", "Table {word}.{word} is not in the store"),
        (None, "Schritt {word} ließ sich nicht ausführen"),
        (None, "long preamble " * 300 + "disk full"),
        (None, "long preamble " * 300 + "access denied"),
        ("Babble", "{word} {other} {word}{other}"),
        ("Silent", None),
    ]
    rng = random.Random(3)
    rows = []
    for run_id in range(270):
        error_code, pattern = patterns[run_id % len(patterns)]
        word, other_word = ("".join(rng.choices("abcdefgh", k=7)) for _ in range(2))
        stack_trace = f"\n  at {word}.run line {run_id}" * rng.choice([0, 0, 3, 40])
        message = (
            pattern
            and pattern.format(n=run_id, word=word, other=other_word) + stack_trace
        )
        rows.append(
            ("job", run_id, f"item{run_id % 7}", fetch_time(1), error_code, message)
        )

    assigned_df = assign_problems(make_df(spark, FAILURES_SCHEMA, rows))
    pairs = {
        (run_id % len(patterns), p)
        for run_id, p in collect_tuples(assigned_df, "run_id", "problem_id")
    }
    assert len(pairs) == len({problem_id for _, problem_id in pairs}) == len(patterns)
    problems = records(summarize_problems(assigned_df))
    assert {(row["failures"], row["affected_items"]) for row in problems} == {(30, 7)}
    templates = {row["template"] for row in problems}
    assert {
        "Module * is not installed on the pool",
        "Table * is not in the store",
    } < templates


def test_distinct_problems_are_not_merged_and_noise_is_unclassified(spark):
    # The messages are synthetic test data.
    rng = random.Random(4)

    def generate_words(count):
        return " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(count))

    causes = ["credentials expired", "gateway offline", "memory exhausted"]
    recurring_messages = [("Many", generate_words(4)) for _ in range(50)]
    recurring_messages += [
        ("Why", f"The refresh of the dataset failed because {cause}")
        for cause in causes
    ]
    messages = recurring_messages * 50 + [
        ("Many", generate_words(6)) for _ in range(200)
    ]
    rows = [
        ("job", n, f"item{n % 7}", fetch_time(1), *message)
        for n, message in enumerate(messages)
    ]
    problems_df = summarize_problems(
        assign_problems(make_df(spark, FAILURES_SCHEMA, rows))
    )
    assert_same_rows(
        problems_df.select("error_code", "template", "is_classified", "failures"),
        [
            *((*problem, True, 50) for problem in recurring_messages),
            ("Many", None, False, 200),
        ],
    )


@pytest.mark.parametrize("feeds", ["sample_folder", "unruly_folder", "empty_folder"])
def test_every_failure_belongs_to_exactly_one_problem(spark, request, feeds):
    folder = request.getfixturevalue(feeds)
    runs = expected_result(folder, "runs").to_pylist()
    failed_runs = [
        (row["run_kind"], row["run_id"], row["item_id"])
        for row in runs
        if row["failed"]
    ]
    assigned_df = refreshes.failures_by_problem(spark, folder)
    assert_same_rows(assigned_df.select("run_kind", "run_id", "item_id"), failed_runs)
    groups = records(refreshes.failure_message_groups(spark, folder))
    assert sum(group["failures"] for group in groups) == len(failed_runs)
    assert all(group["failures"] >= 3 for group in groups if group["is_classified"])
    unclassified_keys = [
        (g["run_kind"], g["error_code"]) for g in groups if not g["is_classified"]
    ]
    assert len(unclassified_keys) == len(set(unclassified_keys))
    assert sum(group["run_kind"] == "job" for group in groups) <= 12


def test_only_injected_spikes_are_flagged(spark):
    rng = random.Random(5)
    spikes = {
        (f"item{n}", spike_day)
        for n in range(0, 30, 3)
        for spike_day in (20 + n, 40 + n)
    }
    rows = []
    for n in range(30):
        item, baseline = f"item{n}", 10 ** rng.uniform(1, 5)
        daily_usage = [
            baseline
            * rng.uniform(0.3, 1.7)
            * (30 if (item, day_number) in spikes else 1)
            for day_number in range(-14, 90)
        ]
        rows += [
            (item, "Billable", day(d), sum(daily_usage[d + 1 : d + 15]))
            for d in range(90)
        ]
    edge_case_rows = [
        rows[140],
        ("item1", "Billable", day(95), None),
        ("new", None, day(1), 9e9),
    ]
    anomalies_df = score_usage_changes(
        make_df(spark, USAGE_SCHEMA, rows + edge_case_rows)
    ).where("is_anomaly")
    assert_same_rows(
        anomalies_df.select("item_id", "date_id"), [(i, day(n)) for i, n in spikes]
    )


def test_small_change_in_constant_usage_is_not_flagged(spark):
    rows = [("a", None, day(n), 1000.0) for n in range(20)] + [
        ("a", None, day(20), 1100.0)
    ]
    assert (
        score_usage_changes(make_df(spark, USAGE_SCHEMA, rows))
        .where("is_anomaly")
        .isEmpty()
    )


def test_anomalies_are_rare_in_realistic_usage(spark, sample_folder, unruly_folder):
    flags = collect_tuples(capacity.cost_anomalies(spark, sample_folder), "is_anomaly")
    assert 0 < flags.count((True,)) < len(flags) / 100
    assert (None,) not in collect_tuples(
        capacity.cost_anomalies(spark, unruly_folder), "is_anomaly"
    )
