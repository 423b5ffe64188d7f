from datetime import date

import pytest

from govlake.functions import json_text, text, times
from tests.support import utc_time, make_df, settings, collect_tuples


def apply_to_values(spark, column_fn, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(column_fn("value")))]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(
            zip(cases, apply_to_values(spark, column_fn, data_type, cases), strict=True)
        )
        == cases
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_time_accepts_only_full_iso_timestamps(spark, ansi):
    cases = {
        "2025-03-08T10:03:39": utc_time("2025-03-08T10:03:39"),
        " 2025-03-08T10:03:39Z ": utc_time("2025-03-08T10:03:39"),
        "2025-03-08T10:03:39.1234569": utc_time("2025-03-08T10:03:39.123456"),
        "2025-03-08T01:00:00+02:00": utc_time("2025-03-07T23:00"),
        "2025-03-09T02:30:00": utc_time("2025-03-09T02:30"),
        "2025-02-30T10:00:00": None,
        "2025-03-08T24:00:00": None,
        "2025-03-08T10:00:60": None,
        "2025-03-08T10:00:00+25:00": None,
        "2025-03-08T10:03:39\n": None,
        "2025-03-08 10:03:39": None,
        "2025-03-08": None,
        "10:03": None,
        "": None,
        None: None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, times.parse_time, cases)


def test_dates_and_hours_are_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        utc_time("2025-03-09"),
        utc_time("2025-03-09T23:59:59.999999"),
        utc_time("1969-12-31T23:59:59.5"),
    ]
    assert apply_to_values(spark, times.utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert apply_to_values(spark, times.utc_hour, "timestamp", timestamps) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


def test_weeks_start_on_monday(spark):
    cases = {
        date(2025, 3, 9): date(2025, 3, 3),
        date(2025, 3, 10): date(2025, 3, 10),
        None: None,
    }
    assert_maps(spark, times.week_start, cases, "date")


def test_seconds_between_truncates_both_timestamps_to_whole_seconds(spark):
    start = utc_time("2025-03-01T00:00:00.9")
    end = utc_time("2025-03-01T00:00:01.1")
    df = make_df(
        spark, "a timestamp, b timestamp", [(start, end), (end, start), (start, None)]
    )
    assert collect_tuples(df.select(times.seconds_between("a", "b"))) == [
        (1,),
        (-1,),
        (None,),
    ]


def test_first_non_empty_skips_empty_strings_but_keeps_empty_fallback(spark):
    df = make_df(
        spark, "a string, b string", [(" ", "x"), ("", "x"), (None, ""), ("", None)]
    )
    assert collect_tuples(df.select(text.first_non_empty("a", "b"))) == [
        (" ",),
        ("x",),
        ("",),
        (None,),
    ]


def test_failure_and_trial_flags(spark):
    failure_cases = {
        "Failed": True,
        "PartialFailure": True,
        "Done": False,
        "FAİL": False,
        None: None,
    }
    assert_maps(spark, text.mentions_failure, failure_cases)
    trial_cases = {
        "Trial": True,
        "ft1-0002": True,
        "F64": False,
        " Trial": False,
        None: None,
    }
    assert_maps(spark, text.is_trial_sku, trial_cases)


def test_string_field_requires_single_valid_json_object(spark):
    # The malformed JSON documents are synthetic.
    cases = {
        ' {"code": "a\\"b"} ': 'a"b',
        '{"Code": "a"}': None,
        '{"inner": {"code": "a"}}': None,
        '{"code": "a"': None,
        '{"code": "a"} trailing': None,
        '{"code": "a"}]': None,
        '{"code": "a"}}': None,
        '{"code": "a"}, {"code": "b"}': None,
        '[{"code": "a"}]': None,
        "{'code': 'a'}": None,
        "": None,
    }
    assert_maps(spark, lambda column: json_text.string_field(column, "code"), cases)


def test_canonical_object_normalizes_json_formatting(spark):
    cases = {
        '{ "b": "\\u00e9\\/", "a": "x\\\\" }': '{"a":"x\\\\","b":"é/"}',
        '{"a":"x\\\\","b":"é/"}': '{"a":"x\\\\","b":"é/"}',
        "{ }": None,
        None: None,
    }
    assert_maps(spark, json_text.canonical_object, cases)
