import csv

import pytest

from govlake.cli import main
from govlake.plans.lakehouse import Lakehouse
from tests.support import (
    day,
    expected_result,
    fetch_time,
    write_feed_file,
    collect_tuples,
)


def test_corrupt_feed_fails_run_but_other_tables_still_load(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "item_scans.parquet").write_text("not Parquet")
    lakehouse_path = str(tmp_path / "lakehouse")
    args = [
        "daily",
        "--feeds",
        str(tmp_path),
        "--lakehouse",
        lakehouse_path,
        "--date",
        "2025-04-13",
    ]
    assert (
        main([*args, "--retry-wait", "0", "--only", "bronze_items", "bronze_gateways"])
        == 1
    )
    assert Lakehouse(spark, lakehouse_path).published() == ["bronze_gateways"]


def test_cutoff_excludes_later_fetches(spark, tmp_path):
    write_feed_file(
        tmp_path,
        "item_scans",
        [{"item_id": str(n), "ingestion_ts": fetch_time(n)} for n in (1, 2)],
    )
    lakehouse = Lakehouse(spark, str(tmp_path / "lakehouse"))
    args = [
        "daily",
        "--feeds",
        str(tmp_path),
        "--lakehouse",
        lakehouse.path,
        "--date",
        str(day(2)),
    ]
    assert main([*args, "--before", f"{day(2)}T06:00", "--only", "bronze_items"]) == 0
    assert collect_tuples(lakehouse.read("bronze_items"), "item_id", "is_current") == [
        ("1", True)
    ]


def test_missing_folder_is_reported_without_traceback(spark, tmp_path, caplog):
    assert main(["report", "items_by_type", "--folder", str(tmp_path / "typo")]) == 2
    assert "No feed folder" in caplog.text


def test_date_dependent_report_requires_date_option(unruly_folder, capsys):
    with pytest.raises(SystemExit):
        main(["report", "cleanup_list", "--folder", unruly_folder])
    assert "needs --date" in capsys.readouterr().err


def test_stream_processes_all_available_data(spark, unruly_folder, tmp_path, capsys):
    main(
        [
            "stream",
            "daily_utilization",
            "--feeds",
            unruly_folder,
            "--folder",
            str(tmp_path),
        ]
    )
    expected_count = expected_result(unruly_folder, "silver_daily_utilization").num_rows
    assert f"holds {expected_count} rows" in capsys.readouterr().out


def test_list_describes_reports(capsys):
    main(["list"])
    assert "cleanup_list" in capsys.readouterr().out
