"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from touchledger.catalog import discover_jobs
from touchledger.cli import build_parser, main
from touchledger.operators.phase_model import PHASES
from touchledger.sources.schemas import CONVERSIONS, SESSIONS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_attribution_run_exports_and_prints_report(
    spark, golden_dir, output_dir, capsys
):
    assert (
        main(
            [
                "attribution_run",
                golden_dir,
                "--output-dir",
                output_dir,
                "--end-date",
                "2023-08-31",
            ]
        )
        == 0
    )
    assert "Display Ads" in capsys.readouterr().out
    assert Path(output_dir, "exports", "channel_reporting.csv").is_file()


def test_save_to_writes_result_as_parquet(spark, golden_dir, output_dir):
    assert (
        main(
            [
                "lookback_window_sensitivity",
                golden_dir,
                "--lookback-days",
                "2",
                "5",
                "--save-to",
                output_dir,
            ]
        )
        == 0
    )
    assert {row.lookback_days for row in spark.read.parquet(output_dir).collect()} == {
        2,
        5,
    }


@pytest.mark.parametrize(
    "dates",
    [
        ["--start-date", "2023-8-1"],
        ["--start-date", "2023-09-02", "--end-date", "2023-09-01"],
    ],
)
def test_invalid_dates_exit_with_usage_error(golden_dir, dates):
    with pytest.raises(SystemExit) as exc_info:
        main(["attribution_run", golden_dir, *dates])
    assert exc_info.value.code == 2


def test_missing_rule_set_or_table_is_reported_on_stderr(
    spark, golden_dir, tmp_path, capsys
):
    assert main(["score_journeys", golden_dir, "--rule-set", "absent"]) == 1
    assert "rule set 'absent'" in capsys.readouterr().err
    assert main(["customer_journeys", str(tmp_path)]) == 1
    assert "session_sources" in capsys.readouterr().err


def test_initial_run_builds_report_from_csv_and_json(spark, tmp_path):
    rule = {"rule_set": "default", "direction": "any_session", "receive_threshold": 0}
    rules = [
        {**rule, "phase": phase, "redistribution_channel_labels": []}
        for phase in PHASES
    ]
    files = {
        "session_sources.csv": f"{','.join(SESSIONS.columns)}\ns1,u,2023-08-01,10:00:00,Mail,0,1,0\n",
        "conversions.csv": f"{','.join(CONVERSIONS.columns)}\n007,u,2023-08-02,10:00:00,9\n",
        "session_costs.csv": "session_id,cost\ns1,1.5\n",
        "redistribution_rules.json": json.dumps(rules),
        "training_data.json": '[{"conversion_id": "7"}]',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert main(["attribution_run", str(tmp_path), "--output-dir", str(tmp_path)]) == 0
    report = (tmp_path / "exports" / "channel_reporting.csv").read_text()
    assert report.splitlines()[1:] == ["Mail,2023-08-01,1.5,1.0,9.0,1.5,6.0"]
