"""Tests for the command-line interface."""

from datetime import date

import pytest

from feedgauge import cli
from feedgauge.functions.calendar import Period
from feedgauge.jobs import JOBS
from feedgauge.operators.arms import ExperimentGroups
from feedgauge.operators.bands import AlertRule
from tests.compare import to_sorted_rows
from tests.tables import utc_timestamp, make_feed_rows

NOW = utc_timestamp("08-01 11:07")


def parse(command_line):
    return cli.build_parser(NOW).parse_args(command_line.split())


def test_help_lists_every_job():
    listed = {
        line.split()[0]
        for line in cli.build_parser(NOW).format_help().splitlines()
        if line.startswith("  ")
    }
    assert set(JOBS) <= listed


def test_scheduled_jobs_default_to_current_time():
    assert parse("daily_slices_load data --out-dir out").run_date == date(2022, 8, 1)
    assert parse("metric_alert_run data --out-dir out").run_time == NOW


def test_options_are_parsed_into_typed_values():
    ab_test_args = parse(
        "ab_test_run data --out-dir out --period 2022-01-03..2022-01-09 --groups 4,0 --seed 7"
    )
    assert (ab_test_args.period, ab_test_args.groups, ab_test_args.seed) == (
        Period(date(2022, 1, 3), date(2022, 1, 9)),
        ExperimentGroups(4, 0),
        7,
    )
    alert_args = parse("metric_alert_run data --out-dir out --rule 2.5,7 --alerts-only")
    assert (alert_args.rule, alert_args.alerts_only) == (AlertRule(2.5, 7), True)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("daily_slices_load data", "--out-dir"),
        ("user_ctr data --groups 1,1", "with itself"),
        ("user_ctr data --period 2022-02-02..2022-01-01", "before its start"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, text, complaint):
    with pytest.raises(SystemExit):
        parse(text)
    assert complaint in capsys.readouterr().err


def test_result_is_printed_and_written_to_parquet(
    spark, make_data, out_dir, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = make_data(
        feed_actions=make_feed_rows(8, "01-05 10:00", 4, 1, exp_group=4)
    )
    cli.main(
        [
            "user_ctr",
            data_dir,
            "--period",
            "2022-01-05",
            "--groups",
            "4,0",
            "--result-dir",
            out_dir,
        ]
    )
    assert "0.25" in capsys.readouterr().out
    assert to_sorted_rows(spark.read.parquet(f"{out_dir}/user_ctr_result")) == [
        (4, 8, 1, 4, 0.25)
    ]
