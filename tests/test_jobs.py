import inspect
from datetime import date, datetime, timezone

import pytest

from stockroute import Period, defaults
from stockroute.cli import main
from stockroute.jobs import JOBS, get_default_run_date, run_jobs_by_name
from stockroute.sinks.versions import read_table
from tests.support import values


def test_load_sheet_default_run_date_uses_depot_time_zone():
    late_evening = datetime(2024, 1, 19, 22, tzinfo=timezone.utc)
    assert get_default_run_date("layaway_orders", late_evening) == date(2024, 1, 19)
    assert get_default_run_date("route_load_with_redeliveries", late_evening) == date(
        2024, 1, 20
    )
    assert get_default_run_date("route_load_sheet", late_evening) == date(2024, 1, 21)


def test_cli_passes_options_and_writes_result_table(spark, messy, tmp_path, capsys):
    main(
        [
            "backlog_alert",
            "--source",
            messy,
            "--output",
            str(tmp_path),
            "--set",
            "threshold=0",
            "--show",
            "5",
        ]
    )
    stdout = capsys.readouterr().out
    assert "waiting to be invoiced" in stdout and stdout.endswith(
        "\nbacklog_alert: 1 rows\n"
    )
    assert values(
        read_table(spark, f"{tmp_path}/backlog_alert"), "threshold", "alert"
    ) == [(0, True)]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["layaway_orders,no_such_job"], "Unknown job"),
        (["layaway_orders", "19.01.2024"], "YYYY-MM-DD"),
        (["layaway_orders", "--set", "colour=red"], "colour"),
        (["backfill_snapshots"], "needs a start and an end"),
        (
            ["backfill_snapshots", "--start", "2024-01-22", "--end", "2024-01-19"],
            "after the end",
        ),
    ],
)
def test_cli_rejects_invalid_arguments_before_running_jobs(
    tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([*arguments, "--source", "unused", "--output", str(tmp_path)])
    assert complaint in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def get_required_arguments(job) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param.name
        for param in parameters
        if param.default is param.empty and param.kind != param.VAR_KEYWORD
    ]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if "as_of" in inspect.signature(job).parameters
    ],
)
def test_jobs_reject_malformed_as_of_date(spark, name):
    with pytest.raises(ValueError, match="not a date"):
        JOBS[name](
            spark,
            *["unused" for _ in get_required_arguments(JOBS[name])[1:]],
            as_of="2024-01-32",
        )


def test_warns_once_for_default_date_and_never_for_explicit_date(caplog):
    defaults._warn_once.cache_clear()
    for day in (date(2024, 1, 18), defaults.REPORT_DATE, defaults.REPORT_DATE):
        Period.of_day(day)
    assert caplog.messages == [
        "A job was given no date, and uses the fixed default 2024-01-19"
    ]
