from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, explode, lit

from stockroute.functions import text, workdays
from stockroute.functions.workdays import Period, parse_date
from tests.support import values


def apply_column_function(spark, function, inputs, data_type="string") -> list:
    df = spark.range(1).select(
        explode(lit(list(inputs)).cast(f"array<{data_type}>")).alias("value")
    )
    return [
        row[0] for row in df.select(function(col("value")).cast("string")).collect()
    ]


@pytest.mark.parametrize(
    "value",
    [
        "19/01/2024",
        "20240119",
        "2024-1-19",
        "2024-02-30",
        "",
        None,
        datetime(2024, 1, 19),
    ],
)
def test_malformed_dates_are_rejected(value):
    with pytest.raises(ValueError):
        parse_date(value)


def test_period_end_is_exclusive(spark):
    def collect_dates(period):
        return values(
            spark.range(1).select(explode(period.dates()).alias("day")), "day"
        )

    assert collect_dates(Period.between("2024-01-19", "2024-01-22")) == [
        "2024-01-19",
        "2024-01-20",
        "2024-01-21",
    ]
    assert collect_dates(Period.between("2024-01-19", "2024-01-19")) == []
    with pytest.raises(ValueError, match="after the end"):
        Period.between("2024-01-22", "2024-01-19")


@pytest.mark.parametrize(
    "function, offsets",
    [
        (workdays.next_working_day, (1, 2)),
        (workdays.previous_working_day, (-1, -2)),
        (workdays.roll_forward, (0, 1)),
    ],
)
def test_working_days_skip_sundays(spark, function, offsets):
    days = [date(2023, 12, 25) + timedelta(days=i) for i in range(14)]
    candidates = [[day + timedelta(days=offset) for offset in offsets] for day in days]
    expected = [
        str(next(day for day in options if day.isoweekday() != 7))
        for options in candidates
    ]
    assert apply_column_function(spark, function, days, "date") == expected


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.referenced_id,
            {
                "sale.order,7": "7",
                "x, 7 ,9": "7",
                ",-7": "-7",
                "sale.order": None,
                "x,7.0": None,
                "x," + "9" * 20: None,
            },
        ),
        (
            text.parse_price,
            {
                " 1,250.0": "1250.00",
                "7": "7.00",
                "False": None,
                "": None,
                "1.234": None,
                "-1": None,
                "5\n": None,
            },
        ),
        # The phone numbers are synthetic.
        (
            text.phone_key,
            {
                "+999 000-000-0012": "0000000012",
                "000000012": None,
                "0000000000": None,
                "n/a": None,
            },
        ),
        (text.name_key, {"  Mama  ÉVA ": "mama Éva", "a\tb": "a\tb", "  ": None}),
    ],
)
def test_text_functions_parse_valid_input_or_return_null(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_timestamp_functions_ignore_session_time_zone(spark, with_settings):
    dst_transition_timestamps = ["2024-03-10 02:30:00", "2024-03-10 21:00:00.25"]
    with with_settings({"spark.sql.session.timeZone": "America/New_York"}):
        formatted = apply_column_function(
            spark, text.spreadsheet_time, dst_transition_timestamps, "timestamp_ntz"
        )
        days = apply_column_function(
            spark, workdays.business_date, dst_transition_timestamps, "timestamp_ntz"
        )
    assert formatted == ["'2024-03-10 02:30:00", "'2024-03-10 21:00:00.250000"]
    assert days == ["2024-03-10", "2024-03-11"]
