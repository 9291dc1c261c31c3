from datetime import date

from lendgauge.functions import dates
from tests.builders import evaluate_expression, utc


def test_completed_years_around_birthdays(spark):
    cases = {
        (date(1972, 2, 29), date(1997, 2, 28)): 24,
        (date(1972, 2, 29), date(1997, 3, 1)): 25,
        (date(1972, 2, 29), date(1996, 2, 29)): 24,
        (date(1999, 6, 1), date(1998, 1, 1)): -1,
        (date(1998, 6, 1), date(1998, 1, 1)): 0,
    }
    assert evaluate_expression(
        spark, dates.completed_years("a", "b"), "a date, b date", list(cases)
    ) == list(cases.values())


def test_elapsed_years_counts_only_completed_months(spark):
    start_dates = [
        (date(2016, 10, 3),),
        (date(2024, 1, 31),),
        (date(2026, 9, 15),),
        (date(2026, 9, 14),),
    ]
    assert evaluate_expression(
        spark, dates.elapsed_years("a", "date'2026-10-03'"), "a date", start_dates
    ) == [10.0, 2.7, 0.0, 0.1]


def test_half_years_start_in_january_and_july(spark):
    days = [(date(1997, 6, 30),), (date(1997, 7, 1),)]
    assert evaluate_expression(spark, dates.half_year_start("a"), "a date", days) == [
        date(1997, 1, 1),
        date(1997, 7, 1),
    ]


def test_utc_dates_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        (utc(1997, 1, 1, 23, 59).isoformat(),),
        (utc(1969, 12, 31, 23, 59, 59, 500).isoformat(),),
    ]
    assert evaluate_expression(
        spark, dates.utc_date("a"), "a timestamp", timestamps
    ) == [date(1997, 1, 1), date(1969, 12, 31)]
    assert evaluate_expression(
        spark, f"a < {dates.utc_midnight(date(1997, 1, 2))}", "a timestamp", timestamps
    ) == [True, True]
