from datetime import date, datetime

import pytest

from mailscope.functions.dates import parse_date_header, to_utc_date, to_utc_month
from mailscope.session import temporary_settings
from tests.support.frames import evaluate_column_function

VALID_DATES = {
    "Mon, 3 Jan 2022 10:48:38 -0800": datetime(2022, 1, 3, 18, 48, 38),
    " fri,\t 03  JAN 2022  10:48 +0530  (IST (India)) ": datetime(2022, 1, 3, 5, 18),
    "29 Feb 2020 23:59:59 pdt": datetime(2020, 3, 1, 6, 59, 59),
    "1 Jan 1970 00:00:00 +1800": datetime(1969, 12, 31, 6),
    "1 Jan 2038 00:00 -0030": datetime(2038, 1, 1, 0, 30),
    "5 Oct 1582 12:00 UT": datetime(1582, 10, 5, 12),
}
INVALID_DATES = [
    None,
    "",
    "None",
    "2021-01-13 21:45",
    "3 Jan 2022 10:48:38",
    "29 Feb 2021 10:00 GMT",
    "0 Jan 2021 10:00 GMT",
    "3 Jan 22 10:00 GMT",
    "3 Jan 2022 24:00 GMT",
    "3 Jan 2022 23:59:60 GMT",
    "3 Jan 2022 9:00 GMT",
    "3 Jan 2022 10:00 +1801",
    "3 Jan 2022 10:00 +0060",
    "3 Jan 2022 10:00 CET",
    "Xyz, 3 Jan 2022 10:00 GMT",
    "3 Jan 2022 10:00 GMT and\nmore",
]


@pytest.mark.parametrize(("zone", "ansi"), [("UTC", "true"), ("Pacific/Apia", "false")])
def test_date_parsing_is_independent_of_session_time_zone_and_ansi_mode(
    spark, zone, ansi
):
    settings = {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    with temporary_settings(spark, settings):
        parsed = evaluate_column_function(
            spark, parse_date_header, [*VALID_DATES, *INVALID_DATES]
        )
        assert parsed == [*VALID_DATES.values(), *(None for _ in INVALID_DATES)]

        edge_cases = ["31 Dec 1969 23:59:59 GMT", "31 Jan 2022 23:30 -0100", "junk"]
        days = evaluate_column_function(
            spark, lambda header: to_utc_date(parse_date_header(header)), edge_cases
        )
        months = evaluate_column_function(
            spark, lambda header: to_utc_month(parse_date_header(header)), edge_cases
        )
    assert days == [date(1969, 12, 31), date(2022, 2, 1), None]
    assert months == ["1969-12", "2022-02", "undated"]
