from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tracklake.functions.days import (
    from_epoch_day,
    to_epoch_day,
    day_of,
    day_start,
    run_day,
)
from tracklake.functions.documents import parse_added_at

# Sao Paulo is UTC-3 and observed daylight saving time (UTC-2) until 2019.
TIMESTAMP_CASES = [
    (datetime(2023, 6, 10, 2, 59, 59, 999_999, UTC), "20230609"),
    (datetime(2023, 6, 10, 3, tzinfo=UTC), "20230610"),
    (datetime(2018, 1, 1, 1, 59, tzinfo=UTC), "20171231"),
    (datetime(2018, 1, 1, 2, tzinfo=UTC), "20180101"),
]


@pytest.mark.parametrize(("instant", "day"), TIMESTAMP_CASES)
def test_day_boundary_is_midnight_in_lake_timezone(instant, day):
    assert run_day(instant) == day
    assert (
        create_df("at timestamp", [(instant,)]).select(day_of("at")).first()[0] == day
    )


def test_run_day_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        run_day(datetime(2023, 6, 10))


def test_parse_added_at_accepts_only_valid_utc_timestamps_after_1970():
    valid = ["1971-01-01T00:00:00Z", "2024-02-29T23:59:59Z", "9999-12-30T00:00:00Z"]
    invalid = ["2023-02-29T00:00:00Z", "2023-06-01T24:00:00Z", "2023-06-01T23:59:60Z"]
    unsupported = [
        "1970-12-31T23:59:59Z",
        "2023-06-01T10:00:00+00:00",
        "2023-6-1T10:00:00Z",
        "",
        None,
    ]
    df = create_df(
        "added_at string", [(text,) for text in valid + invalid + unsupported]
    )
    epoch_seconds = dict(
        df.select("added_at", F.unix_seconds(parse_added_at())).dropna().collect()
    )
    assert epoch_seconds == {
        text: datetime.fromisoformat(text).timestamp() for text in valid
    }


def test_calendar_arithmetic():
    df = create_df("partition_day string", [("20240228",)])
    next_day, start = df.select(from_epoch_day(to_epoch_day() + 1), day_start()).first()
    assert next_day == "20240229"
    assert start.astimezone(UTC) == datetime(2024, 2, 28, 3, tzinfo=UTC)
    assert df.select(day_of(day_start()) == F.col("partition_day")).first()[0]
