from datetime import date, datetime

import pytest

from sparkmart.functions import utc
from tests.support import at, collect_sorted_rows


@pytest.mark.parametrize(
    "text",
    ["2024-03-01 00:00:00", "2024-02-29 23:59:59.999999", "1969-12-31 23:59:59.5"],
)
def test_date_parts_are_computed_in_utc(spark, text):
    timestamp = utc.timestamp_literal(at(text))
    expected_date = date.fromisoformat(text[:10])
    midnight = utc.utc_midnight(utc.utc_date(timestamp))
    columns = [
        utc.utc_date(timestamp),
        utc.utc_month(timestamp),
        midnight,
        utc.format_utc_timestamp(timestamp),
    ]
    expected = (expected_date, expected_date.replace(day=1), at(text[:10]), text[:19])
    assert collect_sorted_rows(spark.range(1).select(*columns)) == [expected]


def test_naive_datetime_is_treated_as_utc():
    tokyo_time = datetime.fromisoformat("2024-01-01T09:00+09:00")
    for timestamp in (datetime(2024, 1, 1), at("2024-01-01"), tokyo_time):
        assert utc.from_epoch_micros(utc.to_epoch_micros(timestamp)) == at("2024-01-01")
