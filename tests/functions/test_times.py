from datetime import datetime

from pyspark.sql.functions import col

from tallyworks.functions.times import (
    format_clock,
    timestamp_ntz_literal,
    seconds_between,
    seconds_since_midnight,
)
from tests.support import make_df


def test_time_arithmetic_ignores_dst_transitions(spark):
    before = timestamp_ntz_literal(datetime(2022, 3, 13, 1))
    after = timestamp_ntz_literal(datetime(2022, 3, 13, 4, 0, 0, 900_000))
    row = (
        spark.range(1)
        .select(seconds_between(before, after), seconds_since_midnight(after))
        .first()
    )
    assert tuple(row) == (3 * 3600, 4 * 3600)


def test_format_clock_wraps_at_24_hours(spark):
    expected = {
        0: "00:00:00",
        86_399: "23:59:59",
        90_000: "01:00:00",
        -60: "23:59:00",
        None: None,
    }
    df = make_df(spark, "seconds int", [(seconds,) for seconds in expected])
    assert (
        dict(df.select("seconds", format_clock(col("seconds"))).collect()) == expected
    )
