"""Forecast a week of hourly post volume from daily and weekly seasonality.

The forecast is an hour-of-day baseline multiplied by a weekday factor. Both are medians, so a
single past raid or outage does not distort the forecast. After the hourly aggregation, every
table's size is bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.clock import HOUR, floor_time
from postfeed.models.holdout import TEST_WEEK_DAYS
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.items import count_by
from postfeed.sources.scratch import materialize
from postfeed.sources.tables import read_archive


def hourly_volume(archive: DataFrame) -> DataFrame:
    """Count ``actual`` posts for every hour since the first post and for the whole test week."""
    hour_start = floor_time("received_at", HOUR).alias("hour_start")
    counts = materialize(count_by(deduplicate_posts(archive), hour_start))
    bounds = counts.agg(
        F.expr("min(hour_start) AS first_hour"),
        F.expr(f"to_date(max(hour_start)) - {TEST_WEEK_DAYS - 1} AS test_day"),
    )
    days = bounds.selectExpr(
        "*",
        f"explode(sequence(least(to_date(first_hour), test_day), test_day + {TEST_WEEK_DAYS - 1}))"
        " AS day",
    )
    hours = days.selectExpr("*", "explode(sequence(0, 23)) AS hour").selectExpr(
        "*",
        "CAST(day AS timestamp_ntz) + INTERVAL 1 HOUR * hour AS hour_start",
        "weekday(day) AS weekday",
        "day >= test_day AS is_test",
    )
    filled = hours.filter("is_test OR hour_start >= first_hour").join(
        counts, "hour_start", "left"
    )
    return filled.selectExpr(
        "hour_start", "weekday", "hour", "is_test", "coalesce(n, 0) AS actual"
    )


def forecast_last_week(archive: DataFrame) -> DataFrame:
    """Return an hourly ``forecast`` for the last seven days, fitted on the preceding days."""
    hours = materialize(hourly_volume(archive))
    history = hours.filter("NOT is_test")
    baseline = history.groupBy("hour").agg(F.expr("median(actual) AS usual"))
    weekday_factors = history.join(baseline, "hour").groupBy("weekday")
    weekday_factors = weekday_factors.agg(
        F.expr("median(try_divide(actual, usual)) AS level")
    )
    test_week = (
        hours.filter("is_test")
        .join(baseline, "hour", "left")
        .join(weekday_factors, "weekday", "left")
    )
    return test_week.selectExpr(
        "hour_start", "actual", "coalesce(usual * level, usual, 0) AS forecast"
    )


def hourly_volume_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast a week of hourly post volume, to size the scraper and the receivers."""
    return forecast_last_week(read_archive(spark, source))
