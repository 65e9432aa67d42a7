"""Holdout period and model persistence helpers shared by the predictive jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.sources import files
from postfeed.sources.scratch import scratch_path

TEST_WEEK_DAYS = 7


def holdout_start(df: DataFrame, time_col: str, days: int = TEST_WEEK_DAYS) -> Column:
    """Return midnight at the start of the last ``days`` calendar days in ``df``; null if empty."""
    first_day = df.agg(F.date_sub(F.to_date(F.max(time_col)), days - 1)).first()[0]
    return F.lit(first_day and first_day.isoformat()).cast("timestamp_ntz")


def ensure_saved_model(
    spark: SparkSession, model_dir: str | None, train: Callable[[str], None]
) -> str:
    """Return the path of a complete model, calling ``train`` to write one if none exists."""
    model_path = f"{model_dir or scratch_path(spark, 'model')}/trained"
    files.write_once(spark, model_path, train)
    return model_path
