"""Tests that ``scan`` matches plain window functions and distributes a hot key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postfeed.operators import ordered
from tests.support.compare import assert_rows, collect_rows


def make_skewed_df(spark, num_rows: int):
    """Build a skewed DataFrame with tied timestamps and many null values.

    Half the rows share one key and a sixth have a null key.
    """
    return spark.range(num_rows).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 101) END AS key",
        "TIMESTAMP_NTZ '2024-03-31 02:30' + INTERVAL '0.000001' SECOND * pmod(hash(id), 5) AS at",
        "id",
        "if(id % 5 < 3, NULL, pmod(hash(id, 1), 1000)) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_aggregates_match_window_functions(large_scale_spark, keys):
    df = make_skewed_df(large_scale_spark, 3000)
    scanned = ordered.scan(
        df,
        keys,
        ["at", "id"],
        {
            "highest": ordered.max_before("value"),
            "lowest": ordered.min_before("value"),
            "lowest_later": ordered.min_after("value"),
            "before": ordered.lag_value("value"),
            "after": ordered.lead_value("value"),
        },
        {"total": ordered.running_sum(F.zeroifnull("before"))},
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "highest": F.max("value").over(preceding_window),
            "lowest": F.min("value").over(preceding_window),
            "lowest_later": F.min("value").over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "before": F.lag("value").over(window),
            "after": F.lead("value").over(window),
        }
    ).withColumn("total", F.sum(F.zeroifnull("before")).over(window))
    assert_rows(scanned, collect_rows(expected))


def test_hot_key_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(session, 200_000)
    scanned = ordered.scan(
        df, ["key"], ["at", "id"], {"before": ordered.lag_value("value")}
    )
    partition_stats = scanned.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max("before")
    )
    assert max(row.n for row in partition_stats.collect()) < 0.12 * 200_000


def test_scan_handles_thousands_of_range_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(100_000, numPartitions=2)
    scanned = ordered.scan(df, [], ["id"], {"number": ordered.running_sum(F.lit(1))})
    assert scanned.filter("number = id + 1").count() == 100_000


def test_range_boundaries_are_parsed_once_not_per_row(large_scale_spark):
    df = make_skewed_df(large_scale_spark, 1000)
    scanned = ordered.scan(df, ["key"], ["id"], {"before": ordered.lag_value("value")})
    plan = scanned._jdf.queryExecution().optimizedPlan().toString()
    assert "_chunk" in plan and "from_json" not in plan
