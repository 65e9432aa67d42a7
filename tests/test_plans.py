"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.joins import with_group_totals
from postfeed.operators.ranking import top_per_group
from postfeed.plans.archive.feed import posts_parse
from postfeed.plans.archive.search import author_search
from postfeed.plans.boards import standings
from postfeed.plans.content.stickers import sticker_hosts
from postfeed.sources.tables import read_archive


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_executed_plan(df))
    return {column.partition("#")[0] for scan in scans for column in scan.split(",")}


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (standings.top_stickers, {"stickers"}),
        (standings.top_authors, {"auteur"}),
        (standings.top_words, {"message"}),
        (standings.top_topics, {"topic"}),
        (sticker_hosts, {"id", "received_at", "stickers"}),
    ],
)
def test_scan_prunes_unused_columns(spark, odd_dir, job, columns):
    assert get_scanned_columns(job(spark, odd_dir)) == columns


@pytest.mark.parametrize("size", [15, 2000])
def test_leaderboard_uses_per_partition_top_k_for_any_size(spark, odd_dir, size):
    plan = get_executed_plan(standings.top_words(spark, odd_dir, size=size))
    assert f"TakeOrderedAndProject(limit={size}" in plan and plan.count("Generate") == 1


def test_top_per_group_ranks_in_two_stages_for_large_limits(spark):
    ranked_df = top_per_group(
        spark.range(9000).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 2000
    )
    assert get_executed_plan(ranked_df).count("Window [") == 2
    assert sorted(ranked_df.collect()) == sorted(
        (n % 2, n, n // 2 + 1) for n in range(4000)
    )


def test_archive_leaderboards_need_one_additional_archive_scan(spark, odd_dir):
    execution = standings.build_boards_with_dedup_counts(
        read_archive(spark, odd_dir)
    )._jdf.queryExecution()
    scans = execution.sparkPlan().collectLeaves()
    paths = [
        scans.apply(i).relation().location().rootPaths() for i in range(scans.size())
    ]
    assert sum("forum_posts" in path.toString() for path in paths) == 1


def test_author_filter_is_pushed_down(spark, odd_dir):
    assert "EqualTo(auteur,ann)" in get_executed_plan(
        author_search(spark, odd_dir, "ann")
    )


def test_json_is_parsed_once_without_python_udfs(spark, odd_dir):
    plan = get_executed_plan(posts_parse(spark, odd_dir).filter("auteur = 'ann'"))
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_posts_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(
        deduplicate_posts(read_archive(spark, odd_dir)).filter("topic IS NOT NULL")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_group_totals_join_splits_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    key_expr = "if(id % 3 = 0, NULL, id % 1000) AS key"
    skewed_df = session.range(300_000).selectExpr(key_expr, "hash(id) AS x")
    joined_df = with_group_totals(skewed_df, ["key"], n=F.count("*")).agg(
        F.sum("n"), F.max("x")
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)
