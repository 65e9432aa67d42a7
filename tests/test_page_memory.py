"""Tests that synthetic pages are parsed in small batches, regardless of how many a task reads."""

import tracemalloc

import pyarrow as pa
import pytest

from postfeed.jobs import all_jobs
from postfeed.sources import pages
from postfeed.sources.tables import SCHEMAS
from tests.support.tables import NOON, write_tables

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
JOBS = [
    "stream_pages_to_boards",
    "scrape_to_feed",
    "page_links",
    "archive_backfill_from_pages",
]


def test_large_batch_is_parsed_with_bounded_memory(spark, monkeypatch):
    df = spark.createDataFrame([], SCHEMAS["topic_pages"])
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, parse, schema: parse)
    page = {"fetched_at": NOON, "url": "u", "html": "<p>" + "made up " * 5000}
    batch = pa.RecordBatch.from_pylist([{"fetch_id": n, **page} for n in range(1000)])
    parse = pages.read_blocks(df)
    list(parse([batch.slice(0, 1)]))
    tracemalloc.start()
    fetch_ids = [
        fetch_id for rows in parse([batch]) for fetch_id in rows["fetch_id"].to_pylist()
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert fetch_ids == list(range(1000))
    assert peak_bytes < batch.nbytes / 10


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "12345")
    pages.read_blocks(session.createDataFrame([], SCHEMAS["topic_pages"]))
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "12345"


@pytest.mark.parametrize("name", JOBS)
def test_job_reads_pages_in_small_arrow_batches(spark, tmp_path, monkeypatch, name):
    dataframe_cls = type(spark.range(0))
    batch_limits = set()
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        batch_limits.add(df.sparkSession.conf.get(MAX_BATCH_BYTES_KEY))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    page_rows = [{"fetch_id": 1, "fetched_at": NOON, "url": "u", "html": "<p>made up"}]
    source = write_tables(tmp_path, topic_pages=page_rows, listing_pages=page_rows)
    assert all_jobs()[name](spark.newSession(), source).count() == 0
    assert batch_limits == {str(4 << 20)}
