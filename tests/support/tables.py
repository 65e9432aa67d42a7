"""Read and write Parquet test tables without Spark."""

import json
import uuid
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us")
_PAGES = {"fetch_id": _NUMBER, "fetched_at": _TIME, "url": _TEXT, "html": _TEXT}

TABLE_SCHEMAS = {
    "forum_posts": {
        "id": _NUMBER,
        "hour": _TEXT,
        "topic": _TEXT,
        "auteur": _TEXT,
        "message": _TEXT,
        "stickers": pa.list_(_TEXT),
        "received_at": _TIME,
    },
    "feed_lines": {"line_id": _NUMBER, "received_at": _TIME, "line": _TEXT},
    "topic_polls": {
        "poll_id": _NUMBER,
        "polled_at": _TIME,
        "url": _TEXT,
        "topic": _TEXT,
        "post_ids": pa.list_(_NUMBER),
    },
    "topic_pages": _PAGES,
    "listing_pages": _PAGES,
    "bookmarks": {"topic": _TEXT, "last_id": _NUMBER},
    "saved_counts": {"kind": _TEXT, "item": _TEXT, "n": pa.int32()},
    "watched_authors": {"auteur": _TEXT, "added_at": _TIME},
}

NOON = datetime(2024, 2, 5, 12)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table, and create other missing tables as empty."""
    for name, columns in TABLE_SCHEMAS.items():
        table_dir = Path(folder) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Streaming sources ignore hidden files, so write then rename to avoid partial reads.
            temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
                temp_path,
            )
            temp_path.rename(table_dir / temp_path.name[1:])
    return str(folder)


@cache
def read_rows(folder: str, name: str) -> list[dict]:
    """Read a table's rows. The result is cached, so the table must not change afterwards."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_feed_line(line_id: int, received_at: datetime = NOON, **post) -> dict:
    """Build a ``feed_lines`` row from the given post fields. The post ID defaults to ``line_id``."""
    line = json.dumps({"id": str(line_id), **post})
    return {"line_id": line_id, "received_at": received_at, "line": line}
