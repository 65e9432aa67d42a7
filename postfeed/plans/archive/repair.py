"""Recovery of posts from malformed feed lines."""

import json
import re
import sys
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.operators.joins import null_safe_join
from postfeed.sources.feed import accepted, decode_lines, clear_valid_raw_lines
from postfeed.sources.scratch import materialize, write_table
from postfeed.sources.tables import read_table

# Pickle this module by value so executors can run the UDF without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OBJECT_START = re.compile(r'\{\s*"')
_SCALAR_STICKER_PATTERN = r'("stickers"\s*:\s*)("(?:[^"\\]++|\\.)*+")'


def _extract_json_objects(line: str) -> list[str]:
    """Return the outermost complete JSON objects in ``line``."""
    objects, end, decoder = [], 0, json.JSONDecoder()
    for start in (match.start() for match in _OBJECT_START.finditer(line)):
        if start >= end:
            with suppress(ValueError, RecursionError):
                end = decoder.raw_decode(line, start)[1]
                objects.append(line[start:end])
    return objects


def _extract_json_objects_batch(lines: pa.Array) -> pa.Array:
    objects = [_extract_json_objects(line or "") for line in lines.to_pylist()]
    return pa.array(objects, pa.list_(pa.string()))


def recover_posts(lines: DataFrame) -> DataFrame:
    """Recover complete posts from malformed lines, without inferring missing data.

    A dropped connection can concatenate several posts or fragments on one line, and some senders
    encode a single sticker as a string instead of an array. Every complete object is parsed, so one
    line may yield several rows. ``is_missing`` is true if no valid line contains the post.
    """
    decoded = clear_valid_raw_lines(decode_lines(lines))
    validated = materialize(
        decoded.select("line_id", "received_at", "line", "id", "reason")
    )
    malformed = validated.filter("reason = 'malformed'")
    objects = F.explode(
        F.arrow_udf(_extract_json_objects_batch, "array<string>")("line")
    ).alias("line")
    extracted = malformed.select("line_id", "received_at", objects)
    normalized = extracted.withColumn(
        "line", F.regexp_replace("line", _SCALAR_STICKER_PATTERN, "$1[$2]")
    )
    repaired = accepted(decode_lines(normalized))
    valid_ids = (
        validated.filter("reason IS NULL")
        .selectExpr("id", "false AS is_missing")
        .distinct()
    )
    return null_safe_join(repaired, valid_ids, ["id"], "left").fillna(
        {"is_missing": True}
    )


def quarantine_repair(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recover and write posts from concatenated lines and lines with a scalar sticker value."""
    return write_table(recover_posts(read_table(spark, source, "feed_lines")), output)
