"""The feed's wire format: UTF-8 text with one post per line, as a JSON object."""

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions import with_column_evaluated_once
from postfeed.sources.tables import POST_FIELDS, SCHEMAS, file_stream, stream_table

REJECTION_REASONS = ("empty", "malformed", "bad_id")
QUARANTINE_SCHEMA = f"{SCHEMAS['feed_lines']}, reason string"

# from_json stops after the first JSON value and would accept two concatenated posts. Each line is
# therefore wrapped in a frame whose end sentinel is reached only if the line is exactly one value.
# The sentinel is random so that input data cannot spoof it.
_END_SENTINEL = secrets.token_hex(8)
_FRAME_OPEN = '{"framed":['
_FRAME_CLOSE = ',{"id":"' + _END_SENTINEL + '"}]}'
# Read the id as a string because it may be quoted or unquoted. Read stickers as a variant so that
# a string value can be distinguished from null.
_FRAME_SCHEMA = """
    framed array<struct<
        id string, hour string, topic string, auteur string, message string, stickers variant>>,
    broken string"""
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_STICKERS_EXPR = "try_cast(post.stickers AS array<string>)"

# The parser would normalize numbers such as 1e2 or -0. In the few lines that may contain one,
# numbers are wrapped in marker-delimited strings before parsing. Only valid values are quoted, so
# invalid lines stay invalid.
_NUMBER_MARKER = secrets.token_hex(8)
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
_NUMBER_PREFIX_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
_MARKED_LINE_EXPR = f"""
    if(line RLIKE r'{_LOSSY_NUMBER_PATTERN}',
       regexp_replace(line, r'{_NUMBER_PREFIX_PATTERN}{_NUMBER_PATTERN}', '$1"{_NUMBER_MARKER}<$2>{_NUMBER_MARKER}"'),
       line)"""


def _strip_number_markers(expr: str) -> str:
    pattern = f'"?{_NUMBER_MARKER}<|>{_NUMBER_MARKER}"?'
    return f"if(contains({expr}, '{_NUMBER_MARKER}'), regexp_replace({expr}, '{pattern}', ''), {expr})"


_REJECTION_REASON_EXPR = rf"""
    CASE WHEN frame.broken IS NULL AND post IS NOT NULL
              AND array_size(frame.framed) = 2 AND get(frame.framed, 1).id = '{_END_SENTINEL}'
              AND (post.stickers IS NULL OR is_variant_null(post.stickers)
                   OR {_STICKERS_EXPR} IS NOT NULL)
             THEN if({_strip_number_markers("post.id")} RLIKE r'\A[0-9]{{1,18}}\z', NULL, 'bad_id')
         WHEN line RLIKE r'\A[ \t]*\z' THEN 'empty'
         ELSE 'malformed' END"""


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into post columns, adding a rejection ``reason`` if it is invalid.

    A valid line is exactly one strict JSON object whose id is 1 to 18 digits, quoted or not, and
    whose stickers are an array, null or absent. Absent fields are null; unknown ones are ignored.
    Non-string values in string fields become compact JSON, preserving the original number format.
    """
    framed = F.concat(
        F.lit(_FRAME_OPEN), F.expr(_MARKED_LINE_EXPR), F.lit(_FRAME_CLOSE)
    )
    frame = F.from_json(framed, _FRAME_SCHEMA, _STRICT_JSON)
    parsed = with_column_evaluated_once(lines, "frame", frame).selectExpr(
        "*", "get(frame.framed, 0) AS post"
    )
    return parsed.selectExpr(
        *lines.columns,
        f"try_cast({_strip_number_markers('post.id')} AS bigint) AS id",
        *[
            f"{_strip_number_markers(f'post.{name}')} AS {name}"
            for name in POST_FIELDS[1:-1]
        ],
        f"transform({_STICKERS_EXPR}, sticker -> {_strip_number_markers('sticker')}) AS stickers",
        f"{_REJECTION_REASON_EXPR} AS reason",
    )


def clear_valid_raw_lines(decoded: DataFrame) -> DataFrame:
    """Set ``line`` to null on valid rows, halving the size of decoded data that must be stored."""
    return decoded.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded posts, each with its line id and arrival time."""
    return decoded.filter("reason IS NULL").drop("line", "reason")


def select_rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return the invalid lines, unchanged, with their rejection reasons."""
    return decoded.filter("reason IS NOT NULL").select(
        "line_id", "received_at", "line", "reason"
    )


def encode_line() -> Column:
    """Serialize a post to JSON: all six fields in order, the id quoted, non-ASCII text unescaped."""
    fields = F.struct(F.col("id").cast("string").alias("id"), *POST_FIELDS[1:])
    return F.to_json(fields, {"ignoreNullFields": "false"}).alias("line")


def stream_feed(spark: SparkSession, source: str, ordered: bool = False) -> DataFrame:
    """Read the raw feed as a stream of (line_id, received_at, line).

    ``source`` is a data folder or Parquet table (see ``stream_table``), or ``lines:<folder>`` for
    text files. Text files have no ids or arrival times, so ``received_at`` is the file modification
    time and ``line_id`` is a hash of the file path plus an offset. Ids increase within a file.
    """
    source = str(source)
    if not source.startswith("lines:"):
        return stream_table(spark, source, "feed_lines", ordered)
    text_stream = file_stream(spark, ordered).text(
        source.removeprefix("lines:"), recursiveFileLookup=True
    )
    # Id ranges do not overlap across splits: a split has no more lines than bytes, and only the
    # first split reads a line that begins exactly at its start offset.
    base_id = F.expr(
        "shiftrightunsigned(xxhash64(_metadata.file_path), 2)"
        " + _metadata.file_block_start + least(_metadata.file_block_start, 1)"
    )
    mtime_interval = (
        "INTERVAL '0.000001' SECOND * unix_micros(_metadata.file_modification_time)"
    )
    return text_stream.select(
        _add_row_offsets(base_id).alias("line_id"),
        F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {mtime_interval} AS received_at"),
        F.col("value").alias("line"),
    )


def _add_row_offsets(base_id: Column) -> Column:
    """Add a zero-based offset within each run of equal values, as streams lack ``row_number``."""

    def add_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run_value, run_length = None, 0
        for batch in batches:
            values = batch.to_numpy()
            for run in filter(
                len, np.split(values, np.flatnonzero(np.diff(values)) + 1)
            ):
                run_value, run_length = run[0], run_length * (
                    run[0] == run_value
                ) + len(run)
                yield pa.array(run + np.arange(run_length - len(run), run_length))

    # Mark the UDF nondeterministic to prevent filter pushdown, which would change the offsets.
    return F.arrow_udf(add_offsets, "bigint").asNondeterministic()(base_id)
