"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. Subtraction and interval division do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postfeed.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A midnight that precedes all data, so integer division always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Month names and format of the forum's displayed post timestamp: "05 février 2024 à 14:03:22".
MONTHS = (
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
).split()
_DISPLAY_TIME_PATTERN = (
    r"(?U)\A\s*([0-9]{2} \p{L}+ (?!0000)[0-9]{4} à [0-9]{2}:[0-9]{2}:[0-5][0-9])\s*\z"
)


def seconds(num_seconds: int) -> Column:
    """Return a day-time interval of ``num_seconds`` seconds."""
    return F.expr(f"make_dt_interval(0, 0, 0, {int(num_seconds)})")


def tick(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from ``_ORIGIN``."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_ORIGIN), seconds(bucket_seconds)
    )


def floor_time(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its time bucket."""
    return F.expr(_ORIGIN) + seconds(bucket_seconds) * tick(timestamp, bucket_seconds)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    elapsed = as_column(end) - as_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def posted_time(shown: ColumnOrName) -> Column:
    """Parse the displayed post timestamp, returning null if it is partial, relative or invalid."""
    parts = F.split(F.regexp_extract(shown, _DISPLAY_TIME_PATTERN, 1), "[ :]")
    day, year, hour, minute, second = (
        F.get(parts, i).try_cast("int") for i in (0, 2, 4, 5, 6)
    )
    month = F.find_in_set(F.get(parts, 1), F.lit(",".join(MONTHS)))
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
