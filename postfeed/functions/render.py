"""Text formatters for posts, using the hour, topic, auteur, message and stickers columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _coalesce_with_default(name: str, default: str) -> Column:
    return F.coalesce(name, F.lit(default))


def _join_stickers(separator: str) -> Column:
    """Join the stickers with ``separator``, returning null if there are none."""
    return F.when(
        F.array_size("stickers") > 0, F.array_join("stickers", separator, "null")
    )


def plain_text() -> Column:
    """Render a post in the receiver's format: one line per field, then one per sticker."""
    fields = [
        _coalesce_with_default(name, "null")
        for name in ("hour", "topic", "auteur", "message")
    ]
    return F.concat_ws("\n", *fields, _join_stickers("\n"))


def sticker_text() -> Column:
    """Concatenate the stickers into one string, with a space after each."""
    return F.coalesce(F.concat(_join_stickers(" "), F.lit(" ")), F.lit(""))


def labelled_text() -> Column:
    """Render the scraper's log format: labelled title and nickname, message, stickers and time."""
    quoted = F.transform(
        "stickers", lambda sticker: F.concat(F.lit("'"), sticker, F.lit("'"))
    )
    sticker_list = F.concat(F.lit("["), F.array_join(quoted, ", ", "None"), F.lit("]"))
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Topic: "), _coalesce_with_default("topic", "None")),
        F.concat(F.lit("Pseudo: "), _coalesce_with_default("auteur", "None")),
        _coalesce_with_default("message", "None"),
        F.coalesce(sticker_list, F.lit("None")),
        _coalesce_with_default("hour", "None"),
    )
