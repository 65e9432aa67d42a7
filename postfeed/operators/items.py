"""Extract, count and rank leaderboard items: stickers, authors, words and topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfeed.functions.text import MIN_WORD_LENGTH, is_word, pieces, raw_terms
from postfeed.functions.urls import STICKER_PREFIX, is_hosted
from postfeed.operators.ranking import top_by_count

# The number of entries on each leaderboard.
BOARD_SIZES = {"sticker": 15, "author": 10, "word": 15, "topic": 10}
# The post column that each leaderboard reads.
_FIELD_BY_KIND = {
    "sticker": "stickers",
    "author": "auteur",
    "word": "message",
    "topic": "topic",
}


@dataclass(frozen=True)
class BoardRules:
    """Leaderboard configuration: enabled boards, their sizes, and the sticker and word filters."""

    sizes: Mapping[str, int] = field(default_factory=BOARD_SIZES.copy)
    prefix: str = STICKER_PREFIX
    min_length: int = MIN_WORD_LENGTH

    def __post_init__(self) -> None:
        if not self.sizes or not self.sizes.keys() <= BOARD_SIZES.keys():
            raise ValueError(
                f"boards must be among {list(BOARD_SIZES)}, not {list(self.sizes)}"
            )
        if min(self.sizes.values()) < 1:
            raise ValueError("a board needs at least one place")

    @property
    def longest(self) -> int:
        """The size of the largest leaderboard."""
        return max(self.sizes.values())

    def on_board(self) -> Column:
        """Return a predicate for whether ``place`` is within the leaderboard size for ``kind``."""
        cases = " ".join(
            f"WHEN '{kind}' THEN {int(size)}" for kind, size in self.sizes.items()
        )
        return F.expr(f"place <= CASE kind {cases} END")

    def without_uncounted(self, posts: DataFrame) -> DataFrame:
        """Drop the post columns that no enabled leaderboard uses."""
        return posts.drop(
            "id",
            "hour",
            *[_FIELD_BY_KIND[kind] for kind in _FIELD_BY_KIND.keys() - self.sizes],
        )


DEFAULT_RULES = BoardRules()


def explode_items(posts: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Explode posts into one row per leaderboard item occurrence, adding ``kind`` and ``item``.

    All kinds are extracted in a single pass. A null author or topic is treated as a regular item.
    """
    candidates = {
        "sticker": F.col("stickers"),
        "author": F.array("auteur"),
        "word": pieces("message"),
        "topic": F.array("topic"),
    }
    filters = {
        "word": is_word("item", rules.min_length),
        "sticker": is_hosted("item", rules.prefix),
    }
    if len(rules.sizes) == 1:
        [kind] = rules.sizes
        items = posts.withColumns(
            {"kind": F.lit(kind), "item": F.explode(candidates[kind])}
        )
        return items.filter(filters.get(kind, F.lit(True)))
    kind_structs = [
        F.struct(F.lit(kind).alias("kind"), candidates[kind].alias("item"))
        for kind in rules.sizes
    ]
    is_counted = (
        F.when(F.expr("kind = 'word'"), filters["word"])
        .when(F.expr("kind = 'sticker'"), filters["sticker"])
        .otherwise(True)
    )
    return (
        posts.select("*", F.inline(F.array(*kind_structs)))
        .withColumn("item", F.explode("item"))
        .filter(is_counted)
    )


def explode_words(posts: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Explode messages into one row per occurrence of a ``word`` that meets ``min_length``."""
    return posts.withColumn("word", F.explode(pieces("message"))).filter(
        is_word("word", min_length)
    )


def explode_terms(posts: DataFrame) -> DataFrame:
    """Explode messages into one row per lowercased ``term`` (a sequence of letters or digits)."""
    terms = posts.withColumn("term", F.explode(raw_terms("message")))
    return terms.withColumn("term", F.lower("term"))


def with_stickers(posts: DataFrame, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Explode posts into one row per occurrence of a hosted ``sticker``."""
    return posts.withColumn("sticker", F.explode("stickers")).filter(
        is_hosted("sticker", prefix)
    )


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``n``. On a stream, this is a running count whose state never expires."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS n"))


def rank_boards(counts: DataFrame, rules: BoardRules) -> DataFrame:
    """Rank ``item`` counts within each ``kind`` and keep the leaderboard rows with their ``place``."""
    return truncate_boards(top_by_count(counts, ["kind"], "item", rules.longest), rules)


def truncate_boards(ranked: DataFrame, rules: BoardRules) -> DataFrame:
    """Truncate each ranking to its leaderboard size and sort the small result in one partition."""
    top_rows = ranked.filter(rules.on_board()).selectExpr(
        "kind", "place", "* EXCEPT (kind, place)"
    )
    return top_rows.coalesce(1).sortWithinPartitions("kind", "place")


def format_single_board(boards: DataFrame, item_name: str) -> DataFrame:
    """Project leaderboard rows of a single kind to (place, ``item_name``, n)."""
    return boards.selectExpr("place", f"item AS {item_name}", "n")
