"""Search and rendering of archived posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.render import labelled_text, plain_text, sticker_text
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.items import explode_terms
from postfeed.operators.ranking import first_per_key, top_overall
from postfeed.sources import files
from postfeed.sources.scratch import scratch_path, write_table
from postfeed.sources.tables import SCHEMAS, read_archive, table_path

DEFAULT_NICKNAME = "zorbu_lacet9"
DEFAULT_TERMS = ("plumzard", "quand")


def filter_by_author(posts: DataFrame, nickname: str) -> DataFrame:
    """Return rows matching ``nickname``, including case and whitespace. Duplicates are kept."""
    return posts.filter(F.col("auteur") == nickname)


def author_search(
    spark: SparkSession, source: str, nickname: str = DEFAULT_NICKNAME
) -> DataFrame:
    """List every archived delivery for a nickname."""
    return filter_by_author(read_archive(spark, source), nickname)


def get_first_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` matches by id, with their ``place`` and the ``total`` count."""
    total = matches.agg(F.count("*")).scalar()
    return top_overall(matches, ["id", "received_at"], limit).withColumn("total", total)


def author_search_first10(
    spark: SparkSession, source: str, nickname: str = DEFAULT_NICKNAME, limit: int = 10
) -> DataFrame:
    """Return a nickname's first deliveries, to spot-check the feed for duplicates."""
    return get_first_matches(author_search(spark, source, nickname), limit)


class TermIndex:
    """A persistent inverted index from message terms to the posts that contain them.

    The index is partitioned by post, which avoids shuffling terms and prevents skew from common
    ones. Each file is sorted by term hash, so a search can skip most of its Parquet pages. Updates
    append segments, each recording the archive files it covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._folder = spark, path

    def segments(self) -> int:
        """Return the number of segments, or 0 if the index has not been written yet."""
        return sum(
            name.startswith("segment-")
            for name in files.names(self._spark, self._folder)
        )

    def update(self, archive_path: str) -> None:
        """Index new archive files. Raise ValueError if an indexed file was modified or deleted."""
        segment_id = self.segments()
        listing = self._spark.read.format("binaryFile").load(archive_path)
        new_files = current_files = listing.select("path", "length", "modificationTime")
        if segment_id:
            indexed_files = self._read("files", current_files.schema.toDDL())
            if not indexed_files.subtract(current_files).isEmpty():
                raise ValueError(
                    f"{self._folder} indexes files that changed; use a new folder"
                )
            new_files = current_files.subtract(indexed_files)
        paths = [path for (path,) in new_files.select("path").collect()]

        def write_segment(segment_path: str) -> None:
            archive = self._spark.read.schema(SCHEMAS["forum_posts"]).parquet(*paths)
            posts = deduplicate_posts(archive).withColumn("segment", F.lit(segment_id))
            terms = explode_terms(
                write_table(posts.drop("hour", "stickers"), f"{segment_path}/posts")
            )
            postings = terms.selectExpr(
                "hash(term) AS term_hash", "term", "id", "segment"
            )
            postings.sortWithinPartitions("term_hash").write.parquet(
                f"{segment_path}/terms"
            )
            new_files.write.parquet(f"{segment_path}/files")

        if paths or not segment_id:
            files.write_once(
                self._spark, f"{self._folder}/segment-{segment_id}", write_segment
            )

    def search(self, terms: Sequence[str]) -> DataFrame:
        """Return posts containing all ``terms`` (case-insensitive), with their ``hits`` count."""
        query_terms = sorted({term.lower() for term in terms})
        if not query_terms:
            raise ValueError("give at least one term to search for")
        hit_counts = (
            self._read("terms", "term_hash int, term string, id bigint, segment int")
            .filter(
                F.col("term_hash").isin([F.hash(F.lit(term)) for term in query_terms])
            )
            .filter(F.col("term").isin(query_terms))
            .groupBy("id", "segment")
            .agg(F.expr("count(DISTINCT term) AS terms"), F.expr("count(*) AS hits"))
            .filter(f"terms = {len(query_terms)}")
        )
        posts = self._read("posts", f"{SCHEMAS['forum_posts']}, segment int")
        if self.segments() > 1:
            # Exclude a match if another segment has an earlier delivery of the same post.
            deliveries = posts.join(hit_counts, "id", "left_semi")
            posts = first_per_key(deliveries, ["id"], ["received_at", "segment"])
        matches = posts.join(hit_counts, ["id", "segment"])
        return matches.select("id", "topic", "auteur", "received_at", "hits")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._folder}/segment-*/{table}"
        )


def message_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    terms: Sequence[str] = DEFAULT_TERMS,
) -> DataFrame:
    """Index all messages by term and return the posts that contain every search term.

    If ``output`` contains an index from an earlier run, only new archive files are indexed.
    If the archive no longer exists, the existing index is searched without being updated.
    """
    index = TermIndex(spark, f"{output or scratch_path(spark, 'search')}/index")
    archive_path = table_path(source, "forum_posts")
    if files.exists(spark, archive_path) or not index.segments():
        index.update(archive_path)
    return index.search(terms)


def rendered(archive: DataFrame) -> DataFrame:
    """Render each delivery as plain, labelled and sticker text."""
    return archive.select(
        "id",
        "received_at",
        plain_text().alias("plain"),
        labelled_text().alias("labelled"),
        sticker_text().alias("sticker_text"),
    )


def posts_rendered(spark: SparkSession, source: str) -> DataFrame:
    """Render archived posts in the receiver's plain format and the scraper's labelled format."""
    return rendered(read_archive(spark, source))
