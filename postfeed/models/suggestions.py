"""Suggest stickers from message text.

A sticker's score is its prior (its share of all posts) plus, for each term in the message, how much
more often it appears in posts with that term. The model keeps only associations that pass a
significance test, whose threshold ``min_z`` is in standard deviations above chance.
"""

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.text import raw_terms
from postfeed.functions.urls import STICKER_PREFIX, hosted
from postfeed.models.holdout import holdout_start, ensure_saved_model
from postfeed.operators.baskets import split_into_tiles
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.items import count_by
from postfeed.operators.joins import null_safe_join
from postfeed.operators.ranking import top_per_group
from postfeed.sources.scratch import materialize, write_table
from postfeed.sources.tables import read_archive

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_Z = 2.0

# Pseudo-count added to each term's post count, which discounts evidence from rare terms.
_SMOOTHING_POSTS = 50

# Approximate number of message terms, and of associations, that one task scores.
TILE_ENTRIES = 2_000_000
_MIN_TERMS_PER_TASK = 20_000
_CANDIDATE_BATCH_SIZE = 250_000

_SCORES_SCHEMA = pa.schema(
    {"row": pa.int64(), "column": pa.int64(), "score": pa.float64()}
)


def _distinct_terms() -> Column:
    return F.array_distinct(raw_terms(F.expr("lower(coalesce(message, ''))")))


def train_model(posts: DataFrame, path: str, min_z: float = MIN_Z) -> None:
    """Train and save a model on ``posts``, each with a message and distinct hosted ``stickers``."""
    sticker = F.explode("stickers").alias("sticker")
    prior = (F.col("n") / posts.agg(F.count("*")).scalar()).alias("prior")
    priors = count_by(posts.select(sticker), "sticker").select("sticker", prior)
    priors = write_table(priors, f"{path}/priors")

    # Group identical posts so that each is tokenized only once.
    distinct_posts = count_by(posts, "message", "stickers")
    tokenized = materialize(
        distinct_posts.select(_distinct_terms().alias("terms"), "stickers", "n")
    )
    term = F.explode("terms").alias("term")
    pairs = (
        split_into_tiles(tokenized, "terms", "stickers")
        .select("*", term)
        .select("term", sticker, "n")
    )
    cooccurrences = pairs.groupBy("term", "sticker").agg(F.sum("n").alias("n"))
    term_posts = (
        tokenized.select(term, "n").groupBy("term").agg(F.sum("n").alias("term_posts"))
    )
    # The significance test implies this filter; applying it early drops most pairs before joining.
    candidates = cooccurrences.filter(F.col("n") > min_z)
    significant = (
        null_safe_join(
            null_safe_join(candidates, term_posts, ["term"]), priors, ["sticker"]
        )
        .withColumn("expected", F.expr("term_posts * prior"))
        .filter(F.expr("(n - expected) / sqrt(expected + 1)") >= min_z)
        .withColumn(
            "evidence", F.expr(f"(n - expected) / (term_posts + {_SMOOTHING_POSTS})")
        )
    )
    significant.select("term", "sticker", "evidence", "prior").write.parquet(
        f"{path}/associations"
    )


def _top_k_indices_per_row(row: np.ndarray, score: np.ndarray, size: int) -> np.ndarray:
    """Return the indices of the top ``size`` scores per sorted ``row``. Ties go to the earliest."""
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    lengths = np.diff(starts, append=len(row))
    remaining = score.copy()
    top_indices = [starts[:0]]
    for rank in range(min(size, lengths.max(initial=0))):
        max_indices = np.flatnonzero(
            remaining == np.maximum.reduceat(remaining, starts).repeat(lengths)
        )
        top_indices.append(
            max_indices[np.searchsorted(max_indices, starts)][lengths > rank]
        )
        remaining[top_indices[-1]] = -np.inf
    return np.concatenate(top_indices)


def _score_top_stickers(
    terms: pa.Array, stickers: pa.Table, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``column`` and ``score`` of the top ``stickers`` for each ``row`` of ``terms``."""
    associations = stickers["links"].combine_chunks()
    prior = stickers["prior"].to_numpy()
    encoded_terms = associations.flatten().field("term").dictionary_encode()
    term_order = np.argsort(encoded_terms.indices.to_numpy(), kind="stable")
    columns = associations.value_parent_indices().to_numpy()[term_order]
    evidence = associations.flatten().field("evidence").to_numpy()[term_order]
    # The last entry is a sentinel for unknown terms and has no stickers.
    stickers_per_term = np.append(np.bincount(encoded_terms.indices.to_numpy()), 0)
    offsets = stickers_per_term.cumsum() - stickers_per_term

    term_ids = (
        pc.index_in(terms.flatten(), encoded_terms.dictionary).fill_null(-1).to_numpy()
    )
    rows = terms.value_parent_indices().to_numpy()
    batch_ids = (
        np.bincount(rows, stickers_per_term[term_ids]).cumsum() // _CANDIDATE_BATCH_SIZE
    )[rows]
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(rows)]
    ):
        lengths = stickers_per_term[term_ids[start:end]]
        indices = (offsets[term_ids[start:end]] - lengths.cumsum() + lengths).repeat(
            lengths
        )
        indices += np.arange(len(indices))
        cells = (rows[start:end] * len(prior)).repeat(lengths) + columns[indices]
        order = np.argsort(cells, kind="stable")
        cell_starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
        row, column = np.divmod(cells[order[cell_starts]], len(prior))
        # Round so that floating-point summation order does not affect ties.
        score = np.rint(
            (prior[column] + np.add.reduceat(evidence[indices[order]], cell_starts))
            * 1e12
        )
        top_indices = _top_k_indices_per_row(row, score, size)
        yield pa.record_batch(
            [row[top_indices], column[top_indices], score[top_indices]], _SCORES_SCHEMA
        )


def suggest_stickers(
    messages: DataFrame, path: str, size: int = 5, tile_entries: int = TILE_ENTRIES
) -> DataFrame:
    """Return the top ``size`` stickers for each (id, message) row, as the array ``suggested``.

    Stickers without evidence score only their prior, so only the most common of them can qualify.

    Common terms gain ever more associations as the archive grows, so the full candidate set is
    never shuffled. Messages are hashed into blocks and stickers into shards, each with at most
    about ``tile_entries`` terms. Every block is scored against every shard, and each task emits
    only its top results.
    """
    spark = messages.sparkSession
    priors = spark.read.schema("sticker string, prior double").parquet(f"{path}/priors")
    schema = "term string, sticker string, evidence double, prior double"
    associations = spark.read.schema(schema).parquet(f"{path}/associations")
    # Add the empty term to every message so the most common stickers are always candidates.
    top_priors = priors.orderBy(F.desc("prior"), "sticker").limit(size)
    all_associations = associations.union(
        top_priors.selectExpr("''", "sticker", "0D", "prior")
    )
    tokenized = materialize(
        messages.select("id", F.array_append(_distinct_terms(), "").alias("terms"))
    )

    num_terms = tokenized.agg(F.sum(F.size("terms"))).first()[0] or 1
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_terms // _MIN_TERMS_PER_TASK
    )
    num_blocks = max(math.ceil(num_terms / tile_entries), parallelism)
    num_shards = associations.count() // tile_entries + 1
    stickers = all_associations.groupBy("sticker").agg(
        F.expr("max(prior) AS prior"),
        F.expr("collect_list(struct(term, evidence)) AS links"),
    )

    def group_by_tile(
        df: DataFrame, start_expr: str, count: int, step: int
    ) -> GroupedData:
        tiles = F.expr(
            f"explode(sequence({start_expr}, {start_expr} + {(count - 1) * step}, {step}))"
        )
        replicated = df.withColumn("tile", tiles).repartition(
            2 * num_blocks * num_shards, "tile"
        )
        return replicated.groupBy("tile")

    def score_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("sticker")
        terms = block["terms"].combine_chunks()
        batches = (
            _score_top_stickers(terms, shard, size)
            if block.num_rows and shard.num_rows
            else []
        )
        scores = pa.Table.from_batches(batches, _SCORES_SCHEMA)
        ids = block["id"].take(scores["row"])
        names = shard["sticker"].take(scores["column"])
        return pa.table({"id": ids, "sticker": names, "score": scores["score"]})

    by_block = group_by_tile(
        tokenized, f"pmod(xxhash64(id), {num_blocks}) * {num_shards}", num_shards, 1
    )
    by_shard = group_by_tile(
        stickers, f"pmod(xxhash64(sticker), {num_shards})", num_blocks, num_shards
    )
    output_schema = f"id {tokenized.schema['id'].dataType.simpleString()}, sticker string, score double"
    scored = by_block.cogroup(by_shard).applyInArrow(score_tile, output_schema)
    top_stickers = top_per_group(scored, ["id"], [F.desc("score"), "sticker"], size)
    suggested = F.expr(
        "sort_array(collect_list(struct(place, sticker))).sticker AS suggested"
    )
    return top_stickers.groupBy("id").agg(suggested)


def sticker_from_text(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    size: int = 5,
    prefix: str = STICKER_PREFIX,
    min_z: float = MIN_Z,
) -> DataFrame:
    """Suggest stickers for the test week's messages, and mark posts that contain one as hits."""
    posts = deduplicate_posts(read_archive(spark, source))
    is_test = F.col("received_at") >= holdout_start(posts, "received_at")
    stickers = F.array_distinct(hosted("stickers", prefix)).alias("stickers")
    posts = posts.select("id", "received_at", "message", stickers)
    posts = materialize(posts.filter("size(stickers) > 0"))
    path = ensure_saved_model(
        spark,
        model,
        lambda output_path: train_model(posts.filter(~is_test), output_path, min_z),
    )
    test_posts = posts.filter(is_test)
    predictions = test_posts.join(
        suggest_stickers(test_posts, path, size), "id", "left"
    )
    return predictions.withColumn(
        "suggested", F.coalesce("suggested", F.array())
    ).selectExpr("id", "suggested", "arrays_overlap(suggested, stickers) AS hit")
