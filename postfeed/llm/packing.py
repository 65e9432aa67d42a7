"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the length histogram, whose size depends only on the sequence
length (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). Each piece is
then assigned a slot based on its rank among pieces of the same length.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postfeed.llm.columns import with_struct_fields
from postfeed.llm.tokens import ID_TYPE
from postfeed.sources.scratch import materialize

# Pieces are ranked in shards, each holding at most about 1 / _NUM_SHARDS of all pieces.
_NUM_SHARDS = 4096


class Placement(NamedTuple):
    """A range of sequences, each holding ``repeat`` same-length pieces starting at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    offset: int
    repeat: int


def plan_packs(histogram: Mapping[int, int], max_length: int) -> list[Placement]:
    """Assign lengths in descending order to the shortest packs with enough remaining capacity.

    Packs that share a pattern are tracked as a range of sequence IDs, which is split when only some
    of them receive a piece. Each length adds at most two patterns, so the plan size does not grow
    with the number of pieces.
    """
    if not all(length and 0 < length <= max_length for length in histogram):
        raise ValueError(f"every length must be between 1 and {max_length}")
    placements: list[Placement] = []
    patterns: list[tuple[int, int, int]] = (
        []
    )  # Min-heap of (tokens used, first sequence ID, count)
    next_id = 0
    for length in sorted(histogram, reverse=True):
        remaining, rank = histogram[length], 0
        allocations: dict[tuple[int, int], list[int]] = {}
        while remaining:
            if patterns and patterns[0][0] + length <= max_length:
                (used_tokens, first_id, count), repeat = heapq.heappop(patterns), 1
                if count > remaining:
                    heapq.heappush(
                        patterns, (used_tokens, first_id + remaining, count - remaining)
                    )
                    count = remaining
            else:
                repeat = min(max_length // length, remaining)
                used_tokens = 0
                first_id = next_id
                count = remaining // repeat
                next_id += count
            allocations.setdefault((first_id, count), [used_tokens, 0])[1] += repeat
            heapq.heappush(patterns, (used_tokens + repeat * length, first_id, count))
            remaining -= repeat * count
        for (first_id, count), (offset, repeat) in allocations.items():
            placements.append(Placement(length, rank, first_id, count, offset, repeat))
            rank += repeat * count
    return placements


def pack_pieces(pieces_df: DataFrame, max_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0, hold at most ``max_length`` tokens and have no gaps. Ties on
    length are broken by ``doc_id`` and ``start``, so the result does not depend on partitioning.
    Pieces with a null or duplicate ID each get their own slot. Raises ``ValueError`` if a length is
    null or out of range.
    """
    spark = pieces_df.sparkSession
    df = materialize(pieces_df).select(
        F.col("length").cast("long"), F.struct("*").alias("piece")
    )
    histogram = dict(df.groupBy("length").count().limit(max_length + 1).collect())
    columns = np.array(plan_packs(histogram, max_length), np.int64).reshape(-1, 6).T
    # At most 2 * max_length patterns, each with fewer than sqrt(2 * max_length) distinct lengths.
    plan_df = F.broadcast(
        spark.createDataFrame(pa.table(list(columns), Placement._fields))
    )

    joined_df = _with_ranks(df, histogram, max_length).join(plan_df, "length")
    assigned_df = joined_df.withColumn("turn", F.expr("rank - first_rank"))
    assigned_df = assigned_df.filter("turn >= 0 AND turn < sequences * repeat")
    piece = (
        F.col("piece")
        .withField("sequence_id", F.expr("first_sequence + turn DIV repeat"))
        .withField("offset", F.expr("offset + turn % repeat * length"))
    )
    return assigned_df.select(piece.alias("piece")).select("piece.*")


def _with_ranks(
    df: DataFrame, histogram: Mapping[int, int], max_length: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length, sharding frequent lengths to avoid skew."""
    total = sum(histogram.values()) or 1
    shard_counts = [
        1 + histogram.get(length, 0) * _NUM_SHARDS // total
        for length in range(max_length + 1)
    ]
    num_shards = F.from_json(F.lit(str(shard_counts)), "array<int>")[
        F.col("length").cast("int")
    ]
    sharded_df = df.withColumn(
        "shard", F.pmod(F.xxhash64("piece.doc_id", "piece.start"), num_shards)
    )
    # At most _NUM_SHARDS + max_length rows, so the shard offsets are small enough to broadcast.
    sizes_df = sharded_df.groupBy("length", "shard").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    offsets_df = sizes_df.select(
        "length", "shard", (running_total - F.col("count")).alias("before")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = F.col("before") + F.row_number().over(shard_window) - 1
    return sharded_df.join(F.broadcast(offsets_df), ["length", "shard"]).withColumn(
        "rank", rank
    )


def build_sequences(
    packed_df: DataFrame, max_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into training sequences. The input must include ``ids``.

    Returns one row per ``sequence_id``, with ``ids`` padded to ``max_length`` and the pieces'
    ``doc_ids`` and ``lengths`` in order, from which attention masks can be derived.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    token_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    fields = F.struct(
        F.rpad(token_ids, max_length * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.length").alias("lengths"),
    )
    return with_struct_fields(sequences_df, fields).drop("members")
