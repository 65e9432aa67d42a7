"""Word vectors and nearest-neighbour search, to explain the slang on the word board.

Each word is represented by its positive pointwise mutual information (PPMI) with its context terms.
The exact weights are randomly projected into a fixed number of slots, which preserves the angles
between words to the same precision for any vocabulary size, then reduced to their principal
components. Unlike Word2Vec, whose vocabulary must fit on one machine, this stays distributed.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.text import is_word, raw_terms
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.joins import null_safe_join, with_group_totals
from postfeed.operators.ordered import running_sum, scan
from postfeed.operators.ranking import top_per_group
from postfeed.session import set_default_arrow_batch_size, shuffle_partitions
from postfeed.sources.scratch import IterationCheckpointer, materialize
from postfeed.sources.tables import read_archive

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTEXT_SLOTS = 1024

# Approximate number of (word, context) counts per bucket when computing weights.
_PAIRS_PER_BUCKET = 2_000_000

_SIGNATURE_BITS = 48
# Number of words sampled to measure recall. Their exact neighbours come from a full scan.
_PROBE_WORDS = 500
_FIRST_ORDERINGS, _MOST_ORDERINGS_AT_ONCE = 4, 64

_PAIR_SCHEMA = "word string, neighbour string, similarity double"


def _build_context_features(
    posts: DataFrame, window_size: int, slots: int
) -> DataFrame:
    """Return the hashed context ``slots`` and their weights for each long, lower-cased word.

    The context spans ``window_size`` terms on each side. Pairs far outnumber terms, so they are
    shuffled as arrays, one row per word. Weights are computed per bucket of words, using only the
    totals of the contexts in that bucket.
    """
    set_default_arrow_batch_size(posts.sparkSession)
    tokenized = posts.select(raw_terms(F.lower("message")).alias("terms")).select(
        F.transform("terms", lambda term: F.when(is_word(term), term)).alias("words"),
        F.transform("terms", lambda term: F.xxhash64(term)).alias("hashes"),
    )
    schema = "word string, pairs bigint, contexts array<bigint>, counts array<bigint>"
    partial_counts = tokenized.mapInArrow(
        lambda batches: (_count_cooccurrences(batch, window_size) for batch in batches),
        schema,
    )
    partial_counts = materialize(partial_counts)
    num_buckets = (
        partial_counts.agg(F.sum("pairs")).first()[0] or 0
    ) // _PAIRS_PER_BUCKET + 1
    bucket = F.pmod(F.xxhash64("word"), num_buckets).alias("bucket")
    pair = F.inline(F.arrays_zip("contexts", "counts")).alias("context", "n")

    # Pre-aggregate very frequent words, whose many partial counts would skew their buckets.
    pair_counts = partial_counts.groupBy("word").agg(F.sum("pairs").alias("pairs"))
    hot_words = materialize(
        pair_counts.filter(F.col("pairs") > _PAIRS_PER_BUCKET).select("word")
    )
    merged = (
        null_safe_join(partial_counts, hot_words, ["word"], "left_semi")
        .select("word", pair)
        .groupBy("word", "context")
        .agg(F.sum("n").alias("n"))
        .groupBy("word", F.pmod("context", slots))
        .agg(F.expr("collect_list(struct(context, n)) AS held"))
        .select("word", "held.context", "held.n")
    )
    cooccurrences = (
        null_safe_join(partial_counts, hot_words, ["word"], "left_anti")
        .drop("pairs")
        .union(merged)
    )

    context_counts = partial_counts.select(bucket, "contexts", "counts").select(
        "bucket", pair
    )
    context_counts = materialize(
        context_counts.groupBy("bucket", "context").agg(F.sum("n").alias("n"))
    )
    total = context_counts.agg(F.sum("n")).first()[0]
    context_totals = with_group_totals(
        context_counts, ["context"], of_context=F.sum("n")
    ).drop("n")
    words, contexts = (
        side.repartition(2 * num_buckets, "bucket").groupBy("bucket")
        for side in (cooccurrences.select("*", bucket), context_totals)
    )
    return words.cogroup(contexts).applyInArrow(
        lambda bucket_counts, bucket_totals: _compute_context_weights(
            bucket_counts, bucket_totals, total, slots
        ),
        "word string, slots array<bigint>, weights array<float>",
    )


def _group_into_lists(
    keys: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return the distinct ``keys`` (must be sorted), and each of ``values`` as a list per key."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    offsets = np.append(starts, len(keys))
    return keys[starts], [
        pa.ListArray.from_arrays(offsets, column) for column in values
    ]


def _count_cooccurrences(posts: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the hashes and counts of the terms within ``window_size`` of each word."""
    words = posts["words"].flatten().dictionary_encode()
    word_ids = words.indices.fill_null(-1).to_numpy().astype(np.int64)
    hashes, context_ids = np.unique(
        posts["hashes"].flatten().to_numpy(), return_inverse=True
    )
    post_indices = posts["hashes"].value_parent_indices().to_numpy()
    pair_keys = [word_ids[:0]]
    for offset in range(1, window_size + 1):
        left = np.flatnonzero(post_indices[offset:] == post_indices[:-offset])
        for word_pos, context_pos in ((left, left + offset), (left + offset, left)):
            pair_keys.append(
                (word_ids[word_pos] * len(hashes) + context_ids[context_pos])[
                    word_ids[word_pos] >= 0
                ]
            )
    pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    unique_word_ids, lists = _group_into_lists(
        pairs // len(hashes), hashes[pairs % len(hashes)], counts
    )
    columns = [
        words.dictionary.take(unique_word_ids),
        lists[0].value_lengths().cast(pa.int64()),
        *lists,
    ]
    return pa.record_batch(columns, names=["word", "pairs", "contexts", "counts"])


def _compute_context_weights(
    cooccurrences: pa.Table, context_totals: pa.Table, total: int, slots: int
) -> pa.Table:
    """Merge each word's partial counts and sum its signed PPMI weights per slot."""
    cooccurrences, context_totals = cooccurrences.sort_by(
        "word"
    ), context_totals.sort_by("context")
    words, contexts, counts = (
        cooccurrences[name].combine_chunks() for name in ("word", "contexts", "counts")
    )
    words = words.dictionary_encode()
    hashes = context_totals["context"].to_numpy()
    word_ids = words.indices.to_numpy().astype(np.int64)[
        contexts.value_parent_indices().to_numpy()
    ]
    context_ids = pc.index_in(
        contexts.flatten(), context_totals["context"].combine_chunks()
    ).to_numpy()
    pairs, n = _sum_by_key(
        word_ids * len(hashes) + context_ids, counts.flatten().to_numpy()
    )
    word_ids, context_ids = np.divmod(pairs, len(hashes))
    lift = (
        n
        / np.bincount(word_ids, n)[word_ids]
        / context_totals["of_context"].to_numpy()[context_ids]
        * total
    )
    # Give each context a random sign so hash collisions tend to cancel rather than accumulate.
    weight = np.maximum(np.log(lift), 0) * np.sign(hashes)[context_ids]
    cells, weight = _sum_by_key(
        word_ids * slots + (hashes % slots)[context_ids], weight
    )
    unique_word_ids, lists = _group_into_lists(
        cells // slots, cells % slots, weight.round(6).astype(np.float32)
    )
    return pa.table(
        [words.dictionary.take(unique_word_ids), *lists],
        names=["word", "slots", "weights"],
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _build_association_matrix(batch: pa.RecordBatch, slots: int) -> np.ndarray:
    """Convert sparse slot weights to a dense matrix with L2-normalized rows."""
    weights = np.zeros((batch.num_rows, slots), np.float32)
    cells = (
        batch["slots"].value_parent_indices().to_numpy(),
        batch["slots"].flatten().to_numpy(),
    )
    weights[cells] = batch["weights"].flatten().to_numpy()
    return _normalize_rows(weights)


def build_word_vectors(
    posts: DataFrame,
    dimensions: int = 32,
    window_size: int = 3,
    slots: int = CONTEXT_SLOTS,
) -> DataFrame:
    """Return a unit ``vector`` for every long ``word`` that co-occurs with another term."""
    contexts = materialize(_build_context_features(posts, window_size, slots))

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((slots, slots))
        for batch in batches:
            matrix = _build_association_matrix(batch, slots)
            gram += matrix.T @ matrix
        yield pa.record_batch(
            {"slot": np.arange(slots), "part": _matrix_to_list_array(gram)}
        )

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("whole")
    gram_rows = contexts.mapInArrow(
        compute_partial_gram, "slot bigint, part array<double>"
    ).groupBy("slot")
    gram_rows = gram_rows.agg(vector_sum).toArrow()
    gram = np.zeros((slots, slots))
    if gram_rows.num_rows:
        gram[gram_rows["slot"].to_numpy()] = _list_array_to_matrix(
            gram_rows["whole"].combine_chunks()
        )
    components = np.linalg.eigh(gram).eigenvectors[:, -dimensions:].astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _normalize_rows(
                _build_association_matrix(batch, slots) @ components
            )
            yield pa.record_batch(
                {"word": batch["word"], "vector": _matrix_to_list_array(vectors)}
            )

    return contexts.mapInArrow(project, "word string, vector array<float>")


def find_nearest_words(
    vectors: DataFrame, size: int = 5, recall: float = 0.95, block_rows: int = 2048
) -> DataFrame:
    """Find each word's ``size`` approximate nearest neighbours by cosine, at the target ``recall``.

    Words are sorted by a random-hyperplane LSH signature, which brings similar words together, and
    compared within equal-sized blocks. Additional orderings recover neighbours that one ordering
    splits across blocks. They are added until the measured recall meets the target, so a larger
    vocabulary needs more orderings but gets the same accuracy. Later orderings emit only pairs that
    reach a word's ``floor``, the similarity of its current k-th nearest neighbour.
    """
    if block_rows <= 2 * size or not 0 < recall < 1:
        raise ValueError(
            "blocks must hold over twice the size, and recall lie between 0 and 1"
        )
    vectors = materialize(vectors)
    num_words = vectors.count()
    probe_thresholds = materialize(_sample_kth_similarities(vectors, size))
    checkpointer = IterationCheckpointer()
    top_k = None
    orderings = range(_FIRST_ORDERINGS)
    while True:
        queries = _with_similarity_thresholds(vectors, top_k, size)
        new_pairs = _find_neighbours_within_blocks(
            queries, size, orderings, num_words, math.ceil(num_words / block_rows)
        )
        candidates = (
            new_pairs if top_k is None else new_pairs.unionByName(top_k.drop("place"))
        )
        pairs = candidates.groupBy("word", "neighbour").agg(
            F.max("similarity").alias("similarity")
        )
        top_k = checkpointer.save(_top_k_neighbours(pairs, size))
        num_hits = (
            top_k.join(probe_thresholds, "word")
            .filter("similarity >= bar - 2e-5")
            .count()
        )
        measured_recall = (
            num_hits / (probe_thresholds.count() * min(size, num_words - 1))
            if num_words > 1
            else 1
        )
        if measured_recall >= recall:
            return top_k.select("word", "place", "neighbour", "similarity")
        # Double the estimate, since the remaining neighbours are harder to find.
        num_required = (
            2
            * orderings.stop
            * math.log1p(-recall)
            / math.log1p(-max(measured_recall, 0.01))
        )
        num_additional = min(
            math.ceil(num_required) - orderings.stop, _MOST_ORDERINGS_AT_ONCE
        )
        orderings = range(orderings.stop, orderings.stop + num_additional)


def _with_similarity_thresholds(
    vectors: DataFrame, top_k: DataFrame | None, size: int
) -> DataFrame:
    """Add ``floor``, the minimum similarity to enter a word's ``top_k``, allowing for rounding."""
    default_floor = F.lit(-2).cast("float")
    if top_k is None:
        return vectors.withColumn("floor", default_floor)
    thresholds = top_k.filter(F.col("place") == size).selectExpr(
        "word", "float(similarity - 1e-5) floor"
    )
    return vectors.join(thresholds, "word", "left").withColumn(
        "floor", F.coalesce("floor", default_floor)
    )


def _sample_kth_similarities(vectors: DataFrame, size: int) -> DataFrame:
    """Return the lowest similarity among each sampled word's exact ``size`` nearest neighbours."""
    probes = (
        vectors.orderBy(F.xxhash64("word"))
        .limit(_PROBE_WORDS)
        .toArrow()
        .combine_chunks()
    )

    def find_probe_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_exact_neighbours(
                probes, pa.table(batch), size
            ).to_batches()

    pairs = vectors.mapInArrow(find_probe_neighbours, _PAIR_SCHEMA).filter(
        "word != neighbour"
    )
    return (
        _top_k_neighbours(pairs, size)
        .groupBy("word")
        .agg(F.min("similarity").alias("bar"))
    )


def _top_k_neighbours(pairs: DataFrame, size: int) -> DataFrame:
    return top_per_group(pairs, ["word"], [F.desc("similarity"), "neighbour"], size)


def _find_exact_neighbours(
    words: pa.Table, candidates: pa.Table, size: int
) -> pa.Table:
    """Return each word's ``size`` nearest candidates, plus one to allow for a self-match."""
    word_vectors, candidate_vectors = (
        _list_array_to_matrix(side["vector"].combine_chunks())
        for side in (words, candidates)
    )
    cosines = word_vectors @ candidate_vectors.T
    k = min(size + 1, len(candidate_vectors))
    word_ids = np.repeat(np.arange(len(word_vectors)), k)
    neighbour_ids = np.argpartition(-cosines, k - 1)[:, :k].ravel()
    similarity = cosines[word_ids, neighbour_ids].astype(np.float64).round(5)
    columns = [
        words["word"].take(word_ids),
        candidates["word"].take(neighbour_ids),
        similarity,
    ]
    return pa.table(columns, names=["word", "neighbour", "similarity"])


def _find_neighbours_above_threshold(block: pa.Table, size: int) -> pa.Table:
    """Return each word's nearest in-block neighbours that reach its ``floor``.

    Only the few words with too many matches need ranking.
    """
    vectors = _list_array_to_matrix(block["vector"].combine_chunks())
    cosines = vectors @ vectors.T.copy()
    is_neighbour = cosines >= block["floor"].to_numpy()[:, None]
    rows_to_rank = np.flatnonzero(is_neighbour.sum(axis=1, dtype=np.int32) > size + 1)
    if len(rows_to_rank):
        is_neighbour[rows_to_rank] = False
        is_neighbour[
            rows_to_rank[:, None],
            np.argpartition(-cosines[rows_to_rank], size)[:, : size + 1],
        ] = True
    word_ids, neighbour_ids = np.divmod(np.flatnonzero(is_neighbour), len(vectors))
    similarity = cosines[word_ids, neighbour_ids].astype(np.float64).round(5)
    columns = [
        block["word"].take(word_ids),
        block["word"].take(neighbour_ids),
        similarity,
    ]
    return pa.table(columns, names=["word", "neighbour", "similarity"])


def _find_neighbours_within_blocks(
    vectors: DataFrame, size: int, orderings: range, words: int, num_blocks: int
) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _list_array_to_matrix(batch["vector"])
            shape = len(orderings), matrix.shape[1], _SIGNATURE_BITS
            bits = (
                matrix @ np.random.default_rng(orderings.start).standard_normal(shape)
                > 0
            )
            signatures = bits @ (1 << np.arange(_SIGNATURE_BITS))
            yield batch.append_column("signatures", _matrix_to_list_array(signatures.T))

    schema = "word string, vector array<float>, floor float, signatures array<bigint>"
    entries = materialize(vectors.mapInArrow(add_signatures, schema)).selectExpr(
        "word", "vector", "floor", "posexplode(signatures) AS (ordering, signature)"
    )
    ranked = scan(
        entries, ["ordering"], ["signature", "word"], {"rank": running_sum(F.lit(1))}
    )
    return (
        ranked.withColumn(
            "block", F.expr(f"(rank - 1) * {num_blocks} DIV {max(words, 1)}")
        )
        .repartition(shuffle_partitions(vectors.sparkSession), "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda block: _find_neighbours_above_threshold(block, size), _PAIR_SCHEMA
        )
        .filter("word != neighbour")
    )


def word_neighbours(
    spark: SparkSession,
    source: str,
    size: int = 5,
    recall: float = 0.95,
    slots: int = CONTEXT_SLOTS,
) -> DataFrame:
    """Learn word vectors from all messages and list each word's closest words."""
    vectors = build_word_vectors(
        deduplicate_posts(read_archive(spark, source)), slots=slots
    )
    return find_nearest_words(vectors, size, recall)
