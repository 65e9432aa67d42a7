"""Hamming distance self-join of 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into partitions and give partition i a threshold t_i >= -1, such that the t_i + 1 sum
to the distance + 1. Two fingerprints within the distance then differ in at most t_i bits in some
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are allocated
per fingerprint to skip partitions where its key is frequent. Partitions, estimates and thresholds
affect only the cost: any choice of them finds the same pairs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.sources.scratch import materialize

BITS = 64

# Maximum width of a segment of a bit partition. An exact histogram is kept for each segment.
_SEGMENT_BITS = 11
# Cost of shuffling one extra row, measured in candidate comparisons.
_ROW_COST = 20.0
_ENTRY_SCHEMA = (
    "mask bigint, key bigint, fingerprint bigint, stored boolean, probing boolean"
)


def find_close_pairs(
    fingerprints: DataFrame, distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return pairs a > b of distinct ``fingerprint`` values within Hamming distance ``distance``.

    The result may contain duplicates. The input is read three times, so materialize it first.

    Buckets with more than ``max_bucket_size`` fingerprints are split before comparison, by
    reapplying the pigeonhole principle to their remaining bits until all buckets are small enough.
    Splitting does not lose any pairs.
    """
    if not 0 <= distance < 16:
        raise ValueError("the distance must be between 0 and 15 bits")
    values = fingerprints.select("fingerprint")
    entries = values.mapInArrow(plan_search(values, distance).entries, _ENTRY_SCHEMA)
    # A bucket above this limit has enough unmasked bits to give every sub-partition at least one.
    size_limit = max(max_bucket_size, 1 << distance)
    pair_dfs = []
    while True:
        entries = materialize(entries)
        bucket_sizes = entries.filter("stored").groupBy("mask", "key").count()
        hot_keys = materialize(
            bucket_sizes.filter(F.col("count") > size_limit).drop("count")
        )
        pair_dfs.append(
            _verify_candidates(
                entries.join(hot_keys, ["mask", "key"], "left_anti"), distance
            )
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        entries = _refine_buckets(
            entries.join(hot_keys, ["mask", "key"], "left_semi"), distance
        )


def _verify_candidates(entries: DataFrame, distance: int) -> DataFrame:
    probes = entries.filter("probing").selectExpr("mask", "key", "fingerprint AS a")
    indexed = entries.filter("stored").selectExpr("mask", "key", "fingerprint AS b")
    is_close = f"a > b AND bit_count(a ^ b) <= {distance}"
    return probes.join(indexed, ["mask", "key"]).filter(is_close).select("a", "b")


def _refine_buckets(entries: DataFrame, distance: int) -> DataFrame:
    """Split buckets by assigning their unmasked bits round-robin to distance + 1 sub-partitions.

    Any pair within the distance matches exactly in at least one sub-partition.
    """
    unmasked_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(mask, bit) = 0)"
    assigned_bits = (
        f"filter({unmasked_bits}, (bit, turn) -> turn % {distance + 1} = number)"
    )
    submask_expr = (
        f"aggregate({assigned_bits}, 0L, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    explode_expr = (
        f"explode(transform(sequence(0, {distance}), number -> {submask_expr})) AS part"
    )
    submasks = materialize(
        entries.select("mask").distinct().selectExpr("mask", explode_expr)
    )
    return (
        entries.join(submasks, "mask")
        .withColumns(
            {"mask": F.expr("mask | part"), "key": F.expr("key | fingerprint & part")}
        )
        .groupBy("mask", "key", "fingerprint")
        .agg(F.bool_or("stored").alias("stored"), F.bool_or("probing").alias("probing"))
    )


class SearchPlan:
    """Bit partitions and the histograms used to estimate the candidate count of each probe."""

    def __init__(
        self, partitions: list[list[int]], histograms: np.ndarray, distance: int
    ):
        self.partitions = partitions
        self._distance = distance
        self._total = histograms[0].sum()
        values = np.arange(1 << _SEGMENT_BITS)
        frequencies = histograms / max(self._total, 1)
        # Fraction of fingerprints at each Hamming distance, indexed by (distance, segment, value).
        self._share_at = np.zeros((distance + 1, *frequencies.shape))
        for num_flips in range(distance + 1):
            for flip_mask in _iter_flip_masks(range(_SEGMENT_BITS), num_flips):
                self._share_at[num_flips] += frequencies[:, values ^ flip_mask]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by (partition, fingerprint)."""
        num_distances = self._distance + 1
        segments = iter(enumerate(_segment_values(self.partitions, fingerprints)))
        costs = []
        for bits in self.partitions:
            # Segments are assumed independent, so their distance distributions are convolved.
            pmf = np.eye(num_distances, 1) * np.ones(len(fingerprints))
            for _, (segment_index, values) in zip(_segments(bits), segments):
                segment_pmf = self._share_at[:, segment_index, values]
                pmf = np.array(
                    [
                        (pmf[: d + 1] * segment_pmf[d::-1]).sum(0)
                        for d in range(num_distances)
                    ]
                )
            probe_counts = _probe_counts(len(bits), self._distance)[:, None]
            costs.append(self._total * pmf.cumsum(0) + _ROW_COST * probe_counts)
        return allocate_thresholds(np.array(costs))[0]

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index each fingerprint in every partition and emit probes within its thresholds."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for bits, thresholds in zip(self.partitions, self.thresholds(values)):
                mask = _mask(bits)
                yield _build_entries(mask, 0, values, thresholds >= 0)
                for num_flips in range(1, thresholds.max(initial=0) + 1):
                    probe_values = values[thresholds >= num_flips]
                    yield from (
                        _build_entries(mask, flip_mask, probe_values)
                        for flip_mask in _iter_flip_masks(bits, num_flips)
                    )


def plan_search(fingerprints: DataFrame, distance: int) -> SearchPlan:
    """Build a search plan from fixed-size statistics computed over all fingerprints."""
    cooccurrences = _sum_batch_counts(
        fingerprints, _count_bit_cooccurrences, (BITS + 1, BITS + 1)
    )
    total = int(cooccurrences[BITS, BITS])
    num_partitions = min(
        range(1, distance + 2), key=partial(_estimate_uniform_cost, total, distance)
    )
    partitions = group_correlated_bits(
        cooccurrences[:BITS, :BITS] / max(total, 1), num_partitions
    )
    shape = (sum(len(_segments(bits)) for bits in partitions), 1 << _SEGMENT_BITS)
    histograms = _sum_batch_counts(
        fingerprints, partial(_histograms, partitions), shape
    )
    return SearchPlan(partitions, histograms, distance)


def group_correlated_bits(
    cooccurrence_rates: np.ndarray, count: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into ``count`` partitions of near-equal width.

    This concentrates skew in a few partitions, which the thresholds can skip, and keeps the others
    selective. ``cooccurrence_rates[i, j]`` is the fraction of fingerprints with bits i and j set.
    """
    means = cooccurrence_rates.diagonal()
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    squared_corr = (
        (cooccurrence_rates - np.outer(means, means)) / np.outer(stddevs, stddevs)
    ) ** 2
    np.fill_diagonal(squared_corr, 0)
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(count, 0, -1):
        width = len(unassigned) // remaining
        bits = [
            unassigned.pop(squared_corr[np.ix_(unassigned, unassigned)].sum(1).argmax())
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(squared_corr[np.ix_(unassigned, bits)].sum(1).argmax())
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds and their total cost for each fingerprint.

    ``costs`` is indexed by (partition, threshold, fingerprint). A threshold t uses t + 1 budget
    units, and -1 costs nothing. Dynamic programming tracks the minimum cost of allocating each
    number of units to the partitions processed so far.
    """
    _, budget, num_rows = costs.shape
    min_costs, choices = np.full((budget + 1, num_rows), np.inf), []
    min_costs[0] = 0
    for cost in np.pad(costs, ((0, 0), (1, 0), (0, 0))):
        options = [
            min_costs[units::-1] + cost[: units + 1] for units in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(0) for option in options]))
        min_costs = np.array([option.min(0) for option in options])
    remaining = np.full(num_rows, budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_rows)])
        remaining = remaining - allocations[-1]
    return np.array(allocations[::-1]) - 1, min_costs[budget]


def _estimate_uniform_cost(total: int, distance: int, count: int) -> float:
    """Estimate the cost per fingerprint of ``count`` partitions, assuming uniform keys.

    Billions of rows need a small number of wide partitions.
    """
    width = BITS // count
    cost = _probe_counts(width, distance) * (_ROW_COST + total / 2**width)
    return (
        count * _ROW_COST
        + allocate_thresholds(np.tile(cost[:, None], (count, 1, 1)))[1][0]
    )


def _sum_batch_counts(
    fingerprints: DataFrame,
    count: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count`` to each batch of fingerprints and sum the resulting arrays."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = (count(batch["fingerprint"].to_numpy()) for batch in batches)
        total = sum(counts, np.zeros(shape, np.int64)).ravel()
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], ["cell", "n"])

    cell_counts = (
        fingerprints.mapInArrow(compute_partial_sums, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
    )
    total = np.zeros(shape, np.int64)
    for cell, n in cell_counts.collect():
        total.flat[cell] = n
    return total


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set. An always-set 65th bit provides the row count."""
    bits = np.c_[
        fingerprints[:, None] >> np.arange(BITS) & 1, np.ones(len(fingerprints))
    ]
    return (bits.T @ bits).astype(np.int64)


def _histograms(partitions: list[list[int]], fingerprints: np.ndarray) -> np.ndarray:
    segments = _segment_values(partitions, fingerprints)
    return np.array(
        [np.bincount(values, minlength=1 << _SEGMENT_BITS) for values in segments]
    )


def _segments(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _SEGMENT_BITS))


def _segment_values(
    partitions: list[list[int]], fingerprints: np.ndarray
) -> list[np.ndarray]:
    return [
        (fingerprints[:, None] >> segment & 1) @ (1 << np.arange(len(segment)))
        for bits in partitions
        for segment in _segments(bits)
    ]


def _probe_counts(width: int, distance: int) -> np.ndarray:
    return np.cumsum([math.comb(width, num_flips) for num_flips in range(distance + 1)])


def _iter_flip_masks(bits: Sequence[int], num_flips: int) -> Iterator[np.int64]:
    return map(_mask, combinations(bits, num_flips))


def _mask(bits: Sequence[int]) -> np.int64:
    return np.bitwise_or.reduce(1 << np.array(bits, np.int64))


def _build_entries(
    mask: int, flip_mask: int, fingerprints: np.ndarray, probing=True
) -> pa.RecordBatch:
    num_rows = len(fingerprints)
    return pa.record_batch(
        {
            "mask": np.full(num_rows, mask),
            "key": (fingerprints ^ flip_mask) & mask,
            "fingerprint": fingerprints,
            "stored": np.full(num_rows, flip_mask == 0),
            "probing": np.full(num_rows, probing),
        }
    )
