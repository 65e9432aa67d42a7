"""Helpers for applying Python functions to a column in size-bounded Arrow slices."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Spark sizes batches by row count. Slicing by bytes bounds a task's intermediate data.
_SLICE_BYTES = 1 << 20
# Each distinct word is encoded only once per buffer of this size.
_WORD_BUFFER_BYTES = 32 << 20


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Each batch is copied several times in transit, which causes memory pressure on small
    executors. The setting is not restored because plans only read it at execution time.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(4 * _SLICE_BYTES))


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Split batches into slices of at most 1 MB. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def map_slices(
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It is called once per task and yields one array per slice."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(slice_batches(batches))

    return F.arrow_udf(apply_to_slices, return_type)(column)


def map_values(func: Callable[[Any], Any], column: Column, return_type: str) -> Column:
    """Apply ``func`` to each value in ``column``. ``func`` returns structs as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([func(value) for value in batch.to_pylist()], arrow_type)

    return map_slices(apply_to_values, column, return_type)


def encode_by_word(
    batches: Iterable[pa.ListArray], encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Convert word lists to token ID lists, calling ``encode`` on distinct words only."""
    for buffer in _buffer_encoded_slices(batches):
        vocabulary = pa.concat_arrays(
            [words.dictionary for _, words in buffer]
        ).dictionary_encode()
        ids, start = encode(vocabulary.dictionary), 0
        for offsets, words in buffer:
            ids_per_word = ids.take(vocabulary.indices[start:].take(words.indices))
            yield pa.ListArray.from_arrays(
                ids_per_word.offsets.take(offsets), ids_per_word.values
            )
            start += len(words.dictionary)
        pa.default_memory_pool().release_unused()


def iter_python_values(values: pa.Array) -> Iterator:
    """Yield an array's values as Python objects, converting in chunks to limit memory use."""
    for start in range(0, len(values), 4096):
        yield from values[start : start + 4096].to_pylist()


def build_id_list_array(rows: Iterable[list[int]]) -> pa.ListArray:
    """Build an Arrow array of ID lists, using four bytes per ID during construction."""
    ids, offsets = array("i"), array("i", [0])
    for row in rows:
        ids.fromlist(row)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _buffer_encoded_slices(
    batches: Iterable[pa.ListArray],
) -> Iterator[list[tuple[pa.Array, pa.DictionaryArray]]]:
    """Buffer consecutive slices as (list offsets, dictionary-encoded words) instead of raw text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(
            (
                pc.subtract(batch.offsets, batch.offsets[0]),
                batch.flatten().dictionary_encode(),
            )
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _WORD_BUFFER_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
