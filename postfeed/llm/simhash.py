"""Near-duplicate document detection using SimHash (Charikar, 2002).

Documents are deduplicated by fingerprint before the similarity search, so its cost does not depend
on the number of exact duplicates. Text is never shuffled to find the groups.
"""

from functools import partial
from itertools import batched, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import map_values
from postfeed.llm.columns import temp_column_name
from postfeed.llm.grouping import with_component_ids
from postfeed.llm.pigeonhole import BITS, find_close_pairs
from postfeed.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half the shingles, counting duplicates, so a tie gives 0. A text
    with fewer than ``shingle_words`` words is a single shingle. Null or blank text hashes to 0.
    """
    return map_values(
        partial(_fingerprint, shingle_words), F.col(text).cast("binary"), "bigint"
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected
    component is identified by its minimum document id. Blank texts share a fingerprint and
    therefore a component. Rows with a null or duplicate id are grouped by text like any other; a
    component's id is null only if all its rows have null ids.
    """
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    hashed = materialize(docs.select(F.col(id_column).alias("doc_id"), fingerprint))
    fingerprints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = hashed.join(_find_components(fingerprints, max_distance), "fingerprint")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``simhash_groups`` component, preserving all columns.

    Keeps the row with the smallest id, with nulls last. Only one copy of a duplicated row is kept.
    """
    join_key = temp_column_name()
    doc_id = F.col(id_column)
    # Use the same key for dropDuplicates and the semi join, so the text is shuffled only once.
    keyed = docs.withColumn(join_key, F.concat_ws(":", F.xxhash64(text), doc_id))
    sort_key = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), join_key)
    hashed = keyed.select(
        sort_key.alias("order"), simhash(text, shingle_words).alias("fingerprint")
    )
    fingerprints = hashed.groupBy("fingerprint").agg(F.min("order").alias("first_id"))
    representatives = _find_components(fingerprints, max_distance).filter(
        "first_id = component_id"
    )
    keys_to_keep = representatives.select(f"first_id.{join_key}")
    return (
        keyed.dropDuplicates([join_key])
        .join(keys_to_keep, join_key, "left_semi")
        .drop(join_key)
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = materialize(fingerprints)
    nodes = fingerprints.withColumnRenamed("fingerprint", "node")
    components = with_component_ids(nodes, find_close_pairs(fingerprints, max_distance))
    return components.withColumnRenamed("node", "fingerprint")


def _fingerprint(shingle_words: int, text: bytes | None) -> int:
    words = (text or b"").lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    digest = xxhash.xxh64_intdigest
    for shingles in batched(map(b" ".join, zip(*shifted)), _SHINGLE_BATCH_SIZE):
        hashes = np.array([digest(shingle, _SEED) for shingle in shingles], "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(shingles)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
