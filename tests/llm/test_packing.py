"""Test that sequence packing places each token exactly once and matches worst-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postfeed.llm.packing import build_sequences, pack_pieces, plan_packs
from postfeed.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    resolve_tokenizer_path,
)
from postfeed.llm.tokens import tokenize_and_chunk
from tests.llm.support import EDGE_CASE_TEXTS, assert_same_rows, documents


def encode_texts(texts, tokenizer_name: str = PACKING_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def test_chunks_cover_all_tokens_and_fill_sequences(spark, odd_corpus_dir, odd_corpus):
    packed_df = packed_pieces(spark, odd_corpus_dir)
    expected = [
        (doc["doc_id"], start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
        for doc, ids in zip(odd_corpus, encode_texts(doc["text"] for doc in odd_corpus))
        for start in range(0, len(ids), 4096)
        for chunk in [np.array(ids[start : start + 4096], "<u4")]
    ]
    assert {dtype for _, dtype in packed_df.dtypes} == {"bigint"}
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)

    n_tokens = Counter()
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == n_tokens[chunk.sequence_id]
        n_tokens[chunk.sequence_id] += chunk.length
    assert sorted(n_tokens) == list(range(len(n_tokens)))
    assert max(n_tokens.values()) <= 4096 and n_tokens.total() >= 0.98 * 4096 * len(
        n_tokens
    )


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_plan_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not pack_sizes or min(pack_sizes) + length > 30:
            pack_sizes.append(0)
        pack_sizes[pack_sizes.index(min(pack_sizes))] += length

    n_tokens, ranks = Counter(), Counter()
    for length, first_rank, first_id, n_sequences, offset, repeat in plan_packs(
        histogram, 30
    ):
        assert first_rank == ranks[length]
        ranks[length] += n_sequences * repeat
        for sequence_id in range(first_id, first_id + n_sequences):
            assert n_tokens[sequence_id] == offset
            n_tokens[sequence_id] += length * repeat
    assert ranks == histogram and sorted(n_tokens.values()) == sorted(pack_sizes)


def test_plan_size_stays_bounded_for_large_counts():
    assert (
        len(plan_packs({length: 10**9 // length for length in range(1, 513)}, 512))
        < 20_000
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, corpus, name):
    texts = [*EDGE_CASE_TEXTS, corpus[0]["text"], *["same length"] * 200]
    packed_df = pack_pieces(
        tokenize_and_chunk(
            documents(spark, texts), resolve_tokenizer_path(name), 64, 2
        ),
        64,
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, 64, pad_id=7).collect()
    }
    ids_by_doc = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4").tolist()
        ids_by_doc[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    assert ids_by_doc == dict(enumerate(encode_texts(texts, name)))
    for row in sequences.values():
        assert row.ids[4 * sum(row.lengths) :] == b"\7\0\0\0" * (64 - sum(row.lengths))


def test_tie_breaking_is_independent_of_partitioning_and_extra_columns(
    spark, large_scale_spark
):
    def collect_placements(
        session, n_partitions: int, *extra_columns: str
    ) -> set[tuple]:
        columns = "id AS doc_id", "0L AS start", "1 + id % 3 AS length", *extra_columns
        packed_df = pack_pieces(
            session.range(0, 500, 1, n_partitions).selectExpr(*columns), 10
        )
        return set(packed_df.select("doc_id", "sequence_id", "offset").collect())

    conflicting_columns = "'x' AS offset", "0 AS rank", "0 AS piece"
    assert collect_placements(spark, 1) == collect_placements(
        large_scale_spark, 7, *conflicting_columns
    )


def test_rejects_chunk_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 11 AS length"), 10)
