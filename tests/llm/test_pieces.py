"""Test SentencePiece encoding against the reference library, and encode/decode round trips."""

import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from postfeed.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from postfeed.llm.pieces import decode_pieces, encode_pieces
from postfeed.llm.queries import PIECE_MODEL, piece_ids, resolve_tokenizer_path
from tests.llm.support import assert_same_rows, documents


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())


def build_unigram_model(scores: dict[str, float], piece_type: int = 1) -> bytes:
    """Serialize a minimal model protobuf containing <unk> and the given pieces."""
    pieces = [
        ("<unk>", 0.0, 2),
        *((text, score, piece_type) for text, score in scores.items()),
    ]
    messages = [
        b"\x0a%c%s\x15%s\x18%c"
        % (len(text.encode()), text.encode(), struct.pack("<f", score), type_id)
        for text, score, type_id in pieces
    ]
    return b"".join(b"\x0a%c%s" % (len(message), message) for message in messages)


def test_ids_match_sentencepiece_and_round_trip(
    spark, odd_corpus_dir, odd_corpus, library
):
    result_df = piece_ids(spark, odd_corpus_dir)
    id_lists = [library.encode(doc["text"] or "") for doc in odd_corpus]
    expected = [
        (doc["doc_id"], str(ids), len(ids), True)
        for doc, ids in zip(odd_corpus, id_lists)
    ]
    assert_same_rows(
        result_df.withColumn("ids", result_df["ids"].cast("string")), expected
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aeinrst=-.0é漢😀\r\n", max_size=24), max_size=20),
    st.integers(1, 20),
)
def test_shared_prefixes_do_not_affect_tokenization(model, library, words, n_spaces):
    actual = model.encode_sorted(
        WORD_BOUNDARY_MARKER * n_spaces + word for word in sorted(filter(None, words))
    )
    expected = [
        library.encode(" " * (n_spaces - 1) + word)
        for word in sorted(filter(None, words))
    ]
    assert list(actual) == expected


def test_shared_prefix_is_scored_once(model, monkeypatch):
    ends, advance = [], model._advance_bpe
    monkeypatch.setattr(
        model, "_advance_bpe", lambda *args: ends.append(args[2]) or advance(*args)
    )
    list(model.encode_sorted(["walk", "walked", "walker", "wall"]))
    assert ends == [1, 2, 3, 4, 5, 6, 6, 4]


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    scores = {
        WORD_BOUNDARY_MARKER: -2,
        "ab": -4.5,
        "bc": -3.25,
        f"{WORD_BOUNDARY_MARKER}a": -4,
        "cc": -6,
    }
    scores |= dict.fromkeys("abc", -3)
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(build_unigram_model(scores))
    texts = ["abc", "babc  ab", "ccc cc", "a??b ?", " ", "cabcabbc"]
    encoded_df = encode_pieces(documents(spark, texts), str(model_path))
    processor = SentencePieceProcessor(model_file=str(model_path))
    for row in decode_pieces(encoded_df, str(model_path)).collect():
        assert row.ids == processor.encode(row.text)
        assert row.decoded == processor.decode(row.ids)


@pytest.mark.parametrize(
    ("piece", "kind"), [(f"a{WORD_BOUNDARY_MARKER}b", 1), ("<mask>", 4)]
)
def test_rejects_model_incompatible_with_per_word_encoding(piece, kind):
    with pytest.raises(ValueError, match="user-defined, unused or spans two words"):
        PieceModel(build_unigram_model({piece: -1}, kind))


def test_decodes_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -1, 10**6],
        [*word_ids, lead_byte_id],
    ]
    df = spark.createDataFrame(
        [(ids, 0) for ids in id_lists], "ids array<int>, decoded int"
    )
    decoded_df = decode_pieces(df, resolve_tokenizer_path(PIECE_MODEL))
    assert decoded_df.columns == ["ids", "decoded"]
    texts = [row.decoded for row in decoded_df.collect()]
    assert texts == ["", "", "word", "word" + " ⁇ " * 3, "word�"]
