"""SentencePiece encoding and decoding using a shared-prefix Viterbi search.

Each task deduplicates and sorts the boundary-marked words in a few dozen megabytes of text, then
traverses them as a trie so that each shared prefix is scored once. There is no shuffle: grouping
word occurrences across tasks would move more data than the corpus itself.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import (
    encode_by_word,
    build_id_list_array,
    map_slices,
    iter_python_values,
)
from postfeed.llm.columns import IntermediateColumns, text_or_empty
from postfeed.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel


def encode_pieces(
    docs: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column of piece ids for the full text, matching the sentencepiece library.

    Null or empty text yields no ids. Ties between unigram paths go to the one with the longer
    last piece. ``model_file`` is read on the submitting machine and sent to the tasks.
    """
    encode = partial(_encode, Path(model_file).read_bytes())
    return IntermediateColumns(docs).result(
        ids=map_slices(encode, text_or_empty(text_col), "array<int>")
    )


def decode_pieces(df: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text reconstructed from the piece ids.

    The result is the model-normalized input, with literal word boundary markers replaced by spaces.
    Null arrays and control ids decode to an empty string. Null or out-of-vocabulary ids are treated
    as unknown, and invalid UTF-8 bytes become replacement characters.
    """
    decode = partial(_decode, Path(model_file).read_bytes())
    ids_or_empty = F.coalesce(F.col(ids_col), F.array())
    return IntermediateColumns(df).result(
        decoded=map_slices(decode, ids_or_empty, "string")
    )


def _encode(serialized: bytes, parts: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
    model = PieceModel(serialized)
    normalize = sentencepiece.SentencePieceProcessor(model_proto=serialized).normalize

    def split_words(texts: pa.Array) -> pa.ListArray:
        # Normalization replaces all spaces with boundary markers. Each run of them starts a word.
        marked_texts = (
            normalize(text).replace(WORD_BOUNDARY_MARKER, f" {WORD_BOUNDARY_MARKER}")
            for text in texts.to_pylist()
        )
        return pc.split_pattern(
            [
                text.replace(f"{WORD_BOUNDARY_MARKER} ", WORD_BOUNDARY_MARKER)
                for text in marked_texts
            ],
            " ",
        )

    def encode_distinct(words: pa.Array) -> pa.ListArray:
        sort_order = pc.sort_indices(words)
        ids = build_id_list_array(
            model.encode_sorted(iter_python_values(words.take(sort_order)))
        )
        return ids.take(pc.sort_indices(sort_order))

    return encode_by_word(map(split_words, parts), encode_distinct)


def _decode(serialized: bytes, parts: Iterator[pa.ListArray]) -> Iterator[pa.Array]:
    model = PieceModel(serialized)
    surfaces = pa.array(model.surfaces)
    dummy_prefix = b" " * model.adds_space
    for part in parts:
        ids = part.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, model.unknown_id)
        offsets = pc.subtract(part.offsets, part.offsets[0])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces.take(valid_ids)), b""
        )
        yield pa.array(
            [
                raw.removeprefix(dummy_prefix).decode(errors="replace")
                for raw in texts.tolist()
            ]
        )
