"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import (
    encode_by_word,
    build_id_list_array,
    map_slices,
    iter_python_values,
)
from postfeed.llm.columns import text_or_empty

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_PUNCTUATION_AT_END = "([a-zà-öø-ÿ])([[:punct:]]+)$"
# Sample text for checking that a tokenizer ignores case and whitespace and splits off punctuation.
_PROBE_TEXT = " It's  TWO\tWords, (élan).\n\nNo.1 isn't!? 3,5 $$ a-b "


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of up to ``max_length`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` as little-endian 32-bit integers. Other columns are dropped. A null
    or empty text yields one chunk containing ``end_id``. Rows with a null or duplicate id are
    chunked like any other. ``tokenizer_file`` is read on the driver and shipped to the tasks.
    """
    tokenize = partial(
        _tokenize, Path(tokenizer_file).read_text("utf-8"), max_length, end_id
    )
    chunked = map_slices(
        tokenize, text_or_empty(text_column), "doc_tokens bigint, pieces array<binary>"
    )
    tokenized = docs.select(
        F.col(id_column).alias("doc_id"), F.inline(F.array(chunked))
    )
    chunks = tokenized.select(
        "doc_id", "doc_tokens", F.posexplode("pieces").alias("number", "ids")
    )
    return chunks.selectExpr(
        "doc_id",
        f"bigint(number) * {max_length} AS start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS length",
        "doc_tokens",
        "ids",
    )


def _tokenize(
    serialized: str, max_length: int, end_id: int, parts: Iterator[pa.Array]
) -> Iterator[pa.StructArray]:
    end_token = np.array(end_id, ID_TYPE).tobytes()
    stride = max_length * ID_TYPE.itemsize
    for id_lists in _Encoder(serialized).encode(parts):
        ids_by_doc = np.split(
            id_lists.values.to_numpy().astype(ID_TYPE),
            id_lists.offsets.to_numpy()[1:-1],
        )
        buffers = [ids.tobytes() + end_token for ids in ids_by_doc]
        chunks = [
            [buf[i : i + stride] for i in range(0, len(buf), stride)] for buf in buffers
        ]
        columns = [pa.array([len(ids) + 1 for ids in ids_by_doc]), pa.array(chunks)]
        yield pa.StructArray.from_arrays(columns, ["doc_tokens", "pieces"])


class _Encoder:
    """A tokenizer wrapper that deduplicates words when their token ids are context-independent."""

    def __init__(self, serialized: str):
        # Each task has one core, and the library's per-thread caches would outlive the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(serialized)
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array([(token or "").endswith(suffix) for token in tokens])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = (
            "|".join(re.escape(token.content) for token in added_tokens) or "^$"
        )

    def encode(self, parts: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode each text as token ids, one batch at a time."""
        if self._ends_word.any() and next(
            self._by_word([[_PROBE_TEXT]])
        ) == self._whole([_PROBE_TEXT]):
            return self._by_word(parts)
        return (self._whole(part.to_pylist()) for part in parts)

    def _whole(self, texts: Iterable[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return build_id_list_array(
            encoding.ids for batch in batched(texts, 16) for encoding in encode(batch)
        )

    def _by_word(self, parts: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        return encode_by_word(map(pc.ascii_split_whitespace, parts), self._words)

    def _words(self, words: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words), _PUNCTUATION_AT_END, r"\1 \2"
        )
        # Special tokens are matched verbatim, so leave words that may contain one unchanged.
        may_be_special = pc.match_substring_regex(
            words, self._special, ignore_case=True
        )
        normalized = pc.if_else(may_be_special, words, normalized)
        return next(
            encode_by_word([pc.split_pattern(normalized, " ")], self._bare_words)
        )

    def _bare_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching alphabetic ones and splitting their ids at end-of-word tokens."""
        is_alpha = pc.utf8_is_alpha(words)
        alpha_words = words.filter(is_alpha)
        other_words = words.filter(pc.invert(is_alpha))
        ids = self._whole(
            map(" ".join, batched(iter_python_values(alpha_words), _WORDS_PER_CALL))
        ).values
        offsets = np.flatnonzero(np.r_[True, self._ends_word[ids.to_numpy()]]).astype(
            np.int32
        )
        if len(offsets) != len(alpha_words) + 1:
            return self._whole(iter_python_values(words))
        encoded = [
            self._whole(iter_python_values(other_words)),
            pa.ListArray.from_arrays(offsets, ids),
        ]
        return pa.concat_arrays(encoded).take(
            pc.sort_indices(pc.sort_indices(is_alpha))
        )
