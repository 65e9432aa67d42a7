"""Language identification by rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994. An n-gram is one to three
characters of a lowercased alphabetic word padded with a space at each end. Its code points are
packed into one 63-bit integer, so different n-grams never collide.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import map_slices, slice_batches
from postfeed.llm.columns import text_or_empty, with_struct_fields
from postfeed.llm.grouping import top_k_per_group
from postfeed.sources.scratch import materialize

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_WINDOW_CHARS = 1 << 18
# Profiles are sent to every task. A column with more distinct labels cannot be a language column.
_MAX_LANGUAGES = 2000


def learn_profiles(
    docs: DataFrame, size: int = 1000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Build a profile per ``lang``: its top ``size`` ``ngrams``, in descending order of frequency.

    Ties are broken by shorter n-gram, then by code point. Rows with a null label or no letters are
    ignored, and rows are not deduplicated. ``usual_score`` is the median score of the language's
    correctly classified texts, or null if there are none.
    """
    labelled = docs.filter(F.col(lang).isNotNull())
    examples = labelled.select(F.col(lang).cast("string"), text_or_empty(text)).toDF(
        "lang", "text"
    )
    partial_counts = examples.mapInArrow(
        _count_by_language, "lang string, ngram bigint, n bigint"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    top_ngrams = top_k_per_group(counts, "lang", "ngram", size)
    profiles = materialize(top_ngrams.selectExpr("lang", "top.ngram AS ngrams"))
    scored = identify_languages(
        examples, profiles.withColumn("usual_score", F.lit(0.0))
    )
    # An exact median keeps one counter per distinct value, so scores are rounded to 1,001 values.
    median = (F.median(F.rint(1000 * F.col("score"))) / 1000).alias("usual_score")
    median_scores = scored.filter("lang_pred = lang").groupBy("lang").agg(median)
    return materialize(profiles.join(median_scores, "lang", "left"))


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    top_k: int = 300,
    min_score: float = 0.25,
    text: str = "text",
    min_median_ratio: float = 0.55,
) -> DataFrame:
    """Add ``lang_pred`` (the language with the nearest profile), ``score`` and ``accepted``.

    Each of the full text's ``top_k`` most frequent n-grams adds its rank difference to the
    distance, or the length of the longest profile if it is missing. The score is
    ``1 - distance / max_distance``, and ties are broken by language name. A text is accepted if its
    score reaches both ``min_score`` and ``min_median_ratio`` times the language's ``usual_score``.
    A text that is null or has no letters is ``und``, scores 0 and is rejected. If there are no
    profiles, all texts are ``und``, but those containing a letter are accepted.
    """
    rows = (
        profiles.select("lang", "ngrams", "usual_score")
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > _MAX_LANGUAGES:
        raise ValueError(f"there are profiles of more than {_MAX_LANGUAGES} languages")
    min_scores = {
        lang: max(min_score, min_median_ratio * (median or 0))
        for lang, _, median in rows
    }
    identifier = _LanguageIdentifier(
        dict(sorted(row[:2] for row in rows)), top_k, min_scores
    )
    return_type = "lang_pred string, score double, accepted boolean"
    return with_struct_fields(
        docs, map_slices(identifier.identify, text_or_empty(text), return_type)
    )


class _LanguageIdentifier:
    """Classifier backed by an inverted index of (n-gram, language, rank), sorted by n-gram."""

    def __init__(
        self,
        profiles: Mapping[str, Sequence[int]],
        top_k: int,
        min_scores: Mapping[str, float],
    ):
        entries = sorted(
            (ngram, language, rank)
            for language, ngrams in enumerate(profiles.values())
            for rank, ngram in enumerate(ngrams)
        )
        columns = np.array(entries, np.int64).reshape(-1, 3).T.copy()
        self._ngrams, self._languages, self._ranks = columns
        self._names = list(profiles)
        self._penalty = max([top_k, *map(len, profiles.values())])
        self._compared = top_k
        self._min_scores = min_scores

    def identify(self, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        """Yield an array of language predictions for each batch of texts."""
        letter_table = _letter_table()
        for batch in batches:
            predictions = [
                self._verdict(*_count_ngrams(text, letter_table))
                for text in batch.to_pylist()
            ]
            columns = [pa.array(column) for column in zip(*predictions)]
            yield pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "accepted"]
            )

    def _verdict(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, bool]:
        if not len(ngrams) or not self._names:
            return UNDETERMINED, 0.0, len(ngrams) > 0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self._compared]]
        start, end = (
            np.searchsorted(self._ngrams, top_ngrams, side)
            for side in ("left", "right")
        )
        doc_ranks = np.repeat(np.arange(len(top_ngrams)), end - start)
        match_indices = (
            np.arange(len(doc_ranks)) + (end - np.cumsum(end - start))[doc_ranks]
        )
        match_scores = self._penalty - np.abs(self._ranks[match_indices] - doc_ranks)
        similarity = np.bincount(
            self._languages[match_indices], match_scores, len(self._names)
        )
        score = float(similarity.max() / (self._penalty * len(top_ngrams)))
        lang = self._names[similarity.argmax()]
        return lang, score, score >= self._min_scores[lang]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            ngrams, counts = _count_ngrams(" ".join(texts), letter_table)
            columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
            yield pa.record_batch(columns, ["lang", "ngram", "n"])


def _letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to themselves and other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(
        np.char.isalpha(code_points.view("<U1")), code_points, _SPACE
    ).astype(np.int64)


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, and their counts."""
    padded = f" {text.lower()}  "
    offsets = range(0, len(padded) - 2, _WINDOW_CHARS)
    window_counts = [
        _count_window(padded[i : i + _WINDOW_CHARS + 2], letter_table) for i in offsets
    ]
    if len(window_counts) == 1:
        return window_counts[0]
    ngrams, counts = map(np.concatenate, zip(*window_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_window(
    window: str, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters."""
    code_points = letter_table.take(np.frombuffer(window.encode("utf-32-le"), "<u4"))
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    first_is_letter = first != _SPACE
    second_is_letter = second != _SPACE
    bigrams = first << _CODE_POINT_BITS | second
    trigrams = bigrams << _CODE_POINT_BITS | third
    ngrams = [
        first[first_is_letter],
        bigrams[first_is_letter | second_is_letter],
        trigrams[second_is_letter],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)
