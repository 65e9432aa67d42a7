"""PII detection and redaction using gradient boosting over candidate spans.

Fixed rules detect plain emails, IPv4 addresses, card numbers and international phone numbers.
High-recall patterns generate further candidates, such as obfuscated emails, national phone numbers,
bank accounts, dates and street addresses. Boosted trees score each one on its format and context.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import map_values
from postfeed.llm.boosting import (
    BoostedTrees,
    calibrate_trees,
    fit_trees,
    logistic,
    find_threshold_for_precision,
)
from postfeed.llm.columns import text_or_empty
from postfeed.llm.grouping import bounded_sample
from postfeed.llm.pii_candidates import (
    KINDS,
    find_base_spans,
    find_candidates,
    features,
)
from postfeed.llm.spans import Coverage, Span, with_spans
from postfeed.sources.scratch import materialize

_SCORING_BATCH_SIZE = 4096


class PiiModel(NamedTuple):
    """Boosted trees that output calibrated log odds, with a probability threshold per PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def scan(self, text: str) -> list[Span]:
        """Return the base rule spans and selected candidates, sorted by kind and start offset."""
        spans = find_base_spans(text)
        accepted = list(self._accepted(text, Coverage(text, spans)))
        selected_coverage = Coverage(text)
        # All of these exceed the threshold. On overlap, prefer the longest to redact the most.
        for span in sorted(
            accepted, key=lambda span: (span.start - span.end, -span.score)
        ):
            if not selected_coverage.touches(span.start, span.end):
                selected_coverage.add(span.start, span.end)
                spans.append(span)
        return sorted(
            spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
        )

    def _accepted(self, text: str, base_coverage: Coverage) -> Iterator[Span]:
        candidates = (
            candidate
            for candidate in find_candidates(text)
            if not base_coverage.holds(*candidate[1:])
        )
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            feature_matrix = np.array(
                [features(text, *candidate) for candidate in batch]
            )
            for (kind, start, end), probability in zip(
                batch, logistic(self.trees.margins(feature_matrix))
            ):
                if probability > self.thresholds[kind]:
                    yield Span(kind, start, end, float(probability), is_base=False)


def train_pii_model(
    labelled_df: DataFrame, precision: float = 0.97, max_candidates: int = 100_000
) -> PiiModel:
    """Train a PII model on rows of ``text`` and labelled ``spans``, a list of (kind, start, end).

    Spark generates and labels candidates for all rows. At most ``max_candidates`` are collected:
    two thirds to fit the trees, and a holdout set from other texts to calibrate them and tune each
    kind's threshold for ``precision``. Null texts and span lists are treated as empty.
    """
    example = F.struct(text_or_empty("text").alias("text"), "spans")
    return_type = "array<struct<kind string, start int, features array<tinyint>, is_true boolean>>"
    candidates_df = labelled_df.select(
        F.xxhash64("text").alias("origin"),
        F.inline(map_values(_label_candidates, example, return_type)),
    )
    sample = bounded_sample(materialize(candidates_df), max_candidates).toArrow()
    labels = sample["is_true"].to_numpy()
    kinds = sample["kind"].to_numpy()
    if len(set(labels)) < 2:
        raise ValueError("the examples must hold both personal data and look-alikes")
    feature_matrix = np.stack(sample["features"].to_numpy())
    is_holdout = sample["origin"].to_numpy() % 3 == 0
    uncalibrated_trees = fit_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    trees = calibrate_trees(
        uncalibrated_trees, feature_matrix[is_holdout], labels[is_holdout]
    )
    probabilities = logistic(trees.margins(feature_matrix))
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: find_threshold_for_precision(precision, probabilities[mask], labels[mask])
        for kind, mask in holdout_masks.items()
    }
    return PiiModel(trees, thresholds)


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add a ``spans`` column with the PII found in the full text, and a ``redacted`` text column.

    A span is (kind, start, end, score, is_base). Base rule spans are always kept, even if they
    overlap. Among overlapping candidates the longest is kept, with ties broken by highest score and
    then generation order. Null or empty text has no spans and is left unchanged. Does not shuffle.
    """
    return with_spans(docs, model.scan, text_col)


def _label_candidates(example: dict) -> list[tuple[str, int, list[int], bool]]:
    text = example["text"]
    true_spans = {
        (span["kind"], span["start"], span["end"])
        for span in example["spans"] or ()
        if span
    }
    return [
        (*candidate[:2], features(text, *candidate), candidate in true_spans)
        for candidate in find_candidates(text)
    ]
