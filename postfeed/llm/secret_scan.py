"""Secret detection using the likelihood ratio of two character-level Markov models.

Fixed rules match assignments to credential names, access key ids and long hexadecimal strings. Any
other long token, or long substring of one, is flagged if it is much more likely under a model of
random strings than under a model of ordinary identifiers.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.llm.spans import Coverage, Span, with_spans

# Rules whose matches are always reported: (pattern, minimum length of its last capture group).
BASE_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
KINDS = (*BASE_RULES, "random")

_ALPHABET = f"{ascii_letters}{digits}+/_-"
_SYMBOL = f"[{_ALPHABET}]"
_PART = re.compile("[^/_-]+")
_WORD = re.compile("[A-Za-z][a-z]{3,}")
_CODES = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))
# Pseudocount for the lower-order model, which dominates when the longer context is rare.
_PRIOR_WEIGHT = 40.0
# Cap on a single character's contribution to the log-likelihood ratio, however rare it is.
_MAX_BITS_PER_STEP = 5.0


class SecretModel(NamedTuple):
    """Log2 likelihood ratios (random vs. ordinary) for each character given the previous two."""

    log_ratios: np.ndarray

    def evidence(self, token: str) -> float:
        """Return the token's log-likelihood ratio in bits; positive means it looks random."""
        return float(self._steps(token).sum())

    def stretches(
        self, token: str, min_length: int, min_bits: float
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, end) of substrings that reach ``min_length`` and ``min_bits`` per character.

        Yields the whole token if it qualifies. Otherwise, overlapping substrings are merged, then
        split on slashes, dashes and underscores to exclude any ordinary words they contain.
        """
        if not any(map(str.isalpha, token)):
            return
        if self.evidence(token) >= min_bits * len(token):
            yield 0, len(token)
            return
        mask = self._covered(token, min_length, min_bits)
        if not mask.any():
            return

        def is_random(part: str) -> bool:
            return (
                self.evidence(part) > 0
                or self._covered(part, min_length, min_bits).any()
            )

        def is_key_candidate(part: re.Match) -> bool:
            is_word = _WORD.fullmatch(part[0]) and not is_random(part[0])
            return not is_word and mask[part.start() : part.end()].any()

        groups = groupby(_PART.finditer(token), is_key_candidate)
        for parts in (list(group) for is_candidate, group in groups if is_candidate):
            random_indices = [i for i, part in enumerate(parts) if is_random(part[0])]
            if not any(char.isalpha() for i in random_indices for char in parts[i][0]):
                continue
            # Parts under three characters cannot be scored, but may be the ends of a dashed key.
            first = random_indices[0]
            last = random_indices[-1]
            while first > 0 and len(parts[first - 1][0]) < 3:
                first -= 1
            while last + 1 < len(parts) and len(parts[last + 1][0]) < 3:
                last += 1
            if parts[last].end() - parts[first].start() >= min_length:
                yield parts[first].start(), parts[last].end()

    def _steps(self, token: str) -> np.ndarray:
        codes = _encode(token)
        return self.log_ratios[codes[:-2], codes[1:-1], codes[2:]]

    def _covered(self, token: str, min_length: int, min_bits: float) -> np.ndarray:
        """Return a mask of the characters in any qualifying substring. Runs in linear time."""
        empty_mask = np.zeros(len(token), bool)
        window_size = max(min_length, 3)
        if len(token) < window_size:
            return empty_mask
        # token[i:j] qualifies if prefix_sums[j - 2] - prefix_sums[i] >= 2 * min_bits.
        prefix_sums = np.append(
            0.0, np.cumsum(self._steps(token) - min_bits, dtype=float)
        )
        prefix_min = np.minimum.accumulate(prefix_sums)[: len(token) - window_size + 1]
        suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1][window_size - 2 :]
        # For each minimum-length window, check whether the best substring containing it qualifies.
        qualifies = suffix_max - prefix_min >= 2 * min_bits
        return (
            np.convolve(qualifies, np.ones(window_size, bool))
            if qualifies.any()
            else empty_mask
        )


def train_secret_model(labelled: DataFrame) -> SecretModel:
    """Train both second-order Markov models on rows of ``token`` and ``is_random``.

    Trigrams are counted in Spark over all rows, so the data collected to the driver is bounded by
    the alphabet size. Rows with a null and characters outside the key alphabet are ignored.
    """
    trigram = F.explode(
        F.regexp_extract_all("token", F.lit(f"(?=({_SYMBOL}{{3}}))"), 1)
    )
    trigrams = labelled.filter("is_random IS NOT NULL").select(
        "is_random", trigram.alias("triple")
    )
    table = trigrams.groupBy("is_random", "triple").count().toArrow()
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    indices = _encode("".join(table["triple"].to_pylist())).reshape(-1, 3).T
    counts[table["is_random"].to_numpy().astype(int), *indices] = table[
        "count"
    ].to_numpy()
    ordinary_probs, random_probs = map(_transition_probabilities, counts)
    ratios = np.log2(random_probs / ordinary_probs).clip(
        -_MAX_BITS_PER_STEP, _MAX_BITS_PER_STEP
    )
    return SecretModel(ratios.astype(np.float32))


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_bits_per_char: float = 1.0,
    text: str = "text",
) -> DataFrame:
    """Scan each full text for secrets and add the ``spans`` and ``redacted`` columns.

    Spans are (kind, start, end, score, is_base), sorted by start and then by kind. Base spans are
    always retained, even when they overlap. A token or substring (such as a key in a URL path) of
    at least ``min_length`` characters is reported as ``random`` if it is not covered by base spans,
    is not just a number and its log-likelihood ratio reaches ``min_bits_per_char``. A null or empty
    text has no spans and is left unchanged. Does not trigger a shuffle.
    """
    token_pattern = re.compile(f"({_SYMBOL}{{{min_length},}})={{0,2}}")

    def scan(value: str) -> list[Span]:
        spans = find_base_spans(value)
        base_coverage = Coverage(value, spans)
        for token in token_pattern.finditer(value):
            for rel_start, rel_end in model.stretches(
                token[1], min_length, min_bits_per_char
            ):
                start = token.start() + rel_start
                end = token.start() + rel_end
                if not base_coverage.holds(start, end):
                    # Floor at the detection threshold so words joined to a key do not dilute it.
                    bits = max(
                        model.evidence(value[start:end]), min_bits_per_char * min_length
                    )
                    span_end = token.end() if end == token.end(1) else end
                    spans.append(
                        Span(
                            "random", start, span_end, 1 / (1 + 2**-bits), is_base=False
                        )
                    )
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    return with_spans(docs, scan, text)


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each base rule that meet its minimum length."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in BASE_RULES.items()
        if kind != "assign" or ":" in text or "=" in text
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def _encode(token: str) -> np.ndarray:
    return np.frombuffer(token.encode().translate(_CODES), np.uint8)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(character | previous two), smoothed towards successively lower-order models."""
    probs = 1 / len(_ALPHABET)
    for observed in (counts.sum((0, 1)), counts.sum(0), counts):
        probs = (observed + _PRIOR_WEIGHT * probs) / (
            observed.sum(-1, keepdims=True) + _PRIOR_WEIGHT
        )
    return probs
