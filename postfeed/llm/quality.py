"""Quality rules based on repetition counts and histogram distances from per-language references.

Only built-in Spark functions are used. Each document's metrics are computed within its own row, so
only counts are shuffled.
"""

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfeed.llm.columns import IntermediateColumns, text_or_empty
from postfeed.llm.grouping import top_k_per_group
from postfeed.sources.scratch import materialize

# Non-whitespace character classes. They are stripped from the text in order, most common first, so
# later patterns scan less input. Any remaining characters form an additional class. Digits count as
# plain so that a few numbers do not get a short text rejected; they are also counted separately and
# checked against their own, looser threshold.
CHARACTER_CLASSES = {
    "plain": r"[a-z\p{Ll}\p{Lo}\p{M}\p{N}]",
    "capital": r"\p{L}",
    "stop": r"[.,;:]",
    "symbol": r"[#*$%&|<>]",
    "exclamation": r"[!?]",
}


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are Jensen-Shannon distances, from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.16
    max_word_distance: float = 0.35
    common_words: int = 24
    """Number of most frequent words per language that get their own bin; all others share one."""
    min_observations: int = 40
    """Minimum number of characters or words required to compare a histogram."""
    min_reference_docs: int = 10
    """Minimum number of documents required to build a language's reference."""
    min_common_ratio: float = 0.2
    """Minimum ratio of observed to expected common words, given the text's language and length."""
    max_extra_digits: float = 0.3
    """Maximum amount by which a text's proportion of digits may exceed its language's reference."""


def learn_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Compute the reference ``class_shares``, ``common_words`` and ``word_shares`` per ``lang``.

    Scans all documents. Character class shares and ``digit_share`` are medians across documents,
    so they are robust to a minority of junk. Word frequency ties are broken lexicographically.
    Documents with a null language form one group with no common words, as it may mix languages.
    """
    texts = docs.select(F.col(lang).alias("lang"), text_or_empty(text).alias("text"))
    class_shares = _reference_class_shares(texts, rules)
    return materialize(
        class_shares.join(_reference_word_shares(texts, rules), "lang", "left")
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add quality metrics, computed over each full text, and the boolean ``kept`` column.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a repeated trigram). ``base_failed`` flags too few words or too much repetition. A text is
    rejected if that flag is set, if ``class_distance`` or ``word_distance`` exceeds its threshold
    by more than the sampling noise for its length, or if it has far fewer common words or far more
    digits than its language's reference.

    A distance is null, and never causes a rejection, if the text is too short or its language has
    no reference. A null text is treated as empty: all counts are 0 and it is rejected.
    """
    cols = IntermediateColumns(docs)
    ref = cols.look_up(F.col(lang), references, "lang")
    full_text = cols.let(text_or_empty(text))
    normalized = cols.let(_normalize_whitespace(full_text))
    words, (class_counts, n_digits) = cols.let(_words(normalized)), _class_counts(
        cols, normalized
    )
    n_words = F.size(words).cast("long")
    n_repeat_words = _count_repeated_words(cols, words)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive

    class_distance, is_class_outlier = _compare(
        cols,
        F.array(*class_counts.values()),
        ref["class_shares"],
        rules.max_class_distance,
        rules,
    )
    word_counts = cols.let(_common_word_counts(cols, full_text, ref["common_words"]))
    word_distance, is_word_outlier = _compare(
        cols, word_counts, ref["word_shares"], rules.max_word_distance, rules
    )
    lacks_common = _lacks_common_words(cols, word_counts, ref["word_shares"], rules)
    excess_digit_share = (
        F.try_divide(n_digits, sum(class_counts.values())) - ref["digit_share"]
    )
    is_digit_outlier = F.coalesce(
        excess_digit_share > rules.max_extra_digits, F.lit(False)
    )
    return cols.result(
        n_words=n_words,
        word_chars=F.length(full_text) - class_counts["space"],
        n_symbols=class_counts["symbol"],
        n_dup_lines=_count_duplicate_lines(cols, full_text),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~(
            base_failed
            | is_class_outlier
            | is_digit_outlier
            | is_word_outlier
            | lacks_common
        ),
        class_distance=class_distance,
        word_distance=word_distance,
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(first, second, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return F.sqrt(F.abs(_total(terms)))


def _compare(
    cols: IntermediateColumns,
    counts: Column,
    ref_shares: Column,
    limit: float,
    rules: QualityRules,
) -> tuple[Column, Column]:
    """Return a histogram's distance from the reference shares and whether it is an outlier."""
    counts = cols.let(counts)
    total = cols.let(_total(counts))
    shares = F.transform(counts, lambda count: count / total)
    is_long_enough = total >= max(rules.min_observations, 1)
    distance = cols.let(
        F.when(is_long_enough, jensen_shannon_distance(shares, ref_shares))
    )
    # Sampling noise alone gives an expected squared distance of about 0.18 * bins / total.
    noise_margin = F.try_divide(0.36 * F.size(counts), total)
    return distance, F.coalesce(
        distance * distance > limit**2 + noise_margin, F.lit(False)
    )


def _lacks_common_words(
    cols: IntermediateColumns, counts: Column, ref_shares: Column, rules: QualityRules
) -> Column:
    """Check whether the combined count of common words is too low.

    In a short text, sampling noise would hide their absence if each bin were compared separately.
    """
    total = cols.let(_total(counts))
    expected = cols.let(total * (1 - F.element_at(ref_shares, -1)))
    # When the expected count is small, a valid text can have no common words by chance.
    min_required = F.least(
        rules.min_common_ratio * expected, expected - 2 * F.sqrt(expected)
    )
    has_too_few = total - F.element_at(counts, -1) < min_required
    return F.coalesce((total >= rules.min_observations) & has_too_few, F.lit(False))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_whitespace(text: Column, also: str = "") -> Column:
    """Replace ASCII whitespace and ``also`` characters with spaces, so splitting needs no regex."""
    return F.regexp_replace(text, f"[\t\n\v\f\r{also}]", " ")


def _words(normalized: Column) -> Column:
    return F.array_remove(F.split(normalized, " "), "")


def _bare_words(text: Column) -> Column:
    return _words(_normalize_whitespace(F.lower(text), also=".,;:!?"))


def _class_counts(
    cols: IntermediateColumns, text: Column
) -> tuple[dict[str, Column], Column]:
    """Return per-class character counts and the digit count for whitespace-normalized text."""
    stages = [text, cols.let(F.replace(text, F.lit(" ")))]
    # Explicitly listed letters use a lookup table, several times faster than Unicode classes.
    remaining = cols.let(F.regexp_replace(stages[-1], f"[{ascii_lowercase}]+", ""))
    n_digits = cols.let(F.length(F.regexp_replace(remaining, r"\P{N}+", "")))
    for pattern in CHARACTER_CLASSES.values():
        stages.append(
            remaining := cols.let(F.regexp_replace(remaining, f"{pattern}+", ""))
        )
    lengths = cols.let(
        F.array(*[F.length(stage).cast("long") for stage in stages], F.lit(0))
    )
    names = ["space", *CHARACTER_CLASSES, "other"]
    return {name: lengths[i] - lengths[i + 1] for i, name in enumerate(names)}, n_digits


def _common_word_counts(
    cols: IntermediateColumns, text: Column, vocab: Column
) -> Column:
    """Count each word of the comma-separated ``vocab``, with a final bin for all other words."""
    word_ids = cols.let(
        F.transform(_bare_words(text), lambda word: F.find_in_set(word, vocab))
    )
    matches = cols.let(F.array_remove(word_ids, 0))
    counts = F.transform(
        F.split(vocab, ","),
        lambda _, i: F.size(matches) - F.size(F.array_remove(matches, i + 1)),
    )
    return F.array_append(counts, F.size(word_ids) - F.size(matches))


def _count_duplicate_lines(cols: IntermediateColumns, text: Column) -> Column:
    lines = cols.let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _count_repeated_words(cols: IntermediateColumns, words: Column) -> Column:
    """Count words in repeated trigrams in O(n log n), by sorting to make duplicates adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [F.slice(words, start, n_trigrams) for start in (1, 2, 3)]
    indexed = F.arrays_zip(
        *shifted, F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams)
    )
    trigrams = cols.let(F.sort_array(indexed))

    def index_if_repeated(trigram: Column, i: Column) -> Column:
        first, second, third = (
            trigram[field] == F.get(trigrams, i + 1)[field] for field in "012"
        )
        # Adjacent trigrams usually differ in the last word, so compare it first to short-circuit.
        return F.when(third & second & first, i).otherwise(-1)

    dup_indices = cols.let(F.array_remove(F.transform(trigrams, index_if_repeated), -1))
    pairs = F.transform(
        dup_indices, lambda i: F.array(trigrams[i]["3"], trigrams[i + 1]["3"])
    )
    starts = cols.let(F.sort_array(F.flatten(pairs)))
    # Count each trigram's words only up to the start of the next, to avoid double counting.
    lengths = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
    )
    return cols.let(_total(lengths).cast("long"))


def _reference_class_shares(docs: DataFrame, rules: QualityRules) -> DataFrame:
    cols = IntermediateColumns(
        docs.filter(F.length("text") >= max(rules.min_observations, 1))
    )
    counts, n_digits = _class_counts(
        cols, cols.let(_normalize_whitespace(F.col("text")))
    )
    length = cols.let(F.length("text"))
    # An exact median keeps one counter per distinct value, so shares are quantized to 1,001 values.
    *medians, digit_median = (
        F.median(F.rint(1000 * n / length)) for n in (*counts.values(), n_digits)
    )
    lang_stats = cols.rows.groupBy("lang").agg(
        F.array(*medians).alias("medians"),
        (digit_median / 1000).alias("digit_share"),
        F.count("*").alias("docs"),
    )
    shares = F.transform(
        "medians", lambda median: F.try_divide(median, _total(F.col("medians")))
    )
    eligible = lang_stats.filter(F.col("docs") >= rules.min_reference_docs)
    return eligible.select("lang", shares.alias("class_shares"), "digit_share")


def _reference_word_shares(docs: DataFrame, rules: QualityRules) -> DataFrame:
    labelled = docs.filter("lang IS NOT NULL")
    words = labelled.select("lang", F.explode(_bare_words(F.col("text"))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # Common words must be alphabetic. A plain filter would be pushed down below the aggregation,
    # forcing Spark to aggregate a second time for the totals.
    eligible = counts.filter(
        F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("n")) > 0
    )
    bins = F.array_append(
        F.col("top.n").cast("array<double>"), F.expr("total") - _total("top.n")
    )
    return (
        top_k_per_group(eligible, "lang", "word", rules.common_words)
        .join(totals, "lang")
        .select(
            "lang",
            F.array_join("top.word", ",").alias("common_words"),
            F.transform(bins, lambda n: n / F.col("total")).alias("word_shares"),
        )
    )
