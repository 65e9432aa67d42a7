"""Test language identification on held-out data and against a reference implementation."""

import zlib
from collections import Counter
from random import Random
from string import ascii_lowercase

import regex
from pyspark.sql import functions as F

from postfeed.llm.language import identify_languages, learn_profiles
from postfeed.llm.queries import predicted_languages, read_documents
from tests.llm.support import assert_same_rows, documents


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def build_ngram_profile(texts, size: int) -> dict[str, int]:
    word_counts = Counter(
        word for text in texts for word in regex.findall(r"\p{L}+", text.lower())
    )
    counts = Counter()
    for word, n in word_counts.items():
        for length in (1, 2, 3):
            for start in range(len(word) + 3 - length):
                counts[f" {word} "[start : start + length]] += n
    ranked = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    rows = {row.doc_id: row for row in predicted_languages(spark, corpus_dir).collect()}
    held_out = [doc for doc in corpus if rows[doc["doc_id"]].held_out]
    assert held_out == [doc for doc in corpus if is_held_out(doc["doc_id"])]
    n_correct = sum(rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out)
    assert n_correct >= 0.99 * len(held_out) and all(
        row.accepted for row in rows.values()
    )


def test_scores_match_reference_out_of_place_distances(
    large_scale_spark, odd_corpus_dir, odd_corpus
):
    training = [
        doc for doc in odd_corpus if not is_held_out(doc["doc_id"]) and doc["lang"]
    ]
    profiles = {
        lang: build_ngram_profile(
            (doc["text"] or "" for doc in training if doc["lang"] == lang), 1000
        )
        for lang in sorted({doc["lang"] for doc in training})
    }
    penalty = max(map(len, profiles.values()))

    def predict_language(text: str | None) -> tuple[str, float]:
        doc_profile = build_ngram_profile([text or ""], 300)
        costs = {
            lang: sum(
                abs(ranks[ngram] - rank) if ngram in ranks else penalty
                for ngram, rank in doc_profile.items()
            )
            for lang, ranks in profiles.items()
        }
        best_lang = min(costs, key=costs.get)
        max_cost = penalty * len(doc_profile)
        return (
            (best_lang, (max_cost - costs[best_lang]) / max_cost)
            if doc_profile
            else ("und", 0.0)
        )

    expected = [
        (d["doc_id"], is_held_out(d["doc_id"]), *predict_language(d["text"]))
        for d in odd_corpus
    ]
    result_df = predicted_languages(large_scale_spark, odd_corpus_dir)
    assert_same_rows(result_df.drop("accepted"), expected)


def test_rejects_unknown_script(spark, corpus_dir, corpus):
    profiles = learn_profiles(read_documents(spark, corpus_dir))
    texts = [corpus[0]["text"], "Это совсем другой язык", "123", None]
    rows = identify_languages(documents(spark, texts), profiles).collect()
    assert [row.accepted for row in rows] == [True, False, False, False]
    assert [row.lang_pred for row in rows] == [corpus[0]["lang"], "de", "und", "und"]


def test_rejects_gibberish_and_unknown_languages_in_known_script(
    spark, corpus_dir, corpus
):
    # The Finnish and Italian passages and the random letters are synthetic test data.
    rng = Random(1)
    unknown_texts = [
        "Aamulla lähdimme kävelemään järven rantaan, jossa vanha kalastaja korjasi verkkojaan. Hän "
        "kertoi meille, että talvi oli ollut pitkä ja kylmä, mutta kevät toisi taas paljon kalaa.",
        "Questa mattina siamo andati a passeggiare lungo il lago, dove un vecchio pescatore "
        "riparava le sue reti. Ci ha raccontato che l'inverno era stato lungo e molto freddo.",
        *(
            "".join(rng.choices(ascii_lowercase + " " * 5, k=size))
            for size in (400, 2000)
        ),
    ]
    texts = unknown_texts + [doc["text"] for doc in corpus[:200]]
    profiles = learn_profiles(read_documents(spark, corpus_dir))
    rows = identify_languages(documents(spark, texts), profiles).collect()
    assert [row.text for row in rows if not row.accepted] == unknown_texts


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(spark, ["same"], "zz").union(documents(spark, ["same"], "aa"))
    rows = identify_languages(docs_df, learn_profiles(docs_df)).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("aa", 1.0)] * 2


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs_df = documents(spark, ["words", "..."]).withColumn("lang", F.lit(None))
    rows = identify_languages(docs_df, learn_profiles(docs_df)).collect()
    assert [(row.lang_pred, row.accepted) for row in rows] == [
        ("und", True),
        ("und", False),
    ]
