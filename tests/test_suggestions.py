"""Tests for sticker suggestion scoring, using synthetic messages and a synthetic model."""

from random import Random

import pytest

from postfeed.models.suggestions import suggest_stickers
from tests.support.costs import measured


@pytest.mark.parametrize("options", [{}, {"tile_entries": 600}])
def test_only_top_candidates_are_shuffled(spark, tmp_path, options):
    rng = Random(2)
    priors = {f"sticker{n}": rng.randrange(1, 9) / 64 for n in range(500)}
    evidence = {("common", sticker): rng.randrange(1, 4) / 64 for sticker in priors}
    for term in range(40):
        evidence |= {
            (f"term{term}", sticker): 1 / 16 for sticker in rng.sample([*priors], 5)
        }
    rows = [
        (term, sticker, value, priors[sticker])
        for (term, sticker), value in evidence.items()
    ]
    associations_df = spark.createDataFrame(
        rows, ["term", "sticker", "evidence", "prior"]
    )
    associations_df.write.parquet(f"{tmp_path}/associations")
    spark.createDataFrame(priors.items(), ["sticker", "prior"]).write.parquet(
        f"{tmp_path}/priors"
    )
    texts = [
        None,
        "unknown",
        *(f"common term{n % 40} term{n % 37}" for n in range(300)),
    ]
    messages_df = spark.createDataFrame(enumerate(texts), "id bigint, message string")

    with measured(spark) as metrics:
        actual = dict(suggest_stickers(messages_df, str(tmp_path), **options).collect())
    for message_id, text in enumerate(texts):
        terms = set((text or "").split())
        scores = {
            s: p + sum(evidence.get((t, s), 0) for t in terms)
            for s, p in priors.items()
        }
        assert (
            actual[message_id]
            == sorted(scores, key=lambda sticker: (-scores[sticker], sticker))[:5]
        )
    assert 0 < metrics["shuffled_rows"] < len(texts) * len(priors) / 10
