"""Tests for how much data k-means iterations collect to the driver."""

import numpy as np
import pytest

from postfeed.models import clusters
from postfeed.models.themes import topic_themes
from postfeed.sources.scratch import materialize
from tests.support.tables import NOON, write_tables


def test_iteration_collects_only_cluster_sum_deltas(spark, monkeypatch):
    usage_df = spark.range(80_000).selectExpr(
        "string(id DIV 500) AS who", "id % 40000 AS what"
    )
    vectors = materialize(clusters.build_sparse_vectors(usage_df, "who", "what"))
    model = clusters.fit(vectors, 3)
    collected_sizes = []
    original_collect = type(vectors).collect

    def spy_collect(df):
        rows = original_collect(df)
        collected_sizes.append(sum(len(row.change) for row in rows))
        return rows

    monkeypatch.setattr(type(vectors), "collect", spy_collect)
    random_sums = np.random.default_rng(0).integers(1 << 40, size=model.centres.shape)
    sums = clusters._cluster_sums(vectors, model, np.zeros_like(random_sums))
    assert (clusters._cluster_sums(vectors, model, sums) == sums).all()
    assert (clusters._cluster_sums(vectors, model, random_sums) == sums).all()
    assert collected_sizes[0] < 4 * np.count_nonzero(sums) and collected_sizes[1] < 100


def test_themes_collect_full_tables_only_outside_iterations(
    spark, odd_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    collected_columns = []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        collected_columns.append(df.columns)
        return original_to_arrow(df)

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    assert topic_themes(spark, odd_dir).count() > 0
    assert collected_columns == [["slot", "n"]]


@pytest.mark.parametrize(
    "vocabularies", [10, 30], ids=["shared words", "no shared word"]
)
def test_model_is_collected_only_from_previous_run(
    spark, tmp_path, monkeypatch, vocabularies
):
    loaded_slots, original_load = [], clusters.load

    def spy_load(*args):
        model = original_load(*args)
        loaded_slots.extend(model.slots)
        return model

    monkeypatch.setattr(clusters, "load", spy_load)
    posts = [
        {
            "id": n,
            "received_at": NOON,
            "topic": str(n),
            "message": f"word{n % vocabularies} " * 50,
        }
        for n in range(30)
    ]
    source = write_tables(tmp_path, forum_posts=posts)
    model_path = str(tmp_path / "model")
    first_run_rows = sorted(topic_themes(spark, source, model_path).collect())
    assert len(first_run_rows) == 30 and not loaded_slots
    assert sorted(topic_themes(spark, source, model_path).collect()) == first_run_rows
    assert len(loaded_slots) == (10 if vocabularies == 10 else 0)
