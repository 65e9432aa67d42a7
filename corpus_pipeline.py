"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Corpus
statistics are fitted on the stage's own input. Every stage except the last preserves its input
columns, including any extra ones, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.llm.batches import set_default_batch_size
from postfeed.llm.language import UNDETERMINED, identify_languages, learn_profiles
from postfeed.llm.pii import find_pii, train_pii_model
from postfeed.llm.pii_examples import generate_synthetic_examples
from postfeed.llm.quality import evaluate_quality, learn_references
from postfeed.llm.queries import build_packing_manifest, read_documents
from postfeed.llm.simhash import drop_near_duplicates
from postfeed.sources.scratch import IterationCheckpointer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    A null ``lang`` is filled with the predicted language. Duplicate rows are either all kept or
    all dropped.
    """
    set_default_batch_size(spark)
    predictions_df = identify_languages(_wrap_in_struct(docs), learn_profiles(docs))
    lang = F.coalesce("lang", F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED)))
    return _unwrap_struct(predictions_df.filter("accepted"), lang=lang)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language.

    Duplicate rows are either all kept or all dropped.
    """
    return _unwrap_struct(
        evaluate_quality(_wrap_in_struct(docs), learn_references(docs)).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` for redacted rows.

    No rows are dropped, and null text stays null.
    """
    pii_df = find_pii(
        _wrap_in_struct(docs), train_pii_model(generate_synthetic_examples(spark))
    )
    n_chars = F.expr("if(size(spans) > 0, length(redacted), document.n_chars)")
    return _unwrap_struct(pii_df, text=F.col("redacted"), n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per document segment.

    Null text yields only the end token. Duplicate rows are each packed.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared scratch directory, so losing an
    executor recomputes at most one stage. Only the latest checkpoint is retained.
    """
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.save(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that operator outputs cannot overwrite its columns."""
    return docs.select("text", "lang", F.struct("*").alias("document"))


def _unwrap_struct(df: DataFrame, **overrides: Column) -> DataFrame:
    document = F.col("document")
    for name, value in overrides.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")
