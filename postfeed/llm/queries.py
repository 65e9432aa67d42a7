"""Jobs that apply the operators to the tables in a data directory, with production parameters.

Each job takes a SparkSession and a directory containing ``documents``, ``embeddings`` or ``pages``
as Parquet, and returns a compact report with one row per document, vector, page or chunk.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.llm import pii_candidates, secret_scan
from postfeed.llm.batches import set_default_batch_size
from postfeed.llm.embeddings import embedding_groups
from postfeed.llm.extraction import extract_main_text, learn_wrappers
from postfeed.llm.language import identify_languages, learn_profiles
from postfeed.llm.licenses import find_licenses
from postfeed.llm.packing import pack_pieces
from postfeed.llm.pieces import decode_pieces, encode_pieces
from postfeed.llm.pii import find_pii, train_pii_model
from postfeed.llm.pii_examples import generate_synthetic_examples
from postfeed.llm.quality import evaluate_quality, learn_references
from postfeed.llm.secret_examples import generate_labelled_tokens
from postfeed.llm.secret_scan import find_secrets, train_secret_model
from postfeed.llm.simhash import simhash_groups
from postfeed.llm.tokens import tokenize_and_chunk
from postfeed.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang`` and any other columns."""
    return spark.read.parquet(table_path(source, "documents"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def piece_ids(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    set_default_batch_size(spark)
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded = decode_pieces(
        encode_pieces(read_documents(spark, source), model_path), model_path
    )
    return decoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 2."""
    groups = simhash_groups(read_documents(spark, source))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum of its token ids."""
    set_default_batch_size(docs.sparkSession)
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    metadata = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(metadata, SEQUENCE_LENGTH)


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the full corpus into 4,096-token sequences and return one row per chunk."""
    return build_packing_manifest(read_documents(spark, source), tokenizer_dir)


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, using profiles trained with a third of them held out."""
    docs = read_documents(spark, source).withColumn("held_out", _is_held_out())
    predictions = identify_languages(docs, learn_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the base spans."""
    scanned = find_pii(
        read_documents(spark, source),
        train_pii_model(generate_synthetic_examples(spark)),
    )
    return _build_span_report(scanned, pii_candidates.BASE_RULES)


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.93), group and keep flag."""
    return embedding_groups(spark.read.parquet(table_path(source, "embeddings")))


def leaked_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of the base spans."""
    docs = read_documents(spark, source)
    scanned = find_secrets(docs, train_secret_model(generate_labelled_tokens(docs)))
    return _build_span_report(scanned, secret_scan.BASE_RULES)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition counts, language reference distances and keep flag."""
    docs = read_documents(spark, source).select("doc_id", "text", "lang")
    return evaluate_quality(docs, learn_references(docs)).drop("text", "lang")


def license_statements(spark: SparkSession, source: str) -> DataFrame:
    """Report the licenses each document mentions and the positions of its base phrase matches."""
    return find_licenses(read_documents(spark, source)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = spark.read.parquet(table_path(source, "pages"))
    extracted = extract_main_text(pages, learn_wrappers(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _build_span_report(scanned: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return scanned.withColumn(
        "base", F.expr("filter(spans, s -> s.is_base)")
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ],
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")
