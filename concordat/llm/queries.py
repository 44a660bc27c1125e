"""Queries that apply each operator to a full table with its production settings.

`folder` holds `documents.parquet (doc_id, text, lang, source, n_chars)`, `labels.parquet (doc_id,
quality, toxic)`, `embeddings.parquet (vec_id, embedding)` and `benchmark.parquet (item_id, text)`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from concordat.llm.bit_slices import top_inner_products
from concordat.llm.decontamination import measure_contamination
from concordat.llm.hilbert import nearest_neighbours
from concordat.llm.jaccard import cluster_near_duplicates
from concordat.llm.language import identify_languages, train_language_model
from concordat.llm.lexical_search import rank_documents
from concordat.llm.licenses import scan_licenses
from concordat.llm.lines import dedup_lines
from concordat.llm.mixing import cyclic_weights, plan_mix
from concordat.llm.pieces import round_trip
from concordat.llm.postings import COUNTS, POSITIONS, build_index
from concordat.llm.quality import score_quality, train_quality
from concordat.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

QUERY_FILTER = "vec_id % 50 = 0"
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

# Folds held out from training, as `(modulus, remainder)` of the CRC-32 of `doc_id` cast to string.
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(modulus: int, remainder: int) -> Column:
    """Return whether a row's `doc_id` is in the given fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer model path, using the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove document lines that are within two edits, or 5% of the length, of an earlier line."""
    return dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr("doc_id", "text", "size(removed_lines) AS n_removed", "removed_lines")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-document sampling plan, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, cyclic_weights(docs))


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for every 50th vector, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(QUERY_FILTER))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five quantised inner products for every 50th vector, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where(QUERY_FILTER))


def piece_digests(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return round_trip(docs, model_file or get_default_tokenizer_path()).selectExpr(
        "doc_id",
        "length(pieces.packed) DIV 4 AS n_tokens",
        "sha2(pieces.packed, 256) AS ids_sha256",
        "sha2(pieces.decoded, 256) AS decoded_sha256",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard license ids each document declares, and all of its notices in full."""
    licenses_expr = "filter(notices, notice -> NOT notice.is_denied).license"
    return scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", f"sort_array(array_distinct({licenses_expr})) AS licenses", "notices"
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out one third of the labels."""
    labels = read_table(spark, folder, "labels").where(~held_out(*TOXICITY_FOLD))
    return train_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with the model from `build_toxicity_model`."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, build_toxicity_model(spark, folder), into="score")
    return _predict_labels(scored, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(*QUALITY_FOLD))
    scored = score_quality(docs, train_quality(docs, labels), into="score")
    return _predict_labels(scored, QUALITY_FOLD, QUALITY_THRESHOLD)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", held_out(*LANGUAGE_FOLD)
    )
    return identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "language.code AS lang_pred",
        "language.probability AS score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    index = build_index(read_table(spark, folder, "documents"), kinds=[POSITIONS])
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return measure_contamination(
        index, read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def best_matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = build_index(read_table(spark, folder, "documents"), kinds=[COUNTS])
    return rank_documents(index, read_table(spark, folder, "benchmark"))


def _predict_labels(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(*fold).alias("held_out"), "score", predicted
    )
