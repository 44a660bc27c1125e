"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
contains `documents.parquet` and `labels.parquet`. All stages but the last preserve the columns of
`docs`, regardless of their names. Texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from concordat.llm.jaccard import drop_near_duplicates
from concordat.llm.lines import dedup_lines
from concordat.llm.mixing import cyclic_weights, mix_documents
from concordat.llm.pieces import round_trip
from concordat.llm.queries import (
    TOXICITY_THRESHOLD,
    get_default_tokenizer_path,
    read_table,
    build_toxicity_model,
)
from concordat.llm.steps import materialize_step, make_unique_column_name
from concordat.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below `TOXICITY_THRESHOLD`.

    Null texts are scored as empty strings, and duplicates receive the same score.
    """
    score_col = make_unique_column_name(docs, "toxicity")
    scored_df = score_toxicity(
        docs, build_toxicity_model(spark, sf_dir), into=score_col
    )
    return scored_df.where(col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update `n_chars` to match.

    Rows left with only whitespace are dropped; rows that were already null or blank are kept.
    A near-duplicate is dropped entirely if its duplicate lines make up most of both texts, since
    the next stage could not detect it from the remaining text. Each duplicated line is retained
    in the row with the smallest `doc_id`, including every copy of that row.
    """
    removed_col = make_unique_column_name(docs, "removed_lines")
    is_changed = size(removed_col) > 0
    deduped_df = dedup_lines(docs, into=removed_col, copy_percent=50)
    deduped_df = deduped_df.where(~is_changed | col("text").rlike(r"(?U)\S"))
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).drop(removed_col)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near-duplicates.

    Null texts and texts without words are never considered near-duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match cyclic source weights (1, 2, 3, 1, ...).

    Null is treated as a separate source. Rows without words add nothing to the mix and are dropped.
    """
    return mix_documents(docs, cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids and whether they decode back to the original text.

    Null texts are treated as empty strings.
    """
    return round_trip(docs, get_default_tokenizer_path()).selectExpr(
        "doc_id",
        "source",
        "length(pieces.packed) DIV 4 AS n_tokens",
        "pieces.packed AS packed_ids",
        "pieces.decoded = coalesce(text, '') AS is_lossless",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_class),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
