"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, exp, greatest, lit, struct, when

from concordat.llm.batches import map_texts, encode_utf8
from concordat.llm.features import SparseRows, count_char_ngrams
from concordat.llm.steps import make_unique_column_name
from concordat.llm.training import count_features_by_class
from concordat.storage.scratch import materialize, scratch_scope

ORDERS = (1, 2, 3, 4)
BITS = 16
UNDETERMINED = "und"

# Number of languages scored per pass. Limits the broadcast matrix to 64 MB.
CHUNK_LANGUAGES = 256


class LanguageModel(NamedTuple):
    """Sorted language codes, their log priors, and one row of log-probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, label_col: str = "lang", smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the n-gram counts of rows where `text` and `label_col` are both non-null.

    Rows are not deduplicated. The model takes 256 kB per language.
    """
    labeled_df = docs.select(
        col(label_col).cast("string").alias("language"), "text"
    ).dropna()
    doc_counts = dict(labeled_df.groupBy("language").count().collect())
    languages = sorted(doc_counts)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << BITS), np.float32))

    label_index = array_position(lit(languages), col("language")).cast("int") - 1
    training_df = labeled_df.select(
        label_index.alias("label"), encode_utf8().alias("text")
    )
    matrices = []
    with scratch_scope(docs.sparkSession):
        counts_df = materialize(
            count_features_by_class(training_df, _extract_ngrams, BITS), "ngram_counts"
        )
        for start in range(0, len(languages), CHUNK_LANGUAGES):
            chunk_size = len(languages[start : start + CHUNK_LANGUAGES])
            chunk_table = counts_df.where(
                col("label").between(start, start + chunk_size - 1)
            ).toArrow()
            labels, features, observed_counts = (
                column.to_numpy() for column in chunk_table.columns
            )
            counts = np.full((chunk_size, 1 << BITS), float(smoothing))
            counts[labels - start, features] += observed_counts
            matrices.append(
                np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
            )
    priors = np.array([doc_counts[language] for language in languages]) / sum(
        doc_counts.values()
    )
    return LanguageModel(languages, np.log(priors), np.concatenate(matrices))


def identify_languages(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct `output_col` with the predicted language `code` and `probability` for `text`.

    Ties go to the first language. If the text is null or has no letters, or the model has no
    languages, the code is `und` with probability 0. An existing `output_col` is overwritten. Long
    texts are not truncated, and empty input returns no rows. Scoring takes one pass per
    `CHUNK_LANGUAGES` languages.
    """
    best_col = make_unique_column_name(docs, "best")
    candidate_col = make_unique_column_name(docs, "rival")
    docs = docs.withColumn(best_col, _predict_chunk(docs, model, 0))
    for start in range(CHUNK_LANGUAGES, len(model.languages), CHUNK_LANGUAGES):
        docs = materialize(docs, "scored").withColumn(
            candidate_col, _predict_chunk(docs, model, start)
        )
        best, candidate = col(best_col), col(candidate_col)
        code = when(candidate["fit"] > best["fit"], candidate["code"]).otherwise(
            best["code"]
        )
        max_score = greatest(best["fit"], candidate["fit"])
        odds = sum(
            pred["odds"] * exp(pred["fit"] - max_score) for pred in (best, candidate)
        )
        merged = struct(code.alias("code"), max_score.alias("fit"), odds.alias("odds"))
        docs = docs.withColumn(best_col, merged).drop(candidate_col)
    prediction = struct(
        f"{best_col}.code", (1 / col(best_col)["odds"]).alias("probability")
    )
    return docs.withColumn(output_col, prediction).drop(*{best_col} - {output_col})


def _predict_chunk(docs: DataFrame, model: LanguageModel, start: int) -> Column:
    """Predict the most likely language in the chunk of languages beginning at `start`.

    Returns a struct of its `code`, its log-probability `fit`, and `odds`, the ratio of the chunk's
    total probability to that language's probability.
    """
    chunk = tuple(field[start : start + CHUNK_LANGUAGES] for field in model)
    broadcast_chunk = docs.sparkSession.sparkContext.broadcast(chunk)

    def predict_batch(texts: list[str]) -> pa.Array:
        languages, log_priors, log_probabilities = broadcast_chunk.value
        ngrams = _extract_ngrams(texts)
        scores = np.zeros((len(texts), max(len(languages), 1)))
        counts = ngrams.counts.astype(np.float32)
        for column, (log_prior, row) in enumerate(zip(log_priors, log_probabilities)):
            scores[:, column] = log_prior + ngrams.sums(
                row.take(ngrams.features) * counts
            )
        is_classifiable = np.array(
            [bool(languages) and any(map(str.isalpha, text)) for text in texts]
        )
        codes = pa.array([UNDETERMINED, *languages]).take(
            (scores.argmax(axis=1) + 1) * is_classifiable
        )
        max_scores = scores.max(axis=1)
        odds = np.where(
            is_classifiable, np.exp(scores - max_scores[:, None]).sum(axis=1), np.inf
        )
        return pa.StructArray.from_arrays(
            [codes, max_scores, odds], ["code", "fit", "odds"]
        )

    return map_texts("text", predict_batch, "code string, fit double, odds double")


def _extract_ngrams(texts: list[str]) -> SparseRows:
    return count_char_ngrams([text.lower() for text in texts], ORDERS, BITS)
