"""A toxicity classifier: character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning (2012). Features are binary n-gram indicators. Each is scaled by how much
more likely it is in toxic than in clean texts, then weighted by logistic regression. Features are
not averaged, so surrounding clean text does not dilute a toxic passage.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, when

from concordat.llm.batches import map_texts
from concordat.llm.features import SparseRows, count_char_ngrams
from concordat.llm.training import (
    count_features_by_class,
    fit_on_sample,
    sample_labelled_docs,
    sigmoid,
)
from concordat.storage.scratch import materialize, scratch_scope

NGRAM_ORDERS = (3, 4, 5, 6, 7)
BITS = 22

# Select an n-gram only if its association with toxic texts is strong (log-count ratio) and
# significant (G statistic). Weak features would accumulate until every long text scored as toxic.
MIN_RATIO = 1.5
MIN_EVIDENCE = 15.0


class ToxicityModel(NamedTuple):
    """A linear model in which each n-gram bucket in `features` adds a log-odds weight to `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_bytes: int = 96 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier on `docs (doc_id, text)` whose `labels (doc_id, <label>)` are 0 or 1.

    Training uses at most `max_rows` texts and `max_bytes` from `sample_labelled_docs`, and every
    discriminative n-gram; model size is bounded by the `2 ** BITS` buckets. If no n-gram qualifies,
    every text scores roughly the toxic base rate, or 0.5 if there are no labels.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, label, max_rows, max_bytes, seed)
        counts = materialize(
            count_features_by_class(sample, _extract_binary_ngrams, BITS),
            "ngram_counts",
        )
        features, ratios = _log_count_ratios(counts)
        featurize = partial(
            _extract_binary_ngrams, wanted=_build_feature_mask(features)
        )
        weights, bias = fit_on_sample(
            sample, featurize, partial(_fit_logistic, features, ratios)
        )
    return ToxicityModel(features, weights, float(bias[0]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, into: str = "toxicity"
) -> DataFrame:
    """Add or replace column `into` with the probability that each row's `text` is toxic.

    Null text is scored as empty text, using only the model's bias. Long texts are not truncated,
    duplicate rows are each scored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (_build_feature_mask(model.features), *model)
    )

    def score(texts: list[str]) -> pa.Array:
        feature_mask, features, weights, bias = broadcast_model.value
        ngrams = _extract_binary_ngrams(texts, feature_mask)
        return pa.array(
            sigmoid(ngrams.sums(weights[features.searchsorted(ngrams.features)]) + bias)
        )

    return docs.withColumn(into, map_texts("text", score, "double"))


def _extract_binary_ngrams(
    texts: list[str], wanted: np.ndarray | None = None
) -> SparseRows:
    normalized = [text.lower().replace("\n", " ") for text in texts]
    ngrams = count_char_ngrams(normalized, NGRAM_ORDERS, BITS, wanted)
    return ngrams._replace(counts=np.ones_like(ngrams.counts))


def _build_feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << BITS, bool)
    mask[features] = True
    return mask


def _log_count_ratios(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that predict toxicity, in ascending order, and their log-count ratios."""
    totals = dict(counts.groupBy("label").sum("count").collect())
    if len(totals) < 2:
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_fraction = totals[1] / (totals[0] + totals[1])
    toxic, clean = (
        F.sum(when(col("label") == k, col("count")).otherwise(0)) for k in (1, 0)
    )
    g_statistic = 2 * sum(
        observed
        * log(greatest(observed, lit(1)) / ((toxic + clean) * expected_fraction))
        for observed, expected_fraction in [
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        ]
    )
    # Smooth with one pseudo-count split by class size, so an unseen n-gram has a log ratio of zero.
    ratio = log((toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1))
    stats = counts.groupBy("feature").agg(
        ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    selected = stats.where(
        (col("ratio") >= MIN_RATIO) & (col("evidence") >= MIN_EVIDENCE)
    )
    table = selected.drop("evidence").toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["ratio"].to_numpy()


def _fit_logistic(
    features: np.ndarray,
    ratios: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    penalty: float = 1.0,
    steps: int = 300,
) -> list[np.ndarray]:
    """Fit an L2-regularized logistic regression on the scaled features using full-batch Adam."""
    columns = features.searchsorted(rows.features)
    parameters, first_moment, second_moment = np.zeros((3, len(features) + 1))
    weights, bias = parameters[:-1], parameters[-1:]
    for step in range(1, steps + 1):
        errors = sigmoid(rows.sums((weights * ratios)[columns]) + bias) - labels
        loss_gradient = (
            np.bincount(columns, rows.spread(errors), len(features)) * ratios
        )
        gradient = np.append(loss_gradient + penalty * weights, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= 0.1 * (1 - step / (steps + 1)) * direction
    return [weights * ratios, bias]
