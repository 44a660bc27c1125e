"""Train/test splitting and holdout evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from concordat.functions.expressions import first_matching_label


def data_split(is_labelled: Column, is_held_out: Column) -> Column:
    """Assign each row to `train`, `test` or `unlabelled`.

    All rows get predictions; only `train` rows are used for training.
    """
    splits = {"unlabelled": ~is_labelled, "test": is_held_out}
    return first_matching_label(splits, "train").alias("data_split")


def compute_holdout_score(
    predictions: DataFrame, score: Column, weight: str | None = None
) -> dict[str, float | None]:
    """Return the test row count and mean score, using `weight` as an optional frequency weight."""
    row_weight = col(weight) if weight else lit(1)
    test_predictions = predictions.where("data_split = 'test'")
    row_count, total_score = test_predictions.agg(
        F.sum(row_weight), F.sum(score.cast("double") * row_weight)
    ).first()
    return {
        "test_rows": row_count or 0,
        "test_score": (total_score or 0) / row_count if row_count else None,
    }
