"""Shared training utilities for text classifiers: sampling, per-class counts and model fitting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from concordat.llm.batches import (
    flatten_list_array,
    to_list_array,
    iter_text_slices,
    encode_utf8,
)
from concordat.llm.features import SparseRows
from concordat.operators.joins import semi_join
from concordat.storage.scratch import materialize

Featurizer = Callable[[list[str]], SparseRows]

_COUNTS_PER_BATCH = 1 << 16

# A task that sees many labels flushes its counters early once it holds more than this many.
_MAX_COUNTERS = 1 << 23


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return a seeded sample `(draw, label, text)` limited to `max_rows` and `max_bytes`.

    Texts are never truncated. Labels other than 0 and 1 and labels without a document are ignored.
    Rows are deduplicated by `doc_id`, keeping the maximum label and text.
    """
    valid_labels = labels.where(col(label_col).cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    valid_labels = semi_join(valid_labels, docs, "doc_id").withColumn(
        "draw", xxhash64(lit(seed), "doc_id")
    )
    sampled_labels = broadcast(valid_labels.orderBy("draw").limit(max_rows))
    texts = docs.select("doc_id", encode_utf8().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.where(length("text") <= max_bytes).groupBy("draw", "label")
    sample = materialize(texts.agg(F.max("text").alias("text")), "labelled")

    sizes = (
        sample.select("draw", length("text").alias("size")).toArrow().sort_by("draw")
    )
    over_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    return (
        sample.where(col("draw") < int(over_budget[0])) if len(over_budget) else sample
    )


def count_features_by_class(
    df: DataFrame, featurize: Featurizer, hash_bits: int
) -> DataFrame:
    """Aggregate the features of `(label, text)` rows into `(label, feature, count)`.

    Each task pre-aggregates its texts, so a dominant label does not become a hot key.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush_counts() -> Iterator[pa.RecordBatch]:
            while counts_by_label:
                label, counts = counts_by_label.popitem()
                for start in range(0, len(counts), _COUNTS_PER_BATCH):
                    features = start + np.flatnonzero(
                        counts[start : start + _COUNTS_PER_BATCH]
                    )
                    columns = [
                        np.full(len(features), label),
                        features,
                        counts[features],
                    ]
                    yield pa.record_batch(columns, ["label", "feature", "count"])

        counts_by_label = defaultdict(lambda: np.zeros(1 << hash_bits, np.int64))
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                for _, texts in iter_text_slices(batch["text"].filter(labels == label)):
                    feature_rows = featurize(texts)
                    np.add.at(
                        counts_by_label[label],
                        feature_rows.features,
                        feature_rows.counts,
                    )
                if len(counts_by_label) << hash_bits > _MAX_COUNTERS:
                    yield from flush_counts()
        yield from flush_counts()

    partial_counts = df.select("label", "text").mapInArrow(
        count_partition, "label int, feature long, count long"
    )
    # Each task's rows are already distinct. Repartitioning first avoids a map-side hash aggregate.
    by_feature = partial_counts.repartition("feature").groupBy("label", "feature")
    return by_feature.agg(F.sum("count").alias("count"))


def fit_on_sample(
    sample: DataFrame,
    featurize: Featurizer,
    fit: Callable[[SparseRows, np.ndarray], list[np.ndarray]],
) -> list[np.ndarray]:
    """Featurize a sample in parallel, then call `fit(features, labels)` in a single task.

    `sample` comes from `sample_labelled_docs`. Rows are sorted by `draw`, so the model does not
    depend on partitioning. Returns the fitted arrays, flattened.
    """
    schema = pa.schema(
        {
            "draw": pa.int64(),
            "label": pa.int32(),
            "features": pa.list_(pa.int32()),
            "counts": pa.list_(pa.int32()),
        }
    )

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                starts, *entries = featurize(texts)
                columns = [
                    to_list_array(starts, values.astype(np.int32)) for values in entries
                ]
                yield pa.record_batch(
                    [batch["draw"][rows], batch["label"][rows], *columns], schema
                )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([batch.cast(schema) for batch in batches], schema)
        features = SparseRows(
            *flatten_list_array(table["features"]),
            flatten_list_array(table["counts"])[1],
        )
        for array in fit(features, table["label"].to_numpy()):
            values = array.astype(np.float32).ravel()
            yield pa.record_batch(
                {"values": to_list_array(np.array([0, len(values)]), values)}
            )

    features_df = sample.mapInArrow(
        featurize_partition,
        "draw long, label int, features array<int>, counts array<int>",
    )
    sorted_df = features_df.repartition(1).sortWithinPartitions("draw")
    model = sorted_df.mapInArrow(fit_partition, "values array<float>").toArrow()
    # Spark launches no task for an empty sample, so fit on the driver in that case.
    model = model if len(model) else pa.Table.from_batches(fit_partition([]))
    return [array.values.to_numpy() for array in model["values"]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis without overflow."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
