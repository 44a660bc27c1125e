"""Shared vector search utilities: input validation, matrix conversion and hit ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, isnotnull

from concordat.llm.batches import flatten_list_array
from concordat.operators.ordering import top_n_per_group


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `(vec_id, embedding)` for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the maximum valid vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = df.where(isnotnull("vec_id") & is_finite)
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def to_padded_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with `dimensions` columns, zero-padding shorter vectors."""
    row_offsets, values = flatten_list_array(column)
    matrix = np.zeros((len(column), dimensions), values.dtype)
    matrix[np.arange(dimensions) < np.diff(row_offsets)[:, None]] = values
    return matrix


def select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` hits by score, ranked from 1. Ties go to the lower `vec_id`."""
    ranked = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
