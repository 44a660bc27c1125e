"""Per-key streaming state, maintained in Spark's state store by built-in aggregates.

A micro-batch reads only the state of its own keys, and Python is never called per key. Collect
aggregates get no map-side reduction, so rows are first pre-aggregated within their input partition.
As a result, even a hot key adds only a few rows per Arrow batch to its state.

Timestamps are passed as epoch microseconds to avoid time zone conversions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STATEMENTS_IN_STATE = 16

_STATEMENT_COLS = ["subj", "pred", "obj"]
_EDIT_SCHEMA = "subj string, pred string, obj string, at long"
_SPAN_SCHEMA = "first_at long, last_at long, attempts long, failures long"
_MERGE_BUFFER_BYTES = 16 << 20


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key."""

    def deduplicate_batch(table: pa.Table) -> pa.Table:
        indexed = table.select(keys).append_column("_row", [np.arange(len(table))])
        return table.take(_aggregate_by_keys(indexed, list(keys), _row="min")["_row"])

    return _preaggregate_batches(
        stream, deduplicate_batch, stream.schema.toDDL()
    ).dropDuplicates(list(keys))


def accumulate_item_statements(
    triples: DataFrame, max_statements: int = MAX_STATEMENTS_IN_STATE
) -> DataFrame:
    """Emit the accumulated statements of each item in a micro-batch, with their earliest edit times.

    Items with more than `max_statements` statements are flagged `is_crowded`, and only a limited
    number of their edits per Arrow batch enter the state. Overflow rows are flagged `is_surplus`
    and emitted only once, so the caller must persist them.
    """

    def rank_statements(edits: pa.Table) -> pa.Table:
        earliest = _sort_ascending(
            _aggregate_by_keys(edits, _STATEMENT_COLS, at="min"), *_STATEMENT_COLS
        )
        return earliest.append_column(
            "place", [_row_indices_in_group(earliest, "subj")]
        )

    # Let one statement beyond `max_statements` into the state to detect items over the limit.
    # The remaining rows bypass the shuffle.
    edits = _preaggregate_batches(
        _select_edits(triples), rank_statements, f"{_EDIT_SCHEMA}, place long"
    )
    is_overflow = col("place") > max_statements
    by_item = edits.where(~is_overflow).groupBy("subj")
    state = by_item.agg(expr("sort_array(collect_set((pred, obj, at))) AS held"))
    is_duplicate = (
        "edit.pred <=> get(held, i - 1).pred AND edit.obj <=> get(held, i - 1).obj"
    )
    state = state.selectExpr(
        "subj", f"filter(held, (edit, i) -> NOT ({is_duplicate})) AS held"
    )
    accumulated = state.selectExpr(
        "subj",
        "inline(held)",
        f"size(held) > {max_statements} AS is_crowded",
        "false AS is_surplus",
    )
    overflow = edits.where(is_overflow).selectExpr(
        *_STATEMENT_COLS, "at", "true", "true"
    )
    edited_at = timestamp_micros("at").alias("edited_at")
    return accumulated.union(overflow).select(
        *_STATEMENT_COLS, edited_at, "is_crowded", "is_surplus"
    )


def find_identifier_conflicts(triples: DataFrame) -> DataFrame:
    """Emit each `(pred, obj)` in a micro-batch that multiple items claim, with the first two items.

    The state per identifier is a count plus the two earliest claims from each Arrow batch,
    regardless of how many items claim it. A discarded claim can only move into the top two through
    an edit with an earlier timestamp, which would arrive as a new row.
    """

    def get_first_two_claims(claims: pa.Table) -> pa.Table:
        claims = _sort_ascending(
            _aggregate_by_keys(claims, _STATEMENT_COLS, at="min"),
            "pred",
            "obj",
            "at",
            "subj",
        )
        return claims.filter(_row_indices_in_group(claims, "pred", "obj") < 2)

    edits = _select_edits(triples)
    new_claims = deduplicate_stream(edits, *_STATEMENT_COLS).selectExpr(
        "pred", "obj", "true AS is_new"
    )
    earliest_claims = _preaggregate_batches(
        edits, get_first_two_claims, _EDIT_SCHEMA
    ).selectExpr("pred", "obj", "(at, subj) AS claim")
    by_identifier = new_claims.unionByName(
        earliest_claims, allowMissingColumns=True
    ).groupBy("pred", "obj")
    state = by_identifier.agg(
        count("is_new").alias("holders"),
        sort_array(collect_set("claim")).alias("claims"),
    )
    first_holder = col("claims")[0]["subj"]
    second_claim = get(
        F.filter("claims", lambda claim: claim["subj"] != first_holder), 0
    )
    return state.where("holders > 1").select(
        "pred",
        "obj",
        "holders",
        first_holder.alias("first_holder"),
        second_claim["subj"].alias("second_holder"),
        timestamp_micros(second_claim["at"]).alias("raised_at"),
    )


def sessionize_attempts(attempts: DataFrame, gap: timedelta) -> DataFrame:
    """Emit all sessions to date for each `requested_id` in a micro-batch.

    A session is a sequence of attempts `(fetched_at, usable)` at most `gap` apart. Attempts are
    merged within their input partition and again after repartitioning by id, so even a hot key adds
    only about one state entry per session in the micro-batch.
    """
    merge_spans = partial(_merge_spans, gap=gap // timedelta(microseconds=1))

    def merge_state_spans(state: pa.Table) -> pa.Table:
        span_lists = state["spans"].combine_chunks()
        ids = state["requested_id"].take(span_lists.value_parent_indices())
        return merge_spans(
            pa.Table.from_struct_array(span_lists.flatten()).append_column(
                "requested_id", ids
            )
        )

    spans = attempts.selectExpr(
        "requested_id",
        "unix_micros(fetched_at) AS first_at",
        "unix_micros(fetched_at) AS last_at",
        "1L AS attempts",
        "if(usable, 0L, 1L) AS failures",
    )
    schema = f"requested_id string, {_SPAN_SCHEMA}"
    spans = _preaggregate_batches(
        spans, merge_spans, schema, _MERGE_BUFFER_BYTES
    ).repartition("requested_id")
    by_id = _preaggregate_batches(
        spans, merge_spans, schema, _MERGE_BUFFER_BYTES
    ).groupBy("requested_id")
    state = by_id.agg(collect_list(struct(*spans.columns[1:])).alias("spans"))
    timestamp_cols = {name: timestamp_micros(name) for name in ("first_at", "last_at")}
    sessions = _preaggregate_batches(state, merge_state_spans, schema)
    return sessions.withColumns(
        timestamp_cols | {"answered": col("failures") < col("attempts")}
    )


def _merge_spans(spans: pa.Table, gap: int) -> pa.Table:
    """Merge each id's spans that overlap or are at most `gap` apart, summing their counts.

    Start and end times are sorted independently. A new session begins at a span that starts more
    than `gap` after all earlier spans have ended.
    """
    ids = (
        spans["requested_id"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    starts = spans["first_at"].to_numpy()
    ends = spans["last_at"].to_numpy()
    start_order = np.lexsort((starts, ids))
    end_order = np.lexsort((ends, ids))
    same_session = (np.diff(ids[start_order]) == 0) & (
        starts[start_order[1:]] <= ends[end_order[:-1]] + gap
    )
    start_indices = np.flatnonzero(np.append(True, ~same_session))
    end_mask = np.append(~same_session, True)
    sessions = spans.select(["requested_id", "first_at"]).take(
        start_order[start_indices]
    )
    sessions = sessions.append_column(
        "last_at", spans["last_at"].take(end_order[end_mask])
    )
    for name in ("attempts", "failures"):
        totals = np.add.reduceat(spans[name].to_numpy()[start_order], start_indices)
        sessions = sessions.append_column(name, [totals])
    return sessions


def _select_edits(triples: DataFrame) -> DataFrame:
    return triples.select(
        *_STATEMENT_COLS, unix_micros("edited_at").alias("at")
    ).dropna()


def _preaggregate_batches(
    stream: DataFrame,
    aggregate_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    min_bytes: int = 0,
) -> DataFrame:
    """Apply `aggregate_fn` to each Arrow batch within its partition, without a shuffle or state.

    If `min_bytes` is set, each task buffers batches up to that size and aggregates them together.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            if (buffer_bytes := buffer_bytes + batch.nbytes) >= min_bytes:
                yield from aggregate_fn(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from aggregate_fn(pa.Table.from_batches(buffer)).to_batches()

    return stream.mapInArrow(aggregate_partition, schema)


def _aggregate_by_keys(table: pa.Table, keys: list[str], **aggregates: str) -> pa.Table:
    aggregated = table.group_by(keys, use_threads=False).aggregate(
        list(aggregates.items())
    )
    result_cols = [
        *keys,
        *(f"{column}_{function}" for column, function in aggregates.items()),
    ]
    return aggregated.select(result_cols).rename_columns([*keys, *aggregates])


def _sort_ascending(table: pa.Table, *sort_cols: str) -> pa.Table:
    return table.sort_by([(column, "ascending") for column in sort_cols])


def _row_indices_in_group(table: pa.Table, *keys: str) -> np.ndarray:
    """Return each row's zero-based index within its group of consecutive rows with equal keys."""
    indices = np.arange(len(table))
    is_group_start = np.zeros(len(table), bool)
    for key in keys:
        is_group_start[1:] |= (
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy().astype(bool)
        )
    return indices - np.maximum.accumulate(indices * is_group_start)
