"""Backfill a stream by replaying a stored table into its source directory, oldest rows first."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from concordat.session import ROCKSDB_STATE_CONFIG
from concordat.sources.snapshot import Snapshot
from concordat.storage import files
from concordat.streaming.batches import read_parquet_stream

MIN_BATCHES = 3
ROWS_PER_BATCH = 2_000_000_000
ROWS_PER_STATE_PARTITION = 1_000_000


def _batch_no(sort_key: Column, boundaries: Sequence[float], offset: int = 0) -> Column:
    """Return the zero-padded count of boundaries below `sort_key`, using binary search."""
    if not boundaries:
        return lit(f"{offset:06d}")
    mid = len(boundaries) // 2
    left = _batch_no(sort_key, boundaries[:mid], offset)
    right = _batch_no(sort_key, boundaries[mid + 1 :], offset + mid + 1)
    return when(sort_key > boundaries[mid], right).otherwise(left)


def _write_backlog(
    df: DataFrame, row_count: int, order_by: str, output_dir: str
) -> None:
    if not row_count:
        df.write.parquet(f"{output_dir}/batch=0")
        return
    num_batches = max(MIN_BATCHES, math.ceil(row_count / ROWS_PER_BATCH))
    sort_key = col(order_by).cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(sort_key.alias("at")).approxQuantile(
        "at", probabilities, 0.1 / num_batches
    )
    batched_df = df.withColumn("batch", _batch_no(sort_key, boundaries))
    batched_df.write.parquet(output_dir, mode="append", partitionBy="batch")


def _create_stream_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Create a streaming session with shuffle partitions sized for the table.

    The number of state partitions cannot change once a stream has started.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(row_count / ROWS_PER_STATE_PARTITION))
    settings = {
        **ROCKSDB_STATE_CONFIG,
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def _process_all_available(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()


def replay_table(
    tables: Snapshot,
    table_name: str,
    order_by: str,
    state_dir: str,
    start_queries: Callable[[DataFrame], Sequence[StreamingQuery]],
    wanted: Column | None = None,
) -> None:
    """Replay a table in batches through the queries returned by `start_queries(stream)`.

    Blocks until all rows are processed. Calling it again with the same `state_dir` resumes with
    the remaining batches. The optional `wanted` filter is applied before any rows are copied.
    """
    spark, df = tables.spark, tables.table(table_name)
    df = df if wanted is None else df.where(wanted)
    backlog_dir = f"{state_dir}/backlog"
    inbox_dir = f"{state_dir}/inbox"
    row_count = df.count()
    if not files.get_latest_published_version(spark, backlog_dir):
        with files.new_edition(
            spark, backlog_dir, lambda: json.dumps({"rows": row_count})
        ) as version_dir:
            _write_backlog(df, row_count, order_by, f"{version_dir}/batches")
    backlog_dir = f"{files.get_latest_published_version(spark, backlog_dir)}/batches"
    files.make_folder(spark, inbox_dir)

    session = _create_stream_session(spark, row_count)
    try:
        queries = start_queries(read_parquet_stream(session, table_name, inbox_dir))
        for batch in files.list_names(spark, backlog_dir):
            _process_all_available(queries)
            files.move(
                spark,
                f"{backlog_dir}/{batch}",
                f"{inbox_dir}/{batch.replace('=', '-')}",
            )
        _process_all_available(queries)
    finally:
        for query in session.streams.active:
            query.stop()
