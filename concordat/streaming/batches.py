"""Shared streaming utilities: a typed file source and exactly-once sinks.

Each stream stores its checkpoints and tables in one `state_dir`. When restarted with the same
directory, it resumes from its last checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from concordat.sources.schemas import TABLE_SCHEMAS
from concordat.storage.scratch import scratch_path, scratch_scope
from concordat.vocabulary import rules, using_rules


def read_parquet_stream(
    spark: SparkSession, table: str, inbox: str, **options: str | int
) -> DataFrame:
    """Stream Parquet files from `inbox` and its subdirectories using the schema of `table`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(inbox)


def for_each_batch(
    spark: SparkSession,
    stream_df: DataFrame,
    state_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call `batch_handler(df, label)` with the new or updated rows of each micro-batch.

    A batch replayed after a restart has the same label, so stored tables can skip duplicate writes.
    Each batch is materialized and read back through `spark`, so it can be scanned repeatedly
    without re-running stateful operators, and its joins use adaptive query execution.
    """
    caller_rules = rules()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark), using_rules(caller_rules):
            path = scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            batch_handler(
                spark.read.schema(batch_df.schema).parquet(path), f"batch-{batch_id}"
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.start(checkpointLocation=f"{state_dir}/checkpoints/main")


def start_parquet_sink(
    stream_df: DataFrame, state_dir: str, name: str
) -> StreamingQuery:
    """Start a streaming query that appends incoming rows to the Parquet table `name`."""
    checkpoint_dir = f"{state_dir}/checkpoints/{name}"
    return stream_df.writeStream.start(
        f"{state_dir}/{name}", "parquet", checkpointLocation=checkpoint_dir
    )
