"""Streaming jobs for responses from the catalogue's lookup service."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from concordat.extracts.graph import graph_person_links
from concordat.links.verification import get_latest_responses, link_status
from concordat.operators.joins import join
from concordat.sources.lookups import with_answers
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize, scratch_path
from concordat.storage.tables import StoredTable
from concordat.streaming.batches import for_each_batch, start_parquet_sink
from concordat.streaming.keyed_state import sessionize_attempts, deduplicate_stream
from concordat.streaming.replay import replay_table

RATE_WINDOW = "5 minutes"
WATERMARK_DELAY = "1 hour"
SESSION_GAP = timedelta(minutes=10)
SERVER_ERROR_CODES = (500, 503)


def get_link_verdicts_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the output table of `start_link_verdicts`."""
    return StoredTable(spark, f"{state_dir}/verdicts", ["graph_id", "catalogue_id"])


def start_link_verdicts(
    spark: SparkSession, state_dir: str, links: DataFrame, responses: DataFrame
) -> list[StreamingQuery]:
    """Keep each link's verdict current. Responses without an answer go to `unusable_responses`.

    The state holds one answer per id, so an older response that arrives late changes nothing.
    """

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        verdicts = join(links, batch_df, "catalogue_id").select(
            "graph_id",
            "catalogue_id",
            "response_id",
            "current_id",
            "back_link",
            link_status(),
        )
        get_link_verdicts_table(spark, state_dir).upsert(verdicts, batch_label)

    unusable = with_answers(responses).where("NOT usable").select(responses.columns)
    return [
        for_each_batch(spark, get_latest_responses(responses), state_dir, upsert_batch),
        start_parquet_sink(unusable, state_dir, "unusable_responses"),
    ]


def stream_verify_links(
    spark: SparkSession, inputs: Inputs, state_dir: str | None = None
) -> DataFrame:
    """Replay the lookup responses, and return the status of every link with a usable response."""
    tables = Snapshot.of(spark, inputs)
    state_dir = state_dir or scratch_path(spark, "stream")
    links = materialize(graph_person_links(spark, tables), "links")
    start_queries = partial(start_link_verdicts, spark, state_dir, links)
    replay_table(tables, "lookup_responses", "received_at", state_dir, start_queries)
    return get_link_verdicts_table(spark, state_dir).read()


def error_rates(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the output table of `start_error_rates`."""
    return StoredTable(spark, f"{state_dir}/error_rates", ["window_start"])


def start_error_rates(
    spark: SparkSession, state_dir: str, responses: DataFrame
) -> list[StreamingQuery]:
    """Track the failure rate per request-time window. Late responses go to `late_responses`.

    Lateness comes from each row's timestamps rather than a watermark, so it does not depend on
    micro-batch boundaries, and a file is counted no matter how far it lags behind the others.
    """
    is_late = expr(f"received_at > fetched_at + INTERVAL {WATERMARK_DELAY}")
    on_time = with_answers(responses.where(~is_late))
    outcomes = on_time.select("response_id", "fetched_at", "usable", "http_status")
    window_metrics = (
        deduplicate_stream(outcomes, "response_id")
        .groupBy(window("fetched_at", RATE_WINDOW)["start"].alias("window_start"))
        .agg(
            count("*").alias("responses"),
            count_if(~col("usable")).alias("failures"),
            count_if(col("http_status").isin(*SERVER_ERROR_CODES)).alias(
                "server_errors"
            ),
        )
        .withColumn("failure_rate", col("failures") / col("responses"))
    )
    return [
        for_each_batch(
            spark, window_metrics, state_dir, error_rates(spark, state_dir).upsert
        ),
        start_parquet_sink(responses.where(is_late), state_dir, "late_responses"),
    ]


def stream_lookup_error_rates(
    spark: SparkSession, inputs: Inputs, state_dir: str | None = None
) -> DataFrame:
    """Replay the lookup responses, and return the service's failure rate in five-minute windows."""
    tables = Snapshot.of(spark, inputs)
    state_dir = state_dir or scratch_path(spark, "stream")
    start_queries = partial(start_error_rates, spark, state_dir)
    replay_table(tables, "lookup_responses", "received_at", state_dir, start_queries)
    return error_rates(spark, state_dir).read()


def retry_sessions(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the output table of `start_retry_sessions`. Upserts replace all sessions of an id."""
    return StoredTable(spark, f"{state_dir}/retry_sessions", ["requested_id"])


def start_retry_sessions(
    spark: SparkSession, state_dir: str, responses: DataFrame
) -> list[StreamingQuery]:
    """Track retry sessions per id. Late responses are never dropped and may merge two sessions."""
    attempts = with_answers(responses).select(
        "response_id", "requested_id", "fetched_at", "usable"
    )
    sessions = sessionize_attempts(
        deduplicate_stream(attempts, "response_id"), SESSION_GAP
    )
    return [
        for_each_batch(
            spark, sessions, state_dir, retry_sessions(spark, state_dir).upsert
        )
    ]


def stream_lookup_retry_sessions(
    spark: SparkSession, inputs: Inputs, state_dir: str | None = None
) -> DataFrame:
    """Replay the lookup responses, and return each id's retry sessions and their outcomes."""
    tables = Snapshot.of(spark, inputs)
    state_dir = state_dir or scratch_path(spark, "stream")
    start_queries = partial(start_retry_sessions, spark, state_dir)
    replay_table(tables, "lookup_responses", "received_at", state_dir, start_queries)
    return retry_sessions(spark, state_dir).read()
