"""Resolve a stream of office exports against static graph and role data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.streaming import StreamingQuery

from concordat.extracts.graph import OfficeLookups
from concordat.offices.places import resolve_dioceses
from concordat.offices.resolution import apply_gates, prepare_offices
from concordat.offices.seats import SeatLookup, distinct_seats
from concordat.offices.statements import with_statements
from concordat.parallel import run_concurrently
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import scratch_path
from concordat.storage.tables import StoredTable
from concordat.streaming.batches import for_each_batch
from concordat.streaming.keyed_state import deduplicate_stream
from concordat.streaming.replay import replay_table


def get_office_exports_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the output table of `start_office_exports`.

    The `output=statements` partition contains the lines to upload, and `output=held_back` contains
    the excluded offices with their reason. A single write covers both, keeping them consistent.
    """
    return StoredTable(spark, f"{state_dir}/offices", partition_by=["output"])


def start_office_exports(
    tables: Snapshot, state_dir: str, offices: DataFrame
) -> list[StreamingQuery]:
    """Deduplicate offices by id and append each to one of the two output partitions.

    The state store tracks the ids seen so far, so a micro-batch never reads earlier output.
    """
    spark = tables.spark
    exports_table = get_office_exports_table(spark, state_dir)
    office_lookups = OfficeLookups.of(tables)
    dioceses = office_lookups.dioceses
    seat_lookup = SeatLookup.of(tables, office_lookups)

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        prepared, seats = run_concurrently(
            spark,
            lambda: prepare_offices(batch_df, resolve_dioceses(batch_df, dioceses)),
            lambda: seat_lookup.resolve(distinct_seats(batch_df)),
        )
        partition_col = (
            when(isnull("reason"), "statements").otherwise("held_back").alias("output")
        )
        resolved = with_statements(apply_gates(prepared, seats))
        resolved = resolved.select(
            "office_id", "chapter", "disposition", "line", "reason", partition_col
        )
        exports_table.append(resolved, batch_label)

    return [
        for_each_batch(
            spark, deduplicate_stream(offices, "office_id"), state_dir, append_batch
        )
    ]


def stream_office_exports(
    spark: SparkSession, inputs: Inputs, state_dir: str | None = None
) -> DataFrame:
    """Replay the office export, and return each office's disposition and statement."""
    tables = Snapshot.of(spark, inputs)
    state_dir = state_dir or scratch_path(spark, "stream")
    start_queries = partial(start_office_exports, tables, state_dir)
    replay_table(
        require_fresh_offices(tables),
        "office_export",
        "office_id",
        state_dir,
        start_queries,
    )
    return get_office_exports_table(spark, state_dir).read().drop("reason", "output")
