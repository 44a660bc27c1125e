"""Jobs that read saved pages of graph query results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from concordat.sinks.delivery import Delivery
from concordat.sources.bindings import (
    bindings_to_triples,
    flatten_bindings,
    unreadable_downloads,
)
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize


def parse_graph_downloads(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish and return the bindings of all readable downloads, quarantining the rest."""
    documents_df = Snapshot.of(spark, inputs).graph_results
    with Delivery(spark, "parse_graph_downloads", output_dir, run_date) as publisher:
        parsed_df = materialize(documents_df, "parsed")
        publisher.quarantine("downloads", unreadable_downloads(parsed_df), "unreadable")
        publisher.result(flatten_bindings(parsed_df))
    return publisher.rows


def graph_triples_from_downloads(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Convert the readable downloads to triples with the graph dump schema.

    These cover everything the six steps read, so a snapshot without a dump falls back to them.
    """
    return bindings_to_triples(Snapshot.of(spark, inputs).graph_bindings)
