"""Streaming jobs for graph edits and downloaded pages of query results.

These streams accept arbitrarily late data, so state is never evicted. It is kept by key in the
state store, and each micro-batch reads only the keys it updates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest
from pyspark.sql.streaming import StreamingQuery

from concordat.extracts.graph import is_instance_of, has_predicate
from concordat.operators.joins import join
from concordat.sources.bindings import (
    extract_distinct_page_links,
    unreadable_downloads,
    with_bindings,
)
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import scratch_path
from concordat.storage.tables import StoredTable
from concordat.streaming.batches import for_each_batch, start_parquet_sink
from concordat.streaming.keyed_state import (
    find_identifier_conflicts,
    accumulate_item_statements,
)
from concordat.streaming.replay import replay_table
from concordat.vocabulary import Item, Prop

_STATEMENT_COLS = ["subj", "pred", "obj"]
_IDENTIFIER_COLS = ["pred", "obj"]
_LINK_COLS = ["query_name", "graph_id", "link_value"]


def _get_earliest_edits(edits: DataFrame) -> DataFrame:
    return edits.groupBy(*_STATEMENT_COLS).agg(F.min("edited_at").alias("edited_at"))


def _with_overflow_statements(
    statements: DataFrame, state_dir: str, batch_label: str
) -> DataFrame:
    """Merge a micro-batch from `accumulate_item_statements` with its items' overflow statements.

    New overflow rows are first appended to a table used only for items that exceed the state limit.
    """
    within_limit = statements.where("NOT is_crowded").select(
        *_STATEMENT_COLS, "edited_at"
    )
    over_limit = statements.where("is_crowded")
    if over_limit.isEmpty():
        return within_limit
    overflow_table = StoredTable(
        statements.sparkSession, f"{state_dir}/crowded_items", bucket_by=["subj"]
    )
    overflow_table.append(
        _get_earliest_edits(over_limit.where("is_surplus")), batch_label
    )
    in_state = over_limit.where("NOT is_surplus").select(within_limit.columns)
    overflow = overflow_table.read(matching=over_limit.select("subj"))
    return within_limit.unionByName(_get_earliest_edits(in_state.unionByName(overflow)))


def _is_person_link_statement() -> Column:
    return has_predicate(Prop.CATALOGUE_ID) | is_instance_of(Item.HUMAN)


def _is_identifier_statement() -> Column:
    return has_predicate(Prop.CATALOGUE_ID, Prop.REGISTER_NO, Prop.INSTITUTION_ID)


def person_links(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the output table of `start_person_links`."""
    return StoredTable(spark, f"{state_dir}/person_links", ["graph_id", "catalogue_id"])


def start_person_links(
    spark: SparkSession, state_dir: str, triples: DataFrame
) -> list[StreamingQuery]:
    """Upsert an item's catalogue link as soon as the item is also known to be a human."""
    is_link = has_predicate(Prop.CATALOGUE_ID)
    is_human = is_instance_of(Item.HUMAN)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        all_statements = _with_overflow_statements(
            batch_df, state_dir, batch_label
        ).withColumnRenamed("subj", "graph_id")
        links = all_statements.where(is_link).selectExpr(
            "graph_id", "obj AS catalogue_id", "edited_at AS linked_at"
        )
        humans = all_statements.where(is_human).selectExpr(
            "graph_id", "edited_at AS human_at"
        )
        human_links = join(links, humans, "graph_id")
        known_at = greatest("linked_at", "human_at")
        person_links(spark, state_dir).upsert(
            human_links.withColumn("known_at", known_at), batch_label
        )

    statements = accumulate_item_statements(triples.where(_is_person_link_statement()))
    return [for_each_batch(spark, statements, state_dir, upsert_batch)]


def stream_person_links(
    spark: SparkSession, inputs: Inputs, state_dir: str | None = None
) -> DataFrame:
    """Replay the graph's edits, and return each person link with the time it became known."""
    tables = Snapshot.of(spark, inputs)
    state_dir = state_dir or scratch_path(spark, "stream")
    start_queries = partial(start_person_links, spark, state_dir)
    replay_table(
        tables,
        "graph_triples",
        "edited_at",
        state_dir,
        start_queries,
        _is_person_link_statement(),
    )
    return person_links(spark, state_dir).read()


def get_link_alerts_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the output table of `start_link_alerts`."""
    return StoredTable(spark, f"{state_dir}/alerts", _IDENTIFIER_COLS)


def start_link_alerts(
    spark: SparkSession, state_dir: str, triples: DataFrame
) -> list[StreamingQuery]:
    """Upsert an alert when a second item claims an identifier.

    A late-arriving claim with an earlier event time corrects the alert.
    """
    alerts = find_identifier_conflicts(triples.where(_is_identifier_statement()))
    return [
        for_each_batch(
            spark, alerts, state_dir, get_link_alerts_table(spark, state_dir).upsert
        )
    ]


def stream_duplicate_link_alerts(
    spark: SparkSession, inputs: Inputs, state_dir: str | None = None
) -> DataFrame:
    """Replay the graph's edits, and return every identifier claimed by more than one item."""
    tables = Snapshot.of(spark, inputs)
    state_dir = state_dir or scratch_path(spark, "stream")
    start_queries = partial(start_link_alerts, spark, state_dir)
    replay_table(
        tables,
        "graph_triples",
        "edited_at",
        state_dir,
        start_queries,
        _is_identifier_statement(),
    )
    return get_link_alerts_table(spark, state_dir).read()


def get_link_sightings_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the output table of `start_link_sightings`."""
    return StoredTable(spark, f"{state_dir}/sightings", _LINK_COLS)


def start_link_sightings(
    spark: SparkSession, state_dir: str, downloads: DataFrame
) -> list[StreamingQuery]:
    """Keep each link's first and last sighting. Broken pages go to `unreadable_downloads`.

    A `download_id` must arrive only once.
    """
    pages = with_bindings(downloads)
    by_link = extract_distinct_page_links(pages).groupBy(*_LINK_COLS)
    sightings = by_link.agg(
        F.min("saved_at").alias("first_seen"),
        F.max("saved_at").alias("last_seen"),
        count("*").alias("downloads"),
    )
    return [
        for_each_batch(
            spark,
            sightings,
            state_dir,
            get_link_sightings_table(spark, state_dir).upsert,
        ),
        start_parquet_sink(
            unreadable_downloads(pages), state_dir, "unreadable_downloads"
        ),
    ]


def stream_graph_downloads(
    spark: SparkSession, inputs: Inputs, state_dir: str | None = None
) -> DataFrame:
    """Replay the saved downloads, and return when each identifier link was first and last seen."""
    tables = Snapshot.of(spark, inputs)
    state_dir = state_dir or scratch_path(spark, "stream")
    start_queries = partial(start_link_sightings, spark, state_dir)
    replay_table(tables, "graph_downloads", "download_id", state_dir, start_queries)
    return get_link_sightings_table(spark, state_dir).read()
