"""Verify the graph's catalogue links against responses from the catalogue's lookup service."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    struct,
)

from concordat.extracts.graph import graph_person_links
from concordat.functions.expressions import first_matching_label
from concordat.operators.joins import join, union_by_name
from concordat.operators.ordering import MAX_GROUP_ROWS, number_rows
from concordat.sinks.delivery import Delivery
from concordat.sources.lookups import with_answers
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize

LOOKUPS_PER_BATCH = 3_000


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """The last usable answer for each requested `catalogue_id`, from a table or a stream."""
    response = struct(
        "fetched_at", "response_id", "current_id", "back_link", "redirected"
    )
    return (
        with_answers(responses)
        .where("usable")
        .groupBy(col("requested_id").alias("catalogue_id"))
        .agg(F.max(response).alias("answer"))
        .select("catalogue_id", "answer.*")
    )


def link_status() -> Column:
    """Return the verification `status` of a link joined with its latest response."""
    conditions = {
        "unresolved": isnull("current_id"),
        "ok": col("back_link") == col("graph_id"),
        "conflict": isnotnull("back_link"),
        "stale_id": col("redirected"),
    }
    return first_matching_label(conditions, "missing_backlink").alias("status")


def verify_links(links: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Give each link `(graph_id, catalogue_id)` its row of `latest_answers` and a `status`."""
    return join(links, latest_responses, "catalogue_id", "left").select(
        "graph_id",
        "catalogue_id",
        "current_id",
        "back_link",
        "redirected",
        link_status(),
    )


def verify_graph_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check whether the catalogue confirms, contradicts or redirects each link in the graph."""
    tables = Snapshot.of(spark, inputs)
    return verify_links(
        graph_person_links(spark, tables), get_latest_responses(tables.lookup_responses)
    )


def lookup_retry_queue(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    batch_size: int = LOOKUPS_PER_BATCH,
) -> DataFrame:
    """Write and return the linked ids that still lack a usable response, partitioned by batch."""
    tables = Snapshot.of(spark, inputs)
    history = (
        with_answers(tables.lookup_responses)
        .groupBy(col("requested_id").alias("catalogue_id"))
        .agg(
            bool_or("usable").alias("answered"),
            count_distinct("response_id").alias("attempts"),
            F.max(struct("fetched_at", "response_id", "http_status")).alias("last"),
        )
    )
    linked_ids = graph_person_links(spark, tables).select("catalogue_id").distinct()
    pending = (
        linked_ids.join(history, "catalogue_id", "left")
        .where("answered IS NOT TRUE")
        .selectExpr(
            "catalogue_id",
            "coalesce(attempts, 0) AS attempts",
            "last.fetched_at AS last_fetched_at",
            "last.http_status AS last_status",
        )
    )
    queue = number_rows(pending, [], ["catalogue_id"], "position")
    queue = queue.withColumn("batch_no", expr(f"(position - 1) DIV {batch_size:d} + 1"))
    with Delivery(spark, "lookup_retry_queue", output_dir, run_date) as out:
        out.result(queue.drop("position"), partition_by="batch_no")
    return out.rows


def lookup_answer_history(
    spark: SparkSession, inputs: Inputs, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: one row per requested id and period of unchanged responses."""
    responses = with_answers(Snapshot.of(spark, inputs).lookup_responses).where(
        "usable"
    )
    payload = struct("current_id", "back_link").alias("answer")
    responses = responses.select(
        "requested_id", "fetched_at", "response_id", payload
    ).distinct()
    responses = materialize(responses, "answers")

    key_cols = ["requested_id"]
    order_cols = ["fetched_at", "response_id"]
    numbered = number_rows(
        responses, key_cols, order_cols, "position", ["answer"], max_group_rows
    )
    starts = numbered.where("NOT answer <=> previous_answer").drop(
        "previous_answer", "response_id"
    )
    ends = responses.groupBy(*key_cols).agg((count("*") + 1).alias("position"))

    # A version spans two consecutive boundaries, so each boundary closes the previous version.
    boundaries = materialize(union_by_name(starts, ends), "answer_changes")
    lag_cols = ["answer", "position", "fetched_at"]
    lagged = number_rows(
        boundaries, key_cols, ["position"], "boundary_no", lag_cols, max_group_rows
    )
    return lagged.where("boundary_no > 1").selectExpr(
        "requested_id",
        "int(boundary_no - 1) AS version_no",
        "previous_answer.*",
        "position - previous_position AS responses",
        "previous_fetched_at AS valid_from",
        "fetched_at AS valid_to",
    )
