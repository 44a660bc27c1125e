"""Streams give the same result whatever the arrival order, and after any stop."""

import json
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from concordat.sources.snapshot import Snapshot
from concordat.storage.tables import StoredTable
from concordat.streaming import graph, lookups, offices
from concordat.streaming.batches import read_parquet_stream
from concordat.streaming.keyed_state import MAX_STATEMENTS_IN_STATE
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    make_response,
    make_triple,
    write_tables,
)


def run_batches(spark, folder, table, start, *arrivals):
    """Start the stream anew for each arrival, so that every batch follows a restart."""
    (folder / "inbox").mkdir(exist_ok=True)
    for number, records in enumerate(arrivals, len(list(folder.glob("inbox/*")))):
        pq.write_table(
            make_arrow_table(table, records), folder / f"inbox/{number}.parquet"
        )
        for query in start(read_parquet_stream(spark, table, f"{folder}/inbox")):
            query.processAllAvailable()
            query.stop()


@contextmanager
def unreadable_history(folder):
    """Within the block, any read of the stored tables' earlier rows fails."""
    contents = {file: file.read_bytes() for file in folder.glob("*/data/**/part-*")}
    assert contents
    for file in contents:
        file.write_text("made unreadable for the test")
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def run_batches_without_history(spark, folder, table, start, first, second):
    """`feed` two arrivals, the second of which must not read what the first one stored."""
    run_batches(spark, folder, table, start, first)
    with unreadable_history(folder):
        run_batches(spark, folder, table, start, second)


def test_a_late_or_failed_response_never_overwrites_a_verdict(spark, tmp_path):
    links = spark.createDataFrame([("Q1", "A")], "graph_id string, catalogue_id string")
    start = partial(lookups.start_link_verdicts, spark, str(tmp_path), links)
    newest = make_response(2, "A", 10, "A", "Q1")
    older = make_response(1, "A", 0, "B")
    run_batches(
        spark,
        tmp_path,
        "lookup_responses",
        start,
        [newest],
        [older, make_response(3, "A", 20)],
    )
    verdicts = lookups.get_link_verdicts_table(spark, str(tmp_path)).read()
    assert_rows(verdicts, [("Q1", "A", 2, "A", "Q1", "ok")])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unusable_responses").select("response_id"),
        [(3,)],
    )


def test_late_and_repeated_responses_stay_out_of_the_rates(spark, tmp_path):
    start = partial(lookups.start_error_rates, spark, str(tmp_path))
    failure = make_response(1, "A", 0)
    later = [
        failure,
        make_response(2, "A", 4.9, "A", delay=60),
        make_response(3, "A", 1, "A", delay=60.1),
    ]
    run_batches(spark, tmp_path, "lookup_responses", start, [failure], later)
    rates = lookups.error_rates(spark, str(tmp_path)).read()
    assert_rows(rates.drop("failure_rate"), [(at(0), 2, 1, 1)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/late_responses").select("response_id"), [(3,)]
    )


def test_a_response_counts_once_however_far_its_file_lags(spark, tmp_path):
    start = partial(lookups.start_error_rates, spark, str(tmp_path))
    newest = make_response(1, "A", 8 * 1440)
    lagging = make_response(2, "A", 0)
    run_batches(
        spark,
        tmp_path,
        "lookup_responses",
        start,
        [newest],
        [newest],
        [lagging, lagging],
    )
    rates = lookups.error_rates(spark, str(tmp_path)).read()
    assert_rows(
        rates.select("window_start", "responses"), [(at(0), 1), (at(8 * 1440), 1)]
    )


def test_a_late_response_joins_two_sessions(spark, tmp_path):
    start = partial(lookups.start_retry_sessions, spark, str(tmp_path))
    apart = [
        make_response(1, "A", 0),
        make_response(2, "A", 20),
        make_response(3, "A", 30.1),
    ]
    late = [make_response(4, "A", 10, "A"), apart[0]]
    run_batches_without_history(spark, tmp_path, "lookup_responses", start, apart, late)
    assert_rows(
        lookups.retry_sessions(spark, str(tmp_path)).read(),
        [("A", at(0), at(20), 3, 2, True), ("A", at(30.1), at(30.1), 1, 1, False)],
    )


def test_a_late_earlier_claim_corrects_an_alert(spark, tmp_path):
    def claims(**minutes):
        return [
            make_triple(item, "P471", "7", minutes=when)
            for item, when in minutes.items()
        ]

    start = partial(graph.start_link_alerts, spark, str(tmp_path))
    arrivals = claims(Q1=5, Q2=6, Q3=7), claims(Q3=1, Q1=9)
    run_batches_without_history(spark, tmp_path, "graph_triples", start, *arrivals)
    alerts = graph.get_link_alerts_table(spark, str(tmp_path)).read()
    assert_rows(alerts, [("P471", "7", 3, "Q3", "Q1", at(5))])


def test_a_placeholder_that_most_items_claim_counts_each_once(
    spark, tmp_path, settings
):
    def claims(items):
        return [
            make_triple(f"Q{n}", "P472", "000", minutes=abs(n - 500)) for n in items
        ]

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    start = partial(graph.start_link_alerts, spark, str(tmp_path))
    run_batches(
        spark,
        tmp_path,
        "graph_triples",
        start,
        claims(range(400)) * 2,
        claims(range(300, 900)),
    )
    alerts = graph.get_link_alerts_table(spark, str(tmp_path)).read()
    assert_rows(alerts, [("P472", "000", 900, "Q500", "Q499", at(1))])


def test_a_link_and_its_class_meet_in_either_order(spark, tmp_path):
    def link(item, minutes):
        return make_triple(item, "P601", "A", minutes=minutes)

    def human(item, minutes):
        return make_triple(item, "P2", "Q7", minutes=minutes)

    first = [
        link("Q1", 1),
        human("Q2", 2),
        link("Q3", 5),
        human("Q3", 6),
        link("Q4", 0),
    ]
    second = [human("Q1", 3), link("Q2", 4), link("Q3", 9), human("Q3", 0)]
    start = partial(graph.start_person_links, spark, str(tmp_path))
    run_batches_without_history(spark, tmp_path, "graph_triples", start, first, second)
    assert_rows(
        graph.person_links(spark, str(tmp_path)).read().drop("catalogue_id"),
        [
            ("Q1", at(1), at(3), at(3)),
            ("Q2", at(4), at(2), at(4)),
            ("Q3", at(5), at(0), at(5)),
        ],
    )


def test_an_item_that_outgrows_its_state_loses_no_link(spark, tmp_path):
    count = 5 * MAX_STATEMENTS_IN_STATE
    links = [make_triple("Q1", "P601", f"A{n}", minutes=n) for n in range(count)]
    arrivals = (
        links[:3],
        links[3:-1],
        [make_triple("Q1", "P2", "Q7", minutes=2), links[-1]],
    )
    start = partial(graph.start_person_links, spark, str(tmp_path))
    run_batches(spark, tmp_path, "graph_triples", start, *arrivals)
    assert_rows(
        graph.person_links(spark, str(tmp_path)).read(),
        [("Q1", f"A{n}", at(n), at(2), at(max(n, 2))) for n in range(count)],
    )


def test_a_link_is_sighted_once_per_download(spark, tmp_path):
    def page(download_id, minutes, body):
        saved = {"download_id": download_id, "saved_at": at(minutes)}
        return saved | {"query_name": "number_links", "body": body}

    binding = {
        "item": {"value": "https://graph.example/entity/Q1"},
        "number": {"value": "7"},
    }
    body = json.dumps(
        {"results": {"bindings": [binding, binding | {"label": {"value": "Aa"}}]}}
    )
    # The third page is cut off for the test.
    arrivals = [page(1, 5, body)], [page(2, 1, body), page(3, 9, body[:-9])]
    start = partial(graph.start_link_sightings, spark, str(tmp_path))
    run_batches_without_history(spark, tmp_path, "graph_downloads", start, *arrivals)
    sightings = graph.get_link_sightings_table(spark, str(tmp_path)).read()
    assert_rows(sightings, [("number_links", "Q1", "7", at(1), at(5), 2)])
    unreadable = spark.read.parquet(f"{tmp_path}/unreadable_downloads")
    assert_rows(unreadable.select("download_id"), [(3,)])


def test_an_office_that_arrives_again_is_not_appended_again(spark, tmp_path):
    roles = [{"role_id": 1, "role_name": "Kardinal", "graph_id": "Q2"}]
    tables = Snapshot(
        spark, write_tables(tmp_path / "tables", {"catalogue_roles": roles})
    )
    ready = {
        "office_id": 1,
        "role_name": "Kardinal",
        "catalogue_id": "A",
        "graph_id": "Q1",
    }
    start = partial(offices.start_office_exports, tables, str(tmp_path))
    arrivals = [ready, ready], [{"office_id": 2}, ready]
    run_batches_without_history(spark, tmp_path, "office_export", start, *arrivals)
    assert_rows(
        offices.get_office_exports_table(spark, str(tmp_path))
        .read()
        .select("office_id", "output"),
        [(1, "statements"), (2, "held_back")],
    )


@pytest.mark.parametrize(
    "job",
    [
        graph.stream_person_links,
        graph.stream_graph_downloads,
        lookups.stream_lookup_retry_sessions,
        offices.stream_office_exports,
    ],
)
def test_a_stop_between_write_and_checkpoint_doubles_nothing(
    spark, world, tmp_path, job
):
    write = StoredTable._write

    def write_then_stop(table, rows, kind, label):
        write(table, rows, kind, label)
        if label == "batch-1" and (table.keys or table.partition_by):
            raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_write", write_then_stop)
        job(spark, world, str(tmp_path))
    assert_matches_sql(job(spark, world, str(tmp_path)), world, job.__name__)


def get_stateful_operators(spark, folder, table, start, records):
    """The names of the steps that keep state when the stream takes these records."""
    (folder / "inbox").mkdir()
    pq.write_table(make_arrow_table(table, records), folder / "inbox/0.parquet")
    (query,) = start(
        spark, str(folder), read_parquet_stream(spark, table, f"{folder}/inbox")
    )
    query.processAllAvailable()
    query.stop()
    return {step.operatorName for step in query.recentProgress[0].stateOperators}


def test_alerts_send_no_state_through_python(spark, tmp_path):
    claims = [make_triple("Q1", "P471", "7")]
    steps = get_stateful_operators(
        spark, tmp_path, "graph_triples", graph.start_link_alerts, claims
    )
    assert steps == {"dedupe", "stateStoreSave"}


def test_sessions_call_no_python_per_id(spark, tmp_path):
    start = lookups.start_retry_sessions
    attempts = [make_response(1, "A", 0)]
    steps = get_stateful_operators(spark, tmp_path, "lookup_responses", start, attempts)
    assert steps == {"dedupe", "stateStoreSave"}


def test_person_links_call_no_python_per_item(spark, tmp_path):
    edits = [make_triple("Q1", "P601", "A")]
    steps = get_stateful_operators(
        spark, tmp_path, "graph_triples", graph.start_person_links, edits
    )
    assert steps == {"stateStoreSave"}
